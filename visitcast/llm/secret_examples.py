"""Synthetic labelled findings to bootstrap the secret classifier when a corpus has no reviewed findings yet.

All values come from a seeded random generator. None is, or ever was, a real credential.
"""

import base64
import random
import string
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from visitcast.llm.documents import constant_table
from visitcast.llm.secret_scan import DICTIONARY

ValueGenerator = Callable[[random.Random], str]

_HEX_DIGITS = "0123456789abcdef"
_UPPER_ALPHANUMERIC = string.ascii_uppercase + string.digits
_ALPHANUMERIC = string.ascii_letters + string.digits

_SECRET_NAMES = (
    "password passwd pwd secret token api_key apiKey access_key AUTH_TOKEN client_secret DB_PASSWORD private_key "
    "aws_secret_access_key credentials"
).split()
_DIGEST_NAMES = "commit sha1 sha256 md5 checksum digest hash etag revision integrity request_id uuid trace_id".split()
_OTHER_NAMES = "name host user title url version path label class format note author subject date color".split()
_ASSIGNMENTS = (
    "{}={}",
    "{} = {}",
    '{} = "{}"',
    "{}='{}'",
    "{}: {}",
    '"{}": "{}",',
    "export {}={}",
    "--{}={}",
)
_SECRET_PHRASES = (
    "Authorization: Bearer {}",
    "the token is {}",
    "use the key {} to sign in",
    "secret {}",
)
_DIGEST_PHRASES = (
    "commit {}",
    "see revision {} for details",
    "checksum {}",
    "id {}",
    "{}",
)
_PLACEHOLDERS = "changeme xxxxxxxxxxxx ************ $DB_PASSWORD 0000000000000000 REDACTED os.environ.get".split()

# PEM block labels: private ones are secrets, public ones are safe to publish.
_PRIVATE_PEM_LABELS = (
    *(
        f"{key_type}PRIVATE KEY"
        for key_type in ("", "RSA ", "EC ", "OPENSSH ", "ENCRYPTED ")
    ),
    "PGP PRIVATE KEY BLOCK",
)
_PUBLIC_PEM_LABELS = (
    "CERTIFICATE",
    "CERTIFICATE REQUEST",
    "PUBLIC KEY",
    "PGP PUBLIC KEY BLOCK",
    "PGP SIGNATURE",
)

_GENERIC_PATHS = (None, "web", "forum", "crawl-7", "src/app.py", "notes.txt")
_CONFIG_PATHS = (".env", "deploy/config.yaml", "settings.ini")
_SAMPLE_PATHS = (
    "tests/test_login.py",
    "docs/README.md",
    "examples/demo.js",
    "package-lock.json",
)


def generate_synthetic_findings(
    spark: SparkSession, num_rows: int = 4_000, seed: int = 0
) -> DataFrame:
    """Generate labelled findings in the input schema of :func:`visitcast.llm.secret_scan.fit_secret_forest`."""
    draw = random.Random(seed)
    examples = [_generate_example(draw) for _ in range(num_rows)]
    return constant_table(
        spark, examples, "text string, path string, value string, is_secret boolean"
    )


def _random_string_generator(
    alphabet: str, *lengths: int, prefix: str = ""
) -> ValueGenerator:
    return lambda draw: prefix + "".join(draw.choices(alphabet, k=draw.choice(lengths)))


def _one_of(*generators: ValueGenerator) -> ValueGenerator:
    return lambda draw: draw.choice(generators)(draw)


def _pem_block_generator(labels: tuple[str, ...]) -> ValueGenerator:
    def generate(draw: random.Random) -> str:
        label = draw.choice(labels)
        body = base64.b64encode(draw.randbytes(draw.randint(48, 1_200))).decode()
        lines = [body[start : start + 64] for start in range(0, len(body), 64)]
        return draw.choice(["\n", "\n    ", "\\n"]).join(
            [f"-----BEGIN {label}-----", *lines, f"-----END {label}-----"]
        )

    return generate


def _random_word(draw: random.Random, num_syllables: int) -> str:
    return "".join(
        draw.choice("bcdfghklmnprstvw") + draw.choice("aeiou")
        for _ in range(num_syllables)
    )


def _random_identifier(draw: random.Random) -> str:
    words = draw.sample(DICTIONARY, draw.randint(2, 5))
    camel_case = "".join(word.title() for word in words)
    return draw.choice(
        [
            camel_case,
            camel_case + "2",
            "_".join(words).upper(),
            *(sep.join(words) for sep in "_-./"),
        ]
    )


def _random_non_secret(draw: random.Random) -> str:
    word = _random_word(draw, draw.randint(3, 12))
    number = draw.randint(1, 99)
    return draw.choice(
        [
            word,
            word.upper(),
            _random_identifier(draw),
            f"{word[:5]}{number}.{draw.choice(DICTIONARY)}.{draw.choice(['com', 'org', 'net'])}",
            f"20{number:02d}-0{number % 9 + 1}-1{number % 10}T10.{number % 60:02d}.00Z",
            f"{draw.choice(DICTIONARY)}/{word}_{number}.{draw.choice(['png', 'html', 'tar.gz'])}",
            ".".join(str(draw.randrange(256)) for _ in range(4)),
            "".join(draw.choices(string.digits, k=draw.randint(13, 20))),
            "-".join(str(draw.randint(1000, 9999)) for _ in range(4)),
        ]
    )


# Generators for keys with an issuer prefix, keys distinguishable from digests only by context, and passwords.
_PREFIXED_KEY = _one_of(
    _random_string_generator(_UPPER_ALPHANUMERIC, 16, prefix="AKIA"),
    _random_string_generator(string.ascii_uppercase + "234567", 16, prefix="ASIA"),
    _random_string_generator(_ALPHANUMERIC, 36, prefix="ghp_"),
    _random_string_generator(_ALPHANUMERIC, 24, 32, prefix="sk_live_"),
    _random_string_generator(_ALPHANUMERIC + "-", 40, 50, prefix="xoxb-"),
    _random_string_generator(_ALPHANUMERIC + "_-", 35, prefix="AIza"),
)
_UNPREFIXED_KEY = _one_of(
    _random_string_generator(_HEX_DIGITS, 16, 18, 20, 24, 32, 40, 64),
    _random_string_generator(_HEX_DIGITS, 32, 40, 64),
    _random_string_generator(_ALPHANUMERIC, 20, 24, 32, 48),
    _random_string_generator(_ALPHANUMERIC + "+/", 28, 40, 44, 88),
    lambda draw: str(uuid.UUID(int=draw.getrandbits(128))),
)
_PASSWORD = _one_of(
    _random_string_generator(_ALPHANUMERIC + "!#%*", 8, 10, 12, 16),
    _random_string_generator(string.ascii_lowercase + string.digits, 10, 14),
    lambda draw: f"{_random_word(draw, draw.randint(2, 4)).title()}{draw.randint(10, 9999)}{draw.choice('!#%')}",
)


def _generate_example(draw: random.Random) -> dict:
    def make_assignment(names: list[str]) -> str:
        return draw.choice(_ASSIGNMENTS).format(draw.choice(names), "{}")

    def make_filler() -> str:
        words = (
            draw.choice([_random_word(draw, draw.randint(1, 3)), "the", "and", "of"])
            for _ in range(8)
        )
        return draw.choice(["", " ".join(words)])

    template, generator, is_secret = draw.choice(
        [
            ("{}", _PREFIXED_KEY, True),
            (make_assignment(_SECRET_NAMES + _OTHER_NAMES), _PREFIXED_KEY, True),
            (make_assignment(_SECRET_NAMES), _UNPREFIXED_KEY, True),
            (make_assignment(_SECRET_NAMES), _one_of(_UNPREFIXED_KEY, _PASSWORD), True),
            (
                draw.choice(
                    [
                        make_assignment(_SECRET_NAMES),
                        "postgres://admin:{}@db.invalid/shop",
                    ]
                ),
                _PASSWORD,
                True,
            ),
            (draw.choice(_SECRET_PHRASES), _UNPREFIXED_KEY, True),
            (
                draw.choice(["{}", make_assignment(_SECRET_NAMES + _OTHER_NAMES)]),
                _pem_block_generator(_PRIVATE_PEM_LABELS),
                True,
            ),
            (
                draw.choice(["{}", make_assignment(["public_key", "certificate"])]),
                _pem_block_generator(_PUBLIC_PEM_LABELS),
                False,
            ),
            (
                make_assignment(_SECRET_NAMES),
                _one_of(_random_identifier, lambda draw: draw.choice(_PLACEHOLDERS)),
                False,
            ),
            (make_assignment(_DIGEST_NAMES), _UNPREFIXED_KEY, False),
            (draw.choice(_DIGEST_PHRASES), _UNPREFIXED_KEY, False),
            (make_assignment(_OTHER_NAMES), _random_non_secret, False),
            ("{}", _random_non_secret, False),
            (draw.choice(["{}", *_SECRET_PHRASES]), _random_non_secret, False),
        ]
    )
    value = generator(draw)
    upweighted_paths = _CONFIG_PATHS if is_secret else _SAMPLE_PATHS
    return {
        "text": f"{make_filler()} {template.format(value)} {make_filler()}".strip(),
        "path": draw.choice(
            _GENERIC_PATHS * 2 + _CONFIG_PATHS + _SAMPLE_PATHS + upweighted_paths
        ),
        "value": value,
        "is_secret": is_secret,
    }
