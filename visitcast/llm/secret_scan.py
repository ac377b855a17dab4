"""Detect and redact credentials, using a random forest to filter out false positives.

A broad regex extracts candidates: PEM blocks, assigned values, and long tokens that do not look like words. Most
are harmless, such as certificates, digests, names and placeholders. The forest classifies each candidate by its
length, character classes and transitions, dictionary coverage, document path and surrounding words.

The forest is trained with Spark ML and compiled to a SQL expression, so a scan is a single projection of built-in
functions with no shuffle and no Python UDFs.
"""

from dataclasses import dataclass

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    arrays_zip,
    char_length,
    coalesce,
    col,
    concat_ws,
    contains,
    expr,
    get,
    inline,
    least,
    left,
    lit,
    lower,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    right,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from visitcast.llm.documents import SOURCE, TEXT, bind, document_id, row_struct
from visitcast.scratch import checkpoint, new_scratch_path

REDACTION = "[SECRET]"

# Common words in identifiers, paths, host names and placeholders.
DICTIONARY = (
    "abstract access account admin api app array auth base build cache change check class client code com config "
    "connection content context controller count create data database default delete demo dummy element env error "
    "event example exception factory fake field file filter format function get handler header here home host http "
    "image index info input insert instance item key length library line list load local login mail main manager "
    "message method mode model module name net none null number object option org output page param password path "
    "placeholder private project property provider public query read redacted replace report request resource response "
    "result sample secret server service session set setting source state static status storage stream string "
    "system table test text time todo token type update user util value version view write your"
).split()

_TOKEN_CHARACTER = r"[\w+/.-]"
_LINE_BREAK = r"(?:\s|\\[rn])++"
_CANDIDATE_PATTERNS = (
    # A PEM block and its header fields. The block may be indented, escaped within a string, or truncated.
    rf"-----BEGIN [A-Z0-9 ]++-----(?:{_LINE_BREAK}[\w-]++: [^\r\n\\]{{0,99}}+){{0,9}}+"
    rf"(?:{_LINE_BREAK}[\w+/=]{{32,}}+)++(?:[\w+/=\s\\]{{0,99}}+-----END [A-Z0-9 ]++-----)?",
    # A password embedded in a URL.
    r"""(?<=:)[^\s"'/@:]{6,}+(?=@[\w-]++[.:/])""",
    # An optionally quoted value after = or :.
    r"""(?<=[=:] ?["']?)(?!//)[^\s"'=:,;&<>(){}\[\]]{6,}+(?:==?(?![\w"'=]))?(?![=:]\S)""",
    # A long token with a digit or uppercase letter after its first character.
    rf"(?<!{_TOKEN_CHARACTER})(?={_TOKEN_CHARACTER}+?[0-9A-Z]){_TOKEN_CHARACTER}{{15,}}[\w+/](?:==?(?![\w\"'=]))?",
)
CANDIDATE_REGEX = rf"(?<![A-Za-z0-9])(?=\S{{6}})(?:{'|'.join(_CANDIDATE_PATTERNS)})"

# Publicly documented key prefixes that identify the issuer.
_ISSUER_PREFIX = (
    r"^(AKIA|ASIA|AIza|gh[pousr]_|github_pat_|glpat-|xox[abprs]-|[sr]k_live_|sk-|npm_|hf_|eyJ"
    r"|-----BEGIN [A-Z0-9 ]*PRIVATE KEY)"
)
_SECRET_WORD = (
    r"(passw(or)?d|pwd|secret|token|key|credentials?|bearer|auth|://[^\s/:]+)"
)
_DIGEST_WORD = (
    r"(commit|sha\d*|md5|checksum|digest|hash|etag|revision|integrity|uuid|(\b|_)id)"
)
_SAMPLE_WORD = r"test|example|sample|dummy|fake|mock|fixture|demo"
_CONTEXT_CHARACTERS = 40


@dataclass(frozen=True)
class SecretForest:
    """A fitted forest as a SQL expression that maps a candidate's feature array ``f`` to its secret probability."""

    expression: str


def fit_secret_forest(
    findings: DataFrame,
    trees: int = 24,
    max_depth: int = 9,
    max_rows: int = 100_000,
    seed: int = 0,
) -> SecretForest:
    """Train on up to ``max_rows`` reviewed findings with ``text``, ``path``, the matched ``value`` and ``is_secret``.

    Findings with a null text, value or label, or whose value matches no candidate, are skipped. The remaining findings
    must include both classes.
    """
    labelled = findings.select(
        TEXT, "path", "value", col("is_secret").cast("int").alias("label")
    )
    sample = (
        labelled.dropna(subset=[TEXT, "value", "label"])
        .orderBy(xxhash64(*labelled.columns))
        .limit(max_rows)
    )
    candidates = _with_candidates(sample).select(
        "value", "label", inline(arrays_zip("candidates", "features"))
    )
    is_match = contains("candidates", "value") | contains("value", "candidates")
    examples = checkpoint(
        candidates.filter(is_match).select(
            "label", array_to_vector("features").alias("features")
        )
    )
    if examples.select("label").distinct().count() < 2:
        raise ValueError(
            "The labelled findings must include both secrets and false positives"
        )

    forest = RandomForestClassifier(
        numTrees=trees,
        maxDepth=max_depth,
        minInstancesPerNode=3,
        featureSubsetStrategy="onethird",
        seed=seed,
    ).fit(examples)
    model_path = new_scratch_path(findings.sparkSession, "secret-forest")
    forest.save(model_path)
    node_rows = findings.sparkSession.read.parquet(f"{model_path}/data").collect()
    nodes = {(row.treeID, row.nodeData.id): row.nodeData for row in node_rows}
    return SecretForest(
        f"({' + '.join(_tree_to_sql(nodes, tree_id, 0) for tree_id in range(trees))}) / {trees}"
    )


def scan_secrets(
    docs: DataFrame, forest: SecretForest, threshold: float = 0.5, path: str = SOURCE
) -> DataFrame:
    """Return ``doc_id``, ``n_candidates``, ``n_secrets``, ``secrets`` and the ``redacted`` text for each input row.

    Each secret has a zero-based ``start`` and a ``length`` in code points, and a ``probability``; its value is omitted.
    ``path`` names the nullable column holding the document's source. A null text has no candidates and stays null.
    Duplicate rows and rows with null ids are scanned normally; empty input returns no rows.
    """
    scanned = _with_secrets(
        docs.select(document_id(), TEXT, col(path).alias("path")), forest, threshold
    )
    counts = (
        F.size(name).cast("bigint").alias(f"n_{name}")
        for name in ("candidates", "secrets")
    )
    return scanned.select("doc_id", *counts, "secrets", "redacted")


def redact_secrets(
    docs: DataFrame, forest: SecretForest, threshold: float = 0.5, path: str = SOURCE
) -> DataFrame:
    """Replace each secret that :func:`scan_secrets` detects with ``REDACTION``, preserving all rows and columns.

    If there is an ``n_chars`` column, it is recomputed for redacted rows.
    """
    scanned = _with_secrets(
        docs.select(row_struct(docs), TEXT, col(path).alias("path")), forest, threshold
    )
    row = col("row").withField(TEXT, col("redacted"))
    if "n_chars" in docs.columns:
        n_chars = char_length("redacted").cast(docs.schema["n_chars"].dataType)
        row = row.withField(
            "n_chars",
            when(F.size("secrets") > 0, n_chars).otherwise(col("row.n_chars")),
        )
    return scanned.select(row.alias("row")).select("row.*")


def candidate_features(
    value: Column, before: Column, after: Column, path: Column
) -> dict[str, Column]:
    """Build a candidate's feature columns. The ``before`` and ``after`` context and ``path`` must be lowercase."""
    length = char_length(value)

    def match_ratio(pattern: str) -> Column:
        return regexp_count(value, lit(pattern)) / length

    dictionary_regex = "|".join(sorted(DICTIONARY, key=len, reverse=True))
    return {
        "length": length,
        "digits": match_ratio("[0-9]"),
        "capitals": match_ratio("[A-Z]"),
        "signs": match_ratio("[^A-Za-z0-9]"),
        "vowels": match_ratio("(?i)[aeiou]"),
        "hexadecimal": match_ratio("[0-9a-f]"),
        "variety": F.size(array_distinct(split(value, ""))) / least(length, lit(32)),
        "class_transitions": match_ratio("[a-z]+|[A-Z]+|[0-9]+|[^A-Za-z0-9]+"),
        "vowel_transitions": match_ratio("(?i)[b-df-hj-np-tv-z][aeiou]"),
        "dictionary_coverage": 1
        - char_length(regexp_replace(lower(value), dictionary_regex, "")) / length,
        "issuer_prefix": value.rlike(_ISSUER_PREFIX),
        "is_assigned": before.rlike(r"""[=:] ?["']?$"""),
        "follows_secret_word": before.rlike(rf"{_SECRET_WORD}( is)?\W{{1,5}}$"),
        "follows_digest_word": before.rlike(rf"{_DIGEST_WORD}\W{{1,5}}$"),
        "near_secret_word": concat_ws(" ", before, after).rlike(_SECRET_WORD),
        "near_sample_word": concat_ws(" ", before, after).rlike(_SAMPLE_WORD),
        "sample_path": path.rlike(rf"{_SAMPLE_WORD}|docs?/|readme|lock"),
        "settings_path": path.rlike(r"\.env|config|settings|secret|credential"),
    }


def _with_candidates(docs: DataFrame) -> DataFrame:
    """Add ``candidates``, the ``gaps`` of text around them and their ``features``, from ``text`` and ``path``."""

    def extract_features(value: Column, i: Column) -> Column:
        context = F.array(
            lower(right(col("gaps")[i], lit(_CONTEXT_CHARACTERS))),
            lower(left(col("gaps")[i + 1], lit(_CONTEXT_CHARACTERS))),
            lower(coalesce(col("path").cast("string"), lit(""))),
        )
        return bind(
            context,
            lambda ctx: F.array(
                *(
                    feature.cast("double")
                    for feature in candidate_features(
                        value, ctx[0], ctx[1], ctx[2]
                    ).values()
                )
            ),
        )

    return (
        docs.withColumn(
            "candidates",
            regexp_extract_all(coalesce(TEXT, lit("")), lit(CANDIDATE_REGEX), 0),
        )
        .withColumn(
            "gaps", when(F.size("candidates") > 0, split(TEXT, CANDIDATE_REGEX))
        )
        .withColumn("features", transform("candidates", extract_features))
    )


def _with_secrets(docs: DataFrame, forest: SecretForest, threshold: float) -> DataFrame:
    """Extract and score candidates, then add the ``secrets`` and ``redacted`` columns."""
    is_secret = f"probabilities[i] >= {float(threshold)!r}D"
    lengths = transform("candidates", lambda value: char_length(value))
    ends = _prefix_sums(
        transform(lengths, lambda length, i: char_length(col("gaps")[i]) + length)
    )
    spans = zip_with(
        ends,
        lengths,
        lambda end, size: struct((end - size).alias("start"), size.alias("length")),
    )
    scored = zip_with(
        spans,
        "probabilities",
        lambda span, probability: span.withField("probability", probability),
    )
    segments_sql = f"transform(candidates, (value, i) -> IF({is_secret}, '{REDACTION}', value) || gaps[i + 1])"
    return (
        _with_candidates(docs)
        .withColumn(
            "probabilities", expr(f"transform(features, f -> {forest.expression})")
        )
        .withColumn(
            "secrets", F.filter(scored, lambda span: span["probability"] >= threshold)
        )
        .withColumn(
            "redacted",
            expr(
                f"IF(size(secrets) > 0, gaps[0] || array_join({segments_sql}, ''), text)"
            ),
        )
    )


def _prefix_sums(values: Column) -> Column:
    """Compute an array's prefix sums, doubling the stride each pass. Appending one sum at a time would be quadratic."""

    def add_shifted(acc: Column, stride: Column) -> Column:
        return transform(acc, lambda x, i: x + coalesce(get(acc, i - stride), lit(0)))

    def compute_sums(array: Column) -> Column:
        strides = F.filter(
            lit([1 << bit for bit in range(31)]), lambda stride: stride < F.size(array)
        )
        return aggregate(strides, array, add_shifted)

    return bind(values, compute_sums)


def _tree_to_sql(nodes: dict[tuple[int, int], Row], tree_id: int, node_id: int) -> str:
    node = nodes[tree_id, node_id]
    if node.leftChild < 0:
        return f"{node.impurityStats[1] / sum(node.impurityStats)!r}D"
    cond = (
        f"f[{node.split.featureIndex}] <= {node.split.leftCategoriesOrThreshold[0]!r}D"
    )
    return f"IF({cond}, {_tree_to_sql(nodes, tree_id, node.leftChild)}, {_tree_to_sql(nodes, tree_id, node.rightChild)})"
