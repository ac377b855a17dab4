"""Helpers for building small test corpora. All texts are synthetic."""

import random
import re

from tests.support import table

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

# Names that collide with the operators' intermediate or output columns, some only case-insensitively.
CONFLICTING_COLUMN_NAMES = (
    "row signals kept n_words Votes rate size copies weight stays repeats text_hash node keeper path candidates gaps "
    "features secrets redacted ids shard range sketch word count score toxic label family _hash _piece _key_0 a.b"
).split()

# Edge cases for whitespace, special characters and text length.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "no break here \x1c\x85 İstanbul ΟΔΟΣ é \U0001f600\U0001f600 中文。",
    "  edges  \n\n and\x0bvertical\x0ctabs \x00 <|endoftext|> it's \n",
]


def tokenize(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def tokenize_lowercase(text):
    return tokenize(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))


def generate_text(seed, n_words, consonants="bdfgklmnprst"):
    """Generate sentences of synthetic words. Texts with disjoint consonants share only stop words."""
    rng = random.Random(seed)

    def generate_word():
        if rng.random() < 0.35:
            return rng.choice(["the", "of", "and", "to", "in", "a", "is", "it"])
        return "".join(
            rng.choice(consonants) + rng.choice("aeiou")
            for _ in range(rng.randint(2, 3))
        )

    return " ".join(generate_word() + "." * (i % 11 == 10) for i in range(n_words))


def make_corpus(spark, texts, sources=("web",)):
    """Build a documents DataFrame with sequential ids from 0 and sources assigned round-robin."""
    rows = [
        (doc_id, text, "en", sources[doc_id % len(sources)], len(text or ""))
        for doc_id, text in enumerate(texts)
    ]
    return table(spark, DOCUMENT_SCHEMA, rows)


def make_docs_with_ids(spark, rows):
    """Build a documents DataFrame from (doc_id, text) pairs, with nulls in all other columns."""
    return table(
        spark,
        DOCUMENT_SCHEMA,
        [(doc_id, text, None, None, None) for doc_id, text in rows],
    )


def with_conflicting_columns(docs):
    return docs.selectExpr(
        "*", *(f"'own' AS `{name}`" for name in CONFLICTING_COLUMN_NAMES)
    )


def has_python_operator(plan):
    return bool(re.search("Python|Pandas|Arrow", plan))
