"""Text statistics used by the quality rules. Every signal is computed over the full text."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import LongType, StructField, StructType

from visitcast.llm.batches import (
    HASH_MULTIPLIER,
    Batches,
    TokenizedTexts,
    chunks,
    distinct,
    releasing,
    split_words,
    count_values,
    rolling_hashes,
)
from visitcast.llm.documents import TEXT, WORD_PATTERN

REPEAT_WINDOW = 8

# Signals that count words matching a pattern. A plain word consists of letters, optionally joined by hyphens or
# apostrophes and surrounded by sentence punctuation.
_WORD_PATTERNS = {
    "n_plain_words": r"""^["'(\[¿¡«“‘]*[\pL\pM]+([-'’][\pL\pM]+)*["')\]»”’.,;:!?…]*$""",
    "n_short_words": r"^\pL{1,3}[.,;:!?]?$",
    "n_upper_words": r"^\PL*\p{Lu}{2}\P{Ll}*$",
    "n_sentence_ends": r"""[.!?。！？।]["')\]»”’]?$""",
}

SIGNALS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_distinct_words",
    "n_top_word",
    "n_stutters",
    *_WORD_PATTERNS,
)


def with_text_signals(docs: DataFrame, *, keep_text: bool = False) -> DataFrame:
    """Add all ``SIGNALS`` for a non-null ``text`` column without a shuffle. Drop the text unless ``keep_text`` is set.

    ``word_chars`` counts the code points in words and ``n_symbols`` the characters ``#*$%&|<>``. Lines without a word
    are ignored; ``n_dup_lines`` counts duplicates of an earlier line. ``n_repeat_words`` counts words in an 8-gram
    that occurs more than once in the text. ``n_stutters`` counts words equal to the preceding word.
    """
    drop_cols = [] if keep_text else [TEXT]

    @releasing
    def compute_signals(batches: Batches) -> Batches:
        for chunk in chunks(batches):
            counts = _count(chunk[TEXT])
            retained = chunk.drop_columns(drop_cols)
            yield pa.record_batch(
                [*retained.columns, *map(counts.get, SIGNALS)],
                [*retained.schema.names, *SIGNALS],
            )

    signal_fields = [StructField(name, LongType()) for name in SIGNALS]
    return docs.mapInArrow(
        compute_signals, StructType([*docs.drop(*drop_cols).schema, *signal_fields])
    )


def _count(texts: pa.Array) -> dict[str, np.ndarray]:
    words = split_words(texts)
    word_stats = {
        name: pc.match_substring_regex(words.vocabulary, pattern)
        for name, pattern in _WORD_PATTERNS.items()
    }
    word_stats["word_chars"] = pc.utf8_length(words.vocabulary)
    word_stats["n_symbols"] = pc.count_substring_regex(words.vocabulary, "[#*$%&|<>]")
    counts = {
        name: words.per_text(np.asarray(values)[words.codes])
        for name, values in word_stats.items()
    }

    text_word_keys = words.owners << 32 | words.codes
    distinct_keys, frequencies = count_values(text_word_keys)
    top_word_counts = np.zeros(len(texts), np.int64)
    np.maximum.at(top_word_counts, distinct_keys >> 32, frequencies)
    return {
        **counts,
        **_count_lines(texts),
        "n_words": words.per_text(),
        "n_repeat_words": words.per_text(_repeated_ngram_mask(words)),
        "n_distinct_words": np.bincount(distinct_keys >> 32, minlength=len(texts)),
        "n_top_word": top_word_counts,
        "n_stutters": words.per_text(np.diff(text_word_keys, prepend=-1) == 0),
    }


def _count_lines(texts: pa.Array) -> dict[str, np.ndarray]:
    lines = pc.split_pattern(texts, "\n")
    has_word = pc.match_substring_regex(lines.flatten(), WORD_PATTERN)
    text_indices = pc.list_parent_indices(lines).filter(has_word).to_numpy()
    codes = lines.flatten().filter(has_word).dictionary_encode().indices.to_numpy()
    line_counts = np.bincount(text_indices, minlength=len(texts))
    distinct_counts = np.bincount(
        distinct(text_indices << 32 | codes) >> 32, minlength=len(texts)
    )
    return {"n_lines": line_counts, "n_dup_lines": line_counts - distinct_counts}


def _repeated_ngram_mask(words: TokenizedTexts) -> np.ndarray:
    hashes = rolling_hashes(words.hashes(), REPEAT_WINDOW)
    starts = np.flatnonzero(
        words.owners[: len(hashes)] == words.owners[REPEAT_WINDOW - 1 :]
    )
    keys = hashes[starts] + words.owners[starts].astype(np.uint64) * HASH_MULTIPLIER
    order = np.argsort(keys)
    duplicate_indices = np.flatnonzero(np.diff(keys[order]) == 0)
    repeated_starts = starts[
        order[np.concatenate([duplicate_indices, duplicate_indices + 1])]
    ]
    mask = np.zeros(len(words.codes), bool)
    for offset in range(REPEAT_WINDOW):
        mask[repeated_starts + offset] = True
    return mask
