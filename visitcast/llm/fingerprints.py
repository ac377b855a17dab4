"""Document fingerprints based on FracMinHash sketches, using only Spark built-in functions.

A sketch keeps every word shingle hash in the lowest 1/``scale`` of the hash range. Unlike a MinHash signature, it grows
with the text, and a given shingle is kept either in all texts or in none. A collection's sketch is therefore the union
of its documents' sketches, and sketches can estimate both similarity and the containment of a short text in a long one.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_join,
    array_union,
    char_length,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    explode_outer,
    lit,
    lower,
    regexp_extract_all,
    shiftrightunsigned,
    size,
    sort_array,
    transform,
    try_divide,
    when,
    xxhash64,
)

from visitcast.llm.documents import DOC_ID, TEXT, bind, document_id, sanitize_text
from visitcast.operators.lookup import with_membership_flag
from visitcast.scratch import stage_to_parquet

_HASH_BITS = 63


@dataclass(frozen=True)
class Sketcher:
    """Builds sketches of lowercased ``shingle_words``-word shingles. Only sketches with equal settings are comparable."""

    shingle_words: int = 5
    scale: int = 8

    def sketch(self, text: Column) -> Column:
        """Return the retained shingle hashes, deduplicated and in ascending order.

        A text with fewer than ``shingle_words`` words forms a single shingle; a text with no words forms none.
        """

        def hash_shingles(word_hashes: Column) -> Column:
            n_shingles = size(word_hashes) - self.shingle_words + 1
            shingle_hashes = transform(
                F.slice(word_hashes, 1, n_shingles),
                lambda first_hash, i: _hash(
                    first_hash,
                    *(
                        word_hashes[i + offset]
                        for offset in range(1, self.shingle_words)
                    ),
                ),
            )
            return (
                when(n_shingles > 0, shingle_hashes)
                .when(size(word_hashes) > 0, array(_hash(word_hashes)))
                .otherwise(word_hashes)
            )

        word_hashes = transform(
            regexp_extract_all(lower(text), lit(r"\S+"), 0), lambda word: xxhash64(word)
        )
        return sort_array(
            array_distinct(self.rescale(bind(word_hashes, hash_shingles)))
        )

    def rescale(self, sketch: Column) -> Column:
        """Downsample a sketch built with a smaller scale to this scale."""
        return F.filter(
            sketch, lambda value: value <= ((1 << _HASH_BITS) - 1) // self.scale
        )


def merge(sketch: Column, other: Column) -> Column:
    """Return the sorted union of two sketches."""
    return sort_array(array_union(sketch, other))


def containment(sketch: Column, reference: Column) -> Column:
    """Estimate the fraction of a text's shingles that occur in the reference text; null if ``sketch`` is empty."""
    return try_divide(size(array_intersect(sketch, reference)), size(sketch))


def fingerprint(sketch: Column, text: Column) -> Column:
    """Format a sketch as hexadecimal hashes. If the sketch is empty, fall back to ``=`` and a hash of the text."""
    hex_hashes = array_join(transform(sketch, lambda value: F.hex(value)), " ")
    return when(size(sketch) > 0, hex_hashes).otherwise(
        concat(lit("="), F.hex(xxhash64(text)))
    )


def estimate_containment(
    docs_df: DataFrame, reference_df: DataFrame, sketcher: Sketcher = Sketcher()
) -> DataFrame:
    """Return each ``doc_id``'s sketch size (``n_hashes``) and its ``containment`` in all texts of ``reference_df``.

    The merged reference sketch is a DataFrame of hashes, so it can be any size. Containment is null for a text with an
    empty sketch. Rows that share an id are aggregated together, as are rows with a null id.
    """
    reference_hashes_df = reference_df.select(
        explode(sketcher.sketch(sanitize_text())).alias("hash")
    )
    doc_hashes_df = stage_to_parquet(
        docs_df.select(
            document_id(), explode_outer(sketcher.sketch(sanitize_text())).alias("hash")
        ),
        "hashes",
    )
    match_rate = try_divide(count_if("found"), count("hash"))
    flagged_df = with_membership_flag(
        doc_hashes_df, reference_hashes_df, ["hash"], "found"
    )
    return flagged_df.groupBy(DOC_ID).agg(
        count("hash").alias("n_hashes"), match_rate.alias("containment")
    )


def fingerprint_documents(
    docs_df: DataFrame, versions: Sequence[str] = (), sketcher: Sketcher = Sketcher()
) -> DataFrame:
    """Return ``doc_id``, ``n_chars`` and the full-text ``fingerprint`` for each input row, without a shuffle.

    For each name in ``versions``, the column ``<name>_text`` holds a text to compare with, such as a later crawl. It
    is returned with its ``<name>_fingerprint`` and with ``near_<name>``, the containment of the row's text in it.
    Equal fingerprints score 1; otherwise a text with an empty sketch scores 0.

    Null text is treated as empty. Duplicate rows and null ids get no special handling, and empty input returns no rows.
    """
    texts = [
        sanitize_text(column)
        for column in (TEXT, *(f"{name}_text" for name in versions))
    ]
    indices = range(len(texts))
    sketched_df = (
        docs_df.select(
            document_id(), *(text.alias(f"text_{i}") for i, text in enumerate(texts))
        )
        .withColumns(
            {f"sketch_{i}": sketcher.sketch(col(f"text_{i}")) for i in indices}
        )
        .withColumns(
            {
                f"print_{i}": fingerprint(col(f"sketch_{i}"), col(f"text_{i}"))
                for i in indices
            }
        )
    )
    columns = [
        DOC_ID,
        char_length("text_0").cast("bigint").alias("n_chars"),
        col("print_0").alias("fingerprint"),
    ]
    for i, name in enumerate(versions, 1):
        fingerprints_match = (col("print_0") == col(f"print_{i}")).cast("double")
        columns += [
            col(f"text_{i}").alias(f"{name}_text"),
            col(f"print_{i}").alias(f"{name}_fingerprint"),
            coalesce(
                containment(col("sketch_0"), col(f"sketch_{i}")), fingerprints_match
            ).alias(f"near_{name}"),
        ]
    return sketched_df.select(columns)


def _hash(*words: Column) -> Column:
    return shiftrightunsigned(xxhash64(*words), 64 - _HASH_BITS)
