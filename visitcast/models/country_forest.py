"""A random forest that predicts a session's country from its city and region.

The forest is trained on votes (session counts per place and country) rather than individual sessions, so its cost
scales with the number of places. Spark limits tree depth to 30, which could isolate at most 30 one-hot encoded cities.
City and region codes are therefore binary encoded, which lets a tree isolate any place in a few splits.

A fully grown tree has one leaf per place, and Spark stores a count per country in every node. To keep each forest
within memory, places are hash-partitioned across as many forests as needed. Each place is used for training and
prediction in exactly one forest.
"""

import math
from functools import reduce

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import IndexToString, StringIndexer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_max, col, expr, least, lit, pmod, xxhash64

from visitcast.columns import UNKNOWN_LOCATION
from visitcast.concurrency import map_concurrently
from visitcast.models.boosting import partitions_for
from visitcast.operators.encoding import fit_with_unknown_level
from visitcast.operators.geography import PLACE, has_place
from visitcast.scratch import checkpoint

# Split each vote into at most this many rows so that bootstrap sampling rarely drops a high-traffic place.
_SPLITS_PER_VOTE = 8
_MAX_DEPTH = 30
_MIN_PARTITIONS = 4
_MAX_CONCURRENT_FORESTS = 2


def forest_verdicts(
    votes: DataFrame, trees: int = 10, places_per_forest: int = 4_000, seed: int = 42
) -> DataFrame:
    """Predict ``expected_country`` for each place, with its probability as ``confidence``."""
    votes = checkpoint(votes)
    num_forests = math.ceil(votes.select(*PLACE).distinct().count() / places_per_forest)
    bucket_col = pmod(xxhash64(*PLACE), lit(max(num_forests, 1)))
    row_counts = dict(votes.groupBy(bucket_col).count().collect())

    def predict_bucket(bucket: int) -> DataFrame:
        return checkpoint(
            _fit_and_predict(
                votes.filter(bucket_col == bucket), row_counts[bucket], trees, seed
            )
        )

    empty_df = votes.selectExpr(
        *PLACE, "country AS expected_country", "1D AS confidence"
    ).filter("false")
    return reduce(
        DataFrame.union,
        map_concurrently(
            votes.sparkSession, predict_bucket, row_counts, _MAX_CONCURRENT_FORESTS
        ),
        empty_df,
    )


def _fit_and_predict(
    votes: DataFrame, num_rows: int, trees: int, seed: int
) -> DataFrame:
    # The extra class for unseen labels allows training even when all votes are for a single country.
    indexer = StringIndexer(
        inputCol="country",
        outputCol="label",
        stringOrderType="alphabetAsc",
        handleInvalid="keep",
    )
    indexer_model = indexer.fit(votes)
    num_partitions = max(
        _MIN_PARTITIONS,
        partitions_for(num_rows, votes.sparkSession.sparkContext.defaultParallelism),
    )
    examples = checkpoint(
        _split_and_partition_votes(
            _with_features(indexer_model.transform(votes)), num_partitions
        )
    )
    forest = RandomForestClassifier(
        weightCol="weight",
        numTrees=trees,
        maxDepth=_MAX_DEPTH,
        maxBins=2,
        impurity="entropy",
        featureSubsetStrategy="all",
        cacheNodeIds=True,
        seed=seed,
    ).fit(examples)
    places = examples.filter(has_place()).select(*PLACE, "features").distinct()
    label_decoder = IndexToString(
        inputCol="prediction", outputCol="expected_country", labels=indexer_model.labels
    )
    confidence = least(array_max(vector_to_array(col("probability"))), lit(1.0)).alias(
        "confidence"
    )
    return label_decoder.transform(forest.transform(places)).select(
        *PLACE, "expected_country", confidence
    )


def _with_features(votes: DataFrame) -> DataFrame:
    """Add a ``features`` vector of the binary-encoded city and region codes."""
    code_columns = [f"{name}_code" for name in PLACE]
    unencoded = votes.withColumns(dict(zip(code_columns, map(col, PLACE))))
    dictionary = fit_with_unknown_level(unencoded, code_columns, UNKNOWN_LOCATION)
    max_codes = dict(dictionary.entries.groupBy("column_name").max("code").collect())
    bits = [
        f"double(getbit({column}, {bit}))"
        for column in code_columns
        for bit in range(max_codes[column].bit_length() or 1)
    ]
    return dictionary.encode(unencoded).withColumn(
        "features", array_to_vector(expr(f"array({', '.join(bits)})"))
    )


def _split_and_partition_votes(votes: DataFrame, num_partitions: int) -> DataFrame:
    """Split each vote into rows of equal ``weight``, partitioned and sorted for reproducible bootstrap sampling."""
    num_splits_sql = f"least(sessions, {_SPLITS_PER_VOTE})"
    exploded = votes.selectExpr(
        "*",
        f"explode(sequence(1, {num_splits_sql})) AS share",
        f"sessions / {num_splits_sql} AS weight",
    )
    key_columns = [*PLACE, "country", "share"]
    return exploded.repartition(num_partitions, *key_columns).sortWithinPartitions(
        *key_columns
    )
