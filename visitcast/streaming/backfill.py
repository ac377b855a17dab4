"""Bringing a new stream up to date with a table that already exists."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, xxhash64

from visitcast.columns import HITS_PAYLOAD, VISIT_START_TIME, VISITOR_ID
from visitcast.sources.folders import exists, make_dirs, move
from visitcast.streaming.jobs import FileSource, TableStream

StreamFactory = Callable[[SparkSession, FileSource, str], TableStream]


def backfill(
    history_df: DataFrame,
    stream_factory: StreamFactory,
    location: str,
    num_chunks: int = 3,
) -> DataFrame:
    """Replay ``history_df`` through ``<location>/inbox`` in chunks, and return the stream's output table.

    The stream processes each chunk, stops, and resumes from its checkpoint for the next, so no single run has to
    process the full history. It can then be started on the same input directory to process live files.
    """
    spark = history_df.sparkSession
    staging_dir = f"{location}/backfill"
    source = FileSource(f"{location}/inbox")
    chunk_col = pmod(xxhash64(VISITOR_ID, VISIT_START_TIME), lit(num_chunks))
    history_df.drop(HITS_PAYLOAD).withColumn("wave", chunk_col).write.partitionBy(
        "wave"
    ).parquet(staging_dir)

    make_dirs(spark, source.path)
    stream = stream_factory(spark, source, location)
    for chunk_id in range(num_chunks):
        if exists(spark, f"{staging_dir}/wave={chunk_id}"):
            move(
                spark,
                f"{staging_dir}/wave={chunk_id}",
                f"{source.path}/backfill-{chunk_id}",
            )
        stream.catch_up()
    return stream.read_table()
