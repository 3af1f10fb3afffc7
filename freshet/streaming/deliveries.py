"""Helpers for streaming a landing table in sub-batches until all available data is processed."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, xxhash64
from pyspark.sql.streaming import DataStreamWriter

from freshet.sources.tables import SCHEMAS

FILES_PER_BATCH = 100
SUB_BATCHES_PER_BATCH = 3


def stream_table(
    spark: SparkSession,
    data_dir: str,
    table: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream a landing table in place, reading at most ``files_per_batch`` files per micro-batch."""
    reader = spark.readStream.schema(SCHEMAS[table]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    # The file stream source rejects a single-file path, but this glob matches either a file or a directory.
    return reader.parquet(f"{data_dir}/{{{table}}}.parquet")


def for_each_sub_batch(
    stream_df: DataFrame, handler: Callable[[DataFrame], None], num_sub_batches: int = 1
) -> DataStreamWriter:
    """Return a writer that caches each micro-batch and calls ``handler`` on each of its sub-batches.

    A micro-batch contains at least one whole file. Splitting it into ``num_sub_batches`` by a hash
    of the first column allows a large file to be committed incrementally.
    """

    def process_batch(batch_df: DataFrame, _: int) -> None:
        batch_df.persist()
        try:
            for bucket in range(num_sub_batches):
                handler(
                    batch_df.filter(
                        pmod(xxhash64(batch_df.columns[0]), lit(num_sub_batches))
                        == bucket
                    )
                )
        finally:
            batch_df.unpersist()

    return stream_df.writeStream.foreachBatch(process_batch)


def run_available_now(writer: DataStreamWriter, checkpoint_dir: str) -> None:
    """Process all available files not yet committed in ``checkpoint_dir``, then stop the stream."""
    writer.option("checkpointLocation", checkpoint_dir).trigger(
        availableNow=True
    ).start().awaitTermination()
