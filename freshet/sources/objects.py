"""Read binary objects from a folder or bucket, sharded into subfolders so that tasks can list them in parallel."""

from collections.abc import Iterator

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import md5, substring

from freshet.sinks.files import Folder, to_arrow_uri

NUM_SHARDS = 256


def get_shard_prefix(object_name: Column) -> Column:
    """Return an object's shard subfolder: the first two hex digits of the MD5 hash of its name."""
    return substring(md5(object_name), 1, 2)


def list_objects(spark: SparkSession, folder: str) -> DataFrame:
    """List the ``object_name``, ``path`` and ``size_bytes`` of each non-empty object without opening it."""
    uri = to_arrow_uri(Folder(spark, folder))

    def list_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = FileSystem.from_uri(uri)
        for shard in (shard for batch in batches for shard in batch["id"].to_pylist()):
            objects = [
                {
                    "object_name": entry.base_name,
                    "path": entry.path,
                    "size_bytes": entry.size,
                }
                for entry in filesystem.get_file_info(
                    FileSelector(f"{root}/{shard:02x}", allow_not_found=True)
                )
                if entry.size and not entry.base_name.startswith(".")
            ]
            if objects:
                yield pa.RecordBatch.from_pylist(objects)

    return spark.range(NUM_SHARDS).mapInArrow(
        list_shards, "object_name string, path string, size_bytes bigint"
    )


def read_objects(spark: SparkSession, folder: str, batch_size: int = 64) -> DataFrame:
    """Return the object listing with a ``content`` column. Each task loads ``batch_size`` objects at a time."""
    uri = to_arrow_uri(Folder(spark, folder))
    objects_df = list_objects(spark, folder)

    def read_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, _ = FileSystem.from_uri(uri)

        def read_content(path: str) -> bytes:
            with filesystem.open_input_file(path) as stream:
                return stream.read()

        for chunk in (
            batch.slice(start, batch_size)
            for batch in batches
            for start in range(0, len(batch), batch_size)
        ):
            yield chunk.append_column(
                "content",
                pa.array(map(read_content, chunk["path"].to_pylist()), pa.binary()),
            )

    return objects_df.repartition("object_name").mapInArrow(
        read_batches, f"{objects_df.schema.toDDL()}, content binary"
    )
