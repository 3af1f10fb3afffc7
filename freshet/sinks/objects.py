"""Write one binary object per row, which none of Spark's file formats support."""

from collections.abc import Iterator
from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, sha2

from freshet.sinks.files import Folder, to_arrow_uri
from freshet.sources.objects import get_shard_prefix
from freshet.workspace import materialize


def write_objects(
    objects: DataFrame, folder: str, content_type: str = "application/octet-stream"
) -> DataFrame:
    """Write each row's ``content`` under its unique ``object_name`` in its shard of ``folder``, overwriting.

    Each object is written to a hidden temporary file and then moved into place, so readers never see a
    partial object and task retries are idempotent. Once all are written, returns the rows with
    ``content`` replaced by its ``sha256``. Object stores keep ``content_type`` as metadata.
    """
    uri = to_arrow_uri(Folder(objects.sparkSession, folder))

    def write_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = FileSystem.from_uri(uri)
        created_shards = set()
        for batch in batches:
            for name, shard, content in zip(
                batch["object_name"].to_pylist(), batch["shard"], batch["content"]
            ):
                if "/" in name or name.startswith("."):
                    raise ValueError(f"{name!r} is not a plain object name.")
                if shard not in created_shards:
                    fs.create_dir(f"{root}/{shard}")
                    created_shards.add(shard)
                temp_path = f"{root}/{shard}/.{uuid4().hex}"
                with fs.open_output_stream(
                    temp_path, None, metadata={"Content-Type": content_type}
                ) as stream:
                    stream.write(content.as_buffer())
                fs.move(temp_path, f"{root}/{shard}/{name}")
            yield batch.drop_columns(["content"])

    hash_columns = {
        "shard": get_shard_prefix(col("object_name")),
        "sha256": sha2("content", 256),
    }
    hashed_df = objects.hint("rebalance").withColumns(hash_columns)
    return materialize(
        hashed_df.mapInArrow(write_batches, hashed_df.drop("content").schema)
    )
