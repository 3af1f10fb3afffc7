"""Named Parquet tables with atomic commits.

Overwriting a Parquet folder in place loses the table if the job fails midway. Instead, every write
goes to a new folder under ``data/``, and a small numbered manifest under ``revisions/`` lists the
folders that make up each table. Readers see only the folders in a manifest, so renaming the
manifest into place commits the change atomically.
"""

import json
from bisect import bisect_left
from collections import Counter
from collections.abc import Callable, Collection
from copy import deepcopy
from typing import TypeVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from freshet.sinks.files import Folder, ScratchFolder
from freshet.workspace import new_scratch_path

Result = TypeVar("Result")
# A per-row partition expression, or one literal value for all rows. Values must be valid in a folder name.
PartitionExpr = Column | str
_PARTITION_COLUMN = "_part"
# Path marker for a compacted folder, followed by the number of a revision that already contained all its rows.
_AS_OF_MARKER = "/as-of-"


class Revision:
    """A snapshot of a store's tables as of one commit. Revision 0 is the empty store."""

    def __init__(self, store: "Store", number: int, contents: dict):
        self.store = store
        self.number = number
        self.contents = contents

    @property
    def notes(self) -> dict:
        """Small metadata values, such as job checkpoints, that are committed together with the tables."""
        return self.contents["notes"]

    def has(self, table: str) -> bool:
        return table in self.contents["tables"]

    def schema(self, table: str) -> StructType:
        if not self.has(table):
            raise KeyError(f"{self.store.folder.uri} has no table {table!r}.")
        return StructType.fromJson(self.contents["tables"][table]["schema"])

    def folders(
        self,
        table: str,
        partitions: Collection[str] | None = None,
        after: "Revision | None" = None,
    ) -> list[str]:
        """List a table's data folders, optionally limited to ``partitions`` or to data written ``after`` a revision."""
        folders = self.contents["tables"][table]["folders"] if self.has(table) else []
        if after:
            previous_folders = set(after.folders(table))
            folders = [
                folder
                for folder in folders
                if folder not in previous_folders
                and not _is_compacted_copy(folder, after)
            ]
        return [
            folder
            for folder in folders
            if partitions is None or _parse_partition_value(folder) in partitions
        ]

    def parts(self, table: str) -> set[str]:
        """Return a table's partition values, such as months."""
        return {_parse_partition_value(folder) for folder in self.folders(table)}

    def read(
        self,
        table: str,
        partitions: Collection[str] | None = None,
        after: "Revision | None" = None,
    ) -> DataFrame:
        """Read a table, optionally limited to ``partitions`` or to data written ``after`` a revision."""
        return self._scan(table, self.folders(table, partitions, after))

    def rewound(self, table: str, as_of: "Revision") -> "Revision":
        """Return a view of an append-only table at the earlier revision ``as_of``, backed by its current folders."""
        newer_folders = set(self.folders(table, after=as_of))
        folders = [
            folder for folder in self.folders(table) if folder not in newer_folders
        ]
        tables = {table: self.contents["tables"][table] | {"folders": folders}}
        return Revision(self.store, as_of.number, as_of.contents | {"tables": tables})

    def _scan(self, table: str, folders: Collection[str]) -> DataFrame:
        paths = [self.store.folder.path(f"data/{folder}") for folder in folders]
        return self.store.spark.read.schema(self.schema(table)).parquet(*paths)


class Transaction(Revision):
    """An uncommitted revision. It reads its own writes, which are invisible to other readers until commit."""

    def __init__(self, base: Revision):
        super().__init__(base.store, base.number + 1, deepcopy(base.contents))
        self.base = base
        self._data = ScratchFolder(self.store.spark, self.store.folder.path("data"))

    def replace(
        self, table: str, df: DataFrame, partition_by: PartitionExpr | None = None
    ) -> None:
        """Create a table, or overwrite its data and schema."""
        self._list(table, df.schema, self._write(df, partition_by, cluster=True))

    def append(
        self, table: str, df: DataFrame, partition_by: PartitionExpr | None = None
    ) -> None:
        """Append rows to a table, creating it if needed. Existing files are not rewritten."""
        self._check_schema(table, df)
        self._list(
            table,
            df.schema,
            self.folders(table) + self._write(df, partition_by, cluster=False),
        )

    def log(
        self,
        table: str,
        df: DataFrame,
        partition_by: Column | None = None,
        max_folders: int = 32,
    ) -> DataFrame:
        """Append to a table that grows on every run, compact it as needed, and return the rows this transaction added."""
        self.append(table, df, partition_by)
        self.compact(
            table,
            self.base,
            self.rewound(table, self.base).folders(table),
            partition_by,
            max_folders,
        )
        return self.read(table, after=self.base)

    def compact(
        self,
        table: str,
        as_of: Revision,
        folders: Collection[str],
        partition_by: Column | None,
        max_folders: int,
    ) -> None:
        """Compact the given ``folders`` in each partition that has more than ``max_folders`` of them. Rows are unchanged.

        All their rows must have been written by revision ``as_of``. Reads ``after`` that or a later revision skip them.
        """
        folder_counts = Counter(map(_parse_partition_value, folders))
        if folders_to_compact := {
            folder
            for folder in folders
            if folder_counts[_parse_partition_value(folder)] > max_folders
        }:
            df = self._scan(table, sorted(folders_to_compact))
            compacted_folders = self._write(
                df,
                partition_by,
                cluster=True,
                subfolder=f"{_AS_OF_MARKER}{as_of.number}",
            )
            retained_folders = [
                folder
                for folder in self.folders(table)
                if folder not in folders_to_compact
            ]
            self._list(table, self.schema(table), compacted_folders + retained_folders)

    def replace_parts(
        self,
        table: str,
        df: DataFrame,
        partition_by: PartitionExpr,
        partitions: Collection[str],
    ) -> None:
        """Overwrite ``partitions`` with ``df``, dropping any that receive no rows. Other files are not rewritten."""
        self._check_schema(table, df)
        if "" in self.parts(table):
            raise ValueError(f"{table!r} is not stored in parts.")
        retained_folders = [
            folder
            for folder in self.folders(table)
            if _parse_partition_value(folder) not in partitions
        ]
        self._list(
            table,
            df.schema,
            retained_folders + self._write(df, partition_by, cluster=True),
        )

    def redefine(self, table: str, schema: StructType) -> None:
        """Change a table's schema without rewriting its data. New columns are null for existing rows."""
        self._list(table, schema, self.folders(table))

    def drop(self, table: str) -> None:
        self.contents["tables"].pop(table, None)

    def publish(self, commutes: "Commutes | None") -> bool:
        """Commit this transaction as the latest revision. Return False if it conflicts with a concurrent commit."""
        while self.contents != self.base.contents and not self._take_number():
            latest_revision = self.store.latest()
            if commutes is None or not commutes(self, latest_revision):
                return False
            self._rebase(latest_revision)
        return True

    def discard(self) -> None:
        """Delete the folders written by this transaction."""
        self._data.discard()

    def _take_number(self) -> bool:
        folder = self.store.folder
        revision_path = f"revisions/{self.number}"
        if folder.exists(revision_path):
            return False
        staging_name = self._data.new_name()
        self._data.write_text(
            f"{staging_name}/tables.json",
            json.dumps(self.contents | {"writer": staging_name}),
        )
        folder.make("revisions")
        # A rename never overwrites an existing folder, so the first writer's manifest wins.
        folder.rename(f"data/{staging_name}", revision_path)
        return self.store.revision(self.number).contents["writer"] == staging_name

    def _rebase(self, new_base: Revision) -> None:
        """Reapply this transaction's appends on top of ``new_base``."""
        pending_appends = {
            table: (
                self.schema(table),
                self.folders(table)[len(self.base.folders(table)) :],
            )
            for table in self.contents["tables"]
        }
        self.base, self.number, self.contents = (
            new_base,
            new_base.number + 1,
            deepcopy(new_base.contents),
        )
        for table, (schema, folders) in pending_appends.items():
            self._list(table, schema, self.folders(table) + folders)

    def _check_schema(self, table: str, df: DataFrame) -> None:
        if (
            self.has(table)
            and df.schema.simpleString() != self.schema(table).simpleString()
        ):
            raise ValueError(
                f"{table!r} is {self.schema(table).simpleString()}, not {df.schema.simpleString()}."
            )

    def _list(self, table: str, schema: StructType, folders: list[str]) -> None:
        self.contents["tables"][table] = {
            "schema": schema.jsonValue(),
            "folders": folders,
        }

    def _write(
        self,
        df: DataFrame,
        partition_by: PartitionExpr | None,
        cluster: bool,
        subfolder: str = "",
    ) -> list[str]:
        output_dir = self._data.new_name() + subfolder
        if partition_by is None:
            df.write.parquet(self._data.path(output_dir))
            return [output_dir]
        partitioned_df = df.withColumn(_PARTITION_COLUMN, lit(partition_by))
        if cluster and isinstance(partition_by, Column):
            # Rebalance so that each small partition becomes one file and large ones are split across tasks.
            partitioned_df = partitioned_df.hint("rebalance", _PARTITION_COLUMN)
        partitioned_df.write.partitionBy(_PARTITION_COLUMN).parquet(
            self._data.path(output_dir)
        )
        return [
            f"{output_dir}/{name}"
            for name in sorted(self._data.names_in(output_dir))
            if name.startswith(f"{_PARTITION_COLUMN}=")
        ]


# Checks whether a transaction's appends are still valid on top of a newer revision.
CommutativityCheck = Callable[[Transaction, Revision], bool]


class Store:
    """A folder of named tables. Concurrent writers are supported if the file system has atomic renames."""

    def __init__(
        self, spark: SparkSession, path: str | None = None, max_attempts: int = 20
    ):
        """Open the store at ``path``, or create one in the session's shared folder.

        An update fails after ``max_attempts`` commit conflicts.
        """
        self.spark = spark
        self._max_attempts = max_attempts
        self.folder = Folder(spark, path or new_scratch_path(spark, "store"))

    def latest(self) -> Revision:
        def is_unused(number: int) -> bool:
            return not self.folder.exists(f"revisions/{number}")

        # Revision numbers are contiguous, so an exponential search finds the latest without a directory listing.
        upper_bound = 1
        while not is_unused(upper_bound):
            upper_bound *= 2
        return self.revision(
            bisect_left(range(1, upper_bound), True, lo=upper_bound // 2, key=is_unused)
        )

    def revision(self, number: int) -> Revision:
        if number == 0:
            return Revision(self, 0, {"tables": {}, "notes": {}})
        return Revision(
            self,
            number,
            json.loads(self.folder.read_text(f"revisions/{number}/tables.json")),
        )

    def read(self, table: str) -> DataFrame:
        return self.latest().read(table)

    def replace(self, table: str, df: DataFrame) -> DataFrame:
        """Overwrite a table's data and schema with ``df``, and return the stored table."""
        self.update(lambda txn: txn.replace(table, df))
        return self.read(table)

    def superseded_folders(self, keep_revisions: int) -> list[str]:
        """List the folders referenced only by revisions older than the last ``keep_revisions``.

        The store never deletes committed data, because readers may still be using it. A retention
        job can delete the folders returned here.
        """
        revisions = [
            self.revision(number) for number in range(1, self.latest().number + 1)
        ]
        folders_by_revision = [
            {
                folder
                for table in revision.contents["tables"]
                for folder in revision.folders(table)
            }
            for revision in revisions
        ]
        superseded = (
            set()
            .union(*folders_by_revision)
            .difference(*folders_by_revision[-max(keep_revisions, 1) :])
        )
        return [self.folder.path(f"data/{folder}") for folder in sorted(superseded)]

    def update(
        self,
        operation: Callable[[Transaction], Result],
        commutes: CommutativityCheck | None = None,
    ) -> Result:
        """Run ``operation`` in a transaction and commit its writes atomically.

        If another writer commits first, ``operation`` is retried on top of that writer's revision.
        An append-only operation is rebased instead of rerun if ``commutes`` accepts the newer revision.
        """
        for _ in range(self._max_attempts):
            txn = Transaction(self.latest())
            try:
                result = operation(txn)
            except Exception:
                txn.discard()
                raise
            if txn.publish(commutes):
                return result
            txn.discard()
        raise RuntimeError(
            f"Other writers of {self.folder.uri} got ahead {self._max_attempts} times in a row."
        )


def _parse_partition_value(folder: str) -> str:
    return folder.partition(f"/{_PARTITION_COLUMN}=")[2]


def _is_compacted_copy(folder: str, revision: Revision) -> bool:
    """Return whether ``folder`` is a compacted copy of rows already present in ``revision``."""
    as_of = folder.partition(_AS_OF_MARKER)[2].partition("/")[0]
    return bool(as_of) and int(as_of) <= revision.number
