"""A keyed Parquet table that supports streaming upserts."""

import json
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from courtcast.frames import create_local_df
from courtcast.sources import files


class UpsertTable:
    """A merge-on-read table in which the latest row for each key is the current one.

    Each micro-batch writes its changed rows to `changes/batch=N`, so write cost scales with the changes rather
    than the table size, and replaying a batch overwrites only its own directory. Every `snapshot_every` batches
    the current rows are compacted into `snapshots/batch=N`, so a reader never merges more than that many versions
    of a key. Directories older than the two latest snapshots are no longer read. A running stream deletes the ones
    it created; those left by earlier runs are listed by `superseded` for the storage retention policy to handle.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: list[str],
        schema: str,
        snapshot_every: int = 20,
    ):
        self.spark = spark
        self.path = path
        self.key = key
        self.schema = schema
        self.snapshot_every = snapshot_every
        self._columns = StructType.fromDDL(schema).names
        self._made: set[str] = set()

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "UpsertTable":
        """Open an existing table from the metadata stored at `path`, so any application can read it."""
        return cls(
            spark, path, **json.loads(files.read_text(spark, f"{path}/table.json"))
        )

    def upsert(self, updates_df: DataFrame, batch_id: int) -> None:
        """Write the rows changed by a micro-batch. `updates_df` must contain one row per key."""
        if batch_id == 0:
            metadata = json.dumps({"key": self.key, "schema": self.schema})
            files.write_text(self.spark, f"{self.path}/table.json", metadata)
        self._write(
            updates_df.selectExpr(*self._columns),
            f"{self.path}/changes/batch={batch_id}",
        )
        if (batch_id + 1) % self.snapshot_every == 0:
            snapshot_df = self._merge(last_snapshot=batch_id - 1, last_change=batch_id)
            self._write(snapshot_df, f"{self.path}/snapshots/batch={batch_id}")
            for directory in self._made.intersection(self.superseded()):
                fs, fs_path = files.resolve(self.spark, directory)
                fs.delete(fs_path, True)
                self._made.remove(directory)

    def read(
        self, before: float = float("inf"), keys: DataFrame | None = None
    ) -> DataFrame:
        """Return the current rows, or the table state `before` a given micro-batch, optionally filtered to `keys`."""
        return self._merge(last_snapshot=before - 1, last_change=before - 1, keys=keys)

    def superseded(self) -> list[str]:
        """List the directories no longer needed by readers or by a replay of the latest batch."""
        snapshot_ids = self._complete("snapshots", float("inf"))
        change_ids = (
            self._complete("changes", snapshot_ids[-2]) if len(snapshot_ids) > 1 else []
        )
        obsolete = {"snapshots": snapshot_ids[:-2], "changes": change_ids}
        return [
            f"{self.path}/{subdir}/batch={batch_id}"
            for subdir, ids in obsolete.items()
            for batch_id in ids
        ]

    def _write(self, df: DataFrame, directory: str) -> None:
        if not files.exists(self.spark, directory):
            self._made.add(directory)
        files.replace_table(df, directory)

    def _merge(
        self, last_snapshot: float, last_change: float, keys: DataFrame | None = None
    ) -> DataFrame:
        snapshot_ids = self._complete("snapshots", last_snapshot)[-1:]
        change_ids = [
            i
            for i in self._complete("changes", last_change)
            if i > max(snapshot_ids, default=-1)
        ]
        versions_df = self._scan("snapshots", snapshot_ids).unionByName(
            self._scan("changes", change_ids)
        )
        if keys is not None:
            versions_df = versions_df.join(keys, self.key, "left_semi").select(
                versions_df.columns
            )
        if len(snapshot_ids) + len(change_ids) <= 1:
            return versions_df.drop("batch")
        value_columns = ", ".join(
            name for name in self._columns if name not in self.key
        )
        latest_df = versions_df.groupBy(*self.key).agg(
            expr(f"max_by(struct({value_columns}), batch) AS newest")
        )
        return latest_df.select(*self.key, "newest.*").selectExpr(*self._columns)

    def _complete(self, subdir: str, max_batch_id: float) -> list[int]:
        markers = files.glob(self.spark, f"{self.path}/{subdir}/batch=*/_SUCCESS")
        batch_ids = (
            int(re.search(r"batch=(\d+)/_SUCCESS$", marker).group(1))
            for marker in markers
        )
        return sorted(batch_id for batch_id in batch_ids if batch_id <= max_batch_id)

    def _scan(self, subdir: str, batch_ids: list[int]) -> DataFrame:
        schema = f"{self.schema}, batch bigint"
        if not batch_ids:
            return create_local_df(self.spark, [], schema)
        reader = self.spark.read.schema(schema).option(
            "basePath", f"{self.path}/{subdir}"
        )
        return reader.parquet(
            *[f"{self.path}/{subdir}/batch={batch_id}" for batch_id in batch_ids]
        )
