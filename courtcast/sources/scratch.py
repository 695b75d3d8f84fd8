"""Intermediate tables in the cluster's shared checkpoint directory.

Lineage is truncated by writing to shared storage rather than executor-local disks, so losing an executor
reruns at most the current stage.
"""

import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar, copy_context

from pyspark.sql import DataFrame, SparkSession

from courtcast.session import is_local
from courtcast.sources import files
from courtcast.sources.bucket_table import BucketTable

CHECKPOINT_DIR = "spark.checkpoint.dir"

# Scratch directories created in the innermost `scratch_scope`.
_SCOPED_SCRATCH: ContextVar[list["Scratch"]] = ContextVar("made_in_scope")


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, falling back to a temporary one only in local mode."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_DIR, None)
    if sc.getCheckpointDir() is None:
        if not configured_dir and not is_local(spark):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR} to a folder that every executor can reach"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="courtcast-"))
    return configured_dir or sc.getCheckpointDir()


class Scratch:
    """A uniquely named temporary directory, deleted by `remove` or when its scope or the application ends."""

    def __init__(self, spark: SparkSession, label: str):
        app_id = spark.sparkContext.applicationId
        self._path = (
            f"{get_checkpoint_dir(spark)}/courtcast-{app_id}-{label}-{uuid.uuid4().hex}"
        )
        self._system, self._location = files.resolve(spark, self._path)
        self._system.mkdirs(self._location)
        self._system.deleteOnExit(self._location)
        _SCOPED_SCRATCH.get([]).append(self)

    def path(self, name: str) -> str:
        """Return the path of `name` in this directory."""
        return f"{self._path}/{name}"

    def write(
        self, rows: DataFrame, name: str = "rows", partition_by: str | None = None
    ) -> DataFrame:
        """Write `rows` to a new Parquet table in this directory and read them back."""
        writer = (
            rows.hint("rebalance", partition_by).write if partition_by else rows.write
        )
        writer.parquet(self.path(name), partitionBy=partition_by)
        return rows.sparkSession.read.schema(rows.schema).parquet(self.path(name))

    def remove(self) -> None:
        """Delete this directory. DataFrames that read from it become unusable."""
        self._system.delete(self._location, True)
        self._system.cancelDeleteOnExit(self._location)


@contextmanager
def scratch_scope() -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Delete the scratch directories created in a `with` block or decorated function when it exits.

    Yields a `materialize` function for results that must outlive the scope.
    """
    outer_context, scratch_dirs = copy_context(), []
    token = _SCOPED_SCRATCH.set(scratch_dirs)
    try:
        yield lambda rows: outer_context.copy().run(materialize, rows)
    finally:
        _SCOPED_SCRATCH.reset(token)
        for scratch in scratch_dirs:
            scratch.remove()


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path for temporary output that is needed only while the application runs."""
    return Scratch(spark, label).path(label)


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize `rows` as a Parquet table, so Spark can choose join strategies from its actual size."""
    return Scratch(rows.sparkSession, "table").write(rows)


def materialize_bucketed(
    rows: DataFrame, keys: Sequence[str], gather: bool = True
) -> DataFrame:
    """Materialize `rows` as a `BucketTable`, so joins on `keys` do not shuffle them."""
    return BucketTable(
        rows.sparkSession, scratch_path(rows.sparkSession, "buckets")
    ).publish(rows, keys, gather)


def pin(rows: DataFrame, eager: bool = True) -> DataFrame:
    """Write `rows` to a reliable checkpoint, preserving partitioning and ordering.

    If `eager` is false, the next action on the result writes the checkpoint, which saves a Spark job.
    """
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint(eager)
