"""A bucketed Parquet table that can be joined on its bucket keys without being shuffled.

Spark only reads bucketing metadata from the catalog. The bucket spec is therefore stored alongside the data files,
and readers register a short-lived catalog entry from it to obtain a DataFrame. No metastore is needed.
"""

import json
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from courtcast.settings import shuffle_partitions
from courtcast.sources import files

_LAYOUT_FILE = "_LAYOUT"


class BucketTable:
    """A versioned, bucketed table at `path`. A version is committed by writing its layout file after its data.

    Readers always get a complete snapshot, which stays valid while a newer version is published. Each version also
    records the `definition` used to build it, such as the feature rules.
    """

    def __init__(
        self, spark: SparkSession, path: str, definition: Mapping | None = None
    ):
        self.spark = spark
        self.path = path
        self.definition = dict(definition or {})

    def publish(
        self, df: DataFrame, keys: Sequence[str], repartition: bool = True
    ) -> DataFrame:
        """Write `df` as a new version, bucketed by `keys` with one bucket per shuffle partition, and read it back.

        With `repartition`, shuffle first to write one file per bucket. This is unnecessary when each input
        partition contains only a few keys.
        """
        version_path = files.new_version_path(self.path)
        num_buckets = shuffle_partitions(self.spark)
        with self._catalog_entry() as table_name:
            writer = (df.repartition(num_buckets, *keys) if repartition else df).write
            writer.bucketBy(num_buckets, *keys).sortBy(*keys).saveAsTable(
                table_name, format="parquet", path=version_path
            )
        layout = {
            "columns": df.schema.toNullable().toDDL(),
            "keys": ", ".join(keys),
            "buckets": num_buckets,
        }
        files.write_text_atomically(
            self.spark,
            f"{version_path}/{_LAYOUT_FILE}",
            json.dumps(layout | {"definition": self.definition}),
        )
        return self._open(version_path)

    def read(self) -> DataFrame:
        """Read the latest committed version. Raise if none exists or it was built with a different definition."""
        if not (
            layout_paths := files.glob(self.spark, f"{self.path}/v*/{_LAYOUT_FILE}")
        ):
            raise FileNotFoundError(
                f"{self.path} holds no finished table; store one first"
            )
        return self._open(layout_paths[-1].removesuffix(f"/{_LAYOUT_FILE}"))

    def _open(self, version_path: str) -> DataFrame:
        layout = json.loads(
            files.read_text(self.spark, f"{version_path}/{_LAYOUT_FILE}")
        )
        if layout["definition"] != self.definition:
            raise ValueError(
                f"{version_path} was built with {layout['definition']}, not with {self.definition}"
            )
        ddl_template = "({columns}) USING parquet CLUSTERED BY ({keys}) SORTED BY ({keys}) INTO {buckets} BUCKETS"
        with self._catalog_entry() as table_name:
            self.spark.sql(
                f"CREATE TABLE {table_name} {ddl_template.format_map(layout)} LOCATION {{path}}",
                path=version_path,
            )
            return self.spark.table(table_name)

    @contextmanager
    def _catalog_entry(self) -> Iterator[str]:
        """Yield a unique table name and drop the table on exit. The table is external, so its files are preserved."""
        table_name = f"courtcast_{uuid.uuid4().hex}"
        try:
            yield table_name
        finally:
            self.spark.sql(f"DROP TABLE IF EXISTS {table_name}")
