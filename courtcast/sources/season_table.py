"""A Parquet table partitioned by season, with each partition overwritten and committed independently."""

import json
import re
from collections.abc import Collection, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from courtcast.frames import create_local_df
from courtcast.session import run_concurrently
from courtcast.sources import files
from courtcast.sources.scratch import pin


class SeasonTable:
    """Season partitions under `path`. A partition is committed only once it has a `_SUCCESS` marker.

    The marker is written after the data and removed when the partition is overwritten, so an interrupted run
    leaves each season either complete or uncommitted. Each partition also stores the `definition`, such as
    rules and settings, used to build it.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        definition: Mapping | None = None,
    ):
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema)
        self.definition = json.dumps(definition, sort_keys=True)

    def finished(self) -> set[int]:
        """Return the committed seasons."""
        markers = files.glob(self.spark, f"{self.path}/season=*/_SUCCESS")
        return {
            int(re.search(r"season=(-?\d+)/_SUCCESS$", marker).group(1))
            for marker in markers
        }

    def outdated(self) -> set[int]:
        """Return the committed seasons whose stored definition is missing or differs from the current one."""

        def is_current(season: int) -> bool:
            path = f"{self._folder(season)}/_DEFINITION"
            return (
                files.exists(self.spark, path)
                and files.read_text(self.spark, path) == self.definition
            )

        return {season for season in self.finished() if not is_current(season)}

    def replace(
        self,
        rows: DataFrame,
        seasons: Collection[int] = (),
        input_seasons: set[int] | None = None,
    ) -> None:
        """Overwrite the season partitions present in `rows`, and truncate any others listed in `seasons`.

        Passing the exact set of seasons in `rows` as `input_seasons` avoids a shuffle and a checkpoint.
        """
        rows = rows.selectExpr(*self.schema.names)
        if input_seasons is None:
            rows = pin(rows.hint("rebalance", "season"))
            input_seasons = {
                row.season for row in rows.select("season").distinct().collect()
            }
        writer = rows.write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.partitionBy("season").parquet(self.path)

        def commit_season(season: int) -> None:
            if season not in input_seasons:
                files.replace_table(self._empty().drop("season"), self._folder(season))
            files.write_text(
                self.spark, f"{self._folder(season)}/_DEFINITION", self.definition
            )
            files.write_text(self.spark, f"{self._folder(season)}/_SUCCESS")

        run_concurrently(
            self.spark,
            [partial(commit_season, season) for season in input_seasons | set(seasons)],
        )

    def read(self) -> DataFrame:
        """Read all committed season partitions."""
        partition_paths = [self._folder(season) for season in sorted(self.finished())]
        if not partition_paths:
            return self._empty()
        df = (
            self.spark.read.schema(self.schema)
            .option("basePath", self.path)
            .parquet(*partition_paths)
        )
        return df.selectExpr(*self.schema.names)

    def _empty(self) -> DataFrame:
        return create_local_df(self.spark, [], self.schema)

    def _folder(self, season: int) -> str:
        return f"{self.path}/season={season}"
