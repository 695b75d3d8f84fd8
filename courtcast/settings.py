"""Competition calendar defaults and size limits that can be tuned per cluster."""

from pyspark.sql import SparkSession

TARGET_SEASON = 2018
TRAINING_SEASONS = range(2003, TARGET_SEASON)
BOX_SCORE_SEASONS = range(2003, TARGET_SEASON + 1)
BACKTEST_SEASONS = range(2014, TARGET_SEASON)
LAST_DAY = 154

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
HOT_KEY_ROWS = "spark.courtcast.hotKeyRows"
MAX_GROUP_ROWS = "spark.courtcast.maxGroupRows"
MIN_PARTITION_GAMES = "spark.courtcast.partitionGames"
MAX_FILTER_WORDS = "spark.courtcast.maxFilterWords"
MAX_BROADCAST_ROWS = "spark.courtcast.maxBroadcastRows"


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions."""
    return int(spark.conf.get(SHUFFLE_PARTITIONS))


def hot_key_rows(spark: SparkSession) -> int:
    """Return the hot key row threshold. Keys with fewer rows are not worth splitting across tasks."""
    return int(spark.conf.get(HOT_KEY_ROWS, "10000"))


def max_group_rows(spark: SparkSession) -> int:
    """Return the maximum games per league for a single task. Larger leagues use distributed fitting."""
    return int(spark.conf.get(MAX_GROUP_ROWS, "4000000"))


def min_partition_games(spark: SparkSession) -> int:
    """Return the minimum training games per partition, below which task scheduling overhead dominates."""
    return int(spark.conf.get(MIN_PARTITION_GAMES, "50000"))


def max_filter_words(spark: SparkSession) -> int:
    """Return the maximum Bloom filter size in 64-bit words. Each word is broadcast as one row."""
    return int(spark.conf.get(MAX_FILTER_WORDS, "1000000"))


def max_broadcast_rows(spark: SparkSession) -> int:
    """Return the maximum row count for broadcasting a team table, regardless of its size on disk."""
    return int(spark.conf.get(MAX_BROADCAST_ROWS, "500000"))
