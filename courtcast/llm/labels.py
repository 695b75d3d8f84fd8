"""Sample labelled documents for classifier training."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, xxhash64

from courtcast.llm.corpus import TEXT
from courtcast.sources.scratch import materialize

# Hold out 20% of ids from training to evaluate classifier accuracy.
IS_HELD_OUT_EXPR = "coalesce(crc32(binary(string(doc_id))) % 5 = 0, true)"


def sample_training_data(
    docs: DataFrame, labels: DataFrame, label_cols: Sequence[str], max_rows: int
) -> DataFrame:
    """Sample up to `max_rows` distinct texts, averaging their 0/1 labels in each of `label_cols`.

    Label rows with a null id or label are ignored. The ids with the smallest hashes are selected, so the sample
    is deterministic, and `draw` provides a sort key. Only the sampled ids are broadcast; the corpus is not shuffled.
    """
    label_means = [
        avg(col(label_col).cast("double")).alias(label_col) for label_col in label_cols
    ]
    valid_labels = (
        labels.select("doc_id", *label_cols)
        .dropna()
        .groupBy("doc_id")
        .agg(*label_means)
    )
    valid_labels = materialize(valid_labels.withColumn("draw", xxhash64("doc_id")))
    # Prefilter to about twice the sample size so the final limit does not fetch a full sample from every partition.
    fraction = min(1.0, (2 * max_rows + 100) / max(valid_labels.count(), 1))
    sampled_labels = (
        valid_labels.filter(col("draw") / 2.0**64 + 0.5 <= fraction)
        .orderBy("draw")
        .limit(max_rows)
    )

    texts = docs.selectExpr("doc_id", f"{TEXT} AS text").join(
        broadcast(sampled_labels), "doc_id"
    )
    deduplicated = texts.groupBy("draw", *label_cols).agg(F.min("text").alias("text"))
    return materialize(
        deduplicated.groupBy("text").agg(F.min("draw").alias("draw"), *label_means)
    )
