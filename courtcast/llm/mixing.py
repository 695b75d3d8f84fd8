"""Mix sources to target weights using full epochs followed by a weighted sample without replacement.

Sampling follows Efraimidis and Spirakis (2006). Each document gets an exponentially distributed key divided by
its quality weight. Each source's documents are then selected in key order until their total size meets its budget.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    coalesce,
    col,
    expr,
    least,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    split,
    try_divide,
    when,
)

from courtcast.frames import create_local_df
from courtcast.llm.corpus import (
    IDENTITY_COLUMNS,
    TEXT,
    build_identity_columns,
    select_documents,
    workspace,
)
from courtcast.llm.prefix_sums import with_prefix_sum, with_rank
from courtcast.operators.skew import skew_join
from courtcast.sources.scratch import materialize

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# Lowercase or caseless letters, whitespace and common prose punctuation.
_PROSE_PATTERN = r"""[a-z\s.,;:?'"\-\p{Ll}\p{Lo}\p{Lm}\p{M}\p{Pi}\p{Pf}，。、]+"""
# A text with 10% non-prose characters keeps less than half of its weight.
_PROSE_EXPONENT = 8
# Natural text has more distinct words than its word count raised to this power.
_DIVERSITY_EXPONENT = 0.7
_FULL_WEIGHT_WORDS = 50
_MIN_QUALITY = 1e-12
# Non-null source key that sorts by code point, with the null source last.
_SOURCE_KEY_EXPR = (
    "struct(isnull(source) AS unnamed, coalesce(string(source), '') AS name) AS origin"
)


@dataclass(frozen=True)
class Mixture:
    """Settings for a mix of `share` times the corpus word count, with at most `max_epochs` copies per document.

    `weights` maps source names, or None, to weights; unlisted sources get zero. A sequence is assigned cyclically
    to the sources in name order, null last. Any budget a source cannot fill is redistributed to the others by weight.

    `quality` is a SQL expression for each document's sampling weight, such as a classifier's score. It defaults
    to the result of `score_prose_quality`.
    """

    weights: Mapping[str | None, float] | Sequence[float] = (1.0,)
    share: float = 1.0
    max_epochs: int = 1
    quality: str | None = None
    seed: int = 0

    def __post_init__(self):
        values = list(
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not values or min(*values, self.share, self.max_epochs) < 0:
            raise ValueError(
                f"need at least one weight, and no negative weight, share or epochs: {self}"
            )


def plan_mixture(docs: DataFrame, mixture: Mixture) -> DataFrame:
    """Return `doc_id`, `size`, `source_size`, `target`, `taken`, `quality` and `copies` for every row.

    `docs` must have a `source` column. Sizes count words separated by ASCII whitespace. Documents are never
    truncated, so a source misses its target by at most half a document. Documents with no words, including null
    texts, are never selected. Null sources are treated as a single source. Documents with a null, NaN or
    non-positive quality are sampled last. Duplicate rows count separately. Sampling keys are document hashes, so
    the plan is deterministic. Empty input returns an empty result.
    """
    return _build_sampling_plan(docs, mixture).selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "quality",
        "copies",
    )


def mix_sources(docs: DataFrame, mixture: Mixture) -> DataFrame:
    """Return the mixed dataset, repeating each full row as many times as `plan_mixture` specifies."""
    plan = _build_sampling_plan(docs, mixture)
    return select_documents(docs, plan, plan, "source")


def score_prose_quality(text: Column, words: Column) -> Column:
    """Compute a heuristic quality score from 0 to 1, given a non-null text and its array of words.

    The score needs no labels. It penalizes digits, symbols, capitals, repeated words, repeated lines and short texts.
    """
    n_words = F.size(words)
    lines = array_remove(split(text, "\n"), "")
    prose_ratio = 1 - try_divide(
        length(regexp_replace(text, _PROSE_PATTERN, "")), length(text)
    )
    word_diversity = least(
        try_divide(F.size(array_distinct(words)), n_words**_DIVERSITY_EXPONENT), lit(1)
    )
    distinct_line_ratio = try_divide(F.size(array_distinct(lines)), F.size(lines))
    length_factor = least(n_words / _FULL_WEIGHT_WORDS, lit(1))
    return coalesce(
        prose_ratio**_PROSE_EXPONENT
        * word_diversity
        * distinct_line_ratio
        * length_factor,
        lit(0),
    )


def _build_sampling_plan(docs: DataFrame, mixture: Mixture) -> DataFrame:
    with workspace(docs.sparkSession) as persist_result:
        keyed = materialize(_with_sampling_keys(docs, mixture))
        targets = _with_source_targets(
            materialize(
                keyed.groupBy("origin").agg(F.sum("size").alias("source_size"))
            ),
            mixture,
        )
        running_totals = with_prefix_sum(
            keyed, "size", ["key", *IDENTITY_COLUMNS], within=["origin"]
        )
        plan = skew_join(running_totals, targets, ["origin"], like=keyed)
        full_epochs = "floor(try_divide(target, source_size))"
        is_sampled = f"before + size / 2 <= target - {full_epochs} * source_size"
        plan = plan.withColumn(
            "copies", expr(f"if(size = 0, 0, {full_epochs} + int({is_sampled}))")
        )
        return persist_result(
            plan.select(
                "doc_id",
                *IDENTITY_COLUMNS,
                "size",
                "source_size",
                "target",
                "copies",
                "quality",
            )
        )


def _with_sampling_keys(docs: DataFrame, mixture: Mixture) -> DataFrame:
    words = regexp_extract_all(expr(TEXT), lit(_WORD_PATTERN), 0)
    quality = (
        expr(mixture.quality).cast("double")
        if mixture.quality
        else score_prose_quality(expr(TEXT), words)
    )
    size = F.size(words).cast("bigint").alias("size")
    doc_stats = docs.select(
        "doc_id",
        *build_identity_columns("source"),
        expr(_SOURCE_KEY_EXPR),
        size,
        quality.alias("quality"),
    )
    uniform = f"(shiftrightunsigned(xxhash64(row_key, {int(mixture.seed)}L), 12) + 0.5D) / pow(2, 52)"
    return doc_stats.selectExpr(
        "*", f"-ln({uniform}) / greatest(nanvl(quality, 0), {_MIN_QUALITY}D) AS key"
    )


def _with_source_targets(sources: DataFrame, mixture: Mixture) -> DataFrame:
    """Add each source's `target` word count, using water-filling to redistribute the excess from capped sources."""
    weighted = materialize(_with_source_weights(sources, mixture.weights))
    cap = col("source_size") * mixture.max_epochs
    weight = col("weight")
    words_per_weight = 0.0
    while True:
        is_capped = cap <= weight * words_per_weight
        sums = (
            F.sum("source_size"),
            F.sum(when(is_capped, cap).otherwise(0)),
            F.sum(when(~is_capped, weight)),
        )
        total_words, capped_words, uncapped_weight = weighted.agg(*sums).first()
        next_estimate = (
            (mixture.share * total_words - capped_words) / uncapped_weight
            if uncapped_weight
            else words_per_weight
        )
        if next_estimate <= words_per_weight:
            return weighted.select(
                "origin",
                "source_size",
                least(cap, weight * words_per_weight).alias("target"),
            )
        words_per_weight = next_estimate


def _with_source_weights(
    sources: DataFrame, weights: Mapping[str | None, float] | Sequence[float]
) -> DataFrame:
    if isinstance(weights, Mapping):
        weights_df = create_local_df(
            sources.sparkSession, weights.items(), "source string, weight double"
        )
        return sources.join(
            weights_df.selectExpr(_SOURCE_KEY_EXPR, "weight"), "origin", "left"
        ).fillna({"weight": 0.0})
    weight_array = array(*[lit(float(weight)) for weight in weights])
    return with_rank(sources, ["origin"]).withColumn(
        "weight", weight_array[col("rank") % len(weights)]
    )
