"""Score document toxicity with a classifier chain of linear models, one per category.

A term is the hash of a word, a word prefix, or a byte 6-gram from a word long enough to be a clause in a script
without spaces. Spark counts terms in the labelled sample and selects all those associated with toxic documents. The
chain is fitted on length-normalised term frequencies, and scoring takes a single pass.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, explode_outer

from courtcast.llm.arrays import (
    GOLDEN_GAMMA,
    sliding_uint64,
    concat_ranges,
    mix64,
    find_true_runs,
)
from courtcast.llm.chains import Chain, SparseRows, spherical_kmeans
from courtcast.llm.corpus import apply_text_kernel, workspace
from courtcast.llm.labels import sample_training_data

_STEM_BYTES = (4, 6)
_LONG_WORD_BYTES = 16
_MIN_LIFT = 2
# Term frequencies are per this many words. The same number is added to each document's length for smoothing.
_DENSITY_WORDS = 100
_FILTER_HASH_BITS = 20
_IS_WORD_BYTE = np.array([byte >= 128 or chr(byte).isalnum() for byte in range(256)])
# Latin-1, general and CJK punctuation.
_UNICODE_PUNCTUATION_PATTERN = re.compile(r"[\xa0-\xbf\u2000-\u206f\u3000-\u3003]")
_SPARSE_ROW_SCHEMA = "array<struct<column bigint, value double>>"


@dataclass(frozen=True)
class ToxicitySettings:
    """Training settings. `max_training_rows` caps the labelled sample, which also bounds the vocabulary size."""

    max_training_rows: int = 40_000
    folds: int = 3
    ridge: float = 0.03


@dataclass(frozen=True)
class ToxicityModel:
    """Classifier chain over the sorted `terms`, with `toxic` as its last category. Text is the only input."""

    categories: tuple[str, ...]
    terms: np.ndarray
    chain: Chain

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        categories: Sequence[str] | int = 3,
        settings: ToxicitySettings = ToxicitySettings(),
    ) -> "ToxicityModel":
        """Fit the chain on `categories` in order, followed by the 0/1 `toxic` column of `labels`.

        `categories` names additional 0/1 columns of `labels`. If it is an integer, the toxic documents are instead
        grouped by their terms into that many clusters, named `theme_1` and so on. Null labels are ignored, and labels
        for the same id or text are averaged. With no labels, the model classifies nothing as toxic.
        """
        num_clusters, label_cols = (
            (categories, ["toxic"])
            if isinstance(categories, int)
            else (0, [*categories, "toxic"])
        )
        with workspace(docs.sparkSession):
            sample = sample_training_data(
                docs, labels, label_cols, settings.max_training_rows
            )
            terms = _select_discriminative_terms(sample)
            features_col = apply_text_kernel(
                lambda texts: _to_list_array(_compute_term_frequencies(texts, terms)),
                _SPARSE_ROW_SCHEMA,
            )
            table = sample.select(
                "draw",
                features_col.alias("entries"),
                array(*label_cols).alias("targets"),
            )
            table = table.toArrow().sort_by("draw")
        targets = (
            table["targets"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(-1, len(label_cols))
        )
        features = _lists_to_sparse_rows(table["entries"].combine_chunks(), len(terms))
        if num_clusters:
            cluster_ids = spherical_kmeans(features, targets[:, -1], num_clusters)
            targets = np.hstack(
                [targets * (cluster_ids[:, None] == np.arange(num_clusters)), targets]
            )
        category_names = (
            *[f"theme_{index + 1}" for index in range(num_clusters)],
            *label_cols,
        )
        return cls(
            category_names,
            terms,
            Chain.fit(features, targets, settings.folds, settings.ridge),
        )

    def score(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Add a `p_<category>` probability per category and a `toxic` flag for `p_toxic` above `threshold`.

        Existing columns with those names are overwritten. Rows are scored independently without a shuffle, so null
        ids, duplicate rows and empty DataFrames pass through. Null text is scored as an empty string. Long texts are
        not truncated and need intermediate arrays many times their size.
        """
        probabilities = self._chances()
        scored_df = docs.withColumns(
            {f"p_{name}": probabilities[name] for name in self.categories}
        )
        return scored_df.withColumn("toxic", col("p_toxic") > threshold)

    def drop_toxic(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Filter out the rows that `score` would flag as toxic, leaving the rest unchanged."""
        return docs.filter(self._chances()["toxic"] <= threshold)

    def _chances(self) -> Column:
        categories = self.categories
        terms = self.terms
        chain = self.chain

        def predict_batch(texts: list[bytes]) -> pa.Array:
            return pa.StructArray.from_arrays(
                chain.predict(_compute_term_frequencies(texts, terms)), categories
            )

        return apply_text_kernel(
            predict_batch, ", ".join(f"`{name}` double" for name in categories)
        )


def _terms(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Lowercase the texts and return each term occurrence's document index and hash, plus document lengths in words."""
    normalized = [
        _UNICODE_PUNCTUATION_PATTERN.sub(
            " ", text.decode(errors="replace").lower()
        ).encode()
        for text in texts
    ]
    joined = b" ".join(normalized)
    starts, ends = find_true_runs(_IS_WORD_BYTE[np.frombuffer(joined, np.uint8)])
    word_counts = np.diff(
        np.searchsorted(starts, np.cumsum([len(text) + 1 for text in normalized])),
        prepend=0,
    )
    word_to_doc = np.repeat(np.arange(len(texts)), word_counts)
    windows = sliding_uint64(joined)
    lengths = ends - starts

    def read_bytes(
        positions: np.ndarray, available: np.ndarray | int, size: int
    ) -> np.ndarray:
        unused_bits = np.uint64(64 - 8 * np.minimum(available, size))
        return windows[positions] << unused_bits >> unused_bits

    def encode_prefixes(
        positions: np.ndarray, available: np.ndarray | int, size: int
    ) -> np.ndarray:
        return read_bytes(positions, available, size) | np.uint64(size << 56)

    tail_counts = (lengths - 1) // 8
    word_indices = np.repeat(np.arange(len(starts)), tail_counts)
    offsets = 8 * concat_ranges(np.ones_like(tail_counts), tail_counts)
    word_hashes = mix64(read_bytes(starts, lengths, 8))
    tail_chunks = read_bytes(
        starts[word_indices] + offsets, lengths[word_indices] - offsets, 8
    )
    np.add.at(
        word_hashes,
        word_indices,
        mix64(tail_chunks + np.uint64(offsets) * GOLDEN_GAMMA),
    )

    ngram_size = _STEM_BYTES[-1]
    ngram_counts = np.where(lengths > _LONG_WORD_BYTES, lengths - ngram_size, 0)
    word_terms = [
        word_hashes,
        *[encode_prefixes(starts, lengths, size) for size in _STEM_BYTES],
    ]
    terms = np.concatenate(
        [
            *word_terms,
            encode_prefixes(
                concat_ranges(starts + 1, ngram_counts), ngram_size, ngram_size
            ),
        ]
    )
    doc_indices = np.concatenate(
        [*[word_to_doc] * len(word_terms), np.repeat(word_to_doc, ngram_counts)]
    )
    return (
        doc_indices,
        mix64(terms),
        word_counts + np.bincount(word_to_doc, ngram_counts, len(texts)) / ngram_size,
    )


def _select_discriminative_terms(sample: DataFrame) -> np.ndarray:
    """Select terms found in at least two toxic documents, at over `_MIN_LIFT` times their rate in non-toxic ones."""

    def extract_distinct_terms(texts: list[bytes]) -> pa.Array:
        doc_indices, terms, _ = _terms(texts)
        ends = np.bincount(doc_indices, minlength=len(texts)).cumsum()
        terms_by_doc = np.split(
            terms.view(np.int64)[doc_indices.argsort(kind="stable")], ends[:-1]
        )
        return pa.array(
            [np.unique(doc_terms) for doc_terms in terms_by_doc], pa.list_(pa.int64())
        )

    toxic_rate = sample.agg(avg("toxic")).first()[0] or 0.0
    doc_terms_df = sample.select(
        "toxic",
        explode_outer(apply_text_kernel(extract_distinct_terms, "array<bigint>")).alias(
            "term"
        ),
    )
    counts_df = (
        doc_terms_df.groupBy("term")
        .agg(F.sum("toxic").alias("toxic"), count("*").alias("users"))
        .dropna()
    )
    toxic_count = col("toxic")
    doc_count = col("users")
    selected_df = counts_df.filter(
        (toxic_count >= 2)
        & (
            toxic_count * (1 - toxic_rate)
            > _MIN_LIFT * (doc_count - toxic_count) * toxic_rate
        )
    )
    return np.sort(
        selected_df.select("term").toArrow()["term"].to_numpy().view(np.uint64)
    )


def _compute_term_frequencies(texts: list[bytes], vocabulary: np.ndarray) -> SparseRows:
    """Compute the length-normalised frequency of each `vocabulary` term in each text."""
    doc_indices, terms, doc_lengths = _terms(texts)
    prefilter = np.zeros(2**_FILTER_HASH_BITS, bool)
    prefilter[vocabulary >> (64 - _FILTER_HASH_BITS)] = True
    candidates = np.flatnonzero(prefilter[terms >> (64 - _FILTER_HASH_BITS)])
    columns = np.minimum(
        np.searchsorted(vocabulary, terms[candidates]), len(vocabulary) - 1
    )
    is_match = vocabulary[columns] == terms[candidates]
    flat_indices, counts = np.unique(
        doc_indices[candidates[is_match]] * len(vocabulary) + columns[is_match],
        return_counts=True,
    )
    rows, columns = np.divmod(flat_indices, max(len(vocabulary), 1))
    return SparseRows(
        len(texts),
        len(vocabulary),
        rows,
        columns,
        counts * _DENSITY_WORDS / (_DENSITY_WORDS + doc_lengths[rows]),
    )


def _to_list_array(matrix: SparseRows) -> pa.Array:
    entries = pa.StructArray.from_arrays(
        [matrix.columns, matrix.values], ["column", "value"]
    )
    return pa.ListArray.from_arrays(
        np.searchsorted(matrix.rows, np.arange(matrix.height + 1)), entries
    )


def _lists_to_sparse_rows(lists: pa.ListArray, num_columns: int) -> SparseRows:
    columns, values = (field.to_numpy() for field in lists.flatten().flatten())
    return SparseRows(
        len(lists),
        num_columns,
        lists.value_parent_indices().to_numpy(),
        columns,
        values,
    )
