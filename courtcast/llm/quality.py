"""Score document quality with boosted trees trained on statistics of the full text."""

import re
import string
from collections import Counter
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from courtcast.llm.arrays import iter_word_batches
from courtcast.llm.boosting import BoostedTrees, BoostingSettings
from courtcast.llm.corpus import apply_text_kernel, workspace
from courtcast.llm.labels import sample_training_data

MAX_TRAINING_ROWS = 50_000

# Each byte class produces a `<kind>_share` feature.
_BYTE_CLASSES = {
    "lower": string.ascii_lowercase.encode(),
    "upper": string.ascii_uppercase.encode(),
    "digit": string.digits.encode(),
    "space": b" \t",
    "newline": b"\n",
    "full_stop": b".",
    "pause": b",;:",
    "exclamation": b"!?",
    "separator": b"|/\\_-=",
    "symbol": b"#$%&*+@^~",
    "bracket": b"()<>[]{}",
    "non_ascii": bytes(range(128, 256)),
}
STATISTICS = (
    "bytes",
    "words",
    "lines",
    "word_length",
    "line_words",
    "distinct_word_share",
    "top_word_share",
    "short_word_share",
    "distinct_line_share",
    "distinct_line_byte_share",
    "finished_line_share",
    "compressed_share",
    *(f"{kind}_share" for kind in _BYTE_CLASSES),
)

_BYTE_CLASS_MATRIX = np.array(
    [[byte in members for members in _BYTE_CLASSES.values()] for byte in range(256)],
    float,
)
_LINE_PATTERN = re.compile(rb"\S[^\n]*")


@dataclass(frozen=True)
class QualityModel:
    """A boosted-tree quality classifier whose features (`STATISTICS`) are computed from the text alone."""

    trees: BoostedTrees

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_training_rows: int = MAX_TRAINING_ROWS,
        settings: BoostingSettings = BoostingSettings(),
    ) -> "QualityModel":
        """Train on the 0/1 `quality` column of `labels`, using at most `max_training_rows` labelled documents.

        Null labels are ignored, and labels for the same id or text are averaged. With no labels, all scores are 0.5.
        """

        def extract_features(texts: list[bytes]) -> pa.Array:
            return pa.array(list(map(text_statistics, texts)))

        with workspace(docs.sparkSession):
            sample = sample_training_data(docs, labels, ["quality"], max_training_rows)
            table = sample.select(
                "draw",
                "quality",
                apply_text_kernel(extract_features, "array<double>").alias(
                    "statistics"
                ),
            ).toArrow()
        table = table.sort_by("draw")
        features = (
            table["statistics"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(-1, len(STATISTICS))
        )
        return cls(BoostedTrees.fit(features, table["quality"].to_numpy(), settings))

    def score(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Add `score`, the probability of good quality, and `predicted`, which is 1 if `score >= threshold`, else 0.

        Existing columns with those names are replaced. Rows are scored independently without a shuffle, so null
        ids, duplicate rows and empty tables pass through. A null text is scored as an empty string. Long texts are
        not truncated and allocate arrays several times their size.
        """
        scored = docs.withColumn(
            "score", apply_text_kernel(partial(_score_texts, self.trees), "double")
        )
        return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def _score_texts(trees: BoostedTrees, texts: list[bytes]) -> pa.Array:
    return pa.array(trees.predict(np.stack(list(map(text_statistics, texts)))))


def text_statistics(text: bytes) -> np.ndarray:
    """Compute the `STATISTICS` feature vector for a UTF-8 text. Ratios with a zero denominator are 0."""
    word_counts = Counter()
    for words in iter_word_batches(text):
        word_counts.update(words)
    frequencies = np.fromiter(word_counts.values(), int)
    lengths = np.fromiter(map(len, word_counts), int)
    lines = _LINE_PATTERN.findall(text)
    distinct_lines = set(lines)
    n_bytes = max(len(text), 1)
    n_words = max(frequencies.sum(), 1)
    n_lines = max(len(lines), 1)
    structure_features = [
        len(text),
        frequencies.sum(),
        len(lines),
        frequencies @ lengths / n_words,
        frequencies.sum() / n_lines,
        len(word_counts) / n_words,
        frequencies.max(initial=0) / n_words,
        frequencies[lengths <= 3].sum() / n_words,
        len(distinct_lines) / n_lines,
        sum(map(len, distinct_lines)) / n_bytes,
        sum(line.rstrip().endswith((b".", b"?", b'"')) for line in lines) / n_lines,
        len(pa.compress(text, "lz4_raw")) / n_bytes if text else 0,
    ]
    byte_counts = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    return np.concatenate(
        [structure_features, byte_counts @ _BYTE_CLASS_MATRIX / n_bytes]
    )
