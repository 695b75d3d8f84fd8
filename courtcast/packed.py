"""Pack numeric columns into binary values, for tables that NumPy reads repeatedly.

Spark converts every row to Arrow on every pass. A packed row holds a whole batch, so that cost is paid only once.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def pack(values: np.ndarray) -> pa.Array:
    """Serialize an array as one binary value, which Spark passes through without per-element conversion."""
    return pa.array([values.tobytes()], pa.binary())


def pack_columns(df: DataFrame) -> DataFrame:
    """Pack each Arrow batch of `df` into one row, keeping column names. Columns must be numeric and non-null."""

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                [pack(column.to_numpy()) for column in batch.columns],
                batch.schema.names,
            )

    return df.mapInArrow(
        pack_batches, ", ".join(f"{name} binary" for name in df.columns)
    )


def column_to_numpy(column: pa.Array | pa.ChunkedArray, dtype: type) -> np.ndarray:
    """Convert a plain or packed column to a NumPy array of `dtype`. Packed values must already have that dtype."""
    if pa.types.is_binary(column.type) or pa.types.is_large_binary(column.type):
        return np.concatenate(
            [np.frombuffer(value.as_buffer(), dtype) for value in column]
        )
    return column.to_numpy().astype(dtype, copy=False)
