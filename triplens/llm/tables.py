"""Small helpers for jobs that run in steps: written intermediate tables and batch slices."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from triplens.session import run_dir

SLICE_BYTES = 4 << 20


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` as a table in the shared folder, so that later steps survive lost executors and don't repeat work."""
    path = f"{run_dir(df.sparkSession, name)}/rows"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def slices(batches: Iterator[pa.RecordBatch], text: str, most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The batches cut so that each holds at most ``most`` bytes of ``text``, or one row."""
    for batch in batches:
        sizes = np.cumsum(pc.binary_length(batch[text]).fill_null(0).to_numpy(zero_copy_only=False)).astype(np.int64)
        at = 0
        while at < len(batch):
            base = sizes[at - 1] if at else 0
            end = max(at + 1, int(np.searchsorted(sizes, base + most, "right")))
            yield batch.slice(at, end - at)
            at = end
