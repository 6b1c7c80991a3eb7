"""Run Python code over whole texts in Arrow batches of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

#: Text handed to a batch function at once; a longer text comes alone.
SLICE_BYTES = 2_000_000

#: Rows of whole texts in one Arrow batch. Spark's default of 10,000 suits
#: short values; documents of a megabyte each would not fit in memory.
BATCH_ROWS = 1_000

_ROWS_SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"


def bound_batches(spark: SparkSession) -> None:
    """Lower the session's Arrow batch size to ``BATCH_ROWS`` rows if it is larger."""
    rows = int(spark.conf.get(_ROWS_SETTING))
    if rows <= 0 or rows > BATCH_ROWS:
        spark.conf.set(_ROWS_SETTING, str(BATCH_ROWS))


def slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[list[str]]:
    """Cut an array of texts into lists of about ``limit`` bytes; null becomes empty."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    start = 0
    while start < len(texts):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + limit, side="right")))
        yield [text or "" for text in texts.slice(start, stop - start).to_pylist()]
        start = stop


def text_function(schema: str, load: Callable[[], Callable[[list[str]], pa.StructArray]]):
    """A column function from a text column to a struct column.

    ``load`` runs once per task and returns the function that turns a list of
    texts into an Arrow struct array of the same length. If that function has a
    method ``close``, it is called when the task ends; Python workers outlive tasks.
    """

    @F.arrow_udf(schema)
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        compute = load()
        try:
            for texts in batches:
                parts = [compute(part) for part in slices(texts)]
                yield pa.concat_arrays(parts) if parts else compute([])
        finally:
            if hasattr(compute, "close"):
                compute.close()

    return run


def struct(**columns: pa.Array | np.ndarray | list) -> pa.StructArray:
    """An Arrow struct array with the given fields."""
    arrays = [x if isinstance(x, pa.Array) else pa.array(x) for x in columns.values()]
    return pa.StructArray.from_arrays(arrays, names=list(columns))
