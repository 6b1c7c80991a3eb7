"""Caller-supplied row functions and ordered folds.

Built-in column expressions are always preferred; these wrappers exist for
logic that has no built-in form. Every wrapper works on Arrow batches
(``pandas_udf`` / ``mapInPandas``), never through a row-at-a-time UDF.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import Any

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from rivulet.operators.rolling import RANGE, ROWS_PER_RANGE, in_ranges


def _clean(v):
    return None if v is None or v is pd.NA or (isinstance(v, float) and pd.isna(v)) else v


def map_values(col: Column | str, fn: Callable[[Any], Any], return_type: T.DataType) -> Column:
    """Apply ``fn`` to every value of a column (a map function)."""

    @F.pandas_udf(return_type)
    def _map(s: pd.Series) -> pd.Series:
        return pd.Series([fn(_clean(v)) for v in s.tolist()], dtype=object)

    return _map(F.col(col) if isinstance(col, str) else col)


def filter_rows(df: DataFrame, col: str, predicate: Callable[[Any], bool]) -> DataFrame:
    """Keep the rows whose ``col`` value satisfies ``predicate``."""
    keep = map_values(col, lambda v: bool(predicate(v)), T.BooleanType())
    return df.filter(keep)


def key_by(df: DataFrame, col: str, key_fn: Callable[[Any], Any], key_type: T.DataType, name: str = "key") -> DataFrame:
    """Add a computed key column, the input of a keyed aggregate."""
    return df.withColumn(name, map_values(col, key_fn, key_type))


def flat_map(
    df: DataFrame,
    col: str,
    fn: Callable[[Any], Iterable[Any]],
    item_type: T.DataType,
    keep: list[str] | None = None,
    item: str = "item",
) -> DataFrame:
    """Replace each row by the items ``fn`` yields for its ``col`` value.

    Output: ``keep`` columns, ``idx`` (0-based position of the item) and the
    item. A row for which ``fn`` yields nothing disappears.
    """
    keep = keep if keep is not None else []
    items = map_values(col, lambda v: list(fn(v)), T.ArrayType(item_type))
    return df.select(*keep, F.posexplode(items).alias("idx", item))


def ordered_fold(
    df: DataFrame,
    key: str,
    order: str,
    value: str,
    fn: Callable[[Any, Any], Any],
    acc_type: T.DataType,
    keep: list[str] | None = None,
) -> DataFrame:
    """Rolling fold of each key's values with ``fn`` in ``order``, no initial value.

    A key's first row passes its value through; every later row emits
    ``fn(previous, value)``. ``fn`` need not be associative or commutative,
    so a key's rows are visited in order: the rows are hash-partitioned by
    key and sorted within partitions, and each task streams its batches,
    carrying the accumulator across batch boundaries. Memory per task stays
    bounded by one Arrow batch, whatever the size of a key.
    """
    keep = keep if keep is not None else [order, key]
    cols = list(dict.fromkeys(keep + [key, order, value]))
    out_schema = T.StructType(
        [f for f in df.select(*keep).schema.fields] + [T.StructField("acc", acc_type)]
    )

    integral = isinstance(df.schema[value].dataType, T.IntegralType)

    def fold(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sentinel = object()
        cur_key, acc = sentinel, None
        for pdf in batches:
            keys = pdf[key].tolist()
            vals = pdf[value].tolist()
            accs = []
            for k, v in zip(keys, vals):
                k, v = _clean(k), _clean(v)
                if integral and v is not None:
                    v = int(v)
                if cur_key is sentinel or k != cur_key:
                    cur_key, acc = k, v
                else:
                    acc = fn(acc, v)
                accs.append(acc)
            out = pdf[keep].copy()
            out["acc"] = pd.Series(accs, dtype=object, index=pdf.index)
            yield out

    staged = df.select(*cols).repartition(key).sortWithinPartitions(key, order)
    return staged.mapInPandas(fold, out_schema)


def _folded(add: Callable[[Any, Any], Any], group: list[str], out: pa.Schema) -> Callable:
    """Fold the sorted rows of each ``group`` into one; the last column goes to ``add``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now = acc = None
        for batch in batches:
            done, items = [], batch.column(batch.num_columns - 1).to_pylist()
            for own, item in zip(zip(*(batch.column(name).to_pylist() for name in group)), items):
                if own != now:
                    if now is not None:
                        done.append((*now, acc))
                    now, acc = own, None
                acc = add(acc, item)
            yield pa.RecordBatch.from_pylist([dict(zip(out.names, row)) for row in done], schema=out)
        if now is not None:
            yield pa.RecordBatch.from_pylist([dict(zip(out.names, (*now, acc)))], schema=out)

    return run


def fold_in_parts(
    df: DataFrame,
    key: str,
    order: str,
    record: Column,
    add: Callable[[Any, Any], Any],
    join: Callable[[Any, Any], Any],
    acc_type: str,
    rows_per_range: int = ROWS_PER_RANGE,
) -> DataFrame:
    """Final fold of each key's records in ``order``, with long keys folded in parts side by side.

    ``add(acc, record)`` adds a record, a dictionary of the struct's fields, to a result; the first
    ``acc`` is None. ``join(left, right)`` joins the results of neighbouring stretches of records and
    must give what folding both at once would. Results are dictionaries of the struct ``acc_type``.
    The order is cut into ranges, so a key with a third of all rows is spread over many tasks.
    Returns the key and ``acc``.
    """
    ranged = in_ranges(df.select(F.col(key), F.col(order).alias("__order"), record.alias("__record")), "__order", rows_per_range)
    key_type = df.select(key).schema[0].dataType

    def fold(rows: DataFrame, group: list[str], place: str, item: str, function: Callable) -> DataFrame:
        types = {key: key_type, RANGE: T.IntegerType()}
        schema = T.StructType([*(T.StructField(x, types[x]) for x in group), T.StructField("acc", T.DataType.fromDDL(acc_type))])
        ordered = rows.repartition(*group).sortWithinPartitions(*group, place).select(*group, item)
        return ordered.mapInArrow(_folded(function, group, to_arrow_schema(schema)), schema)

    parts = fold(ranged, [key, RANGE], "__order", "__record", add)
    return fold(parts, [key], RANGE, "acc", lambda acc, part: part if acc is None else join(acc, part))
