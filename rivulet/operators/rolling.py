"""Keyed rolling aggregates: one output row for every input row.

A rolling aggregate over a key emits, for each row, the aggregate of the
key's rows from its first up to and including this one, in ``order`` order.
A single window would put each key in one task, which does not survive a key
holding a third of all rows. So the order is cut into ranges of about equal row
counts and scanned in two levels, whatever the size of the input:

1. ``local``: the running aggregate within each (range, key) group - one
   shuffle on (range, key), so a hot key is spread over all ranges;
2. ``summary``: one partial aggregate per (range, key) - map-side combined,
   small;
3. ``prefix``: the aggregate of all earlier ranges of the key, a window over
   the summaries (a key has at most one summary row per range);
4. ``combine``: prefix and local joined on (range, key) - the local side
   keeps its partitioning, only the summary side is shuffled.

Every aggregate below is a monoid, so the ranges do not change the result.
The key is carried as one struct column, which is never null even when its
fields are; null keys therefore form one group and join like any other.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rivulet.streaming.changing import touched

RANGE = "__range"

#: Rows of one range of the order column, scanned for each of its keys in one go.
ROWS_PER_RANGE = 2_000_000

#: Rows of one range where every row gets a whole list.
LISTS_PER_RANGE = 50_000

#: Rows of the sample that ranges are cut by, for each range.
SAMPLED_PER_RANGE = 1_000

_K = "__key"

#: The key column of the totals that ``continued`` returns.
TOTALS_KEY = _K


def _c(x: Column | str) -> Column:
    return F.col(x) if isinstance(x, str) else x


class RunningAgg:
    """A rolling aggregate given as four expressions (see module docstring)."""

    def local(self, w: Window) -> Column:
        raise NotImplementedError

    def summary(self) -> Column:
        raise NotImplementedError

    def prefix(self, s: Column, wp: Window) -> Column:
        raise NotImplementedError

    def combine(self, p: Column, l: Column) -> Column:
        raise NotImplementedError


@dataclass
class Sum(RunningAgg):
    """Running sum of non-null values as a 64-bit integer; null until one."""

    value: Column | str

    def _v(self) -> Column:
        return _c(self.value).cast("bigint")

    def local(self, w):
        return F.sum(self._v()).over(w)

    def summary(self):
        return F.sum(self._v())

    def prefix(self, s, wp):
        return F.sum(s).over(wp)

    def combine(self, p, l):
        return F.when(p.isNull(), l).when(l.isNull(), p).otherwise(p + l)


@dataclass
class Count(RunningAgg):
    """Running row count (or count of non-null ``value``)."""

    value: Column | str | None = None

    def _v(self) -> Column:
        return F.lit(1) if self.value is None else _c(self.value)

    def local(self, w):
        return F.count(self._v()).over(w)

    def summary(self):
        return F.count(self._v())

    def prefix(self, s, wp):
        return F.sum(s).over(wp)

    def combine(self, p, l):
        return F.coalesce(p, F.lit(0)) + l


@dataclass
class Max(RunningAgg):
    """Running maximum of non-null values; null until one."""

    value: Column | str

    def local(self, w):
        return F.max(_c(self.value)).over(w)

    def summary(self):
        return F.max(_c(self.value))

    def prefix(self, s, wp):
        return F.max(s).over(wp)

    def combine(self, p, l):
        return F.greatest(p, l)


@dataclass
class Min(RunningAgg):
    """Running minimum of non-null values; null until one."""

    value: Column | str

    def local(self, w):
        return F.min(_c(self.value)).over(w)

    def summary(self):
        return F.min(_c(self.value))

    def prefix(self, s, wp):
        return F.min(s).over(wp)

    def combine(self, p, l):
        return F.least(p, l)


@dataclass
class _Extreme(RunningAgg):
    """Row holding the running extreme of ``value``; earliest row on ties.

    The result is a struct ``(v, o, <payload...>)``. Rows with a null value
    never hold it; the struct is null until the key has a non-null value.
    """

    value: Column | str
    order: Column | str
    payload: dict = field(default_factory=dict)
    largest: bool = True

    def _key(self) -> Column:
        v = _c(self.value)
        o = _c(self.order)
        tie = -o if self.largest else o
        parts = [v.alias("v"), tie.alias("o")] + [
            _c(c).alias(n) for n, c in self.payload.items()
        ]
        return F.when(v.isNotNull(), F.struct(*parts))

    def _agg(self):
        return F.max if self.largest else F.min

    def local(self, w):
        return self._agg()(self._key()).over(w)

    def summary(self):
        return self._agg()(self._key())

    def prefix(self, s, wp):
        return self._agg()(s).over(wp)

    def combine(self, p, l):
        return F.greatest(p, l) if self.largest else F.least(p, l)


def ArgMax(value, order, **payload) -> _Extreme:
    """Running arg-max: the earliest row with the largest value so far."""
    return _Extreme(value, order, payload, largest=True)


def ArgMin(value, order, **payload) -> _Extreme:
    """Running arg-min: the earliest row with the smallest value so far."""
    return _Extreme(value, order, payload, largest=False)


@dataclass
class _First(RunningAgg):
    """Fields of the key's first row, as a struct ``(o, <payload...>)``."""

    order: Column | str
    payload: dict = field(default_factory=dict)

    def _key(self) -> Column:
        return F.struct(
            _c(self.order).alias("o"), *[_c(c).alias(n) for n, c in self.payload.items()]
        )

    def local(self, w):
        return F.min(self._key()).over(w)

    def summary(self):
        return F.min(self._key())

    def prefix(self, s, wp):
        return F.min(s).over(wp)

    def combine(self, p, l):
        return F.least(p, l)


@dataclass
class Concat(RunningAgg):
    """Running join of ``text`` in order with ``sep``; duplicates kept.

    ``text`` should not be null (null texts are skipped). The output grows
    with the square of a key's row count, as the result itself does.
    """

    text: Column | str
    order: Column | str
    sep: str = ","

    def local(self, w):
        return F.array_join(F.collect_list(_c(self.text)).over(w), self.sep)

    def summary(self):
        pairs = F.array_sort(F.collect_list(F.struct(_c(self.order).alias("o"), _c(self.text).alias("t"))))
        return F.array_join(F.transform(pairs, lambda x: x["t"]), self.sep)

    def prefix(self, s, wp):
        return F.when(
            F.count(s).over(wp) > 0, F.array_join(F.collect_list(s).over(wp), self.sep)
        )

    def combine(self, p, l):
        return F.when(p.isNull(), l).otherwise(F.concat(p, F.lit(self.sep), l))


def First(order, **payload) -> _First:
    """Fields of the key's first row in ``order``."""
    return _First(order, payload)


def _range_number(value: Column, cuts: list[int]) -> Column:
    """How many of the ascending ``cuts`` a value reaches, by binary search."""
    if not cuts:
        return F.lit(0)
    bounds = F.split(F.lit(",".join(map(str, cuts))), ",").cast("array<bigint>")  # folded into one constant
    steps = F.array(*[F.lit(1 << bit) for bit in reversed(range(len(cuts).bit_length()))])
    return F.aggregate(
        steps, F.lit(0), lambda at, step: F.when(F.get(bounds, at + step - 1) <= value, at + step).otherwise(at)
    )


def in_ranges(df: DataFrame, order: str, rows_per_range: int = ROWS_PER_RANGE) -> DataFrame:
    """Add the number of the range of ``order``, an integer column, that a row belongs to.

    Ranges hold about equally many rows: they are cut where the rows of a sample
    are, so gaps in the values do not fill one range. The cuts become constants of an
    expression; rows are neither moved nor written. Equal values share a range, and
    nulls belong to the first one.
    """
    rows = df.select(order).count()
    ranges = math.ceil(rows / max(1, rows_per_range))
    cuts = []
    if ranges > 1:
        sample = df.select(order).sample(fraction=min(1.0, SAMPLED_PER_RANGE * ranges / rows), seed=1)
        places = [i / ranges for i in range(1, ranges)]
        found = sample.agg(F.percentile_approx(order, places, max(10_000, 10 * ranges))).first()[0]
        cuts = sorted({x + 1 for x in found or ()})  # a percentile is the last value of its range
    return df.withColumn(RANGE, _range_number(F.col(order), cuts))


def continued(
    df: DataFrame,
    key: list[Column | str],
    order: list[str],
    aggs: dict[str, RunningAgg],
    earlier: DataFrame | None = None,
    *,
    rows_per_range: int = ROWS_PER_RANGE,
) -> tuple[DataFrame, DataFrame]:
    """Rolling aggregates that go on from ``earlier`` totals, and the totals afterwards.

    The first table is that of ``running``. The second has one row per key of
    ``df``. ``earlier`` has the last such row of every key seen before, of rows that all
    come earlier, and continues them. It counts as one more range before the others.
    """
    columns = [name for name in df.columns if name != RANGE]
    ranged = df if RANGE in df.columns else in_ranges(df, order[0], rows_per_range)
    ranged = ranged.withColumn(_K, F.struct(*[_c(k) for k in key]))
    w = Window.partitionBy(RANGE, _K).orderBy(*order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    local = ranged.select(
        *columns, RANGE, _K, *[a.local(w).alias(f"__l_{n}") for n, a in aggs.items()]
    )
    summaries = ranged.groupBy(RANGE, _K).agg(
        *[a.summary().alias(f"__s_{n}") for n, a in aggs.items()]
    )
    if earlier is not None:
        summaries = summaries.unionByName(touched(earlier, ranged, _K).withColumn(RANGE, F.lit(-1)))
    by_key = Window.partitionBy(_K).orderBy(RANGE)

    def added_up(last: int, name: str) -> list[Column]:
        w = by_key.rowsBetween(Window.unboundedPreceding, last)
        return [a.prefix(F.col(f"__s_{n}"), w).alias(f"__{name}_{n}") for n, a in aggs.items()]

    joined = local.join(summaries.select(RANGE, _K, *added_up(-1, "p")), [RANGE, _K], "left")
    rows = joined.select(
        *columns,
        *[a.combine(F.col(f"__p_{n}"), F.col(f"__l_{n}")).alias(n) for n, a in aggs.items()],
    )
    final = F.lead(RANGE).over(by_key).isNull().alias("__final")
    totals = summaries.select(_K, *added_up(Window.currentRow, "s"), final).where("__final").drop("__final")
    return rows, totals


def running(
    df: DataFrame,
    key: list[Column | str],
    order: list[str],
    aggs: dict[str, RunningAgg],
    *,
    rows_per_range: int = ROWS_PER_RANGE,
) -> DataFrame:
    """Add one rolling aggregate column per entry of ``aggs``.

    ``key`` columns (or expressions) define the groups; ``order`` must order
    each key's rows (ties only among identical rows). Rows are scanned per range
    of the first order column and key, and each range starts from what the
    earlier ones add up to. The input may come from ``in_ranges`` already.
    """
    return continued(df, key, order, aggs, rows_per_range=rows_per_range)[0]


def lists_so_far(
    placed: DataFrame, lists: DataFrame, key: str, order: str, *, rows_per_range: int = LISTS_PER_RANGE
) -> DataFrame:
    """Replace ``size`` by ``acc``, the first ``size`` bytes of the row's list.

    ``lists`` has the whole list of every ``key`` as ``acc``. Each range of ``order``
    gets its own copy of a list, as far as its rows need it, which spreads a hot key.
    The result grows with the square of a key's rows; what is shuffled or sorted
    does not hold it, as lists are cut when a row is read.
    """
    ranged = in_ranges(placed, order, rows_per_range).withColumn(_K, F.struct(key))
    ends = ranged.groupBy(RANGE, _K).agg(F.max("size").cast("int").alias("__end"))
    whole = lists.select(F.struct(key).alias(_K), F.col("acc").cast("binary").alias("__list"))
    parts = ends.join(whole, _K).select(RANGE, _K, F.left("__list", F.col("__end")).alias("__list"))
    # Few bytes go in and many come out, so the number of tasks must not follow the input's size.
    tasks = int(placed.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    joined = ranged.repartition(tasks, RANGE, _K).join(parts.hint("merge"), [RANGE, _K])
    acc = F.left("__list", F.col("size").cast("int")).cast("string").alias("acc")
    return joined.select(*[name for name in placed.columns if name != "size"], acc)


def running_concat(
    df: DataFrame, key: str, text: str, order: str, *, rows_per_range: int = ROWS_PER_RANGE
) -> DataFrame:
    """Running comma-joined ``text`` of each key as ``acc``, with ``order`` and ``key``. Texts must not be null."""
    sizes = running(
        df.select(order, key, F.col(text).alias("__text")), key=[key], order=[order],
        aggs={"size": Sum(F.octet_length("__text") + 1)}, rows_per_range=rows_per_range,
    )
    lists = final_concat(df, key, text, order, rows_per_range=rows_per_range).withColumnRenamed("key", key)
    placed = sizes.select(order, key, (F.col("size") - 1).alias("size"))
    return lists_so_far(placed, lists, key, order, rows_per_range=min(rows_per_range, LISTS_PER_RANGE))


def final_concat(
    df: DataFrame,
    key: Column | str,
    text: Column | str,
    order: str,
    sep: str = ",",
    *,
    rows_per_range: int = ROWS_PER_RANGE,
) -> DataFrame:
    """Closing value of a rolling concatenation: one ordered join per key.

    Built in two levels - ordered pieces per (range, key), then the pieces
    of each key joined in range order - so sorting a hot key is spread out.
    """
    d = df.select(_c(key).alias("key"), _c(text).alias("__t"), F.col(order).alias("__o"))
    d = in_ranges(d, "__o", rows_per_range)
    piece = Concat("__t", "__o", sep).summary()
    pieces = d.groupBy("key", RANGE).agg(piece.alias("__piece"))
    ordered = F.array_sort(F.collect_list(F.struct(F.col(RANGE), F.col("__piece"))))
    return pieces.groupBy("key").agg(
        F.array_join(F.transform(ordered, lambda x: x["__piece"]), sep).alias("acc")
    )
