"""Feedback iteration over records: apply a step while a condition holds.

Each round is one ``select``/``filter`` over the rows still in the loop;
rows that leave it are set aside. Every ``checkpoint_every`` rounds the rows are
written to the shared checkpoint folder and read back, so long loops neither
grow the plan without bound nor depend on executor-local data.

For a constant decrement the number of rounds is known in closed form; see
``rivulet.operators.records.deplete``, which the stock job uses.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rivulet.session import work_dir
from rivulet.sources.sinks import write_table

_LOOPING = "__looping"


def iterate(
    df: DataFrame,
    step: Callable[[DataFrame], DataFrame],
    condition: Callable[[DataFrame], Column],
    max_rounds: int,
    steps_col: str = "steps",
    checkpoint_every: int = 10,
) -> DataFrame:
    """Apply ``step`` to each row while ``condition`` holds; count the rounds.

    Returns every row after its last step with a ``steps_col`` count. Raises
    if rows remain in the loop after ``max_rounds`` rounds. Rows are written
    every ``checkpoint_every`` rounds; those that have finished are not written again.
    """
    looping = df.withColumn(steps_col, F.lit(0).cast("bigint"))
    done = None
    for start in range(0, max_rounds + 1, checkpoint_every):
        rows = None
        for _ in range(start, min(start + checkpoint_every, max_rounds + 1)):
            again = F.coalesce(condition(looping), F.lit(False))
            finished = looping.filter(~again).withColumn(_LOOPING, F.lit(False))
            rows = finished if rows is None else rows.unionByName(finished)
            looping = step(looping.filter(again)).withColumn(steps_col, F.col(steps_col) + 1)
        rows = rows.unionByName(looping.withColumn(_LOOPING, F.lit(True)))
        written = write_table(rows, work_dir(df.sparkSession, "rounds"))
        finished = written.filter(~F.col(_LOOPING)).drop(_LOOPING)
        done = finished if done is None else done.unionByName(finished)
        looping = written.filter(_LOOPING).drop(_LOOPING)
        if looping.isEmpty():
            return done
    raise RuntimeError(f"iteration did not finish within {max_rounds} rounds")


def trace(
    df: DataFrame,
    state_type: str,
    step: Callable[[Column], Column],
    condition: Callable[[Column], Column],
    max_steps: int,
    steps_per_round: int = 50,
) -> DataFrame:
    """Every state that each row passes through, one row for each.

    ``df`` has a column ``state``, a struct of ``state_type``. While ``condition`` holds for
    a row's state, ``step`` gives the next one; both are expressions and may depend
    on all of its fields. A row takes up to ``steps_per_round`` steps in one go, and
    only rows with more to do enter the next round, from a written table. Returns the other
    columns, ``step`` (0 for the first state) and ``state``. Raises if a row takes more than ``max_steps``.
    """
    others = [name for name in df.columns if name != "state"]

    def last(states: Column) -> Column:
        return F.element_at(states, -1)

    def further(states: Column, _: Column) -> Column:
        following = F.array(step(last(states))).cast(f"array<{state_type}>")
        return F.when(condition(last(states)), F.concat(states, following)).otherwise(states)

    rows, found, taken = df, None, 0
    while True:
        first = F.array(F.col("state")).cast(f"array<{state_type}>")
        # One step more than allowed shows whether a row would go on.
        size = min(steps_per_round, max_steps + 1 - taken)
        states = F.aggregate(F.sequence(F.lit(1), F.lit(size)), first, further)
        written = write_table(rows.select(*others, states.alias("states")), work_dir(df.sparkSession, "trace"))
        own = written.select(*others, F.posexplode("states").alias("step", "state"))
        own = own.where("step > 0" if taken else "true").withColumn("step", F.col("step") + taken)
        found = own if found is None else found.unionByName(own)
        taken += size
        rows = written.where(F.size("states") > size).select(*others, last(F.col("states")).alias("state"))
        rows = rows.where(condition(F.col("state"))) if taken <= max_steps else rows
        if rows.isEmpty():
            return found
        if taken > max_steps:
            raise RuntimeError(f"iteration did not finish within {max_steps} steps")
