"""Joins what tasks found into one result, without bringing it all to one place.

Tasks emit states of a bounded size, such as a matrix. States meet in groups, each
group becomes one state, and so on until one is left. So no task holds more than a
group, however many tasks there were.
"""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporium.llm.staging import Staging

STATE = "part long, state binary"
GROUP_BYTES = 1 << 26


def state_of_task(state: bytes) -> pa.RecordBatch:
    part = TaskContext.get().partitionId()
    return pa.RecordBatch.from_arrays([pa.array([part], pa.int64()), pa.array([state], pa.binary())], names=["part", "state"])


def fold_states(states: DataFrame, join: Callable[[list[bytes]], bytes], state_bytes: int, stage: Staging) -> bytes | None:
    """All ``states`` (``STATE``) joined into one; None if there are none."""
    group = min(64, max(2, GROUP_BYTES // max(1, state_bytes)))

    def run(table: pa.Table) -> pa.Table:
        part = table.column("part")[0].as_py() // group
        return pa.table({"part": pa.array([part], pa.int64()), "state": pa.array([join(table.column("state").to_pylist())], pa.binary())})

    states = stage.table(states, "states")
    while states.count() > 1:
        joined = states.groupBy((F.col("part") / group).cast("long")).applyInArrow(run, STATE)
        states = stage.table(joined, "states")
    last = states.first()
    return last and bytes(last.state)
