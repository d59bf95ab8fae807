"""As-of join: each row with the state that was in force at its time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def join_as_of(
    rows: DataFrame, changes: DataFrame, key: str, row_time: str, change_time: str, tie_order: Sequence[str], slot_seconds: int = 3600
) -> DataFrame:
    """``rows`` with a struct ``state``: the row of ``changes`` with the same
    ``key`` and the greatest ``change_time`` not after ``row_time``. Of several
    at that time the greatest in ``tie_order`` wins, NULL below any value. It
    is NULL where there is none, or where ``key`` or ``row_time`` is NULL.

    Time is cut into slots. A row meets the changes of its key's own slot (one
    for each second at most, whatever the number of copies) and the last one
    of earlier slots, so the join is on key and slot, and a key that holds many
    rows is spread over its slots.
    """
    state = F.struct(change_time, *tie_order)
    slot_of = {t: F.floor(F.unix_seconds(t) / slot_seconds).alias("__slot") for t in (row_time, change_time)}
    known = changes.where(F.col(key).isNotNull() & F.col(change_time).isNotNull())
    per_second = known.groupBy(key, change_time).agg(F.max(state).alias("__state"))
    in_slot = per_second.groupBy(key, slot_of[change_time]).agg(F.collect_list("__state").alias("__states"))
    asked = rows.where(F.col(key).isNotNull() & F.col(row_time).isNotNull()).select(key, slot_of[row_time]).distinct()
    earlier = Window.partitionBy(key).orderBy("__slot").rowsBetween(Window.unboundedPreceding, -1)
    slots = asked.join(in_slot, [key, "__slot"], "full").select(
        key, "__slot", "__states", F.last(F.array_max("__states"), ignorenulls=True).over(earlier).alias("__before")
    )
    own = F.array_max(F.filter("__states", lambda s: s[change_time] <= F.col(row_time)))
    return (
        rows.withColumn("__slot", slot_of[row_time])
        .join(slots, [key, "__slot"], "left")
        .select(*[F.col(f"`{c}`") for c in rows.columns], F.coalesce(own, "__before").alias("state"))
    )
