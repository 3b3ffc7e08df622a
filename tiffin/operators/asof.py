"""As-of lookup: for every row the last event of its key at or before its moment.

A key can hold a third of all rows, so its history is not walked in one task.
Time is cut into slots of a quarter of an hour. Of several events in one second
only the last counts, so a slot holds at most one event a second. Each slot
also carries the last event before it; these few are passed on along the slots
of a key, of which there are as many as the calendar has, not as the data has.
A row then needs only its own slot.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SLOT_SECONDS = 900


def with_last_event(rows: DataFrame, events: DataFrame, key: str, at: str, order: str, values: Sequence[str]) -> DataFrame:
    """``rows`` with ``values`` of their key's last event at or before ``at``, and ``event_at``.

    ``at`` counts seconds in both tables; of events in the same second the one
    with the highest ``order`` counts, NULLs in ``values`` included. No row is
    dropped or repeated: without an earlier event, or with a NULL ``key`` or
    ``at``, the new columns are NULL.
    """
    slot = F.floor(F.col(at) / SLOT_SECONDS)
    known = F.col(key).isNotNull() & F.col(at).isNotNull()
    last = events.where(known).groupBy(key, at).agg(F.max_by(F.struct(*values), F.struct(order)).alias("_v"))
    timeline = last.groupBy(key, slot.alias("_slot")).agg(F.sort_array(F.collect_list(F.struct(F.col(at).alias("t"), F.col("_v").alias("v")))).alias("_own"))
    asked = rows.where(known).select(key, slot.alias("_slot")).distinct()
    before = Window.partitionBy(key).orderBy("_slot").rowsBetween(Window.unboundedPreceding, -1)
    carried = F.last(F.try_element_at("_own", F.lit(-1)), ignorenulls=True).over(before)
    slots = asked.join(timeline, [key, "_slot"], "full").select(
        F.col(key).alias("_key"), "_slot", F.concat(F.array(carried), F.coalesce("_own", F.expr("array()"))).alias("_events"))
    found = rows.withColumn("_at_slot", slot).join(slots, (F.col(key) == F.col("_key")) & (F.col("_at_slot") == F.col("_slot")), "left")
    event = F.try_element_at(F.filter("_events", lambda e: e["t"] <= F.col(at)), F.lit(-1))
    return found.withColumn("_event", event).select(
        *rows.columns, *[F.col(f"_event.v.{v}").alias(v) for v in values], F.col("_event.t").alias("event_at"))
