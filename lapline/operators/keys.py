"""Grouping keys and window specifications shared by the operators.

A *series* is one driver code's clean laps in one race. Initials are not
unique, so two cars sharing initials in a race form one series, as in the
single-race tools this library generalises. Every series window is
partitioned by ``SERIES``; stint windows add ``stint_no``. Hash partitioning
on ``SERIES`` satisfies both, so the whole model chain runs on one exchange.
"""

from __future__ import annotations

from pyspark.sql import Window, WindowSpec

SERIES = ["race_id", "driver_code"]
STINT = ["race_id", "driver_code", "stint_no"]
# Series order: lap number, then running position, then lap time for the
# corrected copies that repeat a lap key with another time. The remaining
# columns only break ties between rows that agree on those three, so every
# result is the same on every run (NULL sorts first, NaN last).
ORDER = ["lap", "position", "lap_time_s", "driver_id", "compound", "tireage", "pitstopduration",
         "nextcompound", "race_time_s"]


def ordered(keys: list[str]) -> WindowSpec:
    return Window.partitionBy(*keys).orderBy(*ORDER)


def running(keys: list[str]) -> WindowSpec:
    return ordered(keys).rowsBetween(Window.unboundedPreceding, Window.currentRow)


def whole(keys: list[str]) -> WindowSpec:
    """The whole partition, but sorted like ``ordered`` so the sorts are shared."""
    return ordered(keys).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
