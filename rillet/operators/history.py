"""What was known at a given moment: joins with the past of another input.

Each row is matched with all records of its key up to and including its own
time, however old they are.  Time is cut into stretches: the records of the
row's own stretch are combined in order, and those of earlier stretches come in
as one value per stretch.  So no task sorts more than one stretch of one key,
even if a single key holds most of the rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

STRETCH_SECONDS = 3600


def stretch_start(micros: Column, seconds: int = STRETCH_SECONDS) -> Column:
    """The start of the stretch of time that holds a moment, both in microseconds."""
    return micros - F.pmod(micros, F.lit(seconds * 1_000_000))


def _up_to(
    rows: DataFrame, records: DataFrame, keys: list[str], at: str, value: str, combine: Callable[[Column], Column], merge: Callable[[Column, Column], Column]
) -> DataFrame:
    """``rows`` with ``value`` combined over the records of the same keys up to each row's time."""
    key = [F.col(k).alias(f"_k{i}") for i, k in enumerate(keys)]
    names, moment = [f"_k{i}" for i in range(len(keys))], F.unix_micros(at).alias("_at")
    past = records.dropna(subset=[*keys, at]).groupBy(*key, moment).agg(combine(F.col(value)).alias("_value"))
    asked = rows.select(*key, moment, F.struct(*rows.columns).alias("_row"))
    events = past.unionByName(asked, allowMissingColumns=True).withColumn("_stretch", stretch_start(F.col("_at")))
    place = [*names, "_stretch"]
    totals = events.groupBy(*place).agg(combine(F.col("_value")).alias("_total")).dropna(subset=names)
    before = Window.partitionBy(*names).orderBy("_stretch").rowsBetween(Window.unboundedPreceding, -1)
    earlier = totals.select(*place, combine(F.col("_total")).over(before).alias("_earlier"))
    # Records of the same moment are peers in this order, so they count too.
    within = combine(F.col("_value")).over(Window.partitionBy(*place).orderBy("_at"))
    matched = events.withColumn("_within", within).where(F.col("_row").isNotNull()).join(earlier, place, "left")
    return matched.select("_row.*", merge(F.col("_within"), F.col("_earlier")).alias(value))


def latest_known(rows: DataFrame, records: DataFrame, keys: list[str], at: str, order: list[str], values: list[str], name: str = "known") -> DataFrame:
    """Each row with the last record of its keys at or before its time, as a struct column ``name``.

    Both inputs have the columns ``keys`` and the time ``at``.  Between records
    of the same time, the one with the largest ``order`` counts.  Without a
    record the struct is null; null keys match nothing.  Every row stays.
    """
    fields = [at, *order, *[v for v in values if v not in order]]
    known = records.select(*keys, at, F.struct(*fields).alias(name))
    return _up_to(rows, known, keys, at, name, F.max, lambda within, earlier: F.coalesce(within, earlier))


def count_until(rows: DataFrame, records: DataFrame, keys: list[str], at: str, name: str = "count") -> DataFrame:
    """Each row with the number of records of its keys at or before its time; 0 if there are none."""
    ones = records.select(*keys, at, F.lit(1).cast("long").alias(name))
    none = F.lit(0).cast("long")
    return _up_to(rows, ones, keys, at, name, F.sum, lambda within, earlier: F.coalesce(within, none) + F.coalesce(earlier, none))
