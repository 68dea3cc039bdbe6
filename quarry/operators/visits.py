"""Visits to a website: series of hits from one address without a long pause."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PAUSE_MINUTES = 30
_BYTE = "0*(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"


def parse_hits(lines: DataFrame) -> DataFrame:
    """``lines`` with ``address``, ``at`` and ``page`` from tab-separated log lines.

    The fields are log id, address, date (month/day/year), time of day, landing page and source.
    ``at`` has no zone.  ``reason`` says why a line is no hit: 'address', 'date' or 'time' (the first
    that is missing or does not exist); it is null for hits.
    """
    field = F.split("value", "\t", -1)
    address, date, time = [F.coalesce(F.get(field, i), F.lit("")) for i in (1, 2, 3)]
    day = [F.regexp_extract(date, "^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$", g).try_cast("int")
           for g in (3, 1, 2)]
    clock = [F.regexp_extract(time, "^([0-9]{1,2}):([0-9]{2}):([0-9]{2})$", g).try_cast("int")
             for g in (1, 2, 3)]
    midnight = F.try_make_timestamp_ntz(*day, F.lit(0), F.lit(0), F.lit(0))
    at = F.when(clock[2] < 60, F.try_make_timestamp_ntz(*day, *clock))
    return lines.select(
        "*", address.alias("address"), at.alias("at"), F.get(field, 4).alias("page"),
        F.when(~address.rlike(rf"^{_BYTE}(\.{_BYTE}){{3}}\z"), "address")
        .when(midnight.isNull(), "date").when(at.isNull(), "time").alias("reason"))


def visits(hits: DataFrame, pause_minutes: int = PAUSE_MINUTES) -> DataFrame:
    """``address, started_at, ended_at, hits, entry_page`` of every visit.

    ``hits`` has the columns ``address, at, page, line_id``.  A pause of more than
    ``pause_minutes`` ends a visit; the entry page is that of its first hit, of several at
    the same time that of the lowest ``line_id``.

    Hits of an address within the same ``pause_minutes`` of the clock always belong together.  They
    are added up first, so a busy address brings a few rows a day to the step that joins them.
    """
    slot = F.floor((F.hour("at") * 60 + F.minute("at")) / pause_minutes).alias("slot")
    slots = (hits.groupBy("address", F.to_date("at").alias("day"), slot)
             .agg(F.min("at").alias("first"), F.max("at").alias("last"),
                  F.count(F.lit(1)).alias("hits"),
                  F.min(F.struct("at", "line_id", "page")).alias("entry")))
    order = Window.partitionBy("address").orderBy("first")
    pause = F.col("first") - F.lag("last").over(order)
    begins = F.coalesce(pause > F.make_dt_interval(mins=F.lit(pause_minutes)), F.lit(True))
    numbered = slots.withColumn("begins", begins.cast("int")).withColumn(
        "visit", F.sum("begins").over(order))
    return numbered.groupBy("address", "visit").agg(
        F.min("first").alias("started_at"), F.max("last").alias("ended_at"),
        F.sum("hits").alias("hits"), F.min("entry")["page"].alias("entry_page")).drop("visit")
