"""Accounts of telephone subscribers from all-text call, recharge and customer rows."""

from __future__ import annotations

import functools

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.core import stored


def is_phone(col: str = "phone_number") -> Column:
    """True for text made of digits only, which header lines are not."""
    return F.col(col).rlike(r"^[0-9]+\z")


def readable_amount(col: str | Column) -> Column:
    """The number in a text of digits with at most one point, as in ``.06``; null for others."""
    text = F.col(col) if isinstance(col, str) else col
    return F.when(text.rlike(r"^(?=.*[0-9])[0-9]*\.?[0-9]*\z"), text.try_cast("double"))


def subscriber_statement(calls: DataFrame, recharges: DataFrame, customers: DataFrame) -> DataFrame:
    """One row per phone number in any table: usage, charges, recharges and account data.

    Repeated calls and recharges count each time.  Amounts that cannot be read add nothing and are
    counted in ``unreadable_amounts``.  Plan, balance and region are those of the customer row with
    the highest ``line_id``.  All three tables are added up in one aggregate, so a phone
    with very many calls is summed where they are read.
    """
    def amounts(rows: DataFrame, kind: str) -> DataFrame:
        amount = readable_amount("amount")
        return rows.select("phone_number", F.lit(1).alias(kind), amount.alias(f"{kind}_amount"),
                           amount.isNull().alias("unreadable"))

    account = customers.select("phone_number", F.struct("line_id", "plan", "balance", "region")
                               .alias("account"))
    every = functools.reduce(
        lambda a, b: a.unionByName(b, allowMissingColumns=True),
        [amounts(calls, "call"), amounts(recharges, "recharge"), account]).where(is_phone())
    summed = every.groupBy("phone_number").agg(
        F.count("call").alias("calls"), F.sum("call_amount").alias("call_amount"),
        F.count("recharge").alias("recharges"), F.sum("recharge_amount").alias("recharge_amount"),
        F.count_if("unreadable").alias("unreadable_amounts"),
        F.max_by("account", "account.line_id").alias("account"))
    return summed.select(
        "phone_number", "calls", F.coalesce("call_amount", F.lit(0.0)).alias("call_amount"),
        "recharges", F.coalesce("recharge_amount", F.lit(0.0)).alias("recharge_amount"),
        "unreadable_amounts", "account.plan", "account.balance", "account.region")


def usage_report(calls: DataFrame) -> DataFrame:
    """Calls, subscribers and sums by day and call type, with subtotals and a grand total.

    ``level`` is 'day_type', 'day', 'type' or 'all'; columns that a level does not group by are null.
    Values that cannot be read add nothing.  There is always one row for everything.
    """
    rows = calls.where(is_phone()).select(
        "rec_date", "call_type", "phone_number",
        *[readable_amount(c).alias(c) for c in ("duration", "bytes", "amount")])
    # Calls are added up per phone first, so the subtotals only see a phone once a day and type.
    phones = stored(rows.groupBy("rec_date", "call_type", "phone_number").agg(
        F.count(F.lit(1)).alias("calls"), *[F.sum(c).alias(c) for c in ("duration", "bytes", "amount")]),
        "phone-usage")
    sums = [F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("calls", "duration", "bytes", "amount")]
    sides = {"day_type": ["rec_date", "call_type"], "day": ["rec_date"], "type": ["call_type"], "all": []}
    parts = []
    for level, keys in sides.items():
        once = phones.groupBy(*keys, "phone_number").agg(*sums)
        parts.append(once.groupBy(*keys).agg(F.count(F.lit(1)).alias("subscribers"), *sums).select(
            F.lit(level).alias("level"),
            *[F.col(c) if c in keys else F.lit(None).cast("string").alias(c)
              for c in ("rec_date", "call_type")],
            "calls", "subscribers", "duration", "bytes", "amount"))
    return functools.reduce(DataFrame.unionByName, parts)


def readable_day(col: str) -> Column:
    """The date in a text of eight digits ``yyyyMMdd``; null for others and for days that don't exist."""
    dashed = F.regexp_replace(col, r"^([0-9]{4})([0-9]{2})([0-9]{2})\z", "$1-$2-$3")
    return F.when(F.col(col).rlike(r"^[0-9]{8}\z"), dashed.try_cast("date"))


def recharge_periods(calls: DataFrame, recharges: DataFrame) -> DataFrame:
    """Calls and charges of each phone from one recharge day to the day before the next.

    The last period of a phone has no end.  Calls before its first recharge, and rows without a readable
    phone number or day, are left out.  Rows are added up per phone and day first, so the windows
    see a phone at most once a day, however many calls it makes.
    """
    def daily(rows: DataFrame, kind: str) -> DataFrame:
        return rows.where(is_phone()).select(
            "phone_number", readable_day("rec_date").alias("day"), F.lit(1).alias(f"{kind}s"),
            readable_amount("amount").alias(f"{kind}_amount"))

    sums = ["recharges", "recharge_amount", "calls", "call_amount"]
    days = (daily(calls, "call").unionByName(daily(recharges, "recharge"), allowMissingColumns=True)
            .where("day is not null").groupBy("phone_number", "day")
            .agg(*[F.sum(c).alias(c) for c in sums]))
    phone = Window.partitionBy("phone_number")
    latest = F.max(F.when(F.col("recharges") > 0, F.col("day"))).over(phone.orderBy("day"))
    periods = (days.withColumn("recharged_on", latest).where("recharged_on is not null")
               .groupBy("phone_number", "recharged_on")
               .agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in sums]))
    return periods.select(
        "phone_number", "recharged_on", "recharges", "recharge_amount",
        F.lead("recharged_on").over(phone.orderBy("recharged_on")).alias("next_recharge_on"),
        "calls", "call_amount")
