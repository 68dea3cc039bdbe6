"""Statements and usage reports of phone numbers on rows made up for the tests."""

from __future__ import annotations

import re

from quarry.operators import statements
from quarry.plans import warehouse_jobs
from tests.conftest import data_root

AMOUNTS = {".06": .06, "5.": 5.0, "12": 12.0, "1,20": None, "": None, None: None, ".": None, "-1": None,
           " 1": None, "1\n": None, "1e3": None, "1d": None, "٣": None, "1.2.3": None, "0" * 60 + "7": 7.0}


def test_readable_amounts(spark):
    frame = spark.createDataFrame([(a,) for a in AMOUNTS], "amount string")
    found = frame.select("amount", statements.readable_amount("amount").alias("number")).collect()
    assert {r.amount: r.number for r in found} == AMOUNTS


def number(text):
    return float(text) if re.fullmatch(r"[0-9]+\.?[0-9]*|\.[0-9]+", text or "") else None


def test_statement_of_all_tables(spark):
    calls = [("1", "2.5"), ("1", "2.5"), ("1", "x"), ("PHONE", "AMOUNT"), ("2", None)]
    recharges = [("3", "10"), ("1", ".5"), ("", "4"), (None, "4")]
    customers = [("1", "old", "1", "N", 5), ("1", None, "2", "S", 9), ("4", "p", None, None, 1),
                 ("PHONE_NUM", "PLAN", "BALANCE", "REGION", 0)]
    found = statements.subscriber_statement(
        spark.createDataFrame(calls, "phone_number string, amount string"),
        spark.createDataFrame(recharges, "phone_number string, amount string"),
        spark.createDataFrame(customers, "phone_number string, plan string, balance string, "
                                         "region string, line_id long")).collect()
    assert {r.phone_number: tuple(r)[1:] for r in found} == {
        "1": (3, 5.0, 1, .5, 1, None, "2", "S"), "2": (1, 0.0, 0, 0.0, 1, None, None, None),
        "3": (0, 0.0, 1, 10.0, 0, None, None, None), "4": (0, 0.0, 0, 0.0, 0, "p", None, None)}


def test_statements_add_up_to_the_calls(spark):
    for folder in ("sf0.001", "odd"):
        data = f"{data_root()}/{folder}"
        calls = [r for r in spark.read.parquet(f"{data}/call_details.parquet").collect()
                 if re.fullmatch("[0-9]+", r.phone_number)]
        rows = warehouse_jobs.subscriber_statement(spark, data).collect()
        assert len({r.phone_number for r in rows}) == len(rows)
        assert sum(r.calls for r in rows) == len(calls)
        assert abs(sum(r.call_amount for r in rows) - sum(number(c.amount) or 0 for c in calls)) < 1e-6


def test_usage_report_with_subtotals(spark):
    data = f"{data_root()}/sf0.001"
    groups = {("all", None, None): []}
    for r in spark.read.parquet(f"{data}/call_details.parquet").collect():
        if re.fullmatch("[0-9]+", r.phone_number):
            for key in (("day_type", r.rec_date, r.call_type), ("day", r.rec_date, None),
                        ("type", None, r.call_type), ("all", None, None)):
                groups.setdefault(key, []).append(r)
    found = {tuple(r)[:3]: tuple(r)[3:] for r in warehouse_jobs.call_usage_report(spark, data).collect()}
    assert set(found) == set(groups)
    for key, rows in groups.items():
        calls, subscribers, *sums = found[key]
        assert (calls, subscribers) == (len(rows), len({r.phone_number for r in rows}))
        for name, total in zip(("duration", "bytes", "amount"), sums):
            want = sum(number(r[name]) or 0 for r in rows)
            assert abs(total - want) <= 1e-9 * max(1, want)


def test_usage_report_of_no_calls(spark):
    empty = spark.read.parquet(f"{data_root()}/sf0.001/call_details.parquet").limit(0)
    assert [tuple(r) for r in statements.usage_report(empty).collect()] == [
        ("all", None, None, 0, 0, 0.0, 0.0, 0.0)]
