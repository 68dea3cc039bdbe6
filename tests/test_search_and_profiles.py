"""Search index, recharge periods, column profiles and compaction on rows made up for the tests."""

from __future__ import annotations

import datetime
import math
import re
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from quarry.operators import catalog, statements, text, wide
from quarry.plans import text_jobs, warehouse_jobs, wide_jobs
from tests.conftest import data_root


def test_search_index_of_small_lines(spark):
    lines = ["Red fox, red hen", "the RED barn", "", "the", None, "red"]
    frame = spark.createDataFrame(list(enumerate(lines)), "line_no long, value string")
    stop = spark.createDataFrame([("the",)], "item string")
    words = {n: Counter(w for w in re.split("[ ,]+", (t or "").lower()) if w not in ("", "the"))
             for n, t in enumerate(lines)}
    holding = Counter(w for c in words.values() for w in c)
    want = {(w, n): (k, k * math.log(len(lines) / holding[w])) for n, c in words.items()
            for w, k in c.items()}
    rows = text.search_index(frame, " ,", stop).collect()
    assert len(rows) == len(want)
    for r in rows:
        occurrences, weight = want[r.word, r.line_no]
        assert r.occurrences == occurrences and abs(r.weight - weight) < 1e-12
    assert text.search_index(frame.limit(0), " ,", stop).count() == 0


def test_written_index_adds_up_to_the_title_counts(spark, scratch_dir):
    data = f"{data_root()}/sf0.001"
    text_jobs.run_title_search_index(spark, data, f"{scratch_dir}/index")
    index = spark.read.parquet(f"{scratch_dir}/index")
    found = {r.word: r.n for r in index.groupBy("word").agg(F.sum("occurrences").alias("n")).collect()}
    counts = {r["word"]: r["count"] for r in text_jobs.title_count(spark, data).collect() if r["word"]}
    assert found == counts


def brute_periods(calls, recharges):
    def readable(rows):
        for phone, day, amount in rows:
            if re.fullmatch("[0-9]+", phone or "") and re.fullmatch("[0-9]{8}", day or ""):
                try:
                    day = datetime.date(int(day[:4]), int(day[4:6]), int(day[6:]))
                except ValueError:
                    continue
                good = re.fullmatch(r"[0-9]+\.?[0-9]*|\.[0-9]+", amount or "")
                yield phone, day, float(amount) if good else 0.0
    days = defaultdict(lambda: defaultdict(list))
    for phone, day, amount in readable(recharges):
        days[phone][day].append(amount)
    calls, out = list(readable(calls)), {}
    for phone, by_day in days.items():
        order = sorted(by_day)
        for day, after in zip(order, order[1:] + [None]):
            inside = [a for p, d, a in calls if p == phone and d >= day and (not after or d < after)]
            out[phone, day] = (len(by_day[day]), round(sum(by_day[day]), 6), after, len(inside),
                               round(sum(inside), 6))
    return out


def test_recharge_periods(spark):
    calls = [("1", "20240101", "9"), ("1", "20240105", "1.5"), ("1", "20240105", "1.5"),
             ("1", "20240109", "x"), ("1", "20240110", ".5"), ("1", "20240231", "7"), ("2", "20240105", "1"),
             ("1", None, "7"), ("HEAD", "20240105", "7"), (None, "20240105", "7"), ("1", "2024-1-5", "7")]
    recharges = [("1", "20240105", "10"), ("1", "20240105", "5"), ("1", "20240110", None),
                 ("3", "20240229", "2"), ("3", "20230229", "2"), ("3", "2024011", "2")]
    schema = "phone_number string, rec_date string, amount string"
    found = statements.recharge_periods(spark.createDataFrame(calls, schema),
                                        spark.createDataFrame(recharges, schema)).collect()
    assert {(r.phone_number, r.recharged_on): (r.recharges, round(r.recharge_amount, 6), r.next_recharge_on,
                                               r.calls, round(r.call_amount, 6)) for r in found
            } == brute_periods(calls, recharges)


def test_recharge_periods_of_the_tables(spark):
    data = f"{data_root()}/odd"
    tables = warehouse_jobs.table_rows(spark, data)
    want = brute_periods(*[[tuple(r) for r in tables[t].select("phone_number", "rec_date", "amount").collect()]
                           for t in ("call_detail_records", "recharge_details")])
    rows = warehouse_jobs.recharge_periods(spark, data).collect()
    assert len(rows) == len(want)
    assert {(r.phone_number, r.recharged_on): (r.recharges, r.next_recharge_on, r.calls) for r in rows} == {
        k: (v[0], v[2], v[3]) for k, v in want.items()}


def test_column_profile(spark):
    values = ["5", "-5.", ".5", ".", "-", "", " 5", "1.2.3", "5\n", "--1", None, None, "é猫🙂", "5"]
    frame = spark.createDataFrame([(v, None) for v in values], "a string, b string")
    a, b = catalog.column_profile(frame, "t").orderBy("position").collect()
    assert tuple(a) == ("t", "a", 1, 14, 2, 1, 4, 5, 11)
    assert tuple(b) == ("t", "b", 2, 14, 14, 0, 0, None, 0)
    assert [tuple(r)[3:] for r in catalog.column_profile(frame.limit(0), "t").collect()] == [
        (0, 0, 0, 0, None, 0)] * 2


def test_compaction_keeps_what_reads_see(spark, scratch_dir):
    data = f"{data_root()}/odd"
    report = {(r.table_name, r.family): r for r in wide_jobs.wide_compact(
        spark, data, f"{scratch_dir}/store").collect()}
    plain = wide_jobs.current_cells(spark, data)
    cells = {(r.table_name, r.family): r["count"] for r in plain.groupBy("table_name", "family").count().collect()}
    assert {k: r.writes_after for k, r in report.items()} == cells
    store = wide.WideStore(spark, f"{scratch_dir}/store")
    assert sorted(map(tuple, store.cells().collect())) == sorted(map(tuple, plain.collect()))
    assert all(r.writes_before == r.writes_after for r in store.compact().collect())
    key = plain.orderBy("table_name", "row_key", "family", "qualifier").first()
    late = [(10**9 + i, 10**9 + i, *key[:4], value, key.version + step)
            for i, (value, step) in enumerate([("older", -1), ("newer", 1)])]
    store.put(spark.createDataFrame(late, wide.PUT_SCHEMA))
    now = {tuple(r)[:4]: r.value for r in store.cells().collect()}
    assert now == {tuple(r)[:4]: r.value for r in plain.collect()} | {tuple(key)[:4]: "newer"}
