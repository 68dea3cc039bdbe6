"""Website visits against a plain walk through the hits of each address."""

from __future__ import annotations

import datetime as dt
import random

from quarry.operators import visits
from quarry.plans import website_jobs
from tests.conftest import data_root


def expected(hits, pause=dt.timedelta(minutes=30)):
    out, open_visit = [], {}
    for address, at, line_id, page in sorted(hits, key=lambda h: (h[1], h[2])):
        last = open_visit.get(address)
        if last and at - last[2] <= pause:
            last[2], last[3] = at, last[3] + 1
        else:
            open_visit[address] = [address, at, at, 1, page]
            out.append(open_visit[address])
    return sorted(map(tuple, out))


def parsed(line):
    """A hit as (address, time, line id, page), or None."""
    f = line.value.split("\t")
    try:
        numbers = f[1].split(".")
        at = dt.datetime.strptime(f"{f[2]} {f[3]}", "%m/%d/%Y %H:%M:%S")
    except (ValueError, IndexError):
        return None
    if len(numbers) != 4 or not all(n.isdigit() and int(n) < 256 for n in numbers):
        return None
    return f[1], at, line.line_id, f[4]


def test_visits_of_the_logs(spark):
    for folder in ("sf0.01", "odd"):
        data = f"{data_root()}/{folder}"
        lines = spark.read.parquet(f"{data}/landing_lines.parquet").where(
            "path LIKE 'Website/Website-Logs/%' AND line_no > 0").collect()
        hits = [parsed(line) for line in lines]
        assert sorted(map(tuple, website_jobs.website_visits(spark, data).collect())) == expected(
            [h for h in hits if h])
        assert website_jobs.quarantined_website_lines(spark, data).count() == hits.count(None)


def test_pauses_ties_and_midnight(spark):
    rnd, day = random.Random(1), dt.datetime(2031, 3, 30, 22)
    hits = [("10.0.0.1", day + dt.timedelta(seconds=s), i, f"/{i}") for i, s in enumerate(
        [0, 0, 1800, 3600, 5401, 7199, 7200, 9000, 10801, 90000])]
    hits += [("10.0.0.2", day + dt.timedelta(minutes=rnd.randrange(3000)), 100 + i, None)
             for i in range(200)]
    rnd.shuffle(hits)
    frame = spark.createDataFrame(hits, "address string, at timestamp_ntz, line_id long, page string")
    found = sorted(visits.visits(frame).collect(), key=lambda r: r[:4])
    assert [tuple(r) for r in found] == sorted(expected(hits), key=lambda r: r[:4])


def test_lines_that_are_no_hits(spark):
    # Made-up log lines.
    bad = {"address": ["1\t256.1.1.1\t1/2/2031\t1:02:03\t/a\t", "1\t1.1.1\t1/2/2031\t1:02:03\t/a\t", "1",
                       "", "1\t1.1.1.1\n\t1/2/2031\t1:02:03\t/a\t"],
           "date": ["1\t1.1.1.1\t2/30/2031\t1:02:03\t/a\t", "1\t1.1.1.1\t\t\t\t", "1\t1.1.1.1"],
           "time": ["1\t1.1.1.1\t2/3/2031\t24:00:00\t/a\t", "1\t1.1.1.1\t2/3/2031\t1:02:60\t/a\t",
                    "1\t1.1.1.1\t2/3/2031"]}
    rows = [(v, reason) for reason, lines in bad.items() for v in lines]
    rows.append(("1\t0.10.255.9\t12/31/2031\t23:59:59", None))
    frame = spark.createDataFrame(rows, "value string, expected string")
    for r in visits.parse_hits(frame).collect():
        assert r.reason == r.expected, r.value
