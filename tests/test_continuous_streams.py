"""Stream queries with an interval go on until they are stopped, and pick up where they ended."""

from __future__ import annotations

from collections import Counter
from datetime import date, datetime
from pathlib import Path

import pytest

from quarry.streaming import counts, sources, trends


@pytest.fixture
def landing(scratch_dir):
    folder = Path(scratch_dir) / "in"
    folder.mkdir()
    return folder


def words_in(spark, landing, files=None):
    return counts.sentence_words(sources.line_stream(spark, str(landing), files, fmt="text"))


def test_top_words_go_on_with_later_files(spark, scratch_dir, landing):
    (landing / "a.txt").write_text("red red blue\n")
    out = f"{scratch_dir}/out"
    query = counts.run_top_words(words_in(spark, landing), out, f"{scratch_dir}/progress", n=2,
                                 every="1 second")
    try:
        query.processAllAvailable()
        assert [tuple(r) for r in counts.final_top(spark, out).orderBy("position").collect()] == [
            (1, "red", 2), (2, "blue", 1)]
        (landing / "b.txt").write_text("blue blue green\n")
        query.processAllAvailable()
        assert query.isActive
        assert [tuple(r) for r in counts.final_top(spark, out).orderBy("position").collect()] == [
            (1, "blue", 3), (2, "red", 2)]
    finally:
        query.stop()


def test_lines_go_on_with_later_files(spark, scratch_dir, landing):
    (landing / "a.txt").write_text("one\ntwo\n")
    out = f"{scratch_dir}/out"
    query = sources.run_line_stream(sources.line_stream(spark, str(landing), fmt="text"), out,
                                    f"{scratch_dir}/progress", every="1 second")
    try:
        query.processAllAvailable()
        (landing / "b.txt").write_text("three\n")
        query.processAllAvailable()
        assert query.isActive
    finally:
        query.stop()
    assert Counter(r.value for r in spark.read.parquet(out).collect()) == Counter(
        ["one", "two", "three"])


def test_totals_over_many_batches_and_restarts(spark, scratch_dir, landing):
    out, expected = f"{scratch_dir}/out", Counter()
    assert counts.final_top(spark, out).count() == 0 == counts.final_totals(spark, out).count()
    for run in range(3):
        for i in range(3):
            text = ["hot"] * (run + 2) + [f"w{'x' * i}", "x" * run]
            (landing / f"{run}-{i}.txt").write_text(" ".join(text))
            expected.update(w for w in text if w)
        counts.run_word_totals(words_in(spark, landing, 1), out, f"{scratch_dir}/progress", fold_every=2)
        found = counts.final_totals(spark, out, fold_every=2).collect()
        assert {r.word: r["count"] for r in found} == expected
    assert counts.last_batch(spark, out) == 8


def test_numbers_of_a_hot_word_across_restarts(spark, scratch_dir, landing, monkeypatch):
    monkeypatch.setattr(counts, "NUMBERS_PER_RANGE", 7)
    out, expected = f"{scratch_dir}/out", Counter()
    for run in range(2):
        for i in range(4):
            (landing / f"{run}-{i}.txt").write_text(f"hot {'hot ' * 50 * i}rare\n\nhot")
            expected.update({"hot": 2 + 50 * i, "rare": 1, "": 1})
        counts.run_running_count(words_in(spark, landing, 3), out, f"{scratch_dir}/progress")
    assert Counter(map(tuple, spark.read.parquet(out).collect())) == Counter(
        (word, n) for word, total in expected.items() for n in range(1, total + 1))


def test_sentences_are_drawn_from_the_list(spark, scratch_dir):
    sentences = spark.createDataFrame([("a b",), ("c",), ("c",), ("d e f",)], "value string")
    stream = sources.sentence_stream(spark, sentences, seed=1, source="rate-micro-batch",
                                     rows_per_batch=300)
    sources.run_line_stream(stream, f"{scratch_dir}/out", f"{scratch_dir}/progress")
    drawn = Counter(r.value for r in spark.read.parquet(f"{scratch_dir}/out").collect())
    assert set(drawn) == {"a b", "c", "d e f"} and min(drawn.values()) > 60
    with pytest.raises(ValueError):
        sources.sentence_stream(spark, sentences.limit(0))


def test_daily_totals_are_corrected_by_late_and_repeated_files(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(trends, "LINES_PER_ENTRY", 2)
    folder, out = f"{scratch_dir}/in", f"{scratch_dir}/out"
    stop = spark.createDataFrame([("the",)], "item string")

    def deliver(name, texts, day, hour=12):
        rows = [(name, i, text, datetime(2031, 1, day, hour)) for i, text in enumerate(texts)]
        spark.createDataFrame(rows, sources.STREAM_LINE_SCHEMA).coalesce(1).write.mode("append").parquet(
            folder)

    def found():
        trends.run_daily_totals(sources.line_stream(spark, folder, 1), stop, out,
                                f"{scratch_dir}/progress", fold_every=2)
        return {(r.day.day, r.word, r["count"], r.change)
                for r in trends.daily_trends(spark, out, fold_every=2).collect()}

    deliver("a", ["The red Red", "blue", "blue"], 3)
    deliver("b", ["red"], 4)
    first = {(3, "red", 2, 2), (3, "blue", 2, 2), (4, "red", 1, -1)}
    assert found() == first
    deliver("a", ["The red Red", "blue", "blue"], 5)  # again, later: changes nothing
    deliver("b", ["red"], 4, hour=23)
    assert found() == first
    deliver("a", ["The red Red", "green"], 1)  # one line was older than known, one has a new text
    assert found() == {(1, "red", 2, 2), (1, "green", 1, 1), (3, "blue", 2, 2), (4, "red", 1, 1)}
    assert trends.daily_trends(spark, out, fold_every=2).schema.simpleString() == (
        "struct<day:date,word:string,count:bigint,change:bigint>")
    assert date(2031, 1, 2) not in {r.day for r in trends.daily_trends(spark, out, 2).collect()}
