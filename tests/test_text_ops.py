"""Ranking and statistics rules of the title word counts."""

from __future__ import annotations

from quarry.operators import text


def counts(spark, rows):
    return spark.createDataFrame(rows, "word string, count long")


def test_top_titles_larger_word_wins_and_ascending_output(spark):
    df = counts(spark, [("a", 5), ("b", 5), ("c", 7), ("d", 1)])
    assert [(r.word, r["count"]) for r in text.top_titles(df, 2).collect()] == [("b", 5), ("c", 7)]


def test_statistics_divide_by_parameter(spark):
    df = counts(spark, [("a", 10), ("b", 20), ("c", 33)])
    stats = {r.stat: r.value for r in text.top_title_statistics(df, 10).collect()}
    mean = 63 // 10
    var = sum((mean - c) ** 2 for c in (10, 20, 33)) // 10
    assert stats == {"Sum": 63, "Mean": mean, "Min": 10, "Max": 33, "Var": var}


def test_statistics_do_not_overflow(spark):
    big = 3_000_000_000
    df = counts(spark, [("a", big), ("b", 1)])
    stats = {r.stat: r.value for r in text.top_title_statistics(df, 2).collect()}
    mean = (big + 1) // 2
    assert stats["Var"] == ((mean - big) ** 2 + (mean - 1) ** 2) // 2


def test_statistics_empty_input_gives_no_rows(spark):
    assert text.top_title_statistics(counts(spark, []), 10).count() == 0


def test_sorted_head_and_digest(spark):
    df = counts(spark, [("b", 2), ("a", 2), ("", 3)])
    head = text.sorted_head(df, 100)
    assert [(r.position, r.word, r["count"]) for r in head.collect()] == [
        (1, "", 3), (2, "a", 2), (3, "b", 2)]
    import hashlib
    expected = hashlib.md5("\t3\na\t2\nb\t2\n".encode()).hexdigest()
    assert text.result_digest(head).collect()[0].md5 == expected


def test_frequent_words_threshold(spark):
    df = counts(spark, [("x", 90), ("y", 9), ("z", 1)])
    got = {r.word for r in text.frequent_words(df, 0.05).collect()}
    assert got == {"x", "y"}
