"""Texts with very many matches or equal lines; credentials are made up for the tests."""

import time

from quarry.llm import line_runs, secret_scan

SCHEMA = "doc_id bigint, text string"


def test_text_with_many_secrets(spark):
    keys = [f"id{i} password = q7RzT2mXw9Lk{i:06d} 0123456789abcdef{i:06d}-kB4vNc8YdPs3HgJ6fKtWe5uZ" for i
            in range(10_000)]
    text, start = "\n".join(keys), time.time()
    found = secret_scan.find_secrets(spark.createDataFrame([(1, text)], SCHEMA)).first()
    assert time.time() - start < 60
    expected, at = [], 0
    for i, line in enumerate(keys):
        a, b = line.index("password"), line.index(" 0123") + 1
        expected += [(at + a, at + b - 1, "assign"), (at + b, at + b + 22, "hex"),
                     (at + b + 22, at + len(line), "entropy")]
        at += len(line) + 1
    assert [(s.start, s.end, s.kind) for s in found.secret_spans] == expected


def test_text_of_equal_lines(spark):
    line = "ten words that stand in every line of this text"
    rows = [(1, "\n".join([line] * 30_000)), (2, "\n".join(f"{line}\nown {i}" for i in range(20_000)))]
    start = time.time()
    kept = {r.doc_id: r.text for r in line_runs.remove_repeated_lines(
        spark.createDataFrame(rows, SCHEMA)).collect()}
    assert time.time() - start < 90
    assert kept == {1: line, 2: "\n".join(f"own {i}" for i in range(20_000))}
