"""Duplicate finders against brute force on small rows; all texts are made up for the tests."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from quarry.llm import (content_sort, lattice, line_runs, parity_join, suffix_arrays)

DOCS = "doc_id bigint, text string, id string, component string"
WORDS = "ash birch cedar elm fir hazel larch maple oak pine rowan spruce willow yew".split()


def made_up(seed: int, n: int) -> str:
    r = random.Random(seed)
    return " ".join(r.choice(WORDS) + str(r.randrange(90)) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    long = made_up(1, 400)
    near = long.split(" ")
    near[50] = near[300] = "changed"
    return [long, long, " ".join(near), long.replace(" ", "\t ", 3), None, "", " \n", "one two",
            "One TWO", "é ß 猫", made_up(2, 300) + "\n" + long[:900] + "\n" + made_up(3, 50),
            made_up(4, 60), "x" * 700, long + " " + long, made_up(5, 3000)]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(10 + i, t, "clash", "clash") for i, t in enumerate(texts)],
                                 DOCS)


def test_exact_duplicates(docs, texts):
    plain = [re.sub(r"[\x20\x09-\x0D]+", " ", t or "") for t in texts]
    for row in content_sort.exact_duplicates(docs).collect():
        same = [10 + i for i, t in enumerate(plain) if t == plain[row.doc_id - 10]]
        assert (row.keep_id, row.group_size) == (min(same), len(same))
        assert row.kept == (row.doc_id == min(same))


def test_frequent_texts_are_grouped_without_sorting(spark):
    df = spark.range(1000).selectExpr("id AS doc_id", "if(id % 2 = 0, 'a  b', string(id)) AS text")
    rows = {r.doc_id: r for r in content_sort.exact_duplicates(df).collect()}
    assert len(rows) == 1000 and rows[998].keep_id == 0 and rows[998].group_size == 500
    assert rows[3].group_size == 1


def _sets(texts, words):
    out = []
    for t in texts:
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        out.append({tuple(w[i:i + words]) for i in range(max(1, len(w) - words + 1))} if w
                   else set())
    return out


def test_similar_documents(docs, texts):
    sets = _sets(texts, 4)
    component = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= 85 * len(a | b):
                    component[i] = component[j] = min(component[i], component[j])
    found = {r.doc_id: r for r in parity_join.similar_documents(docs, 4, 85).collect()}
    assert [found[10 + i].n_shingles for i in range(len(texts))] == [len(s) for s in sets]
    assert [found[10 + i].component_id - 10 for i in range(len(texts))] == component


@pytest.mark.parametrize("block_bytes", [1, 100, 250_000])
def test_shingles_of_odd_words(monkeypatch, block_bytes):
    monkeypatch.setattr(parity_join, "TEXT_BYTES", block_bytes)
    draw = random.Random(2)
    texts = ["".join(draw.choices("abAB \t\n\0é猫\x1f\x85", k=draw.choice([0, 1, 5, 9, 17, 60])))
             for _ in range(1000)] + ["a" * 700, "A" * 701, None, "a b c", "a  B\nc"]
    by_set, by_hashes = {}, {}
    wanted = _sets(texts, 4)
    for first, end, data, edges in parity_join._blocks(pa.array(texts)):
        found = parity_join.shingle_sets(data, edges, 4)
        row = (found >> np.uint64(parity_join.HASH_BITS)).astype(int)
        for i in range(first, end):
            hashes = frozenset((found[row == i - first] << np.uint64(12)).tolist())
            assert len(hashes) == len(wanted[i])
            assert by_set.setdefault(frozenset(wanted[i]), hashes) == hashes
            assert by_hashes.setdefault(hashes, wanted[i]) == wanted[i]


def test_texts_are_cut_into_shingles_once(spark):
    cut = spark.sparkContext.accumulator(0)

    def counted(text):
        cut.add(1)
        return text

    rows = spark.createDataFrame([(i, made_up(i, 50)) for i in range(20)], "doc_id long, text string")
    docs = rows.withColumn("text", F.udf(counted)("text"))
    assert parity_join.similar_documents(docs, 4, 85).count() == 20
    assert cut.value == 20


@pytest.mark.parametrize("percent", [80, 85])
def test_unrelated_sets_share_no_sketch_words(percent):
    r = np.random.default_rng(4)
    sizes = np.repeat([8, 20, 50, 150, 400, 1000, 2500], 60)
    owner = np.repeat(np.arange(len(sizes)), sizes).astype(np.uint64)
    hashes = r.integers(0, 1 << parity_join.HASH_BITS, len(owner), dtype=np.uint64)
    sets = np.unique(owner << np.uint64(parity_join.HASH_BITS) | hashes)
    keys, _ = parity_join.sketch_words(sets, len(sizes), parity_join.Bands(percent))
    assert len(np.unique(keys)) == len(keys)


def test_documents_with_a_common_half_are_not_compared_as_texts(monkeypatch, spark):
    compared, tiles = [], parity_join._tiles
    monkeypatch.setattr(parity_join, "_tiles", lambda families, percent: compared.extend(
        r.id for r in families.collect()) or tiles(families, percent))
    common = [f"c{i}" for i in range(200)]
    texts = [" ".join(common + [f"w{n}x{i}" for i in range(120)]) for n in range(60)]
    texts.append(texts[7] + " end")
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.component_id for r in parity_join.similar_documents(docs, 4, 85).collect()}
    assert found == {n: n for n in range(60)} | {60: 7}
    assert sorted(compared) == [7, 60]


@pytest.mark.parametrize("percent", [80, 85])
def test_parities_never_part_similar_sets(percent):
    draw = np.random.default_rng(3)
    for size in (1, 9, 30, 127, 128, 129, 500, 5000):
        apart = size * (100 - percent) // 100
        whole = draw.integers(0, 1 << 52, size, np.uint64)
        sets = [np.unique(whole), np.unique(whole[apart:])]
        rows = np.concatenate([s | np.uint64(i << 52) for i, s in enumerate(sets)])
        sizes = np.array([len(s) for s in sets])
        parities = parity_join._folded(parity_join._parities(rows, sizes))
        assert parity_join._alike(np.array([4, 5]), sizes, parities, percent) == [(5, 4)]


def test_connected_ids_point_to_the_smallest():
    order = np.random.default_rng(5).permutation(3000).tolist()
    chains = [*zip(order[:2000], order[1:2000]), *zip(order[2000:], order[2001:])]
    found = parity_join._stars(chains).to_pylist()
    assert {(r["src"], r["dst"]) for r in found} == {
        (i, min(part)) for part in (order[:2000], order[2000:]) for i in part if i != min(part)}
    assert parity_join._stars([]).num_rows == 0


def test_blocks_link_the_same_documents(monkeypatch, docs):
    expected = sorted(parity_join.similar_documents(docs, 4, 85).collect())
    monkeypatch.setattr(parity_join, "BLOCK_DOCUMENTS", 1)
    assert sorted(parity_join.similar_documents(docs, 4, 85).collect()) == expected


def _check_repeated_strings(docs, texts):
    data, size = [(t or "").encode() for t in texts], suffix_arrays.LENGTH
    starts = {}
    for d in data:
        for i in range(len(d) - size + 1):
            starts[d[i:i + size]] = starts.get(d[i:i + size], 0) + 1
    for row in suffix_arrays.remove_repeats(docs).collect():
        d = data[row.doc_id - 10]
        gone = np.zeros(len(d), bool)
        for i in range(len(d) - size + 1):
            gone[i:i + size] |= starts[d[i:i + size]] > 1
        assert bytes(row.kept) == bytes(np.frombuffer(d, np.uint8)[~gone])
        assert sum(s.end - s.start for s in row.spans) == gone.sum()


def test_repeated_strings(docs, texts):
    _check_repeated_strings(docs, texts)


def test_counted_strings_are_joined_without_sorting_them(spark):
    shared, size = made_up(11, 200)[:700], suffix_arrays.LENGTH
    texts = {1: made_up(12, 20) + shared, 2: shared[:450] + made_up(13, 40) + shared[450:], 3: shared[:199]}
    rows = [(i, at, 5, text[at:at + 330].encode()) for i, text in texts.items()
            for at in range(0, len(text), 60)]
    pieces = spark.createDataFrame(rows * 2, "id bigint, first int, anchor bigint, piece binary")
    found = suffix_arrays._counted(pieces)
    covered = {(r.id, at) for r in found.collect() for at in range(r.first, r.end)}
    starts = {}
    for i, first, _, piece in rows:
        for at in range(len(piece) - size + 1):
            starts.setdefault(piece[at:at + size], set()).add((i, first + at))
    assert covered == {(i, at + k) for where in starts.values() if len(where) > 1
                       for i, at in where for k in range(size)}
    assert covered and "Window" not in found._jdf.queryExecution().executedPlan().toString()


def test_repeated_strings_around_crowded_anchors(monkeypatch, docs, texts):
    monkeypatch.setattr(suffix_arrays, "SHARD_BYTES", 1)
    _check_repeated_strings(docs, texts)


def test_a_phrase_of_many_documents_does_not_fill_a_shard(monkeypatch, spark):
    phrase, repeated_starts = made_up(7, 30)[:150], suffix_arrays.repeated_starts
    ends = [i // 2 if i < 40 else i for i in range(300)]  # some pairs go on alike
    texts = [made_up(1000 + i, 40) + phrase + made_up(2000 + e, 40) for i, e in enumerate(ends)]

    def small(data, left, where):
        assert len(data) < 60_000
        return repeated_starts(data, left, where)

    monkeypatch.setattr(suffix_arrays, "SHARD_BYTES", 20_000)
    monkeypatch.setattr(suffix_arrays, "repeated_starts", small)
    rows = [(10 + i, t, "", "") for i, t in enumerate(texts)]
    _check_repeated_strings(spark.createDataFrame(rows, DOCS), texts)


def test_anchors_are_dealt_evenly_over_tasks():
    data = np.frombuffer(made_up(8, 9000).encode(), np.uint8)
    row, place, anchor, around = suffix_arrays.find_anchors(data, np.array([0, len(data)]))
    dealt = suffix_arrays._deal([row, place, place, anchor, around], anchor, 8)
    sizes = [len(a) for a in dealt["anchors"].to_pylist()]
    assert len(sizes) == 8 and max(sizes) < 2 * sum(sizes) / 8


def test_stretches_are_cut_out_in_parts(monkeypatch):
    monkeypatch.setattr(suffix_arrays, "STRETCHES", 2)
    stretch = pa.struct([("first", pa.int32()), ("end", pa.int32()), ("anchor", pa.int64())])
    batch = pa.RecordBatch.from_arrays(
        [pa.array([4, 5, 6]), pa.array([b"left out", b"abcdef", b"123456789"]),
         pa.array([[(0, 8, 1)], [(1, 3, 9), (0, 6, 8)], [(0, 9, 1), (4, 4, 2)]],
                  pa.list_(stretch))], ["id", "text", "wanted"])
    parts = [[tuple(r.values()) for r in p.to_pylist()]
             for p in suffix_arrays.cut_out(batch.slice(1))]
    assert parts == [[(5, 1, 9, b"bc"), (5, 0, 8, b"abcdef")],
                     [(6, 0, 1, b"123456789"), (6, 4, 2, b"")]]


def test_repeated_lines_keep_their_first_copy(spark):
    shared = "a passage of ten words that two documents have alike\nshort\nand its last line"
    rows = [(1, f"first\n{shared}\nown end"), (2, f"second\n{shared}\nother end"), (3, shared),
            (4, None), (5, ""), (6, "short\nalone here")]
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows],
                                 "doc_id bigint, text string, id string")
    kept = {r.doc_id: r.text for r in line_runs.remove_repeated_lines(docs).collect()}
    assert kept == {1: rows[0][1], 2: "second\nother end", 4: None, 5: "", 6: "short\nalone here"}


@pytest.mark.parametrize("lines", [4, 40])
def test_the_plan_of_repeated_runs_does_not_grow_with_them(spark, lines):
    text = "\n".join(f"line {i} of a passage" for i in range(lines))
    docs = spark.createDataFrame([(1, text), (2, text)], "doc_id bigint, text string")
    runs = line_runs.repeated_runs(docs)
    assert {tuple(r) for r in runs.collect()} == {(2, 0, lines - 1)}
    plan = runs._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Relation") == plan.count("Window") == 1


def test_long_repeated_runs_take_few_jobs(spark):
    text = "\n".join(f"line {i} of a passage" for i in range(300))
    docs = spark.createDataFrame([(1, text), (2, "other start\n" + text)], "doc_id bigint, text string")
    spark.sparkContext.setJobGroup("long-runs", "repeated runs of 300 lines")
    try:
        runs = line_runs.repeated_runs(docs)
        jobs = spark.sparkContext.statusTracker().getJobIdsForGroup("long-runs")
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert {tuple(r) for r in runs.collect()} == {(2, 1, 300)}
    assert len(jobs) < 50


def test_repeated_runs_of_every_length(spark):
    r = random.Random(5)
    texts = ["\n".join(r.choice("abc") for _ in range(r.randint(0, 40))) for _ in range(30)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    lines = [[line.strip() for line in t.split("\n")] for t in texts]
    expected, length, more = set(), 1, True
    while more:
        first, islands, more = {}, {}, False
        for i, doc in enumerate(lines):
            for at in range(len(doc) - length + 1):
                source, start = first.setdefault(tuple(doc[at:at + length]), (i, at))
                if (source, start) != (i, at):
                    islands.setdefault((i, source, at - start), []).append(at)
                    more = True
        for (i, _, _), places in islands.items():
            begin = places[0]
            for at, following in zip(places, [*places[1:], None]):
                if following != at + 1:
                    if sum(map(bool, lines[i][begin:at + length])) >= 3:
                        expected.add((i, begin, at + length - 1))
                    begin = following
        length *= 2
    assert {tuple(x) for x in line_runs.repeated_runs(docs, 3).collect()} == expected


def _check_similar_vectors(spark):
    r = np.random.default_rng(3)
    base = r.normal(size=(60, 64))
    vectors = np.concatenate([base, base[:20] + 0.02 * r.normal(size=(20, 64)), base[:5]])
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [None, [], [0.0] * 64, [float("nan")] * 64, [None] + [1.0] * 63]
    rows += [(100 + i, v) for i, v in enumerate(odd)]
    df = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.95
    for row in lattice.similar_vectors(df).collect():
        near = np.flatnonzero(linked[row.vec_id]) if row.vec_id < 100 else [row.vec_id]
        assert (row.n_links, row.component_id) == (len(near) - 1, min(near))


def test_similar_vectors(spark):
    _check_similar_vectors(spark)


def test_large_buckets_lose_no_links(monkeypatch, spark):
    monkeypatch.setattr(lattice, "BLOCK", 10)
    monkeypatch.setattr(lattice, "buckets", lambda vectors: np.zeros((1, len(vectors)), np.int64))
    _check_similar_vectors(spark)


def test_buckets_of_the_same_vectors_are_compared_once(monkeypatch, spark):
    bucket_links = lattice._bucket_links

    def once(table, least):
        assert len(set(table["id"].to_pylist())) == table.num_rows
        return bucket_links(table, least)

    monkeypatch.setattr(lattice, "_bucket_links", once)
    monkeypatch.setattr(lattice, "buckets",
                        lambda vectors: np.arange(5)[:, None] + np.zeros(len(vectors), np.int64))
    _check_similar_vectors(spark)


def test_rows_of_vectors_that_come_twice(spark):
    near = [(1, [1.0, 0.0]), (2, [1.0, 0.1]), (3, [0.0, 1.0]), (4, [0.1, 1.0]), (5, [-1.0, 0.0])]
    df = spark.createDataFrame(near * 2, "vec_id bigint, embedding array<double>")
    found = {(r.vec_id, r.component_id) for r in lattice.similar_vectors(df).collect()}
    assert found == {(1, 1), (2, 1), (3, 3), (4, 3), (5, 5)}


def test_equal_vectors_are_compared_once(monkeypatch, spark):
    link_counts = lattice._link_counts

    def small(table, least):
        assert table.num_rows <= 2
        return link_counts(table, least)

    monkeypatch.setattr(lattice, "_link_counts", small)
    rows = [(i, [1.0, 0.0 if i % 50 else 0.1]) for i in range(100)] + [(100, [0.0, 1.0])]
    df = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")
    found = {(r.n_links, r.component_id, r.kept) for r in lattice.similar_vectors(df).collect()}
    assert found == {(99, 0, True), (99, 0, False), (0, 100, True)}


def test_empty_tables(spark):
    docs = spark.createDataFrame([], DOCS)
    vectors = spark.createDataFrame([], "vec_id bigint, embedding array<float>")
    for result in (content_sort.exact_duplicates(docs), parity_join.similar_documents(docs),
                   suffix_arrays.remove_repeats(docs), line_runs.remove_repeated_lines(docs),
                   lattice.similar_vectors(vectors)):
        assert result.collect() == []
