"""Manifest, benchmark passages and filter interactions against plain Python versions.

All texts and labels are made up for the tests.
"""

import re
from hashlib import sha256
from itertools import groupby, permutations
from zlib import crc32

import numpy as np
import pytest

from quarry.llm import filter_audit, jobs, merkle, winnowing

DOCS = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def record(*values):
    return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def tree(leaves):
    """Root, and the siblings of every leaf level by level."""
    paths, owners, level = [[] for _ in leaves], [[i] for i in range(len(leaves))], leaves
    while len(level) > 1:
        parents, above = [], []
        for a in range(0, len(level), 3):
            run = level[a:a + 3]
            for i in range(len(run)):
                for leaf in owners[a + i]:
                    paths[leaf].append((run[:i], run[i + 1:]))
            parents.append(digest(*run))
            above.append([x for o in owners[a:a + 3] for x in o])
        level, owners = parents, above
    return level[0], paths


def expected_manifest(rows):
    rows = sorted(rows, key=lambda r: (r[3] is not None, (r[3] or "").encode(), r[0]))
    parts = [list(g) for _, g in groupby(rows, key=lambda r: r[3])]
    trees = [tree([record(r[0], r[3], r[2], r[4], r[1]) for r in p]) for p in parts]
    root, upper = tree([t[0] for t in trees])
    out = {}
    for part, (subroot, paths), above in zip(parts, trees, upper):
        for r, path in zip(part, paths):
            path = path + above
            text = r[1]
            if text is not None and crc32(str(r[0]).encode()) % 2 == 0:
                text = text.replace("\n", "")
            node = record(r[0], r[3], r[2], r[4], text)
            for left, right in path:
                node = digest(*left, node, *right)
            out[r[0]] = (record(r[0], r[3], r[2], r[4], r[1]), subroot, root,
                         digest(*[x for left, right in path for x in left + right]), node,
                         node == root)
    return out


def written(spark, folder, **tables):
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


@pytest.mark.parametrize("counts", [{"a": 1}, {"a": 2188, None: 4, "": 1, "é": 9, "b": 730, "B": 3}])
def test_manifest(spark, tmp_path, counts):
    rows = [(7 * i + k, None if i % 11 == 3 else f"é {i}\nline", "en" if i % 5 else None, part, i)
            for k, (part, n) in enumerate(counts.items()) for i in range(n)]
    found = jobs.dataset_manifest(spark, written(spark, tmp_path, documents=(rows, DOCS)))
    assert {r.doc_id: tuple(r)[1:] for r in found.collect()} == expected_manifest(rows)


def test_manifest_of_repeated_clashing_and_no_rows(spark):
    rows = spark.createDataFrame([(1, "x", "p", 0), (1, "x", "p", 0), (None, "y", None, 0)],
                                 "id bigint, leaf string, part string, root int")
    found = merkle.manifest(rows, "part", "id", "leaf").collect()
    assert len(found) == 3 and len({r.root for r in found}) == 1
    assert {r.subroot for r in found} == {digest("x", "x"), "y"}
    assert merkle.manifest(rows.where("id > 5"), "part", "id", "leaf").count() == 0


WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words_of(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected_hits(docs, items):
    patterns = {}
    for item, text in items:
        w = words_of(text)
        for i in range(max(len(w) - 9, 1) if w else 0):
            patterns.setdefault(tuple(w[i:i + 10]), set()).add(item)
    out = {}
    for i, text in docs:
        w, hit, found = words_of(text), set(), set()
        for n in {len(p) for p in patterns}:
            for a in range(len(w) - n + 1):
                if tuple(w[a:a + n]) in patterns:
                    hit.update(range(a, a + n))
                    found |= patterns[tuple(w[a:a + n])]
        out[i] = (len(w), len(hit), sorted(str(x) for x in found if x is not None))
    return out


def test_benchmark_passages(spark):
    r = np.random.default_rng(3)
    vocabulary = [*"abcdefgh", "Élan", "x1", "猫"]
    text = [" ".join(r.choice(vocabulary, 60)) for _ in range(8)]
    cut = text[0].split()
    items = [(i, t) for i, t in enumerate(text[:5])] + [
        (10, text[0]), (11, "zeta ETA"), (12, "zeta"), (13, None), (14, "!?"), (None, text[5]),
        (15, "one two three four five six seven eight nine"), (15, text[6])]
    docs = [(0, text[0]), (1, None), (2, ""), (3, "," + "-".join(cut[5:15]).upper() + "."),
            (4, " ".join(cut[5:14])), (5, "eta zeta eta. Zeta"), (6, text[5]),
            (7, "one two three four five six seven eight nine ten"), (8, "free " * 50_000),
            (9, " ".join(cut[:30] + ["free"] + cut[20:45] + ["zeta"])), (10, text[6] + text[7]),
            *[(100 + i, " ".join(r.choice(["free", *cut[:4]], 300))) for i in range(50)]]
    found = winnowing.contamination(
        spark.createDataFrame([(*d, 1, "w") for d in docs],
                              "doc_id bigint, text string, n_hit int, words string"),
        spark.createDataFrame(items, "item_id bigint, text string")).collect()
    assert {x.doc_id: (x.n_words, x.n_hit, x["items"]) for x in found} == expected_hits(docs, items)


def test_benchmark_digests_and_empty_tables(spark, tmp_path):
    passage = " ".join(f"w{i}" for i in range(12))
    docs = [(1, "so " + passage, None, None, 0), (2, None, None, None, 0)]
    items = [(2, passage), (10, passage + " end")]
    folder = written(spark, tmp_path, documents=(docs, DOCS),
                     benchmark=(items, "item_id bigint, text string"))
    found = {r.doc_id: tuple(r)[1:] for r in jobs.benchmark_contamination(spark, folder).collect()}
    assert found == {1: (13, 12, 2, digest("10,2"), True), 2: (0, 0, 0, digest(""), False)}
    frames = [spark.createDataFrame(d, s) for d, s in
              ((docs, DOCS), (items, "item_id bigint, text string"))]
    assert winnowing.contamination(frames[0].limit(0), frames[1]).count() == 0
    assert {r.n_hit for r in winnowing.contamination(frames[0], frames[1].limit(0)).collect()} == {0}


def expected_interactions(docs, labels):
    first, fails = {}, {}
    for i, text, *_ in docs:
        first[text or ""] = min(i, first.get(text or "", i))
    for i, text, _, source, _ in docs:
        text = text or ""
        w = [x for x in re.split(r"[ \t-\r]+", text) if x]
        fails[i] = (source or "", {f for f, bad in zip("ABCDE", (
            len(w) < 200, 100 * len(set(w)) < 50 * len(w),
            100 * len(re.findall("[A-Z]", text)) > 2 * len(text), re.search("[#$%&*|]", text),
            first[text] < i)) if bad})
    out, shapley = {}, {}
    for part in {p for p, _ in fails.values()}:
        rows = {i: f for i, (p, f) in fails.items() if p == part}
        for order in permutations("ABCDE"):
            left = set(rows)
            for step, name in enumerate(order, 1):
                bad = {i for i in rows if name in rows[i]}
                gone, before = bad & left, len(left)
                left -= gone
                shapley[part, name] = shapley.get((part, name), 0) + len(gone)
                out[part, "".join(order), step] = [
                    before - len(gone), len(gone), len(bad) - len(gone),
                    sum(rows[i] == {name} for i in rows),
                    *[sum(labels.get(i, (0, 0))[k] == 1 for i in gone) for k in (0, 1)]]
    return {k: (*v, shapley[k[0], k[1][k[2] - 1]]) for k, v in out.items()}


def test_filter_interactions(spark, tmp_path):
    r = np.random.default_rng(4)
    def text(i):
        if i % 17 == 0:
            return [None, "", "\x0b ", "A"][i % 4]
        some = [f"w{x}" for x in r.integers(0, [60, 900][i % 2], [150, 260][i % 3 > 0])]
        return " ".join(some) + ["", " #", "ABCDEFGHIJKLMNOPQRSTUVWXYZ" * 3][i % 3]
    docs = [(i, text(i), "en", [None, "a", "a", "b", "a"][i % 5], 0) for i in range(300)]
    docs += [(1000 + i, docs[i % 7 + 1][1], "en", "a", 0) for i in range(60)]
    labels = {i: (int(i % 2), int(i % 5 == 0)) for i in range(0, 1060, 3)}
    folder = written(spark, tmp_path, documents=(docs, DOCS), labels=(
        [(i, *v) for i, v in labels.items()], "doc_id bigint, quality int, toxic int"))
    found = jobs.filter_interactions(spark, folder)
    assert found.columns == ["part", "filter_order", "step", "kept", "removed", "redundant",
                             "unique_fails", "good_lost", "toxic_lost", "shapley"]
    assert {tuple(x)[:3]: tuple(x)[3:] for x in found.collect()} == expected_interactions(docs, labels)


def test_interactions_of_odd_rows(spark):
    rows = spark.createDataFrame(
        [(None, None, True, None, True), (None, None, None, True, None), (3, "p", True, True, None),
         (3, "p", True, True, None)], "id bigint, part string, A boolean, B boolean, m boolean")
    found = {(r.part, r.filter_order, r.step): (r.kept, r.removed, r.m_lost) for r in
             filter_audit.interactions(rows, ["A", "B"], ["m"], "part", "id").collect()}
    assert found["", "AB", 1] == (1, 1, 1) and found["", "AB", 2] == (0, 1, 0)
    assert found["p", "BA", 1] == (0, 2, 0) and found["p", "BA", 2] == (0, 0, 0)
    assert filter_audit.interactions(rows.limit(0), ["A"], ["m"], "part", "id").count() == 0
