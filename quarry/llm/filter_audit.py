"""How quality filters interact: what each removes alone, after others, and in every order.

Rows are sorted by part and id and cut into id ranges.  For every range, each filter has the
sorted list of the ids that fail it.  The union of any set of filters then follows by merging lists,
where the shorter list gallops through the longer one.  Only the sizes leave a range; they add up
over all ranges of a part, so a part of any size is spread over tasks.  What a filter removes
after others is the size of one union less that of another, whatever the order.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.core import stored


def among(ids: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Which of the sorted ``ids`` are in the sorted ``others``."""
    if not len(others):
        return np.zeros(len(ids), bool)
    return others[np.minimum(np.searchsorted(others, ids), len(others) - 1)] == ids


def merged(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Union of two sorted lists; the shorter one looks up its places in the longer one."""
    short, long = (a, b) if len(a) < len(b) else (b, a)
    fresh = short[~among(short, long)]
    return np.insert(long, np.searchsorted(long, fresh), fresh)


def union_sizes(failing: list[np.ndarray], marked: list[np.ndarray]) -> Iterator[list[int]]:
    """For each set of filters (a bit per filter): ids that fail any of them, and how many of
    these are in each of the ``marked`` lists."""
    unions = [np.zeros(0, np.int64)]
    for chosen in range(1 << len(failing)):
        if chosen:
            last = chosen.bit_length() - 1
            unions.append(merged(unions[chosen ^ (1 << last)], failing[last]))
        yield [chosen, len(unions[chosen]),
               *[int(among(m, unions[chosen]).sum()) for m in marked]]


def set_sizes(rows: DataFrame, filters: list[str], marks: list[str], part_col: str,
              id_col: str) -> DataFrame:
    """``part, chosen, total, failing`` and a count per mark, for every set of filters."""
    columns = ["part", "chosen", "total", "failing", *marks]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            part = batch.column(0).dictionary_encode()
            codes, names = part.indices.to_numpy(), part.dictionary.to_pylist()
            ids = batch.column(1).to_numpy()
            flags = [c.to_numpy(zero_copy_only=False) for c in batch.columns[2:]]
            edges = [0, *(np.flatnonzero(np.diff(codes)) + 1).tolist(), len(codes)]
            out = []
            for a, b in zip(edges[:-1], edges[1:]):
                lists = [ids[a:b][f[a:b]] for f in flags]
                for sizes in union_sizes(lists[:len(filters)], lists[len(filters):]):
                    out.append([names[codes[a]], sizes[0], b - a, *sizes[1:]])
            if out:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, pa.string() if i == 0 else pa.int64())
                     for i, c in enumerate(zip(*out))], columns)

    # Each row gets a number of its own, which rises with its id, so repeated ids stay apart.
    ordered = (rows.select(F.coalesce(F.col(part_col).cast("string"), F.lit("")).alias("part"),
                           F.col(id_col).alias("id"),
                           *[F.coalesce(F.col(c), F.lit(False)).alias(c)
                             for c in (*filters, *marks)])
               .repartitionByRange("part", "id").sortWithinPartitions("part", "id")
               .select("part", F.monotonically_increasing_id().alias("id"), *filters, *marks))
    sizes = ordered.mapInArrow(count, "part string, " + ", ".join(
        f"`{c}` bigint" for c in columns[1:]))
    return sizes.groupBy("part", "chosen").agg(*[F.sum(c).alias(c) for c in columns[2:]])


def interactions(rows: DataFrame, filters: list[str], marks: list[str], part_col: str,
                 id_col: str) -> DataFrame:
    """One row per part, order of the filters and step.

    ``rows`` has a boolean column for each of the ``filters`` (true: the row fails it) and for each
    of the ``marks``; null counts as false.  At each step of an order, ``filter`` sees what those
    before it kept.  ``kept`` and ``removed`` count rows after and at this step, ``redundant``
    those that fail it but were gone already, ``unique_fails`` those that fail no other filter,
    ``<mark>_lost`` the marked rows removed here, and ``shapley`` what the filter removes, added up
    over all orders.

    Names of filters are single characters.  All orders are listed, so use a handful of filters.
    Null parts count as the empty string.  Every row counts, also if its id is null or repeats.
    An empty table gives an empty result.
    """
    bit, every_filter, steps = {f: 1 << i for i, f in enumerate(filters)}, (1 << len(filters)) - 1, []
    for order in permutations(filters):
        before = 0
        for step, name in enumerate(order, 1):
            steps.append((len(steps), "".join(order), step, name, before, before | bit[name],
                          bit[name], every_filter ^ bit[name]))
            before |= bit[name]
    orders = rows.sparkSession.createDataFrame(
        steps, "number int, filter_order string, step int, filter string, before int, after int, "
               "own int, others int")
    sizes = stored(set_sizes(rows, filters, marks, part_col, id_col), "filter-sets")
    counted = F.struct("chosen", "failing", *marks)
    parts = sizes.groupBy("part").agg(
        F.max("total").alias("total"),
        F.sort_array(F.collect_list(counted)).alias("sets"))  # 2 ** len(filters) of them

    def fails(chosen: str, of: str = "failing") -> Column:
        return F.get("sets", F.col(chosen))[of]

    removed = fails("after") - fails("before")
    every = F.get("sets", F.lit(every_filter))["failing"]
    listed = parts.select("*", F.explode(F.sequence(F.lit(0), F.lit(len(steps) - 1)))
                          .alias("number")).join(F.broadcast(orders), "number")
    return listed.select(
        "part", "filter_order", "step", "filter", (F.col("total") - fails("after")).alias("kept"),
        removed.alias("removed"), (fails("own") - removed).alias("redundant"),
        (every - fails("others")).alias("unique_fails"),
        *[(fails("after", m) - fails("before", m)).alias(f"{m}_lost") for m in marks],
        F.sum(removed).over(Window.partitionBy("part", "filter")).alias("shapley"))


def quality_failures(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without its text, plus a boolean column for each of five quality filters.

    A: fewer than 200 words.  B: fewer than half of the words are distinct.  C: more than 2 % of the
    characters are capital letters A-Z.  D: holds one of ``# $ % & * |``.  E: the same text has a
    smaller id.  Words are separated by ASCII white space.  Null texts count as empty.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    words = F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda w: w != "")
    others = [c for c in docs.columns if c not in {text_col, *"ABCDE"}]
    scanned = stored(docs.select(
        *others, F.sha2(text, 256).alias("__sha"), F.length(text).alias("__chars"),
        F.length(F.regexp_replace(text, "[^A-Z]+", "")).alias("__capitals"),
        text.rlike(r"[#$%&*|]").alias("D"),
        F.transform(F.array(words), lambda w: F.struct(
            F.size(w).alias("n"), F.size(F.array_distinct(w)).alias("distinct")))[0]
        .alias("__words")), "scanned-texts")
    copies = (scanned.groupBy("__sha").agg(F.min(id_col).alias("__first"),
                                           F.count(F.lit(1)).alias("__copies"))
              .where("__copies > 1").drop("__copies"))
    return scanned.join(copies, "__sha", "left").select(
        *others, (F.col("__words.n") < 200).alias("A"),
        (F.col("__words.distinct") * 100 < F.col("__words.n") * 50).alias("B"),
        (F.col("__capitals") * 100 > F.col("__chars") * 2).alias("C"), "D",
        F.coalesce(F.col(id_col) > F.col("__first"), F.lit(False)).alias("E"))
