"""Secrets in text: known credential forms plus strings that look random.

Known forms are matched by pattern.  Further candidates are long unbroken strings; a window
slides over each of them, and its Shannon entropy is kept up to date from the counts of the
character that leaves and the one that enters.  Each character class has its own threshold,
and an allow-list suppresses well-known harmless strings.  All of it is column expressions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Known forms: kind, pattern, group whose length counts, least length.
KNOWN = (
    ("assign", r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
               r"([A-Za-z0-9+/_.=-]+)", 1, 12),
    ("access", r"AKIA[A-Z0-9]+", 0, 18),
    ("hex", r"[0-9a-f]{16,}", 0, 16),
)
#: Unbroken strings that are long enough to hold a secret.
CANDIDATE = r"[A-Za-z0-9+/_=-]{20,}"
WINDOW = 20
#: Matches of a text that are handled as a group, so that the work hardly grows faster than they do.
GROUP = 250
#: Character classes in the order they are tried: pattern of the whole string, least bits.
CLASSES = (
    (r"^[0-9A-Fa-f]+$", 3.0),
    (r"^(?=.*[0-9])(?=.*[a-z])(?=.*[A-Z])", 3.8),
    (r"^(?=.*[0-9])(?=.*[A-Za-z])", 3.6),
)
#: Harmless strings that look random: alphabets and digit runs, identifiers with dashes,
#: placeholders, and content hashes named as such.
ALLOWED = (r"(?i)abcdefghij|0123456789|1234567890",
           r"(?i)^[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}$",
           r"(?i)example|placeholder|changeme|x{8}",
           r"(?i)^(sha|md)[0-9]{1,3}[-_=]")
KINDS = tuple(k for k, *_ in KNOWN) + ("entropy",)
REPLACEMENT = "[REDACTED]"


def _located(text: str, found: str, pattern: str) -> Column:
    """Start (in characters) and text of each match.

    ``found`` holds the matches; splitting on the same pattern gives the text between them, so
    the lengths add up to positions.
    """
    between = F.transform(F.split(F.col(text), pattern, -1), F.length)
    steps = F.zip_with(F.slice(between, 1, F.size(found)), F.col(found),
                       lambda gap, part: F.struct(gap.alias("gap"), part.alias("part")))
    none = F.array().cast("array<struct<start:int,part:string>>")
    start = F.struct(F.lit(0).alias("at"), none.alias("out"))
    groups = F.transform(_groups_of(steps), lambda group: F.aggregate(
        group, start, lambda a, x: F.struct(
            (a["at"] + x["gap"] + F.length(x["part"])).alias("at"),
            F.concat(a["out"], F.array(F.struct((a["at"] + x["gap"]).alias("start"),
                                                x["part"].alias("part")))).alias("out"))))
    placed = F.aggregate(
        groups, F.struct(F.lit(0).alias("at"), F.array(none).alias("out")),
        lambda a, group: F.struct((a["at"] + group["at"]).alias("at"), F.concat(
            a["out"], F.array(F.transform(group["out"], lambda x: F.struct(
                (x["start"] + a["at"]).alias("start"), x["part"].alias("part"))))).alias("out")),
        lambda a: F.flatten(a["out"]))
    return F.when(F.size(found) > 0, placed).otherwise(none)


def _groups_of(items: Column) -> Column:
    """``items`` in groups of ``GROUP``; steps that look at all items look at groups first."""
    def groups(every: Column) -> Column:
        last = F.floor((F.size(every) - 1) / GROUP).cast("int")
        return F.transform(F.sequence(F.lit(0), last),
                           lambda i: F.slice(every, i * GROUP + 1, F.lit(GROUP)))

    return F.transform(F.array(items), groups)[0]  # evaluates ``items`` once


def _most_bits(text: Column, window: int) -> Column:
    """Largest Shannon entropy, in bits, of any ``window`` characters in a row."""
    weight = F.array(*[F.lit(c * math.log2(c) if c else 0.0) for c in range(window + 2)])

    def count(char: Column, of: Column) -> Column:
        return F.length(of) - F.length(F.replace(of, char, F.lit("")))

    def gain(n: Column) -> Column:
        """Change of the weighted sum when a count rises from ``n`` to ``n + 1``."""
        return F.get(weight, n + 1) - F.get(weight, n)

    def step(a: Column, char: Column) -> Column:
        full = F.length(a["seen"]) >= window
        first = F.substring(a["seen"], 1, 1)
        rest = F.when(full, F.substring(a["seen"], 2, window)).otherwise(a["seen"])
        less = F.when(full, gain(count(first, a["seen"]) - 1)).otherwise(0.0)
        total = a["total"] - less + gain(count(char, rest))
        bits = F.when(F.length(rest) == window - 1, math.log2(window) - total / window)
        return F.struct(F.concat(rest, char).alias("seen"), total.alias("total"),
                        F.greatest(a["most"], bits).alias("most"))

    start = F.struct(F.lit("").alias("seen"), F.lit(0.0).alias("total"),
                     F.lit(0.0).alias("most"))
    return F.aggregate(F.split(text, ""), start, step)["most"]


def _looks_random(text: Column) -> Column:
    bits = F.lit(None).cast("double")
    for pattern, least in reversed(CLASSES):
        bits = F.when(text.rlike(pattern), F.lit(least)).otherwise(bits)
    allowed = F.lit(False)
    for pattern in ALLOWED:
        allowed = allowed | text.rlike(pattern)
    return F.when(bits.isNull() | allowed, False).otherwise(_most_bits(text, WINDOW) >= bits)


def _uncovered(m: Column, known: Column) -> Column:
    """The parts of the match ``m`` that no span in ``known`` covers, located like ``m``.

    ``known`` holds groups of spans, ``low`` to ``high``, sorted by start.
    """
    end = m["start"] + F.length(m["part"])

    def part(first: Column, stop: Column) -> Column:
        return F.array(F.struct(first.alias("start"), F.substring(
            m["part"], first - m["start"] + 1, stop - first).alias("part")))

    def step(a: Column, k: Column) -> Column:
        return F.struct(F.greatest(a["at"], k["end"]).alias("at"),
                        F.when(k["start"] > a["at"], F.concat(a["out"], part(a["at"], k["start"])))
                        .otherwise(a["out"]).alias("out"))

    start = F.struct(m["start"].alias("at"),
                     F.array().cast("array<struct<start:int,part:string>>").alias("out"))
    near = F.filter(known, lambda g: (g["low"] < end) & (g["high"] > m["start"]))
    touching = F.filter(F.flatten(F.transform(near, lambda g: g["spans"])),
                        lambda k: (k["start"] < end) & (k["end"] > m["start"]))
    return F.aggregate(touching, start, step, lambda a: F.when(
        a["at"] < end, F.concat(a["out"], part(a["at"], end))).otherwise(a["out"]))


def find_secrets(docs: DataFrame, text_col: str = "text",
                 spans_col: str = "secret_spans") -> DataFrame:
    """``docs`` with a column ``spans_col``: array of ``(start, rank, end, kind)``.

    An existing column of that name is replaced.

    Positions count characters, the end is exclusive, and spans are sorted by start, then by
    kind as listed in ``KINDS`` (``rank``).  Where a known form covers part of an unbroken string,
    such as the digits before a key, the rest is still searched for random-looking strings.
    Null and empty texts have no spans.
    """
    text, out = "__text", docs.withColumn("__text", F.coalesce(F.col(text_col), F.lit("")))
    patterns = [*((k, p) for k, p, _, _ in KNOWN), ("entropy", CANDIDATE)]
    out = out.withColumns({f"__{k}": F.regexp_extract_all(text, F.lit(p), F.lit(0))
                           for k, p in patterns})
    out = out.withColumns({f"__{k}": _located(text, f"__{k}", p) for k, p in patterns})

    def spans(kind: str, keep) -> Column:
        rank = KINDS.index(kind)
        return F.transform(F.filter(f"__{kind}", keep), lambda m: F.struct(
            m["start"].alias("start"), F.lit(rank).alias("rank"),
            (m["start"] + F.length(m["part"])).alias("end"), F.lit(kind).alias("kind")))

    def long_enough(pattern: str, group: int, least: int):
        return lambda m: F.length(F.regexp_extract(m["part"], pattern, group)) >= least

    known = [spans(kind, long_enough(*form)) for kind, *form in KNOWN]
    out = out.withColumn("__known", F.array_sort(F.concat(*known)))
    groups = F.transform(_groups_of(F.col("__known")), lambda g: F.struct(
        F.get(g, F.lit(0))["start"].alias("low"),
        F.array_max(F.transform(g, lambda s: s["end"])).alias("high"), g.alias("spans")))
    groups = F.when(F.size("__known") > 0, groups).otherwise(F.filter(groups, lambda g: F.lit(False)))
    # ``groups`` is an element of an array here, so that it is not worked out again for each string
    out = out.withColumn("__entropy", F.transform(F.array(groups), lambda known: F.flatten(
        F.transform("__entropy", lambda m: _uncovered(m, known))))[0])
    free = spans("entropy", lambda m: _looks_random(m["part"]))
    return (out.withColumn(spans_col, F.array_sort(F.concat("__known", free)))
            .drop("__known", text, *[f"__{k}" for k, _ in patterns]))


def redact(found: DataFrame, text_col: str = "text",
           spans_col: str = "secret_spans") -> DataFrame:
    """Replace every span that ``find_secrets`` listed by ``[REDACTED]``; the rest stays.

    Overlapping spans are replaced as one.  ``spans_col`` is dropped.
    """
    text = F.col(text_col)
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("out"))

    def step(a: Column, s: Column) -> Column:
        gap = F.substring(text, a["at"] + 1, s["start"] - a["at"])
        return F.struct(F.greatest(a["at"], s["end"]).alias("at"),
                        F.when(s["start"] < a["at"], a["out"])
                        .otherwise(F.concat(a["out"], F.array(gap, F.lit(REPLACEMENT))))
                        .alias("out"))

    clean = F.aggregate(spans_col, start, step,
                        lambda a: F.concat(F.array_join(a["out"], ""),
                                           F.substring(text, a["at"] + 1, F.length(text))))
    return found.withColumn(text_col, F.when(F.size(spans_col) > 0, clean).otherwise(text)).drop(
        spans_col)
