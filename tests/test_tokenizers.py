"""Tokenizer semantics on hand-made lines, checked against plain-Python versions."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from quarry.functions import text as T

DELIMS = " \t,;.?!-:@[](){}_*/"
LINES = ["", "   ", "\t\t", "a,b,,", ",a", "Hello-World it's 42 x|y", "...", "\tA_b  c\r\x0b",
         "ΟΔΟΣ Σ", "İstanbul", "ǅemal ß ﬁ", "emoji 😀 and​zero", "multi\nline title",
         "(1901) Film's_Name:_Part/Two", "  leading and trailing  ", "x" * 3000]


def java_split(s: str, pattern: str) -> list[str]:
    if s == "":
        return [""]
    parts = re.split(pattern, s)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def py_whitespace(s):
    return re.findall(r"[^ \t\n\r\f]+", s)


def py_delimited(s, delims=DELIMS):
    toks = re.findall("[^" + re.escape(delims + "\n") + "]+", s)
    return [t.strip("".join(chr(c) for c in range(33))).lower() for t in toks]


def py_fields(s):
    return [t.lower() for t in java_split(s, "[" + re.escape(T.FIELD_SEPARATORS) + "]")]


SENT = "[ \t\n\x0b\f\r0-9" + re.escape("!\"#$%&'()*+,./:;<=>?@[\\]^_`{}~") + "]+"


def py_sentences(s):
    return java_split(s, SENT)


@pytest.fixture(scope="module")
def tokens(spark):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(LINES)], "line_no long, value string")
    v = F.col("value")
    rows = df.select("line_no", T.whitespace_tokens(v).alias("ws"),
                     T.delimited_tokens(v, DELIMS).alias("dl"), T.field_tokens(v).alias("fd"),
                     T.sentence_tokens(v).alias("st")).orderBy("line_no").collect()
    return {r.line_no: r for r in rows}


@pytest.mark.parametrize("i", range(len(LINES)))
def test_tokenizers_match_python(tokens, i):
    line = LINES[i]
    r = tokens[i]
    assert r.ws == py_whitespace(line)
    assert r.dl == py_delimited(line)
    assert r.fd == py_fields(line)
    assert r.st == py_sentences(line)


def test_java_split_rules(tokens):
    assert tokens[0].fd == [""] and tokens[0].st == [""]
    assert tokens[1].fd == [] and tokens[1].st == []
    assert tokens[4].fd == ["", "a"]
    assert tokens[5].st == ["Hello-World", "it", "s", "x|y"]


def test_unicode_lower_case(tokens):
    assert tokens[8].dl == ["οδος", "σ"]
    assert tokens[9].dl == ["i̇stanbul"]
    assert tokens[7].dl == ["a", "b", "c"]
