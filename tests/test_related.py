"""Related pages equal a comparison of all pairs, whatever counts as a hub."""

from __future__ import annotations

import random
from fractions import Fraction

import pytest

from quarry.operators import related
from quarry.operators.related import related_pages


def all_pairs(edges, n):
    sources = {}
    for src, dst in edges:
        sources.setdefault(dst, set()).add(src)
    rows = set()
    for page, own in sources.items():
        near = sorted((-Fraction(len(own & other), len(own | other)), related, len(own & other))
                      for related, other in sources.items() if related != page and own & other)
        rows |= {(page, i, related, common, float(-minus))
                 for i, (minus, related, common) in enumerate(near[:n], 1)}
    return rows


@pytest.fixture(scope="module")
def edges():
    draw = random.Random(5)
    found = [(hub, page) for hub in range(3) for page in range(90) if draw.random() < 0.6]
    found += [(draw.randrange(3, 60), draw.randrange(120)) for _ in range(220)]
    return found + found[:40] + [(200, 200), (200, 201), (300, 301)]


@pytest.mark.parametrize("hub_targets", [0, 6, 20, 1000])
def test_related_pages_equal_all_pairs(spark, edges, hub_targets):
    rows = related_pages(spark.createDataFrame(edges, "src long, dst long"), 4, hub_targets).collect()
    assert len(rows) == len(set(map(tuple, rows)))
    assert set(map(tuple, rows)) == all_pairs(edges, 4)


def test_tasks_follow_the_number_of_pairs(spark, edges, monkeypatch):
    monkeypatch.setattr(related, "PAIRS_PER_TASK", 100)
    frame = spark.createDataFrame(edges, "src long, dst long")
    assert set(map(tuple, related_pages(frame, 4, 20).collect())) == all_pairs(edges, 4)


def test_no_links(spark):
    assert related_pages(spark.createDataFrame([], "src long, dst long")).isEmpty()
