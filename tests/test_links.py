"""Link-list parsing, in-degree, orphans, top links and league rank on hand-made lines."""

from __future__ import annotations

from quarry.operators import links

# Made-up link lines covering the malformed shapes the parser must handle.
LINES = [
    "1: 2 3 3",           # repeated target
    "2:3",                # no space after the colon
    "3:  1\t 4  ",        # doubled blanks, tab, trailing blanks
    "5: 5",               # self-link
    "7:",                 # no targets
    "   ",                # blank
    "",                   # empty
    "8: 12x 1",           # non-numeric token: invalid
    "9 : 1",              # blank before the colon: invalid
    "10: 99999999999999999999",  # beyond 64 bits: invalid
    "11: 4",
]


def lists(spark):
    df = spark.createDataFrame(list(enumerate(LINES)), "line_no long, value string")
    return df, links.read_link_lists(df)


def test_parse(spark):
    df, parsed = lists(spark)
    got = {r.line_no: (r.id, r.targets) for r in parsed.collect()}
    assert got == {0: (1, [2, 3, 3]), 1: (2, [3]), 2: (3, [1, 4]), 3: (5, [5]), 4: (7, []),
                   10: (11, [4])}
    bad = {r.line_no for r in links.quarantined_link_lines(df).collect()}
    assert bad == {7, 8, 9}


def test_degrees_and_orphans(spark):
    _, parsed = lists(spark)
    deg = {r.id: r.in_degree for r in links.in_degree(parsed).collect()}
    assert deg == {1: 1, 2: 1, 3: 3, 4: 2, 5: 1, 7: 0, 11: 0}
    assert sum(deg.values()) == links.link_edges(parsed).count()
    orphans = {r.id for r in links.orphan_pages(links.in_degree(parsed)).collect()}
    assert orphans == {7, 11}
    assert {r.id for r in links.all_pages(parsed).collect()} == set(deg)


def test_top_links_tie_goes_to_larger_id(spark):
    _, parsed = lists(spark)
    top = [(r.id, r.in_degree) for r in links.top_popular_links(links.in_degree(parsed), 3)
           .collect()]
    assert top == [(5, 1), (4, 2), (3, 3)]


def test_league_rank_with_ties(spark):
    _, parsed = lists(spark)
    league = spark.createDataFrame([(1,), (2,), (3,), (7,), (4242,)], "id long")
    ranks = {r.id: r.rank for r in links.popularity_league(links.in_degree(parsed), league)
             .collect()}
    assert ranks == {7: 0, 1: 1, 2: 1, 3: 3}


def test_line_quality(spark):
    lines = ["1: 2 3", "4:", " \t", "no colon", "x1: 2", ": 2", "5: 6 y",
             "6: 99999999999999999999", "99999999999999999999: 1"]
    df = spark.createDataFrame(list(enumerate(lines)), "line_no bigint, value string")
    assert dict(links.line_quality(df).collect()) == {
        "valid": 2, "blank": 1, "no_colon": 1, "bad_source": 3, "bad_target": 2}
