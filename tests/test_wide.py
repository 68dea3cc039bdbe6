"""Cell validation, last-write-wins and the table lifecycle of the wide-column store."""

from __future__ import annotations

from quarry.operators import wide

FAMILIES = {"powers": ["personal", "professional"]}
# Made-up cell writes: put_id, batch_id, table, row, family, qualifier, value, version.
PUTS = [
    (1, 0, "powers", "row1", "personal", "hero", "A", 10),
    (2, 0, "powers", "row1", "personal", "power", "fly", 10),
    (3, 1, "powers", "row1", "personal", "hero", "B", 5),        # late and older: loses
    (4, 1, "powers", "row2", "personal", "hero", "C", 7),
    (5, 2, "powers", "row2", "personal", "hero", "D", 7),        # version tie: higher put wins
    (6, 3, "powers", "row10", "Personal", "hero", "E", 1),       # wrong case family
    (7, 3, "powers", "row10", "personal", "hero", None, 1),      # null value
    (8, 4, "powers", "row3", "professional", "xp", "1", 1),      # duplicate in batch
    (9, 4, "powers", "row3", "professional", "xp", "2", 2),      # duplicate in batch
    (10, 5, "villains", "row1", "personal", "hero", "F", 1),     # unknown table
    (11, 6, "powers", "row3", "professional", "xp", None, 3),    # null beats duplicate? no: null
]


def puts(spark):
    return spark.createDataFrame(PUTS, wide.PUT_SCHEMA)


def test_rejections_and_current_cells(spark):
    fams = wide.family_table(spark, FAMILIES)
    rejected = {r.put_id: r.reason for r in wide.rejected_puts(puts(spark), fams).collect()}
    assert rejected == {6: "unknown_family", 7: "null_value", 8: "duplicate_in_batch",
                        9: "duplicate_in_batch", 10: "unknown_family", 11: "null_value"}
    cur = {(r.row_key, r.qualifier): r.value
           for r in wide.current_cells(wide.accepted_puts(puts(spark), fams)).collect()}
    assert cur == {("row1", "hero"): "A", ("row1", "power"): "fly", ("row2", "hero"): "D"}


def test_scan_orders_row_keys_as_text(spark):
    cells = spark.createDataFrame(
        [("t", k, "f", "q", k, 1) for k in ["row2", "row10", "row1"]],
        "table_name string, row_key string, family string, qualifier string, value string, "
        "version long")
    got = [(r.position, r.row_key) for r in wide.scan(cells, "t").orderBy("position").collect()]
    assert got == [(1, "row1"), (2, "row10"), (3, "row2")]


def test_store_lifecycle(spark, scratch_dir):
    store = wide.WideStore(spark, f"{scratch_dir}/wide")
    store.create("powers", FAMILIES["powers"])
    store.put(puts(spark))
    first = sorted(store.cells().collect())
    store.put(puts(spark))                       # same writes again: nothing changes
    assert sorted(store.cells().collect()) == first
    rejected = spark.read.parquet(f"{store.root}/rejected")
    assert rejected.count() == rejected.distinct().count() == 6
    assert [r.table_name for r in store.tables().collect()] == ["powers"]
    store.drop("powers")
    assert store.tables().count() == 0
    store.create("powers", FAMILIES["powers"])   # a new table starts empty
    assert store.cells().count() == 0
