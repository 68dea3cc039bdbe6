"""Wide-column tables kept as an append-only Parquet cell table.

A cell write names ``table_name, row_key, family, qualifier, value, version`` plus its
``put_id`` and ``batch_id``.  The current value of a cell is the accepted write with
the highest ``(version, put_id)``; it is found with a ``max_by`` aggregate, which is
partially aggregated before its shuffle, so a row key that receives a large share of
all writes does not overload one task.

``WideStore`` adds table lifecycle on top of a root folder: tables are created with
fixed families, writes are validated and appended idempotently (by ``put_id``), and a
drop is recorded as an event.  Each creation starts a new generation folder, so a
table created again after a drop starts empty.  Compaction copies the current cells to a
fresh folder, from which all later reads are served.  Nothing is ever deleted in place.
"""

from __future__ import annotations

import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.core import ordered_positions

CELL_KEY = ["table_name", "row_key", "family", "qualifier"]
PUT_SCHEMA = T.StructType([
    T.StructField("put_id", T.LongType()), T.StructField("batch_id", T.LongType()),
    T.StructField("table_name", T.StringType()), T.StructField("row_key", T.StringType()),
    T.StructField("family", T.StringType()), T.StructField("qualifier", T.StringType()),
    T.StructField("value", T.StringType()), T.StructField("version", T.LongType())])


def family_table(spark: SparkSession, declared: dict[str, list[str]]) -> DataFrame:
    """``(table_name, family)`` rows of a small declared-family mapping."""
    rows = [(t, f) for t, fams in declared.items() for f in fams]
    return spark.createDataFrame(rows, "table_name string, family string")


def validate_puts(puts: DataFrame, families: DataFrame) -> DataFrame:
    """Every put with a ``reason``: NULL when accepted, else the first failing rule.

    Rules in order: 'unknown_family' (table or family not declared), 'null_value',
    'duplicate_in_batch' (another write of the same batch names the same cell; all
    copies are rejected).
    """
    fams = F.broadcast(families.select("table_name", "family", F.lit(True).alias("__known"))
                       .distinct())
    dup_keys = ["batch_id"] + CELL_KEY
    dups = (puts.groupBy(*dup_keys).agg(F.count(F.lit(1)).alias("__n"))
            .where(F.col("__n") > 1).select(*dup_keys, F.lit(True).alias("__dup")))
    checked = (puts.join(fams, ["table_name", "family"], "left")
               .join(dups, dup_keys, "left"))
    reason = (F.when(F.col("__known").isNull(), F.lit("unknown_family"))
              .when(F.col("value").isNull(), F.lit("null_value"))
              .when(F.col("__dup").isNotNull(), F.lit("duplicate_in_batch")))
    return checked.select(*[c for c in PUT_SCHEMA.fieldNames()], reason.alias("reason"))


def accepted_puts(puts: DataFrame, families: DataFrame) -> DataFrame:
    """Puts that pass validation."""
    return validate_puts(puts, families).where(F.col("reason").isNull()).drop("reason")


def rejected_puts(puts: DataFrame, families: DataFrame) -> DataFrame:
    """``(put_id, reason)`` of every rejected put."""
    return validate_puts(puts, families).where(F.col("reason").isNotNull()).select(
        "put_id", "reason")


def current_cells(cells: DataFrame) -> DataFrame:
    """The latest write of every cell: highest version, ties to the higher put_id."""
    latest = F.max_by(F.struct("value", "version"), F.struct("version", "put_id"))
    return (cells.groupBy(*CELL_KEY).agg(latest.alias("c"))
            .select(*CELL_KEY, "c.value", "c.version"))


def cell_history(cells: DataFrame) -> DataFrame:
    """Every accepted write with its place among the writes of its cell, oldest version first."""
    order = Window.partitionBy(*CELL_KEY).orderBy("version", "put_id")
    return cells.select(
        *PUT_SCHEMA.fieldNames(), F.row_number().over(order).cast("bigint").alias("write_no"),
        F.lag("value").over(order).alias("previous_value"),
        F.lead("put_id").over(order).isNull().alias("is_current"))


def get_rows(cells: DataFrame, table: str, row_keys: list[str]) -> DataFrame:
    """Current cells of the given row keys of one table."""
    return (cells.where((F.col("table_name") == table) & F.col("row_key").isin(row_keys))
            .select("row_key", "family", "qualifier", "value"))


def _column_name(column: str) -> str:
    return column.replace(":", "_").replace("-", "_")


def get_columns(cells: DataFrame, table: str, row_keys: list[str],
                columns: list[str]) -> DataFrame:
    """One row per given key with any current cell; one output column per ``family:qualifier``."""
    rows = cells.where((F.col("table_name") == table) & F.col("row_key").isin(row_keys))
    name = F.concat_ws(":", "family", "qualifier")
    aggs = [F.max(F.when(name == c, F.col("value"))).alias(_column_name(c)) for c in columns]
    return rows.groupBy("row_key").agg(*aggs)


def scan(cells: DataFrame, table: str) -> DataFrame:
    """All current cells of one table, numbered in row-key, family, qualifier byte order."""
    rows = cells.where(F.col("table_name") == table).select("row_key", "family", "qualifier",
                                                            "value")
    return ordered_positions(rows, ["row_key", "family", "qualifier"]).select(
        "position", "row_key", "family", "qualifier", "value")


def scan_columns(cells: DataFrame, table: str, columns: list[str]) -> DataFrame:
    """Current cells of one table restricted to named ``family:qualifier`` columns."""
    name = F.concat_ws(":", "family", "qualifier")
    return (cells.where((F.col("table_name") == table) & name.isin(columns))
            .select("row_key", "family", "qualifier", "value"))


def row_view(cells: DataFrame, table: str, families: list[str]) -> DataFrame:
    """One row per row key with a ``qualifier -> value`` map per family (empty if none)."""
    rows = cells.where(F.col("table_name") == table)
    aggs = []
    for fam in families:
        entries = F.collect_list(F.when(F.col("family") == fam,
                                        F.struct("qualifier", "value")))
        aggs.append(F.map_from_entries(entries).alias(fam))
    return rows.groupBy("row_key").agg(*aggs)


class WideStore:
    """Wide-column tables under one root folder.

    Layout: ``<root>/tables`` holds create and drop events; ``<root>/cells/generation=g``
    holds the accepted writes of one table generation; ``<root>/rejected`` holds the
    rejected writes with their reasons.  After a compaction the folder last named in
    ``<root>/compactions`` takes the place of ``cells``.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    # ---------------------------------------------------------------- catalog
    def _read(self, folder: str, schema: T.StructType | str) -> DataFrame:
        """The rows of a folder of the store, none before its first write."""
        try:
            return self.spark.read.schema(schema).parquet(f"{self.root}/{folder}")
        except AnalysisException as missing:
            if missing.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], schema)

    def _events(self) -> DataFrame:
        return self._read("tables", "table_name string, families array<string>, event string, "
                                    "generation string, at bigint")

    def _log(self, table: str, families: list[str], event: str, generation: str) -> None:
        row = [(table, sorted(families), event, generation, time.time_ns())]
        (self.spark.createDataFrame(row, "table_name string, families array<string>, "
                                         "event string, generation string, at bigint")
         .coalesce(1).write.mode("append").parquet(f"{self.root}/tables"))

    def tables(self) -> DataFrame:
        """Existing tables: ``table_name, families, generation``."""
        latest = self._events().groupBy("table_name").agg(
            F.max_by(F.struct("event", "families", "generation"), "at").alias("e"))
        return (latest.where(F.col("e.event") == "create")
                .select("table_name", F.col("e.families").alias("families"),
                        F.col("e.generation").alias("generation")))

    def create(self, table: str, families: list[str]) -> None:
        """Create a table with fixed families; an existing one is an error."""
        if self.tables().where(F.col("table_name") == table).limit(1).count():
            raise ValueError(f"table {table} already exists")
        self._log(table, families, "create", uuid.uuid4().hex)

    def drop(self, table: str) -> None:
        """Drop a table; its cells are no longer visible."""
        self._log(table, [], "drop", "")

    # ---------------------------------------------------------------- data
    def _families(self) -> DataFrame:
        return self.tables().select("table_name", "generation",
                                    F.explode("families").alias("family"))

    def put(self, puts: DataFrame) -> DataFrame:
        """Validate and append writes; returns the rejected ``(put_id, reason)`` rows.

        Writes already stored (same ``put_id`` in the same generation) are skipped, and so are
        rejections already logged, so re-running the same puts changes nothing.
        """
        fams = self._families()
        checked = validate_puts(puts.select(*PUT_SCHEMA.fieldNames()),
                                fams.select("table_name", "family"))
        gens = F.broadcast(self.tables().select("table_name", "generation"))
        accepted = (checked.where(F.col("reason").isNull()).drop("reason")
                    .join(gens, "table_name"))
        known = self._stored_cells().select("generation", "put_id")
        new = accepted.join(known, ["generation", "put_id"], "left_anti")
        new.write.mode("append").partitionBy("generation").parquet(
            f"{self.root}/{self._cell_folder()}")
        rejected = checked.where(F.col("reason").isNotNull()).select("put_id", "table_name",
                                                                      "reason")
        logged = self._read("rejected", rejected.schema)
        rejected.join(logged, rejected.columns, "left_anti").write.mode("append").parquet(
            f"{self.root}/rejected")
        return rejected.select("put_id", "reason")

    def _stored_cells(self) -> DataFrame:
        schema = T.StructType(PUT_SCHEMA.fields + [T.StructField("generation", T.StringType())])
        return self._read(self._cell_folder(), schema)

    def _cell_folder(self) -> str:
        latest = self._read("compactions", "folder string, at bigint").agg(
            F.max_by("folder", "at")).first()[0]
        return latest or "cells"

    def _live_writes(self) -> DataFrame:
        """The stored writes of every existing table."""
        gens = F.broadcast(self.tables().select("table_name", "generation"))
        return self._stored_cells().join(gens, ["table_name", "generation"], "left_semi")

    def compact(self) -> DataFrame:
        """Keep only the current write of every cell; returns the writes per family before and after.

        The writes that stay are copied to a fresh folder, and one last small write makes it the one in
        use.  A run that fails earlier changes nothing.  No other job may write cells meanwhile.  The
        folder used before is no longer read and can be removed once no reader needs it.
        """
        writes = self._live_writes()
        kept = writes.groupBy(*CELL_KEY).agg(F.max_by(
            F.struct("put_id", "batch_id", "value", "version", "generation"),
            F.struct("version", "put_id")).alias("w")).select(*CELL_KEY, "w.*")
        folder = f"cells-{uuid.uuid4().hex}"
        kept.select(writes.columns).write.partitionBy("generation").parquet(f"{self.root}/{folder}")
        (self.spark.createDataFrame([(folder, time.time_ns())], "folder string, at bigint")
         .coalesce(1).write.mode("append").parquet(f"{self.root}/compactions"))
        both = writes.select("table_name", "family", F.lit(True).alias("old")).unionByName(
            self._live_writes().select("table_name", "family", F.lit(False).alias("old")))
        return both.groupBy("table_name", "family").agg(
            F.count_if("old").alias("writes_before"), F.count_if(~F.col("old")).alias("writes_after"))

    def cells(self) -> DataFrame:
        """Current cells of every existing table."""
        return current_cells(self._live_writes())
