"""Text files in the forms in which graphs, named vectors and labelled points are kept.

``read_lines`` reads a file or a folder of files.  Each parser takes its lines and returns two
DataFrames: the parsed rows, and the malformed lines with their text as ``value``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ID = r"^-?[0-9]+\z"
NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per line of a file, or of every file in a folder, exactly as written."""
    return spark.read.text(path)


def _split_off(parsed: DataFrame, columns: list[str]) -> tuple[DataFrame, DataFrame]:
    """Rows that are valid, and the text of the others."""
    return (parsed.where("valid").select(*columns), parsed.where("not valid").select("value"))


def _ids(fields: Column) -> Column:
    return F.transform(fields, lambda x: F.when(x.rlike(ID), x.try_cast("bigint")))


def _numbers(fields: Column) -> Column:
    """The fields as finite numbers, null where one is not."""
    def number(x: Column) -> Column:
        value = F.when(x.rlike(NUMBER), x.try_cast("double"))
        return F.when(F.abs(value) < float("inf"), value)
    return F.transform(fields, number)


def _complete(items: str) -> Column:
    return ~F.exists(items, lambda x: x.isNull())


def parse_adjacency(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``id neighbour neighbour ...`` as ``id, targets``; blank lines are skipped.

    Fields are separated by blanks and tabs.  Repeated neighbours and lines are kept.
    """
    fields = F.filter(F.split("value", "[ \t]+"), lambda x: x != "")
    parsed = (lines.select("value", _ids(fields).alias("ids")).where(F.size("ids") > 0)
              .select("value", _complete("ids").alias("valid"), F.get("ids", F.lit(0)).alias("id"),
                      F.slice("ids", 2, F.size("ids")).alias("targets")))
    return _split_off(parsed, ["id", "targets"])


def parse_named_vectors(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``name,f1,f2,...`` as ``name, features``; the name is kept as written, quotes included."""
    fields = F.split("value", ",", -1)
    parsed = (lines.select("value", F.get(fields, F.lit(0)).alias("name"),
                           _numbers(F.slice(fields, 2, F.size(fields))).alias("features"))
              .withColumn("valid", _complete("features")))
    return _split_off(parsed, ["name", "features"])


def parse_labeled_points(lines: DataFrame, labeled: bool = True) -> tuple[DataFrame, DataFrame]:
    """``f1,...,label`` as ``features, label``.

    Without ``labeled``, the last field is a placeholder: it is dropped and the label is null.
    """
    fields = F.split("value", ",", -1)
    kept = fields if labeled else F.slice(fields, 1, F.size(fields) - 1)
    label = F.element_at("numbers", -1) if labeled else F.lit(None).cast("double")
    features = F.slice("numbers", 1, F.size("numbers") - 1) if labeled else F.col("numbers")
    parsed = (lines.select("value", _numbers(kept).alias("numbers"))
              .select("value", _complete("numbers").alias("valid"), features.alias("features"),
                      label.alias("label")))
    return _split_off(parsed, ["features", "label"])
