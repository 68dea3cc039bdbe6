"""Text sinks: tab-separated key/value lines and one-value-per-line files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_key_values(df: DataFrame, path: str, key: str, value: str | None = None,
                     mode: str = "overwrite") -> None:
    """Write ``key<TAB>value`` lines (or the key alone) as text files under ``path``."""
    cols = [F.col(key).cast("string")]
    if value is not None:
        cols.append(F.col(value).cast("string"))
    df.select(F.concat_ws("\t", *cols).alias("value")).write.mode(mode).text(path)


def write_lines(df: DataFrame, path: str, line: str = "value", mode: str = "overwrite") -> None:
    """Write one string column as text lines under ``path``."""
    df.select(F.col(line).cast("string").alias("value")).write.mode(mode).text(path)


def read_key_values(spark, path: str, key_type: str = "string", value_type: str = "string"):
    """Read ``key<TAB>value`` lines back, splitting each line at its first tab."""
    parts = F.split(F.col("value"), "\t", 2)
    return (spark.read.text(path, lineSep="\n")
            .select(F.get(parts, 0).cast(key_type).alias("key"),
                    F.get(parts, 1).cast(value_type).alias("value")))
