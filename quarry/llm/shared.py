"""Helpers of the text operators: id filters, hold-out split and tokenizer files."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


#: Words of the bitmap of ``possibly_listed``; 64 ids each, 4 MB in all.
FILTER_WORDS = 1 << 18


def possibly_listed(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """``rows`` with a column ``listed``: false only if ``id`` is certainly not among ``ids``.

    The ids are folded into a bitmap of fixed size that every task gets, so that the rows which
    a later join has no use for (mostly whole texts) need not be shuffled.
    """
    word = F.expr(f"pmod(xxhash64(id), {FILTER_WORDS})")
    bit = F.expr("shiftleft(1L, cast(pmod(xxhash64(id, 1), 64) AS int))")
    bitmap = ids.groupBy(word.alias("__word")).agg(F.bit_or(bit).alias("__bits"))
    listed = F.coalesce(F.col("__bits").bitwiseAND(bit) != 0, F.lit(False))
    return (rows.withColumn("__word", word).join(F.broadcast(bitmap), "__word", "left")
            .withColumn("listed", listed).drop("__word", "__bits"))


def held_out(id_col: str = "doc_id") -> Column:
    """True for the third of the rows that no model may learn from."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % 3 == 1


def tokenizer_text(name: str, folder: str | None = None) -> str:
    """The JSON text of a tokenizer file in ``folder`` (default: ``$TOKENIZER_DIR``).

    The text travels with the job, so executors need no copy of the file.
    """
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()
