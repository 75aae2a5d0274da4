"""Keep-first de-duplication."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column]) -> DataFrame:
    """Keep, per key, the first row by ``order``; rows with a null key are dropped.

    ``dropDuplicates`` keeps an arbitrary row, so the order is explicit.  The plan is one
    shuffle on the key; Spark's window group limit discards later rows before the
    shuffle where it can.  Ties in ``order`` must not occur (file and line identify a row).
    """
    key_ok = None
    for k in keys:
        cond = F.col(k).isNotNull()
        key_ok = cond if key_ok is None else key_ok & cond
    w = Window.partitionBy(*keys).orderBy(*order)
    return (df.where(key_ok).withColumn("_rank", F.row_number().over(w))
            .where(F.col("_rank") == 1).drop("_rank"))
