"""Joins against a dimension table with a checked broadcast."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest dimension (estimated bytes) shipped whole to every executor.
DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024


def estimated_bytes(df: DataFrame, string_columns: list[str], fixed_bytes_per_row: int = 16) -> int:
    """Upper estimate of a small table's in-memory size, measured with one aggregate job."""
    row = df.agg(
        F.count(F.lit(1)).alias("n"),
        F.coalesce(F.sum(sum((F.coalesce(F.octet_length(c), F.lit(0)) for c in string_columns), F.lit(0))),
                   F.lit(0)).alias("chars"),
    ).first()
    n, chars = int(row["n"]), int(row["chars"])
    return n * (fixed_bytes_per_row + 8 * max(1, len(string_columns))) + chars


def _adaptive(df: DataFrame) -> bool:
    return df.sparkSession.conf.get("spark.sql.adaptive.enabled", "true").lower() == "true"


def salted_join(fact: DataFrame, dim: DataFrame, on: str | list[str], how: str = "left",
                buckets: int = 16) -> DataFrame:
    """Join with the fact side spread over ``buckets`` salts per key.

    Each fact row gets a salt from a hash of the whole row (deterministic, so a retried
    task places rows the same way); the dimension is replicated once per salt.  A key
    holding a third of the fact rows is then split over ``buckets`` tasks, and every fact
    row still meets exactly one copy of its dimension row."""
    keys = [on] if isinstance(on, str) else list(on)
    salt = F.pmod(F.xxhash64(*[F.col(f"`{c}`") for c in fact.columns]), F.lit(buckets)).cast("int")
    salted_dim = dim.select("*", F.explode(F.sequence(F.lit(0), F.lit(buckets - 1))).alias("_salt"))
    return fact.withColumn("_salt", salt).join(salted_dim, keys + ["_salt"], how).drop("_salt")


def join_dimension(fact: DataFrame, dim: DataFrame, on: str | list[str], how: str = "left",
                   max_broadcast_bytes: int | None = None, dim_size_bytes: int | None = None,
                   salt_buckets: int = 16) -> DataFrame:
    """Join a fact table to a dimension keyed by ``on``.

    By default the choice is left to adaptive execution: both sides are planned as a
    shuffle join, and once the dimension's shuffle output is measured, Spark broadcasts
    it if it is under ``spark.sql.adaptive.autoBroadcastJoinThreshold``; otherwise it
    stays a shuffle join whose skewed fact partitions (a hot customer) are split.  With
    adaptive execution switched off the join is salted (:func:`salted_join`) so a hot key
    is still spread.  With ``max_broadcast_bytes`` the dimension is measured up front
    (one aggregate job, or ``dim_size_bytes`` when already known) and broadcast
    explicitly under that bound, else salted.
    """
    if max_broadcast_bytes is None:
        return fact.join(dim, on, how) if _adaptive(fact) else salted_join(fact, dim, on, how, salt_buckets)
    if dim_size_bytes is None:
        dim_size_bytes = estimated_bytes(dim, [f.name for f in dim.schema.fields
                                              if f.dataType.simpleString() == "string"])
    if dim_size_bytes <= max_broadcast_bytes:
        return fact.join(F.broadcast(dim), on, how)
    return salted_join(fact, dim, on, how, salt_buckets)
