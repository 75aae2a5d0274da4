"""Helpers shared by the corpus operators: reading tables, stored intermediate tables."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from tally.session import scratch_dir, ship_package
from tally.sources.feeds import load_table
from tally.sources.files import HadoopFiles

_FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
#: Folders that the enclosing ``passing_tables`` block removes.
_passing: ContextVar[list[str] | None] = ContextVar("passing", default=None)


def table(spark: SparkSession, tables_dir: str, name: str, *columns: str) -> DataFrame:
    """The named columns of a table, and nothing else, so extra columns never clash."""
    return load_table(spark, tables_dir, name).select(*columns)


@contextmanager
def freed_shuffles(spark: SparkSession) -> Iterator[None]:
    """Spark removes the shuffle files of each query in this block as soon as the query ends."""
    before = spark.conf.get(_FREE_SHUFFLES, None)
    spark.conf.set(_FREE_SHUFFLES, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(_FREE_SHUFFLES)
        else:
            spark.conf.set(_FREE_SHUFFLES, before)


@contextmanager
def passing_tables(spark: SparkSession) -> Iterator[None]:
    """Tables that :func:`stored` writes in this block are removed at its end, except lasting ones."""
    folders: list[str] = []
    outer = _passing.set(folders)
    try:
        yield
    finally:
        _passing.reset(outer)
        for folder in folders:
            HadoopFiles(spark, folder).remove()


def stored(df: DataFrame, name: str, lasting: bool = False) -> DataFrame:
    """Write ``df`` to a fresh folder under the shared checkpoint folder and read it back.

    This cuts the lineage: a lost executor re-reads files instead of recomputing, and the
    shuffle files behind ``df`` are free to go.  A ``lasting`` table outlives the block of
    :func:`passing_tables` around it.
    """
    path = scratch_dir(df.sparkSession, name)
    if not lasting and _passing.get() is not None:
        _passing.get().append(path)
    with freed_shuffles(df.sparkSession):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def map_arrow(df: DataFrame, fn: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
              schema: str) -> DataFrame:
    """``mapInArrow`` with this package importable in the Python workers."""
    ship_package(df.sparkSession)
    return df.mapInArrow(fn, schema)


def text_mark() -> Column:
    """A hash of the column ``text``; with doc_id it tells rows apart that repeat an id."""
    return F.xxhash64("text")


def without_rows(docs: DataFrame, gone: DataFrame) -> DataFrame:
    """``docs`` less the rows named by doc_id and ``mark`` in ``gone``; nulls match nulls."""
    gone = gone.select(F.col("doc_id").alias("_id"), F.col("mark").alias("_mark")).distinct()
    return docs.join(gone, (text_mark() == F.col("_mark")) & docs.doc_id.eqNullSafe(F.col("_id")), "left_anti")
