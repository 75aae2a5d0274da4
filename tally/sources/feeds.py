"""Raw feed readers.

A feed is a table of business fields held as strings plus ``src_file`` and ``src_line``,
the file and line each row was read from.  Columns are always bound by header name, so
reordered or extra columns do no harm; a missing required column fails with its name.
"""

from __future__ import annotations

import csv
import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tally.functions.text import nullify_tokens
from tally.schema import FEED_COLUMNS, FEED_TABLES


class FeedSchemaError(ValueError):
    """A feed lacks a required column."""


def load_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one Parquet table ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(os.path.join(tables_dir, f"{name}.parquet"))


def missing_columns(df: DataFrame, feed: str) -> list[str]:
    """Required columns of ``feed`` that ``df`` lacks (exact, case-sensitive names)."""
    present = set(df.columns)
    return [c for c in FEED_COLUMNS[feed] if c not in present]


def require_columns(df: DataFrame, feed: str) -> None:
    missing = missing_columns(df, feed)
    if missing:
        raise FeedSchemaError(f"{feed} feed lacks required column(s): {', '.join(missing)}")


def bind_feed(df: DataFrame, feed: str, keep: tuple[str, ...] = ("src_file", "src_line", "landed_at")) -> DataFrame:
    """Select the feed's business columns by name with null tokens nulled.

    Every other text value keeps its exact text.  Columns that arrive already typed (a
    number or a date from a database extract) are kept as they are and only validated
    later.  ``keep`` lists bookkeeping columns carried along when present.
    """
    require_columns(df, feed)
    types = dict(df.dtypes)
    cols = [(nullify_tokens(F.col(c)) if types[c] == "string" else F.col(c)).alias(c) for c in FEED_COLUMNS[feed]]
    cols += [F.col(c) for c in keep if c in df.columns]
    return df.select(*cols)


def load_feed(spark: SparkSession, tables_dir: str, feed: str) -> DataFrame:
    """Read a feed table from a tables folder and bind it (``feed`` is headers,
    details or customers)."""
    return bind_feed(load_table(spark, tables_dir, FEED_TABLES[feed]), feed)


def load_feeds(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The three feeds (headers, details, customers), lazily."""
    return tuple(load_feed(spark, tables_dir, f) for f in ("headers", "details", "customers"))


def feed_column_report(spark: SparkSession, feeds: dict[str, DataFrame]) -> DataFrame:
    """One row per feed and required column: is a column of exactly that name present?"""
    rows = []
    for feed, df in feeds.items():
        present = set(df.columns)
        rows += [(feed, c, c in present) for c in FEED_COLUMNS[feed]]
    return spark.createDataFrame(rows, "feed string, column_name string, present boolean")


def csv_headers(spark: SparkSession, path: str, threads: int = 32) -> dict[str, list[str]]:
    """Header line of every CSV file matching ``path`` (a file, folder or glob), keyed by
    file path.  One short read per file through Hadoop's file system, issued from a
    thread pool so thousands of daily files take seconds."""
    from concurrent.futures import ThreadPoolExecutor

    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    pattern = jvm.org.apache.hadoop.fs.Path(path)
    fs = pattern.getFileSystem(conf)
    statuses = fs.globStatus(pattern) or []
    files = []
    for st in statuses:
        if st.isDirectory():
            files += [s.getPath() for s in fs.listStatus(st.getPath())
                      if s.isFile() and not s.getPath().getName().startswith(("_", "."))]
        else:
            files.append(st.getPath())

    def first_line(f):
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(fs.open(f), "UTF-8"))
        try:
            line = reader.readLine() or ""
        finally:
            reader.close()
        return f.toString(), next(csv.reader([line.lstrip("\ufeff")]), [])

    with ThreadPoolExecutor(max_workers=max(1, min(threads, len(files)))) as pool:
        return dict(pool.map(first_line, files))


def _read_csv_group(spark: SparkSession, files: list[str], multi_line: bool) -> DataFrame:
    raw = (spark.read.option("header", True).option("escape", '"').option("multiLine", multi_line)
           .option("mode", "PERMISSIVE").csv(files))
    rows = raw.select(
        *[F.col(f"`{c}`") for c in raw.columns],
        F.col("_metadata.file_name").alias("src_file"),
        F.col("_metadata.file_modification_time").alias("landed_at"),
        F.col("_metadata.file_block_start").alias("_split"),
        F.monotonically_increasing_id().alias("_row"),
    )
    splits = rows.groupBy("src_file", "_split").agg(F.min("_row").alias("_first_row"),
                                                    F.count(F.lit(1)).alias("_rows"))
    earlier = Window.partitionBy("src_file").orderBy("_split").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.withColumn("_before", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)))
    # One row per input split: the broadcast is bounded by the number of splits.
    lined = rows.join(F.broadcast(splits.select("src_file", "_split", "_first_row", "_before")),
                      ["src_file", "_split"])
    lined = lined.withColumn("src_line", (F.col("_before") + F.col("_row") - F.col("_first_row") + 2).cast("long"))
    return lined.drop("_split", "_row", "_first_row", "_before")


def read_csv_feed(spark: SparkSession, path: str, feed: str | None = None, multi_line: bool = False) -> DataFrame:
    """Read headered CSV files as strings, each file's columns named by its own header.

    Spark's CSV reader names columns from one file and binds the others by position, so
    files are grouped by header line and each group is read on its own and selected by
    name; the groups are unioned by name (a column missing from a group is null there).
    ``src_file`` is the file name, ``src_line`` the physical line number (the header is
    line 1) and ``landed_at`` the file's modification time.  Line numbers are computed
    without moving rows: each input split counts its rows, the per-file running total of
    the split counts (one small row per split) gives each split's first line, and that is
    joined back to the rows.  Quoted line breaks need ``multi_line=True``, which reads each
    file as one split.  With ``feed`` the result is bound to that feed's columns (a column
    missing from any file raises); without it every column is kept.
    """
    groups: dict[tuple, list[str]] = {}
    for file, header in csv_headers(spark, path).items():
        groups.setdefault(tuple(header), []).append(file)
    if not groups:
        raise FileNotFoundError(f"no CSV files match {path}")
    if feed:
        for header in groups:
            missing = [c for c in FEED_COLUMNS[feed] if c not in header]
            if missing:
                raise FeedSchemaError(f"{feed} feed lacks required column(s): {', '.join(missing)}")
    parts = [_read_csv_group(spark, files, multi_line) for files in groups.values()]
    lined = parts[0]
    for part in parts[1:]:
        lined = lined.unionByName(part, allowMissingColumns=True)
    if feed:
        return bind_feed(lined, feed)
    # A column absent from some files is absent from the feed.
    common = [c for c in lined.columns if all(c in h or c in ("src_file", "src_line", "landed_at") for h in groups)]
    return lined.select(*common)


# File name patterns of the three feeds in a landing folder.
CSV_FEED_PATTERNS = {"headers": "transactions_file1*.csv", "details": "transactions_file2*.csv",
                     "customers": "customers_file3*.csv"}


def read_csv_feeds(spark: SparkSession, raw_dir: str, patterns: dict[str, str] | None = None,
                   multi_line: bool = False) -> dict[str, DataFrame]:
    """The three raw feeds of a landing folder, unbound, for :func:`tally.plans.etl.run_etl`
    (which checks their columns and reports what is missing)."""
    patterns = patterns or CSV_FEED_PATTERNS
    return {feed: read_csv_feed(spark, os.path.join(raw_dir, pattern), multi_line=multi_line) for feed, pattern in patterns.items()}
