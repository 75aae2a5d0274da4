"""Quality rules: fixed base rules, then robust multivariate outliers per language and source.

Each text becomes a vector of transformed statistics.  Per language and source, the minimum
covariance determinant (MCD) gives a centre and a scatter that the outliers themselves
cannot pull: starting from medians, it repeatedly re-estimates both from the half of the
texts that lie nearest.  Texts with a large Mahalanobis distance are rejected.  Sources with
few texts are measured against all texts of their language, or against the whole corpus.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from tally.llm.common import map_arrow, stored, table, text_mark, without_rows
from tally.llm.textgrams import shingles_of, text_blocks, words_of
from tally.session import ship_package

FEATURES = ("f_word_length", "f_symbols", "f_capitals", "f_repeats", "f_marks")
#: Spread below which a statistic counts as constant (floors of the robust scatter).
FLOORS = (0.06, 0.05, 0.05, 0.05, 0.05)
#: Sources of fewer texts are judged by all texts of their language, languages of fewer by all texts.
MIN_GROUP = 200
#: Squared distance beyond which a text is rejected: chi-square with 5 degrees of freedom
#: exceeds it once in 100,000 ordinary texts.
CUTOFF = 30.9
STEPS = 4

_BASE = "doc_id long, lang string, source string, mark long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"


def text_statistics(docs: DataFrame) -> DataFrame:
    """Counts and transformed statistics of every row of ``docs`` (doc_id, text, lang, source)."""
    kinds = np.zeros((5, 256), dtype=np.int64)
    kinds[0, [*range(0x80), *range(0xC0, 0x100)]] = 1                  # first bytes of code points
    kinds[1, [ord(c) for c in "#*$%&|<>"]] = 1                         # symbols
    kinds[2, range(65, 91)] = 1                                        # capitals
    kinds[3, [*range(65, 91), *range(97, 123)]] = 1                    # ASCII letters
    kinds[4, [c for c in range(33, 127) if not chr(c).isalnum() and chr(c) not in ".,'"]] = 1
    space = np.zeros(256, dtype=bool)
    space[[0x20, *range(9, 14)]] = True
    per_byte = kinds * ~space

    def build(batches):
        for batch in batches:
            ids, texts, langs, sources, row_marks = batch.columns
            for first, last, data, offsets in text_blocks(texts):
                words = words_of(data, offsets)
                sums = [np.diff(np.concatenate(([0], np.cumsum(k[data])))[offsets]) for k in per_byte]
                n = words.per_doc
                value, doc = shingles_of(words, 3, whole_if_short=False)
                repeats = np.zeros(last - first, np.int64)
                if len(value):
                    order = np.lexsort((value, doc))
                    v, d = value[order], doc[order]
                    same = (v[1:] == v[:-1]) & (d[1:] == d[:-1])
                    twice = np.zeros(len(v), dtype=bool)
                    twice[1:] |= same
                    twice[:-1] |= same
                    windows = np.flatnonzero(words.doc[:len(words.doc) - 2] == words.doc[2:])[order[twice]]
                    hit = np.zeros(len(words.doc), dtype=bool)
                    for k in range(3):
                        hit[windows + k] = True
                    repeats = np.bincount(words.doc[hit], minlength=last - first)
                lines = []
                for a, b in zip(offsets[:-1], offsets[1:]):
                    rows = [x for x in data[a:b].tobytes().split(b"\n") if x.strip(b" \t\n\x0b\x0c\r")]
                    lines.append(len(rows) - len(set(rows)))
                some = np.maximum(n, 1)
                chars, symbols, capitals, letters, marks = sums
                # A few repeated words are ordinary (a notice, a heading), whatever the length.
                # Shares move towards 0 for short texts, whose shares vary more by chance.
                features = (np.log(np.maximum(chars, 1) / some), symbols / (some + 20), capitals / (letters + 100),
                            np.sqrt(np.maximum(repeats - 40, 0) / (some + 20)), marks / (some + 20))
                cut = lambda c: c.slice(first, last - first)
                yield pa.RecordBatch.from_arrays(
                    [cut(ids), cut(langs), cut(sources), cut(row_marks), *(pa.array(np.asarray(x, np.int64)) for x in (n, chars, symbols, lines, repeats)),
                     *(pa.array(f.astype(np.float64)) for f in features)],
                    names=["doc_id", "lang", "source", "mark", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", *FEATURES])

    return map_arrow(docs.select("doc_id", "text", "lang", "source", text_mark()), build, _BASE + "".join(f", {f} double" for f in FEATURES))


def _distance(k: int) -> str:
    """SQL: squared Mahalanobis distance from the columns ``centre`` and ``inverse``."""
    terms = [f"inverse[{i * k + j}] * ({FEATURES[i]} - centre[{i}]) * ({FEATURES[j]} - centre[{j}])" for i in range(k) for j in range(k)]
    return " + ".join(terms)


def _inverted(moments: DataFrame, scale: float) -> DataFrame:
    """Centre and inverse scatter per group from its count, sums and sums of products."""
    k = len(FEATURES)

    def invert(frames):
        for frame in frames:
            centres, inverses = [], []
            for n, s, p in zip(frame["n"], frame["sums"], frame["products"]):
                centre = np.array(s) / n
                scatter = (np.array(p).reshape(k, k) / n - np.outer(centre, centre)) * scale + np.diag(np.square(FLOORS))
                centres.append(centre), inverses.append(np.linalg.inv(scatter).reshape(-1))
            yield pd.DataFrame({"grp": frame["grp"], "centre": centres, "inverse": inverses})

    return moments.mapInPandas(invert, "grp string, centre array<double>, inverse array<double>")


def robust_distances(stats: DataFrame) -> DataFrame:
    """Add ``distance``, squared, from the MCD centre of the first of the row's ``groups``.

    A row takes part in the estimates of all groups it names.
    """
    k = len(FEATURES)
    ship_package(stats.sparkSession)
    members = stats.select(F.explode("groups").alias("grp"), *FEATURES)
    medians = members.groupBy("grp").agg(*(F.percentile_approx(f, 0.5, 1000).alias(f"m_{f}") for f in FEATURES))
    floors = [f"{1 / w ** 2}D" if i == j else "0D" for i, w in enumerate(FLOORS) for j in range(k)]
    model = medians.select("grp", F.array(*(f"m_{f}" for f in FEATURES)).alias("centre"), F.expr(f"array({', '.join(floors)})").alias("inverse"))
    for step in range(STEPS):
        measured = members.join(model, "grp").withColumn("distance", F.expr(_distance(k)))
        near = measured.groupBy("grp").agg(F.percentile_approx("distance", 0.5, 1000).alias("half"))
        core = measured.join(near, "grp").where("distance <= half")
        moments = core.groupBy("grp").agg(
            F.count("*").alias("n"), F.array(*(F.sum(f) for f in FEATURES)).alias("sums"),
            F.array(*(F.sum(F.col(a) * F.col(b)) for a in FEATURES for b in FEATURES)).alias("products"))
        # The nearest half of normal data in 5 dimensions has about 0.48 of its variance.
        model = _inverted(moments, 1 / 0.48).checkpoint()
    return (stats.withColumn("grp", F.col("groups")[0]).join(model, "grp").withColumn("distance", F.expr(_distance(k)))
            .drop("centre", "inverse", "grp", "groups"))


def judge_quality(docs: DataFrame) -> DataFrame:
    """Statistics and verdict of every row of ``docs`` (doc_id, text, lang, source).

    ``base_failed``: fewer than 50 words, or more than half of the words in three-word
    windows that occur twice.  ``kept`` is false then, and otherwise unless the text is an
    outlier of its source; texts of a source with fewer than ``MIN_GROUP`` are compared with all
    texts of the language, or of the corpus if the language has too few.  Only texts that pass
    the base rules form the estimates.  A null text has no words; null languages and sources
    form groups of their own.
    """
    stats = stored(text_statistics(docs), "text-statistics").withColumn(
        "base_failed", F.expr("n_words < 50 OR 100 * n_repeat_words > 50 * n_words"))
    passed = stats.where("NOT base_failed")
    fine = passed.groupBy("lang", "source").agg(F.count("*").alias("n"))
    broad = fine.groupBy("lang").agg(F.sum("n").alias("m"), F.min("n").alias("least"))
    # Large sources enter the wider estimates too, where a small source or language needs them.
    some_small = not broad.where(F.col("m") < MIN_GROUP).isEmpty()
    groups = (fine.alias("f").join(broad.alias("b"), F.col("f.lang").eqNullSafe(F.col("b.lang")))
              .select(F.col("f.lang").alias("l"), F.col("f.source").alias("s"), F.array_compact(F.array(
                  F.when(F.col("n") >= MIN_GROUP, F.to_json(F.array("f.lang", "f.source"))),
                  F.when((F.col("m") >= MIN_GROUP) & (F.col("least") < MIN_GROUP), F.to_json(F.array("f.lang"))),
                  F.when(F.lit(some_small), "[]"))).alias("groups")))
    keyed = stored(passed.join(groups, passed.lang.eqNullSafe(F.col("l")) & passed.source.eqNullSafe(F.col("s"))).drop("l", "s"),
                   "text-groups")
    judged = robust_distances(keyed)
    return judged.withColumn("kept", F.col("distance") <= CUTOFF).unionByName(
        stats.where("base_failed").withColumn("distance", F.lit(None).cast("double")).withColumn("kept", F.lit(False)))


def document_quality_rules(spark, tables_dir):
    """Base statistics of every document and whether the quality rules keep it."""
    return judge_quality(table(spark, tables_dir, "documents", "doc_id", "text", "lang", "source")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "distance")


def without_rejected(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` (doc_id, text, lang, source and any others) that the rules keep."""
    return without_rows(docs, judge_quality(docs).where("NOT kept"))
