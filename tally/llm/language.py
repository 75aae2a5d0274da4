"""Language identification by prediction by partial matching (PPM).

For every language a context tree holds how often each byte followed the last one, two or
three bytes.  The code length of a byte comes from the longest known context, mixed with
shorter ones by escape probabilities (method C: a context escapes as often as it has seen
distinct bytes).  The counts are frozen after training, so the code lengths are tables, and
a text's score is their exact sum over all of its bytes.  The language with the shortest
code wins.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from tally.llm.common import map_arrow, table
from tally.llm.textgrams import text_blocks

#: Training texts per language, on average; more labelled texts than that are sampled by hash.
TRAINING_TEXTS = 600
#: Contexts of three bytes are kept when seen this often in training, at most this many.
MIN_CONTEXT, MAX_CONTEXTS = 50, 8000


def trained_rows(doc_id: Column) -> Column:
    """Rows that models may learn from; the others are held out."""
    return F.pmod(F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")), F.lit(4)) != 2


def sampled(df: DataFrame, label: str, size: int, by: tuple[str, ...] = ("doc_id", "text")) -> DataFrame:
    """About ``size`` rows per value of ``label``, chosen by a hash of ``by``; all rows if there are fewer."""
    share = df.groupBy(label).agg((F.lit(float(size)) / F.count("*")).alias("_share"))
    draw = F.pmod(F.xxhash64(*by), F.lit(1 << 30)) / F.lit(float(1 << 30))
    return df.join(F.broadcast(share), label).where(draw < F.col("_share")).drop("_share")


class ContextTrees:
    """Frozen code lengths, in bits, of every language's context tree."""

    def __init__(self, languages: list[str], grams: list[np.ndarray], counts: list[np.ndarray]):
        """``grams[l]``: distinct four-byte strings (big-endian numbers) with their ``counts``."""
        self.languages = languages
        if not languages:
            return
        seen = np.unique(np.concatenate([(g >> np.uint32(8 * k)) & np.uint32(255) for g in grams for k in range(4)]))
        # Codes 1.. for bytes seen in training, 0 for all others.
        self.code = np.zeros(256, np.int64)
        self.code[seen] = np.arange(1, len(seen) + 1)
        size = self.size = len(seen) + 1
        parts = [[self.code[(g >> np.uint32(8 * k)) & np.uint32(255)] for k in (3, 2, 1, 0)] for g in grams]
        context = [(p[0] * size + p[1]) * size + p[2] for p in parts]
        total = np.zeros(size ** 3)
        for c, n in zip(context, counts):
            total += np.bincount(c, weights=n, minlength=size ** 3)
        known = np.flatnonzero(total >= MIN_CONTEXT)
        if len(known) > MAX_CONTEXTS:
            known = np.sort(known[np.argsort(-total[known], kind="stable")[:MAX_CONTEXTS]])
        # Node of each three-byte context: its own if known, else that of its last two bytes.
        pairs = size * size
        self.node = np.tile(np.arange(pairs, dtype=np.int32), size)
        self.node[known] = pairs + np.arange(len(known), dtype=np.int32)
        bits = np.zeros(((pairs + len(known)) * size, len(languages)), np.float32)
        own = np.zeros(size ** 3, np.int64) - 1
        own[known] = np.arange(len(known))
        for at, (p, c, n) in enumerate(zip(parts, context, counts)):
            zero = np.bincount(p[3], weights=n, minlength=size)[None, :]
            order0 = _mixed(zero, np.full((1, size), 1 / size))
            order1 = _mixed(np.bincount(p[2] * size + p[3], weights=n, minlength=pairs).reshape(size, size), order0)
            two = np.bincount((p[1] * size + p[2]) * size + p[3], weights=n, minlength=size ** 3).reshape(pairs, size)
            order2 = _mixed(two, np.tile(order1, (size, 1)))
            use = own[c] >= 0
            three = np.bincount(own[c[use]] * size + p[3][use], weights=n[use], minlength=len(known) * size).reshape(-1, size)
            order3 = _mixed(three, order2[known % pairs])
            bits[:, at] = -np.log2(np.concatenate((order2, order3))).reshape(-1)
        self.bits = [np.ascontiguousarray(bits[:, i]) for i in range(len(languages))]

    def code_lengths(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Bits per text and language; a text starts in the context of three line feeds."""
        gap = 3
        n_docs = len(offsets) - 1
        codes = np.full(len(data) + gap * n_docs, self.code[10], np.int64)
        shift = np.repeat(np.arange(1, n_docs + 1) * gap, np.diff(offsets))
        places = np.arange(len(data)) + shift
        codes[places] = self.code[data]
        size = self.size
        node = self.node[(codes[places - 3] * size + codes[places - 2]) * size + codes[places - 1]]
        row = node.astype(np.int64) * size + codes[places]
        out = np.zeros((n_docs, len(self.languages)))
        for at, table_ in enumerate(self.bits):
            sums = np.concatenate(([0.0], np.cumsum(table_[row], dtype=np.float64)))
            out[:, at] = sums[offsets[1:]] - sums[offsets[:-1]]
        return out


def _mixed(counts: np.ndarray, shorter: np.ndarray) -> np.ndarray:
    """Probabilities of a context's next byte; escapes go to the shorter context."""
    distinct = np.count_nonzero(counts, axis=1)[:, None]
    total = counts.sum(axis=1)[:, None] + distinct
    return np.where(total > 0, (counts + distinct * shorter) / np.maximum(total, 1), shorter)


def train_context_trees(texts: DataFrame, per_language: int = TRAINING_TEXTS) -> ContextTrees:
    """Learn from ``texts`` (doc_id, text, lang); rows without a text or language are passed over."""
    def count(batches):
        for batch in batches:
            for lang in set(batch.column(1).to_pylist()):
                own = batch.filter(pa.array([x == lang for x in batch.column(1).to_pylist()])).column(0)
                for _, _, data, offsets in text_blocks(own):
                    if len(data) < 4:
                        continue
                    d = data.astype(np.uint32)
                    gram, n = np.unique((d[:-3] << 24) | (d[1:-2] << 16) | (d[2:-1] << 8) | d[3:], return_counts=True)
                    yield pa.RecordBatch.from_pydict({"lang": [lang] * len(gram), "gram": gram.astype(np.int64), "n": n})

    rows = sampled(texts.where("text IS NOT NULL AND lang IS NOT NULL"), "lang", per_language)
    counted = map_arrow(rows.select("text", "lang"), count, "lang string, gram long, n long")
    # Distinct grams of a bounded sample: the Spark driver builds the tables from them.
    found = counted.groupBy("lang", "gram").agg(F.sum("n").alias("n")).toPandas()
    groups = sorted(found.groupby("lang"))
    return ContextTrees([k for k, _ in groups], [g["gram"].to_numpy().astype(np.uint32) for _, g in groups],
                        [g["n"].to_numpy().astype(np.float64) for _, g in groups])


def identify_languages(docs: DataFrame, model: ContextTrees) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` of every row of ``docs`` (doc_id, text).

    The score is the probability of the language if all were equally likely, with the code
    lengths of a text taken as those of 200 bytes at most, since bytes are not independent.
    A text that is null or has no letters is ``und`` with a score of 0.
    """
    if not model.languages:
        return docs.select("doc_id", F.lit("und").alias("lang_pred"), F.lit(0.0).alias("score"))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches):
        names = np.array(shared.value.languages, dtype=object)
        for batch in batches:
            lettered = batch.column(2).to_numpy(zero_copy_only=False)
            for first, last, data, offsets in text_blocks(batch.column(1)):
                bits = shared.value.code_lengths(data, offsets)
                scale = np.minimum(1, 200 / np.maximum(np.diff(offsets), 1))
                odds = np.exp2((bits.min(axis=1)[:, None] - bits) * scale[:, None])
                some = lettered[first:last].astype(bool)
                yield pa.RecordBatch.from_pydict({
                    "doc_id": batch.column(0).slice(first, last - first),
                    "lang_pred": pa.array(np.where(some, names[bits.argmin(axis=1)], "und").tolist(), pa.string()),
                    "score": np.where(some, 1 / odds.sum(axis=1), 0.0)})

    lettered = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    return map_arrow(docs.select("doc_id", "text", lettered), predict, "doc_id long, lang_pred string, score double")


def document_languages(spark, tables_dir):
    """Predicted language of every document, learnt from the labelled rows that are not held out."""
    docs = table(spark, tables_dir, "documents", "doc_id", "text", "lang")
    model = train_context_trees(docs.where(trained_rows(F.col("doc_id"))))
    return identify_languages(docs, model).select("doc_id", (~trained_rows(F.col("doc_id"))).alias("held_out"), "lang_pred", "score")
