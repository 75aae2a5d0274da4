"""Quality classifier by compression.

One zstandard dictionary is built from texts labelled good and one from texts labelled bad.
A text is compressed with both; it resembles the side whose dictionary shortens it more.
The difference of the sizes, divided by the length of the text, becomes a probability by
logistic calibration.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, functions as F

from tally.llm.common import map_arrow, stored, table
from tally.llm.language import sampled, trained_rows
from tally.llm.textgrams import text_blocks

#: Labelled texts per class to learn from, on average; half build the dictionaries, half calibrate.
TRAINING_TEXTS = 1500
DICTIONARY_BYTES = 110_000
#: Texts are compressed in pieces, so that the dictionary matters over their whole length.
PIECE_BYTES = 1024
LEVEL = 3


@dataclass
class CompressionModel:
    good: bytes
    bad: bytes
    slope: float = 0.0
    offset: float = 0.0

    def __post_init__(self):
        self._tools = None

    def __getstate__(self):
        return {**self.__dict__, "_tools": None}

    def difference(self, text: bytes) -> float:
        """(size with the bad dictionary - size with the good one) / length, pieces added up."""
        if self._tools is None:
            self._tools = [zstandard.ZstdCompressor(level=LEVEL, dict_data=_dictionary(d), write_content_size=False,
                                                    write_dict_id=False) for d in (self.good, self.bad)]
        good, bad = (sum(len(c.compress(text[i:i + PIECE_BYTES])) for i in range(0, len(text), PIECE_BYTES)) for c in self._tools)
        return (bad - good) / (len(text) + 1)

    def score(self, difference):
        """Probability of good quality."""
        return 1 / (1 + np.exp(-np.clip(self.slope * difference + self.offset, -40, 40)))


def _dictionary(content: bytes) -> zstandard.ZstdCompressionDict:
    out = zstandard.ZstdCompressionDict(content)
    out.precompute_compress(level=LEVEL)
    return out


def _built(texts: list[bytes]) -> bytes:
    pieces = [t[i:i + PIECE_BYTES] for t in texts for i in range(0, len(t), PIECE_BYTES)]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, pieces).as_bytes()
    except zstandard.ZstdError:
        # Too few samples to train on: they are the dictionary themselves.
        return b"".join(pieces)[-DICTIONARY_BYTES:] or b"\n" * 8


def labelled_texts(docs: DataFrame, labels: DataFrame, per_class: int = TRAINING_TEXTS) -> tuple[DataFrame, dict[int, int]]:
    """Texts of about ``per_class`` labels of each quality, and the number of labels of each.

    The labels are sampled before they meet the texts, so the join broadcasts a few thousand
    ids and no text is shuffled.
    """
    labels = labels.where("doc_id IS NOT NULL AND quality IN (0, 1)").select("doc_id", "quality").distinct()
    totals = {r.quality: r["count"] for r in labels.groupBy("quality").count().collect()}
    chosen = sampled(labels, "quality", per_class, by=("doc_id",))
    return stored(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"), "labelled-texts"), totals


def train_compression_model(labelled: DataFrame, per_class: int = TRAINING_TEXTS,
                            totals: dict[int, int] | None = None) -> CompressionModel:
    """Learn from ``labelled`` (doc_id, text, quality 0 or 1), a bounded sample of which is used.

    ``totals`` gives the number of labels of each quality where ``labelled`` is a sample itself.
    """
    labelled = labelled.where("text IS NOT NULL AND quality IN (0, 1)")
    if totals is None:
        totals = {r.quality: r["count"] for r in labelled.groupBy("quality").count().collect()}
    rows = sampled(labelled, "quality", per_class)
    rows = sorted((r.quality, r.doc_id if r.doc_id is not None else -1, r.text.encode()) for r in rows.select("doc_id", "text", "quality").collect())
    sides = [[t for q, _, t in rows if q == side] for side in (1, 0)]
    model = CompressionModel(*(_built(s[::2]) for s in sides))
    x = np.array([model.difference(t) for s in sides for t in s[1::2]])
    y = np.repeat([1.0, 0.0], [len(s[1::2]) for s in sides])
    if len(set(y)) < 2:
        model.offset = float(np.log((len(sides[0]) + 1) / (len(sides[1]) + 1)))
        return model
    # Newton steps of a logistic regression with a weak prior; the classes weigh as among all labels.
    good = totals[1] / (totals[0] + totals[1])
    weight = np.where(y == 1, good / y.mean(), (1 - good) / (1 - y.mean()))
    design, beta = np.column_stack((x * 100, np.ones(len(x)))), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ beta, -40, 40)))
        gradient = design.T @ (weight * (y - p)) - 0.01 * beta
        beta = beta + np.linalg.solve(design.T @ (design * (weight * p * (1 - p))[:, None]) + 0.01 * np.eye(2), gradient)
    model.slope, model.offset = float(beta[0] * 100), float(beta[1])
    return model


def quality_scores(docs: DataFrame, model: CompressionModel) -> DataFrame:
    """``doc_id`` and ``score`` of every row of ``docs`` (doc_id, text); null counts as the empty text."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches):
        for batch in batches:
            for first, last, data, offsets in text_blocks(batch.column(1)):
                text = data.tobytes()
                x = np.array([shared.value.difference(text[a:b]) for a, b in zip(offsets[:-1], offsets[1:])])
                yield pa.RecordBatch.from_pydict({"doc_id": batch.column(0).slice(first, last - first), "score": shared.value.score(x)})

    return map_arrow(docs.select("doc_id", "text"), score, "doc_id long, score double")


def document_quality(spark, tables_dir):
    """Quality score of every document, learnt from the labels that are not held out."""
    docs = table(spark, tables_dir, "documents", "doc_id", "text")
    labels = table(spark, tables_dir, "labels", "doc_id", "quality").where(trained_rows(F.col("doc_id")))
    texts, totals = labelled_texts(docs, labels)
    model = train_compression_model(texts, totals=totals)
    return quality_scores(docs, model).select("doc_id", (~trained_rows(F.col("doc_id"))).alias("held_out"), "score",
                                              (F.col("score") >= 0.7).cast("int").alias("predicted"))
