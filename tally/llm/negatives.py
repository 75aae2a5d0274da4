"""Hard-negative mining with exact integer scores from float32 matrix products.

A hard negative scores almost as high as a true match but carries another label.  Scores
are inner products of vectors of whole numbers, compared exactly.  Matrix products are
fastest in float32, which is exact only up to 2^24, so scores are computed as residues:

1. Both matrices are reduced modulo a few small primes and multiplied once per prime.
   The primes are small enough that every such product stays exact.
2. The residues of a score give its digits in the mixed base of the primes (Chinese
   remaindering).  With digits around zero the digits give the signed score at once.  The
   norms of the vectors bound the scores and so tell how many primes are needed.

Anchors go through in passes of bounded size.  In a pass each task meets the anchors with
its share of all vectors, block by block, and keeps the best few rows of every score window:
first those of each anchor's own label, then those of other labels just below each of them.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from tally.llm.common import map_arrow, stored
from tally.session import scratch_dir

#: Anchors sent to the executors at a time, and rows multiplied at a time.
ANCHORS_PER_PASS = 16_384
_TILE = 1024
_EXACT = 1 << 24
#: Scores stay below this, so that a hundred times a score fits 64 bits.
_LARGEST = 1 << 56

_BEST = "slot long, vec_id long, score long"


def _primes(dims: int, bound: float) -> list[int]:
    """Odd primes whose residue products of ``dims`` terms are exact in float32 and which
    together tell all whole numbers up to ``bound`` in size apart."""
    top, product, found = 2 * math.isqrt(_EXACT // max(dims, 1)) + 1, 1, []
    while product <= 2 * bound + 1:
        while top > 2 and any(top % k == 0 for k in range(2, math.isqrt(top) + 1)):
            top -= 1
        if top < 3:
            raise OverflowError("vectors are too long or too large for exact scores")
        found.append(top)
        product *= top
        top -= 1
    return found


def _centred(x: np.ndarray, prime: int) -> np.ndarray:
    """Residues between -prime/2 and prime/2."""
    return x - prime * np.rint(x / prime)


def exact_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``a @ b.T`` of float64 matrices of whole numbers, as exact 64-bit integers."""
    bound = math.sqrt((a * a).sum(1).max(initial=0) * (b * b).sum(1).max(initial=0)) * (1 + 1e-9)
    if bound >= _LARGEST:
        raise OverflowError("scores pass 2^56; scale the vectors down")
    primes = _primes(a.shape[1], bound)
    digits = []
    for k, prime in enumerate(primes):
        left, right = (_centred(np.fmod(x, prime), prime).astype(np.float32) for x in (a, b))
        rest = (left @ right.T).astype(np.float64)
        for digit, earlier in zip(digits, primes[:k]):
            rest = _centred(rest - digit, prime) * pow(earlier, -1, prime)
        digits.append(_centred(rest, prime))
    total = np.zeros(digits[0].shape, np.int64)
    for digit, prime in zip(reversed(digits), reversed(primes)):
        total = total * prime + digit.astype(np.int64)
    return total


def _whole_numbers(column: pa.Array, factor: float, dims: int = 0) -> np.ndarray:
    """``floor(factor * x)`` of the vectors, those of fewer components filled up with zeros."""
    length = np.diff(column.offsets.to_numpy())
    flat = np.floor(factor * column.flatten().to_numpy(zero_copy_only=False).astype(np.float64))
    out = np.zeros((len(column), max(dims, length.max(initial=0))))
    out[np.arange(out.shape[1]) < length[:, None]] = flat
    return out


class _Best:
    """The best ``k`` rows of each slot: higher scores first, then smaller ids."""

    def __init__(self, slots: int, k: int):
        self.k, self.least = k, np.full(slots, np.iinfo(np.int64).min)
        self.slot = self.id = self.score = np.zeros(0, np.int64)

    def add(self, slot: np.ndarray, id_: np.ndarray, score: np.ndarray) -> None:
        slot, id_, score = (np.concatenate(x) for x in ((self.slot, slot), (self.id, id_), (self.score, score)))
        order = np.lexsort((id_, -score, slot))
        slot = slot[order]
        place = np.arange(len(slot)) - np.searchsorted(slot, slot)
        keep = order[place < self.k]
        self.least[slot[place == self.k - 1]] = score[order[place == self.k - 1]]
        self.slot, self.id, self.score = slot[place < self.k], id_[keep], score[keep]


def _windows(vectors: DataFrame, anchors: dict, low: np.ndarray, high: np.ndarray, same_label: bool, k: int,
             factor: float) -> DataFrame:
    """The best ``k`` rows of ``vectors`` for each score window ``low`` to ``high``.

    Window ``j`` of anchor ``i`` is slot ``i * width + j``; an empty window has ``low`` above ``high``.
    """
    shared = vectors.sparkSession.sparkContext.broadcast({**anchors, "low": low, "high": high})

    def best(batches):
        a = shared.value
        width = a["low"].shape[1]
        found = _Best(a["low"].size, k)
        for batch in batches:
            for at in range(0, len(batch), _TILE):
                rows = batch.slice(at, _TILE)
                ids, labels = (rows.column(i).to_numpy() for i in (0, 1))
                matrix = _whole_numbers(rows.column(2), factor, a["matrix"].shape[1])
                for start in range(0, len(a["ids"]), _TILE):
                    here = slice(start, start + _TILE)
                    # Components that only one of the vectors has add nothing to the product.
                    scores = exact_products(a["matrix"][here], matrix[:, :a["matrix"].shape[1]])
                    allowed = (a["labels"][here, None] == labels) == same_label
                    allowed &= a["ids"][here, None] != ids
                    for j in range(width):
                        slots = np.arange(start, start + len(scores)) * width + j
                        from_ = np.maximum(a["low"][here, j], found.least[slots])
                        i, row = np.nonzero(allowed & (scores >= from_[:, None]) & (scores <= a["high"][here, j, None]))
                        if len(i):
                            found.add(slots[i], ids[row], scores[i, row])
        yield pa.RecordBatch.from_arrays([pa.array(found.slot), pa.array(found.id), pa.array(found.score)],
                                         names=["slot", "vec_id", "score"])

    order = Window.partitionBy("slot").orderBy(F.desc("score"), "vec_id")
    return map_arrow(vectors, best, _BEST).withColumn("place", F.row_number().over(order)).where(F.col("place") <= k)


def _passes(anchors: DataFrame, factor: float, size: int) -> Iterator[dict]:
    """Ids, labels and whole-number matrices of at most ``size`` anchors at a time."""
    def pack(batches):
        for batch in batches:
            for at in range(0, len(batch), _TILE):
                rows = batch.slice(at, _TILE)
                matrix = _whole_numbers(rows.column(2), factor)
                yield pa.RecordBatch.from_pydict({
                    "ids": pa.array([rows.column(0).to_numpy().tobytes()]), "labels": pa.array([rows.column(1).to_numpy().tobytes()]),
                    "matrix": pa.array([matrix.tobytes()]), "dims": pa.array([matrix.shape[1]], pa.int32())})

    waiting: list = []

    def joined():
        dims = max(m.shape[1] for _, _, m in waiting)
        ids, labels, matrices = zip(*waiting)
        return {"ids": np.concatenate(ids), "labels": np.concatenate(labels),
                "matrix": np.concatenate([np.pad(m, ((0, 0), (0, dims - m.shape[1]))) for m in matrices])}

    packed = stored(map_arrow(anchors, pack, "ids binary, labels binary, matrix binary, dims int"), "anchors")
    for row in packed.toLocalIterator():
        ids, labels = (np.frombuffer(row[x], np.int64) for x in ("ids", "labels"))
        if waiting and sum(len(w[0]) for w in waiting) + len(ids) > size:
            yield joined()
            waiting = []
        waiting.append((ids, labels, np.frombuffer(row.matrix).reshape(len(ids), row.dims)))
    if waiting:
        yield joined()


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5,
                        low_percent: int = 80, high_percent: int = 100, factor: float = 256.0,
                        anchors_per_pass: int = ANCHORS_PER_PASS) -> DataFrame:
    """Hard negatives of each anchor and each of its positives.

    ``vectors`` has ``vec_id``, ``label`` and ``embedding`` (an array of numbers), and
    ``is_anchor`` tells which rows are anchors.  A component ``x`` counts as
    ``floor(factor * x)``; of vectors with different lengths the common part counts.  An anchor's
    positives are the ``positives`` best other rows of its label.  For each of them the
    ``negatives`` best rows of other labels follow whose score lies between ``low_percent`` and
    ``high_percent`` of the positive's.  Equal scores go by smaller ``vec_id``.

    Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``,
    ``positive_score`` and ``negative_score``.  Rows with a null id, label, vector or component, or
    a component that is not finite, take no part.  Repeated rows are separate rows, but none is a
    match of an anchor with the same ``vec_id``.  A score past 2^56 is an error.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite)
    rows, anchors = (df.select(F.col("vec_id").cast("long"), F.col("label").cast("long"), F.col("embedding").cast("array<double>"))
                     for df in (usable, usable.where(is_anchor)))
    spark, columns = vectors.sparkSession, ("anchor_id long, positive_id long, rank int, negative_id long, positive_score long, "
                                            "negative_score long")
    root = scratch_dir(spark, "hard-negatives")
    spark.createDataFrame([], columns).write.parquet(f"{root}/pass=0")
    for number, block in enumerate(_passes(anchors, factor, anchors_per_pass), 1):
        n, ends = len(block["ids"]), np.iinfo(np.int64)
        # A pass holds a bounded number of anchors, and so of positives.
        matches = _windows(rows, block, np.full((n, 1), ends.min), np.full((n, 1), ends.max), True, positives, factor).collect()
        low, high = np.full((n, positives), 1), np.zeros((n, positives), np.int64)
        for m in matches:
            low[m.slot, m.place - 1] = -(-low_percent * m.score // 100)
            high[m.slot, m.place - 1] = high_percent * m.score // 100
        pairs = spark.createDataFrame(
            [(m.slot * positives + m.place - 1, int(block["ids"][m.slot]), m.vec_id, m.score) for m in matches],
            "slot long, anchor_id long, positive_id long, positive_score long")
        best = _windows(rows, block, low, high, False, negatives, factor)
        best.join(F.broadcast(pairs), "slot").select(
            "anchor_id", "positive_id", F.col("place").alias("rank"), F.col("vec_id").alias("negative_id"), "positive_score",
            F.col("score").alias("negative_score")).write.parquet(f"{root}/pass={number}")
    return spark.read.schema(columns).parquet(root).select("anchor_id", "positive_id", "rank", "negative_id", "positive_score",
                                                           "negative_score")
