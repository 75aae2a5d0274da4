"""Counts of hashed keys over a whole corpus in tables of fixed size."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tally.llm.common import map_arrow
from tally.llm.textgrams import text_blocks

SLOT_BITS = 20
_PIECE_BITS = 14


def slots(keys: np.ndarray) -> np.ndarray:
    """The counting slot of each 64-bit key (its top bits)."""
    return (keys >> np.uint64(64 - SLOT_BITS)).astype(np.int64)


def slot_counts(texts: DataFrame, keys_of: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> np.ndarray:
    """Number of keys per slot over all rows of ``texts`` (its first column).

    ``keys_of(data, offsets)`` gives the 64-bit keys of a block of texts.  Tasks count into
    tables of fixed size, which are summed piece by piece on the executors; the Spark driver
    receives one number per slot, whatever the size of the corpus.  Several keys may share
    a slot, so a count is an upper bound for each of them.
    """
    pieces = 1 << (SLOT_BITS - _PIECE_BITS)

    def count(batches):
        total = np.zeros(1 << SLOT_BITS, np.uint32)
        for batch in batches:
            for _, _, data, offsets in text_blocks(batch.column(0)):
                total += np.bincount(slots(keys_of(data, offsets)), minlength=len(total)).astype(np.uint32)
        if total.any():
            yield pa.RecordBatch.from_pydict({
                "piece": pa.array(range(pieces), pa.int32()),
                "counts": pa.array([p.tobytes() for p in np.split(total, pieces)], pa.binary())})

    def add(batches):
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for piece, counts in zip(batch.column(0).to_pylist(), batch.column(1)):
                sums[piece] = sums.get(piece, np.uint64(0)) + np.frombuffer(counts.as_buffer(), np.uint32)
        if sums:
            yield pa.RecordBatch.from_pydict({"piece": pa.array(sums, pa.int32()),
                                              "counts": pa.array([s.tobytes() for s in sums.values()], pa.binary())})

    schema = "piece int, counts binary"
    counted = map_arrow(texts, count, schema).repartition(pieces, "piece")
    out = np.zeros((pieces, 1 << _PIECE_BITS), np.uint64)
    for row in map_arrow(counted, add, schema).collect():
        out[row.piece] = np.frombuffer(row.counts, np.uint64)
    return out.reshape(-1)
