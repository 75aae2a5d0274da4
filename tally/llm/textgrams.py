"""Vectorized words and word n-grams of Arrow text columns.

A column's texts lie end to end in one UTF-8 buffer, so words are found and hashed for
many documents at once.  Work goes block by block to bound the memory of a task; a text is
never cut.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 20

#: ASCII white space: space, tab, line feed, vertical tab, form feed, carriage return.
WHITE_SPACE = np.zeros(256, dtype=bool)
WHITE_SPACE[[0x20, *range(0x09, 0x0E)]] = True

#: Maps A-Z to a-z and every other byte to itself.
LOWER_ASCII = np.arange(256, dtype=np.uint8)
LOWER_ASCII[65:91] += 32

_BASE = 0x9E3779B97F4A7C15
_BYTE_KEYS = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def mixed(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values (a bijection), so that any bits of the result can be used."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_blocks(column: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Yield ``(first, last, data, offsets)`` for runs of rows ``first:last`` of a text column.

    ``data`` holds the UTF-8 bytes of the run and ``offsets`` (one more than rows) where
    each text starts in it.  Null counts as the empty text.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column, "").cast(pa.large_string())
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + block_bytes, side="right")) - 1
        last = min(max(last, first + 1), len(column))
        yield first, last, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last


_powers: dict[str, np.ndarray] = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def _power(name: str, base: int, n: int) -> np.ndarray:
    if len(_powers[name]) < n:
        steps = np.full(max(n, BLOCK_BYTES + 1), base, dtype=np.uint64)
        steps[0] = 1
        _powers[name] = np.cumprod(steps)
    return _powers[name][:n]


def prefix_hashes(data: np.ndarray) -> np.ndarray:
    """Running polynomial hash; ``span_hashes`` turns it into hashes of any byte spans."""
    out = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_KEYS[data] * _power("up", _BASE, len(data)), out=out[1:])
    return out


def span_hashes(prefix: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of the bytes ``starts:ends``, equal for equal bytes anywhere."""
    down = _power("down", pow(_BASE, -1, 1 << 64), len(prefix))
    return mixed((prefix[ends] - prefix[starts]) * down[starts] + (ends - starts).astype(np.uint64))


@dataclass
class Words:
    """Words of a block: hash, document (row within the block) and byte span."""

    hashes: np.ndarray
    doc: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    per_doc: np.ndarray


def words_of(data: np.ndarray, offsets: np.ndarray, separators: np.ndarray = WHITE_SPACE,
             lower: bool = False) -> Words:
    """Maximal runs of bytes that are not separators; words never cross documents."""
    n_docs = len(offsets) - 1
    if not len(data):
        none = np.zeros(0, np.int64)
        return Words(none.astype(np.uint64), none, none, none, np.zeros(n_docs, np.int64))
    if lower:
        data = LOWER_ASCII[data]
    inside = ~separators[data]
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[offsets] = True
    begins = inside.copy()
    begins[1:] &= ~inside[:-1] | edge[1:-1]
    finishes = inside.copy()
    finishes[:-1] &= ~inside[1:] | edge[1:-1]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(finishes) + 1
    bounds = np.searchsorted(starts, offsets)
    per_doc = np.diff(bounds)
    return Words(span_hashes(prefix_hashes(data), starts, ends), np.repeat(np.arange(n_docs), per_doc), starts, ends,
                 per_doc)


def shingles_of(words: Words, n: int, whole_if_short: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``n`` words and their documents, in text order.

    With ``whole_if_short`` a text of fewer words, but not none, gives its whole sequence.
    """
    count = len(words.hashes) - n + 1
    if count > 0:
        full = np.flatnonzero(words.doc[:count] == words.doc[n - 1:])
        value = np.full(len(full), n, dtype=np.uint64)
        for k in range(n):
            value = mixed(value * np.uint64(0xD6E8FEB86659FD93) + words.hashes[full + k])
        doc = words.doc[full]
    else:
        value, doc = np.zeros(0, np.uint64), np.zeros(0, np.int64)
    short = np.flatnonzero((words.per_doc > 0) & (words.per_doc < n)) if whole_if_short else ()
    if len(short):
        first = np.concatenate(([0], np.cumsum(words.per_doc)))
        extra = []
        for d in short:
            v = np.full(1, words.per_doc[d], dtype=np.uint64)
            for h in words.hashes[first[d]:first[d + 1]]:
                v = mixed(v * np.uint64(0xD6E8FEB86659FD93) + h)
            extra.append(v)
        value, doc = np.concatenate([value, *extra]), np.concatenate([doc, short])
        order = np.argsort(doc, kind="stable")
        value, doc = value[order], doc[order]
    return value, doc


def distinct_per_doc(value: np.ndarray, doc: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each document's distinct values in ascending order; ``doc`` must be ascending."""
    value = value.copy()
    bounds = np.concatenate(([0], np.flatnonzero(doc[1:] != doc[:-1]) + 1, [len(doc)]))
    for first, last in zip(bounds[:-1], bounds[1:]):
        value[first:last].sort()
    keep = np.ones(len(value), dtype=bool)
    keep[1:] = (value[1:] != value[:-1]) | (doc[1:] != doc[:-1])
    return value[keep], doc[keep]
