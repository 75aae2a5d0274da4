"""Fill-in-the-middle transformation of documents.

A document is cut into prefix, middle and suffix, and the middle is moved to the end, so
that a left-to-right model learns to fill gaps:

* ``psm``: ``<P>`` prefix ``<S>`` suffix ``<M>`` middle
* ``spm``: ``<S>`` suffix ``<P>`` prefix ``<M>`` middle
* ``plain``: the text unchanged

Cuts are placed in characters or units but made in UTF-8 bytes.  Most characters take one
byte, so only the others are indexed: their positions, and the bytes they take beyond one.
A binary search in this short index converts a cut; between its entries the two counts run
in step.  Many documents are cut at once, since their texts lie end to end in one buffer.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from tally.llm.common import map_arrow, table
from tally.llm.textgrams import text_blocks

PLAIN_PERCENT = 10
SPM_PERCENT = 20
MARKERS = (b"<P>", b"<S>", b"<M>")

_LETTERS = np.zeros(256, dtype=bool)
_LETTERS[[*range(65, 91), *range(97, 123)]] = True


class ByteIndex:
    """Converts between characters and bytes of UTF-8 ``data`` by its multibyte characters."""

    def __init__(self, data: np.ndarray):
        self.at_byte = np.flatnonzero(data >= 0xC0)
        lead = data[self.at_byte]
        excess = 1 + (lead >= 0xE0).astype(np.int64) + (lead >= 0xF0)
        self.excess = np.concatenate(([0], np.cumsum(excess)))
        self.at_char = self.at_byte - self.excess[:-1]

    def chars(self, bytes_: np.ndarray) -> np.ndarray:
        """Characters before each byte position, which must not lie within a character."""
        return bytes_ - self.excess[np.searchsorted(self.at_byte, bytes_)]

    def bytes(self, chars: np.ndarray) -> np.ndarray:
        """Bytes before each character position."""
        return chars + self.excess[np.searchsorted(self.at_char, chars)]


def _unit_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """First bytes of the units: runs of ASCII letters, and every other character."""
    letter = _LETTERS[data]
    within = np.zeros(len(data), dtype=bool)
    within[1:] = letter[1:] & letter[:-1]
    within[offsets[offsets < len(data)]] = False
    return np.flatnonzero(~within & ((data & 0xC0) != 0x80))


def _cuts(data: np.ndarray, offsets: np.ndarray, index: ByteIndex, draws: np.ndarray, by_unit: bool):
    """Per document: its number of units, and the two cut positions in bytes, in order."""
    if by_unit:
        starts = np.append(_unit_starts(data, offsets), len(data))
        first = np.searchsorted(starts[:-1], offsets)
    else:
        first = index.chars(offsets)
    n = np.diff(first)
    places = first[:-1] + np.sort(draws % (n + 1), axis=0)
    return n, starts[places] if by_unit else index.bytes(places)


def _draw(seed: int, number: int) -> Column:
    """The ``number``-th 32-bit draw of a document, from a digest of ``seed`` and its id."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    return F.conv(F.substring(digest, 8 * number - 7, 8), 16, 10).cast("long")


def fill_in_middle(docs: DataFrame, seed: int = 1, by_unit: bool = True, plain_percent: int = PLAIN_PERCENT,
                   spm_percent: int = SPM_PERCENT) -> DataFrame:
    """Every row of ``docs`` (doc_id, text) transformed.

    Returns ``doc_id``, ``n`` (units of the text), ``form``, ``prefix_chars`` and
    ``middle_chars`` (null if plain) and ``output``.  Units are runs of ASCII letters and
    single other characters, or with ``by_unit`` off all single characters.  The cuts and
    the form depend on ``seed`` and ``doc_id`` alone, so rows that repeat an id are drawn
    alike, as are rows without one.  Null counts as the empty text.  Empty texts and texts
    that contain a marker stay plain, so an output can always be turned back.
    """
    def transform(batches):
        for batch in batches:
            for first, last, data, offsets in text_blocks(batch.column(1)):
                rows = batch.slice(first, last - first)
                h1, h2, h3, h4 = (rows.column(k).to_numpy() for k in range(2, 6))
                index = ByteIndex(data)
                n, (one, two) = _cuts(data, offsets, index, np.stack((h1, h2)), by_unit)
                plain = (n == 0) | (h3 % 100 >= 100 - plain_percent)
                spm = h4 % 100 < spm_percent
                raw, outputs = data.tobytes(), []
                for i, (a, b, c, d) in enumerate(zip(offsets[:-1], one, two, offsets[1:])):
                    text = raw[a:d]
                    plain[i] |= any(marker in text for marker in MARKERS)
                    if not plain[i]:
                        parts = [b"<P>", raw[a:b], b"<S>", raw[c:d], b"<M>", raw[b:c]]
                        text = b"".join(parts[2:4] + parts[:2] + parts[4:] if spm[i] else parts)
                    outputs.append(text)
                start, one, two = (index.chars(x) for x in (offsets[:-1], one, two))
                yield pa.RecordBatch.from_arrays(
                    [rows.column(0), pa.array(n, pa.int64()), pa.array(np.where(plain, "plain", np.where(spm, "spm", "psm"))),
                     pa.array(one - start, pa.int64(), mask=plain), pa.array(two - one, pa.int64(), mask=plain),
                     pa.array(outputs, pa.binary()).cast(pa.string())],
                    names=["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"])

    drawn = docs.select(F.col("doc_id").cast("long"), "text", *(_draw(seed, k).alias(f"h{k}") for k in range(1, 5)))
    return map_arrow(drawn, transform,
                     "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string")


def restored_text(output: str = "output", form: str = "form") -> Column:
    """The text that :func:`fill_in_middle` turned into ``output``.  Each marker occurs once there."""
    part = F.split(output, "<[PSM]>", -1)
    return (F.when(F.col(form) == "psm", F.concat(part[1], part[3], part[2]))
            .when(F.col(form) == "spm", F.concat(part[2], part[3], part[1])).otherwise(F.col(output)))


def document_fill_in_middle(spark, tables_dir):
    """All documents transformed, with digests of the outputs and of the texts restored from them."""
    return fill_in_middle(table(spark, tables_dir, "documents", "doc_id", "text")).select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restored_text(), 256).alias("restored_sha256"))
