"""Moving weighted-average inventory cost as a parallel two-level prefix scan.

The ledger is one sequential fold over all trades in (date, id) order, starting from
position 0 and cost 0:

* buy:  position += qty; cost = (old position * cost + qty * price) / new position
* sell: position -= qty and cost stays, unless that leaves nothing (or less), in which
  case position and cost both become 0 and the excess is forgotten.

Folding it in one task would put the whole ledger on one executor.  Both state
variables have an associative form instead (Blelloch, "Prefix Sums and Their
Applications", 1990):

* **Position** is Lindley's recursion ``q[i] = max(0, q[i-1] + d[i])`` with ``d`` the
  signed quantity.  With ``s`` the running sum of ``d`` inside a block and ``m`` its
  running minimum, ``q[i] = s[i] + max(q0, -m[i])`` for the block's opening position
  ``q0``; a block is summarized by ``(s[n], m[n])``.  Quantities count by their decimal
  values, as whole numbers of the smallest decimal place that the rows at hand use, so
  selling exactly the holding gives exactly 0.  Where such numbers outgrow 53 bits, Python's
  unbounded integers take over.
* **Cost**, once positions are known, is an affine map per trade, ``c -> a*c + b``
  (buy: ``a = q[i-1]/q[i]``, ``b = price * qty/q[i]``; sell keeping stock: ``a = 1, b = 0``;
  position 0: ``a = b = 0``).  Maps compose associatively; no running product is ever
  divided by, so nothing underflows into a wrong answer.  A cost made infinite by an infinite
  price lasts until the stock runs out, so it is followed as a state beside the maps.

An infinite quantity gives an infinite position at the price of that trade, until an infinite
quantity is sold.

Plan: range-partition the ledger by its order into contiguous blocks -- sampling splits
a hot day by id -- sort inside each block and checkpoint it to the shared checkpoint
folder, which cuts the lineage and pins the blocks.  Three narrow passes over Arrow batches
follow: position summaries, cost summaries, final states.  Between passes only one summary
row per block reaches the Spark driver, where the block summaries are scanned in order.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tally.session import checkpoint_dir, ship_package

LEDGER_ORDER = ("transaction_date", "transaction_id")
STATE_COLUMNS = ("position double, avg_cost double, position_before double, cost_before double, forgotten double, "
                 "episode long, place long")

_EXACT_FLOAT = 2.0 ** 53
#: Stands for an infinite quantity bought; an infinite sale takes more than many of them.
_INFINITE = 10 ** 400
_INFINITE_SALE = _INFINITE * 10 ** 20


def sorted_blocks(ledger: DataFrame, order: Sequence[str] = LEDGER_ORDER, blocks: int | None = None) -> DataFrame:
    """Range-partition trades into contiguous blocks of the fold order, sort each block,
    number it and checkpoint the result."""
    spark = ledger.sparkSession
    checkpoint_dir(spark)
    ship_package(spark)
    n = int(blocks or int(spark.conf.get("spark.sql.shuffle.partitions")))
    return (ledger.repartitionByRange(n, *order).sortWithinPartitions(*order)
            .withColumn("block", F.spark_partition_id()).checkpoint(eager=True))


def affine_prefix(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Inclusive prefix composition of maps ``c -> a[i]*c + b[i]`` (Hillis-Steele doubling):
    after trade i the state is ``A[i]*c0 + B[i]``."""
    A, B = a.copy(), b.copy()
    shift = 1
    n = len(A)
    while shift < n:
        A2, B2 = A.copy(), B.copy()
        A2[shift:] = A[shift:] * A[:-shift]
        B2[shift:] = A[shift:] * B[:-shift] + B[shift:]
        A, B = A2, B2
        shift *= 2
    return A, B


def _whole_units(qty: np.ndarray, buy: np.ndarray, opening: Fraction) -> tuple[np.ndarray, int, int]:
    """Quantities and the opening position as whole numbers of ``10^-scale``, and the scale."""
    moved = qty.sum() + (float(opening) if opening < _INFINITE // 10 ** 100 else np.inf)
    for scale in range(16):
        factor = 10.0 ** scale
        if not moved * factor < _EXACT_FLOAT:
            break
        units = np.rint(qty * factor)
        if (units / factor == qty).all() and (opening * 10 ** scale).denominator == 1:
            return units.astype(np.int64), int(opening * 10 ** scale), scale
    exact = [Fraction(repr(q)) if q < np.inf else Fraction(_INFINITE if b else _INFINITE_SALE) for q, b in zip(qty.tolist(), buy)]
    parts = {q.denominator for q in (*exact, opening)}
    scale = next(k for k in count() if all(10 ** k % part == 0 for part in parts))
    units = np.empty(len(exact), dtype=object)
    units[:] = [int(q * 10 ** scale) for q in exact]
    return units, int(opening * 10 ** scale), scale


def _as_float(units: np.ndarray, scale: int) -> np.ndarray:
    if units.dtype != object:
        return units / 10.0 ** scale
    infinite = _INFINITE * 10 ** scale // 2
    return np.array([np.inf if u > infinite else u / 10 ** scale for u in units], dtype=np.float64)


def _ratio(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``a / b``, and 0 where ``b`` is 0."""
    return np.divide(a, np.where(b == 0, 1, b)).astype(np.float64) * (b != 0)


def _latest(happened: np.ndarray) -> np.ndarray:
    """Index of the latest row up to each one where something happened, or -1."""
    return np.maximum.accumulate(np.where(happened, np.arange(len(happened)), -1))


class _Positions:
    """Exact positions of one Arrow batch of a block, given the position before it."""

    def __init__(self, batch: pa.RecordBatch, opening: Fraction):
        self.batch = batch
        self.buy = pc.equal(batch.column("transaction_type"), "buy").to_numpy(zero_copy_only=False)
        self.price = batch.column("price").to_numpy()
        self.units, start, self.scale = _whole_units(batch.column("qtty").to_numpy(), self.buy, opening)
        self.sums = np.cumsum(np.where(self.buy, self.units, -self.units))
        self.lows = np.minimum.accumulate(self.sums)
        self.after = self.sums + np.maximum(-self.lows, start)
        self.before = np.concatenate((np.array([start], dtype=self.after.dtype), self.after[:-1]))
        self.empty = (self.after == 0).astype(bool)
        self.closing = self.exact(self.after[-1])

    def exact(self, units) -> Fraction:
        return Fraction(int(units), 10 ** self.scale)

    def exact_texts(self) -> pa.Array:
        """Positions after each trade as fractions in text."""
        units = pa.array(map(str, self.after)) if self.after.dtype == object else pc.cast(pa.array(self.after), pa.string())
        return pc.binary_join_element_wise(units, str(10 ** self.scale), "/")

    def forgotten(self) -> np.ndarray:
        """Units of each sale that the stock could not cover."""
        return _as_float(np.where(self.buy, 0, np.maximum(self.units - self.before, 0)), self.scale)

    def costs(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Running composition of the cost maps, and where an infinite price enters."""
        infinite = self.buy & np.isinf(self.price)
        a = np.where(self.buy, _ratio(np.where(self.buy, self.before, 0), self.after), ~self.empty)
        b = _ratio(np.where(self.buy, self.units, 0), self.after) * np.where(self.buy & ~infinite, self.price, 0.0)
        return *affine_prefix(a, b), infinite

    def ends(self, forgotten: np.ndarray) -> np.ndarray:
        """Rows that end an episode: a position of 0, or with a column ``slack`` a sale that passes the stock by more."""
        if "slack" in self.batch.schema.names:
            return forgotten > self.batch.column("slack").to_numpy()
        return self.empty


@dataclass
class _State:
    """What a block or batch needs to know of all earlier trades."""

    position: Fraction = Fraction(0)
    cost: float = 0.0
    infinite: bool = False
    episodes: int = 0
    place: int = 0


def _filled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (b for b in batches if len(b))


def _position_summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum and running minimum of a block; batches compose as ``(S + s, min(M, S + m))``."""
    block, total, low = None, Fraction(0), Fraction(0)
    for batch in _filled(batches):
        block = batch.column("block")[0].as_py()
        p = _Positions(batch, Fraction(0))
        low = min(low, total + p.exact(p.lows[-1]))
        total += p.exact(p.sums[-1])
    if block is not None:
        yield pa.RecordBatch.from_pylist([{"block": block, "total": str(total), "low": str(low)}])


def _cost_summaries(positions: dict[int, Fraction]):
    """Per block: its cost map, whether an infinite cost starts or ends in it, and its counts."""
    def run(batches):
        out, position = None, None
        for batch in _filled(batches):
            if out is None:
                out = {"block": batch.column("block")[0].as_py(), "a": 1.0, "b": 0.0, "infinite": False, "emptied": False,
                       "episodes": 0, "place": 0, "opened": False}
                position = positions[out["block"]]
            p = _Positions(batch, position)
            a, b, infinite = p.costs()
            out["a"], out["b"] = float(a[-1] * out["a"]), float(a[-1] * out["b"] + b[-1])
            emptied = _latest(p.empty)[-1]
            out["infinite"] = bool(_latest(infinite)[-1] > emptied or out["infinite"] and emptied < 0)
            out["emptied"] |= bool(emptied >= 0)
            out["episodes"] += int(p.ends(p.forgotten()).sum())
            opened = _latest(batch.column("transaction_id").is_null().to_numpy(zero_copy_only=False))[-1]
            out["place"] = int(len(batch) - 1 - opened if opened >= 0 else out["place"] + len(batch))
            out["opened"] |= bool(opened >= 0)
            position = p.closing
        if out:
            yield pa.RecordBatch.from_pylist([out])
    return run


def _states(starts: dict[int, _State], exact_position: bool):
    def run(batches):
        state = None
        for batch in _filled(batches):
            if state is None:
                state = starts[batch.column("block")[0].as_py()]
            p = _Positions(batch, state.position)
            a, b, infinite = p.costs()
            emptied = _latest(p.empty)
            is_infinite = (_latest(infinite) > emptied) | (state.infinite & (emptied < 0))
            finite = a * state.cost + b
            cost = np.where(is_infinite, np.inf, finite)
            before = np.concatenate(([np.inf if state.infinite else state.cost], cost[:-1]))
            forgotten = p.forgotten()
            ends = p.ends(forgotten)
            ended = np.cumsum(ends)
            opened = _latest(batch.column("transaction_id").is_null().to_numpy(zero_copy_only=False))
            rows = np.arange(len(batch))
            place = np.where(opened >= 0, rows - opened - 1, state.place + rows)
            columns = [_as_float(p.after, p.scale), cost, _as_float(p.before, p.scale), before, forgotten,
                       state.episodes + 1 + ended - ends, place]
            if exact_position:
                columns.append(p.exact_texts())
            kept = [c for name, c in zip(batch.schema.names, batch.columns) if name != "block"]
            names = [n for n in batch.schema.names if n != "block"] + [c.split()[0] for c in STATE_COLUMNS.split(", ")]
            yield pa.RecordBatch.from_arrays([*kept, *map(pa.array, columns)], names=names + ["exact_position"] * exact_position)
            state = _State(p.closing, float(finite[-1]), bool(is_infinite[-1]), state.episodes + int(ended[-1]), int(place[-1]) + 1)
    return run


def fold_ledger(ledger: DataFrame, blocks: int | None = None, order: Sequence[str] = LEDGER_ORDER,
                initial: tuple | None = None, exact_position: bool = False) -> DataFrame:
    """Unrounded state after every trade of ``ledger`` (at least ``transaction_id,
    transaction_date, transaction_type, qtty, price``), folded in ``order``.

    Adds ``position`` and ``avg_cost`` after the trade, ``position_before`` and ``cost_before``,
    ``forgotten`` (units of a sale beyond the stock), ``episode`` (1 + number of earlier rows at
    position 0) and ``place`` (rows since the ledger's start, or since a row without an id).
    With a column ``slack``, episodes end only where a sale passes the stock by more than that.

    ``initial`` continues an earlier fold of the trades before these: ``(position, avg_cost,
    zero_rows)`` after the last earlier trade, with the position as its ``exact_position``
    text and the number of earlier rows at position 0.
    """
    data = sorted_blocks(ledger, order, blocks)
    state = _State()
    if initial:
        infinite = initial[1] == float("inf")
        state = _State(Fraction(initial[0]), 0.0 if infinite else initial[1], infinite, initial[2])
    position, positions = state.position, {}
    for r in sorted(data.mapInArrow(_position_summaries, "block long, total string, low string").collect()):
        positions[r.block] = position
        position = Fraction(r.total) + max(position, -Fraction(r.low))
    summaries = data.mapInArrow(_cost_summaries(positions), "block long, a double, b double, infinite boolean, emptied boolean, "
                                                            "episodes long, place long, opened boolean").collect()
    starts = {}
    for r in sorted(summaries):
        state.position = positions[r.block]
        starts[r.block] = state
        state = _State(Fraction(0), r.a * state.cost + r.b, r.infinite or state.infinite and not r.emptied,
                       state.episodes + r.episodes, r.place if r.opened else state.place + r.place)
    kept = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in data.schema.fields if f.name != "block")
    schema = f"{kept}, {STATE_COLUMNS}" + ", exact_position string" * exact_position
    return data.mapInArrow(_states(starts, exact_position), schema)
