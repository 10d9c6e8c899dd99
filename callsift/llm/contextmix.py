"""A byte-level language model that mixes the bit predictions of exact contexts.

Every byte is predicted bit by bit. For each of the last 0 to 4 bytes as context, the
training documents tell how often a zero or a one followed. The predictions are combined
in the logistic domain by weights that depend on a gate (the bit's place and the longest
context that has been seen), and an adaptive probability map refines the mix. Counts
cover every training document, and weights and map are fitted on every byte of them.

The probability of a byte depends on the four before it only. So a table of all distinct
five-byte strings, which grows with the corpus, holds all counts, and each string's
probability is computed once. Strings with the same three bytes before the last one lie
together, which gives the counts of the two longest contexts; those of the shorter ones
are few (at most 2^24 at any corpus size) and go to every task.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callsift.llm.tables import utf8
from callsift.llm.wordhash import text_bytes

ORDERS = 5
SHORT = 3  # the orders 0 to 2
LOOKUP_BITS = 21
_STEPS = 33
_U = np.uint64
_CHUNK = 1 << 20


@dataclass
class ContextMix:
    """The mixer's weights and the probability map, by gate."""

    weights: np.ndarray
    refined: np.ndarray


def grams(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Each byte with the four before it in its row (zeros before the start), as a 40-bit number."""
    out = data.astype(np.int64)
    for k in range(1, ORDERS):
        back = np.zeros(len(data), dtype=np.int64)
        back[k:] = data[:-k]
        for j in range(k):  # the first bytes of a row have a shorter past
            at = offsets[:-1] + j
            back[at[at < np.minimum(offsets[1:], len(data))]] = 0
        out |= back << (8 * k)
    return out


def chunks(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[int, int, np.ndarray]]:
    """The strings of about a million bytes of whole rows at a time, with the first row and the one after the last."""
    first = 0
    while first < len(offsets) - 1:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + _CHUNK, side="right")) - 1)
        yield first, last, grams(data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first])
        first = last


def count_grams(docs: DataFrame, held_out: Column) -> DataFrame:
    """Every distinct ``gram`` with ``n``, its count in the documents to learn from, and ``uses``, that in all documents."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_bytes(batch.column(1))
            out = batch.column(0).to_numpy(zero_copy_only=False).astype(np.int64)
            for first, last, gram in chunks(data, offsets):
                key, uses = np.unique(gram * 2 + np.repeat(out[first:last], np.diff(offsets[first : last + 1])), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(key >> 1), pa.array(np.where(key & 1, 0, uses)), pa.array(uses)], ["gram", "n", "uses"])

    counted = docs.select(held_out.alias("held_out"), utf8()).mapInArrow(count, "gram bigint, n bigint, uses bigint")
    return counted.groupBy("gram").agg(F.sum("n").alias("n"), F.sum("uses").alias("uses"))


def _sums(gram: np.ndarray, n: np.ndarray, order: int) -> tuple[np.ndarray, np.ndarray]:
    """The last ``order`` + 1 bytes of the strings, sorted, and running sums of their counts."""
    key = gram & ((1 << 8 * (order + 1)) - 1)
    by = np.argsort(key)
    return key[by], np.concatenate((np.zeros(1, np.int64), np.cumsum(n[by])))


def _paths(sums: tuple[np.ndarray, np.ndarray], gram: np.ndarray, order: int) -> np.ndarray:
    """How often each string's context occurred, and how often with the first 1 to 8 bits of its last byte."""
    key, total = sums
    gram, out = gram & ((1 << 8 * (order + 1)) - 1), np.zeros((9, len(gram)), np.int64)
    for bit in range(9):
        low = gram >> (8 - bit) << (8 - bit)
        out[bit] = total[np.searchsorted(key, low + (1 << (8 - bit)))] - total[np.searchsorted(key, low)]
    return out


def short_contexts(table: DataFrame) -> list[tuple[np.ndarray, np.ndarray]]:
    """Counts of the contexts of up to two bytes."""
    rows = table.where("n > 0").groupBy(F.col("gram").bitwiseAND((1 << 8 * SHORT) - 1).alias("gram")).agg(F.sum("n").alias("n")).toArrow()
    return [_sums(rows["gram"].to_numpy(), rows["n"].to_numpy(), k) for k in range(SHORT)]


def _context() -> Column:
    return F.shiftright("gram", 8).bitwiseAND(0xFFFFFF)


def _by_context(table: DataFrame) -> DataFrame:
    return table.select("gram", "n", "uses").repartition(_context()).sortWithinPartitions(_context(), "gram")


def _whole_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """``gram``, ``n``, ``uses`` and the paths of the two longest orders, from rows sorted by context; no context is cut."""

    def counted(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        gram, n, uses = rows
        return gram, n, uses, np.stack([_paths(_sums(gram[n > 0], n[n > 0], k), gram, k) for k in range(SHORT, ORDERS)])

    rows = np.zeros((3, 0), np.int64)
    for batch in batches:
        rows = np.concatenate((rows, np.stack([c.to_numpy() for c in batch.columns])), axis=1)
        context = (rows[0] >> 8) & 0xFFFFFF
        # The last context may go on in the next batch.
        whole = int(np.searchsorted(context, context[-1])) if len(context) else 0
        if whole:
            yield counted(rows[:, :whole])
            rows = rows[:, whole:]
    if rows.size:
        yield counted(rows)


def _all_paths(short: list[tuple[np.ndarray, np.ndarray]], gram: np.ndarray, long: np.ndarray) -> np.ndarray:
    return np.concatenate((np.stack([_paths(short[k], gram, k) for k in range(SHORT)]), long))


def context_counts(table: DataFrame, short: list[tuple[np.ndarray, np.ndarray]], wanted: np.ndarray) -> np.ndarray:
    """The paths of all orders for some strings of the table, given sorted."""
    spark = table.sparkSession
    contexts = spark.createDataFrame(pa.table({"_context": np.unique((wanted >> 8) & 0xFFFFFF)}))
    near = table.join(F.broadcast(contexts), _context() == F.col("_context"), "left_semi")
    shared = spark.sparkContext.broadcast(wanted)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for gram, _, _, paths in _whole_contexts(batches):
            some = np.isin(gram, shared.value)
            rows = np.ascontiguousarray(paths[:, :, some].transpose(2, 0, 1)).reshape(some.sum(), -1)
            yield pa.RecordBatch.from_arrays([pa.array(gram[some]), pa.array([r.tobytes() for r in rows], pa.binary())], ["gram", "paths"])

    found = _by_context(near).mapInArrow(run, "gram bigint, paths binary").toArrow()
    out = np.zeros((ORDERS, 9, len(wanted)), np.int64)
    for k in range(SHORT):
        out[k] = _paths(short[k], wanted, k)
    long = np.frombuffer(b"".join(found["paths"].to_pylist()), np.int64).reshape(-1, ORDERS - SHORT, 9)
    out[SHORT:, :, np.searchsorted(wanted, found["gram"].to_numpy())] = long.transpose(1, 2, 0)
    return out


def _stretch(p: np.ndarray) -> np.ndarray:
    return np.log(p / (1 - p))


def _inputs(paths: np.ndarray, gram: np.ndarray, bit: int, own: int = 0) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each order's stretched prediction of a bit, whether its context is known without ``own`` occurrences, and the bit's value."""
    one = (gram >> (7 - bit)) & 1
    total, same = np.maximum(paths[:, bit] - own, 0), np.maximum(paths[:, bit + 1] - own, 0)
    return _stretch((np.where(one == 1, same, total - same) + 0.2) / (total + 0.4)), total > 1, one


def _mixed(lean: np.ndarray, seen: np.ndarray, bit: int, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The gate of each prediction and the mix of its inputs."""
    gate = bit * ORDERS + (seen * np.arange(ORDERS)[:, None]).max(axis=0)
    return gate, np.clip((lean * weights[gate].T).sum(axis=0), -11.9, 11.9)


def _place(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = (x + 12) * ((_STEPS - 1) / 24)
    low = at.astype(np.int64)
    return low, at - low


def _slopes(gram: np.ndarray, n: np.ndarray, paths: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """For each gate the gradient, the curvature and the loss of its weights over all occurrences, in one row."""
    out = np.zeros((len(weights), ORDERS * (ORDERS + 1) + 1))
    for bit in range(8):
        lean, seen, one = _inputs(paths, gram, bit, own=1)
        gate, x = _mixed(lean, seen, bit, weights)
        p = 1 / (1 + np.exp(-x))
        for g in np.unique(gate):
            at = gate == g
            near, count, q, hit = lean[:, at], n[at], p[at], one[at]
            loss = -count @ np.log(np.where(hit == 1, q, 1 - q))
            out[g] += np.concatenate((near @ (count * (hit - q)), ((near * (count * q * (1 - q))) @ near.T).ravel(), [loss]))
    return out


def _outcomes(gram: np.ndarray, n: np.ndarray, paths: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """For each gate and step of the map, how many occurrences fell there, and how many of their bits were ones."""
    out = np.zeros((2, len(weights), _STEPS))
    for bit in range(8):
        lean, seen, one = _inputs(paths, gram, bit, own=1)
        gate, x = _mixed(lean, seen, bit, weights)
        low, part = _place(x)
        for at, share in ((low, n * (1 - part)), (low + 1, n * part)):
            np.add.at(out[0], (gate, at), share)
            np.add.at(out[1], (gate, at), share * one)
    return out


def train_mixer(table: DataFrame, short: list[tuple[np.ndarray, np.ndarray]], passes: int = 6) -> ContextMix:
    """Fit weights and map on every byte of the documents to learn from, each one's own occurrence taken out of the counts.

    All occurrences of a string are the same example, so a pass over the table of strings is one
    over the whole training text. Weights take Newton steps, and half of one that made a gate
    worse; tasks send back sums of fixed size.
    """
    shared = table.sparkSession.sparkContext.broadcast(short)

    def over_text(part, weights: np.ndarray) -> np.ndarray:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros(0)
            for gram, n, _, long in _whole_contexts(batches):
                some = n > 0
                if some.any():
                    gram, n, long = gram[some], n[some], long[:, :, some]
                    found = part(gram, n, _all_paths(shared.value, gram, long), weights)
                    total = total + found if total.size else found
            yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()] if total.size else [], pa.binary())], ["total"])

        parts = [np.frombuffer(r["total"]) for r in _by_context(table).mapInArrow(run, "total binary").collect()]
        return np.sum(parts, axis=0) if parts else part(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros((ORDERS, 9, 0), np.int64), weights).ravel()

    start = np.full((8 * ORDERS, ORDERS), 0.3)
    weights, best, least = start, start, np.full(len(start), np.inf)
    for _ in range(passes):
        sums = over_text(_slopes, weights).reshape(len(start), -1)
        # Gates with few examples stay near the start.
        loss = sums[:, -1] + ((weights - start) ** 2).sum(axis=1) / 2
        curve = sums[:, ORDERS:-1].reshape(-1, ORDERS, ORDERS) + np.eye(ORDERS)
        step = np.linalg.solve(curve, (sums[:, :ORDERS] - (weights - start))[:, :, None])[:, :, 0]
        better = loss <= least
        best, least = np.where(better[:, None], weights, best), np.minimum(loss, least)
        weights = np.where(better[:, None], weights + step, (weights + best) / 2)
    best = best.round(6)  # the order of sums doesn't show
    seen, ones = over_text(_outcomes, best).reshape(2, len(start), _STEPS)
    untrained = 1 / (1 + np.exp(-np.linspace(-12, 12, _STEPS)))
    return ContextMix(best, np.clip((ones + untrained) / (seen + 1), 1e-6, 1 - 1e-6))


def log2_probability(model: ContextMix, gram: np.ndarray, paths: np.ndarray) -> np.ndarray:
    """log2 of the probability of each gram's last byte after the four before it."""
    out = np.zeros(len(gram))
    for bit in range(8):
        lean, seen, one = _inputs(paths, gram, bit)
        gate, x = _mixed(lean, seen, bit, model.weights)
        low, part = _place(x)
        refined = model.refined[gate, low] * (1 - part) + model.refined[gate, low + 1] * part
        p = (1 / (1 + np.exp(-x)) + refined) / 2
        out += np.log2(np.where(one == 1, p, 1 - p))
    return out


def gram_scores(table: DataFrame) -> DataFrame:
    """``gram``, ``uses`` and ``bits``, the log2 probability of its last byte, for every string of the table."""
    short = short_contexts(table)
    model = train_mixer(table, short)
    shared = table.sparkSession.sparkContext.broadcast((short, vars(model)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        short, parts = shared.value
        for gram, _, uses, long in _whole_contexts(batches):
            bits = log2_probability(ContextMix(**parts), gram, _all_paths(short, gram, long))
            yield pa.RecordBatch.from_arrays([pa.array(gram), pa.array(uses), pa.array(bits)], ["gram", "uses", "bits"])

    return _by_context(table).mapInArrow(run, "gram bigint, uses bigint, bits double")


def _slot(gram: np.ndarray) -> np.ndarray:
    return ((gram.astype(_U) * _U(0x9E3779B97F4A7C15)) >> _U(64 - LOOKUP_BITS)).astype(np.int64)


def frequent_grams(scores: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The most used strings and their scores, each in its slot of a lookup table; strings without a slot need a join."""
    least, n = 1, 0
    for r in scores.groupBy("uses").count().orderBy(F.desc("uses")).toLocalIterator():
        n += r["count"]
        if n > 1 << (LOOKUP_BITS - 1):
            least = r["uses"] + 1
            break
    top = scores.where(F.col("uses") >= least).toArrow()
    by = np.argsort(top["uses"].to_numpy())  # the most used string of a slot comes last and stays
    gram, key, bits = top["gram"].to_numpy()[by], np.full(1 << LOOKUP_BITS, -1, np.int64), np.zeros(1 << LOOKUP_BITS)
    key[_slot(gram)], bits[_slot(gram)] = gram, top["bits"].to_numpy()[by]
    return key, bits


def look_up(key: np.ndarray, bits: np.ndarray, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The summed scores of each row's frequent strings, its other strings end to end, and where each row's begin and end."""
    total, ends, others = np.zeros(len(offsets) - 1), np.zeros(len(offsets), np.int64), [np.zeros(0, np.int64)]
    for first, last, gram in chunks(data, offsets):
        slot, at = _slot(gram), offsets[first : last + 1] - offsets[first]
        found = key[slot] == gram
        sums = np.concatenate(([0.0], np.cumsum(np.where(found, bits[slot], 0.0))))
        total[first:last] = np.diff(sums[at])
        missed = np.concatenate(([0], np.cumsum(~found)))
        ends[first + 1 : last + 1] = ends[first] + missed[at[1:]]
        others.append(gram[~found])
    return total, np.concatenate(others), ends
