"""Secrets in text: fixed patterns, and random-looking strings found by two character models.

Patterns find assigned credentials, access key ids and long hexadecimal runs. Beyond
them, a first-order Markov model of random strings and one of ordinary identifiers score
every long run of key characters; a run whose log-likelihood ratio favours the random
model strongly enough is reported too. Both models are trained from labelled samples,
which here are the documents' own runs: those that a pattern matched, and all others.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callsift.llm.tables import read_table, utf8
from callsift.llm.wordhash import text_bytes

KINDS = ("assign", "access", "hex", "random")
ASSIGN = re.compile(rb"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I)
# By lookahead, so that words which run into one another at the seam of two texts are all found.
KEYWORD = re.compile(rb"(?=password|passwd|secret|token|api_?key)")
ACCESS = re.compile(rb"AKIA[A-Z0-9]+")
SPAN_SCHEMA = "doc_id bigint, n_assign bigint, n_access bigint, n_hex bigint, base_sha256 string, spans string"

_ALPHABET = b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
_CODE = np.full(256, -1, dtype=np.int64)
_CODE[list(_ALPHABET)] = np.arange(len(_ALPHABET))
_N = len(_ALPHABET)
_HEX = np.isin(np.arange(256), list(b"0123456789abcdef"))


def _runs(mask: np.ndarray, offsets: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows, starts and ends of the maximal runs of set bytes that are ``least`` long, never across rows."""
    edge = np.zeros(len(mask) + 1, dtype=bool)
    edge[1:-1] = mask[1:] != mask[:-1]
    edge[[0, -1]] = True
    edge[offsets] = True
    at = np.flatnonzero(edge)
    begin, end = at[:-1], at[1:]
    keep = end - begin >= least
    keep[keep] = mask[begin[keep]]
    begin, end = begin[keep], end[keep]
    return np.searchsorted(offsets, begin, side="right") - 1, begin, end


def pattern_spans(text: bytes) -> list[tuple[int, int, int]]:
    """(start, kind, end) of assigned credentials and access key ids, in bytes."""
    found = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 12]
    return found + [(m.start(), 1, m.end()) for m in ACCESS.finditer(text) if m.end() - m.start() >= 18]


def _batch_spans(data: np.ndarray, offsets: np.ndarray) -> dict[int, list[tuple[int, int, int]]]:
    """Pattern spans of each row that has any; byte positions within the row."""
    whole, found = data.tobytes(), {}
    hits = [m.start() for m in KEYWORD.finditer(whole.lower())] + [m.start() for m in re.finditer(b"(?=AKIA)", whole)]
    for row in np.unique(np.searchsorted(offsets, hits, side="right") - 1).tolist():
        if spans := pattern_spans(whole[offsets[row] : offsets[row + 1]]):
            found[row] = spans
    for row, a, b in zip(*map(np.ndarray.tolist, _runs(_HEX[data], offsets, 16))):
        found.setdefault(row, []).append((a - int(offsets[row]), 2, b - int(offsets[row])))
    return found


def _candidates(data: np.ndarray, offsets: np.ndarray, least: int, found: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of key characters with their rows, and whether a pattern span overlaps them."""
    row, begin, end = _runs(_CODE[data] >= 0, offsets, least)
    near = np.isin(row, list(found))
    known = np.zeros(len(row), dtype=bool)
    for i in np.flatnonzero(near):
        a, b = begin[i] - offsets[row[i]], end[i] - offsets[row[i]]
        known[i] = any(s < b and a < e for s, _, e in found[int(row[i])])
    return row, begin, end, known


def _pairs(data: np.ndarray, begin: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Codes of neighbouring characters in all runs, and each run's first pair."""
    size = end - begin - 1
    first = np.concatenate(([0], np.cumsum(size)))
    at = np.arange(first[-1]) + np.repeat(begin - first[:-1], size)
    return _CODE[data[at]] * _N + _CODE[data[at + 1]], first[:-1]


def train_models(docs: DataFrame, least: int = 8) -> np.ndarray:
    """Log-likelihood ratio (random over ordinary) of every pair of neighbouring characters.

    Counts cover all documents and are summed by Spark; what reaches the driver is one
    number for each label and pair of characters. Unseen pairs get a count of one, so
    without any random sample the random model is the uniform one.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((2, _N * _N), dtype=np.int64)
        for batch in batches:
            data, offsets = text_bytes(batch.column(0))
            if len(data):
                _, begin, end, known = _candidates(data, offsets, least, _batch_spans(data, offsets))
                for label in (0, 1):
                    total[label] += np.bincount(_pairs(data, begin[known == label], end[known == label])[0], minlength=_N * _N)
        label, pair = np.nonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(label), pa.array(pair), pa.array(total[label, pair])], ["label", "pair", "n"])

    counts = np.ones((2, _N, _N))
    for r in docs.select(utf8()).mapInArrow(count, "label bigint, pair bigint, n bigint").groupBy("label", "pair").agg(F.sum("n").alias("n")).collect():
        counts[r["label"]].flat[r["pair"]] += r["n"]
    share = np.log(counts / counts.sum(axis=2, keepdims=True))
    return (share[1] - share[0]).ravel()


def find_secrets(docs: DataFrame, ratio: np.ndarray, least: int = 20, threshold: float = 15.0) -> DataFrame:
    """Secrets of every document: counts of each pattern, a digest of the pattern spans, and all spans.

    Spans are ``kind:start:end`` in code points, end exclusive, in order of start and kind,
    comma-joined. A run counts as random at ``threshold`` nats of log-likelihood ratio.
    A null text counts as empty; its row has no spans. Repeated rows are all returned, and
    columns other than ``doc_id`` and ``text`` are not looked at.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_bytes(batch.column(1))
            found: dict[int, list[tuple[int, int, int]]] = {}
            if len(data):
                found = _batch_spans(data, offsets)
                row, begin, end, known = _candidates(data, offsets, least, found)
                row, begin, end = row[~known], begin[~known], end[~known]
                if len(row):
                    pairs, first = _pairs(data, begin, end)
                    random = np.add.reduceat(ratio[pairs], first) >= threshold
                    for r, a, b in zip(*(x[random].tolist() for x in (row, begin, end))):
                        found.setdefault(r, []).append((a - int(offsets[r]), 3, b - int(offsets[r])))
            none = hashlib.sha256(b"").hexdigest()
            columns = [[0] * len(offsets[1:]), [0] * len(offsets[1:]), [0] * len(offsets[1:]), [none] * len(offsets[1:]), [""] * len(offsets[1:])]
            for r, spans in found.items():
                text, spans = data[offsets[r] : offsets[r + 1]], sorted(spans)
                begins = np.cumsum((text & 0xC0) != 0x80)  # code points up to and with each byte
                place = lambda i: int(begins[i - 1]) if i else 0
                said = [(k, f"{KINDS[k]}:{place(a)}:{place(b)}") for a, k, b in spans]
                for k in range(3):
                    columns[k][r] = sum(x[0] == k for x in said)
                columns[3][r] = hashlib.sha256(",".join(s for k, s in said if k < 3).encode()).hexdigest()
                columns[4][r] = ",".join(s for _, s in said)
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, columns)], ["doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), utf8()).mapInArrow(scan, SPAN_SCHEMA)


def secrets_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find secrets in all documents, with models trained on the same documents."""
    docs = read_table(spark, data_dir, "documents")
    return find_secrets(docs, train_models(docs))
