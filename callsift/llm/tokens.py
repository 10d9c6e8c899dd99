"""Token-id files: every document compressed by itself with a shared dictionary.

A corpus is a folder with ``shards`` (binary files), ``index`` (a Parquet table with one
row for each document) and ``dictionary.zstd``. A shard begins with the SHA-256 of the
dictionary; then follow the documents in ascending order of id, each one a zstandard
frame of its little-endian token ids. The index tells each frame's place, so a reader
gets a short document without unpacking its neighbours, and the shared dictionary makes
short frames small. Ids take two bytes if the vocabulary allows it, else four.
"""

from __future__ import annotations

import hashlib
import os
import re
import uuid
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.fs as pafs
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from callsift.llm.tables import literal_rows, read_table, text_of, utf8
from callsift.llm.wordhash import ALL_BYTES, segment_hashes, text_bytes
from callsift.session import new_run_dir

END_ID = 0
INDEX = "doc_id bigint, shard int, offset bigint, length bigint, n_tokens bigint, before bigint"
_CACHED_IDS = 8_000_000
_CHUNK = 4 << 20
_JOINED = 1_000
_THREE = np.isin(np.arange(256), (0xE1, 0xE2, 0xE3))


def file_system(uri: str) -> tuple[pafs.FileSystem, str]:
    """The file system of a folder that Spark also reaches, and the folder's path there."""
    uri = re.sub(r"^s3a:", "s3:", re.sub(r"^file:/+", "file:///", uri))
    return pafs.FileSystem.from_uri(uri if re.match(r"\w+:", uri) else f"file://{os.path.abspath(uri)}")


def load_tokenizer(definition: str, special_names: bool = False) -> Tokenizer:
    """A tokenizer that treats the names of special tokens in a text as ordinary text, or with ``special_names`` as those tokens."""
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.encode_special_tokens = not special_names
    return tokenizer


def piece_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Places at which a byte-level tokenizer begins a new token whatever stands around.

    These are single spaces between characters that aren't white space, and row starts.
    """
    padded = np.concatenate((np.zeros(3, np.uint8), data, np.zeros(1, np.uint8)))
    before, after = padded[2:-2], padded[4:]
    wide_before = (before >= 0x80) & ((padded[1:-3] == 0xC2) | _THREE[padded[:-4]])
    cut = (data == 32) & (before > 32) & (after > 32) & ~wide_before & ~_THREE[after] & (after != 0xC2)
    cut[offsets[:-1][offsets[:-1] < len(data)]] = True
    return np.flatnonzero(cut)


class PieceEncoder:
    """Encodes batches of texts, handing the tokenizer each distinct piece once.

    Words repeat, so most pieces come from a cache of bounded size.
    """

    def __init__(self, tokenizer: Tokenizer):
        self.tokenizer, self.pool = tokenizer, np.zeros(0, np.uint32)
        vocabulary = tokenizer.get_vocab()
        self.token_bytes = np.zeros(max(vocabulary.values(), default=0) + 1, np.int64)
        self.token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))  # one character stands for one byte
        self.known, self.slots = np.zeros(0, np.uint64), np.zeros(0, np.int64)  # sorted hashes of pieces, and their slots
        self.begin, self.size = np.zeros(0, np.int64), np.zeros(0, np.int64)

    def single(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of pieces that are encoded one by one, end to end, and how many each has."""
        found = [e.ids for e in self.tokenizer.encode_batch_fast([p.decode("utf-8", "replace") for p in pieces], add_special_tokens=False)]
        sizes = np.fromiter(map(len, found), np.int64, len(found))
        return np.fromiter(chain.from_iterable(found), np.uint32, int(sizes.sum())), sizes

    def joined(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The same for pieces whose neighbours don't matter: many are encoded as one text and told apart by their tokens' bytes."""
        out = [(np.zeros(0, np.uint32), np.zeros(0, np.int64))]
        for i in range(0, len(pieces), _JOINED):
            some = pieces[i : i + _JOINED]
            ends = np.cumsum(np.fromiter(map(len, some), np.int64, len(some)))
            text = b"".join(some).decode("utf-8", "replace")
            ids = np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, np.uint32)
            bytes_before = np.cumsum(self.token_bytes[ids])
            last = np.searchsorted(bytes_before, ends)
            # Invalid bytes, or a vocabulary that isn't of bytes, leave tokens that don't end where pieces do.
            exact = len(ids) and bytes_before[-1] == ends[-1] and (bytes_before[last] == ends).all()
            out.append((ids, np.diff(last + 1, prepend=0)) if exact else self.single(some))
        return tuple(map(np.concatenate, zip(*out)))

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All token ids end to end, and each row's offsets among them."""
        starts = piece_starts(data, offsets)
        if len(self.pool) > _CACHED_IDS:
            self.__init__(self.tokenizer)
        distinct, first, which = np.unique(segment_hashes(data, starts, ALL_BYTES), return_index=True, return_inverse=True)
        place = np.searchsorted(self.known, distinct)
        found = np.append(self.known, np.uint64(0))[place] == distinct
        found &= place < len(self.known)
        slots = np.append(self.slots, 0)[place]
        new = np.flatnonzero(~found)
        if len(new):
            ends, whole = np.append(starts, len(data)), data.tobytes()
            # Where a text begins or ends, a piece may not stand beside any other.
            alone = np.isin(ends[first[new]], offsets) | np.isin(ends[first[new] + 1], offsets)
            new = np.concatenate((new[~alone], new[alone]))
            pieces = [whole[a:b] for a, b in zip(ends[first[new]].tolist(), ends[first[new] + 1].tolist())]
            together = len(new) - int(alone.sum())
            ids, sizes = self.joined(pieces[:together])
            rest_ids, rest_sizes = self.single(pieces[together:])
            ids, sizes = np.append(ids, rest_ids), np.append(sizes, rest_sizes)
            slots[new] = len(self.size) + np.arange(len(new))
            order = np.sort(new)
            self.known = np.insert(self.known, place[order], distinct[order])
            self.slots = np.insert(self.slots, place[order], slots[order])
            self.begin = np.append(self.begin, len(self.pool) + np.cumsum(sizes) - sizes)
            self.size = np.append(self.size, sizes)
            self.pool = np.append(self.pool, ids)
        slots = slots[which]
        size = self.size[slots]
        ends = np.concatenate(([0], np.cumsum(size)))
        out = self.pool[np.arange(ends[-1]) + np.repeat(self.begin[slots] - ends[:-1], size)]
        return out, ends[np.searchsorted(starts, offsets)]


@lru_cache(maxsize=1)
def piece_encoder(definition: str, special_names: bool) -> PieceEncoder:
    """The encoder of this process: later tasks find the pieces that earlier ones met."""
    return PieceEncoder(load_tokenizer(definition, special_names))


def encoded(column: pa.Array, encoder: PieceEncoder) -> Iterator[np.ndarray]:
    """Token ids of each text of a binary column, some megabytes at a time."""
    data, offsets = text_bytes(column)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + _CHUNK, side="right")) - 1)
        ids, at = encoder.encode(data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first])
        yield from (ids[a:b] for a, b in zip(at, at[1:]))
        first = last


def train_dictionary(docs: DataFrame, definition: str, size: int = 65_536, sample_docs: int = 1_000, sample_chars: int = 2_000) -> tuple[str, bytes]:
    """The ids' width and a zstandard dictionary trained on the ids of a bounded random sample.

    The sample is the beginnings of ``sample_docs`` documents. A task encodes it, so the
    driver doesn't hold a tokenizer.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = load_tokenizer(definition)
        width = "<u2" if tokenizer.get_vocab_size() <= 1 << 16 else "<u4"
        for batch in batches:
            ids = [np.array(e.ids, width).tobytes() for e in tokenizer.encode_batch_fast(batch.column(0).to_pylist(), add_special_tokens=False)]
            yield pa.RecordBatch.from_arrays([pa.array([width] * len(ids), pa.string()), pa.array(ids, pa.binary())], ["width", "ids"])

    sample = docs.select("doc_id", F.substring(text_of(), 1, sample_chars).alias("text")).orderBy(F.xxhash64("doc_id"), "doc_id", "text").limit(sample_docs)
    rows = sample.select("text").mapInArrow(encode, "width string, ids binary").collect()
    ids = [bytes(r["ids"]) for r in rows]
    try:
        dictionary = zstandard.train_dictionary(size, ids).as_bytes()
    except (zstandard.ZstdError, ValueError):  # too few samples to train on: they serve as they are
        dictionary = b"".join(ids)[:size]
    return (rows[0]["width"] if rows else "<u4"), dictionary


def write_token_files(docs: DataFrame, folder: str, definition: str, special_names: bool = False) -> None:
    """Encode all documents and write the corpus to a new folder on a shared file system.

    ``docs`` has ``doc_id`` and ``text``. Null texts count as empty and, like every
    document, end with the id 0. Null ids come first; documents of equal ids are all
    written. An empty table gives an empty index. ``definition`` is a tokenizer's JSON.
    The name of a special token in a text is ordinary text unless ``special_names`` is set.
    """
    spark = docs.sparkSession
    width, dictionary = train_dictionary(docs, definition)
    fs, root = file_system(folder)
    fs.create_dir(f"{root}/shards", recursive=True)
    with fs.open_output_stream(f"{root}/dictionary.zstd") as out:
        out.write(width.encode() + dictionary)
    shared = spark.sparkContext.broadcast((definition, dictionary))  # a vocabulary and at most 64 KB

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        definition, dictionary = shared.value
        encoder = piece_encoder(definition, special_names)
        compress = zstandard.ZstdCompressor(dict_data=zstandard.ZstdCompressionDict(dictionary)).compress
        fs, root = file_system(folder)
        shard, offset, before = TaskContext.get().partitionId(), 32, 0
        path, out = f"{root}/shards/{shard:06}.ids", None
        # Each attempt writes a file of its own and gives it the final name when it is complete.
        part = f"{path}.{uuid.uuid4().hex}"
        for batch in batches:
            if out is None:
                out = fs.open_output_stream(part)
                out.write(hashlib.sha256(dictionary).digest())
            rows = []
            for ids in encoded(batch.column(1), encoder):
                frame = compress(np.append(ids, END_ID).astype(width).tobytes())
                out.write(frame)
                rows.append((shard, offset, len(frame), len(ids) + 1, before))
                offset, before = offset + len(frame), before + len(ids) + 1
            columns = np.array(rows, dtype=np.int64).reshape(-1, 5).T
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(columns[0].astype(np.int32)), *map(pa.array, columns[1:])], ["doc_id", "shard", "offset", "length", "n_tokens", "before"]
            )
        if out is not None:
            out.close()
            fs.move(part, path)

    ordered = docs.select(F.col("doc_id").cast("long").alias("doc_id"), utf8()).repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(write, INDEX).write.parquet(f"{folder}/index")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every document of a corpus: ``doc_id``, ``start`` (ids before it in the corpus), ``n_tokens`` and ``ids``."""
    index = spark.read.schema(INDEX).parquet(f"{folder}/index")
    sizes = index.groupBy("shard").agg(F.sum("n_tokens").alias("n")).orderBy("shard").collect()
    first, rows = 0, []
    for r in sizes:
        rows.append({"shard": r["shard"], "first": first})
        first += r["n"]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = file_system(folder)
        with fs.open_input_stream(f"{root}/dictionary.zstd") as f:
            head = f.read()
        width, dictionary = head[:3].decode(), head[3:]
        unpack = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(dictionary)).decompress
        at, f = None, None
        for whole in batches:
            for i in range(0, len(whole), 500):
                batch, ids = whole.slice(i, 500), []
                for shard, offset, length in zip(*(batch.column(k).to_pylist() for k in (1, 2, 3))):
                    if shard != at:
                        f, at = fs.open_input_file(f"{root}/shards/{shard:06}.ids"), shard
                        if f.read(32) != hashlib.sha256(dictionary).digest():
                            raise ValueError(f"shard {shard} was written with another dictionary")
                    f.seek(offset)
                    ids.append(np.frombuffer(unpack(f.read(length)), width).astype("<u4").tobytes())
                yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), batch.column(4), batch.column(5), pa.array(ids, pa.binary())], ["doc_id", "shard", "n_tokens", "before", "ids"])

    found = index.mapInArrow(read, "doc_id bigint, shard int, n_tokens bigint, before bigint, ids binary")
    firsts = literal_rows(spark, rows, "shard int, first bigint")  # one row for each shard
    return found.join(F.broadcast(firsts), "shard").select("doc_id", (F.col("first") + F.col("before")).alias("start"), "n_tokens", "ids")


def tokenizer_definition(path: str | None = None) -> str:
    """The JSON of a tokenizer; by default the byte-level one in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        return f.read()


def tokenised(docs: DataFrame, tokenizer: str | None = None, special_names: bool = False) -> DataFrame:
    """Write documents as token files in the shared folder; per document, what the files hold."""
    folder = new_run_dir(docs.sparkSession, "tokens")
    write_token_files(docs, folder, tokenizer_definition(tokenizer), special_names)
    # crc32 of the ids as little-endian unsigned 32-bit integers
    return read_token_files(docs.sparkSession, folder).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def tokenised_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode all documents to token files, as the tokenizer does by itself, and read them back."""
    return tokenised(read_table(spark, data_dir, "documents"), special_names=True)
