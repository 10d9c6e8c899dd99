"""Documents that share most of their word shingles, found by PartEnum signatures.

Two documents are linked if the Jaccard similarity of their sets of 5-word shingles is
0.8 or more. Sets of sizes up to ``top`` with that similarity differ in ``k = 2 * top / 9``
shingles at most. With the domain of shingles cut into ``k + 1`` parts, they agree in one
part at least, so the content of each part, with the size band, serves as a signature:
linked sets share one. Sets also sign for the next band, where slightly larger partners
are. Large sets sign only their first ``MOST_PARTS`` parts: linked sets agree in each
part with a chance of over a third, so they miss one another with a chance below 10^-7.

Texts with equal sets count as one node throughout. In each bucket of equal signatures
the members are paired with the bucket's first few; a 64-bit sketch drops pairs that are
far from similar. Each node is compared exactly with the partner it shares most buckets
with, which connects groups of near copies at one comparison for each member.

A large bucket whose members are not all connected by then holds texts that merely share a
passage. Its members meet again by their rarest shingles: two sets of similarity 0.8 share
one among the rarest fifth of each, early enough for the rest to make up the overlap. A
common passage is not rare, so texts that have little else in common never become pairs,
however many there are. Each member is compared with a few of those it meets first, which
connects what is left of large groups. Texts at the edge of a group are similar to few of its
members, so those still apart meet many more; only then does every pair that is left count.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from callsift.llm.components import components, joined
from callsift.llm.tables import read_table, stored, utf8
from callsift.llm.wordhash import mix, shingle_hashes, word_hashes

SHINGLE = 5
MOST_PARTS = 40
HEADS = 8
SAME_BITS = 43
MEETINGS = ((2, 8), (4, 24), (8, 48))
BLOCK = 4096
_U = np.uint64
_TOPS = [1]
while _TOPS[-1] < 1 << 40:
    _TOPS.append(max(_TOPS[-1] + 1, _TOPS[-1] * 5 // 4))
_ODD = mix(np.arange(1, 2049, dtype=_U)) | _U(1)


def signatures(shingles: np.ndarray) -> np.ndarray:
    """PartEnum signatures of a sorted set of shingle hashes, for its own size band and the next."""
    band, out = int(np.searchsorted(_TOPS, len(shingles))), []
    # Small sets have few parts, some of them empty, so they are cut in several independent ways.
    for salt in range(8 if len(shingles) <= 16 else 3 if len(shingles) <= 64 else 1):
        cut = np.sort(mix(shingles + _U(salt))) if salt else shingles
        sums = np.concatenate((np.zeros(1, _U), np.cumsum(mix(cut))))
        for i in (band, band + 1):
            parts = 2 * _TOPS[i] // 9 + 1
            used = min(parts, MOST_PARTS)
            bounds = np.arange(1, used + 1, dtype=_U) * _U(((1 << 64) - 1) // parts)
            at = np.concatenate(([0], np.searchsorted(cut, bounds)))
            if used == parts:
                at[-1] = len(cut)
            filled = np.flatnonzero(np.diff(at))
            out.append(mix((sums[at[filled + 1]] - sums[at[filled]]) ^ mix(filled.astype(_U) + _U((i * 8 + salt) * 4096 + 1))))
    return np.concatenate(out)


def sketch(shingles: np.ndarray, size: int = 64) -> np.ndarray:
    """``size`` one-bit min-hashes, 64 in a word; sets of similarity J agree in each bit with probability (1 + J) / 2.

    Round by round each shingle falls into one of ``size`` ranges, by a new hash. A range
    keeps the smallest hash of the first round that reaches it, so sets of all sizes compare.
    """
    low, empty, shift = np.zeros(size, _U), np.ones(size, bool), _U(65 - size.bit_length())
    rounds = 8 * size // len(shingles) + 1  # as many at once as fill nearly all ranges
    for i in range(0, size, rounds):
        # Of values for the same range the last one stays: that of the first round, and its smallest.
        hashes = np.sort(mix(shingles * _ODD[i : min(i + rounds, size), None]), axis=1)[::-1, ::-1].ravel()
        hashes = hashes[empty[hashes >> shift]]
        low[hashes >> shift] = hashes
        empty[hashes >> shift] = False
        if not empty.any():
            break
    else:  # a few shingles may miss a range in every round: there all of them count
        left = np.flatnonzero(empty)
        low[left] = mix(shingles * _ODD[size + left, None]).min(axis=1)
    return np.bitwise_or.reduce((low & _U(1)).reshape(-1, 64) << np.arange(64, dtype=_U), axis=1)


def _sets(column: pa.Array) -> Iterator[np.ndarray]:
    """The sorted set of shingle hashes of each text, a few hundred texts at a time."""
    for i in range(0, len(column), 256):
        shingles, at = shingle_hashes(*word_hashes(column.slice(i, 256)), SHINGLE)
        yield from (np.unique(shingles[a:b]) for a, b in zip(at, at[1:]))


def row_key() -> Column:
    """A hash that tells documents apart by id and text; repeated rows share it."""
    return F.xxhash64("doc_id", "text")


def with_signatures(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``key`` (of the row), ``n_shingles``, ``node`` (a hash of the whole set, null if empty), ``sketch`` and ``signatures``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, nodes, sketches, signed = [], [], [], []
            for s in _sets(batch.column(2)):
                sizes.append(len(s))
                nodes.append(int(mix(np.cumsum(mix(s ^ _U(0x5851F42D4C957F2D)))[-1:]).astype(np.int64)[0]) if len(s) else None)
                sketches.append(int(sketch(s).astype(np.int64)[0]) if len(s) else None)
                signed.append(signatures(s).astype(np.int64) if len(s) else [])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(sizes, pa.int64()), pa.array(nodes, pa.int64()), pa.array(sketches, pa.int64()), pa.array(signed, pa.list_(pa.int64()))],
                ["doc_id", "key", "n_shingles", "node", "sketch", "signatures"],
            )

    schema = "doc_id bigint, key bigint, n_shingles bigint, node bigint, sketch bigint, signatures array<bigint>"
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), row_key().alias("key"), utf8()).mapInArrow(run, schema)


def _bucket_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From rows sorted by signature, each member with the first few of its bucket, if their sketches are close.

    The members of buckets with more than those follow as rows of their own: node, signature and sketch.
    """
    kept, columns = [np.zeros(0, np.int64)] * 3, ["a", "b", "sketch", "first_few"]
    for batch in batches:
        old = len(kept[0])
        sig, node, bits = (np.concatenate((k, c.to_numpy(zero_copy_only=False))) for k, c in zip(kept, batch.columns))
        if not len(sig):
            continue
        place = np.arange(len(sig))
        first = np.flatnonzero(np.concatenate(([True], sig[1:] != sig[:-1])))
        start = first[np.searchsorted(first, place, side="right") - 1]
        found = []
        for k in range(HEADS):
            p = place[(start + k < place) & (place >= old)]
            head = start[p] + k
            p, head = (x[np.bitwise_count(~(bits[p] ^ bits[head]).view(_U)) >= SAME_BITS] for x in (p, head))
            found.append((node[p], node[head], p - start[p] < HEADS))
        a, b, first_few = (np.concatenate(x) for x in zip(*found))
        yield pa.RecordBatch.from_arrays([pa.array(np.maximum(a, b)), pa.array(np.minimum(a, b)), pa.nulls(len(a), pa.int64()), pa.array(first_few)], columns)
        later = place[(place - start >= HEADS) & (place >= old)]
        heads = (start[later[later - start[later] == HEADS], None] + np.arange(HEADS)).ravel()
        members = np.concatenate((heads, later))
        yield pa.RecordBatch.from_arrays([*(pa.array(x[members]) for x in (node, sig, bits)), pa.nulls(len(members), pa.bool_())], columns)
        # The last bucket may go on in the next batch: its first members stay.
        tail = slice(first[-1], min(first[-1] + HEADS, len(sig)))
        kept = [x[tail] for x in (sig, node, bits)]


def candidates(nodes: DataFrame) -> DataFrame:
    """Pairs of nodes (a > b) that share signatures, with the number ``n`` of buckets that paired them, and whether in one both were among the first few.

    Rows with a ``sketch`` are no pairs but the members of large buckets: ``a`` is the node, ``b`` the signature.
    """
    rows = nodes.select(F.explode("signatures").alias("signature"), "node", "sketch")
    buckets = rows.repartition("signature").sortWithinPartitions("signature", "node")
    found = buckets.mapInArrow(_bucket_pairs, "a bigint, b bigint, sketch bigint, first_few boolean").where("a != b")
    return found.groupBy("a", "b", "sketch").agg(F.count("*").alias("n"), F.max("first_few").alias("first_few"))


def unconnected(members: DataFrame, found: DataFrame) -> DataFrame:
    """``node``, ``sketch`` and ``component`` of the members (``node``, ``signature``, ``sketch``) of buckets that are not all connected yet."""
    placed = members.join(found, "node", "left").withColumn("component", F.coalesce("component", "node"))
    buckets = placed.groupBy("signature").agg(F.min("component").alias("_low"), F.max("component").alias("_high"))
    return placed.join(buckets.where("_low < _high"), "signature").select("node", "sketch", "component").distinct()


def shingle_sets(texts: DataFrame) -> DataFrame:
    """``node`` and its sorted set of ``shingles``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for i in range(0, len(whole), 256):
                batch = whole.slice(i, 256)
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([s.astype(np.int64) for s in _sets(batch.column(1))], pa.list_(pa.int64()))], ["node", "shingles"])

    return texts.select("node", "text").mapInArrow(run, "node bigint, shingles array<bigint>")


def rarest_shingles(sets: DataFrame, percent: int) -> DataFrame:
    """``shingle``, ``node``, ``size`` and ``place``: for each set the shingles by which a similar one must meet it.

    Each set is put in order from its rarest shingle to its most common one. Similar sets
    share one at a place among the first ``100 - percent`` percent of both. Shingles that no
    other set has keep their place but are left out.
    """
    rows = sets.select("node", F.size("shingles").alias("size"), F.explode("shingles").alias("shingle"))
    shared = rows.groupBy("shingle").agg(F.count("*").alias("n")).where("n > 1")
    of_node = Window.partitionBy("node")
    place = F.col("size") - F.count("*").over(of_node) + F.row_number().over(of_node.orderBy("n", "shingle")) - 1
    ordered = rows.join(shared, "shingle").withColumn("place", place)
    return ordered.where(100 * F.col("place") <= (100 - percent) * F.col("size")).select("shingle", "node", "size", "place")


def _close() -> Column:
    return F.bit_count(F.bitwise_not(F.col("a.sketch").bitwiseXOR(F.col("b.sketch")))) >= SAME_BITS


def meetings(members: DataFrame, entries: DataFrame, draws: int, most: int) -> DataFrame:
    """Each member with the ``most`` likeliest (a, b) of those it meets: ``draws`` random members for each of its rarest shingles.

    Members of the component that a shingle draws first don't look for others there, so what
    is connected already costs nothing. The number of pairs grows with that of the members.
    """
    rows = entries.select("shingle", "node").join(members, "node")
    order = Window.partitionBy("shingle").orderBy(F.xxhash64("node", "shingle", F.lit(draws)), "node")
    drawn = rows.withColumn("_r", F.row_number().over(order)).where(F.col("_r") <= draws)
    drawn = drawn.withColumn("main", F.first("component").over(order))
    apart = (F.col("a.component") != F.col("b.component")) & (F.col("a.component") != F.col("b.main"))
    met = rows.alias("a").join(drawn.alias("b"), "shingle").where(apart & _close())
    differing = F.bit_count(F.col("a.sketch").bitwiseXOR(F.col("b.sketch"))).alias("differing")
    found = met.select(F.col("a.node").alias("a"), F.col("b.node").alias("b"), differing).distinct()
    nearest = Window.partitionBy("a").orderBy("differing", "b")
    return found.withColumn("_r", F.row_number().over(nearest)).where(F.col("_r") <= most).select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def later_pairs(members: DataFrame, entries: DataFrame, percent: int) -> DataFrame:
    """Pairs (a > b) of unconnected members that may be similar, by their rarest shingles.

    For each shingle one component, most likely the largest, is the main one. Only members
    outside it look for partners, so a large group that is connected costs nothing more.
    The seekers of a very common shingle are cut into chunks, for many tasks.
    """
    rows = entries.join(members, "node")
    main = rows.groupBy("shingle").agg(F.min_by("component", F.xxhash64("node", "shingle")).alias("main"), F.min("component").alias("_low"), F.max("component").alias("_high"))
    rows = rows.join(main.where("_low < _high").drop("_low", "_high"), "shingle").withColumn("seeks", F.col("component") != F.col("main"))
    chunks = rows.where("seeks").groupBy("shingle").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("chunks"))
    rows = stored(rows.join(chunks, "shingle"), "near-rare")
    a = rows.where("seeks").withColumn("chunk", F.pmod(F.xxhash64("node"), "chunks").cast("int")).alias("a")
    b = rows.withColumn("chunk", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1))).alias("b")
    left = lambda side: F.col(f"{side}.size") - F.col(f"{side}.place")
    enough = (100 + percent) * F.least(left("a"), left("b")) >= percent * (F.col("a.size") + F.col("b.size"))
    same_place = (F.col("a.shingle") == F.col("b.shingle")) & (F.col("a.chunk") == F.col("b.chunk"))
    apart = (~F.col("b.seeks") | (F.col("a.node") > F.col("b.node"))) & (F.col("a.component") != F.col("b.component"))
    ends = F.greatest("a.node", "b.node").alias("a"), F.least("a.node", "b.node").alias("b")
    return a.join(b, same_place & apart & enough & _close()).select(*ends).distinct()


def texts_of(wanted: DataFrame, nodes: DataFrame, docs: DataFrame) -> DataFrame:
    """``node`` and ``text`` of every wanted node."""
    keys = nodes.join(wanted.distinct(), "node").select("node", "key")
    return docs.select(row_key().alias("key"), utf8().alias("text")).join(keys, "key").dropDuplicates(["key"]).select("node", "text")


def similar(pairs: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose shingle sets have the wanted similarity, by comparing the whole sets."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last: tuple[bytes | None, np.ndarray] = (None, np.zeros(0, _U))
        for whole in batches:
            for i in range(0, len(whole), 256):
                batch, keep = whole.slice(i, 256), []
                for left, text in zip(_sets(batch.column(2)), batch.column(3)):
                    if (text := text.as_py()) != last[0]:  # a hub's pairs lie side by side
                        last = (text, next(_sets(pa.array([text], pa.binary()))))
                    both = len(np.intersect1d(left, last[1], assume_unique=True))
                    keep.append(100 * both >= percent * (len(left) + len(last[1]) - both))
                yield pa.RecordBatch.from_arrays([c.filter(pa.array(keep, pa.bool_())) for c in batch.columns[:2]], ["a", "b"])

    left = pairs.join(texts.select(F.col("node").alias("a"), F.col("text").alias("_left")), "a")
    full = left.join(texts.select(F.col("node").alias("b"), F.col("text").alias("_right")), "b")
    return full.select("a", "b", "_left", "_right").mapInArrow(compare, "a bigint, b bigint")


def grouped(docs: DataFrame, percent: int) -> DataFrame:
    """``doc_id``, ``key``, ``n_shingles`` and ``component`` (null without words) of every document."""
    signed = stored(with_signatures(docs), "near-sets")
    # Copies collapse here, in each task before anything is shuffled.
    nodes = stored(signed.where("node is not null").groupBy("node").agg(F.min("key").alias("key"), F.first("sketch").alias("sketch"), F.first("signatures").alias("signatures")), "near-nodes")
    shared = stored(candidates(nodes), "near-pairs")
    pairs = shared.where("sketch is null")
    texts_for = lambda some: stored(texts_of(some.select(F.explode(F.array("a", "b")).alias("node")), nodes, docs), "near-texts")

    # First each node with the partner it shares most buckets with.
    best = Window.partitionBy("a").orderBy(F.desc("n"), "b")
    partners = stored(pairs.withColumn("_r", F.row_number().over(best)).where("_r = 1").select("a", "b"), "near-partners")
    found = components(similar(partners, texts_for(partners), percent))

    # Then what is still apart: members of large buckets by their rarest shingles, all others pair by pair.
    large = shared.where("sketch is not null").select(F.col("a").alias("node"), F.col("b").alias("signature"), "sketch")
    members = stored(unconnected(large, found), "near-later")
    entries = stored(rarest_shingles(shingle_sets(texts_of(members.select("node"), nodes, docs)), percent), "near-rare")
    tested = partners
    for draws, most in MEETINGS if not members.isEmpty() else ():
        meeting = stored(meetings(members, entries, draws, most).join(tested, ["a", "b"], "left_anti"), "near-pairs")
        if meeting.isEmpty():
            break
        tested = tested.union(meeting)
        found = joined(found, similar(meeting, texts_for(meeting), percent))
        members = stored(members.drop("component").join(found, "node", "left").withColumn("component", F.coalesce("component", "node")), "near-later")
    of = lambda side: found.select(F.col("node").alias(side), F.col("component").alias(f"_{side}"))
    met = lambda side: members.select(F.col("node").alias(side), F.lit(True).alias(f"_met_{side}"))
    apart = pairs.where("first_few").select("a", "b").join(of("a"), "a", "left").join(of("b"), "b", "left").where("not (_a <=> _b) or _a is null")
    apart = apart.join(met("a"), "a", "left").join(met("b"), "b", "left").where("_met_a is null or _met_b is null").select("a", "b")
    rest = later_pairs(members, entries, percent)
    both = stored(apart.union(rest).join(tested, ["a", "b"], "left_anti"), "near-pairs")
    found = joined(found, similar(both, texts_for(both), percent))
    return signed.join(found, "node", "left").select("doc_id", "key", "n_shingles", F.coalesce("component", "node").alias("component"))


def near_duplicates(docs: DataFrame, percent: int = 80) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` (the smallest id reachable by links) of every document.

    A-Z count as a-z. A text of fewer than five words is one shingle; a null text or one
    without words has an empty set and is linked with nothing, so it is its own component.
    Rows with a null id take part, and their component is that of the others. Rows with
    equal ids each give a row. Other columns are not looked at.
    """
    rows = stored(grouped(docs, percent), "near-groups")
    lowest = rows.where("component is not null").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return rows.join(lowest, "component", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def without_near_duplicates(docs: DataFrame, percent: int = 80) -> DataFrame:
    """One document of each group of near copies, the one with the smallest id, with all its columns.

    Documents without words are no copies of one another and stay; of repeated rows one stays.
    """
    rows = grouped(docs, percent)
    first = rows.groupBy(F.coalesce("component", "key").alias("_group"), F.isnull("component")).agg(F.min(F.struct(F.isnull("doc_id"), "doc_id", "key")).alias("_first"))
    return docs.withColumn("_key", row_key()).join(first.select(F.col("_first.key").alias("_key")), "_key", "left_semi").dropDuplicates(["_key"]).drop("_key")


def near_duplicates_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group all documents by near-identical text."""
    return near_duplicates(read_table(spark, data_dir, "documents"))
