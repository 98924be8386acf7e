"""Near-duplicate documents by MinHash.

A document is the set of its word shingles. Many universal hash functions each
keep the smallest value over the set; bands of these minima put similar documents
into common buckets. Pairs from the buckets are first compared by their minima,
then confirmed on the full sets, and confirmed links are joined into groups.

A bucket may hold a large part of the corpus, so pairs are not formed freely.
First each document is compared with one promising partner among its buckets'
leaders, then with a random one in each bucket, which joins most groups. After
that every pair of a bucket whose ends are still in different groups is compared,
in packets of documents, and only pairs that look alike become rows. Documents
with equal sets count once.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b
from math import log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.llm.components import settled_stars
from crease.llm.corpus import documents, map_batches, saved
from crease.llm.text_arrays import FOLDED, Texts, blocks, mix

#: With 45 bands of 6 minima, a pair with similarity 0.8 shares no band once in 900,000 times.
BANDS = 45
ROWS = 6
#: The share of equal minima may stray this far below the true similarity: over 5 standard deviations.
SLACK = 0.13

#: Members of a bucket that are compared with each other at random, about, before all others are.
HAND = 2
#: Members of a bucket that are sent to a task together, about, and their shingles.
PACKET = 512
PACKET_SHINGLES = 1 << 18

_order = np.arange(1, BANDS * ROWS + 1, dtype=np.uint64)
FACTORS = (mix(_order) | np.uint64(1)).astype(np.uint32)[:, None]
SHIFTS = mix(_order + np.uint64(1 << 32)).astype(np.uint32)[:, None]


def shingle_sets(texts: Texts, size: int) -> list[np.ndarray]:
    """Sorted distinct hashes of the word shingles of each text, A to Z in lower case.

    A text with fewer words than a shingle is one shingle; without words it has none.
    """
    words, _, first = texts.words(FOLDED)
    out = []
    for a, b in zip(first, first[1:]):
        n = min(size, b - a)
        total = np.zeros(max(0, b - a - n + 1) if n else 0, dtype=np.uint64)
        for i in range(n):
            total = mix(total + words[a + i : a + i + len(total)] + np.uint64(n))
        out.append(np.unique(total))
    return out


def minima(shingles: np.ndarray) -> np.ndarray:
    """Smallest value of each universal hash function over a set that is not empty."""
    out = np.full(len(FACTORS), 2**32 - 1, dtype=np.uint32)
    folded = (shingles >> np.uint64(32)).astype(np.uint32)
    for at in range(0, len(folded), 4096):
        np.minimum(out, (folded[at : at + 4096] * FACTORS + SHIFTS).min(axis=1), out=out)
    return out


def _bands(signature: np.ndarray) -> np.ndarray:
    """One bucket key for each band, different for every band."""
    keys = np.arange(BANDS, dtype=np.uint64)
    for column in signature.reshape(BANDS, ROWS).T:
        keys = mix(keys + column)
    return keys.view(np.int64)


def profiles(docs: DataFrame, shingle: int) -> DataFrame:
    """Size, identity, bucket keys and minima of each document's shingle set.

    ``docs`` has ``key`` and ``text``. ``text_id`` is a hash of the text.
    ``signature`` keeps the low byte of each minimum. Documents without words have
    an empty set and no keys.
    """
    rows = docs.select("key", F.xxhash64("text").alias("text_id"), "text")
    names = ["key", "text_id", "n_shingles", "set_id", "bands", "signature"]

    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in blocks(batches, 2):
            sets = shingle_sets(texts, shingle)
            signatures = [minima(s) if len(s) else None for s in sets]
            columns = [
                pa.array([len(s) for s in sets], pa.int64()),
                pa.array([_digest(s) for s in sets], pa.binary()),
                pa.array([None if s is None else _bands(s) for s in signatures], pa.list_(pa.int64())),
                pa.array([None if s is None else s.astype(np.uint8).tobytes() for s in signatures], pa.binary()),
            ]
            yield pa.record_batch([part.column(0), part.column(1), *columns], names=names)

    kind = rows.schema["key"].dataType.simpleString()
    columns = "text_id long, n_shingles long, set_id binary, bands array<long>, signature binary"
    return map_batches(rows, profile, f"key {kind}, {columns}")


def _digest(shingles: np.ndarray) -> bytes:
    return blake2b(shingles.tobytes(), digest_size=16).digest()


def likely_pairs(pairs: DataFrame, signatures: DataFrame, threshold: float) -> DataFrame:
    """Pairs ``u``, ``v`` whose minima agree well, with the share that agrees as ``alike``."""
    named = [signatures.select(F.col("node").alias(c), F.col("signature").alias(f"s{c}")) for c in "uv"]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                a, b = (np.frombuffer(b"".join(batch.column(i).to_pylist()), np.uint8) for i in (2, 3))
                alike = (a == b).reshape(batch.num_rows, -1).mean(axis=1)
                made = pa.record_batch([batch.column(0), batch.column(1), pa.array(alike)], names=["u", "v", "alike"])
                yield made.filter(pa.array(alike >= threshold - SLACK))

    joined = pairs.join(named[0], "u").join(named[1], "v").select("u", "v", "su", "sv")
    return map_batches(joined, compare, "u long, v long, alike double")


def open_pairs(groups: DataFrame, nodes: DataFrame, texts: DataFrame, shingle: int, percent: int) -> DataFrame:
    """All pairs ``u``, ``v`` that share a bucket, not a component, and most of their shingles.

    ``groups`` has ``bucket``, ``node`` and ``component``. The members of a bucket meet in
    one task, with 32 bits of each shingle; the few pairs that pass are what leaves it.
    A bucket too large for that is cut into packets, every two of which meet. As linked
    sets differ in size by a bounded factor, packets only meet those of their own level of
    size and the next.
    """
    spread = groups.groupBy("bucket").agg(F.min("component").alias("a"), F.max("component").alias("b"))
    members = saved(
        groups.join(spread.where("a < b").select("bucket"), "bucket").join(nodes.select("node", "n_shingles"), "node")
    )
    share = F.greatest(F.count("*") / PACKET, F.sum("n_shingles") / PACKET_SHINGLES)
    large = saved(members.groupBy("bucket").agg(share.alias("share")).where("share > 1").select("bucket"))
    sets = saved(_folded_sets(texts.join(members.select("node").distinct(), "node", "left_semi"), shingle))
    packet = F.collect_list(F.struct("node", "component", "shingles")).alias("packet")
    whole = members.join(large, "bucket", "left_anti").join(sets, "node").groupBy("bucket").agg(packet)

    # A little wider than the factor, so that rounding never puts linked sets two levels apart.
    width = log(100 / min(percent, 99)) * (1 + 1e-9)
    members = members.join(large, "bucket").withColumn("level", F.floor(F.log("n_shingles") / width))
    parts = members.groupBy("bucket", "level").agg(F.ceil(share).alias("parts"))
    above = parts.select("bucket", (F.col("level") - 1).alias("level"), F.col("parts").alias("above"))
    packets = (
        members.join(parts.join(above, ["bucket", "level"], "left"), ["bucket", "level"]).join(sets, "node")
        .groupBy("bucket", "level", "parts", "above", F.pmod(F.xxhash64("node"), "parts").alias("part"))
        .agg(F.min("component").alias("low"), F.max("component").alias("high"), packet)
    )
    partners = F.expr("""concat(
        transform(sequence(part, parts - 1), p -> struct(level, p as part, p = part as same)),
        if(above is null, array(), transform(sequence(0L, above - 1), p -> struct(level + 1 as level, p as part, false as same))))""")
    left = packets.select("bucket", F.inline(partners), *[F.col(c).alias(f"{c}u") for c in ("low", "high", "packet")])
    right = packets.select("bucket", "level", "part", *[F.col(c).alias(f"{c}v") for c in ("low", "high", "packet")])
    met = left.join(right, ["bucket", "level", "part"]).where("least(lowu, lowv) < greatest(highu, highv)")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for same, *sides in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2)):
                (u, cu, a), (v, cv, b) = (_unpacked(side.values) for side in sides)
                i, j = np.nonzero(_share_most(a, b, percent) & (cu[:, None] != cv) & (not same or u[:, None] < v))
                if len(i):
                    ends = np.minimum(u[i], v[j]), np.maximum(u[i], v[j])
                    yield pa.record_batch([pa.array(e) for e in ends], names=["u", "v"])

    pairs = whole.select(F.lit(True).alias("same"), F.col("packet").alias("packetu"), F.col("packet").alias("packetv"))
    return map_batches(pairs.union(met.select("same", "packetu", "packetv")), compare, "u long, v long").distinct()


def _folded_sets(texts: DataFrame, shingle: int) -> DataFrame:
    """The shingle set of each node's text, with 32 bits of each shingle."""

    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, body in blocks(batches, 1):
            sets = [np.unique((s >> np.uint64(32)).astype(np.uint32)).tobytes() for s in shingle_sets(body, shingle)]
            yield pa.record_batch([part.column(0), pa.array(sets, pa.binary())], names=["node", "shingles"])

    return map_batches(texts.select("node", "text"), fold, "node long, shingles binary")


def _unpacked(packet: pa.StructArray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Nodes, components and shingles of a packet."""
    node, component, shingles = packet.flatten()
    return node.to_numpy(), component.to_numpy(), [np.frombuffer(s, np.uint32) for s in shingles.to_pylist()]


def _share_most(a: list[np.ndarray], b: list[np.ndarray], percent: int) -> np.ndarray:
    """Whether each set in ``a`` and each in ``b`` can have the similarity asked for.

    Two shingles are allowed for, in case some of a set's have the same 32 bits.
    """
    sizes = [np.array([len(s) for s in side]) for side in (a, b)]
    flat = [np.concatenate(side) for side in (a, b)]
    rows = [np.repeat(np.arange(len(n)), n) for n in sizes]
    known = np.intersect1d(*flat)
    places = [np.minimum(np.searchsorted(known, f), len(known) - 1) if len(known) else f[:0] for f in flat]
    common = np.zeros((len(a), len(b)), dtype=np.float32)
    for first in range(0, len(known), 4096):
        held = []
        for values, place, row, side in zip(flat, places, rows, (a, b)):
            here = (known[place] == values) & (place >= first) & (place < first + 4096)
            table = np.zeros((len(side), 4096), dtype=np.float32)
            table[row[here], place[here] - first] = 1
            held.append(table)
        common += held[0] @ held[1].T
    common += 2
    return 100 * common >= percent * (sizes[0][:, None] + sizes[1] - common)


def confirmed(pairs: DataFrame, texts: DataFrame, shingle: int, percent: int) -> DataFrame:
    """Pairs ``u``, ``v`` whose full shingle sets have the similarity asked for."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, left in blocks(batches, 2):
            right = Texts(part.column(3))
            keep = []
            for a, b in zip(shingle_sets(left, shingle), shingle_sets(right, shingle)):
                common = len(np.intersect1d(a, b, assume_unique=True))
                keep.append(100 * common >= percent * (len(a) + len(b) - common))
            yield part.select([0, 1]).filter(pa.array(keep))

    named = [texts.select(F.col("node").alias(c), F.col("text").alias(f"t{c}")) for c in "uv"]
    joined = pairs.select("u", "v").join(named[0], "u").join(named[1], "v").select("u", "v", "tu", "tv")
    return map_batches(joined, compare, "u long, v long")


def near_duplicates(
    docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 5, percent: int = 80
) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of ``percent`` or more.

    Returns a row per document: the key, ``text_id`` (a hash of the text),
    ``n_shingles``, ``component_id`` (the smallest key that links lead to, its own
    included) and ``keep``, true for one row of each group. Null keys sort last; a group of them has a null
    ``component_id``. Texts without words, null ones included, are alone.
    """
    named = docs.select(F.col(f"`{key}`").alias("key"), F.col(f"`{text}`").alias("text"))
    rows = saved(profiles(named, shingle).withColumn("row_id", F.monotonically_increasing_id()))
    order = F.struct(F.isnull("key").alias("missing"), "key", "row_id")
    sets = saved(rows.where("n_shingles > 0").groupBy("set_id").agg(F.min(order).alias("first")))
    nodes = rows.join(sets.select("first.row_id"), "row_id").select(
        F.col("row_id").alias("node"), "key", "text_id", "n_shingles", "bands", "signature"
    )

    members = _shared_buckets(nodes.select("node", F.explode("bands").alias("bucket")))
    texts = saved(_texts(named, nodes, members))

    def check(pairs: DataFrame) -> DataFrame:
        return saved(confirmed(likely_pairs(pairs, nodes, percent / 100), texts, shingle, percent))

    offers = members.where("node <> leader").groupBy("node", "leader").count()
    first = offers.groupBy("node").agg(F.max_by("leader", "count").alias("v")).withColumnRenamed("node", "u")
    # Links to leaders serve as groups at first; a node without one is a group of its own.
    stars = check(first)
    dealt = saved(_across(_grouped(members, stars)))
    stars = settled_stars(stars.union(check(dealt)))
    # Pairs that were dealt are not compared again.
    rest = saved(open_pairs(_grouped(members, stars), nodes, texts, shingle, percent).join(dealt, ["u", "v"], "left_anti"))
    stars = settled_stars(stars.union(saved(confirmed(rest, texts, shingle, percent))))

    joined = stars.select(F.col("u").alias("node"), F.col("v").alias("component"))
    member = sets.select("set_id", "first", F.col("first.row_id").alias("node")).join(joined, "node", "left")
    member = member.withColumn("component", F.coalesce("component", "node"))
    heads = member.groupBy("component").agg(F.min("first").alias("head"))
    member = member.join(heads, "component").select("set_id", "head")
    out = rows.select("key", "row_id", "text_id", "n_shingles", "set_id").join(member, "set_id", "left")
    alone = F.col("head").isNull()
    return out.select(
        F.col("key").alias(key),
        "text_id",
        "n_shingles",
        F.when(alone, F.col("key")).otherwise(F.col("head.key")).alias("component_id"),
        (alone | (F.col("row_id") == F.col("head.row_id"))).alias("keep"),
    )


def _shared_buckets(buckets: DataFrame) -> DataFrame:
    """Members of buckets that hold several nodes, each with the bucket's smallest node."""
    leaders = buckets.groupBy("bucket").agg(F.min("node").alias("leader"), F.max("node").alias("last"))
    shared = leaders.where("leader < last").select("bucket", "leader")
    return saved(buckets.join(shared, "bucket"))


def _texts(docs: DataFrame, nodes: DataFrame, members: DataFrame) -> DataFrame:
    """Texts of the nodes that share a bucket."""
    wanted = nodes.select("node", "key", "text_id").join(members.select("node").distinct(), "node", "left_semi")
    same = docs["key"].eqNullSafe(wanted["key"]) & (F.xxhash64(docs["text"]) == wanted["text_id"])
    return docs.join(wanted, same).select("node", "text")


def _grouped(members: DataFrame, stars: DataFrame) -> DataFrame:
    """Members of buckets with the component that ``stars`` puts them in, by default their own."""
    joined = stars.select(F.col("u").alias("node"), F.col("v").alias("component"))
    return members.join(joined, "node", "left").select(
        "bucket", "node", F.coalesce("component", "node").alias("component")
    )


def _across(groups: DataFrame) -> DataFrame:
    """Pairs of nodes that share a hand of a bucket, dealt at random, and are in different components."""
    spread = groups.groupBy("bucket").agg(
        F.min("component").alias("a"), F.max("component").alias("b"), F.ceil(F.count("*") / HAND).alias("hands")
    )
    hand = F.pmod(F.xxhash64("bucket", "node"), F.col("hands")).alias("hand")
    open_ = saved(groups.join(spread.where("a < b"), "bucket").select("bucket", hand, "node", "component"))
    left, right = (
        open_.select("bucket", "hand", F.col("node").alias(n), F.col("component").alias(f"c{n}")) for n in "uv"
    )
    return left.join(right, ["bucket", "hand"]).where("u < v and cu <> cv").select("u", "v").distinct()


def without_near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row of each group of near-duplicates, with all columns of ``docs``.

    Rows that repeat both key and text are the same document, even without words.
    """
    groups = near_duplicates(docs, key, text)
    kept = groups.where("keep").select(F.col(key).alias("_key"), F.col("text_id").alias("_text_id")).distinct()
    same = F.col(f"`{key}`").eqNullSafe(F.col("_key")) & (F.xxhash64(F.col(f"`{text}`")) == F.col("_text_id"))
    return docs.join(kept, same).dropDuplicates(["_key", "_text_id"]).select(*[F.col(f"`{c}`") for c in docs.columns])


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near-duplicates of every document; the smallest id of each is kept.

    Sets are made of four-word shingles here.
    """
    groups = near_duplicates(documents(spark, data_dir), shingle=4)
    return groups.select(
        "doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept")
    )
