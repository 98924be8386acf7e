"""SimHash fingerprints of documents.

Every word votes on each of 64 bits by the bits of its hash, with a weight; the signs of the sums are the fingerprint. Alike texts get
fingerprints that differ in few bits, and all pairs within a few bits are found
through block tables, without comparing everything with everything.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crease.llm.corpus import documents, map_batches, saved
from crease.llm.text_arrays import Texts, blocks

BITS = 64
#: Bytes from which on a longer word has no more weight.
LONGEST = 12
#: A fingerprint is cut into this many blocks to search it.
BLOCKS = 6


def fingerprints(texts: Texts) -> np.ndarray:
    """The fingerprint of each text of a block; without words it is 0.

    A word votes each time it occurs, with a weight that grows with its length:
    short words are mostly shared by all texts of a language.
    """
    hashes, sizes, first = texts.words()
    out = np.zeros(len(texts.starts), dtype=np.uint64)
    full = np.flatnonzero(np.diff(first))
    if len(full) == 0:
        return out
    weights = np.clip(sizes - 4, 0, LONGEST - 4).astype(np.uint8)[:, None] ** 2 + np.uint8(1)
    bits = np.unpackbits(hashes.view(np.uint8)).reshape(-1, BITS) * weights
    votes = np.add.reduceat(bits, first[full], axis=0, dtype=np.int64)
    ahead = 2 * votes > np.add.reduceat(weights, first[full], axis=0, dtype=np.int64)
    out[full] = np.packbits(ahead, axis=1).view(np.uint64).ravel()
    return out


def with_fingerprint(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``fingerprint``, 64 bits as a long; null and empty texts have 0.

    An existing column of that name is replaced.
    """
    rest = docs.drop("fingerprint")
    place = rest.columns.index(text)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in blocks(batches, place):
            yield part.append_column("fingerprint", pa.array(fingerprints(texts).view(np.int64)))

    kind = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rest.schema)
    return map_batches(rest, add, f"{kind}, fingerprint long")


def likeness(a: Column, b: Column) -> Column:
    """Share of equal bits of two fingerprints, from 0 to 1."""
    return 1 - F.bit_count(a.bitwiseXOR(b)) / BITS


def near_fingerprints(queries: DataFrame, fingerprinted: DataFrame, radius: int = 3) -> DataFrame:
    """All pairs of fingerprints within ``radius`` bits, from ``queries`` to ``fingerprinted``.

    Both need ``fingerprint``. Of :data:`BLOCKS` blocks of bits, a pair within the
    radius has all but ``radius`` equal. So there is one table for each choice of
    blocks that stay, keyed by their bits, and a join on the key finds every such
    pair. Equal fingerprints count once, so copies do not multiply: join the
    result's ``query`` and ``fingerprint`` with the documents for members. Also
    returns ``distance``. Null fingerprints match nothing.
    """
    width = BITS // BLOCKS
    masks = [
        sum(((1 << width) - 1) << (width * b) for b in kept)
        for kept in combinations(range(BLOCKS), BLOCKS - radius)
    ]
    signed = [m - (1 << BITS) if m >> (BITS - 1) else m for m in masks]

    def tables(df: DataFrame, name: str) -> DataFrame:
        one = df.select(F.col("fingerprint").alias(name)).where(F.col(name).isNotNull()).distinct()
        keys = F.posexplode(F.array(*[F.col(name).bitwiseAND(F.lit(m)) for m in signed]))
        return one.select(name, keys.alias("table", "key"))

    distance = F.bit_count(F.col("query").bitwiseXOR(F.col("fingerprint")))
    return (
        tables(queries, "query")
        .join(tables(fingerprinted, "fingerprint"), ["table", "key"])
        .select("query", "fingerprint", distance.alias("distance"))
        .where(F.col("distance") <= radius)
        .distinct()
    )


EDITS = {
    "n_chars": pa.int64(),
    "edited_sha256": pa.string(),
    "fingerprint": pa.int64(),
    "edited_fingerprint": pa.int64(),
    "next_fingerprint": pa.int64(),
}


def _edited(keys: pa.Array, texts: list[str], prints: np.ndarray, following: list[str], after: np.ndarray) -> list:
    """Columns of :data:`EDITS` for texts whose second half gives way to the following text."""
    halves = [len(t) // 2 for t in texts]
    edited = [t[: len(t) - h] + f[:h] for t, h, f in zip(texts, halves, following)]
    digests = [sha256(e.encode()).hexdigest() for e in edited]
    changed = fingerprints(Texts(pa.array(edited, pa.string())))
    numbers = [pa.array(x.view(np.int64)) for x in (prints, changed, after)]
    return [keys, pa.array([len(t) for t in texts], pa.int64()), pa.array(digests, pa.string()), *numbers]


def half_replaced(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """How fingerprints move when the second half of each text is replaced.

    The last half of the characters gives way to the first as many of the
    document with the next larger key; the last document is followed by the
    first. Null keys come first, and rows with equal keys follow each other by
    text. Null texts are empty. Returns the key and the columns of :data:`EDITS`.

    Documents are sorted by range, so each task sees neighbours side by side.
    Only the last document of a range lacks its successor, which is the first of
    the next range; those few are completed in a second step.
    """
    rows = docs.select(F.col(f"`{key}`").alias("key"), F.coalesce(F.col(f"`{text}`"), F.lit("")).alias("text"))
    kind = rows.schema["key"].dataType.simpleString()
    columns = f"key {kind}, n_chars long, edited_sha256 string, fingerprint long, edited_fingerprint long, next_fingerprint long"
    names = ["key", *EDITS, "range", "first", "last"]

    def slide(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, part = None, TaskContext.get().partitionId()
        for batch, block in blocks(batches, 1):
            keys, texts, prints = batch.column(0), batch.column(1).to_pylist(), fingerprints(block)
            first = None if held else texts[0]
            if held:
                keys = pa.concat_arrays([held[0], keys])
                texts, prints = [held[1], *texts], np.append(held[2], prints)
            held = keys[-1:], texts[-1], prints[-1:]
            done = _edited(keys[:-1], texts[:-1], prints[:-1], texts[1:], prints[1:])
            if len(texts) > 1:
                yield pa.record_batch([*done, *_marks(len(texts) - 1, part)], names=names)
            if first is not None:
                yield pa.record_batch([pa.nulls(1, c.type) for c in done] + _marks(1, part, first=first), names=names)
        if held:
            empty = [pa.nulls(1, t) for t in EDITS.values()]
            yield pa.record_batch([held[0], *empty, *_marks(1, part, last=held[1])], names=names)

    ordered = rows.repartitionByRange("key").sortWithinPartitions("key", "text")
    slid = saved(map_batches(ordered, slide, f"{columns}, range int, first string, last string"))
    done = slid.where("first is null and last is null").select("key", *EDITS)

    def complete(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, following = batch.column(1), batch.column(2)
            prints = [fingerprints(Texts(c)) for c in (texts, following)]
            made = _edited(batch.column(0), texts.to_pylist(), prints[0], following.to_pylist(), prints[1])
            yield pa.record_batch(made, names=["key", *EDITS])

    order = Window.orderBy("range")
    heads = slid.where("first is not null").select("range", "first")
    start = F.first("first").over(order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    heads = heads.select("range", F.coalesce(F.lead("first").over(order), start).alias("following"))
    ends = slid.where("last is not null").join(heads, "range").select("key", "last", "following")
    return done.union(map_batches(ends, complete, columns)).withColumnRenamed("key", key)


def _marks(n: int, part: int, first: str | None = None, last: str | None = None) -> list[pa.Array]:
    return [pa.array([part] * n, pa.int32()), pa.array([first] * n, pa.string()), pa.array([last] * n, pa.string())]


def fingerprinted_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's fingerprint, and how alike it stays when half the text changes.

    Every fiftieth document by id is also searched for among all: ``n_near`` counts the
    different fingerprints within three bits of its own, itself included.
    """
    edits = half_replaced(documents(spark, data_dir))
    own = F.col("fingerprint")
    found = near_fingerprints(edits.where("doc_id % 50 = 0"), edits).groupBy("query").agg(F.count("*").alias("near"))
    searched = edits.join(found, (own == F.col("query")) & (F.col("doc_id") % 50 == 0), "left")
    return searched.select(
        "doc_id", "n_chars", "edited_sha256",
        F.lower(F.lpad(F.hex(own), 16, "0")).alias("fingerprint"),
        F.lower(F.lpad(F.hex("edited_fingerprint"), 16, "0")).alias("edited_fingerprint"),
        likeness(own, F.col("edited_fingerprint")).alias("near_edited"),
        likeness(own, F.col("next_fingerprint")).alias("near_next"),
        F.col("near").alias("n_near"),
    )
