"""Pack tokenized documents into sequences of a fixed length.

Documents are cut only when they are longer than a sequence. Best fit is planned
over the counts of equal lengths, not over documents: the plan has a few rows per
length, whatever the size of the corpus. Every piece then finds its slot by its
rank among the pieces of its length.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from crease.llm.corpus import documents, map_batches, saved

SEQUENCE_LENGTH = 2048
#: Written after the tokens of each document.
SEPARATOR = 0
VOCABULARY = "word_bpe_49k.json"
#: Words that a Python worker learns, at about 150 bytes each, before it forgets those that it has not met lately.
REMEMBERED_WORDS = 1 << 18
#: Groups that the pieces of one length are ranked in.
RANK_GROUPS = 256

PIECES = {
    "piece": pa.int32(),
    "start": pa.int64(),
    "length": pa.int64(),
    "ids_crc32": pa.int64(),
}


class WordTokens(dict):
    """Token ids of words, as little-endian 32-bit integers, each worked out once.

    Words repeat far more often than texts, and looking one up is much faster
    than tokenizing it. Most words of a large corpus are rare, so only those met
    lately are kept. This needs a vocabulary that ignores case, drops white
    space and never joins a letter or digit with a punctuation mark after it.
    """

    def __init__(self, path: str):
        super().__init__()
        # Spark runs a task per core already.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.older: dict[bytes, bytes] = {}

    def __missing__(self, word: bytes) -> bytes:
        stem = word.rstrip(b".,;:!?")
        if stem != word and stem.decode()[-1:].isalnum():
            return self[stem] + self[word[len(stem) :]]
        if word.isalpha() and not word.islower():
            return self[word.lower()]
        if word in self.older:
            ids = self.older[word]
        elif word.isalpha():  # ASCII letters only, which need no further preparation
            ids = pack_ids(t.id for t in self.tokenizer.model.tokenize(word.decode()))
        else:
            ids = pack_ids(self.tokenizer.encode(word.decode(), add_special_tokens=False).ids)
        if len(self) >= REMEMBERED_WORDS:
            self.older = dict(self)
            self.clear()
        self[word] = ids
        return ids

    def forget(self) -> None:
        self.older = {}
        self.clear()

    def ids(self, text: str) -> bytes:
        """The token ids of a text, followed by the separator."""
        words = text.encode().split()  # bytes split at ASCII white space only
        return b"".join([self[w] for w in words]) + pack_ids([SEPARATOR])


def pack_ids(ids: Iterable[int]) -> bytes:
    return np.fromiter(ids, dtype="<u4").tobytes()


@cache
def word_tokens(path: str) -> WordTokens:
    """One tokenizer for all tasks of a Python worker."""
    return WordTokens(path)


def tokenized_pieces(
    docs: DataFrame, vocabulary: str, key: str = "doc_id", text: str = "text", length: int = SEQUENCE_LENGTH,
    with_ids: bool = False,
) -> DataFrame:
    """Tokenize each text, end it with a separator and cut it into pieces.

    Returns a ``row_id`` for each text, its key, ``piece``, ``start``, ``length``
    and ``ids_crc32`` (over little-endian 32-bit ids), and on request the token ids
    themselves as ``ids``. Null and empty texts are one piece that holds only the
    separator.
    """
    extra = {"ids": pa.list_(pa.int32())} if with_ids else {}

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = word_tokens(vocabulary)
        for batch in batches:
            source, rows = [], []
            for i, text in enumerate(pc.fill_null(batch.column(2), "").to_pylist()):
                ids = words.ids(text)
                for piece, at in enumerate(range(0, len(ids), 4 * length)):
                    part = ids[at : at + 4 * length]
                    source.append(i)
                    listed = [np.frombuffer(part, dtype="<i4")] if with_ids else []
                    rows.append((piece, at // 4, len(part) // 4, zlib.crc32(part), *listed))
            columns = [pa.array(c, t) for c, t in zip(zip(*rows), (PIECES | extra).values())]
            if rows:
                keys = batch.select([0, 1]).take(pa.array(source, pa.int64())).columns
                yield pa.record_batch([*keys, *columns], names=["row_id", "key", *PIECES, *extra])
        words.forget()  # the worker lives on, for tasks that need its memory for other things

    rows = docs.select(
        F.monotonically_increasing_id().alias("row_id"), F.col(f"`{key}`").alias("key"), F.col(f"`{text}`").alias("text")
    )
    kind = rows.schema["key"].dataType.simpleString()
    columns = "piece int, start long, length long, ids_crc32 long" + ", ids array<int>" * with_ids
    return map_batches(rows, cut, f"row_id long, key {kind}, {columns}")


def best_fit_plan(counts: dict[int, int], capacity: int = SEQUENCE_LENGTH) -> list[tuple[int, ...]]:
    """Place ``counts[length]`` pieces of each length by best fit, longest first.

    Sequences with the same room left are handled as one range of numbers. Each
    plan row ``(length, first, last, sequence, offset, each)`` sends the pieces
    ranked ``first`` to ``last - 1`` of a length to sequences counted up from
    ``sequence``, ``each`` side by side from ``offset`` on.
    """
    room: dict[int, list[tuple[int, int]]] = {}  # free tokens -> ranges of sequence, count
    plan, opened = [], 0
    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]

        def place(free: int, sequence: int, n: int, each: int) -> None:
            nonlocal rank, left
            plan.append((length, rank, rank + n * each, sequence, capacity - free, each))
            rank, left = rank + n * each, left - n * each
            if free > each * length:
                room.setdefault(free - each * length, []).append((sequence, n))

        while left:
            free = min((r for r in room if r >= length), default=None)
            if free is None:
                each = min(capacity // length, left)
                n = left // each
                sequence, opened = opened, opened + n
                place(capacity, sequence, n, each)
                continue
            sequence, n = room[free].pop()
            if not room[free]:
                del room[free]
            each = min(free // length, left)
            used = min(n, left // each)
            if used < n:
                room.setdefault(free, []).append((sequence + used, n - used))
            place(free, sequence, used, each)
    return plan


def assign_sequences(pieces: DataFrame, capacity: int = SEQUENCE_LENGTH) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces no longer than ``capacity``.

    ``pieces`` has ``row_id``, ``piece`` and ``length`` and must give the same
    rows each time it is read. Pieces of one length may be a large part of all,
    so they are ranked within groups by hash and the groups' counts are added up.
    """
    grouped = pieces.withColumn("_group", F.pmod(F.xxhash64("row_id", "piece"), F.lit(RANK_GROUPS)))
    groups = grouped.groupBy("length", "_group").count()
    upto = Window.partitionBy("length").orderBy("_group")
    starts = groups.select("length", "_group", (F.sum("count").over(upto) - F.col("count")).alias("_first"))
    counts = {r["length"]: r["n"] for r in groups.groupBy("length").agg(F.sum("count").alias("n")).collect()}
    plan = pieces.sparkSession.createDataFrame(
        best_fit_plan(counts, capacity),
        "length long, low long, high long, sequence long, place long, each long",
    )
    order = Window.partitionBy("length", "_group").orderBy("row_id", "piece")
    ranked = (
        grouped.withColumn("_rank", F.row_number().over(order) - 1)
        .join(F.broadcast(starts), ["length", "_group"])
        .withColumn("_rank", F.col("_rank") + F.col("_first"))
    )
    slot = F.col("_rank") - F.col("low")
    return (
        ranked.join(F.broadcast(plan), "length")
        .where((F.col("_rank") >= F.col("low")) & (F.col("_rank") < F.col("high")))
        .select(
            *pieces.columns,
            F.floor(slot / F.col("each")).alias("sequence_id"),
            (F.col("place") + slot % F.col("each") * F.col("length")).alias("offset"),
            "sequence",
        )
        .withColumn("sequence_id", F.col("sequence") + F.col("sequence_id"))
        .drop("sequence")
    )


def pack_documents(
    docs: DataFrame, vocabulary: str, key: str = "doc_id", text: str = "text", length: int = SEQUENCE_LENGTH,
    with_ids: bool = False,
) -> DataFrame:
    """Pack every text into sequences of at most ``length`` tokens.

    Returns the key and the columns of :func:`tokenized_pieces` without its
    ``row_id``, with ``sequence_id`` and ``offset`` for each piece. Sequences are
    gapless from 0. Rows that repeat a key, or lack one, are packed one by one.
    """
    pieces = saved(tokenized_pieces(docs, vocabulary, key, text, length, with_ids))
    packed = assign_sequences(pieces, length).drop("row_id")
    return packed.withColumnRenamed("key", key)


def packed_documents(spark: SparkSession, data_dir: str, vocabulary_dir: str | None = None) -> DataFrame:
    """Where each piece of every document lies in the packed training sequences.

    The vocabulary file is looked up in ``vocabulary_dir``, by default the folder
    that ``TOKENIZER_DIR`` names.
    """
    folder = vocabulary_dir or os.environ["TOKENIZER_DIR"]
    return pack_documents(documents(spark, data_dir), os.path.join(folder, VOCABULARY))
