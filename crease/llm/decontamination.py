"""Find passages of test sets in documents, so that models are not trained on them.

The texts searched for are all windows of consecutive words of the test items. The search
is Wu and Manber's, with words for letters: a table tells for each pair of words how far
the search may jump, because no window ends sooner after that pair. Where it may not jump,
a hash of the last words selects the windows that can end there, and comparing their text
decides. Instead of one search from left to right, many start at a jump's distance from
each other and move on together, each up to where the next one began.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.llm.corpus import documents, map_batches
from crease.llm.text_arrays import BASE, FOLDED, Texts, blocks, mix
from crease.sources.tables import read_table

#: Consecutive words of a test item that count as a copied passage.
WINDOW = 10
#: Words of test items that are searched for in one pass over the documents, about.
BLOCK_WORDS = 400_000
#: Longer items are cut into pieces of so many windows.
PIECE = 10_000

CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Words are made of digits, letters and all characters beyond ASCII.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: What each byte of a text becomes before comparing: a small letter, itself or a space.
PLAIN = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()
GAPS = np.frombuffer(PLAIN, np.uint8) == 32


class Windows:
    """Windows of the same number of words, ready to be searched for.

    ``texts`` has the windows and ``owners`` the numbers of the items that each is from.
    """

    def __init__(self, size: int, texts: list[bytes], owners: list[list[int]]):
        words = Texts(pa.array([text.decode() for text in texts]))
        hashes = words.word_hashes(*words.word_places(GAPS)[:2], FOLDED)
        ends = np.arange(size - 1, len(hashes), size)
        self.size = size
        self.jump = max(1, size - 1)
        self.slots = np.uint64(64 - min(24, max(10, len(hashes).bit_length() + 2)))
        self.jumps = np.full(1 << (64 - int(self.slots)), self.jump, dtype=np.uint8)
        for left in range(self.jump - 1, -1, -1):
            self.jumps[self._slot(hashes, ends - left)] = left
        suffixes = self._suffix(hashes, ends)
        order = np.argsort(suffixes)
        self.suffixes = suffixes[order]
        self.texts = [texts[i] for i in order]
        self.owners = [owners[i] for i in order]

    def _slot(self, words: np.ndarray, last: np.ndarray) -> np.ndarray:
        """Place in the table of jumps of the pair of words that ends at ``last``."""
        return (words[last] if self.size == 1 else mix(words[last - 1] * BASE + words[last])) >> self.slots

    def _suffix(self, words: np.ndarray, last: np.ndarray) -> np.ndarray:
        """Hash of the words up to ``last``, as many as a window has."""
        total = np.zeros(len(last), dtype=np.uint64)
        for i in range(self.size):
            total = mix(total + words[last - i])
        return total

    def candidates(self, words: np.ndarray) -> Iterator[tuple[int, int]]:
        """Last word of each place where a window may be, with the window's number."""
        last = np.arange(self.size - 1, len(words), self.jump)
        limit = np.minimum(last + self.jump, len(words))
        while len(last):
            jump = self.jumps[self._slot(words, last)]
            here = last[jump == 0]
            suffix = self._suffix(words, here)
            low, high = (np.searchsorted(self.suffixes, suffix, side) for side in ("left", "right"))
            for i in np.flatnonzero(low < high):
                for window in range(low[i], high[i]):
                    yield int(here[i]), window
            last = last + np.maximum(jump, 1)
            last, limit = last[last < limit], limit[last < limit]


class ItemBlock:
    """A bounded part of the test items: their ids, and their windows by size."""

    def __init__(self, pieces: list[tuple[str, str]]):
        self.ids = sorted({item for item, _ in pieces})
        number = {item: i for i, item in enumerate(self.ids)}
        found: dict[int, dict[bytes, set[int]]] = {}
        for item, text in pieces:
            words = text.encode().split()
            size = min(WINDOW, len(words))
            for i in range(len(words) - size + 1 if size else 0):
                found.setdefault(size, {}).setdefault(b" ".join(words[i : i + size]), set()).add(number[item])
        self.windows = [Windows(size, [*texts], [sorted(o) for o in texts.values()]) for size, texts in found.items()]

    def search(self, texts: Texts) -> tuple[np.ndarray, list[list[dict]], list[list[str]]]:
        """Of each text the number of words, the runs of words inside copied windows, and their items."""
        first, last, start = texts.word_places(GAPS)
        hashes = texts.word_hashes(first, last, FOLDED)
        text_of = np.repeat(np.arange(len(start) - 1), np.diff(start))
        inside = np.zeros(len(first) + 1, dtype=np.int64)
        items: dict[int, set[int]] = {}
        for windows in self.windows:
            for end, window in windows.candidates(hashes):
                begin, text = end - windows.size + 1, text_of[end]
                if begin >= start[text]:
                    passage = texts.bytes[first[begin] : last[end]].tobytes()
                    if b" ".join(passage.translate(PLAIN).split()) == windows.texts[window]:
                        inside[begin] += 1
                        inside[end + 1] -= 1
                        items.setdefault(text, set()).update(windows.owners[window])
        inside = np.cumsum(inside) > 0
        runs: list[list[dict]] = [[] for _ in texts.starts]
        names: list[list[str]] = [[] for _ in texts.starts]
        for text, found in items.items():
            edges = np.flatnonzero(np.diff(inside[start[text] : start[text + 1]], prepend=False, append=False))
            runs[text] = [{"first": a, "end": b} for a, b in edges.reshape(-1, 2).tolist()]
            names[text] = [self.ids[i] for i in found]
        return np.diff(start), runs, names


def item_blocks(tests: DataFrame) -> Iterator[ItemBlock]:
    """The items in parts of bounded size; at least one, which may be empty."""
    words = F.split(F.trim(F.regexp_replace(F.translate("text", CAPITALS, SMALL), BETWEEN_WORDS, " ")), " ")
    pieces = F.transform(
        F.sequence(F.lit(0), F.greatest(F.lit(0), F.size("words") - WINDOW), F.lit(PIECE)),
        lambda start: F.array_join(F.slice("words", start + 1, PIECE + WINDOW - 1), " "),
    )
    rows = tests.where("text is not null").select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item"), words.alias("words"))
    part, size, made = [], 0, False
    for item, text in rows.select("item", F.explode(pieces)).toLocalIterator():
        part.append((item, text))
        size += text.count(" ") + 1
        if size >= BLOCK_WORDS:
            yield ItemBlock(part)
            part, size, made = [], 0, True
    if part or not made:
        yield ItemBlock(part)


def copied_passages(docs: DataFrame, tests: DataFrame) -> DataFrame:
    """Find where documents repeat a window of ten words of a test item, or a whole shorter item.

    ``docs`` has ``doc_id`` and ``text``, ``tests`` has ``item_id`` and ``text``. Capital
    letters A to Z equal small ones, and what stands between words does not matter.
    Returns a row per document: ``doc_id``, ``n_words``, ``runs`` (the copied words, from
    ``first`` to before ``end``; runs may overlap) and ``items``, the ids of the items as
    text. Items that share an id are one item, and a null id is the empty text. Null texts
    have no words. Every block of items takes one pass over the documents.
    """
    rows = docs.select("doc_id", F.xxhash64("text").alias("text_id"), "text")
    kind = rows.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, text_id long, n_words long, runs array<struct<first:long,end:long>>, items array<string>"
    found = [_search(rows, part, schema) for part in item_blocks(tests)]
    if len(found) == 1:
        return found[0].drop("text_id")
    # Rows that repeat both id and text have equal results, so they may share one.
    hits = reduce(DataFrame.unionAll, found).where("size(items) > 0").groupBy("doc_id", "text_id").agg(
        F.array_distinct(F.flatten(F.collect_list("runs"))).alias("runs"),
        F.array_distinct(F.flatten(F.collect_list("items"))).alias("items"),
    )
    every = found[0].select(F.col("doc_id").alias("id"), F.col("text_id").alias("same"), "n_words")
    joined = every.join(hits, every["id"].eqNullSafe(hits["doc_id"]) & (every["same"] == hits["text_id"]), "left")
    return joined.select(F.col("id").alias("doc_id"), "n_words", *[F.coalesce(c, F.array()).alias(c) for c in ("runs", "items")])


def _search(rows: DataFrame, part: ItemBlock, schema: str) -> DataFrame:
    shared = rows.sparkSession.sparkContext.broadcast(part)
    kind = pa.struct([("first", pa.int64()), ("end", pa.int64())])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in blocks(batches, 2):
            n_words, runs, items = shared.value.search(texts)
            found = [pa.array(n_words), pa.array(runs, pa.list_(kind)), pa.array(items, pa.list_(pa.string()))]
            yield pa.record_batch([batch.column(0), batch.column(1), *found], names=["doc_id", "text_id", "n_words", "runs", "items"])

    return map_batches(rows, search, schema)


def covered(runs: str) -> Column:
    """Number of words in at least one of the runs."""
    return F.aggregate(
        F.array_sort(runs),
        F.struct(F.lit(0).cast("long").alias("end"), F.lit(0).cast("long").alias("n")),
        lambda seen, run: F.struct(
            F.greatest(seen["end"], run["end"]).alias("end"),
            (seen["n"] + F.greatest(F.lit(0), run["end"] - F.greatest(seen["end"], run["first"]))).alias("n"),
        ),
        lambda seen: seen["n"],
    )


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document repeats the benchmark, and which of its items."""
    found = copied_passages(documents(spark, data_dir), read_table(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        covered("runs").alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("items"), ","), 256).alias("items_sha256"),
        (F.size("items") > 0).alias("contaminated"),
    )
