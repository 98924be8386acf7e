"""Remove passages that a corpus repeats, found by sorting suffixes.

A byte goes when a string of ``length`` bytes around it also starts anywhere else.
Equal strings are neighbours in a sorted list of suffixes. They are sorted by eight
bytes at a time. Text that suffixes have in common is skipped: prefix hashes tell whether
two pieces of text are equal, and a binary search over the length finds where they part.
So passages that occur thousands of times cost little more than others. Neighbours that
seem equal are checked byte by byte.

Not all suffixes need to meet. Every string has an anchor, the short piece of it with
the smallest hash, so equal strings have equal anchors at equal places. Strings that
follow each other mostly share their anchor and form a run. Runs that are equal as a
whole are settled by a digest; only where an anchor occurs in different runs are their
suffixes sorted. Where an anchor has too many different runs for one task, they are cut into
pieces by the distance to the anchor. All strings of a piece share the text around the
anchor, which makes a longer anchor that fewer runs have.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.llm.corpus import documents, map_batches, saved
from crease.llm.text_arrays import Texts, blocks, mix, prefix_sums, scaled

#: Length of an anchor in bytes, at most; strings shorter than twice this have shorter ones.
ANCHOR = 32
#: Different runs of one anchor that a task may sort together.
RUNS_PER_SORT = 4096
#: Bytes of runs that are sorted together.
SORTED_BYTES = 1 << 20


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of each ``width`` values in a row."""
    n = len(values) - width + 1
    table = np.full(-(-len(values) // width) * width, np.iinfo(values.dtype).max, dtype=values.dtype)
    table[: len(values)] = values
    table = table.reshape(-1, width)
    ahead = np.minimum.accumulate(table[:, ::-1], axis=1)[:, ::-1].ravel()
    behind = np.minimum.accumulate(table, axis=1).ravel()
    return np.minimum(ahead[:n], behind[width - 1 :][:n])


def anchored_runs(texts: Texts, length: int) -> tuple[np.ndarray, ...]:
    """Runs of neighbouring strings with one anchor.

    Returns, for each run, its text's place, its first byte, its number of strings,
    the distance from the first byte to the anchor, the anchor's hash and that of the whole run.
    """
    size = min(ANCHOR, length // 2 + 1)
    if len(texts.bytes) < length:
        return (np.zeros(0, np.int64),) * 4 + (np.zeros(0, np.uint64),) * 2
    h = texts.prefix_hashes()
    grams = mix(scaled(h[size:] - h[:-size], 0))
    # The place in the low bits makes the first of equal hashes the smallest.
    low = np.uint64(0xFFFFFFFF)
    placed = grams & ~low | np.arange(len(grams), dtype=np.uint64)
    anchors = (sliding_minimum(placed, length - size + 1) & low).astype(np.int64)
    long = texts.ends - texts.starts >= length
    inside = np.zeros(len(anchors) + 1, dtype=np.int8)
    inside[texts.starts[long]] += 1
    inside[texts.ends[long] - length + 1] -= 1
    valid = np.cumsum(inside[:-1], dtype=np.int8) > 0
    joined = valid[1:] & valid[:-1] & (anchors[1:] == anchors[:-1])
    first = np.flatnonzero(valid & ~np.append(False, joined))
    last = np.flatnonzero(valid & ~np.append(joined, False))
    text = np.searchsorted(texts.starts, first, "right") - 1
    # Made of scrambled pieces, since a plain sum over bytes is weak for periodic text.
    h = prefix_sums(grams)
    digest = mix(scaled(h[last + length - size + 1] - h[first], first))
    return text, first, last - first + 1, anchors[first] - first, grams[anchors[first]], digest


def _short_digest(data: bytes) -> int:
    return int.from_bytes(blake2b(data, digest_size=8).digest(), "little", signed=True)


def _runs(docs: DataFrame, length: int) -> DataFrame:
    """All runs of ``docs`` (``id``, ``text``), located by ``id`` and ``start``."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in blocks(batches, 1):
            text, first, n, before, anchor, digest = anchored_runs(texts, length)
            columns = [
                part.column(0).take(pa.array(text)),
                pa.array((first - texts.starts[text]).astype(np.int32)),
                pa.array(n.astype(np.int32)),
                pa.array(before.astype(np.int32)),
                pa.array(anchor.view(np.int64)),
                pa.array(digest.view(np.int64)),
            ]
            yield pa.record_batch(columns, names=["id", "start", "n", "before", "anchor", "digest"])

    return map_batches(docs, find, "id binary, start int, n int, before int, anchor long, digest long")


class SuffixSorter:
    """Sort suffixes of a text by their first ``length`` bytes, which all of them must have."""

    def __init__(self, texts: Texts, length: int):
        self.bytes, self.length = texts.bytes, length
        self.hashes = texts.prefix_hashes()
        padded = np.append(self.bytes, np.zeros(7, np.uint8))
        #: Eight bytes from every place on, as a number that sorts like them.
        self.words = np.ndarray(len(self.bytes), dtype=">u8", buffer=padded, strides=(1,))

    def common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Length of the common extension of suffixes ``a`` and ``b``, by binary search on hashes."""
        h, same = self.hashes, np.full(len(a), self.length)
        part = np.flatnonzero(scaled(h[a + self.length] - h[a], a) != scaled(h[b + self.length] - h[b], b))
        a, b = a[part], b[part]
        found = np.zeros(len(part), dtype=np.int64)
        step = 1 << (self.length.bit_length() - 1)
        while step:
            upto = np.minimum(found + step, self.length)
            equal = scaled(h[a + upto] - h[a + found], a) == scaled(h[b + upto] - h[b + found], b)
            found = np.where(equal, upto, found)
            step >>= 1
        same[part] = found
        return same

    def sort(self, suffixes: np.ndarray, first: np.ndarray, size: np.ndarray) -> np.ndarray:
        """Sort within groups; ``first`` and ``size`` give each suffix's group in the list.

        A group is split by the next eight bytes of its suffixes. What still agrees is
        split again from where its suffixes part, so that no common text is read twice.
        """
        suffixes, width = suffixes.copy(), min(8, self.length)
        place = np.flatnonzero(size > 1)
        group, depth = first[place], np.zeros(len(place), dtype=np.int64)
        while len(place):
            ours = suffixes[place]
            word = self.words[ours + np.minimum(depth, self.length - width)].astype(np.uint64) >> np.uint64(64 - 8 * width)
            order = np.lexsort((word, group))
            ours, word = ours[order], word[order]
            suffixes[place] = ours
            new = np.append(True, (group[1:] != group[:-1]) | (word[1:] != word[:-1]))
            several = ~(new & np.append(new[1:], True))
            place, ours, new = place[several], ours[several], new[several]
            if len(place):
                same = np.full(len(place), self.length)
                rest = np.flatnonzero(~new)
                same[rest] = self.common(ours[rest], ours[rest - 1])
                begin = np.flatnonzero(new)
                group = np.cumsum(new) - 1
                depth = np.minimum.reduceat(same, begin)[group]
                differ = depth < self.length
                place, group, depth = place[differ], group[differ], depth[differ]
        return suffixes

    def equal_to_previous(self, suffixes: np.ndarray) -> np.ndarray:
        """Whether each sorted suffix starts with the same string as the one before, checked on the bytes."""
        out = np.zeros(len(suffixes), dtype=bool)
        if len(suffixes):
            seem = np.flatnonzero(self.common(suffixes[1:], suffixes[:-1]) == self.length) + 1
            strings = np.lib.stride_tricks.sliding_window_view(self.bytes, self.length)
            for some in np.array_split(seem, len(seem) // 10_000 + 1):
                out[some] = (strings[suffixes[some]] == strings[suffixes[some - 1]]).all(axis=1)
        return out


def repeated_strings(
    texts: Texts, anchor: np.ndarray, before: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Find equal strings in different runs; each text is a run with its anchor's hash and place.

    Returns, in text order, the first byte of every string and whether it occurs again.
    """
    n = texts.ends - texts.starts - length + 1
    run = np.repeat(np.arange(len(n)), n)
    offset = np.arange(len(run)) - np.repeat(np.cumsum(n) - n, n)
    starts, distance = texts.starts[run] + offset, before[run] - offset
    repeated = np.zeros(len(run), dtype=bool)
    order = np.lexsort((distance, anchor[run]))
    new = np.ones(len(order) + 1, dtype=bool)
    new[1:-1] = (np.diff(anchor[run][order]) != 0) | (np.diff(distance[order]) != 0)
    size = np.diff(np.flatnonzero(new))
    size = np.repeat(size, size)
    order, size, new = order[size > 1], size[size > 1], new[:-1][size > 1]
    if len(order):
        first = np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))
        sorter = SuffixSorter(texts, length)
        ranked = sorter.sort(starts[order], first, size)
        again = sorter.equal_to_previous(ranked) & ~new
        string = np.zeros(len(texts.bytes), dtype=np.int64)
        string[starts] = np.arange(len(starts))
        repeated[string[ranked]] = again | np.append(again[1:], False)
    return starts, repeated


def _sorted_runs(runs: DataFrame, length: int) -> DataFrame:
    """Repeated stretches of runs, found by sorting the suffixes of each anchor's runs together.

    ``runs`` has ``anchor``, ``id``, ``start``, ``before``, ``settled`` and ``body``.
    Returns ``id``, ``start`` and ``end`` for runs that are not settled.
    """

    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _whole_groups(batches):
            anchor, start, before, settled = (
                table.column(c).to_numpy(zero_copy_only=False) for c in ("anchor", "start", "before", "settled")
            )
            texts = Texts(table.column("body"))
            at, repeated = repeated_strings(texts, anchor, before, length)
            run = np.searchsorted(texts.starts, at, "right") - 1
            shift = start[run] - texts.starts[run]
            found = repeated & ~settled[run]
            linked = found[1:] & found[:-1] & (run[1:] == run[:-1])
            a, b = np.flatnonzero(found & ~np.append(False, linked)), np.flatnonzero(found & ~np.append(linked, False))
            ends = pa.array(((at + shift)[b] + length).astype(np.int32))
            columns = [table.column("id").take(pa.array(run[a])), pa.array((at + shift)[a].astype(np.int32)), ends]
            yield pa.record_batch(columns, names=["id", "start", "end"])

    rows = runs.select("body", "anchor", "id", "start", "before", "settled")
    ordered = rows.repartition("anchor").sortWithinPartitions("anchor")
    return map_batches(ordered, sort, "id binary, start int, end int")


def _longer_anchors(runs: DataFrame, length: int, width: int) -> DataFrame:
    """Cut runs into pieces of at most ``width`` strings, anchored by the text that the strings share.

    Takes what :func:`_sorted_runs` takes; returns runs like :func:`_runs`, with ``settled`` and ``body``.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["id", "start", "n", "before", "anchor", "digest", "settled", "body"]
        for batch in batches:
            pieces = []
            for run in batch.to_pylist():
                far, body = run["before"], run["body"]
                nearest = far - (len(body) - length)
                while far >= nearest:
                    near = max(nearest, far // width * width)
                    first, n = run["before"] - far, far - near + 1
                    # Where the strings of this piece, were it complete, begin last and end first.
                    last = run["before"] - far // width * width
                    shared = body[last : last - width + 1 + length]
                    anchor = _short_digest(b"%d %d:" % (width, far // width) + shared)
                    piece = body[first : first + n + length - 1]
                    pieces.append((run["id"], run["start"] + first, n, far, anchor, _short_digest(piece), run["settled"], piece))
                    far = near - 1
            if pieces:
                kinds = [pa.binary(), pa.int32(), pa.int32(), pa.int32(), pa.int64(), pa.int64(), pa.bool_(), pa.binary()]
                yield pa.record_batch([pa.array(c, kind) for c, kind in zip(zip(*pieces), kinds)], names=names)

    return map_batches(runs, cut, "id binary, start int, n int, before int, anchor long, digest long, settled boolean, body binary")


def _whole_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sorted rows in blocks of about :data:`SORTED_BYTES` that end where an anchor's rows end."""
    held, size = [], 0
    for batch, texts in blocks(batches, 0):
        anchor = batch.column("anchor").to_numpy()
        changes = np.flatnonzero(np.diff(anchor)) + 1
        if held and held[-1].column("anchor")[-1].as_py() != anchor[0]:
            changes = np.append(0, changes)
        done = 0
        for change in changes.tolist():
            if size + texts.starts[change] - texts.starts[done] >= SORTED_BYTES:
                yield _together([*held, batch.slice(done, change - done)])
                held, size, done = [], 0, change
        held.append(batch.slice(done))
        size += texts.ends[-1] - texts.starts[done]
    if held:
        yield _together(held)


def _together(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    return pa.Table.from_batches(batches).combine_chunks().to_batches()[0]


def _run_bodies(docs: DataFrame, runs: DataFrame, length: int) -> DataFrame:
    """Add to each run its text as ``body``; ``docs`` has ``id`` and ``text``."""
    columns = [c for c in runs.columns if c != "id"]
    wanted = runs.groupBy("id").agg(F.collect_list(F.struct(*columns)).alias("runs"))
    pieces = {f.name: f.dataType.simpleString() for f in runs.schema}

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in blocks(batches, 1):
            listed = part.column(2)
            text, rows = listed.value_parent_indices(), listed.flatten()
            a = texts.starts[text.to_numpy()] + rows.field("start").to_numpy()
            b = a + rows.field("n").to_numpy() + length - 1
            data = texts.bytes.tobytes()
            bodies = pa.array([data[i:j] for i, j in zip(a.tolist(), b.tolist())], pa.binary())
            yield pa.record_batch(
                [bodies, part.column(0).take(text), *[rows.field(c) for c in columns]], names=["body", "id", *columns]
            )

    kind = ", ".join(f"{c} {pieces[c]}" for c in ["id", *columns])
    return map_batches(docs.join(wanted, "id").select("id", "text", "runs"), cut, f"body binary, {kind}")


def repeated_spans(docs: DataFrame, length: int = 200) -> DataFrame:
    """Stretches of each text that strings of ``length`` bytes found elsewhere cover.

    ``docs`` has ``id`` and ``text``; rows with equal ids must have equal texts.
    Returns ``id``, ``start`` and ``end`` in bytes; stretches may overlap.
    """
    runs = _runs(docs, length).withColumn("settled", F.lit(False))
    width, spans = length, []
    while runs is not None:
        width = -(-width // 4)
        found, runs = _settled_spans(docs, runs, length, width)
        spans += found
    return reduce(DataFrame.unionAll, spans)


def _settled_spans(docs: DataFrame, runs: DataFrame, length: int, width: int) -> tuple[list[DataFrame], DataFrame | None]:
    """Repeated stretches of runs; and, of anchors with too many different ones to sort, runs of up to ``width`` strings.

    ``settled`` runs are known to be repeated as a whole.
    """
    # Joined by a copy of the grouping key: Spark then shuffles both sides, and can split hot anchors.
    anchors = runs.groupBy("anchor").agg(
        F.max("anchor").alias("shared"), F.count("*").alias("times"), (F.min("digest") == F.max("digest")).alias("alike")
    )
    anchors = anchors.where("times > 1").drop("anchor")
    shared = saved(runs.join(anchors, F.col("anchor") == F.col("shared")).drop("shared"))
    new = shared.where("not settled").withColumn("end", F.col("start") + F.col("n") + length - 1)
    columns = [c for c in ("id", "start", "n", "before", "times", "body") if c in runs.columns or c == "times"]
    bodies = saved(
        shared.where("not alike").groupBy("anchor", "digest")
        .agg((F.max("settled") | (F.count("*") > 1)).alias("settled"), F.min(F.struct(*columns)).alias("at"))
    )
    copied = new.where("not alike").join(bodies.where("settled").select("anchor", "digest"), ["anchor", "digest"])
    spans = [rows.select("id", "start", "end") for rows in (new.where("alike"), copied)]
    many = bodies.where(F.col("at.times") > RUNS_PER_SORT).groupBy("anchor").agg(F.count("*").alias("runs"))
    crowded = saved(many.where(F.col("runs") > RUNS_PER_SORT).select("anchor", F.lit(True).alias("crowded")))
    listed = bodies.select("anchor", "settled", *[f"at.{c}" for c in columns if c != "times"])
    listed = listed.join(crowded, "anchor", "left").withColumn("crowded", F.coalesce("crowded", F.lit(False)))
    if "body" not in columns:
        listed = _run_bodies(docs, listed, length)
    found = _sorted_runs(listed.where("not crowded"), length)
    if crowded.isEmpty():
        return [*spans, saved(found)], None
    # Both parts are written at once, so that Spark shuffles the texts only once.
    cut = _longer_anchors(listed.where("crowded"), length, width)
    both = saved(found.unionByName(cut, allowMissingColumns=True))
    return [*spans, both.where("anchor is null").select("id", "start", "end")], both.where("anchor is not null").drop("end")


def remove_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text", length: int = 200) -> DataFrame:
    """Cut every passage out of the texts that the corpus holds more than once.

    Texts are compared as UTF-8 bytes, and all copies of a string of ``length`` bytes
    go, the first one too. Returns the key, ``n_bytes``, the bytes left as ``kept``
    and the removed runs as ``spans`` (``start`` and ``end``). Null texts are empty,
    and texts shorter than ``length`` stay as they are. Rows that repeat a key or
    lack one are judged one by one.
    """
    body = F.coalesce(F.col(f"`{text}`"), F.lit("")).cast("binary")
    named = docs.select(F.col(f"`{key}`").alias("key"), body.alias("text"))
    prefix = F.concat(F.coalesce(F.col("key").cast("string"), F.lit("")), F.lit(":")).cast("binary")
    marked = named.select(F.unhex(F.md5(F.concat(prefix, "text"))).alias("id"), "text", "key")
    spans = repeated_spans(marked.select("id", "text"), length)
    spans = spans.groupBy("id").agg(F.collect_set(F.struct("start", "end")).alias("found"))
    none = F.array().cast("array<struct<start:int,end:int>>")
    joined = marked.join(spans, "id", "left").select("key", "text", F.coalesce("found", none).alias("found"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in blocks(batches, 1):
            rows, owner = part.column(2).flatten(), part.column(2).value_parent_indices().to_numpy()
            depth = np.zeros(len(texts.bytes) + 1, dtype=np.int32)
            np.add.at(depth, texts.starts[owner] + rows.field("start").to_numpy(), 1)
            np.add.at(depth, texts.starts[owner] + rows.field("end").to_numpy(), -1)
            gone = np.cumsum(depth[:-1]) > 0
            kept, merged = [], []
            for a, b in zip(texts.starts.tolist(), texts.ends.tolist()):
                mask = gone[a:b]
                kept.append(texts.bytes[a:b][~mask].tobytes())
                edges = np.flatnonzero(np.diff(mask.astype(np.int8), prepend=0, append=0)).tolist()
                merged.append([{"start": s, "end": e} for s, e in zip(edges[::2], edges[1::2])])
            columns = [
                part.column(0), pa.array(texts.ends - texts.starts, pa.int64()), pa.array(kept, pa.binary()),
                pa.array(merged, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))),
            ]
            yield pa.record_batch(columns, names=["key", "n_bytes", "kept", "spans"])

    kind = named.schema["key"].dataType.simpleString()
    out = map_batches(joined, cut, f"key {kind}, n_bytes long, kept binary, spans array<struct<start:int,end:int>>")
    return out.withColumnRenamed("key", key)


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document is a passage of 200 bytes or more that occurs elsewhere."""
    cut = remove_repeats(documents(spark, data_dir))
    return cut.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
