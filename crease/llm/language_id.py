"""Word-first language identification.

A word that training saw is scored by how frequent it is in each language. An
unseen word is scored by its character n-grams, each as long as training knows
it and one character shorter otherwise.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.llm.corpus import documents, map_batches, saved
from crease.llm.text_arrays import blocks

UNKNOWN = "und"
#: Labelled documents that the model learns from, about. Languages share them evenly, and
#: those with more than their share are sampled down by a hash of the key.
TRAINING_DOCUMENTS = 20_000
#: Words and n-grams that the model keeps, the most frequent ones of each language alike.
WORDS = 60_000
GRAMS = 40_000
LONGEST_GRAM = 4
#: The score of a text is the certainty that this many of its words would give.
SCORED_WORDS = 10
#: Words that a Python worker remembers.
REMEMBERED_WORDS = 250_000


class LanguageModel:
    """Log frequencies per language of words and n-grams, with a memory of scored words."""

    def __init__(self, languages: list[str], words: dict[str, np.ndarray], grams: dict[str, np.ndarray]):
        self.languages = languages
        self.words = {w: i for i, w in enumerate(words)}
        self.grams = {g: i for i, g in enumerate(grams, len(words))}
        self.table = np.array([*words.values(), *grams.values()]).reshape(len(words) + len(grams), len(languages))
        self.places: dict[bytes, int]
        self.forget()

    def _backed_off(self, word: str) -> list[int]:
        """The longest known n-gram that ends at each place of an unseen word."""
        marked, grams, found = f"^{word}$", self.grams, []
        for end in range(2, len(marked) + 1):
            for start in range(max(0, end - LONGEST_GRAM), end):
                known = grams.get(marked[start:end])
                if known is not None:
                    found.append(known)
                    break
        return found

    def _learn(self, tokens: list[bytes]) -> None:
        """Score tokens: the sum over their words for each language, with the number of words last."""
        entries, owners, weights = [], [], []
        scores = np.zeros((len(tokens), len(self.languages) + 1))
        for i, token in enumerate(tokens):
            plain = token.decode().lower()
            for word in [plain] if plain.isalpha() else "".join(c if c.isalpha() else " " for c in plain).split():
                scores[i, -1] += 1
                known = self.words.get(word)
                found = [known] if known is not None else self._backed_off(word)
                entries += found
                owners += [i] * len(found)
                weights += [1 / len(found)] * len(found) if found else []
        values = self.table[np.array(entries, dtype=np.int64)] * np.array(weights)[:, None]
        for k in range(len(self.languages)):
            scores[:, k] = np.bincount(np.array(owners, dtype=np.int64), values[:, k], len(tokens))
        first = len(self.places)
        self.places.update(zip(tokens, range(first, first + len(tokens))))
        self.scores = np.concatenate([self.scores[:first], scores])

    def forget(self) -> None:
        """Drop the scored words, which are worked out anew when needed."""
        self.places = {}
        self.scores = np.zeros((0, len(self.languages) + 1))

    def predict(self, texts: list[str]) -> list[tuple[str, float]]:
        """The most likely language of each text and a certainty; ``und`` and 0 without letters."""
        split = [t.encode().split() for t in texts]
        distinct = set().union(*split)
        if len(self.places) + len(distinct) > REMEMBERED_WORDS:
            self.places.clear()
        self._learn([t for t in distinct if t not in self.places])
        return [self._best(self.scores[[self.places[t] for t in tokens]].sum(axis=0)) for tokens in split]

    def _best(self, total: np.ndarray) -> tuple[str, float]:
        if not total[-1] or not self.languages:
            return UNKNOWN, 0.0
        evidence = total[:-1] * (min(total[-1], SCORED_WORDS) / total[-1])
        best = int(evidence.argmax())
        return self.languages[best], float(1 / np.exp(evidence - evidence[best]).sum())


def _frequencies(counts: DataFrame, unit: str, keep: int, languages: list[str]) -> dict[str, np.ndarray]:
    """Smoothed log frequencies of the ``keep`` most frequent units, as many from each language."""
    totals = {r["lang"]: r["n"] for r in counts.groupBy("lang").agg(F.sum("n").alias("n")).collect()}
    share = keep // max(1, len(languages))
    common = reduce(DataFrame.unionAll, [
        counts.where(F.col("lang") == lang).orderBy(F.desc("n"), unit).limit(share).select(unit) for lang in languages
    ]).distinct() if languages else counts.select(unit)
    listed = F.map_from_entries(F.collect_list(F.struct("lang", "n")))
    rows = counts.join(common, unit).groupBy(unit).agg(listed.alias("seen")).orderBy(unit).collect()
    size = np.array([totals[x] for x in languages]) + 0.5 * max(1, len(rows))
    return {r[unit]: np.log((np.array([r.seen.get(x, 0) for x in languages]) + 0.5) / size) for r in rows}


def train_language_model(labelled: DataFrame, text: str = "text", lang: str = "lang", key: str = "doc_id") -> LanguageModel:
    """Learn from labelled documents; rows without text or language are ignored.

    At most about :data:`TRAINING_DOCUMENTS` documents are used, chosen by a hash
    of their key and text. The model has a bounded number of words and n-grams.
    """
    known = labelled.select(F.col(f"`{lang}`").alias("lang"), F.col(f"`{text}`").alias("text"), F.col(f"`{key}`").alias("key"))
    sizes = {r["lang"]: r["count"] for r in known.where("lang is not null").groupBy("lang").count().collect()}
    each = max(1, TRAINING_DOCUMENTS // max(1, len(sizes)))
    one_in = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, max(1, n // each))]) if sizes else None
    sample = known.where(F.pmod(F.xxhash64("key"), one_in[F.col("lang")]) == 0) if sizes else known.limit(0)
    words = F.explode(F.split(F.regexp_replace(F.lower("text"), r"[^\p{L}]+", " "), " "))
    words = saved(
        sample.select("lang", words.alias("word")).where("word <> ''").groupBy("lang", "word").agg(F.count("*").alias("n"))
    )
    marked = words.select("lang", "n", F.concat(F.lit("^"), "word", F.lit("$")).alias("word"))
    sizes = F.explode(F.sequence(F.lit(1), F.lit(LONGEST_GRAM)))
    placed = marked.select("*", sizes.alias("size")).where("length(word) >= size").select(
        "*", F.explode(F.sequence(F.lit(1), F.length("word") - F.col("size") + 1)).alias("at")
    )
    grams = placed.groupBy("lang", F.expr("substring(word, at, size)").alias("gram")).agg(F.sum("n").alias("n"))
    languages = sorted(r["lang"] for r in words.select("lang").distinct().collect())
    return LanguageModel(
        languages, _frequencies(words, "word", WORDS, languages), _frequencies(grams, "gram", GRAMS, languages)
    )


def with_language(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score`` (0 to 1), judged by the whole text.

    Texts that are null or have no letter get ``und`` and 0. Existing columns of
    those names are replaced.
    """
    rest = docs.drop("lang_pred", "score")
    place, shared = rest.columns.index(text), docs.sparkSession.sparkContext.broadcast(model)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, _ in blocks(batches, place):
            found = shared.value.predict(pc.fill_null(batch.column(place), "").to_pylist())
            names, scores = [f[0] for f in found], [f[1] for f in found]
            batch = batch.append_column("lang_pred", pa.array(names, pa.string()))
            yield batch.append_column("score", pa.array(scores, pa.float64()))
        shared.value.forget()  # the worker lives on, for tasks that need its memory for other things

    kind = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rest.schema)
    return map_batches(rest, add, f"{kind}, lang_pred string, score double")


def held_out(key: Column) -> Column:
    """True for the fifth of the documents that the model must not learn from; so are those without a key."""
    return F.coalesce(F.crc32(key.cast("string").cast("binary")) % 5 == 0, F.lit(True))


def identified_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from four fifths of the labels."""
    docs = documents(spark, data_dir)
    model = train_language_model(docs.where(~held_out(F.col("doc_id"))))
    found = with_language(docs.select("doc_id", "text"), model)
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")
