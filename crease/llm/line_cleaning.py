"""Line-first text cleaning.

Every line is judged on its own by rules for punctuation, navigation and
boilerplate. Lines that fail are removed, and a document that loses too much of
its text with them is rejected. All rules are built-in Spark functions, applied
inside each row, so a corpus is cleaned in one pass without a shuffle.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.llm.corpus import SPACES, documents

#: Last characters of a line of prose.
LINE_ENDS = (".", "!", "?", ":", ";", "…", '"', "'", "”", "’", "»", ")", "。", "！", "？", "؟", "۔", "।", "॥", "።", "։", "」", "』")
#: Marks that prose seldom uses: shouted or symbolic punctuation, and the
#: characters that set apart the entries of a menu.
MARKS = r"[!?]{2}|[#*$%&<>]{2}|[|»›•·]"
#: Phrases of page furniture, in lower case.
BOILERPLATE = (
    "all rights reserved",
    "cookie policy",
    "privacy policy",
    "terms of use",
    "terms of service",
    "enable javascript",
    "lorem ipsum",
    "sign up for our",
    "click here to",
    "share this article",
)
#: A word needs this many characters on average; it turns line lengths into word counts.
CHARS_PER_WORD = 8

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50


def _passes(line: Column, plain: Column) -> Column:
    """Whether one line is prose; ``plain`` is the line in lower case."""
    words = F.length(line) / CHARS_PER_WORD
    body = F.rtrim(line)
    punctuated = F.right(body, F.lit(1)).isin(*LINE_ENDS)
    marked = F.regexp_count(line, F.lit(MARKS)) > words / 4 + 1
    furniture = reduce(or_, (F.contains(plain, F.lit(phrase)) for phrase in BOILERPLATE))
    return punctuated & ~marked & ~furniture


def word_statistics(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add a struct ``stats`` of word and repetition counts of each text.

    ``n_words`` and ``word_chars`` count words and their characters,
    ``n_symbols`` counts ``# * $ % & | < >``, ``n_dup_lines`` lines with a word
    that equal an earlier line, and ``n_repeat_words`` words inside three-word
    windows that the text holds twice or more. Null counts as empty text. An existing
    column ``stats`` is replaced.

    Windows are compared by 64-bit hashes, sorted with their positions within the
    row, so long texts cost ``n log n``.
    """
    kept = [F.col(f"`{c}`") for c in docs.columns if c != "stats"]
    whole = F.coalesce(F.col(f"`{text}`"), F.lit(""))
    step = docs.select(
        F.struct(*kept).alias("row"),
        whole.alias("body"),
        F.array_remove(F.split(whole, SPACES), "").alias("words"),
    )
    step = step.select(
        "row",
        F.size("words").alias("n"),
        F.length(F.array_join("words", "")).alias("word_chars"),
        F.regexp_count("body", F.lit(r"[#*$%&|<>]")).alias("n_symbols"),
        F.transform(
            F.filter(F.split("body", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")),
            lambda line: F.xxhash64(line),
        ).alias("lines"),
        F.transform("words", lambda word: F.xxhash64(word)).alias("hashes"),
    )
    hashed = F.expr(
        "sort_array(transform(slice(hashes, 1, greatest(n - 2, 0)), (h, i) -> "
        "struct(xxhash64(h, get(hashes, i + 1), get(hashes, i + 2)) as w, i)))"
    )
    step = step.select("row", "n", "word_chars", "n_symbols", "lines", hashed.alias("windows"))
    step = step.withColumn(
        "repeated",
        F.expr(
            "sort_array(transform(filter(windows, (x, i) -> "
            "x.w <=> get(windows, i - 1).w or x.w <=> get(windows, i + 1).w), x -> x.i))"
        ),
    )
    covered = F.expr(
        "aggregate(transform(repeated, (p, i) -> least(3, coalesce(get(repeated, i + 1) - p, 3))),"
        " 0L, (total, x) -> total + x)"
    )
    return step.select(
        "row.*",
        F.struct(
            F.col("n").cast("long").alias("n_words"),
            F.col("word_chars").cast("long").alias("word_chars"),
            F.col("n_symbols").cast("long").alias("n_symbols"),
            (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
            covered.alias("n_repeat_words"),
        ).alias("stats"),
    )


def clean_lines(docs: DataFrame, text: str = "text", max_loss: float = 0.5) -> DataFrame:
    """Remove lines that are not prose and say which documents survive.

    Adds ``clean_text`` (the passing lines, joined by newlines), ``lost`` (the
    share of characters in removed lines) and ``accepted``: false when more than
    ``max_loss`` of the text went or nothing is left. Blank lines are dropped
    and cost nothing. Null and empty texts become an empty ``clean_text`` that
    is not accepted. Existing columns of those names are replaced.
    """
    whole = F.coalesce(F.col(f"`{text}`"), F.lit(""))
    step = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"),
        F.split(whole, "\n").alias("lines"),
        F.split(F.lower(whole), "\n").alias("plain"),
    )
    passing = F.filter("lines", lambda line, i: (F.length(F.trim(line)) > 0) & _passes(line, F.get("plain", i)))
    step = step.select("row", "lines", F.array_join(passing, "\n").alias("clean_text"))
    size = F.aggregate(
        F.filter("lines", lambda line: F.length(F.trim(line)) > 0),
        F.lit(-1),
        lambda total, line: total + F.length(line) + 1,
    )
    left = F.length("clean_text")
    lost = 1 - F.coalesce(left / F.nullif(size, F.lit(-1)), F.lit(1.0))
    added = ("clean_text", "lost", "accepted")
    step = step.select(
        *[F.col("row")[c].alias(c) for c in docs.columns if c not in added], "clean_text", lost.alias("lost")
    )
    return step.withColumn("accepted", (F.length("clean_text") > 0) & (F.col("lost") <= max_loss))


def cleaned_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents are long, varied and clean enough to train on, and why.

    ``base_failed`` marks documents under 50 words or with over half of their
    words in repeated three-word windows; ``kept`` also needs the line rules.
    """
    docs = documents(spark, data_dir).select("doc_id", "text")
    judged = clean_lines(word_statistics(docs)).select("doc_id", "stats.*", "lost", "accepted")
    failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")
    )
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & F.col("accepted")).alias("kept"), "lost",
    )
