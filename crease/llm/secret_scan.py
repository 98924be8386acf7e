"""Find leaked credentials in text.

Three patterns catch credentials with a known shape. Others are random strings
without any marker, which a pair of character Markov models tells from ordinary
identifiers: each token's characters are scored under both models, and a token
whose log-likelihood ratio is high enough is a secret. Everything runs as
built-in Spark functions.
"""

from __future__ import annotations

import math
from collections import Counter

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.llm.corpus import SPACES, documents

#: An assignment to a credential's name; the second group is its value.
ASSIGNED = (
    r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
#: Kinds of patterned secrets with their expression, in order of precedence.
PATTERNS = {"assign": ASSIGNED, "access": r"AKIA[A-Z0-9]{16,}", "hex": r"[0-9a-f]{24,}"}
MIN_ASSIGNED = 6
#: Every kind of secret; the last is what only the Markov models find.
KINDS = (*PATTERNS, "random")

#: Characters the Markov models know; any other counts as one further symbol.
ALPHABET = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789+/_=-"
SYMBOLS = len(ALPHABET) + 1
#: Strings that are scored: long runs of the characters of keys and digests.
TOKEN = r"[A-Za-z0-9+/_=-]{20,}"
#: A token counts as random from this log-likelihood ratio on, per pair of characters.
MIN_RATIO = 1.6
#: Observations that a character's overall frequency counts for in each pair's estimate.
PRIOR_WEIGHT = 20
#: Documents whose words teach the models, at most, give or take the sampling error.
TRAINING_DOCUMENTS = 2_000


#: Code point offsets, the kind's place in ``KINDS`` and the matched string.
SPANS = "array<struct<start:int,kind:int,end:int,hit:string>>"


def _spans(text: Column, pattern: str, kind: int) -> Column:
    """All matches of ``pattern`` as structs of start, kind, end and the matched string.

    Offsets count code points. Splitting by the same pattern gives the text
    between the matches, so the lengths of both lists give every offset.
    """
    start = F.struct(F.lit(0).alias("at"), F.array().cast(SPANS).alias("out"))
    gaps, hits = F.split(text, pattern), F.regexp_extract_all(text, F.lit(pattern), F.lit(0))

    def add(acc: Column, pair: Column) -> Column:
        begin = acc["at"] + F.length(pair["gap"])
        end = begin + F.length(pair["hit"])
        span = F.struct(
            begin.alias("start"), F.lit(kind).alias("kind"), end.alias("end"), pair["hit"].alias("hit")
        )
        return F.struct(end.alias("at"), F.concat(acc["out"], F.array(span)).alias("out"))

    pairs = F.zip_with(
        F.slice(gaps, 1, F.size(hits)), hits, lambda gap, hit: F.struct(gap.alias("gap"), hit.alias("hit"))
    )
    return F.when(text.rlike(pattern), F.aggregate(pairs, start, add)["out"]).otherwise(start["out"])


def patterned_spans(text: Column) -> Column:
    """Spans of the three patterns; assigned values under six characters are dropped."""
    found = []
    for i, (kind, pattern) in enumerate(PATTERNS.items()):
        spans = _spans(text, pattern, i)
        if kind == "assign":
            spans = F.filter(
                spans, lambda s: F.length(F.regexp_extract(s["hit"], ASSIGNED, 2)) >= MIN_ASSIGNED
            )
        found.append(spans)
    return F.array_sort(F.concat(*found))


def _symbol(char: Column) -> Column:
    """Place of a character in the alphabet; the last place is any other character."""
    place = F.instr(F.lit(ALPHABET), char)
    return F.when(place > 0, place - 1).otherwise(F.lit(SYMBOLS - 1))


def train_ratio_table(samples: DataFrame) -> list[float]:
    """Log-likelihood ratio of every pair of characters, random against ordinary.

    ``samples`` holds ``token`` and ``random`` (boolean). Both models are
    first-order Markov chains, smoothed by how often each character occurs at all. The result has one number
    for each ordered pair of symbols, so its size does not depend on the data.
    Null tokens and labels are ignored; without samples every ratio is 0.
    """
    pairs = (
        samples.where(F.col("random").isNotNull())
        .select("random", F.explode(F.sequence(F.lit(1), F.length("token") - 1)).alias("i"), "token")
        .where(F.col("i") < F.length("token"))
        .select(
            "random",
            _symbol(F.expr("substring(token, i, 1)")).alias("a"),
            _symbol(F.expr("substring(token, i + 1, 1)")).alias("b"),
        )
    )
    counts = pairs.groupBy("random", "a", "b").count()
    seen = {(r["random"], r["a"], r["b"]): r["count"] for r in counts.collect()}
    return _ratios(seen)


def _ratios(seen: dict[tuple[bool, int, int], int]) -> list[float]:
    """Ratios from pair counts; rare pairs lean on how common the second character is."""
    places = range(SYMBOLS)
    after, follows = Counter(), Counter()
    for (label, a, b), n in seen.items():
        after[label, a] += n
        follows[label, b] += n

    def log_p(label: bool, a: int, b: int) -> float:
        total = sum(follows[label, c] for c in places)
        prior = (follows[label, b] + 1) / (total + SYMBOLS)
        return math.log((seen.get((label, a, b), 0) + PRIOR_WEIGHT * prior) / (after[label, a] + PRIOR_WEIGHT))

    return [log_p(True, a, b) - log_p(False, a, b) for a in places for b in places]


def randomness(token: Column, ratios: list[float]) -> Column:
    """Log-likelihood ratio of a token, per pair of characters: above 0 it looks random, below 0 ordinary."""
    table = F.split(F.lit(",".join(f"{x:.4f}" for x in ratios)), ",").cast("array<double>")
    codes = F.transform(F.split(token, ""), _symbol)
    steps = F.zip_with(
        F.slice(codes, 1, F.size(codes) - 1),
        F.slice(codes, 2, F.size(codes) - 1),
        lambda a, b: F.get(table, a * SYMBOLS + b),
    )
    total = F.aggregate(steps, F.lit(0.0), lambda total, x: total + x)
    return F.when(F.length(token) > 1, total / (F.length(token) - 1)).otherwise(0.0)


def labelled_tokens(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Training tokens from a bounded sample of documents, chosen by a hash of their key.

    Ordinary tokens are the documents' words once patterned secrets are cut out, and what
    people build from words: names in code, constants, paths and addresses with dates, and
    also numbers that are public by nature, UUIDs. Random tokens are digests of the same texts in base 64.
    """
    share = max(1, docs.count() // TRAINING_DOCUMENTS)
    body = F.coalesce(F.col(f"`{text}`"), F.lit(""))
    sample = docs.where(F.pmod(F.xxhash64(F.col(f"`{key}`")), F.lit(share)) == 0).select(body.alias("body"))
    rows = sample.select("body", F.regexp_replace("body", "|".join(PATTERNS.values()), " ").alias("plain"))
    phrases = F.regexp_extract_all("plain", F.lit("[A-Za-z]{2,}(?:[^A-Za-z]+[A-Za-z]{2,}){3}"), F.lit(0))
    names = rows.select(F.posexplode(phrases).alias("place", "phrase")).select(_identifier("phrase", "place").alias("token"))
    digest = F.sha2("body", 256)
    uuid = F.regexp_replace(F.substring(digest, 1, 32), "(.{8})(.{4})(.{4})(.{4})(.{12})", "$1-$2-$3-$4-$5")
    ordinary = rows.select(F.explode(F.concat(F.split("plain", SPACES), F.array(uuid, F.upper(uuid)))).alias("token")).union(names)
    made = F.array(*[F.base64(F.unhex(F.sha2(F.concat(digest, F.lit(str(i))), 512))) for i in range(4)])
    return ordinary.withColumn("random", F.lit(False)).union(rows.select(F.explode(made), F.lit(True)))


def _identifier(phrase: str, place: str) -> Column:
    """A few neighbouring words as a name in code, a constant, a path or an address, in turn."""
    words = F.regexp_replace(F.lower(phrase), "[^a-z]+", "_")
    name = F.replace(F.initcap(F.replace(words, F.lit("_"), F.lit(" "))), F.lit(" "))
    number = F.col(place)
    dated = F.concat_ws("/", F.lit(""), 1990 + number % 40, F.lpad((number % 12 + 1).cast("string"), 2, "0"), F.replace(words, F.lit("_"), F.lit("-")))
    styles = [words, F.upper(words), name, F.concat(F.lower(F.left(name, F.lit(1))), F.substring(name, 2, 1000)), F.replace(words, F.lit("_"), F.lit("/"))]
    chosen = dated
    for i, style in enumerate(styles):
        chosen = F.when(number % (len(styles) + 1) == i, style).otherwise(chosen)
    return chosen


def find_secrets(docs: DataFrame, ratios: list[float], text: str = "text") -> DataFrame:
    """Add ``secrets``: spans of start, kind, end and matched string, in order.

    ``kind`` is a place in :data:`KINDS`. Random strings are reported only where
    no patterned span overlaps them. Null and empty texts have no spans. An
    existing column ``secrets`` is replaced.
    """
    body = F.coalesce(F.col(f"`{text}`"), F.lit(""))
    base = docs.withColumn("secrets", patterned_spans(body))

    def unmarked(span: Column) -> Column:
        return ~F.exists("secrets", lambda s: (s["start"] < span["end"]) & (span["start"] < s["end"]))

    tokens = _spans(body, TOKEN, len(PATTERNS))
    more = F.filter(tokens, lambda s: unmarked(s) & (randomness(s["hit"], ratios) >= MIN_RATIO))
    return base.withColumn("secrets", F.array_sort(F.concat("secrets", more)))


def redact_secrets(docs: DataFrame, text: str = "text", mask: str = "[secret]") -> DataFrame:
    """Replace every span of ``secrets`` in the text by ``mask``; overlapping spans get one."""
    body = F.col(f"`{text}`")
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def cut(acc: Column, span: Column) -> Column:
        gap = F.substring(body, acc["at"] + 1, span["start"] - acc["at"])
        out = F.when(span["start"] >= acc["at"], F.concat(acc["out"], gap, F.lit(mask))).otherwise(acc["out"])
        return F.struct(F.greatest(acc["at"], span["end"]).alias("at"), out.alias("out"))

    def join(acc: Column) -> Column:
        return F.concat(acc["out"], F.substring(body, acc["at"] + 1, F.length(body)))

    masked = F.aggregate("secrets", start, cut, join)
    return docs.withColumn(text, F.when(F.size("secrets") > 0, masked).otherwise(body))


def _listed(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ","
    )


def scanned_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many secrets of each kind every document holds, and where they are."""
    docs = documents(spark, data_dir).select("doc_id", "text")
    found = find_secrets(docs, train_ratio_table(labelled_tokens(docs)))

    def count(kind: int) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")

    patterned = F.filter("secrets", lambda s: s["kind"] < len(PATTERNS))
    return found.select("doc_id", "secrets").select(
        "doc_id",
        *[count(i).alias(f"n_{kind}") for i, kind in enumerate(PATTERNS)],
        F.sha2(_listed(patterned), 256).alias("base_sha256"),
        _listed(F.col("secrets")).alias("spans"),
        count(len(PATTERNS)).alias("n_random"),
    )
