"""Mix sources to target weights.

Each source gets a share of the mix by weight, but never more than a few times
its own size. The mix takes whole passes over a source first. What is left of its
target is a weighted sample without replacement: every document draws an
exponential key scaled by its quality weight, and documents are taken in key
order until the target is reached.

Sorting a source that holds a third of the corpus would put it into one task.
Instead, the keys are cut into many narrow bins. Summed sizes per bin show the one
bin in which each source's target is reached; bins before it are taken whole, and
only documents inside it are sorted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crease.llm.corpus import SPACES, broadcast_if_small, documents, saved

#: No document is repeated more often than this.
MAX_REPEATS = 3
#: Bins for each doubling of the sampling key. However documents are weighted, a bin
#: then holds less than a thousandth of the documents of one weight.
BINS_PER_DOUBLING = 512
#: Weights of the sources in order of their names, repeating.
WEIGHTS = (1, 2, 3)


def quality_weight(text: Column) -> Column:
    """Between 0.1 and 1: falls with the share of characters that are symbols."""
    symbols = F.regexp_count(text, F.lit(r"[#*$%&|<>!]")) / F.greatest(F.length(text), F.lit(1))
    return F.greatest(F.lit(0.1), 1 - 5 * F.coalesce(symbols, F.lit(0.0)))


def source_targets(sizes: DataFrame, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Share out the total size among sources by weight, with a ceiling for each.

    ``sizes`` has a row per source: ``source``, ``source_size`` and ``weight``.
    Adds ``target``. A source whose share would exceed ``max_repeats`` times its
    size stops there and the excess goes to the others by weight, until none is
    above. In order of ceiling per weight this is one running sum: the sources that
    stop are those whose ceiling lies below the level the rest can reach. The
    table has one row per source, whatever the number of documents.
    """
    ceiling = max_repeats * F.col("source_size")
    order = Window.orderBy(ceiling / F.col("weight"), F.col("source").asc_nulls_last())
    everything = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    stopped = F.coalesce(F.sum(ceiling).over(before), F.lit(0))
    weights = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0))
    level = (F.sum("source_size").over(everything) - stopped) / weights
    first = sizes.select("*", F.when(ceiling / F.col("weight") > level, level).alias("level"))
    # The first source that stays under its ceiling sets the level for all after it.
    final = F.first("level", ignorenulls=True).over(order)
    target = F.least(ceiling.cast("double"), F.coalesce(final * F.col("weight"), ceiling))
    return first.select(*sizes.columns, target.alias("target"))


def sample_mix(
    docs: DataFrame, targets: DataFrame, size: str = "size", quality: str = "quality", key: str = "doc_id",
    seed: int = 42,
) -> DataFrame:
    """Add ``taken``: how many words of each document the mix holds, repeats counted.

    ``docs`` has ``source``, a size, a positive quality weight (missing or other
    values count as 1) and a key. ``targets`` has one row per source with
    ``source``, ``source_size`` and ``target``; both columns are added to the
    result. Existing columns of these names are replaced. Null is a source of its own. The draw depends on the key and the seed
    only, so runs agree; rows that repeat a key draw alike. A source ends within half a
    document of its target.
    """
    row = F.xxhash64(F.lit(seed), F.col(f"`{key}`"))
    # A uniform draw in (0, 1); the exponential key is -log(draw) / quality.
    draw = (F.shiftrightunsigned(row, 12) + 0.5) / F.lit(2.0**52)
    good = F.when(F.col(f"`{quality}`") > 0, F.col(f"`{quality}`")).otherwise(F.lit(1.0))
    docs = docs.drop("source_size", "target", "taken")
    keyed = docs.withColumn("_key", -F.log(draw) / good).withColumn(
        "_bin", F.floor(F.log2("_key") * BINS_PER_DOUBLING)
    )
    whole = F.floor(F.col("target") / F.nullif(F.col("source_size"), F.lit(0)))
    plan = targets.select(
        F.col("source").alias("_source"), "source_size", "target",
        F.coalesce(whole, F.lit(0)).alias("_passes"),
        (F.col("target") - F.coalesce(whole, F.lit(0)) * F.col("source_size")).alias("_rest"),
    )
    bins = keyed.groupBy("source", "_bin").agg(F.sum(size).alias("_filled"))
    running = Window.partitionBy("source").orderBy("_bin")
    bins = bins.withColumn("_before", F.sum("_filled").over(running) - F.col("_filled"))
    last = (
        bins.join(plan, F.col("source").eqNullSafe(F.col("_source")))
        .where(F.col("_before") < F.col("_rest"))
        .groupBy("_source")
        .agg(F.max("_bin").alias("_last"), F.max("_before").alias("_before"))
        .withColumnRenamed("_source", "_cut_source")
    )
    plan = plan.join(last, F.col("_source").eqNullSafe(F.col("_cut_source")), "left").drop("_cut_source")
    plan = broadcast_if_small(plan)
    marked = keyed.join(plan, F.col("source").eqNullSafe(F.col("_source")), "left")
    inside = F.coalesce(F.col("_bin") == F.col("_last"), F.lit(False))
    columns = [*[f"`{c}`" for c in docs.columns], "source_size", "target"]
    sure = marked.where(~inside).select(
        *columns,
        (F.col(size) * (F.col("_passes") + F.coalesce((F.col("_bin") < F.col("_last")).cast("int"), F.lit(0)))).alias("taken"),
    )
    order = Window.partitionBy("_source").orderBy("_key", F.col(f"`{key}`"), size)
    upto = F.sum(size).over(order.rowsBetween(Window.unboundedPreceding, 0)) + F.col("_before")
    extra = (upto - F.col(size) / 2 <= F.col("_rest")).cast("int")
    close = marked.where(inside).select(*columns, (F.col(size) * (F.col("_passes") + extra)).alias("taken"))
    return sure.union(close)


def measured(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``size``, the number of words, and ``quality``; null text has size 0."""
    body = F.coalesce(F.col(f"`{text}`"), F.lit(""))
    words = F.regexp_count(body, F.lit(SPACES.replace("[", "[^")))
    return docs.withColumns({"size": words.cast("long"), "quality": quality_weight(body)})


def source_sizes(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """Size of each source and its weight; sources in code point order, null last."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    cycle = F.array(*[F.lit(w) for w in weights])
    totals = docs.groupBy("source").agg(F.sum("size").alias("source_size"))
    return totals.withColumn("weight", F.get(cycle, place % len(weights)))


def mixed_rows(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """The mix itself: the rows of ``docs``, each as often as it was drawn.

    ``docs`` has ``source``, the text and the key. Texts without words are never drawn.
    """
    whole = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")
    named = docs.select(whole, "source", F.col(f"`{key}`").alias("key"), F.col(f"`{text}`").alias("text"))
    sized = measured(named)
    sizes = saved(source_sizes(sized))
    drawn = sample_mix(sized.drop("text"), source_targets(sizes), key="key").where("taken > 0")
    times = F.array_repeat(F.lit(0), (F.col("taken") / F.col("size")).cast("int"))
    return drawn.select("row", F.explode(times)).select("row.*")


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words a mix weighted by source takes from each document."""
    docs = saved(measured(documents(spark, data_dir).select("doc_id", "source", "text")).drop("text"))
    mix = sample_mix(docs, source_targets(source_sizes(docs)))
    return mix.select("doc_id", "size", "source_size", "target", F.col("taken").cast("long").alias("taken"), "source")
