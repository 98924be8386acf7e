"""Small composite operators used across the analytics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crease.session import ensure_checkpoint_dir

#: Rows that a table may have to be sent whole to every task.
BROADCAST_ROWS = 3_000_000


def latest_per_key(df: DataFrame, key: str, order_col: str, columns=None) -> DataFrame:
    """For every ``key``, the row with the highest ``order_col``.

    Expressed as ``max_by`` over a struct of the row, an aggregate Spark runs
    partially before the shuffle, so a key with many versions sends one row
    per task. Tasks sort their rows by key for it. With ``columns`` only
    those (plus the key and the order column) enter the struct, so the scan
    reads only them; Spark does not prune fields inside the struct by itself.
    """
    if columns is None:
        cols = df.columns
    else:
        cols = list(dict.fromkeys([key, order_col, *columns]))
    return (
        df.groupBy(key)
        .agg(F.max_by(F.struct(*cols), F.col(order_col)).alias("_row"))
        .select(*[F.col("_row")[c].alias(c) for c in cols])
    )


def distinct_rows(df: DataFrame) -> DataFrame:
    """Rows that are equal in every column (NULL equal to NULL) become one.

    Equal rows have equal hashes, so only rows whose hash occurs again are shuffled and
    compared; all others stay where they are. If very many repeat, all rows are shuffled.
    """
    ensure_checkpoint_dir(df.sparkSession)
    hashed = df.withColumn("_hash", F.xxhash64(*[F.col(f"`{c}`") for c in df.columns]))
    counts = hashed.select("_hash").repartition("_hash").groupBy("_hash").count()
    again = counts.where("count > 1").select("_hash").checkpoint(eager=True)
    if again.count() > BROADCAST_ROWS:
        return df.distinct()
    once = hashed.join(F.broadcast(again), "_hash", "left_anti").drop("_hash")
    return once.union(hashed.join(F.broadcast(again), "_hash", "left_semi").drop("_hash").distinct())


def frequent_values(df: DataFrame, keys: list[str], column: str) -> DataFrame:
    """For every key, the non-NULL value of a text column seen on most rows; ties go to the smallest.

    Values are counted first, which needs no sort; only the counts are then compared.
    """
    counts = df.where(F.col(column).isNotNull()).groupBy(*keys, column).agg(F.count("*").alias("_n"))
    return counts.groupBy(*keys).agg(_most_frequent(column))


def _most_frequent(column: str) -> Column:
    value = F.when(F.col(column).isNotNull(), F.struct(-F.col("_n"), F.col(column).alias("value")))
    return F.min(value)["value"].alias(column)


def sums_with_value(df: DataFrame, keys: list[str], column: str, sums: dict[str, Column]) -> DataFrame:
    """Sums and counts by key, with the most frequent value of a text column.

    The rows are first summed up by key and value, so that text is compared only among the
    few values of a key. ``sums`` has aggregates that add up, by name.
    """
    by_value = df.groupBy(*keys, column).agg(F.count("*").alias("_n"), *[a.alias(name) for name, a in sums.items()])
    return by_value.groupBy(*keys).agg(_most_frequent(column), *[F.sum(name).alias(name) for name in sums])


def share_within(count_col: str, *partition_cols: str) -> Column:
    """``count / sum(count)`` within a partition of already aggregated rows."""
    total = F.sum(count_col).over(Window.partitionBy(*partition_cols))
    return F.try_divide(F.col(count_col).cast("double"), total.cast("double"))


def delay_seconds(later: str, earlier: str) -> Column:
    """Whole seconds from ``earlier`` to ``later``, rounded down (may be negative)."""
    micros = F.unix_micros(F.col(later)) - F.unix_micros(F.col(earlier))
    whole = micros - F.pmod(micros, F.lit(1_000_000))
    return (whole / F.lit(1_000_000)).cast("bigint")


def is_late(max_delay_hours: float = 6.0) -> Column:
    """A delivery row arrived more than ``max_delay_hours`` after its ball."""
    micros = F.unix_micros(F.col("ingested_at")) - F.unix_micros(F.col("ball_ts"))
    return micros > F.lit(int(max_delay_hours * 3600 * 1_000_000))


def two_sides(*cols: str) -> Column:
    """Explode a row into one row per listed column value (``team1``, ``team2``)."""
    return F.explode(F.array(*[F.col(c) for c in cols]))
