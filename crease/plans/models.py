"""Learned models over the deliveries: score projection, chase odds and player roles.

Features are built with grouped aggregates and windows partitioned by match
(at most twenty overs per match), so the feature tables grow with matches and
players, not with deliveries. The models are Spark ML estimators trained
across the cluster: linear and logistic regression fit by distributed
gradient steps over partitioned data, k-means by distributed Lloyd rounds.
Matches whose id ends in 0 are held out for evaluation; the rest train.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crease.functions import count_where
from crease.operators.common import frequent_values, sums_with_value
from crease.session import ensure_checkpoint_dir, fresh_dir

SEED = 7
UNKNOWN = "(unknown)"


def held_out() -> Column:
    """Matches kept out of training: those whose id ends in the digit 0."""
    return F.pmod(F.col("match_id"), F.lit(10)) == 0


def _features(df: DataFrame) -> DataFrame:
    """Materialise a feature table once, so the several passes of fitting do
    not recompute it from the deliveries; written to the shared checkpoint
    folder, it survives the loss of an executor."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def _empty(df: DataFrame) -> bool:
    return df.limit(1).count() == 0


def _stored(model: PipelineModel, spark: SparkSession) -> PipelineModel:
    """The model as read back from the shared folder.

    A model fresh from training carries its training summary, and through it the session,
    which cannot be sent to tasks once the session watches any query's metrics.
    """
    path = fresh_dir(spark, "model")
    model.write().save(path)
    return PipelineModel.load(path)


def _category(name: str) -> Column:
    return F.coalesce(F.col(name), F.lit(UNKNOWN)).alias(name)


def _encoded(columns: list[str]) -> list:
    """String indexers and one-hot encoders; unseen values get a bucket of their own."""
    stages = []
    for c in columns:
        stages.append(StringIndexer(inputCol=c, outputCol=f"{c}_ix", handleInvalid="keep"))
        stages.append(OneHotEncoder(inputCol=f"{c}_ix", outputCol=f"{c}_vec", handleInvalid="keep"))
    return stages


# First-innings projection.
def ten_over_states(d: DataFrame) -> DataFrame:
    """Per first innings: score after ten overs, final total, venue and competition.

    Innings with a missing run value or no ball in over 9 are left out.
    """
    first = d.where((F.col("innings") == 1) & F.col("match_id").isNotNull())
    early = F.col("over").between(0, 9)
    sums = {
        "runs_at_10": F.sum(F.when(early, F.col("runs_total"))),
        "wickets_at_10": count_where(early & F.col("wicket_kind").isNotNull()),
        "actual_total": F.sum("runs_total"),
        "null_runs": count_where(F.col("runs_total").isNull()),
        "over_9_rows": count_where(F.col("over") == 9),
    }
    # Summed up by the text columns first, so that text is compared among a few rows a match.
    return (
        first.groupBy("match_id", "venue", "competition").agg(*[a.alias(name) for name, a in sums.items()])
        .groupBy("match_id")
        .agg(*[F.sum(name).alias(name) for name in sums], F.min("venue").alias("venue"), F.min("competition").alias("competition"))
        .where((F.col("null_runs") == 0) & (F.col("over_9_rows") > 0))
        .select(
            "match_id",
            F.coalesce(F.col("runs_at_10"), F.lit(0)).cast("bigint").alias("runs_at_10"),
            "wickets_at_10",
            "actual_total",
            _category("venue"),
            _category("competition"),
        )
    )


def first_innings_projection(d: DataFrame) -> DataFrame:
    """Projected first-innings totals of the held-out matches.

    A linear model of the final total on runs and wickets after ten overs
    plus one-hot venue and competition, trained on the other matches.
    """
    states = _features(ten_over_states(d))
    train = states.where(~held_out())
    if _empty(train):
        # Nothing to learn from: every held-out projection is unknown.
        return states.where(held_out()).select(
            "match_id", "runs_at_10", "wickets_at_10", "actual_total",
            F.lit(None).cast("double").alias("predicted_total"),
        )
    model = Pipeline(
        stages=[
            *_encoded(["venue", "competition"]),
            VectorAssembler(
                inputCols=["runs_at_10", "wickets_at_10", "venue_vec", "competition_vec"],
                outputCol="features",
            ),
            LinearRegression(
                featuresCol="features", labelCol="actual_total", regParam=0.1, elasticNetParam=0.0
            ),
        ]
    ).fit(train.withColumn("actual_total", F.col("actual_total").cast("double")))
    return _stored(model, d.sparkSession).transform(states.where(held_out())).select(
        "match_id",
        "runs_at_10",
        "wickets_at_10",
        "actual_total",
        F.col("prediction").alias("predicted_total"),
    )


# Chase win probability.
def chase_states(d: DataFrame) -> DataFrame:
    """The chase's state at the end of every over of innings 2, with its outcome."""
    keyed = d.where(F.col("match_id").isNotNull())
    targets = (
        keyed.where(F.col("innings") == 1)
        .groupBy("match_id")
        .agg((F.coalesce(F.sum("runs_total"), F.lit(0)) + 1).cast("bigint").alias("target"))
    )
    chase = keyed.where(F.col("innings") == 2)
    # Teams are spelled differently on a few rows; the most frequent spelling counts.
    winner, chaser = frequent_values(keyed, ["match_id"], "match_won_by"), sums_with_value(chase, ["match_id"], "batting_team", {})
    chaser_won = F.coalesce(F.col("match_won_by") == F.col("batting_team"), F.lit(False))
    outcome = winner.join(chaser, "match_id").select("match_id", chaser_won.alias("chaser_won"))
    overs = chase.where(F.col("over").isNotNull()).groupBy("match_id", "over").agg(
        F.coalesce(F.sum("runs_total"), F.lit(0)).alias("runs"),
        count_where(F.col("wicket_kind").isNotNull()).alias("wickets"),
        F.coalesce(F.sum("valid_ball"), F.lit(0)).alias("balls"),
    )
    so_far = Window.partitionBy("match_id").orderBy("over").rowsBetween(Window.unboundedPreceding, 0)
    with_target = overs.join(outcome, "match_id").join(targets, "match_id", "left").withColumn(
        "target", F.coalesce(F.col("target"), F.lit(1).cast("bigint"))
    )
    return with_target.select(
        "match_id",
        F.col("over").cast("int").alias("over"),
        (F.col("target") - F.sum("runs").over(so_far)).cast("bigint").alias("runs_needed"),
        (F.lit(10) - F.sum("wickets").over(so_far)).cast("bigint").alias("wickets_left"),
        (F.lit(120) - F.sum("balls").over(so_far)).cast("bigint").alias("balls_left"),
        "chaser_won",
    )


def chase_win_probability(d: DataFrame) -> DataFrame:
    """Chaser's win probability after every over of the held-out chases.

    A logistic model on runs needed, wickets and balls left and the required
    rate, trained on the other matches' overs.
    """
    states = _features(
        chase_states(d).withColumn(
            "required_rate",
            F.col("runs_needed") * 6.0 / F.greatest(F.col("balls_left"), F.lit(1)).cast("double"),
        )
    )
    train = states.where(~held_out())
    if _empty(train):
        # Nothing to learn from: every held-out probability is unknown.
        return states.where(held_out()).select(
            "match_id", "over", "runs_needed", "wickets_left", "balls_left", "chaser_won",
            F.lit(None).cast("double").alias("win_probability"),
        )
    model = Pipeline(
        stages=[
            VectorAssembler(
                inputCols=["runs_needed", "wickets_left", "balls_left", "required_rate"],
                outputCol="features",
            ),
            LogisticRegression(featuresCol="features", labelCol="label", regParam=0.01),
        ]
    ).fit(train.withColumn("label", F.col("chaser_won").cast("double")))
    return _stored(model, d.sparkSession).transform(states.where(held_out())).select(
        "match_id",
        "over",
        "runs_needed",
        "wickets_left",
        "balls_left",
        "chaser_won",
        vector_to_array("probability")[1].alias("win_probability"),
    )


# Player roles.
# Words in a bowling style that mark a spinner.
SPIN_WORDS = ("spin", "break", "googly", "orthodox", "slow")

ROLE_SCHEMA = (
    "player_id bigint, known_as string, cluster int, role string, bat_runs bigint, "
    "bat_balls bigint, bat_strike_rate double, entry_position double, bowl_balls bigint, "
    "economy double, spinner boolean"
)

PROFILE_FEATURES = (
    "bat_balls",
    "bat_strike_rate",
    "entry_position",
    "death_share",
    "bowl_balls",
    "economy",
    "wickets_per_ball",
    "spinner",
)


def player_profiles(d: DataFrame, players: DataFrame) -> DataFrame:
    """Batting and bowling profile of every player id in the deliveries.

    Entry position is the mean order in which the batter first appeared in
    their innings (1 and 2 for the openers); death share is the part of their
    runs made in overs 16 to 19.
    """
    keyed = d.where(F.col("match_id").isNotNull() & F.col("innings").isNotNull())
    first_seen = (
        keyed.select("match_id", "innings", "ball_ts", F.col("batter_id").alias("player_id"))
        .union(keyed.select("match_id", "innings", "ball_ts", F.col("non_striker_id")))
        .where(F.col("player_id").isNotNull())
        .groupBy("match_id", "innings", "player_id")
        .agg(F.min("ball_ts").alias("first_ts"))
    )
    order = Window.partitionBy("match_id", "innings").orderBy("first_ts", "player_id")
    entry = (
        first_seen.withColumn("position", F.row_number().over(order))
        .groupBy("player_id")
        .agg(F.avg("position").alias("entry_position"), F.count(F.lit(1)).alias("innings_batted"))
    )
    batting = (
        keyed.where(F.col("batter_id").isNotNull())
        .groupBy(F.col("batter_id").alias("player_id"))
        .agg(
            F.coalesce(F.sum("runs_batter"), F.lit(0)).alias("bat_runs"),
            F.coalesce(F.sum("balls_faced"), F.lit(0)).alias("bat_balls"),
            F.coalesce(F.sum(F.when(F.col("over") >= 16, F.col("runs_batter"))), F.lit(0)).alias("death_runs"),
        )
    )
    bowling = (
        keyed.where(F.col("bowler_id").isNotNull())
        .groupBy(F.col("bowler_id").alias("player_id"))
        .agg(
            F.coalesce(F.sum("valid_ball"), F.lit(0)).alias("bowl_balls"),
            F.coalesce(F.sum("runs_bowler"), F.lit(0)).alias("bowl_runs"),
            count_where(F.col("wicket_kind").isNotNull()).alias("bowl_wickets"),
        )
    )
    spin = F.lit(False)
    for w in SPIN_WORDS:
        spin = spin | F.lower(F.col("bowling_style")).contains(w)
    register = players.select(
        "player_id",
        "known_as",
        F.coalesce(spin, F.lit(False)).cast("double").alias("spinner"),
    )
    ids = batting.select("player_id").union(bowling.select("player_id")).distinct()
    p = (
        ids.join(batting, "player_id", "left")
        .join(entry, "player_id", "left")
        .join(bowling, "player_id", "left")
        .join(register, "player_id", "left")
        .fillna(0, ["bat_runs", "bat_balls", "death_runs", "bowl_balls", "bowl_runs", "bowl_wickets", "spinner"])
    )

    def per(num: str, den: str, scale: float = 1.0) -> Column:
        return F.when(F.col(den) > 0, F.col(num) * scale / F.col(den)).otherwise(F.lit(0.0))

    return p.select(
        "player_id",
        "known_as",
        F.col("bat_runs").cast("bigint").alias("bat_runs"),
        F.col("bat_balls").cast("double").alias("bat_balls"),
        per("bat_runs", "bat_balls", 100.0).alias("bat_strike_rate"),
        F.coalesce(F.col("entry_position"), F.lit(12.0)).alias("entry_position"),
        per("death_runs", "bat_runs").alias("death_share"),
        F.col("bowl_balls").cast("double").alias("bowl_balls"),
        per("bowl_runs", "bowl_balls", 6.0).alias("economy"),
        per("bowl_wickets", "bowl_balls").alias("wickets_per_ball"),
        "spinner",
    )


def name_role(c: dict) -> str:
    """A role name for a cluster centre given in original feature units."""
    bats = c["bat_balls"] >= 0.5 * max(c["bowl_balls"], 1.0)
    bowls = c["bowl_balls"] >= 0.5 * max(c["bat_balls"], 1.0)
    if bats and bowls:
        return "all-rounder"
    if bowls:
        return "spinner" if c["spinner"] >= 0.5 else "pace bowler"
    if c["entry_position"] <= 3.0:
        return "top-order batter"
    if c["death_share"] >= 0.4 or c["entry_position"] >= 6.0:
        return "finisher"
    return "middle-order batter"


def player_role_clusters(d: DataFrame, players: DataFrame, k: int = 6) -> DataFrame:
    """Players clustered by k-means on standardised profiles, each cluster named.

    The cluster centres (``k`` rows) are averaged back in original units and
    named by :func:`name_role`; only those few centre rows reach the driver.
    """
    profiles = _features(player_profiles(d, players))
    if _empty(profiles):
        return d.sparkSession.createDataFrame([], ROLE_SCHEMA)
    model = Pipeline(
        stages=[
            VectorAssembler(inputCols=list(PROFILE_FEATURES), outputCol="raw"),
            StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
            KMeans(featuresCol="features", k=k, seed=SEED, predictionCol="cluster"),
        ]
    ).fit(profiles)
    clustered = model.transform(profiles).drop("raw", "features")
    centres = clustered.groupBy("cluster").agg(*[F.avg(c).alias(c) for c in PROFILE_FEATURES])
    names = [(r["cluster"], name_role(r.asDict())) for r in centres.collect()]
    spark = d.sparkSession
    roles = spark.createDataFrame(names, "cluster int, role string")
    return clustered.join(F.broadcast(roles), "cluster").select(
        "player_id",
        "known_as",
        F.col("cluster").cast("int").alias("cluster"),
        "role",
        "bat_runs",
        F.col("bat_balls").cast("bigint").alias("bat_balls"),
        F.round("bat_strike_rate", 2).alias("bat_strike_rate"),
        F.round("entry_position", 2).alias("entry_position"),
        F.col("bowl_balls").cast("bigint").alias("bowl_balls"),
        F.round("economy", 2).alias("economy"),
        F.col("spinner") > 0.5,
    ).withColumnRenamed("(spinner > 0.5)", "spinner")
