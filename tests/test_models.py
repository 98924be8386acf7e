"""Learned models: held-out quality against the naive baselines, and role clusters."""

from __future__ import annotations

import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from crease import jobs
from crease.plans import models
from tests.conftest import sf_dir


@pytest.fixture(scope="module")
def deliveries(spark):
    return spark.read.parquet(f"{sf_dir('sf0.01')}/deliveries.parquet")


def test_projection_beats_training_mean(spark, deliveries):
    states = models.ten_over_states(deliveries)
    mean_total = states.where(~models.held_out()).agg(F.avg("actual_total")).first()[0]
    out = models.first_innings_projection(deliveries)
    held = states.where(models.held_out())
    assert out.count() == held.count() > 0
    model_mae, base_mae = out.agg(
        F.avg(F.abs(F.col("predicted_total") - F.col("actual_total"))),
        F.avg(F.abs(F.lit(mean_total) - F.col("actual_total"))),
    ).first()
    assert model_mae < base_mae
    assert out.where(F.pmod("match_id", F.lit(10)) != 0).count() == 0


def test_chase_probability_beats_win_share(spark, deliveries):
    states = models.chase_states(deliveries)
    share = states.where(~models.held_out()).agg(F.avg(F.col("chaser_won").cast("double"))).first()[0]
    out = models.chase_win_probability(deliveries)
    assert out.count() == states.where(models.held_out()).count() > 0
    label = F.col("chaser_won").cast("double")
    model_mse, base_mse, lo, hi = out.agg(
        F.avg((F.col("win_probability") - label) ** 2),
        F.avg((F.lit(share) - label) ** 2),
        F.min("win_probability"),
        F.max("win_probability"),
    ).first()
    assert model_mse < base_mse
    assert 0.0 <= lo <= hi <= 1.0


def test_models_score_while_the_session_watches_metrics(spark, deliveries):
    watched = Observation()
    spark.range(3).observe(watched, F.count("*").alias("n")).collect()
    assert watched.get == {"n": 3}
    assert models.chase_win_probability(deliveries).count() > 0
    assert models.first_innings_projection(deliveries).count() > 0


def test_player_roles_cover_every_player_once(spark):
    out = jobs.player_role_clusters(spark, sf_dir("odd"))
    d = spark.read.parquet(f"{sf_dir('odd')}/deliveries.parquet").where(
        F.col("match_id").isNotNull() & F.col("innings").isNotNull()
    )
    ids = d.select(F.col("batter_id").alias("id")).union(d.select("bowler_id")).where("id is not null").distinct()
    assert out.count() == out.select("player_id").distinct().count() == ids.count()
    roles = {r[0] for r in out.select("role").distinct().collect()}
    assert roles <= {"all-rounder", "spinner", "pace bowler", "top-order batter", "finisher", "middle-order batter"}
