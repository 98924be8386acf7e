"""Publishing the reports, reading them back by name and building the dashboard data."""

from __future__ import annotations

import os

import pytest

from crease.plans import publish, quality, views
from tests.conftest import rows_of, sf_dir


@pytest.fixture(scope="module")
def odd(spark):
    return spark.read.parquet(os.path.join(sf_dir("odd"), "deliveries.parquet"))


@pytest.fixture(scope="module")
def published(spark, odd, tmp_path_factory):
    location = str(tmp_path_factory.mktemp("reports"))
    manifest = dict(rows_of(publish.publish_reports(odd, location)))
    return location, manifest


@pytest.mark.parametrize("n", [4, 51])
def test_top_n_outside_bounds_is_rejected(spark, published, n):
    location, _ = published
    with pytest.raises(ValueError):
        publish.refresh_dashboard(spark, location, n_batters=n)
    with pytest.raises(ValueError):
        views.check_top_n(n)


def test_quarantine_holds_exactly_the_failing_rows(spark, odd, scratch):
    location = os.path.join(scratch, "quarantine")
    counts = dict(rows_of(quality.quarantine_and_count(odd, location)))
    assert counts == dict(rows_of(quality.delivery_quality_checks(odd)))
    kept = spark.read.parquet(location)
    flagged = quality.flag_rule_breaks(odd)
    assert kept.count() == flagged.where("size(failed_rules) > 0").count()
    assert kept.where("size(failed_rules) = 0").count() == 0
