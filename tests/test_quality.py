"""Data-quality reports and the approximate station count."""

from __future__ import annotations

import datetime as dt
import os

from thermograph import schemas
from thermograph.operators import quality
from thermograph.plans import jobs

D = dt.date
T = dt.datetime


def observations(spark, rows):
    return spark.createDataFrame(rows, schemas.OBSERVATIONS)


def test_revisions_per_delivery(spark):
    # Made-up deliveries: 20 re-sends day 1 with a new mean, 21 re-sends it unchanged, 22 arrives late.
    rows = [
        (1, D(2020, 1, 1), 5.0, 1.0, 3.0, 10, T(2025, 1, 1)),
        (1, D(2020, 1, 2), 5.0, 1.0, 4.0, 10, T(2025, 1, 1)),
        (1, D(2020, 1, 1), 5.0, 1.0, 3.5, 20, T(2025, 2, 1)),
        (1, D(2020, 1, 1), 5.0, 1.0, 3.5, 20, T(2025, 2, 1)),
        (1, D(2020, 1, 1), 5.0, 1.0, 3.5, 21, T(2025, 3, 1)),
        (1, D(2020, 1, 2), 5.0, 1.0, float("nan"), 22, T(2024, 12, 1)),
    ]
    report = {r["delivery_id"]: r for r in quality.delivery_revision_report(observations(spark, rows)).collect()}
    assert (report[10]["days"], report[10]["new_days"], report[10]["revised_days"]) == (2, 1, 1)
    assert report[10]["won_days"] == 1 and report[10]["mean_abs_revision"] is None
    assert (report[20]["days"], report[20]["revised_days"], report[20]["mean_abs_revision"]) == (1, 1, 0.5)
    assert (report[21]["revised_days"], report[21]["won_days"]) == (0, 1)
    assert (report[22]["new_days"], report[22]["won_days"]) == (1, 0)


def test_station_quality_counts(spark):
    rows = [
        (7, D(2020, 1, 1), None, None, float("nan"), 1, T(2025, 1, 1)),
        (7, D(2020, 1, 1), None, None, 2.0, 2, T(2025, 2, 1)),
        (7, D(2020, 1, 2), None, None, None, 1, T(2025, 1, 1)),
    ]
    q = quality.station_data_quality(observations(spark, rows)).first()
    assert (q["rows"], q["nan_rows"], q["days"], q["missing_mean_days"], q["redelivered_days"]) == (3, 1, 2, 1, 1)
    assert q["missing_share"] == 0.5


def test_approximate_station_count_is_within_five_percent(spark, data_root):
    for name in ("sf0.001", "odd"):
        data_dir = os.path.join(data_root, name)
        exact = jobs.loaded_station_ids(spark, data_dir).count()
        estimate = jobs.approx_loaded_station_count(spark, data_dir).first()["loaded_stations"]
        assert abs(estimate - exact) <= 0.05 * exact
