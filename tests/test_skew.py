"""A skewed feed: one station-day repeated as a third of all rows, one station with most of the rest."""

from __future__ import annotations

import datetime as dt
import random

import pandas as pd

from thermograph import schemas
from thermograph.operators import trends
from thermograph.sources import observations


def skewed_feed(seed: int = 3):
    # Made-up deliveries; station 105 dominates and one of its days is landed over and over.
    rnd = random.Random(seed)
    rows = []
    base = dt.datetime(2025, 1, 1)
    for i in range(3000):
        station = 105 if rnd.random() < 0.7 else rnd.randint(1, 40)
        day = dt.date(1950, 1, 1) + dt.timedelta(days=rnd.randint(0, 30000))
        delivery = rnd.randint(1, 6)
        # Rows equal in station, day and delivery are copies, so the value follows from those three.
        key = random.Random(hash((station, day.toordinal(), delivery)))
        value = None if key.random() < 0.05 else round(key.uniform(-10, 25), 1)
        rows.append((station, day, None, None, value, delivery, base + dt.timedelta(days=delivery // 2)))
    hot = (105, dt.date(2001, 5, 5), 1.0, 0.0, 12.5, 7, base + dt.timedelta(days=10))
    rows += [hot] * 1600
    return rows


def brute_force_current(rows):
    df = pd.DataFrame(rows, columns=[f.name for f in schemas.OBSERVATIONS.fields]).drop_duplicates()
    # Whole rows: the latest delivery's nulls win too.
    df = df.sort_values(["fetched_at", "delivery_id"]).drop_duplicates(["station_id", "date"], keep="last")
    return df


def test_current_readings_on_a_skewed_feed(spark):
    rows = skewed_feed()
    got = observations.current_readings(
        spark.createDataFrame(rows, schemas.OBSERVATIONS).repartition(8)).collect()
    expected = brute_force_current(rows)
    assert len(got) == len(expected)
    want = {(r.station_id, r.date): (r.delivery_id, None if pd.isna(r.tl_mittel) else r.tl_mittel)
            for r in expected.itertuples()}
    assert {(r["station_id"], r["date"]): (r["delivery_id"], r["tl_mittel"]) for r in got} == want


def test_yearly_means_on_a_skewed_feed(spark):
    rows = skewed_feed()
    current = observations.daily_measurements(spark.createDataFrame(rows, schemas.OBSERVATIONS).repartition(8))
    got = {(r["id"], r["year"]): r["tl_mittel"]
           for r in trends.yearly_mean(current.withColumnRenamed("station_id", "id")).collect()}
    expected = brute_force_current(rows).dropna(subset=["tl_mittel"])
    expected["year"] = expected["date"].map(lambda d: d.year)
    want = expected.groupby(["station_id", "year"])["tl_mittel"].mean().to_dict()
    assert got.keys() == want.keys()
    assert all(abs(got[k] - want[k]) < 1e-9 for k in want)
