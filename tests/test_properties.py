"""Properties: partitioning changes nothing, rolling means stay in their frame, series stay aligned."""

from __future__ import annotations

import datetime as dt
import glob
import os

import pyarrow.parquet as pq
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from builders import measurements
from thermograph.operators import reports, trends
from thermograph.plans.store import TrendStore

# Made-up yearly measurements: a few stations, years with gaps, values in sixteenths.
rows_strategy = st.lists(
    st.tuples(st.integers(1, 4), st.integers(1940, 2030), st.integers(1, 12),
              st.one_of(st.none(), st.integers(-160, 480).map(lambda v: v / 16))),
    min_size=1, max_size=60,
)


def to_rows(raw):
    return [(i, dt.date(y, m, 1), t) for i, y, m, t in raw]


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(raw=rows_strategy)
def test_partitioning_changes_nothing(spark, raw):
    df = measurements(spark, to_rows(raw)).dropna(subset=["tl_mittel"])
    yearly_a, summary_a = trends.yearly_stats_and_summary(df.coalesce(1))
    yearly_b, summary_b = trends.yearly_stats_and_summary(df.repartition(7, "date"))
    assert sorted(map(tuple, yearly_a.collect())) == sorted(map(tuple, yearly_b.collect()))
    assert sorted(map(tuple, summary_a.collect())) == sorted(map(tuple, summary_b.collect()))


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(raw=rows_strategy)
def test_rolling_mean_lies_within_its_frame(spark, raw):
    df = measurements(spark, to_rows(raw)).dropna(subset=["tl_mittel"])
    yearly = trends.rolling_mean(trends.yearly_mean(df)).collect()
    by_station = {}
    for r in sorted(yearly, key=lambda r: (r["id"], r["year"])):
        by_station.setdefault(r["id"], []).append(r)
    for series in by_station.values():
        for k, r in enumerate(series):
            frame = [x["tl_mittel"] for x in series[max(0, k - 9):k + 1]]
            assert min(frame) - 0.005 - 1e-9 <= r["rolling_avg_temp_10y"] <= max(frame) + 0.005 + 1e-9


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(raw=rows_strategy)
def test_series_lists_are_aligned_and_ordered(spark, raw):
    df = measurements(spark, to_rows(raw)).dropna(subset=["tl_mittel"])
    combined = trends.yearly_with_summary(df)
    stations = spark.createDataFrame([(i, f"S{i}", 47.0, 13.0) for i in range(1, 5)],
                                     "id int, name string, latitude double, longitude double")
    series = reports.station_series(reports.station_year_view(stations, combined)).collect()
    for r in series:
        assert len(r["labels"]) == len(r["smoothed_data"])
        assert r["labels"] == sorted(r["labels"])


def test_derived_tables_are_stored_sorted_by_station(spark, scratch_dir):
    store = TrendStore(spark, scratch_dir)
    store.ensure_tables()
    rows = [(i, dt.date(y, 1, 1), float(i + y % 7)) for i in range(1, 40) for y in range(1950, 2010, 3)]
    store.append_measurements(measurements(spark, rows).repartition(5))
    store.replace_derived_tables()
    files = sorted(glob.glob(os.path.join(store.path("station_yearly_stats"), "*.parquet")))
    assert files
    ranges = []
    for path in files:
        t = pq.read_table(path).to_pylist()
        keys = [(r["id"], r["year"]) for r in t]
        assert keys == sorted(keys)
        if keys:
            ranges.append((keys[0][0], keys[-1][0]))
    ranges.sort()
    for (lo_a, hi_a), (lo_b, hi_b) in zip(ranges, ranges[1:]):
        assert hi_a <= lo_b
    assert store.table("station_summary").count() == 39
