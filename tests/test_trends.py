"""Period means, rolling frames and the detail answer on hand-built measurements."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from builders import measurements
from thermograph.operators import reports, trends

D = dt.date

GOLDEN = [
    # Made-up measurements: every date bound of the two periods, and rounding cases.
    (105, D(1950, 1, 1), 100.0), (105, D(1951, 1, 1), 8.0), (105, D(1969, 1, 1), 9.0),
    (105, D(1970, 1, 1), 100.0), (105, D(1999, 1, 1), 100.0), (105, D(2000, 1, 1), 10.0),
    (105, D(2001, 1, 1), 11.0),
    (2, D(1960, 1, 1), 8.004), (2, D(2010, 1, 1), 9.006),
    (4, D(2005, 1, 1), 5.0), (4, D(2005, 7, 1), 7.0), (4, D(2006, 1, 1), 9.0),
    (5, D(1950, 7, 1), 7.0), (5, D(2010, 1, 1), 7.5),
    (99, D(1960, 1, 1), 1.0), (99, D(2010, 1, 1), 9.0),
]
EXPECTED = {105: (8.5, 10.5, 2.0), 2: (8.0, 9.01, 1.01), 4: (None, 7.0, None), 5: (7.0, 7.5, 0.5),
            99: (1.0, 9.0, 8.0)}


def as_dict(df):
    return {r["id"]: (r["pre1970_temp"], r["post2000_temp"], r["delta_temp"]) for r in df.collect()}


def test_station_summary_golden(spark):
    assert as_dict(trends.station_summary(measurements(spark, GOLDEN))) == EXPECTED


def test_summary_from_yearly_partials_equals_direct_summary(spark):
    _, summary = trends.yearly_stats_and_summary(measurements(spark, GOLDEN))
    assert as_dict(summary) == EXPECTED


def test_rolling_frame_counts_rows_not_years(spark):
    rows = [(1, D(1950 + i, 1, 1), float(i)) for i in range(1, 12)] + [(1, D(1990, 1, 1), 12.0)]
    yearly, _ = trends.yearly_stats_and_summary(measurements(spark, rows))
    got = [r["rolling_avg_temp_10y"] for r in yearly.orderBy("year").collect()]
    assert got == [1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0, 5.5, 6.5, 7.5]


def test_yearly_mean_weighs_measurements(spark):
    yearly = trends.yearly_mean(measurements(spark, GOLDEN)).filter("id = 4").orderBy("year").collect()
    assert [(r["year"], r["tl_mittel"]) for r in yearly] == [(2005, 6.0), (2006, 9.0)]


def view_over(spark, rows, names):
    yearly, summary = trends.yearly_stats_and_summary(measurements(spark, rows))
    st = spark.createDataFrame([(i, n, 47.0, 13.0) for i, n in names.items()],
                               "id int, name string, latitude double, longitude double")
    return reports.station_trend_join(st, summary, yearly)


def test_view_drops_stations_without_a_match(spark):
    view = view_over(spark, GOLDEN, {105: "Default Town", 2: "Alpha", 4: "Ötz", 5: "Zell", 6: "Empty"})
    assert sorted({r["id"] for r in view.collect()}) == [2, 4, 5, 105]


def test_detail_falls_back_and_swaps_only_on_request(spark):
    view = view_over(spark, GOLDEN, {105: "Default Town", 2: "Alpha", 4: "Ötz", 5: "Zell"})
    names = reports.name_index(reports.distinct_stations(view))
    requests = spark.createDataFrame([(1, "Nowhere"), (2, None), (3, "Alpha")], "request_id long, town string")
    resolved = reports.resolve_town(requests, names)
    details = reports.station_details(view)
    answer = {r["request_id"]: r for r in reports.station_detail(resolved, details).collect()}
    nowhere = answer[1]
    assert (nowhere["town"], nowhere["id"]) == ("Nowhere", 105)
    assert (nowhere["pre_industrial"], nowhere["modern_avg"], nowhere["delta"]) == (8.5, 10.5, 2.0)
    assert nowhere["labels"] == [1950, 1951, 1969, 1970, 1999, 2000, 2001]
    assert nowhere["smoothed_data"] == [100.0, 54.0, 39.0, 54.25, 63.4, 54.5, 48.29]
    assert answer[2]["town"] == "Aigen im Ennstal" and answer[2]["id"] == 105
    assert answer[3]["id"] == 2
    legacy = {r["request_id"]: r for r in reports.station_detail(resolved, details, legacy_labels=True).collect()}
    assert (legacy[1]["pre_industrial"], legacy[1]["modern_avg"]) == (10.5, 8.5)


def test_ranking_average_and_directory(spark):
    view = view_over(spark, GOLDEN, {105: "Default Town", 2: "Alpha", 4: "Ötz", 5: "Zell"})
    deltas = reports.distinct_station_deltas(view)
    ranking = reports.warming_ranking(deltas).orderBy("position").collect()
    assert [(r["position"], r["name"], r["delta_temp"]) for r in ranking] == [
        (1, "Default Town", 2.0), (2, "Alpha", 1.01), (3, "Zell", 0.5), (4, "Ötz", None)]
    assert reports.national_average(deltas).first()["national_average"] == 1.17
    directory = reports.town_directory(reports.distinct_stations(view)).orderBy("position").collect()
    assert [r["name"] for r in directory] == ["Alpha", "Default Town", "Zell", "Ötz"]


def test_chart_series_and_json(spark):
    view = view_over(spark, GOLDEN, {105: "Default Town"})
    names = reports.name_index(reports.distinct_stations(view))
    requests = spark.createDataFrame([(1, "Default Town"), (2, "Ghost")], "request_id long, town string")
    detail = reports.station_detail(reports.resolve_town(requests, names), reports.station_details(view))
    series = reports.trend_chart_series(detail)
    assert series.count() == 2 * 3 * 7
    base = series.filter((F.col("request_id") == 1) & (F.col("series") == "baseline_mean")).collect()
    assert {r["value"] for r in base} == {8.5}
    import json
    doc = json.loads(reports.detail_json(detail).filter("request_id = 1").first()["json"])
    assert set(doc) == {"town", "pre_industrial", "modern_avg", "delta", "labels", "smoothed_data"}


def test_one_join_answers_equal_resolve_then_detail(spark):
    view = view_over(spark, GOLDEN, {105: "Default Town", 2: "Alpha", 4: "Ötz", 5: "Zell"})
    names = reports.name_index(reports.distinct_stations(view))
    details = reports.station_details(view)
    # Made-up requests: exact, unknown, omitted, lower-cased and padded names.
    requests = spark.createDataFrame(
        [(1, "Alpha"), (2, "Nowhere"), (3, None), (4, "alpha"), (5, " Zell"), (6, "Default Town"), (7, "Ötz")],
        "request_id long, town string")
    for legacy in (False, True):
        two_step = reports.station_detail(reports.resolve_town(requests, names), details, legacy).collect()
        one_join = reports.answer_requests(requests, names, details, legacy_labels=legacy).collect()
        assert sorted(map(tuple, one_join)) == sorted(map(tuple, two_step))


def test_answers_without_fallback_data_are_null(spark):
    view = view_over(spark, GOLDEN, {2: "Alpha"})
    names = reports.name_index(reports.distinct_stations(view))
    requests = spark.createDataFrame([(1, "Nowhere")], "request_id long, town string")
    row = reports.answer_requests(requests, names, reports.station_details(view)).first()
    assert row["id"] == 105 and row["pre_industrial"] is None and row["labels"] is None
