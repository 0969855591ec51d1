"""The physical plans keep the properties the jobs rely on at scale."""

from __future__ import annotations

import os
import re

from thermograph.plans import jobs
from thermograph.operators import reports
from thermograph.sources import observations, tables


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_current_readings_combine_before_the_shuffle(spark, data_root):
    plan = plan_of(observations.current_readings(tables.observations(spark, os.path.join(data_root, "sf0.001"))))
    exchange = plan.index("Exchange hashpartitioning(station_id")
    assert "partial_max" in plan[exchange:], "no map-side combine below the shuffle"


def test_the_view_aggregates_the_daily_feed_once(spark, data_root):
    plan = plan_of(jobs.station_view(spark, os.path.join(data_root, "sf0.001")))
    assert len(re.findall(r"Exchange hashpartitioning\(station_id#\d+L, date#\d+", plan)) == 1
    assert plan.count("observations.parquet") == 1


def test_a_station_slice_reads_only_that_station(spark, data_root):
    plan = plan_of(jobs.station_slice(spark, os.path.join(data_root, "sf0.001"), 105))
    scan = [line for line in plan.splitlines() if "observations.parquet" in line]
    assert scan and "EqualTo(station_id,105)" in scan[0]


def test_requests_are_shuffled_once_and_the_fallback_is_broadcast(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    view = jobs.station_view(spark, data_dir)
    names = reports.name_index(reports.distinct_stations(view))
    answers = reports.answer_requests(tables.town_requests(spark, data_dir), names, reports.station_details(view))
    plan = plan_of(answers)
    assert len(re.findall(r"Exchange hashpartitioning\(town#", plan)) <= 1
    assert "BroadcastHashJoin" in plan


def test_no_shuffle_of_the_run_report_carries_response_bodies(spark, data_root, capsys):
    jobs.load_run_report(spark, os.path.join(data_root, "sf0.001")).explain("formatted")
    shuffled = re.findall(r"\) Exchange\nInput \[\d+\]: \[(.*)\]", capsys.readouterr().out)
    assert shuffled and not any(re.search(r"\bbody#|\bdoc#|_data#", columns) for columns in shuffled)
