"""Every job over a data folder, by name, for schedulers and the command line."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from thermograph.plans import analyses, jobs, load, published, store_jobs
from thermograph.streaming import daily, detail, ingest

Job = Callable[[SparkSession, str], DataFrame]

JOBS: dict[str, Job] = {
    # daily feed
    "daily_current_readings": jobs.daily_current_readings,
    "drop_missing_mean": jobs.drop_missing_mean,
    "loaded_station_ids": jobs.loaded_station_ids,
    "approx_loaded_station_count": jobs.approx_loaded_station_count,
    "extract_year": jobs.extract_year,
    "yearly_mean": jobs.yearly_mean,
    "baseline_mean": jobs.baseline_mean,
    "recent_mean": jobs.recent_mean,
    "station_summary": jobs.station_summary,
    "rolling_mean_10y": jobs.rolling_mean_10y,
    "round_two_places": jobs.round_two_places,
    "monthly_mean": jobs.monthly_mean,
    "seasonal_warming": jobs.seasonal_warming,
    "station_data_quality": jobs.station_data_quality,
    "delivery_revision_report": jobs.delivery_revision_report,
    # catalogue
    "station_catalog_scan": jobs.station_catalog_scan,
    "parse_dates": jobs.parse_dates,
    "coverage_filter": jobs.coverage_filter,
    "dedupe_station_names": jobs.dedupe_station_names,
    "exclude_stations": jobs.exclude_stations,
    "station_projection": jobs.station_projection,
    "clean_stations": jobs.clean_stations,
    "station_count": jobs.station_count,
    # responses
    "payload_decode": jobs.payload_decode,
    "cast_station_id": jobs.cast_station_id,
    "series_unnest": jobs.series_unnest,
    "parameter_columns": jobs.parameter_columns,
    "failed_station_split": jobs.failed_station_split,
    "clean_measurements": jobs.clean_measurements,
    "load_run_report": jobs.load_run_report,
    "lookback_range": jobs.lookback_range,
    # planning
    "request_plan": jobs.request_plan,
    "pending_stations": jobs.pending_stations,
    "pending_request_plan": jobs.pending_request_plan,
    # reports over the station view
    "station_trend_join": jobs.station_trend_join,
    "distinct_station_deltas": jobs.distinct_station_deltas,
    "national_average": jobs.national_average,
    "distinct_stations": jobs.distinct_stations,
    "name_index": jobs.name_index,
    "station_headline": jobs.station_headline,
    "station_series": jobs.station_series,
    "station_slice": jobs.station_slice,
    "resolve_town": jobs.resolve_town,
    "station_detail": jobs.station_detail,
    "trend_chart_series": jobs.trend_chart_series,
    "detail_json_export": jobs.detail_json_export,
    "warming_ranking": jobs.warming_ranking,
    "town_directory": jobs.town_directory,
    "warming_band": jobs.warming_band,
    "warming_direction": jobs.warming_direction,
    "temperature_labels": jobs.temperature_labels,
    "warming_list_view": jobs.warming_list_view,
    "json_export": jobs.json_export,
    "overview_report": jobs.overview_report,
    # store and load job
    "ensure_tables": store_jobs.ensure_tables,
    "append_stations": store_jobs.append_stations,
    "append_measurements": store_jobs.append_measurements,
    "replace_derived_tables": store_jobs.replace_derived_tables,
    "ordered_tables": store_jobs.ordered_tables,
    "publish_view": store_jobs.publish_view,
    "cached_view_scan": store_jobs.cached_view_scan,
    "incremental_load": load.incremental_load,
    "refresh_load": load.refresh_load,
    "yearly_station_summary": load.yearly_station_summary,
    "yearly_rolling_means": load.yearly_rolling_means,
    # analyses
    "station_catalog_history": analyses.station_catalog_history,
    "warming_significance": analyses.warming_significance,
    "homogeneity_check": analyses.homogeneity_check,
    "homogenised_warming": analyses.homogenised_warming,
    "national_warming_curve": analyses.national_warming_curve,
    "feed_reconciliation": analyses.feed_reconciliation,
    "warm_spells": analyses.warm_spells,
    "town_name_suggestions": analyses.town_name_suggestions,
    "climate_indices": analyses.climate_indices,
    "suspect_readings": analyses.suspect_readings,
    "gap_filled_warming": analyses.gap_filled_warming,
    "joined_town_series": analyses.joined_town_series,
    "published_warming_history": published.published_warming_history,
    "answer_audit": published.answer_audit,
    # streams
    "streaming_daily_upsert": daily.streaming_daily_upsert,
    "streaming_measurement_ingest": ingest.streaming_measurement_ingest,
    "streaming_station_detail": detail.streaming_station_detail,
}
