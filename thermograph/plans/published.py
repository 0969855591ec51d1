"""What was published after every load run, and which answers given then have changed since.

The lasting store keeps the rows of every run, so its state after any of them
can be read at any time. The figures of runs that are not in the history yet
are added to it together: they are written to a folder of their own, which
counts once one small file names it. Rows in the history never change.
"""

from __future__ import annotations

import datetime as dt
import json
import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from thermograph import schemas
from thermograph.functions import round_half_away, utc_date
from thermograph.operators import reports, trends
from thermograph.operators.ranking import with_row_index
from thermograph.plans.runs import RunStore, load_runs
from thermograph.session import folder_names, fresh_dir, read_text, write_text
from thermograph.sources import tables

#: Means this close to a half-cent round away from zero, so that the order of summation does not matter.
EQUAL = 1e-9


def _rounded(mean: Column) -> Column:
    return round_half_away(mean + F.signum(mean) * EQUAL)


def _additions(store: RunStore) -> dict[dt.date, str]:
    """The folders of the history by the last run in each."""
    log = os.path.join(store.root, "published_finished")
    names = [name for name in folder_names(store.spark, log) if name.endswith(".json") and name[0] != "."]
    return {dt.date.fromisoformat(name.removesuffix(".json")):
            json.loads(read_text(store.spark, os.path.join(log, name)))["folder"] for name in names}


def history(store: RunStore) -> DataFrame:
    """The stored history: one row per run and published station."""
    folders = [os.path.join(store.root, folder) for folder in _additions(store).values()]
    reader = store.spark.read.schema(schemas.PUBLISHED_WARMING)
    return reader.parquet(*folders) if folders else store.spark.createDataFrame([], schemas.PUBLISHED_WARMING)


def figures_after(store: RunStore, run_dates: list[dt.date]) -> DataFrame:
    """Each run's published stations with their warming: run, run_date, id, name, delta_temp.

    A station is published if the station list of that time has it and it has
    measurements; those of its latest load up to the run hold.
    """
    lists = sorted(day for day, run in store.finished_runs().items() if "station_lists" in run["tables"])
    after = F.array(*(F.struct(
        F.lit(number).alias("run"), F.lit(day).alias("run_date"),
        F.lit(max((listed for listed in lists if listed <= day), default=None)).cast("date").alias("listed"))
        for number, day in enumerate(run_dates)))
    loads = store.table("measurement_loads").groupBy("id", F.col("run_date").alias("loaded")).agg(
        _rounded(F.avg(F.when(trends.in_baseline(), F.col("tl_mittel")))).alias("before"),
        _rounded(F.avg(F.when(trends.in_recent(), F.col("tl_mittel")))).alias("since"))
    replaced = F.lead("loaded").over(Window.partitionBy("id").orderBy("loaded"))
    held = loads.withColumn("replaced", replaced).select(
        "id", round_half_away(F.col("since") - F.col("before")).alias("delta_temp"),
        F.inline(F.filter(after, lambda run: (run["run_date"] >= F.col("loaded"))
                          & F.coalesce(run["run_date"] < F.col("replaced"), F.lit(True)))))
    listed = store.table("station_lists").select("id", "name", F.col("run_date").alias("listed"))
    return held.join(listed, ["id", "listed"]).select("run", "run_date", "id", "name", "delta_temp")


def publish(store: RunStore) -> None:
    """Add the figures of all runs after the latest published one to the history; without any, nothing is written."""
    latest = max(_additions(store), default=dt.date.min)
    finished = sorted(store.finished_runs())
    new = [day for day in finished if day > latest]
    if not new:
        return
    # The run before the first new one gives the figures to compare with.
    figures = figures_after(store, finished[:-len(new)][-1:] + new)
    station = Window.partitionBy("id").orderBy("run")
    compared = figures.withColumn("previous_delta_temp", F.when(
        F.lag("run").over(station) == F.col("run") - 1, F.lag("delta_temp").over(station))).where(F.col("run_date") >= new[0])
    ranked = with_row_index(compared, [F.col("run_date"), F.col("delta_temp").desc_nulls_last(), F.col("name"), F.col("id")])
    firsts = ranked.groupBy("run_date").agg(F.min("row_index").alias("first"))
    folder = f"published/{new[-1]}-{uuid.uuid4().hex[:12]}"
    ranked.join(firsts, "run_date").select(
        "run_date", "id", "name", "delta_temp", (F.col("row_index") - F.col("first") + 1).cast("int").alias("position"),
        "previous_delta_temp", round_half_away(F.col("delta_temp") - F.col("previous_delta_temp")).alias("change"),
    ).write.parquet(os.path.join(store.root, folder))
    write_text(store.spark, os.path.join(store.root, "published_finished", f"{new[-1]}.json"), json.dumps({"folder": folder}))


def audit_answers(requests: DataFrame, published: DataFrame, run_dates: list[dt.date],
                  fallback_id: int = reports.FALLBACK_STATION_ID, default_town: str = reports.DEFAULT_TOWN) -> DataFrame:
    """Compare what each town request was shown with what it would be shown after the last run.

    A request (request_id, requested_at, town) sees the last run before its
    UTC date. The station that a town falls back to has one row per run, which
    is all that is broadcast.
    """
    seen = F.array_max(F.filter(F.lit(run_dates).cast("array<date>"), lambda day: day < utc_date("requested_at")))
    asked = requests.select("request_id", F.coalesce("town", F.lit(default_town)).alias("town"), seen.alias("run_date"),
                            F.lit(max(run_dates, default=None)).cast("date").alias("last_run"))

    def answered(rows: DataFrame, run: str, name: str) -> DataFrame:
        stations = published.select(F.col("run_date").alias(run), F.col("name").alias("town"),
                                    F.col("id").alias("meant"), F.col("delta_temp").alias("delta"))
        fallback = stations.where(F.col("meant") == fallback_id).select(run, F.col("delta").alias("fallback"))
        return rows.join(stations, [run, "town"], "left").join(F.broadcast(fallback), run, "left").select(
            *rows.columns, F.when(F.col(run).isNotNull(), F.coalesce("meant", F.lit(fallback_id))).alias(f"{name}_id"),
            F.when(F.col("meant").isNotNull(), F.col("delta")).otherwise(F.col("fallback")).alias(f"{name}_delta"))

    both = answered(answered(asked, "run_date", "shown"), "last_run", "current")
    corrected = F.when(F.col("run_date").isNotNull(), ~F.col("shown_delta").eqNullSafe(F.col("current_delta")))
    return both.select("request_id", "run_date", "shown_id", "shown_delta", "current_id", "current_delta",
                       corrected.alias("corrected"))


def _published_store(spark: SparkSession, data_dir: str, root: str | None) -> RunStore:
    store = RunStore(spark, root or fresh_dir(spark, "lasting-store"))
    load_runs(store, tables.catalog_pages(spark, data_dir), tables.api_responses(spark, data_dir))
    publish(store)
    return store


def published_warming_history(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Each station's warming and rank as published after every load run, and the change since the run before."""
    return history(_published_store(spark, data_dir, root))


def answer_audit(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """The warming figure that each town request was answered with, and whether later load runs corrected it."""
    store = _published_store(spark, data_dir, root)
    return audit_answers(tables.town_requests(spark, data_dir), history(store), sorted(store.finished_runs()))
