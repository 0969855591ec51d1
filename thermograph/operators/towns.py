"""One long yearly series for each town, joined from all stations that have carried its name."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from thermograph.functions import int_from_text


@F.pandas_udf(StringType())
def composed(texts: pd.Series) -> pd.Series:
    """Texts in composed Unicode form, so that equal-looking umlauts are equal."""
    return texts.map(lambda text: unicodedata.normalize("NFC", text), na_action="ignore")


def town_stations(entries: DataFrame) -> DataFrame:
    """The stations listed under each town's name, whatever their validity dates: (name, id), each pair once."""
    return entries.select(composed("name").alias("name"), int_from_text("id").alias("id")).where(
        "name IS NOT NULL AND id IS NOT NULL").distinct()


def joined_town_series(yearly: DataFrame, towns: DataFrame) -> DataFrame:
    """Each town's yearly means, other stations standing in for years its lead station lacks.

    ``yearly`` has id, year and tl_mittel, ``towns`` name and id. The lead is
    the station with the latest year, then the most years, then the smallest id.
    The others are shifted by their mean difference to the lead over the years
    both have; those without such years cannot be compared and stay out.
    Returns name, year, lead_id, tl_mittel and joined (whether others stand in).
    """
    measured = yearly.where("tl_mittel IS NOT NULL")
    reach = measured.groupBy("id").agg(F.max("year").alias("last"), F.count("*").alias("years"))
    leads = towns.join(reach, "id").groupBy("name").agg(
        F.max_by("id", F.struct("last", "years", -F.col("id"))).alias("lead_id"))
    values = towns.join(leads, "name").join(measured, "id")
    own = F.max(F.when(F.col("id") == F.col("lead_id"), F.col("tl_mittel"))).over(Window.partitionBy("name", "year"))
    offset = F.avg(F.col("own") - F.col("tl_mittel")).over(Window.partitionBy("name", "id"))
    return values.withColumn("own", own).withColumn("shifted", F.col("tl_mittel") + offset).groupBy("name", "year", "lead_id").agg(
        F.coalesce(F.max("own"), F.avg("shifted")).alias("tl_mittel"), F.max("own").isNull().alias("joined"),
    ).where("tl_mittel IS NOT NULL").select("name", "year", "lead_id", "tl_mittel", "joined")
