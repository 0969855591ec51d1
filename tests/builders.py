"""Small hand-built inputs. Every value here is made up for the tests."""

from __future__ import annotations

import datetime as dt
import json

from thermograph import schemas

LISTED = dt.datetime(2025, 1, 15, 5, 0)


def station(id_, name, valid_from, valid_to, lat=47.0, lon=13.0, **extra):
    return {"type": "INDIVIDUAL", "id": id_, "name": name, "state": "Testland", "lat": lat, "lon": lon,
            "altitude": 500.0, "valid_from": valid_from, "valid_to": valid_to, "tags": [], **extra}


def catalog_pages(spark, pages):
    """pages: list of (page_id, listed_at, page_no, [station dicts])."""
    rows = [(pid, at, no, json.dumps({"type": "StationList", "page": no, "stations": st}))
            for pid, at, no, st in pages]
    return spark.createDataFrame(rows, schemas.CATALOG_PAGES)


def ts(year, month=1, day=1):
    return f"{year:04d}-{month:02d}-{day:02d}T00:00+00:00"


def payload(station_id, timestamps, parameters, extra_features=0):
    feature = {"type": "Feature", "properties": {"station": station_id, "parameters": {
        code: {"name": code, "unit": "°C", "data": data} for code, data in parameters.items()}}}
    return json.dumps({"type": "FeatureCollection", "timestamps": timestamps,
                       "features": [feature] * (1 + extra_features)})


def responses(spark, rows):
    """rows: list of (fetch_id, station_id, requested_at, status, body)."""
    full = [(fid, sid, at, f"parameters=TLMAX,TLMIN,TL_MITTEL&station_ids={sid}", status, body)
            for fid, sid, at, status, body in rows]
    return spark.createDataFrame(full, schemas.API_RESPONSES)


def measurements(spark, rows):
    """rows: list of (id, date, tl_mittel) as measurement rows."""
    return spark.createDataFrame([(i, d, None, None, t) for i, d, t in rows],
                                 "id int, date date, tlmax double, tlmin double, tl_mittel double")
