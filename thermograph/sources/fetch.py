"""Fetching yearly histories from the remote weather service, in parallel, and landing them.

Requests are rows (parameters, start, end, station_ids). They are spread over
``concurrency`` partitions and each task calls the transport for its
requests, so at most ``concurrency`` requests are in flight and no request
list passes through the Spark driver. The result has the columns of the landed
``api_responses`` table; land it once (``land_responses``) and derive good
rows and errors from the landed copy, so that no later action repeats a
request.

A transport is a picklable callable taking the query parameters as a dict
and returning ``(status, body)``; ``status`` is None when the transport
itself failed. It must be safe to retry, since a lost task is run again.
"""

from __future__ import annotations

import datetime as dt
import sys
import urllib.error
import urllib.parse
import urllib.request
import uuid
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermograph import schemas

# Executors run the fetch code below; shipping it by value means they do not
# need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

Transport = Callable[[dict], "tuple[int | None, str | None]"]

REQUEST_FIELDS = ("parameters", "start", "end", "station_ids")
_LANDED_FIELDS = schemas.API_RESPONSES.fieldNames()


def request_query(params: dict) -> str:
    """The query string of one request, fields in request order."""
    return urllib.parse.urlencode([(k, params[k]) for k in REQUEST_FIELDS], safe=",")


def http_transport(base_url: str, timeout: float = 60.0) -> Transport:
    """A transport that sends ``GET base_url?<query>`` and returns the status and text."""
    def send(params: dict):
        url = f"{base_url}?{request_query(params)}"
        try:
            with urllib.request.urlopen(url, timeout=timeout) as resp:
                return resp.status, resp.read().decode("utf-8", errors="replace")
        except urllib.error.HTTPError as err:
            return err.code, err.read().decode("utf-8", errors="replace")
        except (urllib.error.URLError, TimeoutError, OSError):
            return None, None
    return send


def fetch_payloads(requests: DataFrame, transport: Transport, concurrency: int = 16) -> DataFrame:
    """Call the transport once per request, ``concurrency`` tasks at a time.

    Returns fetch_id, station_id, requested_at, request_query, status, body.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for rec in batch.to_dict("records"):
                params = {k: str(rec[k]) for k in REQUEST_FIELDS}
                sent_at = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
                try:
                    status, body = transport(params)
                except Exception:
                    status, body = None, None
                out.append({
                    "fetch_id": uuid.uuid4().int >> 65,
                    "station_id": int(rec["station_ids"]),
                    "requested_at": sent_at,
                    "request_query": request_query(params),
                    "status": status,
                    "body": body,
                })
            yield pd.DataFrame(out, columns=_LANDED_FIELDS)

    return (
        requests.select(*[F.col(c).cast("string") for c in REQUEST_FIELDS])
        .repartition(concurrency)
        .mapInPandas(run, schemas.API_RESPONSES)
    )


def land_responses(fetched: DataFrame, path: str) -> DataFrame:
    """Append fetched responses to a landed folder once, and read them back from it."""
    fetched.write.mode("append").parquet(path)
    return fetched.sparkSession.read.schema(schemas.API_RESPONSES).parquet(path)


def parse_request_query(query_col: str = "request_query") -> list:
    """Columns parameters, start, end, station_ids recovered from a landed query string."""
    pairs = F.str_to_map(F.col(query_col), F.lit("&"), F.lit("="))
    return [
        F.url_decode(pairs["parameters"]).alias("parameters"),
        pairs["start"].alias("start"),
        pairs["end"].alias("end"),
        pairs["station_ids"].try_cast("int").alias("station_ids"),
    ]
