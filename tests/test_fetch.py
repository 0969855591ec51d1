"""The fetch operator calls the transport once per request and lands its answers."""

from __future__ import annotations

from thermograph.sources import fetch, responses


def make_transport():
    # A stand-in for the remote service with made-up answers.
    def transport(params):
        sid = int(params["station_ids"])
        if sid == 3:
            raise ConnectionError("unreachable")
        if sid == 2:
            return 404, "<html>Not Found</html>"
        body = ('{"timestamps": ["2000-01-01T00:00+00:00"], "features": [{"properties": '
                '{"station": %d, "parameters": {"TLMAX": {"data": [1.0]}, "TLMIN": {"data": [0.0]}, '
                '"TL_MITTEL": {"data": [0.5]}}}}]}' % sid)
        return 200, body
    return transport


def test_fetch_then_classify(spark, scratch_dir):
    requests = spark.createDataFrame(
        [("TLMAX,TLMIN,TL_MITTEL", "1776-08-19", "2026-06-20", i) for i in (1, 2, 3, 4)],
        "parameters string, start string, end string, station_ids int")
    fetched = fetch.fetch_payloads(requests, make_transport(), concurrency=3)
    landed = fetch.land_responses(fetched, scratch_dir)
    got = {r["station_id"]: r["status"] for r in landed.collect()}
    assert got == {1: 200, 2: 404, 3: None, 4: 200}
    assert landed.first()["request_query"].startswith("parameters=TLMAX,TLMIN,TL_MITTEL&start=1776-08-19")
    classified = responses.classify_responses(landed)
    reasons = {r["station_id"]: r["reason"] for r in classified.collect()}
    assert reasons == {1: None, 2: "http_status", 3: "transport", 4: None}
    assert responses.measurement_rows(classified).count() == 2
