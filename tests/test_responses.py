"""Payload decoding and validation: each bad response gives exactly one reason and no rows."""

from __future__ import annotations

import datetime as dt

import pytest

from builders import payload, responses, ts
from thermograph.sources import responses as resp

AT = dt.datetime(2025, 1, 15, 6, 0)
STAMPS = ["1785-01-01T00:00+00:00", "1951-01-01T00:00+00:00", "2000-01-01T00:00+00:00"]
PARAMS = {"TL_MITTEL": [8.5, None, 11.0], "TLMAX": [None, 33.0, 36.5], "TLMIN": [-18.0, -15.0, -9.5]}
EXPECTED_ROWS = [(dt.date(1785, 1, 1), None, -18.0, 8.5, 105), (dt.date(2000, 1, 1), 36.5, -9.5, 11.0, 105)]


def run(spark, body, status=200):
    classified = resp.classify_responses(responses(spark, [(1, 105, AT, status, body)]))
    rows = [(r["date"], r["tlmax"], r["tlmin"], r["tl_mittel"], r["id"])
            for r in resp.measurement_rows(classified).orderBy("date").collect()]
    failures = [r["reason"] for r in resp.failed_responses(classified).collect()]
    return rows, failures


def test_good_payload_matches_parameters_by_name(spark):
    assert run(spark, payload(105, STAMPS, PARAMS)) == (EXPECTED_ROWS, [])


@pytest.mark.parametrize("body", [
    payload(105, STAMPS, {k.lower(): v for k, v in PARAMS.items()}),
    payload(105, STAMPS, {**PARAMS, "RR": [1.0, 2.0, 3.0]}),
    payload(105, STAMPS, PARAMS, extra_features=1),
    payload("105", STAMPS, PARAMS),
])
def test_equivalent_payloads_give_the_same_rows(spark, body):
    assert run(spark, body) == (EXPECTED_ROWS, [])


@pytest.mark.parametrize("old,new", [
    ('"parameters": {', '"parameters": {"RR": {"data": ["much", {"a": 1}]}, '),
    ('"parameters": {', '"parameters": {"RR": 7, '),
    ('}}]}', '}}, "a feature that is no object", {"properties": {"station": []}}]}'),
    ('}}]}', '}}]}  \n'),
])
def test_other_codes_and_later_features_may_hold_anything(spark, old, new):
    # Made-up oddities in the parts of a response that no job reads.
    body = payload(105, STAMPS, PARAMS)
    assert old in body
    assert run(spark, body[::-1].replace(old[::-1], new[::-1], 1)[::-1]) == (EXPECTED_ROWS, [])


@pytest.mark.parametrize("behind", [" trailing text", "]", "}", ', {"another": "document"}'])
def test_a_body_with_text_behind_the_document_is_not_json(spark, behind):
    assert run(spark, payload(105, STAMPS, PARAMS) + behind) == ([], ["bad_json"])


def test_all_means_missing_is_good_but_empty(spark):
    body = payload(105, STAMPS, {**PARAMS, "TL_MITTEL": [None, None, None]})
    assert run(spark, body) == ([], [])


@pytest.mark.parametrize("status,body,reason", [
    (None, None, "transport"),
    (503, '{"detail": "upstream unavailable"}', "http_status"),
    (200, '<html><body>oops</body></html>', "bad_json"),
    (200, payload(105, STAMPS, PARAMS)[:40], "bad_json"),
    (200, payload(105, STAMPS, PARAMS).replace('"', "'"), "bad_json"),
    (200, payload(105, STAMPS, PARAMS).replace("8.5", "NaN"), "bad_json"),
    (200, None, "bad_json"),
    (200, '{"timestamps": [], "features": []}', "no_features"),
    (200, '["no object"]', "no_features"),
    (200, payload("abc", STAMPS, PARAMS), "bad_station"),
    (200, payload(105, [STAMPS[0], "not a date", STAMPS[2]], PARAMS), "bad_timestamp"),
    (200, payload(105, STAMPS, {k: v for k, v in PARAMS.items() if k != "TLMIN"}), "missing_parameter"),
    (200, payload(105, STAMPS, {**PARAMS, "tlmin": [1.0, 2.0, 3.0]}), "missing_parameter"),
    (200, payload(105, STAMPS, {**PARAMS, "TLMIN": [-18.0, -15.0]}), "length_mismatch"),
])
def test_bad_responses_give_one_reason_and_no_rows(spark, status, body, reason):
    # Made-up failing responses, one per failure reason.
    assert reason in resp.FAILURE_REASONS
    assert run(spark, body, status) == ([], [reason])


def test_copies_count_once(spark):
    body = payload(105, STAMPS, PARAMS)
    df = responses(spark, [(1, 105, AT, 200, body), (1, 105, AT, 200, body)])
    assert resp.measurement_rows(resp.classify_responses(df)).count() == 2


def test_series_unnest_and_parameter_columns(spark):
    body = payload(105, STAMPS[:2], {"TLMAX": [1.0, 2.0], "TLMIN": [0.0, 0.5], "TL_MITTEL": [0.5, None],
                                     "RR": [3.0, 4.0, 5.0]})
    classified = resp.classify_responses(responses(spark, [(1, 105, AT, 200, body)]))
    unnested = resp.series_unnest(resp.payload_decode(classified))
    rr = unnested.filter("code = 'RR'").orderBy("pos").collect()
    assert [(r["pos"], r["ts"], r["value"]) for r in rr] == [(0, STAMPS[0], 3.0), (1, STAMPS[1], 4.0), (2, None, 5.0)]
    cols = resp.parameter_columns(classified).orderBy("pos").collect()
    assert [(r["pos"], r["tlmax"], r["tl_mittel"]) for r in cols] == [(0, 1.0, 0.5), (1, 2.0, None)]
