"""Catalogue cleaning: the step order decides which stations survive."""

from __future__ import annotations

import datetime as dt

from builders import LISTED, catalog_pages, station, ts
from thermograph.operators import stations
from thermograph.sources import catalog


def golden_entries():
    # Made-up catalogue; positions and bounds exercise every cleaning rule.
    return [
        station(105, "Default Town", ts(1785), ts(2100, 12, 31)),
        station(9, "Alpha", ts(1950), ts(2100, 12, 31)),
        station("2", "Alpha", ts(1949, 12, 31), ts(2041)),
        station(1, "Alpha", ts(1900), ts(2100, 12, 31)),
        station(3, "Beta", ts(1900), ts(2040, 12, 31)),
        station(37, "Gamma", ts(1900), ts(2100, 12, 31)),
        station(38, "Gamma", ts(1900), ts(2100, 12, 31)),
        station(4, "Ötz", "1900-01-01T00:00:00+00:00", ts(2100, 12, 31)),
        station(5, "Zell", ts(1900), ts(2100, 12, 31)),
        station(6, "Empty", ts(1900), ts(2100, 12, 31)),
    ]


def test_golden_cleaning(spark):
    pages = catalog_pages(spark, [(1, LISTED, 0, golden_entries())])
    clean = stations.clean_stations(catalog.catalog_entries(pages))
    got = {r["id"]: r["name"] for r in clean.collect()}
    assert got == {105: "Default Town", 2: "Alpha", 4: "Ötz", 5: "Zell", 6: "Empty"}
    assert dict(clean.dtypes)["valid_from"] == "date"


def test_document_order_spans_pages(spark):
    # The same name on page 1 and page 0: page 0 comes first in document order.
    later = [station(11, "Same", ts(1900), ts(2100))]
    earlier = [station(12, "Same", ts(1900), ts(2100))]
    pages = catalog_pages(spark, [(7, LISTED, 1, later), (8, LISTED, 0, earlier)])
    clean = stations.clean_stations(catalog.catalog_entries(pages))
    assert [r["id"] for r in clean.collect()] == [12]


def test_names_compare_exactly(spark):
    # Composed and decomposed umlauts, and case, are different names.
    entries = [station(1, "Öd", ts(1900), ts(2100)), station(2, "Öd", ts(1900), ts(2100)),
               station(3, "öd", ts(1900), ts(2100))]
    clean = stations.clean_stations(catalog.catalog_entries(catalog_pages(spark, [(1, LISTED, 0, entries)])))
    assert sorted(r["id"] for r in clean.collect()) == [1, 2, 3]


def test_latest_and_earliest_snapshot(spark):
    old = (1, LISTED, 0, [station(1, "Old", ts(1900), ts(2100))])
    new = (2, LISTED + dt.timedelta(days=30), 0, [station(2, "New", ts(1900), ts(2100))])
    pages = catalog_pages(spark, [old, new])
    latest = catalog.catalog_entries(catalog.snapshot_pages(pages, "latest"))
    earliest = catalog.catalog_entries(catalog.snapshot_pages(pages, "earliest"))
    assert [r["id"] for r in latest.collect()] == ["2"]
    assert [r["id"] for r in earliest.collect()] == ["1"]


def test_scan_keeps_raw_fields(spark):
    entries = [station("0105", "A", "bad", None), station(7, "B", ts(1900), ts(2100), altitude=None)]
    rows = catalog.catalog_entries(catalog_pages(spark, [(1, LISTED, 0, entries)])).orderBy("pos").collect()
    assert rows[0]["id"] == "0105" and rows[0]["valid_from"] == "bad" and rows[0]["valid_to"] is None
    assert rows[1]["id"] == "7" and rows[1]["altitude"] is None and rows[1]["pos"] == 1
    parsed = stations.parse_dates(catalog.catalog_entries(catalog_pages(spark, [(1, LISTED, 0, entries)])))
    assert parsed.orderBy("pos").first()["valid_from"] is None


def test_exclusion_counts_text_ids(spark):
    entries = [station("37", "X", ts(1900), ts(2100)), station(38, "Y", ts(1900), ts(2100))]
    kept = stations.exclude_stations(catalog.catalog_entries(catalog_pages(spark, [(1, LISTED, 0, entries)])))
    assert [r["id"] for r in kept.collect()] == ["38"]
