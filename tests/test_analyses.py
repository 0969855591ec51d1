"""Small cases worked out by hand, and comparisons with plain Python over all pairs."""

from __future__ import annotations

import datetime as dt
import math
import random
import unicodedata

from builders import catalog_pages, station, ts
from thermograph.operators import gaps, homogeneity, indices, neighbours, significance, spells, suggestions, suspects, towns
from thermograph.plans import analyses
from thermograph.plans.store import TrendStore

T1, T2, T3 = (dt.datetime(2025, month, 1, 5) for month in (1, 2, 3))


def test_history_opens_and_closes_versions_and_merges_once(spark, scratch_dir):
    # Made-up snapshots: 1 stays, 2 is renamed, 3 leaves and returns, 4 is listed twice.
    def page(number, at, *stations):
        return (number, at, 0, list(stations))

    def at(sid, name, until=2100):
        return station(sid, name, ts(1900), ts(until))

    pages = catalog_pages(spark, [
        page(1, T1, at(1, "One"), at(2, "Two"), at(3, "Three"), at(4, "Old", 1950), at(4, "Four"), at("x", "No id")),
        page(2, T2, at(1, "One"), at(2, "Zwei"), at(4, "Four")),
        page(3, T3, at(1, "One"), at(2, "Zwei"), at(3, "Three"), at(4, "Four"))])
    store = TrendStore(spark, scratch_dir)
    expected = [(1, "One", T1, None), (2, "Two", T1, T2), (2, "Zwei", T2, None), (3, "Three", T1, T2),
                (3, "Three", T3, None), (4, "Four", T1, None)]
    for landed in (pages.where("page_id = 1"), pages, pages):
        analyses.merge_snapshots(store, landed)
    rows = store.table("station_history").select("id", "name", "seen_from", "seen_until").orderBy("id", "seen_from")
    assert [tuple(row) for row in rows.collect()] == expected


def test_significance_of_series_worked_out_by_hand(spark):
    years = [(1, 1950 + k, float(k)) for k in range(10)] + [(2, 1950, 1.0), (2, 1960, 1.0), (2, 1970, 0.0), (3, 2000, 5.0)]
    got = {row["id"]: row for row in significance.warming_significance(
        spark.createDataFrame(years, "id int, year long, tl_mittel double")).collect()}
    assert (got[1]["slope_per_decade"], got[1]["trend"]) == (10.0, "rising")
    assert math.isclose(got[1]["z"], 44 / math.sqrt(125))
    # Slopes 0, -1 and -0.5 a decade; S is -2, two values are tied: V = (3 * 2 * 11 - 2 * 1 * 9) / 18.
    assert math.isclose(got[2]["slope_per_decade"], -0.5) and math.isclose(got[2]["z"], -1 / math.sqrt(48 / 18))
    assert tuple(got[3]) == (3, 1, None, 0.0, "none")


def test_nearest_stations_equal_a_comparison_of_all_pairs(spark):
    rng = random.Random(3)
    # A dense valley, a country, two at one place, one at the pole and one far away.
    places = [(47 + rng.random() / 50, 13 + rng.random() / 50) for _ in range(30)]
    places += [(46 + 3 * rng.random(), 9 + 8 * rng.random()) for _ in range(40)]
    places += [places[0], (90.0, 0.0), (-40.0, 179.9), (-41.0, -179.9)]

    def distance(a, b):
        (la, lo), (lb, lp) = (map(math.radians, p) for p in (a, b))
        h = math.sin((lb - la) / 2) ** 2 + math.cos(la) * math.cos(lb) * math.sin((lp - lo) / 2) ** 2
        return round(2 * math.asin(math.sqrt(h)), 10)

    expected = {(i, j) for i, a in enumerate(places)
                for _, j in sorted((distance(a, b), j) for j, b in enumerate(places) if j != i)[:5]}
    stations = spark.createDataFrame([(i, *p) for i, p in enumerate(places)] + [(99, None, 1.0)],
                                     "id int, latitude double, longitude double")
    assert {tuple(row) for row in neighbours.nearest_stations(stations).collect()} == expected
    assert neighbours.nearest_stations(stations.limit(0)).count() == 0


def test_crowded_stations_are_compared_with_few_others(spark, monkeypatch):
    rng = random.Random(5)
    # A crowd within 10 km, and as many stations at one place.
    places = [(47 + rng.random() / 10, 13 + rng.random() / 10) for _ in range(1500)] + [(47.5, 13.5)] * 1500
    stations = spark.createDataFrame([(i, *p) for i, p in enumerate(places)], "id int, latitude double, longitude double")
    searched, cells = [], neighbours._cells
    monkeypatch.setattr(neighbours, "_cells", lambda width, spread=0: spread and searched.append(width) or cells(width, spread))
    found = {tuple(row) for row in neighbours.nearest_stations(stations).collect()}
    assert len(found) == 5 * len(places)
    assert {j for i, j in found if i >= 1505} == set(range(1500, 1505))
    # The first cells are less than 1 km wide, a hundredth of the crowd's area.
    assert searched[0] < 1 / 6371


def test_values_are_sent_once_however_many_neighbours_need_them(spark, capsys):
    near = spark.createDataFrame([(1, 2), (1, 3), (2, 1), (2, 3)], "id int, neighbour int")
    values = spark.createDataFrame([(i, dt.date(2001, 1, i), 10.0 * i) for i in (1, 2, 3)] + [(3, dt.date(2001, 1, 1), 5.0)],
                                   "id int, date date, value double")
    beside = neighbours.values_beside(values, near)
    assert {(row["id"], row["date"].day, row["slot"], row["value"]) for row in beside.collect()} == {
        (1, 1, 0, 10.0), (1, 1, 2, 5.0), (2, 1, 1, 10.0), (2, 1, 2, 5.0), (2, 2, 0, 20.0), (1, 2, 1, 20.0), (1, 3, 2, 30.0), (2, 3, 2, 30.0)}
    capsys.readouterr()
    beside.groupBy("id", "date").count().explain()
    assert "hashpartitioning(id#" not in capsys.readouterr().out.split("BroadcastExchange")[0]


def test_a_jump_is_found_and_removed(spark):
    jump = spark.createDataFrame(
        [(1, 1950 + k, 0.1 * (k % 2) + (2.0 if k >= 12 else 0.0)) for k in range(30)] + [(2, 1960, 1.0)]
        + [(3, 1960 + k, 1.0) for k in range(3)], "id int, year long, d double")
    found = {row["id"]: row for row in homogeneity.strongest_breaks(jump).collect()}
    assert found[1]["break_year"] == 1962 and math.isclose(found[1]["shift"], 2.0)
    assert tuple(found[2])[1:] == (1, None, None, None) and tuple(found[3])[1:] == (3, None, None, None)
    measured = spark.createDataFrame(
        [(sid, dt.date(year, 6, 1), 8.0 if year < 1962 else 10.0) for sid in (1, 2) for year in (1951, 1961, 2005)],
        "id int, date date, tl_mittel double")
    got = {tuple(row) for row in homogeneity.homogenised_warming(measured, homogeneity.strongest_breaks(jump)).collect()}
    assert got == {(1, 1962, 2.0, 0.0), (2, None, 2.0, 2.0)}


def test_warm_spells_need_six_days_without_a_gap(spark):
    day = dt.date(2001, 6, 27)
    baseline = [(1, dt.date(1960, month, 1 + k), float(k)) for month in (6, 7) for k in range(10)]
    # The threshold is 8, the ninth of ten baseline values. One run crosses the month, one has a gap, one is at 8.
    warm = [(1, day + dt.timedelta(k), 9.0 + k) for k in range(6)]
    gap = [(1, dt.date(2002, 6, 1 + k), 20.0 if k != 3 else None) for k in range(7)]
    equal = [(1, dt.date(2003, 6, 1 + k), 8.0) for k in range(9)] + [(2, dt.date(2003, 6, 1 + k), 30.0) for k in range(9)]
    readings = spark.createDataFrame(baseline + warm + gap + equal + [(1, dt.date(2004, 6, 1), float("nan"))],
                                     "station_id long, date date, tlmax double")
    assert [tuple(row) for row in spells.warm_spells(readings).collect()] == [
        (1, day, dt.date(2001, 7, 2), 6, 14.0, 3.5)]


def _edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, last = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return row[-1]


def test_suggestions_equal_a_comparison_with_every_name(spark):
    rng = random.Random(5)
    names = ["Aigen", "Aigenau", "Ötzbach", "Bad Hof", "Li", "O", "Sankt Veit an der Glan", "Ötzbäch", "\U0001F3D4berg"]
    towns = ["", "  ", "aigen ", unicodedata.normalize("NFD", "ÖTZBACH"), "x" * 5000, "Aigen", " Li "]
    for _ in range(300):
        # Made-up typing errors.
        text = list(rng.choice(names))
        for _ in range(rng.randint(1, 4)):
            at = rng.randrange(len(text) + 1)
            text[at:at + rng.randint(0, 1)] = rng.choice(["", "a", "ö", "\U0001F3D4"])
        towns.append("".join(text))

    def plain(text):
        return unicodedata.normalize("NFC", text).lower().strip()

    expected = set()
    for town in set(towns) - set(names):
        best = min((_edits(plain(town)[:99], plain(name)), name) for name in names)
        expected.add((town, towns.count(town), *((best[1], best[0]) if best[0] <= 2 else (None, None))))
    got = suggestions.town_name_suggestions(
        spark.createDataFrame([(town,) for town in [*towns, None]], "town string"),
        spark.createDataFrame([(name,) for name in names], "name string"))
    assert {tuple(row) for row in got.collect()} == expected


def test_growing_season_and_day_counts(spark):
    def days(start, means, sid=1):
        return [(sid, start + dt.timedelta(k), None, None, mean) for k, mean in enumerate(means)]

    # Station 1: five warm days, a gap, six warm days; cold days from 28 June to 6 July, of which six lie in July.
    rows = days(dt.date(2001, 3, 1), [6.0] * 5) + days(dt.date(2001, 3, 7), [6.0] * 6) + days(dt.date(2001, 6, 28), [4.0] * 9)
    # The cold days of 2002 end too early, and 5 degrees are neither warm nor cold. Warm days across the new year do not count.
    rows += days(dt.date(2002, 3, 1), [6.0] * 6) + days(dt.date(2002, 6, 28), [4.0] * 8 + [5.0]) + days(dt.date(2003, 12, 29), [6.0] * 6)
    rows += [(2, dt.date(2001, 1, 1), 30.0, None, None), (2, dt.date(2001, 1, 2), 25.0, float("nan"), None),
             (3, dt.date(2001, 1, 1), None, None, float("nan"))]
    got = {(row["id"], row["year"]): tuple(row)[2:] for row in indices.climate_indices(
        spark.createDataFrame(rows, "station_id long, date date, tlmax double, tlmin double, tl_mittel double")).collect()}
    uncounted = (None,) * 5
    assert got == {
        (1, 2001): (20, *uncounted, dt.date(2001, 3, 7), dt.date(2001, 6, 30)),
        (1, 2002): (15, *uncounted, dt.date(2002, 3, 1), dt.date(2002, 12, 31)),
        (1, 2003): (3, *uncounted, None, None), (1, 2004): (3, *uncounted, None, None),
        (2, 2001): (0, 2, 1, 0, None, None, None, None)}


def test_suspect_readings_fail_a_test_of_their_own(spark):
    # Made-up readings of two neighbours that differ by a tenth now and then, and once by 20 degrees.
    start = dt.date(2001, 1, 1)
    rows = [(sid, start + dt.timedelta(k), 50.0, -50.0, float(k % 7) + (0.1 if sid == 2 and k % 2 else 0.0)) for sid in (1, 2) for k in range(21)]
    rows[10] = (*rows[10][:4], rows[10][4] + 20)
    # Station 3 has no coordinates: it is frozen for five days, then for four and after a gap one more.
    rows += [(3, start + dt.timedelta(k), None, None, 1.0) for k in (0, 1, 2, 3, 4, 10, 11, 12, 13, 15)]
    rows += [(3, start + dt.timedelta(30), 5.0, None, 6.0), (3, start + dt.timedelta(31), None, 2.0, None)]
    stations = spark.createDataFrame([(1, 47.0, 13.0), (2, 47.1, 13.0), (3, None, 13.0)], "id int, latitude double, longitude double")
    found = suspects.suspect_readings(
        spark.createDataFrame(rows, "station_id long, date date, tlmax double, tlmin double, tl_mittel double"), stations)
    got = {(row["station_id"], (row["date"] - start).days): tuple(row)[2:4] + (row["deviation"] is not None,) for row in found.collect()}
    assert got == {(1, 10): (False, False, True), (2, 10): (False, False, True), (3, 30): (True, False, False),
                   **{(3, k): (False, True, False) for k in range(5)}}


def test_gaps_take_the_neighbours_value_and_the_usual_difference(spark):
    # Made-up readings: station 1 is 2 degrees warmer than 2 in January and lacks two days; in July they never met.
    january, july = dt.date(2001, 1, 1), dt.date(2001, 7, 1)
    rows = [(1, dt.date(1960, 1, 1), 3.0), (2, dt.date(1960, 1, 1), 1.0), (1, january, 6.0), (2, january, 4.0),
            (2, dt.date(2001, 1, 2), 10.0), (2, july, 20.0), (1, dt.date(1980, 1, 1), 0.0)]
    measured = spark.createDataFrame(rows, "id int, date date, tl_mittel double")
    stations = spark.createDataFrame([(1, 47.0, 13.0), (2, 47.1, 13.0)], "id int, latitude double, longitude double")
    filled = gaps.filled_series(measured, stations)
    assert [tuple(row) for row in filled.where("estimated").collect()] == [(1, dt.date(2001, 1, 2), 12.0, True)]
    assert {tuple(row) for row in gaps.gap_filled_warming(filled, stations).collect()} == {
        (1, 2, 1, 1, 3.0, 6.0), (2, 4, 0, 0, 10.33, 10.33)}


def test_towns_join_their_stations_to_the_lead(spark):
    # Made-up means: 1 leads with the latest year, 2 is a degree colder, 3 never met the lead, 4 is alone under its name.
    yearly = spark.createDataFrame([(1, 2000, 10.0), (1, 2001, 11.0), (2, 1999, 7.0), (2, 2000, 9.0), (3, 1990, 5.0), (4, 1990, 5.0)],
                                   "id int, year long, tl_mittel double")
    entries = spark.createDataFrame([("1", "Mu\u0308hl"), ("2", "M\u00fchl"), ("2", "M\u00fchl"), ("3", "M\u00fchl"), ("4", "m\u00fchl"),
                                     ("5", "Empty"), ("x", "No id"), ("1", None)], "id string, name string")
    got = towns.joined_town_series(yearly, towns.town_stations(entries))
    assert {tuple(row) for row in got.collect()} == {
        ("M\u00fchl", 1999, 1, 8.0, True), ("M\u00fchl", 2000, 1, 10.0, False), ("M\u00fchl", 2001, 1, 11.0, False),
        ("m\u00fchl", 1990, 4, 5.0, False)}
