"""Nearest points and misspelt names, against all pairs.  All addresses are made up for the tests."""

import math
import random

import pytest

from comptoir.plans import places
from comptoir.plans.places import cells_in_reach, nearest_points, similar_streets, usable_points, with_reach
from comptoir.schemas import ADDRESS_SCHEMA


def address(number, street="rue", town="Ville", postcode="01000", lat="45.0", lon="3.0"):
    return (str(number), "1", street, postcode, town, "OSM", lat, lon)


def metres(a, b):
    (x, y), (u, v) = (map(math.radians, p) for p in (a, b))
    return 2 * 6_371_000 * math.asin(math.sqrt(math.sin((u - x) / 2) ** 2 + math.cos(x) * math.cos(u) * math.sin((v - y) / 2) ** 2))


def test_only_plain_coordinates_are_used(spark):
    texts = {"45.5": True, " 45,5 ": True, "-1": True, "1e2": False, "": False, None: False, "91": False, "4.": False, "4 5": False, "NaN": False}
    rows = [address(i, lat=text) for i, text in enumerate(texts)] + [address(99, lon="180.1")]
    found = {row["id_bano"]: row["lat"] for row in usable_points(spark.createDataFrame(rows, ADDRESS_SCHEMA)).collect()}
    assert found == {"0": 45.5, "1": 45.5, "2": -1.0}


@pytest.mark.parametrize("few", [0, 60, 10_000])
def test_nearest_points_equal_all_pairs(spark, monkeypatch, few):
    monkeypatch.setattr(places, "FEW_PLACES", few)
    pick = random.Random(1)
    towns = [(pick.uniform(-89, 89), pick.uniform(-180, 180)) for _ in range(6)] + [(89.99, 0.0), (0.0, 179.999), (0.0, -179.999)]
    points = [(min(90.0, lat + pick.gauss(0, 0.002)), max(-180.0, min(180.0, lon + pick.gauss(0, 0.002)))) for lat, lon in towns for _ in range(25)]
    points += points[:5] + points[:2] + [(-60.0, 100.0)]
    rows = [(str(i), *point) for i, point in enumerate(points)]
    found = nearest_points(spark.createDataFrame(rows, "id_bano string, lat double, lon double")).collect()
    assert sorted(row["id_bano"] for row in found) == sorted(row[0] for row in rows)
    for name, nearest, distance in found:
        here = points[int(name)]
        least = min(metres(here, point) for i, point in enumerate(points) if str(i) != name)
        assert nearest != name and math.isclose(distance, least, rel_tol=1e-6, abs_tol=1e-3)
        assert math.isclose(metres(here, points[int(nearest)]), least, rel_tol=1e-6, abs_tol=1e-3)


def test_a_single_point_has_no_neighbour(spark):
    schema = "id_bano string, lat double, lon double"
    assert [tuple(row) for row in nearest_points(spark.createDataFrame([("a", 1.0, 2.0)], schema)).collect()] == [("a", None, None)]
    assert nearest_points(spark.createDataFrame([], schema)).collect() == []


def test_far_places_add_no_reads(spark):
    def reads(degrees):
        points = [(f"{i}", degrees * math.sin(i), degrees * math.cos(3 * i)) for i in range(300)] + [("far", -5 * degrees, 0.0)]
        plan = nearest_points(spark.createDataFrame(points, "id_bano string, lat double, lon double"))._jdf.queryExecution().optimizedPlan()
        return plan.collectLeaves().size()

    assert reads(0.0001) == reads(15.0) < 12


def test_missing_and_repeated_ids(spark):
    # b is at two places, and so are two addresses without an id.
    points = [("a", 10.0, 10.0), ("b", 10.00001, 10.0), ("b", 10.00002, 10.0), (None, 10.000001, 10.0), (None, 50.0, 50.0)]
    found = nearest_points(spark.createDataFrame(points, "id_bano string, lat double, lon double")).collect()
    assert sorted((row["id_bano"] or "", row["nearest_id"]) for row in found if row["id_bano"]) == [("a", "b"), ("b", "a")]
    assert [tuple(row) for row in found if not row["id_bano"]] == [(None, None, None)] * 2
    alone = nearest_points(spark.createDataFrame(points[1:], "id_bano string, lat double, lon double")).collect()
    assert {tuple(row) for row in alone} == {("b", None, None), (None, None, None)}


def test_the_reach_holds_another_place(spark):
    pick = random.Random(3)
    at = [[pick.uniform(0, 10 ** pick.randrange(2, 8)) for _ in "xyz"] for _ in range(300)]
    rows = with_reach(spark.createDataFrame([(str(i), *place) for i, place in enumerate(at)], "id string, x double, y double, z double"), 50.0).collect()
    assert len(rows) == 300
    for name, *here, reach in rows:
        assert min(math.dist(here, place) for i, place in enumerate(at) if str(i) != name) <= reach


def test_a_place_looks_only_into_the_cubes_in_reach(spark):
    # On the surface, off the middle of the cubes, with a neighbour closer than a cube is wide.
    radius = 6_371_000.0
    turns = [(math.radians(-80 + i * 0.8), math.radians(i * 1.7)) for i in range(200)]
    rows = [(str(i), radius * (1 + math.cos(a) * math.cos(b)), radius * (1 + math.cos(a) * math.sin(b)), radius * (1 + math.sin(a)), 20.0) for i, (a, b) in enumerate(turns)]
    found = cells_in_reach(spark.createDataFrame(rows, "id string, x double, y double, z double, reach double"), 50.0)
    assert found.select("id").distinct().count() == 200 and found.count() < 200 * 6


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def test_misspelt_streets_equal_all_pairs(spark):
    pick = random.Random(2)
    letters = "aéb c"

    def changed(name):
        for _ in range(pick.randrange(5)):
            at = pick.randrange(len(name) + 1)
            name = name[:at] + pick.choice(["", pick.choice(letters)]) + name[at + pick.randrange(2):]
        return name

    names = ["", "a", "é", "ab", "rue du port"] + ["".join(pick.choice(letters) for _ in range(n)) for n in (8, 20, 37, 39, 40, 41, 42, 44, 90, 500)]
    names += [changed(name) for name in names * 12]
    rows = [address(i, pick.choice([name, name.upper(), f" {name}"]), pick.choice(["Ville", "ville "]), pick.choice(["01000", None])) for i, name in enumerate(names)]
    counts = {}
    for _, _, street, postcode, town, *_ in rows:
        key = (town.lower().strip(" "), postcode, street.lower().strip(" "))
        counts[key] = counts.get(key, 0) + 1
    expected = {(*a[:2], a[2], b[2], n, counts[a], counts[b]) for a in counts for b in counts
                if a[:2] == b[:2] and a[2] < b[2] and abs(len(a[2]) - len(b[2])) <= 2 and 1 <= (n := edits(a[2], b[2])) <= 2}
    found = [tuple(row) for row in similar_streets(spark.createDataFrame(rows, ADDRESS_SCHEMA)).collect()]
    assert len(found) == len(set(found)) and set(found) == expected and len(expected) > 100


def test_the_index_of_street_names_is_not_broadcast(spark):
    rows = [address(i, street) for i, street in enumerate(["rue du port", "rue du pont"])]
    tree = similar_streets(spark.createDataFrame(rows, ADDRESS_SCHEMA))._jdf.queryExecution().executedPlan().toString().splitlines()
    depth = [len(line) - len(line.lstrip(" :+-*()0123456789")) for line in tree]
    assert any("Generate" in line for line in tree)
    for i, line in enumerate(tree):
        if "BroadcastExchange" in line:
            below = next((j for j in range(i + 1, len(tree)) if depth[j] <= depth[i]), len(tree))
            assert not any("Generate" in under for under in tree[i:below])
