import math
import random
from itertools import product

import pytest

from strata.operators.graph import reachable_minimum
from strata.operators.near import EARTH_RADIUS_M, near_any, near_pairs
from strata.operators.spelled import _keyed, alike, within_edits
from strata.plans import places, sql
from tests.helpers import compare_with_sql


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", ["accidents_near_sales", "accident_clusters", "streets_in_accidents_and_sales"])
def test_query_matches_sql(spark, data_root, name, folder):
    path = f"{data_root}/{folder}"
    compare_with_sql(getattr(places, name)(spark, path), sql.statement(name), path)


def metres(a, b):
    (lat, lon), (lat2, lon2) = (map(math.radians, p) for p in (a, b))
    half = math.sin((lat2 - lat) / 2) ** 2 + math.cos(lat) * math.cos(lat2) * math.sin((lon2 - lon) / 2) ** 2
    return 2 * EARTH_RADIUS_M * math.asin(math.sqrt(min(half, 1)))


@pytest.mark.parametrize("centre", [(48.85, 2.35), (0.0, 0.0), (-21.1, 55.5), (60.0, 179.999), (89.999, 10.0), (-90.0, 0.0)])
def test_near_pairs_equal_those_of_measuring_all(spark, centre):
    rng = random.Random(3)
    wide = 0.03 / max(math.cos(math.radians(centre[0])), 1e-4)

    def point():
        lat = max(-90.0, min(90.0, centre[0] + rng.uniform(-0.02, 0.02)))
        return lat, (centre[1] + rng.uniform(-wide, wide) + 180) % 360 - 180

    one, two = ([point() for _ in range(150)] for _ in range(2))
    found = near_pairs(spark.createDataFrame(one, "lat double, lon double"), spark.createDataFrame(two, "other_lat double, other_lon double"), 700)
    pairs = sorted((tuple(r)[:4]) for r in found.select("lat", "lon", "other_lat", "other_lon").collect())
    assert pairs == sorted((*a, *b) for a, b in product(one, two) if metres(a, b) <= 700) and pairs


def test_others_near_several_points_of_a_group_count_once(spark):
    rng = random.Random(6)
    points = [(i % 40, 48 + rng.random() / 50, 2 + rng.random() / 50) for i in range(120)]
    others = [(48 + rng.random() / 50, 2 + rng.random() / 50, rng.randint(1, 3)) for _ in range(200)]
    found = near_any(
        spark.createDataFrame(points, "sale long, lat double, lon double"), spark.createDataFrame(others, "other_lat double, other_lon double, n long"), 500, "sale"
    )
    wanted = {}
    for sale in range(40):
        nearest = [(min(metres(p[1:], o[:2]) for p in points if p[0] == sale), o[2]) for o in others]
        near = [(m, n) for m, n in nearest if m <= 500]
        if near:
            wanted[sale] = (sum(n for _, n in near), pytest.approx(min(near)[0]))
    assert {r["sale"]: (r["n"], r["metres"]) for r in found.collect()} == wanted


def test_components_of_chains_and_rings(spark):
    chain = [(i, i + 1) for i in range(10, 40)]
    links = [*chain, (3, 50), (50, 51), (51, 3), (7, 7), (40, 12)]
    found = dict(map(tuple, reachable_minimum(spark.createDataFrame(links, "a long, b long")).collect()))
    assert found == {**{i: 10 for i in range(10, 41)}, 3: 3, 50: 3, 51: 3, 7: 7}


def test_clusters_equal_those_of_measuring_all(spark):
    rng = random.Random(5)
    spots = [(45 + rng.gauss(0, 0.03), 5 + rng.gauss(0, 0.04)) for _ in range(400)]
    # Two crowded places just within reach of each other, and a chain of single accidents.
    spots += [(46 + rng.random() / 1e4, 5.0) for _ in range(40)] + [(46.0088 + rng.random() / 1e4, 5.0) for _ in range(40)]
    spots += [(47.0, 5 + i * 0.012) for i in range(30)]
    rng.shuffle(spots)
    near = [[b for b, q in enumerate(spots) if metres(p, q) <= 1000] for p in spots]
    dense = {a for a, found in enumerate(near) if len(found) >= 3}
    cluster = {a: a for a in dense}
    for _ in spots:
        cluster = {a: min(cluster[b] for b in near[a] if b in dense) for a in dense}
    wanted = {a: (a in dense, cluster.get(a, min((cluster[b] for b in near[a] if b in dense), default=None))) for a in range(len(spots))}
    accidents = spark.createDataFrame([(a, *p) for a, p in enumerate(spots)], "Num_Acc long, lat double, lon double")
    assert {r["Num_Acc"]: (r["dense"], r["cluster"]) for r in places.dense_groups(accidents).collect()} == wanted


def test_a_crowd_is_not_measured_pair_by_pair(spark, monkeypatch):
    measured = []

    def counted(*tables):
        found = near_pairs(*tables)
        measured.append(found.count())
        return found

    monkeypatch.setattr(places, "near_pairs", counted)
    crowd = spark.range(3000).selectExpr("id as Num_Acc", "48 + id / 1e6 as lat", "2 + id / 1e6 as lon")
    assert places.dense_groups(crowd).where("dense and cluster = 0").count() == 3000
    assert sum(measured) < 3000


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_texts_within_edits_equal_those_of_comparing_all(spark):
    rng = random.Random(4)
    names = sorted({"".join(rng.choices("ab c", k=rng.randint(1, 9))) for _ in range(160)} | {"rue de la paix", "rue de la paiz", "ruelaa paix"})
    one, two = ([(g, n) for g in "xy" for n in names if rng.random() < 0.5] for _ in range(2))
    found = within_edits(*(spark.createDataFrame(t, "group string, name string") for t in (one, two)))
    wanted = [(g, a, b, edit_distance(a, b)) for (g, a), (h, b) in product(one, two) if g == h and edit_distance(a, b) <= 2]
    assert sorted(map(tuple, found.collect())) == sorted(wanted)


def test_names_of_few_syllables_are_seldom_compared(spark):
    syllables = ["mar", "val", "sur", "lan", "ois", "ville", "mont", "ber", "cour", "tor", "bel", "pre"]
    names = [("x", "rue " + "".join(s)) for s in product(syllables, repeat=3)]
    keyed = _keyed(spark.createDataFrame(names, "group string, name string"), 2)
    met = keyed.groupBy("group", "key").count().selectExpr("sum(count * (count - 1) / 2) as pairs").first()["pairs"]
    assert met < len(names) ** 2 / 2 / 50


def test_long_texts_meet_wherever_they_differ(spark):
    text = "avenue du marechal leclerc"
    places = [(a, b) for a in range(0, 26, 3) for b in range(a + 1, 26, 4)]
    edits = [("", "#"), ("##", ""), ("#", "#"), ("", "")]
    changed = {text[:a] + x + text[a + 1 : b] + y + text[b + 1 :] for (a, b), (x, y) in product(places, edits)}
    one, two = [("x", text)], [("x", t) for t in sorted(changed | {text})]
    found = within_edits(*(spark.createDataFrame(t, "group string, name string") for t in (one, two)))
    wanted = [("x", text, t, edit_distance(text, t)) for _, t in two if edit_distance(text, t) <= 2]
    assert sorted(map(tuple, found.collect())) == sorted(wanted) and wanted


def test_names_made_alike():
    assert alike("  Rue\tde  l'ÉGLISE ") == "rue de l'eglise"
    assert alike("   ") == ""
