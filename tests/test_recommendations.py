import numpy as np

from strata.operators.ml import Catalogue, als_recommend, best_items


def test_search_equals_scoring_all_pairs():
    rng = np.random.default_rng(1)
    items = (rng.normal(size=(900, 4)) * rng.exponential(size=(900, 1))).astype("float32")
    items[300:330] = items[5]  # equal scores
    ids = rng.permutation(5000)[:900].astype("int32")
    users = rng.normal(size=(60, 4)).astype("float32")
    rated = [rng.choice(ids, n, replace=False) for n in [0, 1, 895, 900, *rng.integers(0, 900, 56)]]
    rated[1] = np.array([-7, 9999], "int32")  # not in the catalogue
    row, rank, item, score = Catalogue(ids, items).best(users, rated, 10)
    got = [[] for _ in users]
    for r, n, i, s in sorted(zip(row, rank, item, score)):
        got[r].append(i)
        assert n == len(got[r]) and np.isclose(s, users[r].astype(float) @ items[ids == i][0])
    for user, known, found in zip(users.astype(float), rated, got):
        scores = sum(user[f] * items[:, f].astype(float) for f in range(4))
        assert found == [i for _, i in sorted(zip(-scores, ids)) if i not in set(known)][:10]


def test_rarely_rated_items_are_recommended(spark):
    # All have rated the 600 popular items; each of the other 60 has one rating.
    rows = [(u, i, float(1 + (u * i) % 5)) for u in range(6) for i in range(600)] + [(i % 6, i, 5.0) for i in range(600, 660)]
    found = als_recommend(spark.createDataFrame(rows, "u long, i long, r double"), "u", "i", "r").collect()
    assert sorted((r["u"], r["rank"]) for r in found) == [(u, n) for u in range(6) for n in range(1, 11)]
    assert all(r["i"] >= 600 and r["i"] % 6 != r["u"] for r in found)


def test_items_searched_in_parts_give_the_same_best(spark):
    rng = np.random.default_rng(2)
    items = spark.createDataFrame([(i, rng.integers(-3, 4, 3).astype(float).tolist()) for i in range(200)], "id int, features array<float>")
    users = spark.createDataFrame(
        [(u, rng.normal(size=3).tolist(), rng.choice(200, 20 * u, replace=False).tolist()) for u in range(10)],
        "id int, features array<float>, rated array<int>",
    )
    whole, parts = (sorted(map(tuple, best_items(users, items, 5, shared).collect())) for shared in (1000, 60))
    assert whole == parts and len(whole) == 50
