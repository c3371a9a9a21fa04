"""Exact percentiles without gathering a group, against a brute-force computation."""

import random

import pytest

from strata.operators.sketch import exact_percentiles_per_group


def brute(values, p):
    v = sorted(values)
    pos = p * (len(v) - 1)
    lo, hi = int(pos // 1), -int(-pos // 1)
    if lo == hi:
        return v[lo]
    return (hi - pos) * v[lo] + (pos - lo) * v[hi]


@pytest.mark.parametrize("accuracy", [10_000, 50])
def test_matches_brute_force_with_ties_nulls_and_big_groups(spark, accuracy):
    rng = random.Random(7)
    rows = []
    # Invented groups: one large with many ties, one tiny, one single value, one with a null key.
    rows += [("big", float(rng.choice([1, 2, 2, 3, 5, 8, 13]) + rng.randint(0, 40) / 4)) for _ in range(6000)]
    rows += [("tiny", 4.0), ("tiny", 1.0), ("tiny", None)]
    rows += [("one", 7.5)]
    rows += [(None, 2.0), (None, 6.0)]
    df = spark.createDataFrame(rows, "g string, x double")
    probs = [0.25, 0.5, 0.75, 0.9]
    got = {r.g: r for r in exact_percentiles_per_group(df, "g", "x", probs, ["q25", "q50", "q75", "q90"], accuracy).collect()}
    groups = {}
    for g, x in rows:
        if x is not None:
            groups.setdefault(g, []).append(x)
    assert set(got) == set(groups)
    for g, values in groups.items():
        for p, name in zip(probs, ["q25", "q50", "q75", "q90"]):
            assert getattr(got[g], name) == pytest.approx(brute(values, p), rel=1e-12, abs=1e-12), (g, p)


def test_single_percentile_matches_brute_force(spark):
    rows = [("a", float(x % 17)) for x in range(500)] + [("b", 3.0)]
    df = spark.createDataFrame(rows, "g string, x double")
    got = {r.g: r.med for r in exact_percentiles_per_group(df, "g", "x", [0.5], ["med"], accuracy=20).collect()}
    assert got == {"a": brute([x for g, x in rows if g == "a"], 0.5), "b": 3.0}


def test_extra_aggregates_and_all_null_groups(spark):
    from pyspark.sql import functions as F

    rows = [("a", 1.0), ("a", 3.0), ("a", None), ("b", None)]
    df = spark.createDataFrame(rows, "g string, x double")
    out = exact_percentiles_per_group(df, "g", "x", [0.5], ["med"], extra=[F.count(F.lit(1)).alias("n")])
    assert out.columns == ["g", "n", "med"]
    assert sorted(map(tuple, out.collect())) == [("a", 3, 2.0), ("b", 1, None)]
