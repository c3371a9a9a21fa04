import random

from strata.plans import films
from strata.plans.films import similar_audiences


def test_similar_audiences_are_found(spark):
    rng = random.Random(8)
    audiences = {}
    for pair in range(150):
        shared = rng.sample(range(5000), 60)
        for film in (2 * pair, 2 * pair + 1):
            audiences[film] = {*shared[:40], *rng.sample(range(5000), 40)}
    rows = [(user, film) for film, users in audiences.items() for user in users]
    found = {(r["movie_a"], r["movie_b"]): r for r in similar_audiences(spark.createDataFrame(rows, "userId long, movieId long")).collect()}
    wanted = {}
    for a in audiences:
        for b in range(a + 1, len(audiences)):
            common = len(audiences[a] & audiences[b])
            if common / len(audiences[a] | audiences[b]) >= 0.3:
                wanted[a, b] = common
    assert {k: r["n_common"] for k, r in found.items()}.items() <= wanted.items()
    assert len(found) >= 0.9 * len(wanted) > 100
    # Films with a tenth of their users in common agree in three values once in a thousand times, in two once in a hundred.
    assert all(len(set(band)) == 3 for band in films.BANDS)
