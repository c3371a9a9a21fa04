"""Model fitting with MLlib: least-squares regression and low-rank factorisation.

Both run as distributed Spark jobs.  The normal-equation solver sums the
small ``X'X`` and ``X'y`` matrices across tasks in one pass; ALS alternates
distributed least-squares steps and checkpoints its lineage to the session's
checkpoint folder.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import reduce

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.ml import Pipeline
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.recommendation import ALS
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.workspace import stored


def fit_least_squares(
    df: DataFrame,
    features: Sequence[str],
    label: str,
    model_path: str,
    coef_names: Sequence[str],
) -> DataFrame:
    """Ordinary least squares of ``label`` on ``features``; the fitted pipeline is saved.

    Returns one row: training rows, intercept, one coefficient per feature,
    root mean squared error and R² on the training rows.  Rows with a null
    feature or label are left out.
    """
    rows = df.select(*features, label).na.drop()
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=list(features), outputCol="_features"),
            LinearRegression(
                featuresCol="_features",
                labelCol=label,
                regParam=0.0,
                elasticNetParam=0.0,
                solver="normal",
                fitIntercept=True,
            ),
        ]
    )
    model = pipeline.fit(rows)
    model.write().overwrite().save(model_path)
    lr = model.stages[-1]
    summary = lr.summary
    values = (
        int(summary.numInstances),
        float(lr.intercept),
        *[float(c) for c in lr.coefficients],
        float(summary.rootMeanSquaredError),
        float(summary.r2),
    )
    schema = ", ".join(
        ["n_rows bigint", "intercept double"] + [f"{n} double" for n in coef_names] + ["rmse double", "r2 double"]
    )
    return df.sparkSession.createDataFrame([values], schema)


# Items scored at a time, and users they are scored for.
ITEM_BLOCK, USER_BLOCK = 256, 256
# Items whose factors are sent to every task at a time, about 44 bytes each.
SHARED_ITEMS = 1_000_000


def als_model(user: str, item: str, rating: str, blocks: int, rank: int = 10, max_iter: int = 10, reg: float = 0.1, seed: int = 42) -> ALS:
    return ALS(
        userCol=user,
        itemCol=item,
        ratingCol=rating,
        rank=rank,
        numUserBlocks=blocks,
        numItemBlocks=blocks,
        maxIter=max_iter,
        regParam=reg,
        seed=seed,
        coldStartStrategy="drop",
        nonnegative=False,
        checkpointInterval=5,
    )


class Catalogue:
    """Item factors by falling length, searched for each user's best new items.

    A score is at most the product of the two factors' lengths.  So a user is
    done once no later item is long enough to reach their ``k``-th best score.
    """

    def __init__(self, ids: np.ndarray, factors: np.ndarray) -> None:
        lengths = np.linalg.norm(factors.astype(float), axis=1)
        order = np.lexsort((ids, -lengths))
        self.ids, self.factors, self.lengths = ids[order], factors[order], lengths[order]
        self.by_id = np.argsort(self.ids)

    def places(self, ids: np.ndarray) -> np.ndarray:
        """Where the items stand; -1 for those without factors."""
        at = np.searchsorted(self.ids, ids, sorter=self.by_id)
        found = self.by_id[np.minimum(at, len(self.ids) - 1)]
        return np.where(self.ids[found] == ids, found, -1)

    def best(self, users: np.ndarray, rated: list[np.ndarray], k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Rows of ``users`` with rank, item and score of their ``k`` best items not in ``rated``; ties go to the smaller id."""
        users = users.astype(float)
        reach = np.linalg.norm(users, axis=1) * (1 + 1e-9)  # above any rounding of a score
        owner, place = np.repeat(np.arange(len(users)), [len(r) for r in rated]), self.places(np.concatenate(rated))
        order = np.argsort(place)
        owner, place = owner[order], place[order]
        floor, searching = np.full(len(users), -np.inf), np.arange(len(users))
        row, rank, item, score = np.empty(0, int), np.empty(0, int), self.ids[:0], np.empty(0)
        for at in range(0, len(self.ids), ITEM_BLOCK):
            searching = searching[reach[searching] * self.lengths[at] >= floor[searching]]
            if not len(searching):
                break
            block = self.factors[at : at + ITEM_BLOCK].astype(float)
            # Summed in one order for all, so that equal factors get equal scores.
            scores = sum(np.multiply.outer(users[searching, f], block[:, f]) for f in range(block.shape[1]))
            slot = np.full(len(users), -1)
            slot[searching] = np.arange(len(searching))
            known = slice(*np.searchsorted(place, [at, at + ITEM_BLOCK]))
            mine = slot[owner[known]] >= 0
            scores[slot[owner[known]][mine], place[known][mine] - at] = np.nan
            who, which = np.nonzero(scores >= floor[searching, None])
            row = np.concatenate((row, searching[who]))
            item = np.concatenate((item, self.ids[at + which]))
            score = np.concatenate((score, scores[who, which]))
            order = np.lexsort((item, -score, row))
            row, item, score = row[order], item[order], score[order]
            rank = np.arange(len(row)) - np.searchsorted(row, row) + 1
            top = rank <= k
            row, rank, item, score = row[top], rank[top], item[top], score[top]
            floor[row[rank == k]] = score[rank == k]
        return row, rank, item, score


def als_recommend(ratings: DataFrame, user: str, item: str, rating: str, k: int = 10, shared_items: int = SHARED_ITEMS) -> DataFrame:
    """Top ``k`` new items per user from a seeded ALS factorisation: user, rank, item, score.

    Every item that the user has not rated can be recommended; only a user with
    fewer than ``k`` such items gets fewer.  The result equals that of scoring
    all pairs, but items are taken by falling length of their factors and a
    user's search ends when the rest cannot reach their top ``k``.
    """
    blocks = ratings.sparkSession.sparkContext.defaultParallelism
    model = als_model(user, item, rating, blocks).fit(ratings.select(user, item, rating))
    rated = ratings.groupBy(F.col(user).cast("int").alias("id")).agg(F.collect_set(F.col(item).cast("int")).alias("rated"))
    found = best_items(model.userFactors.join(rated, "id"), model.itemFactors, k, shared_items)
    return found.toDF(user, "rank", item, "predicted_rating")


def best_items(users: DataFrame, items: DataFrame, k: int, shared_items: int = SHARED_ITEMS) -> DataFrame:
    """The ``k`` items with the best scores for each user: ``user, rank, item, score``.

    ``items`` has ``id, features``, and ``users`` also the ``rated`` items to leave
    out.  Item factors are sent to every task; of more than ``shared_items``, one
    part after another is sent and searched, and each user's best of all parts stay.
    """
    spark = users.sparkSession
    parts = max(1, -(-items.count() // shared_items))
    if parts > 1:
        users = stored(users, "user-factors")  # read for every part
    results = []
    for part in range(parts):
        some = items.where(F.pmod(F.xxhash64("id"), F.lit(parts)) == part).toArrow()
        if not len(some):
            continue
        factors = some["features"].combine_chunks().flatten().to_numpy().reshape(len(some), -1)
        shared = spark.sparkContext.broadcast(Catalogue(some["id"].to_numpy(), factors))
        best = users.mapInPandas(_searcher(shared, k), "user int, rank int, item int, score double")
        if parts > 1:
            best = stored(best, "best-items")
            shared.destroy()
        results.append(best)
    if len(results) == 1:
        return results[0]
    order = Window.partitionBy("user").orderBy(F.col("score").desc(), "item")
    ranked = reduce(DataFrame.unionByName, results).withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= k)


def _searcher(shared: Broadcast, k: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            for at in range(0, len(rows), USER_BLOCK):
                some = rows.iloc[at : at + USER_BLOCK]
                row, rank, found, score = shared.value.best(np.stack(some["features"]), list(some["rated"]), k)
                yield pd.DataFrame({"user": some["id"].to_numpy()[row], "rank": rank, "item": found, "score": score})

    return search


def als_predict_holdout(train: DataFrame, test: DataFrame, user: str, item: str, rating: str) -> DataFrame:
    """Fit on ``train`` and predict ``test``: the test rows with a ``prediction`` column.

    Test pairs whose user or item is unknown to the model are dropped.
    """
    blocks = train.sparkSession.sparkContext.defaultParallelism
    model = als_model(user, item, rating, blocks).fit(train.select(user, item, rating))
    return model.transform(test.select(user, item, rating))
