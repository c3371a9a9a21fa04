"""Film-rating jobs: latest ratings, per-user activity, genre and film rankings, trends, ALS.

``ratings`` holds one row per rating event; a user may re-rate a film later.
The rating table the analyses use keeps, for each user and film, the rating
with the greatest timestamp (the higher rating on a tie).  ``movies`` is the
catalogue, with genres joined by ``|``.

Per-film statistics are aggregated at film grain before genres are exploded,
so a blockbuster rated millions of times is one row when it meets the
catalogue.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions import safe_ratio
from strata.operators import clean, ml, quality, window
from strata.operators.join import attach_to_small
from strata.sources import csv_scan_typed, gold_write, newest_parts, newest_version, read_table, write_update, write_version
from strata.specs import MOVIES, RATINGS
from strata.workspace import fresh_dir, materialize, stored

NO_GENRE = "(no genres listed)"
MIN_VOTES_TOP = 50
MIN_VOTES_GENRE = 20


def load_ratings(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, RATINGS.name, RATINGS.schema)


def load_movies(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, MOVIES.name, MOVIES.schema)


def load_delivered(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """Ratings and films from ``ratings.csv`` and ``movies.csv``: commas, titles quoted with doubled quotes."""
    ratings = csv_scan_typed(spark, f"{folder}/{RATINGS.name}.csv", RATINGS.schema, sep=",")
    return ratings, csv_scan_typed(spark, f"{folder}/{MOVIES.name}.csv", MOVIES.schema, sep=",", quoted=True)


def latest_ratings(ratings: DataFrame) -> DataFrame:
    """One row per (user, film): greatest timestamp, then higher rating.

    Two hash aggregates, each with a map-side step: the highest rating per
    (user, film, timestamp) first, which also collapses copies, then the
    rating of the greatest timestamp per (user, film), now unique.  The
    result does not depend on how the ratings are split into batches or
    ordered, and no per-key sort is needed.
    """
    per_time = ratings.groupBy("userId", "movieId", "timestamp").agg(F.max("rating").alias("rating"))
    latest = per_time.groupBy("userId", "movieId").agg(
        F.max_by("rating", "timestamp").alias("rating"), F.max("timestamp").alias("timestamp")
    )
    return latest.select("userId", "movieId", "rating", "timestamp")


def merge_latest(current: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Merge a batch of ratings into a latest-rating table.

    Merging is the same reduction over the union, so merging a batch twice,
    or batches in any split and order, gives the same table.
    """
    rows = batch.select("userId", "movieId", "rating", "timestamp")
    if current is not None:
        rows = current.select("userId", "movieId", "rating", "timestamp").unionByName(rows)
    return latest_ratings(rows)


def store_merged(batch: DataFrame, store: str) -> str:
    """Merge ``batch`` into the newest version of the table in ``store``, as its next version.

    Returns the path of the new version.
    """
    spark = batch.sparkSession
    newest = newest_version(spark, store)
    current = spark.read.schema(RATINGS.schema).parquet(newest) if newest else None
    return write_version(merge_latest(current, batch), store)


def with_periods(ratings: DataFrame) -> DataFrame:
    """Every rating with the period in which it held: ``userId, movieId, rating, valid_from, valid_to``.

    A rating holds until the same user's next one of the same film.  Of several
    in one second the highest counts.
    """
    per_time = ratings.groupBy("userId", "movieId", F.col("timestamp").alias("valid_from")).agg(F.max("rating").alias("rating"))
    following = F.lead("valid_from").over(Window.partitionBy("userId", "movieId").orderBy("valid_from"))
    return per_time.select("userId", "movieId", "rating", "valid_from", following.alias("valid_to"))


HISTORY_BUCKETS = 16
HISTORY_SCHEMA = "userId long, movieId long, rating double, valid_from long, valid_to long"


def add_to_history(batch: DataFrame, store: str, buckets: int = HISTORY_BUCKETS) -> None:
    """Bring the stored rating history up to date with a batch of ratings, late ones included.

    The history is kept in buckets of users.  Only buckets with users of the
    batch are written anew, each as a next version, so the rest of the history is
    not touched.  Readers see a bucket's old version until the new one is
    complete.  Adding a batch again, or batches in another order, changes nothing.
    """
    spark = batch.sparkSession
    bucket = F.pmod(F.xxhash64("userId"), F.lit(buckets)).cast("string").alias("bucket")
    rows = stored(batch.select("userId", "movieId", "rating", "timestamp"), "rating-batch")
    touched = {row.bucket for row in rows.select(bucket).distinct().collect()}  # no more than the buckets
    parts = [path for name, path in newest_parts(spark, store, "bucket").items() if name in touched]
    if parts:
        known = spark.read.schema(HISTORY_SCHEMA).parquet(*parts)
        rows = rows.unionByName(known.select("userId", "movieId", "rating", F.col("valid_from").alias("timestamp")))
    write_update(with_periods(rows).select("*", bucket), store, "bucket")


def history(spark: SparkSession, store: str) -> DataFrame:
    """The stored rating history; a store must have had a batch."""
    return spark.read.schema(HISTORY_SCHEMA).parquet(*newest_parts(spark, store, "bucket").values())


def rating_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every rating with the period in which it held: newer ratings stored first, older ones added late, then read back."""
    ratings = load_ratings(spark, source_dir)
    store = fresh_dir(spark, "rating-history")
    late = F.pmod(F.xxhash64("userId", "movieId", "timestamp"), F.lit(3)) == 0
    for batch in (ratings.where(~late), ratings.where(late)):
        add_to_history(batch, store)
    return history(spark, store)


def ratings_latest_upsert(spark: SparkSession, source_dir: str) -> DataFrame:
    """Latest rating per user and film: older ratings stored first, newer ones merged in, then read back."""
    ratings = load_ratings(spark, source_dir)
    middle = ratings.agg(F.percentile_approx("timestamp", 0.5)).first()[0]
    newer = F.coalesce(F.col("timestamp") > F.lit(middle), F.lit(False))
    store = fresh_dir(spark, "latest-ratings")
    for batch in (ratings.where(~newer), ratings.where(newer)):
        store_merged(batch, store)
    return spark.read.schema(RATINGS.schema).parquet(newest_version(spark, store))


def film_stats(latest: DataFrame) -> DataFrame:
    """Ratings, rating sum and mean per film."""
    return latest.groupBy("movieId").agg(
        F.count(F.lit(1)).alias("n_ratings"),
        F.sum("rating").alias("_sum"),
        F.avg("rating").alias("mean_rating"),
    )


def top_rated(latest: DataFrame, movies: DataFrame, min_votes: int = MIN_VOTES_TOP, k: int = 20) -> DataFrame:
    """Best mean ratings among films with at least ``min_votes`` ratings, ranked 1 to ``k``."""
    stats = film_stats(latest).where(F.col("n_ratings") >= min_votes)
    order = [F.col("mean_rating").desc(), F.col("n_ratings").desc(), F.col("movieId").asc()]
    top = materialize(window.top_n(stats.select("movieId", "n_ratings", "mean_rating"), order, k, "rank"))
    named = attach_to_small(top, movies.select("movieId", "title"), "movieId")
    return named.select(F.col("rank").cast("int"), "movieId", "title", "n_ratings", "mean_rating").orderBy("rank")


def top_rated_movies_min_votes(spark: SparkSession, source_dir: str) -> DataFrame:
    """The twenty best-rated films with at least fifty latest ratings."""
    return top_rated(latest_ratings(load_ratings(spark, source_dir)), load_movies(spark, source_dir))


def film_genres(movies: DataFrame) -> DataFrame:
    """One row per film and genre; a film without listed genres has none."""
    exploded = movies.select("movieId", "title", F.explode(F.split("genres", r"\|")).alias("genre"))
    return exploded.where(F.col("genre") != NO_GENRE)


def genre_stats(latest: DataFrame, movies: DataFrame) -> DataFrame:
    """Ratings, rated films and mean rating per genre; a film counts in each of its genres."""
    per_film = film_stats(latest)
    joined = per_film.join(film_genres(movies), "movieId", "inner")
    agg = joined.groupBy("genre").agg(
        F.sum("n_ratings").cast("long").alias("n_ratings"),
        F.count(F.lit(1)).alias("n_movies"),
        F.sum("_sum").alias("_sum"),
    )
    return agg.select("genre", "n_ratings", "n_movies", (F.col("_sum") / F.col("n_ratings")).alias("mean_rating"))


def genre_popularity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ratings and mean rating per genre."""
    return genre_stats(latest_ratings(load_ratings(spark, source_dir)), load_movies(spark, source_dir))


def ranked_within_genre(latest: DataFrame, movies: DataFrame, min_votes: int = MIN_VOTES_GENRE, top: int = 5) -> DataFrame:
    """The ``top`` best-rated films of each genre among films with ``min_votes`` ratings."""
    stats = film_stats(latest).where(F.col("n_ratings") >= min_votes)
    joined = stats.join(film_genres(movies), "movieId", "inner")
    ranked = window.dense_rank_by(joined, [F.col("mean_rating").desc()], within=["genre"], top=top)
    return ranked.select("genre", "movieId", "title", "n_ratings", "mean_rating", F.col("rang").cast("int"))


def movies_ranked_within_genre(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five best-rated films of each genre (ties may add films)."""
    return ranked_within_genre(latest_ratings(load_ratings(spark, source_dir)), load_movies(spark, source_dir))


def ratings_per_user(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per user: ratings, distinct films, mean rating, first and last rating time."""
    rows = clean.drop_exact_duplicates(load_ratings(spark, source_dir))
    return rows.groupBy("userId").agg(
        F.count(F.lit(1)).alias("n_ratings"),
        F.count_distinct("movieId").alias("n_movies"),
        F.avg("rating").alias("mean_rating"),
        F.min("timestamp").alias("first_ts"),
        F.max("timestamp").alias("last_ts"),
    )


def utc_month(seconds: str) -> F.Column:
    """``YYYY-MM`` of Unix seconds in UTC, independent of the session time zone."""
    return F.date_format(F.date_from_unix_date(F.floor(F.col(seconds) / 86400).cast("int")), "yyyy-MM")


def against_earlier_mean(ratings: DataFrame) -> DataFrame:
    """Each distinct rating beside the mean of what its user had rated before that second.

    Sums are carried from day to day, so a user's ratings are never gathered in one task.
    """
    rows = clean.drop_exact_duplicates(ratings.select("userId", "movieId", "rating", "timestamp")).withColumn("one", F.lit(1))
    day = {"day": F.floor(F.col("timestamp") / 86400)}
    found = window.totals_by_slice(
        rows, ["userId"], "timestamp", day, {"n_before": "one", "sum_before": "rating"}, earlier_only=True
    )
    mean = safe_ratio("sum_before", "n_before")
    return found.select(
        "userId", "movieId", "rating", "timestamp", "n_before", mean.alias("mean_before"), (F.col("rating") - mean).alias("deviation")
    )


def rating_against_user_mean(spark: SparkSession, source_dir: str) -> DataFrame:
    """How far each rating lies from the mean of the user's earlier ratings."""
    return against_earlier_mean(load_ratings(spark, source_dir))


SESSION_PAUSE_S = 86_400


def sessions(ratings: DataFrame, pause_s: int = SESSION_PAUSE_S) -> DataFrame:
    """Each user's ratings in sessions, which a pause of more than ``pause_s`` seconds ends.

    Takes a table or a stream.  On a stream in complete mode a late rating
    extends a session or joins two, so the result equals that over the whole
    table.  A session's ratings are kept as a set: repeated rows count once.
    """
    # Times are whole seconds; half a second more lets a pause of exactly this length join.
    window_of = F.session_window(F.timestamp_seconds("timestamp"), f"{pause_s} seconds 500 milliseconds")
    held = ratings.groupBy("userId", window_of.alias("window")).agg(F.collect_set(F.struct("movieId", "rating", "timestamp")).alias("rows"))
    times = F.col("rows.timestamp")
    total = F.aggregate("rows.rating", F.lit(0.0), lambda total, rating: total + rating)
    return held.select(
        "userId",
        F.array_min(times).alias("session_start"),
        F.array_max(times).alias("session_end"),
        F.size(F.array_distinct("rows.movieId")).cast("long").alias("n_movies"),
        (total / F.size("rows")).alias("mean_rating"),
    )


# A film's signature has one least hash per value; films that agree in all values of a band are compared.
HASHES = 80
BANDS = [(at, (at + a) % HASHES, (at + b) % HASHES) for a, b in ((1, 3), (7, 26)) for at in range(HASHES)]


def similar_audiences(ratings: DataFrame, least_audience: int = 20, least_similarity: float = 0.3) -> DataFrame:
    """Pairs of films rated by largely the same users: ``movie_a, movie_b, n_common, similarity``.

    Similarity is the number of common users over that of all users of either
    film.  Candidates agree in a band of their MinHash signatures, and in two thirds of
    the values that films of the least similarity share on average; some 95 % of pairs at that similarity do.
    Common users are then counted exactly, from the side of the smaller audience.
    """
    audience = stored(ratings.select("movieId", "userId").distinct(), "audiences")
    least = [F.min(F.xxhash64(F.lit(seed), "userId")).alias(f"h{seed}") for seed in range(HASHES)]
    signed = audience.groupBy("movieId").agg(F.count(F.lit(1)).alias("n"), *least).where(F.col("n") >= least_audience)
    values = F.array(*[F.pmod(F.col(f"h{seed}"), F.lit(2**31 - 1)).cast("int") for seed in range(HASHES)])
    bands = [F.xxhash64(F.lit(at), *[f"h{seed}" for seed in seeds]) for at, seeds in enumerate(BANDS)]
    signed = stored(signed.select("movieId", "n", values.alias("signature"), F.array(*bands).alias("bands")), "signatures")
    banded = signed.select("movieId", "n", F.explode("bands").alias("band"))
    one, two = (banded.select(F.struct("n", "movieId").alias(name), "band") for name in ("small", "large"))
    # Audiences of too different sizes cannot be similar enough.
    met = one.join(two, "band").where((F.col("small") < F.col("large")) & (F.col("small.n") >= least_similarity * F.col("large.n")))
    pairs = met.select("small", "large").distinct()
    for side in ("small", "large"):
        pairs = pairs.join(signed.select(F.col("movieId").alias(f"{side}_id"), F.col("signature").alias(f"{side}_signature")), F.col(f"{side}.movieId") == F.col(f"{side}_id"))
    agreed = F.size(F.array_intersect("small_signature", "large_signature"))
    pairs = pairs.where(agreed >= least_similarity * HASHES * 2 / 3).select("small", "large")
    common = (
        pairs.join(audience.withColumnRenamed("movieId", "m"), F.col("small.movieId") == F.col("m"))
        .select("small", "large", "userId")
        .join(audience.withColumnRenamed("userId", "u"), (F.col("large.movieId") == F.col("movieId")) & (F.col("userId") == F.col("u")))
        .groupBy("small", "large")
        .agg(F.count(F.lit(1)).alias("n_common"))
    )
    similarity = F.col("n_common") / (F.col("small.n") + F.col("large.n") - F.col("n_common"))
    return common.select(
        F.least("small.movieId", "large.movieId").alias("movie_a"),
        F.greatest("small.movieId", "large.movieId").alias("movie_b"),
        "n_common",
        similarity.alias("similarity"),
    ).where(F.col("similarity") >= least_similarity)


def films_with_similar_audiences(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pairs of films that were rated by largely the same users."""
    return similar_audiences(load_ratings(spark, source_dir))


def ratings_monthly_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean rating per month with the change from the month before."""
    rows = clean.drop_exact_duplicates(load_ratings(spark, source_dir))
    months = rows.groupBy(utc_month("timestamp").alias("month")).agg(
        F.count(F.lit(1)).alias("n_ratings"), F.avg("rating").alias("mean_rating")
    )
    prev = window.previous_value(months, [F.col("month")], "mean_rating")
    return months.withColumn("mean_change", F.col("mean_rating") - prev)


def movie_recommendations_als(spark: SparkSession, source_dir: str) -> DataFrame:
    """Top ten film recommendations per user from a seeded ALS factorisation of latest ratings."""
    latest = latest_ratings(load_ratings(spark, source_dir))
    recs = ml.als_recommend(latest, "userId", "movieId", "rating", 10)
    titles = load_movies(spark, source_dir).select("movieId", "title")
    return recs.join(titles, "movieId", "left").select("userId", "rank", "movieId", "title", "predicted_rating")


def tag_recent(latest: DataFrame, share: float = 0.2) -> DataFrame:
    """Flag each user's most recent ratings (``_test``); the others are for training.

    A user's cut-off is the approximate ``1 - share`` quantile of their rating
    times, from a mergeable per-user sketch joined back at user grain.  Where
    that is the latest time itself, the ratings of that time are held out;
    users who rated at one time only stay entirely in training.
    """
    cut = latest.groupBy("userId").agg(
        F.percentile_approx("timestamp", 1.0 - share, 10_000).alias("_cut"),
        F.min("timestamp").alias("_first"),
        F.max("timestamp").alias("_last"),
    )
    at, last = F.col("timestamp"), F.col("_last")
    return latest.join(cut, "userId").withColumn(
        "_test", (F.col("_first") < last) & ((at > F.col("_cut")) | (at == last))
    )


def als_holdout_rmse(spark: SparkSession, source_dir: str) -> DataFrame:
    """Prediction error of the ALS model on each user's most recent ratings.

    One row: training and test ratings, test ratings the model could score
    (user and film seen in training), RMSE and mean absolute error.
    """
    tagged = tag_recent(latest_ratings(load_ratings(spark, source_dir)))
    train, test = tagged.where(~F.col("_test")), tagged.where(F.col("_test"))
    scored = ml.als_predict_holdout(train, test, "userId", "movieId", "rating")
    joined = tagged.join(scored.select("userId", "movieId", "prediction"), ["userId", "movieId"], "left")
    err = F.col("prediction") - F.col("rating")
    return joined.agg(
        F.count_if(~F.col("_test")).alias("n_train"),
        F.count_if(F.col("_test")).alias("n_test"),
        F.count("prediction").alias("n_scored"),
        F.sqrt(F.avg(err * err)).alias("rmse"),
        F.avg(F.abs(err)).alias("mae"),
    )


def clean_ratings(ratings: DataFrame) -> DataFrame:
    """Silver ratings: the latest rating per user and film (copies collapse)."""
    return latest_ratings(ratings)


def bronze_to_gold(ratings: DataFrame, movies: DataFrame, out_dir: str) -> DataFrame:
    """The film job: clean ratings, store silver, store the three rating analyses.

    Returns rows read and kept per table.
    """
    spark = ratings.sparkSession
    ratings_path, movies_path = f"{out_dir}/silver/ratings", f"{out_dir}/silver/movies"
    clean_ratings(ratings).write.mode("overwrite").parquet(ratings_path)
    movies.write.mode("overwrite").parquet(movies_path)
    latest = spark.read.schema(RATINGS.schema).parquet(ratings_path)
    films = spark.read.schema(MOVIES.schema).parquet(movies_path)
    gold_write(top_rated(latest, films), f"{out_dir}/gold/top_rated_movies_min_votes")
    gold_write(genre_stats(latest, films), f"{out_dir}/gold/genre_popularity")
    gold_write(ranked_within_genre(latest, films), f"{out_dir}/gold/movies_ranked_within_genre")

    read = quality.row_counts({"ratings": ratings, "movies": movies}).withColumnRenamed("n_rows", "rows_read")
    kept = quality.row_counts({"ratings": latest, "movies": films}).withColumnRenamed("n_rows", "rows_kept")
    return read.join(kept, "table_name").select("table_name", "rows_read", "rows_kept")


def files_to_gold(spark: SparkSession, folder: str, out_dir: str) -> DataFrame:
    """The film job from delivered files; returns every film of the silver catalogue with its ratings."""
    bronze_to_gold(*load_delivered(spark, folder), out_dir)
    latest = spark.read.schema(RATINGS.schema).parquet(f"{out_dir}/silver/ratings")
    films = spark.read.schema(MOVIES.schema).parquet(f"{out_dir}/silver/movies")
    return films.join(film_stats(latest), "movieId", "left").select(
        "movieId", "title", "genres", F.coalesce("n_ratings", F.lit(0)).cast("long").alias("n_ratings"), "mean_rating"
    )


def movielens_bronze_to_gold(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the film job into a fresh folder of the session's shared storage."""
    return bronze_to_gold(load_ratings(spark, source_dir), load_movies(spark, source_dir), fresh_dir(spark, "films"))


def users_active_per_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct rating users and distinct rating rows per UTC calendar month."""
    rows = clean.drop_exact_duplicates(load_ratings(spark, source_dir))
    return rows.groupBy(utc_month("timestamp").alias("month")).agg(
        F.count_distinct("userId").alias("n_users"), F.count(F.lit(1)).alias("n_ratings")
    )
