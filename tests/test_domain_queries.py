import pytest

from strata.plans import films, property_sales as prop, sql, taxi
from tests.helpers import compare_with_sql

CASES = [
    (taxi, "trips_invalid_filtered"),
    (taxi, "trips_fill_missing"),
    (taxi, "trip_duration_bands"),
    (taxi, "trips_with_zones"),
    (taxi, "top_zone_routes"),
    (taxi, "revenue_by_weekday_hour"),
    (taxi, "zones_ranked_by_mean_tip"),
    (taxi, "trips_monthly_trend"),
    (taxi, "daily_trips_moving_average"),
    (taxi, "fare_anomalies"),
    (taxi, "fare_per_mile_by_pickup_zone"),
    (taxi, "trips_by_payment_type"),
    (taxi, "trips_per_vendor_month"),
    (prop, "property_transactions"),
    (taxi, "taxi_bronze_to_gold"),
    (prop, "dwellings_valid"),
    (prop, "dwelling_price_per_m2"),
    (prop, "price_per_m2_by_commune"),
    (prop, "communes_ranked_by_price"),
    (prop, "property_type_shares"),
    (prop, "mutations_monthly_price_trend"),
    (prop, "mutations_bronze_to_gold"),
    (prop, "dwelling_price_by_rooms"),
    (films, "ratings_latest_upsert"),
    (films, "top_rated_movies_min_votes"),
    (films, "genre_popularity"),
    (films, "movies_ranked_within_genre"),
    (films, "ratings_per_user"),
    (films, "ratings_monthly_trend"),
    (films, "movielens_bronze_to_gold"),
    (films, "users_active_per_month"),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_tip_regression_matches_closed_form(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    df = taxi.tip_regression(spark, path)
    compare_with_sql(df, sql.statement("tip_regression"), path, rel=1e-6, abs_=1e-8)
