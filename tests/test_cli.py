from strata.__main__ import _query_functions, main


def test_every_dataset_query_is_reachable():
    names = _query_functions()
    for expected in ("severity_by_weather", "top_zone_routes", "price_per_m2_by_commune", "genre_popularity", "accident_clusters"):
        assert expected in names
    assert "load_raw" not in names and "bronze_to_gold" not in names


def test_query_command_writes_its_result(spark, data_root, tmp_path):
    out = str(tmp_path / "ranking")
    assert main(["query", "department_ranking", "--source", f"{data_root}/sf0.001", "--write", out]) == 0
    assert spark.read.parquet(out).columns == ["dep", "nb_accidents", "rang"]


def test_job_command_writes_silver_and_gold(data_root, tmp_path):
    out = tmp_path / "taxi"
    assert main(["taxi", "--source", f"{data_root}/sf0.001", "--out", str(out)]) == 0
    assert (out / "silver" / "trips").is_dir()
    for name in ("revenue_by_weekday_hour", "top_zone_routes", "zones_ranked_by_mean_tip"):
        assert any(p.suffix == ".parquet" for p in (out / "gold" / name).iterdir())
