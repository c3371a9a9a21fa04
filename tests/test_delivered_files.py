"""Whole jobs from delivered files to silver and gold; all rows are made up for the tests."""

import gzip
from datetime import datetime

from strata.operators import quality
from strata.plans import films, property_sales, taxi
from strata.sources import csv_scan_typed, newest_parts
from strata.specs import CARACT, MUTATIONS, TRIPS, ZONES


def _sale(**values) -> str:
    return "|".join(str(values.get(c, "")) for c in MUTATIONS.columns)


def test_property_job_reads_compressed_latin1_files(spark, tmp_path):
    place = {"code_commune": "01004", "nom_commune": "Ambérieu", "code_departement": "01", "date_mutation": "2023-01-05"}
    house = _sale(id_mutation="a", type_local="Maison", valeur_fonciere=200000.0, surface_reelle_bati=100, **place)
    flat = _sale(id_mutation="b", type_local="Appartement", valeur_fonciere=120000.0, surface_reelle_bati=30, **place)
    token = _sale(id_mutation="c", type_local="Maison", valeur_fonciere=1.0, surface_reelle_bati=80, **place)
    header = "|".join(MUTATIONS.columns)
    for name, rows in (("mutations-1", [house, house]), ("mutations-2", [flat, token])):
        (tmp_path / f"{name}.csv.gz").write_bytes(gzip.compress("\n".join([header, *rows, ""]).encode("latin-1")))
    delivered = property_sales.load_delivered(spark, f"{tmp_path}/mutations*.csv.gz")
    out = str(tmp_path / "out")
    assert [tuple(r) for r in property_sales.bronze_to_gold(delivered, out).collect()] == [("01", 4, 2, 2)]
    prices = spark.read.parquet(f"{out}/gold/price_per_m2_by_commune").collect()
    assert [(r.nom_commune, r.n_rows, r.mean_prix_m2, r.median_prix_m2) for r in prices] == [("Ambérieu", 2, 3000.0, 3000.0)]


def test_film_job_reads_comma_separated_files(spark, tmp_path):
    ratings = [f"{user},7,4.0,100" for user in range(50)] + ["1,7,1.0,50", "1,8,2.0,60"]
    (tmp_path / "ratings.csv").write_text("\n".join(["userId,movieId,rating,timestamp", *ratings, ""]))
    (tmp_path / "movies.csv").write_text('movieId,title,genres\n7,"""Blue"" Door, The (1999)",Comedy|Drama\n8,Short (2001),Drama\n')
    out = str(tmp_path / "out")
    counts = films.bronze_to_gold(*films.load_delivered(spark, str(tmp_path)), out).collect()
    assert sorted(map(tuple, counts)) == [("movies", 2, 2), ("ratings", 52, 51)]
    top = spark.read.parquet(f"{out}/gold/top_rated_movies_min_votes").collect()
    assert [(r.title, r.n_ratings, r.mean_rating) for r in top] == [('"Blue" Door, The (1999)', 50, 4.0)]
    genres = spark.read.parquet(f"{out}/gold/genre_popularity").collect()
    assert {r.genre: (r.n_ratings, r.n_movies) for r in genres} == {"Comedy": (50, 1), "Drama": (51, 2)}


def test_quoted_property_files_keep_text_apart_from_null(spark, tmp_path):
    columns = {c: "" for c in MUTATIONS.columns} | {"valeur_fonciere": "2.5", "code_departement": "01", "date_mutation": "2024-02-29"}
    rows = [
        {"id_mutation": "a", "nom_commune": '" Saint ""X"", \nY\\ "', "code_postal": '""'},
        {"id_mutation": "b", "date_mutation": "2023-02-29"},
        {"id_mutation": "c", "date_mutation": "2024-2-3", "code_departement": "2A"},
        {"id_mutation": "d", "valeur_fonciere": "1"},
    ]
    text = "\n".join([",".join(columns), *[",".join((columns | r).values()) for r in rows], ""])
    (tmp_path / "sales.csv.gz").write_bytes(gzip.compress(text.encode()))
    for _ in range(2):  # a second run replaces the first
        silver = property_sales.files_to_gold(spark, f"{tmp_path}/sales.csv.gz", str(tmp_path / "out"))
    found = {r.id_mutation: (r.nom_commune, r.code_postal, str(r.date_mutation), r.code_departement) for r in silver.collect()}
    assert found == {
        "a": (' Saint "X", \nY\\ ', "", "2024-02-29", "01"),
        "b": (None, None, "None", "01"),
        "c": (None, None, "None", "2A"),
    }


def test_corrected_month_replaces_only_that_month(spark, tmp_path):
    ride = {c: None for c in TRIPS.columns} | {"fare_amount": 1.0, "trip_distance": 1.0, "total_amount": 5.0, "PULocationID": 1, "DOLocationID": 2}

    def rides(*days: tuple[int, float]):
        rows = [
            ride | {"tpep_pickup_datetime": datetime(2024, m, 3, 8), "tpep_dropoff_datetime": datetime(2024, m, 3, 9), "total_amount": a}
            for m, a in days
        ]
        return spark.createDataFrame([tuple(r.values()) for r in rows], TRIPS.schema)

    zones = spark.createDataFrame([(1, "B", "One", None), (2, "B", "Two", None)], ZONES.schema)
    first, corrected, out = rides((1, 5.0), (2, 0.0), (2, 1.0)), rides((2, 7.0)), str(tmp_path)
    taxi.bronze_to_gold(first, zones, out)
    stored = tmp_path / "silver/trips"
    january = newest_parts(spark, str(stored), "pickup_month")["2024-01"]
    # A month half written by a job that died: without the mark of a complete one.
    (stored / "update=2/pickup_month=2024-02").mkdir(parents=True)
    once = sorted(map(tuple, taxi.refresh_month(corrected, zones, "2024-02", out).collect()))
    assert once == [("2024-01", 1, 5, 1, 5), ("2024-02", 2, 1, 1, 7)]
    again = sorted(map(tuple, taxi.refresh_month(corrected, zones, "2024-02", out).collect()))
    assert again == [("2024-01", 1, 5, 1, 5), ("2024-02", 1, 7, 1, 7)]
    assert january == newest_parts(spark, str(stored), "pickup_month")["2024-01"]
    assert [p.name for p in stored.glob("update=*/*")] == ["pickup_month=2024-02"] * 3
    assert {r.revenue for r in spark.read.parquet(f"{out}/gold/revenue_by_weekday_hour").collect()} == {5, 7}
    gone = sorted(map(tuple, taxi.refresh_month(rides(), zones, "2024-02", out).collect()))
    assert gone == [("2024-01", 1, 5, 1, 5), ("2024-02", 1, 7, 0, 0)]


def test_headers_are_compared_for_every_file_of_a_folder(spark, tmp_path):
    folder = tmp_path / "two files"
    folder.mkdir()
    (folder / "a.csv").write_bytes(b"id;name\r\n1;x\r\n")
    (folder / "b.csv").write_bytes(b"id;label;more\n2;y;z\n")
    (folder / "c.csv").write_bytes(b"")
    found = quality.header_conformance(spark, {"t": str(folder)}, {"t": ["id", "name"]}).collect()
    assert sorted((r.position, r.header_name, r.matches) for r in found) == [
        (1, "id", True), (1, "id", True), (2, "label", False), (2, "name", True), (3, "more", False),
    ]


def test_empty_text_is_not_null_in_any_delimited_file(spark, tmp_path):
    for spec, sep, encoding in ((CARACT, ";", "UTF-8"), (MUTATIONS, "|", "ISO-8859-1")):
        texts = [f.name for f in spec.schema if f.dataType.simpleString() == "string"]
        rows = [{c: '""' for c in texts}, {}, {c: "é " for c in texts}]
        lines = [sep.join(spec.columns), *[sep.join(row.get(c, "") for c in spec.columns) for row in rows]]
        # A line of empty fields only needs no value to be read: it has separators.
        (tmp_path / spec.name).write_text("\n".join([*lines, ""]), encoding=encoding)
        found = csv_scan_typed(spark, str(tmp_path / spec.name), spec.schema, sep=sep, encoding=encoding).collect()
        assert [{row[c] for c in texts} for row in found] == [{""}, {None}, {"é "}]
        assert all(row[c] is None for row in found for c in spec.columns if c not in texts)
