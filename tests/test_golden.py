"""Hand-made accident files with known answers.

The rows below are invented for the test: one exact copy, one keyless row, a
February 29 date, coordinates on and beyond the bounds, birth years and
speed limits on and beyond the bounds, and a person without an accident.
"""

import pytest

from strata.operators import clean, quality
from strata.plans import accidents
from strata.sources import dataset_load
from strata.specs import ACCIDENT_TABLES, CARACT, LIEUX, USAGERS

CARACT_CSV = """Num_Acc;jour;mois;an;hrmn;lum;dep;com;agg;int;atm;col;adr;lat;long
1;5;1;2024;17:30;1;75;75101;2;1;1;3;Allée A;48,85;2,35
1;5;1;2024;17:30;1;75;75101;2;1;1;3;Allée A;48,85;2,35
2;12;1;2024;17:05;1;75;75102;2;1;1;2;Rue B;48,87;2,34
3;4;1;2024;08:00;2;59;59183;2;1;5;6;Quai C;51,08;2,37
4;29;2;2024;00:10;3;2A;2A004;1;1;5;6;;41,92;8,74
5;6;1;2024;23:59;5;01;01053;1;1;2;1;Route D;46,20;5,22
6;7;1;2024;12:00;1;988;98818;1;1;2;1;Route E;-22,43;-178,09
;8;1;2024;09:00;1;13;13201;2;1;1;1;Rue F;43,30;5,37
"""

LIEUX_CSV = """Num_Acc;catr;voie;v1;v2;circ;nbv;vosp;prof;pr;pr1;plan;lartpc;larrout;surf;infra;situ;vma
1;4;A;0;;2;2;0;1;0;0;1;;;1;0;1;50
1;3;B;0;;2;2;0;1;0;0;1;;;1;0;1;0
2;4;C;0;;2;2;0;1;0;0;1;;;1;0;1;300
3;1;D;0;;2;2;0;1;0;0;1;;;1;0;1;900
4;3;E;0;;2;2;0;1;0;0;1;;;1;0;1;-1
5;3;F;0;;2;2;0;1;0;0;1;;;1;0;1;
"""

VEHICULES_CSV = """Num_Acc;id_vehicule;num_veh;senc;catv;obs;obsm;choc;manv;motor;occutc
1;v1;A01;1;7;0;2;1;1;1;
1;v2;B01;2;1;0;2;1;1;5;
2;v3;A01;1;7;0;2;1;1;1;
3;v4;A01;1;7;0;2;1;1;1;
4;v5;A01;1;33;0;2;1;1;1;
5;v6;A01;1;37;0;2;1;1;1;12
"""

USAGERS_CSV = """Num_Acc;id_usager;id_vehicule;num_veh;place;catu;grav;sexe;an_nais;trajet;secu1;secu2;secu3;locp;actp;etatp
1;u1;v1;A01;1;1;2;1;1900;1;1;0;;0;0;
1;u2;v2;B01;1;1;1;2;2024;1;1;0;;0;0;
2;u3;v3;A01;1;1;;1;1899;1;1;0;;0;0;
3;u4;v4;A01;1;1;2;1;2025;1;1;0;;0;0;
4;u5;v5;A01;2;2;3;2;1985;1;1;0;;0;0;
5;u6;v6;A01;10;3;4;1;;1;1;0;;0;A;
99;u7;v7;A01;1;1;2;1;1970;1;1;0;;0;0;
"""


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("golden")
    paths = {}
    for name, text in (("caract", CARACT_CSV), ("lieux", LIEUX_CSV), ("vehicules", VEHICULES_CSV), ("usagers", USAGERS_CSV)):
        p = root / f"{name}.csv"
        p.write_text(text, encoding="utf-8")
        paths[name] = str(p)
    return dataset_load(spark, paths, {s.name: s for s in ACCIDENT_TABLES})


def test_row_counts(tables):
    got = {r.table_name: r.n_rows for r in quality.row_counts(tables).collect()}
    assert got == {"caract": 8, "lieux": 6, "vehicules": 6, "usagers": 7}


def test_cleaning_removes_one_copy_and_one_keyless_row(tables):
    got = {r.table_name: r for r in quality.cleaning_audit(tables, "Num_Acc").collect()}
    assert (got["caract"].rows_before, got["caract"].rows_after) == (8, 6)
    assert got["caract"].removed_duplicates == 1 and got["caract"].removed_null_key == 1
    for t in ("lieux", "vehicules", "usagers"):
        assert got[t].rows_removed == 0


def test_bounds_null_values_and_keep_rows(tables):
    c = {r.Num_Acc: r for r in clean.clean_table(tables["caract"], CARACT).collect()}
    assert c[3].lat == pytest.approx(51.08)
    assert c[6].lat is None and c[6].long is None
    u = clean.clean_table(tables["usagers"], USAGERS).collect()
    years = {r.id_usager: r.an_nais for r in u}
    assert years["u1"] == 1900 and years["u2"] == 2024
    assert years["u3"] is None and years["u4"] is None
    assert sum(1 for v in years.values() if v is None) == 3
    speeds = sorted((r.vma for r in clean.clean_table(tables["lieux"], LIEUX).collect()), key=lambda v: (v is None, v))
    assert speeds == [0, 50, 300, None, None, None]


def test_severity_by_weather(tables):
    cleaned = accidents.clean_all(tables)
    got = {r.atm: (r.nb_usagers, r.pct_tues) for r in accidents.weather_severity(cleaned["usagers"], cleaned["caract"]).collect()}
    assert got == {5: (2, 50.0), 1: (3, 33.33), 2: (1, 0.0)}


def test_weekday_hour_counts(tables):
    rows = accidents.weekday_hour_counts(accidents.distinct_accidents(tables["caract"])).collect()
    got = {(r.jour_semaine, r.heure): r.nb_accidents for r in rows}
    assert got == {("Fri", 17): 2, ("Thu", 8): 1, ("Thu", 0): 1, ("Sat", 23): 1, ("Sun", 12): 1}
    assert rows[0].nb_accidents == 2


def test_department_ranking(tables):
    got = {r.dep: (r.nb_accidents, r.rang) for r in accidents.department_counts_ranked(accidents.distinct_accidents(tables["caract"])).collect()}
    assert got == {"75": (2, 1), "01": (1, 2), "2A": (1, 2), "59": (1, 2), "988": (1, 2)}


def test_crosstab_counts_each_person_once(tables):
    out = accidents.crosstab_persons(tables["usagers"], tables["caract"], tables["lieux"], tables["vehicules"])
    assert sum(r.n_persons for r in out.collect()) == 6


def test_cleaning_twice_equals_cleaning_once(tables):
    once = clean.deduplicate_keyed(tables["caract"], "Num_Acc")
    twice = clean.deduplicate_keyed(once, "Num_Acc")
    assert sorted(map(tuple, once.collect()), key=str) == sorted(map(tuple, twice.collect()), key=str)


def _snapshot(spark, root):
    silver = {}
    for spec in ACCIDENT_TABLES:
        df = accidents.read_silver(spark, f"{root}/silver/{spec.name}", spec)
        silver[spec.name] = sorted(map(tuple, df.collect()), key=str)
    gold = {}
    for name in ("severity_by_weather", "accidents_by_weekday_hour", "department_ranking"):
        gold[name] = sorted(map(tuple, spark.read.parquet(f"{root}/gold/{name}").collect()), key=str)
    return silver, gold


def test_whole_job_twice_gives_the_same_silver_and_gold(spark, tables, tmp_path):
    root = str(tmp_path / "lake")
    first = {r.table_name: (r.rows_read, r.rows_kept) for r in accidents.bronze_to_gold(tables, root).collect()}
    snap1 = _snapshot(spark, root)
    accidents.bronze_to_gold(tables, root).collect()
    assert _snapshot(spark, root) == snap1
    assert first == {"caract": (8, 6), "lieux": (6, 6), "vehicules": (6, 6), "usagers": (7, 7)}
    silver_caract = dict((r[0], r) for r in snap1[0]["caract"])
    assert silver_caract[6][-2] is None and silver_caract[6][-1] is None
