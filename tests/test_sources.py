"""Typed delimited reads on awkward lines, and audits on an empty table.

Every file here is made up for the test.
"""

from pyspark.sql.types import _parse_datatype_string

from strata.operators import quality
from strata.plans import accidents
from strata.sources import csv_scan_typed

SCHEMA = "id BIGINT, n INT, label STRING"


def _read(spark, tmp_path, text, **kw):
    p = tmp_path / "t.csv"
    p.write_bytes(text.encode(kw.pop("encoding_bytes", "utf-8")))
    return csv_scan_typed(spark, str(p), _schema(spark), **kw)


def _schema(spark):
    return _parse_datatype_string(SCHEMA)


def test_short_long_and_unparsable_lines(spark, tmp_path):
    text = "id;n;label\n1;5;a\n2;;b\n3\n4;7;c;extra\nx;8;d\n5; 9;  padded \n6;-1;\n"
    rows = [tuple(r) for r in _read(spark, tmp_path, text).collect()]
    assert rows[0] == (1, 5, "a")
    assert rows[1] == (2, None, "b")
    assert rows[2] == (3, None, None)
    assert rows[3] == (4, 7, "c")
    assert rows[4] == (None, 8, "d")
    assert rows[5][0] == 5 and rows[5][2] == "  padded "
    assert rows[6] == (6, -1, None)


def test_binding_is_by_position_not_by_header_name(spark, tmp_path):
    rows = _read(spark, tmp_path, "label;id;n\n10;20;z\n").collect()
    assert tuple(rows[0]) == (10, 20, "z")


def test_latin1_text_keeps_accents(spark, tmp_path):
    rows = _read(spark, tmp_path, "id|n|label\n1|2|Rivière Évêque\n", sep="|", encoding="ISO-8859-1", encoding_bytes="latin-1").collect()
    assert rows[0].label == "Rivière Évêque"


def test_audits_on_an_empty_table(spark):
    empty = spark.createDataFrame([], "Num_Acc bigint, dep string")
    tables = {"caract": empty}
    assert [tuple(r) for r in quality.row_counts(tables).collect()] == [("caract", 0)]
    assert [tuple(r) for r in quality.duplicate_counts(tables).collect()] == [("caract", 0, 0, 0)]
    assert [tuple(r) for r in quality.cleaning_audit(tables, "Num_Acc").collect()] == [("caract", 0, 0, 0, 0, 0)]
    assert sorted(tuple(r) for r in quality.null_counts(empty, "caract").collect()) == [
        ("caract", "Num_Acc", 0),
        ("caract", "dep", 0),
    ]
    assert accidents.department_counts_ranked(empty).count() == 0
