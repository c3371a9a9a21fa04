"""Laws of cleaning and rounding on generated rows (small, with nulls and copies)."""

import datetime as dt
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from strata.functions import date_from_parts, percent_half_up
from strata.operators import clean, quality
from strata.specs import RangeRule

ROW = st.tuples(
    st.one_of(st.none(), st.integers(1, 6)),
    st.one_of(st.none(), st.integers(-5, 320)),
    st.one_of(st.none(), st.sampled_from(["a", "A", " a", ""])),
)
SCHEMA = "k bigint, v int, t string"
SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(st.lists(ROW, max_size=30).map(lambda rows: rows + rows[: len(rows) // 3]))
def test_cleaning_is_idempotent_and_audit_adds_up(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA)
    once = clean.deduplicate_keyed(df, "k")
    twice = clean.deduplicate_keyed(once, "k")
    assert sorted(map(tuple, once.collect()), key=repr) == sorted(map(tuple, twice.collect()), key=repr)
    audit = quality.cleaning_audit({"t": df}, "k").collect()[0]
    assert audit.rows_before == len(rows)
    assert audit.rows_after == len({r for r in rows if r[0] is not None})
    assert audit.removed_duplicates + audit.removed_null_key == audit.rows_removed
    assert audit.rows_before - audit.rows_removed == audit.rows_after


@SETTINGS
@given(st.lists(ROW, max_size=30))
def test_bounds_keep_every_row_and_only_null_outside(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA)
    out = clean.apply_bounds(df, [RangeRule("v", 0, 300)]).collect()
    assert len(out) == len(rows)
    for (k, v, t), r in zip(rows, out):
        assert (r.k, r.t) == (k, t)
        assert r.v == (v if v is not None and 0 <= v <= 300 else None)


@SETTINGS
@given(st.lists(st.tuples(st.integers(0, 10**6), st.integers(1, 10**6)).filter(lambda p: p[0] <= p[1]), min_size=1, max_size=20))
def test_percent_half_up_matches_decimal_rounding(spark, pairs):
    got = [r[0] for r in spark.createDataFrame(pairs, "k long, n long").select(percent_half_up("k", "n")).collect()]
    want = [float((Decimal(100 * k) / Decimal(n)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)) for k, n in pairs]
    assert got == want


@SETTINGS
@given(
    st.lists(
        st.tuples(
            st.one_of(st.none(), st.integers(1990, 2030)),
            st.one_of(st.none(), st.integers(0, 13)),
            st.one_of(st.none(), st.integers(0, 32)),
        ),
        min_size=1,
        max_size=25,
    )
)
def test_date_from_parts_matches_the_calendar(spark, parts):
    def expected(y, m, d):
        if y is None or m is None or d is None:
            return None
        try:
            return dt.date(y, m, d)
        except ValueError:
            return None

    got = [r[0] for r in spark.createDataFrame(parts, "y int, m int, d int").select(date_from_parts("y", "m", "d")).collect()]
    assert got == [expected(*p) for p in parts]
