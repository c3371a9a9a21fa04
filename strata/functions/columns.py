"""Column expressions built only from Spark's own functions.

Everything here returns a :class:`~pyspark.sql.Column`, so it stays inside
whole-stage code generation and never leaves the JVM.  Spark 4 evaluates
casts, dates and divisions in ANSI mode, where a bad value raises instead of
giving null; the helpers below use the ``try_`` forms so that one malformed
field turns into a null rather than failing a job over billions of rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_decimal_comma(c: ColumnOrName) -> Column:
    """Read text such as ``48,85`` (or ``48.85``) as a double.

    Every comma becomes a point and surrounding spaces are ignored; text that
    is then not a decimal number (``NA``, ``-``, empty) gives null.
    """
    text = F.trim(F.replace(_col(c), F.lit(","), F.lit(".")))
    # A cast alone would also read suffixes, hexadecimal digits and NaN.
    return F.when(text.rlike(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$"), text.try_cast("double"))


def within_bounds(c: ColumnOrName, lower: float, upper: float) -> Column:
    """Keep the value when it lies in ``[lower, upper]``, else null; null stays null."""
    c = _col(c)
    return F.when(c.between(F.lit(lower), F.lit(upper)), c)


def hour_from_text(c: ColumnOrName) -> Column:
    """Integer before the first ``:`` of an ``HH:mm`` text (whole text without ``:``).

    There is no range check, so ``1730`` gives 1730; non-integers give null.
    """
    return F.split_part(_col(c), F.lit(":"), F.lit(1)).try_cast("int")


def date_from_parts(year: ColumnOrName, month: ColumnOrName, day: ColumnOrName) -> Column:
    """Date from three integer parts; null when a part is null or the date does not exist."""
    y, m, d = _col(year), _col(month), _col(day)
    text = F.concat_ws("-", y.cast("string"), m.cast("string"), d.cast("string"))
    return F.when(
        y.isNotNull() & m.isNotNull() & d.isNotNull(), F.try_to_date(text, "y-M-d")
    )


def weekday_label(c: ColumnOrName) -> Column:
    """English short weekday name, ``Mon`` to ``Sun``."""
    return F.date_format(_col(c), "E")


def weekday_order(c: ColumnOrName) -> Column:
    """Position of a short weekday label, Monday first (1 to 7); null otherwise."""
    c = _col(c)
    expr = F.when(c == "Mon", 1)
    for i, name in enumerate(("Tue", "Wed", "Thu", "Fri", "Sat", "Sun"), start=2):
        expr = expr.when(c == name, i)
    return expr


def safe_ratio(num: ColumnOrName, den: ColumnOrName) -> Column:
    """``num / den`` when the denominator is positive and both are present, else null."""
    n, d = _col(num), _col(den)
    return F.when(n.isNotNull() & (d > 0), n / d)


def duration_minutes(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Minutes from ``start`` to ``end`` (fractions of seconds kept); negative when reversed.

    Subtracting two wall-clock timestamps gives an exact interval without
    going through the session time zone, so a ride across a daylight-saving
    change keeps its true length.
    """
    seconds = (_col(end) - _col(start)).cast("decimal(30,6)")
    micros = (seconds * F.lit(1_000_000)).cast("long")
    return micros / F.lit(60_000_000.0)


def band(value: ColumnOrName, edges: Sequence[float], labels: Sequence[str], below: str) -> Column:
    """Label of the band ``[edges[i], edges[i+1])`` holding ``value``.

    ``labels`` has one entry per edge: the last label covers everything from
    the last edge up.  Values under the first edge get ``below``.
    """
    v = _col(value)
    expr = F.when(v < edges[0], F.lit(below))
    for upper, label in zip(edges[1:], labels[:-1]):
        expr = expr.when(v < upper, F.lit(label))
    return expr.when(v.isNotNull(), F.lit(labels[-1]))


def percent_half_up(part: ColumnOrName, whole: ColumnOrName) -> Column:
    """``100 * part / whole`` rounded half up to two decimals, from the exact ratio.

    The rounding is done in integers, ``(20000 * part + whole) div (2 * whole)``,
    so it never depends on how a double happens to represent the ratio.
    """
    p, w = _col(part).cast("long"), _col(whole).cast("long")
    num, den = F.lit(20000) * p + w, F.lit(2) * w
    quotient = ((num - F.pmod(num, den)) / den).cast("long")
    return F.when(w > 0, quotient / F.lit(100.0))


def exact_money(c: ColumnOrName) -> Column:
    """Amount as an exact cent value, for sums that must not drift."""
    return _col(c).cast("decimal(18,2)")


def month_text(c: ColumnOrName) -> Column:
    """Calendar month ``YYYY-MM`` of a date or timestamp."""
    return F.date_format(_col(c), "yyyy-MM")

