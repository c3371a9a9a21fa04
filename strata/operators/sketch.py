"""Approximate aggregates with bounded error.

Both sketches are mergeable: each task builds a partial sketch of its rows
and only sketches are shuffled, so a group holding a third of all rows costs
one small sketch per task, never a gathered list of its values.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def approx_distinct_per_group(df: DataFrame, group: str, value: str, name: str, log_entries: int = 14) -> DataFrame:
    """Distinct ``value`` per ``group`` from one theta sketch per group.

    A sketch keeps the ``2 ** log_entries`` smallest hashes.  It is exact while
    all distinct values fit, and beyond that its standard error is about
    ``1 / sqrt(2 ** log_entries)``: 0.8% by default.  Repeated values change nothing.
    """
    sketch = F.theta_sketch_agg(value, log_entries)
    return df.groupBy(group).agg(F.theta_sketch_estimate(sketch).cast("long").alias(name))


def approx_quantiles_per_group(
    df: DataFrame,
    group: str,
    value: str,
    probs: Sequence[float],
    names: Sequence[str],
    accuracy: int = 10_000,
    count_name: str | None = None,
) -> DataFrame:
    """Approximate quantiles of ``value`` per group, each an actual value of the group.

    The returned value's rank lies within ``n / accuracy`` of ``p * n``
    (Greenwald-Khanna summaries merged across tasks).
    """
    aggs = [F.percentile_approx(value, list(probs), accuracy).alias("_q")]
    if count_name:
        aggs.insert(0, F.count(F.lit(1)).alias(count_name))
    out = df.groupBy(group).agg(*aggs)
    cols = [group] + ([count_name] if count_name else [])
    return out.select(*cols, *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])


def exact_percentiles_per_group(
    df: DataFrame,
    group: str,
    value: str,
    probs: Sequence[float],
    names: Sequence[str],
    accuracy: int = 10_000,
    extra: Sequence[Column] = (),
) -> DataFrame:
    """Exact percentiles per group, interpolated linearly at position ``p * (n - 1)``.

    No group is ever gathered: a first pass builds, per group, the row count
    and a mergeable quantile sketch whose rank error is at most ``n / accuracy``.
    Asking it for ``p -/+ 3 / accuracy`` gives two values that bracket the
    order statistics needed for ``p``; a group small enough for the margin to
    be under a few ranks (``n <= 4 * accuracy``) simply uses its whole range.
    A second pass counts, per group and percentile, the rows below the
    bracket and each distinct value inside it.  The bracket holds about
    ``6 n / accuracy`` rows, so the final window that walks the cumulative
    counts to the two order statistics only sees a thin slice of each group.
    Null values are ignored; a group whose values are all null gets null.

    ``extra`` aggregates (over all of a group's rows) are computed in the
    first pass and returned beside the percentiles, saving a separate pass.
    """
    v = F.col(value)
    rows = df.where(v.isNotNull()).select(group, value)
    eps = 3.0 / accuracy
    asks = sorted({min(max(p + d, 0.0), 1.0) for p in probs for d in (-eps, eps)})
    stats = df.groupBy(group).agg(
        F.count(v).alias("_n"), F.percentile_approx(value, asks, accuracy).alias("_sketch"), *extra
    )
    extra_names = [c for c in stats.columns if c not in (group, "_n", "_sketch")]
    whole = F.col("_n") <= 4 * accuracy
    bounds = F.array(
        *[
            F.struct(
                F.lit(i).alias("i"),
                F.lit(float(p)).alias("p"),
                F.when(whole, F.lit(float("-inf"))).otherwise(
                    F.col("_sketch")[asks.index(min(max(p - eps, 0.0), 1.0))].cast("double")
                ).alias("lo"),
                F.when(whole, F.lit(float("inf"))).otherwise(
                    F.col("_sketch")[asks.index(min(max(p + eps, 0.0), 1.0))].cast("double")
                ).alias("hi"),
            )
            for i, p in enumerate(probs)
        ]
    )
    brackets = stats.where(F.col("_n") > 0).select(F.col(group).alias("_g"), "_n", bounds.alias("_b"))
    tagged = (
        rows.join(brackets, rows[group].eqNullSafe(brackets["_g"]))
        .select(group, "_n", value, F.explode("_b").alias("b"))
        .where(v.cast("double") <= F.col("b.hi"))
        .select(
            group,
            "_n",
            F.col("b.i").alias("_i"),
            F.col("b.p").alias("_p"),
            F.when(v.cast("double") >= F.col("b.lo"), v.cast("double")).alias("_v"),
        )
    )
    counts = tagged.groupBy(group, "_i", "_p", "_n", "_v").agg(F.count(F.lit(1)).alias("_c"))
    w = Window.partitionBy(group, "_i").orderBy(F.col("_v").asc_nulls_first())
    pos = F.col("_p") * (F.col("_n") - 1)
    walked = counts.withColumns(
        {
            "_upto": F.sum("_c").over(w.rowsBetween(Window.unboundedPreceding, 0)),
            "_lower": F.floor(pos),
            "_upper": F.ceil(pos),
            "_pos": pos,
        }
    )
    inside = F.col("_v").isNotNull()

    def value_at(rank: str):
        hit = inside & (F.col("_upto") - F.col("_c") <= F.col(rank)) & (F.col(rank) < F.col("_upto"))
        return F.max(F.when(hit, F.col("_v")))

    per_p = walked.groupBy(group, "_i").agg(
        value_at("_lower").alias("_lo_v"),
        value_at("_upper").alias("_hi_v"),
        F.first("_pos").alias("_pos"),
        F.first("_lower").alias("_lower"),
        F.first("_upper").alias("_upper"),
    )
    interpolated = F.when(F.col("_upper") == F.col("_lower"), F.col("_lo_v")).otherwise(
        (F.col("_upper") - F.col("_pos")) * F.col("_lo_v") + (F.col("_pos") - F.col("_lower")) * F.col("_hi_v")
    )
    if len(probs) == 1:
        found = per_p.select(F.col(group).alias("_g"), interpolated.alias(names[0]))
    else:
        found = per_p.groupBy(F.col(group).alias("_g")).agg(
            *[F.max(F.when(F.col("_i") == i, interpolated)).alias(n) for i, n in enumerate(names)]
        )
    groups = stats.select(group, *extra_names)
    out = groups.join(found, groups[group].eqNullSafe(found["_g"]), "left")
    return out.select(group, *extra_names, *names)
