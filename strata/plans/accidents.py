"""Road-accident jobs: profiling, cleaning, silver layout and gold analyses.

Four raw tables link on ``Num_Acc``: ``caract`` (one row per accident),
``lieux`` (road descriptions), ``vehicules`` and ``usagers`` (persons).
Functions named after a table-level result take ``(spark, source_dir)``,
read the raw Parquet tables ``{source_dir}/{name}.parquet`` and return a
lazy DataFrame.  The building blocks below them take DataFrames, so the
same analysis runs on raw tables cleaned on the fly or on silver tables.

Cleaning keeps one copy of identical rows and drops rows without a key.
``usagers`` and ``vehicules`` guarantee that rows sharing ``id_usager``
(``id_vehicule``) are copies, so their distinct rows are found on the
identifier and the few columns an analysis needs, rather than by shuffling
every column.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions import (
    date_from_parts,
    hour_from_text,
    parse_decimal_comma,
    percent_half_up,
    weekday_label,
    weekday_order,
    within_bounds,
)
from strata.operators import aggregate, clean, quality, sketch, window
from strata.operators.join import join_child_parent
from strata.sources import (
    gold_write,
    parquet_write_partitioned,
    read_table,
    silver_scan_pruned,
    upsert_by_key,
)
from strata.specs import (
    ACCIDENT_TABLES,
    BIRTH_YEAR_RULE,
    CARACT,
    LAT_RULE,
    LIEUX,
    LONG_RULE,
    SPEED_LIMIT_RULE,
    USAGERS,
    VEHICULES,
    RangeRule,
    TableSpec,
)
from strata.workspace import fresh_dir

KEY = "Num_Acc"
KILLED = 2
STUDY_YEAR = 2024


# --------------------------------------------------------------------------
# Loading and cleaning
# --------------------------------------------------------------------------


def load_raw(spark: SparkSession, source_dir: str, spec: TableSpec) -> DataFrame:
    """Raw Parquet copy of one accident table, with its declared schema."""
    return read_table(spark, source_dir, spec.name, spec.schema)


def load_all_raw(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    return {s.name: load_raw(spark, source_dir, s) for s in ACCIDENT_TABLES}


def distinct_accidents(caract: DataFrame) -> DataFrame:
    """Distinct keyed ``caract`` rows, values as read (no parsing yet)."""
    return clean.deduplicate_keyed(caract, KEY)


def distinct_persons(usagers: DataFrame, *columns: str) -> DataFrame:
    """Distinct keyed persons, reduced to ``columns`` (one row per ``id_usager``)."""
    cols = list(dict.fromkeys([KEY, "id_usager", *columns]))
    return usagers.where(F.col(KEY).isNotNull()).select(*cols).distinct()


def distinct_vehicles(vehicules: DataFrame, *columns: str) -> DataFrame:
    """Distinct keyed vehicles, reduced to ``columns`` (one row per ``id_vehicule``)."""
    cols = list(dict.fromkeys([KEY, "id_vehicule", *columns]))
    return vehicules.where(F.col(KEY).isNotNull()).select(*cols).distinct()


def clean_all(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Silver form of each table: distinct keyed rows, coordinates parsed, bounds applied."""
    specs = {s.name: s for s in ACCIDENT_TABLES}
    return {name: clean.clean_table(df, specs[name]) for name, df in tables.items()}


def with_time_parts(caract: DataFrame) -> DataFrame:
    """Add ``heure``, ``accident_date`` and ``jour_semaine`` derived from the text and integer parts."""
    return caract.withColumns(
        {
            "heure": hour_from_text("hrmn"),
            "accident_date": date_from_parts("an", "mois", "jour"),
        }
    ).withColumn("jour_semaine", weekday_label("accident_date"))


# --------------------------------------------------------------------------
# Profiling
# --------------------------------------------------------------------------


def accident_row_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows per raw table, copies and null keys included."""
    return quality.row_counts(load_all_raw(spark, source_dir))


def duplicate_row_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Surplus copies of identical rows per raw table."""
    return quality.duplicate_counts(load_all_raw(spark, source_dir))


def cleaning_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows before and after cleaning per table, with removals split by cause."""
    return quality.cleaning_audit(load_all_raw(spark, source_dir), KEY)


def null_counts_per_column(spark: SparkSession, source_dir: str) -> DataFrame:
    """Nulls per column of each cleaned table, zero counts included."""
    cleaned = clean_all(load_all_raw(spark, source_dir))
    return quality.union_all([quality.null_counts(df, name) for name, df in cleaned.items()])


def _unbounded_measures(spark: SparkSession, source_dir: str) -> list[tuple[DataFrame, str]]:
    caract = clean.parse_decimal_columns(
        distinct_accidents(load_raw(spark, source_dir, CARACT)).select(KEY, "lat", "long"),
        CARACT.decimal_comma,
    )
    usagers = distinct_persons(load_raw(spark, source_dir, USAGERS), "an_nais")
    lieux = clean.deduplicate_keyed(load_raw(spark, source_dir, LIEUX), KEY)
    return [(caract, "lat"), (caract, "long"), (usagers, "an_nais"), (lieux, "vma")]


def numeric_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count, mean, sample deviation, min and max of the bounded measures before bounds apply."""
    return quality.describe_numeric(
        {c: (df, F.col(f"`{c}`")) for df, c in _unbounded_measures(spark, source_dir)}
    )


def range_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per bound rule, values below, inside and above the bounds, and nulls."""
    rules = {r.column: r for r in (LAT_RULE, LONG_RULE, BIRTH_YEAR_RULE, SPEED_LIMIT_RULE)}
    return quality.range_audit([(df, rules[c]) for df, c in _unbounded_measures(spark, source_dir)])


def accident_group_cardinalities(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows and number of department and light-condition groups of the cleaned accidents."""
    return aggregate.group_cardinalities(
        distinct_accidents(load_raw(spark, source_dir, CARACT)), ["dep", "lum"]
    )


def accident_table_preview(spark: SparkSession, source_dir: str) -> DataFrame:
    """Any five raw accident rows, unchanged."""
    return load_raw(spark, source_dir, CARACT).limit(5)


# --------------------------------------------------------------------------
# Row-level cleaning results
# --------------------------------------------------------------------------


def caract_deduplicated(spark: SparkSession, source_dir: str) -> DataFrame:
    """Accident rows without exact copies and without keyless rows."""
    return distinct_accidents(load_raw(spark, source_dir, CARACT))


def accident_coordinates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Coordinates parsed from decimal-comma text, nulled outside the national bounds."""
    acc = distinct_accidents(load_raw(spark, source_dir, CARACT))
    return acc.select(
        KEY,
        F.col("lat").alias("lat_text"),
        F.col("long").alias("long_text"),
        within_bounds(parse_decimal_comma("lat"), LAT_RULE.lower, LAT_RULE.upper).alias("lat"),
        within_bounds(parse_decimal_comma("long"), LONG_RULE.lower, LONG_RULE.upper).alias("long"),
    )


def birth_year_bounded(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each person's birth year as read and after bounds; every person kept."""
    persons = distinct_persons(load_raw(spark, source_dir, USAGERS), "an_nais")
    r = BIRTH_YEAR_RULE
    return persons.select(
        "id_usager",
        KEY,
        F.col("an_nais").alias("an_nais_raw"),
        within_bounds("an_nais", r.lower, r.upper).alias("an_nais"),
    )


def speed_limit_bounded(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each road description's speed limit as read and after bounds; every row kept."""
    lieux = clean.deduplicate_keyed(load_raw(spark, source_dir, LIEUX), KEY)
    r = SPEED_LIMIT_RULE
    return lieux.select(
        KEY,
        "catr",
        F.col("vma").alias("vma_raw"),
        within_bounds("vma", r.lower, r.upper).alias("vma"),
    )


def accident_time_parts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hour, date and weekday of each cleaned accident row."""
    acc = with_time_parts(distinct_accidents(load_raw(spark, source_dir, CARACT)))
    return acc.select(KEY, "heure", "accident_date", "jour_semaine")


# --------------------------------------------------------------------------
# Joins
# --------------------------------------------------------------------------


def persons_with_accident(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each person joined to the weather of their accident; persons without one drop out."""
    persons = distinct_persons(load_raw(spark, source_dir, USAGERS), "grav")
    acc = distinct_accidents(load_raw(spark, source_dir, CARACT)).select(KEY, "atm")
    return join_child_parent(persons, acc, KEY).select(KEY, "id_usager", "grav", "atm")


def road_category_per_accident(lieux: DataFrame) -> DataFrame:
    """Smallest road category among each keyed accident's road descriptions.

    A minimum does not depend on how often a row is repeated, so copies need
    not be removed first and only two columns are read.
    """
    return lieux.where(F.col(KEY).isNotNull()).groupBy(KEY).agg(F.min("catr").alias("catr"))


def accident_keys(caract: DataFrame) -> DataFrame:
    """The distinct non-null accident keys (the same set with or without copies)."""
    return caract.where(F.col(KEY).isNotNull()).select(KEY).distinct()


def crosstab_persons(usagers: DataFrame, caract: DataFrame, lieux: DataFrame, vehicules: DataFrame) -> DataFrame:
    """Persons by road and vehicle category, with counts per severity, each person once.

    Joining the three children on the accident key alone would multiply
    rows; persons join their own vehicle on both keys, and road
    descriptions are first reduced to one row per accident.
    """
    persons = distinct_persons(usagers, "id_vehicule", "grav")
    acc_keys = accident_keys(caract)
    veh = distinct_vehicles(vehicules, "catv").select(KEY, "id_vehicule", "catv")
    roads = road_category_per_accident(lieux)
    # Reduce persons to one row per (accident, vehicle, severity) before the joins.
    per_vehicle = persons.groupBy(KEY, "id_vehicule", "grav").agg(F.count(F.lit(1)).alias("_n"))
    joined = (
        per_vehicle.join(acc_keys, KEY, "left_semi")
        .join(veh, [KEY, "id_vehicule"], "left")
        .join(roads, KEY, "left")
    )
    g = F.col("grav")
    return joined.groupBy("catr", "catv").agg(
        F.sum("_n").cast("long").alias("n_persons"),
        *[
            F.sum(F.when(g == code, F.col("_n")).otherwise(0)).cast("long").alias(name)
            for code, name in ((1, "n_unhurt"), (2, "n_killed"), (3, "n_hospitalised"), (4, "n_light"))
        ],
    )


def four_table_crosstab(spark: SparkSession, source_dir: str) -> DataFrame:
    """Persons cross-tabulated by road category, vehicle category and severity."""
    t = load_all_raw(spark, source_dir)
    return crosstab_persons(t["usagers"], t["caract"], t["lieux"], t["vehicules"])


# --------------------------------------------------------------------------
# Gold analyses
# --------------------------------------------------------------------------


def weather_severity(persons: DataFrame, accidents: DataFrame) -> DataFrame:
    """Per weather code: persons joined to accidents and percent killed, highest first.

    ``persons`` and ``accidents`` must already be cleaned.
    """
    rate = aggregate.outcome_rate_by_group(
        persons.select(KEY, "grav"), accidents.select(KEY, "atm"), KEY, "atm", F.col("grav") == KILLED
    )
    return rate.orderBy(F.col("pct_tues").desc(), F.col("atm").asc_nulls_last())


def severity_by_weather(spark: SparkSession, source_dir: str) -> DataFrame:
    """The flagship analysis: persons involved and percent killed per weather code."""
    persons = distinct_persons(load_raw(spark, source_dir, USAGERS), "grav")
    acc = distinct_accidents(load_raw(spark, source_dir, CARACT))
    return weather_severity(persons, acc)


def weekday_hour_counts(accidents: DataFrame) -> DataFrame:
    """Accidents per weekday and hour, busiest first; empty slots are absent."""
    parts = with_time_parts(accidents.select("hrmn", "an", "mois", "jour"))
    counts = aggregate.count_by_key(parts, ["jour_semaine", "heure"], "nb_accidents")
    return counts.orderBy(
        F.col("nb_accidents").desc(),
        weekday_order("jour_semaine").asc_nulls_last(),
        F.col("heure").asc_nulls_last(),
    )


def accidents_by_weekday_hour(spark: SparkSession, source_dir: str) -> DataFrame:
    """Accidents per weekday and hour of day, busiest first."""
    return weekday_hour_counts(distinct_accidents(load_raw(spark, source_dir, CARACT)))


def top_weekday_hour_slots(spark: SparkSession, source_dir: str) -> DataFrame:
    """The twenty busiest weekday-hour slots, ties broken by weekday then hour."""
    counts = weekday_hour_counts(distinct_accidents(load_raw(spark, source_dir, CARACT)))
    order = [
        F.col("nb_accidents").desc(),
        weekday_order("jour_semaine").asc_nulls_last(),
        F.col("heure").asc_nulls_last(),
    ]
    out = window.top_n(counts, order, 20, "position")
    return out.select(F.col("position").cast("int"), "jour_semaine", "heure", "nb_accidents")


def department_counts_ranked(accidents: DataFrame) -> DataFrame:
    """Accidents per department with a dense rank by count (ties share a rank).

    The rank window runs over one row per department, not over accidents.
    """
    counts = aggregate.count_by_key(accidents.select("dep"), ["dep"], "nb_accidents")
    ranked = window.dense_rank_by(counts, [F.col("nb_accidents").desc()], name="rang")
    return ranked.orderBy("rang", "dep")


def department_ranking(spark: SparkSession, source_dir: str) -> DataFrame:
    """Departments ranked by accident count."""
    return department_counts_ranked(distinct_accidents(load_raw(spark, source_dir, CARACT)))


def vehicles_per_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Vehicles per vehicle category, null category included."""
    veh = distinct_vehicles(load_raw(spark, source_dir, VEHICULES), "catv")
    return aggregate.count_by_key(veh, ["catv"], "n_vehicles")


def persons_by_age_band_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Persons by ten-year age band (from the bounded birth year) and person category."""
    persons = distinct_persons(load_raw(spark, source_dir, USAGERS), "an_nais", "catu")
    r = BIRTH_YEAR_RULE
    age = F.lit(STUDY_YEAR) - within_bounds("an_nais", r.lower, r.upper)
    banded = persons.select(
        (F.floor(age / 10) * 10).cast("int").alias("age_band"), "catu"
    )
    return aggregate.count_by_key(banded, ["age_band", "catu"], "n_persons")


def daily_accidents_running_total(spark: SparkSession, source_dir: str) -> DataFrame:
    """Accidents per day of the year with the cumulative count since January 1."""
    acc = with_time_parts(distinct_accidents(load_raw(spark, source_dir, CARACT)))
    days = (
        acc.where(F.year("accident_date") == STUDY_YEAR)
        .groupBy("accident_date")
        .agg(F.count_distinct(KEY).alias("n_accidents"))
    )
    return window.running_total(days, [F.col("accident_date")], "n_accidents", "running_total").select(
        "accident_date", "n_accidents", F.col("running_total").cast("long")
    )


def department_monthly_top3(spark: SparkSession, source_dir: str) -> DataFrame:
    """The three departments with most accidents in each month (ties may add rows)."""
    acc = with_time_parts(distinct_accidents(load_raw(spark, source_dir, CARACT)))
    counts = (
        acc.where(F.col("accident_date").isNotNull())
        .select(F.date_format("accident_date", "yyyy-MM").alias("month"), "dep")
        .groupBy("month", "dep")
        .agg(F.count(F.lit(1)).alias("nb_accidents"))
    )
    ranked = window.dense_rank_by(counts, [F.col("nb_accidents").desc()], within=["month"], top=3)
    return ranked.select("month", "dep", "nb_accidents", F.col("rang").cast("int"))


def severity_by_road_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Persons and percent killed per road category (smallest catr of the accident)."""
    persons = distinct_persons(load_raw(spark, source_dir, USAGERS), "grav")
    roads = road_category_per_accident(load_raw(spark, source_dir, LIEUX))
    return aggregate.outcome_rate_by_group(persons, roads, KEY, "catr", F.col("grav") == KILLED)


def severity_by_vehicle_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Persons and percent killed per category of the vehicle they were in or hit by."""
    persons = distinct_persons(load_raw(spark, source_dir, USAGERS), "id_vehicule", "grav")
    veh = distinct_vehicles(load_raw(spark, source_dir, VEHICULES), "catv")
    per_vehicle = persons.groupBy(KEY, "id_vehicule").agg(
        F.count(F.lit(1)).alias("_n"), F.count_if(F.col("grav") == KILLED).alias("_k")
    )
    joined = per_vehicle.join(veh.select(KEY, "id_vehicule", "catv"), [KEY, "id_vehicule"], "inner")
    agg = joined.groupBy("catv").agg(F.sum("_n").alias("_n"), F.sum("_k").alias("_k"))
    return agg.select(
        "catv", F.col("_n").cast("long").alias("nb_usagers"), percent_half_up("_k", "_n").alias("pct_tues")
    )


def killed_rate_by_hour(spark: SparkSession, source_dir: str) -> DataFrame:
    """Persons and percent killed per hour of day (0 to 23) of the accident."""
    persons = distinct_persons(load_raw(spark, source_dir, USAGERS), "grav")
    acc = distinct_accidents(load_raw(spark, source_dir, CARACT)).select(
        KEY, hour_from_text("hrmn").alias("heure")
    )
    rate = aggregate.outcome_rate_by_group(persons, acc, KEY, "heure", F.col("grav") == KILLED)
    return rate.where(F.col("heure").between(0, 23))


def accident_worst_outcome(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per accident: persons, counts by severity and the worst outcome."""
    persons = distinct_persons(load_raw(spark, source_dir, USAGERS), "grav")
    g = F.col("grav")
    per_acc = persons.groupBy(KEY).agg(
        F.count(F.lit(1)).alias("n_persons"),
        F.count_if(g == 2).alias("n_killed"),
        F.count_if(g == 3).alias("n_hospitalised"),
        F.count_if(g == 4).alias("n_light"),
        F.count_if(g == 1).alias("_n_unhurt"),
    )
    joined = accident_keys(load_raw(spark, source_dir, CARACT)).join(per_acc, KEY, "left")
    counts = {c: F.coalesce(F.col(c), F.lit(0)).cast("long") for c in ("n_persons", "n_killed", "n_hospitalised", "n_light")}
    return joined.select(
        KEY,
        *[v.alias(k) for k, v in counts.items()],
        F.when(counts["n_killed"] > 0, "killed")
        .when(counts["n_hospitalised"] > 0, "hospitalised")
        .when(counts["n_light"] > 0, "light")
        .when(F.coalesce(F.col("_n_unhurt"), F.lit(0)) > 0, "unhurt")
        .alias("worst"),
    )


def accident_persons_by_sex_and_severity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Persons of known accidents per sex and severity; each person counts once."""
    persons = distinct_persons(load_raw(spark, source_dir, USAGERS), "sexe", "grav")
    known = load_raw(spark, source_dir, CARACT).select(KEY)
    return persons.join(known, KEY, "left_semi").groupBy("sexe", "grav").agg(F.count(F.lit(1)).alias("n_persons"))


def accidents_complete(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned accidents that have every value the weather, time and place analyses need."""
    caract = clean.clean_table(load_raw(spark, source_dir, CARACT), CARACT)
    return clean.drop_missing(caract, ["an", "mois", "jour", "hrmn", "atm", "dep"])


def _cell(column: str, rule: RangeRule) -> Column:
    """The hundredth of a degree a coordinate lies in, from its decimal digits; null where it is no valid coordinate."""
    value = within_bounds(parse_decimal_comma(column), rule.lower, rule.upper)
    # Digits are cut from the text, since a double may lie just below the number as written.
    written = F.replace(F.trim(column), F.lit(","), F.lit(".")).try_cast("decimal(38,20)")
    return F.when(value.isNotNull(), (F.floor(written * 100) / 100).cast("decimal(5,2)"))


def accident_density_grid(spark: SparkSession, source_dir: str) -> DataFrame:
    """Accidents and persons killed per map cell of a hundredth of a degree.

    An accident whose rows lie in several cells counts in each of them.
    """
    cells = load_raw(spark, source_dir, CARACT).where(F.col(KEY).isNotNull()).select(
        KEY, _cell("lat", LAT_RULE).alias("lat_cell"), _cell("long", LONG_RULE).alias("long_cell")
    )
    killed = distinct_persons(load_raw(spark, source_dir, USAGERS).where(F.col("grav") == KILLED))
    per_accident = killed.groupBy(KEY).agg(F.count(F.lit(1)).alias("_killed"))
    return (
        cells.dropna().distinct().join(per_accident, KEY, "left").groupBy("lat_cell", "long_cell")
        .agg(F.count(F.lit(1)).alias("n_accidents"), F.coalesce(F.sum("_killed"), F.lit(0)).alias("n_killed"))
    )


def accident_link_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per link between two accident tables, the rows a join would lose or repeat; always four rows."""
    raw = load_all_raw(spark, source_dir)
    rows = {
        "caract": distinct_accidents(raw["caract"]),
        "lieux": clean.deduplicate_keyed(raw["lieux"], KEY),
        "vehicules": distinct_vehicles(raw["vehicules"]),
        "usagers": distinct_persons(raw["usagers"], "id_vehicule"),
    }
    links = [
        ("lieux", "caract", [KEY]),
        ("vehicules", "caract", [KEY]),
        ("usagers", "caract", [KEY]),
        ("usagers", "vehicules", [KEY, "id_vehicule"]),
    ]
    return quality.union_all([quality.link_audit(rows[c], rows[p], keys, c, p) for c, p, keys in links])


def vehicle_collision_pairs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Accidents between exactly two vehicles, with persons and deaths, per unordered pair of categories.

    An unknown category comes second.
    """
    vehicles = distinct_vehicles(load_raw(spark, source_dir, VEHICULES), "catv")
    pairs = vehicles.groupBy(KEY).agg(
        F.count(F.lit(1)).alias("_n"),
        F.min("catv").alias("catv_1"),
        F.when(F.count("catv") == 2, F.max("catv")).alias("catv_2"),
    ).where(F.col("_n") == 2)
    persons = distinct_persons(load_raw(spark, source_dir, USAGERS), "grav").groupBy(KEY).agg(
        F.count(F.lit(1)).alias("_persons"), F.count_if(F.col("grav") == KILLED).alias("_killed")
    )
    return pairs.join(persons, KEY, "left").groupBy("catv_1", "catv_2").agg(
        F.count(F.lit(1)).alias("n_accidents"),
        F.coalesce(F.sum("_persons"), F.lit(0)).alias("n_persons"),
        F.coalesce(F.sum("_killed"), F.lit(0)).alias("n_killed"),
    )


def approx_persons_per_department(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate distinct persons per department, by one sketch for each."""
    persons = load_raw(spark, source_dir, USAGERS).where(F.col(KEY).isNotNull()).select(KEY, "id_usager")
    deps = load_raw(spark, source_dir, CARACT).where(F.col(KEY).isNotNull()).select(KEY, "dep").distinct()
    pairs = persons.join(deps, KEY, "inner").select("dep", "id_usager")
    return sketch.approx_distinct_per_group(pairs, "dep", "id_usager", "approx_persons")


# --------------------------------------------------------------------------
# Silver layer
# --------------------------------------------------------------------------


def write_silver(tables: dict[str, DataFrame], out_dir: str) -> dict[str, str]:
    """Clean each raw table and replace its partitioned silver copy; returns the paths."""
    specs = {s.name: s for s in ACCIDENT_TABLES}
    paths = {}
    for name, df in clean_all(tables).items():
        path = f"{out_dir}/{name}"
        parquet_write_partitioned(df, path, specs[name].partition_by)
        paths[name] = path
    return paths


def read_silver(spark: SparkSession, path: str, spec: TableSpec) -> DataFrame:
    """A silver table read back with its declared schema (partition values keep their text)."""
    df = spark.read.schema(spec.silver_schema).parquet(path)
    return df.select(*[f"`{c}`" for c in spec.columns])


def silver_partition_counts(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    """Rows per table and partition value of written silver tables."""
    specs = {s.name: s for s in ACCIDENT_TABLES}
    frames = []
    for name, path in paths.items():
        by = specs[name].partition_by
        df = read_silver(spark, path, specs[name])
        frames.append(
            df.groupBy(by).agg(F.count(F.lit(1)).alias("n_rows")).select(
                F.lit(name).alias("table_name"), F.col(by).cast("string").alias("part_value"), "n_rows"
            )
        )
    return quality.union_all(frames)


def accident_silver_write(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the cleaned tables as partitioned Parquet; rows per partition as read back."""
    out_dir = fresh_dir(spark, "accident-silver")
    paths = write_silver(load_all_raw(spark, source_dir), out_dir)
    return silver_partition_counts(spark, paths)


def accident_silver_pruned_read(spark: SparkSession, source_dir: str, dep: str = "75") -> DataFrame:
    """Silver accidents of one department, scanning only that department's folder."""
    out_dir = fresh_dir(spark, "accident-silver")
    path = f"{out_dir}/caract"
    parquet_write_partitioned(clean.clean_table(load_raw(spark, source_dir, CARACT), CARACT), path, "dep")
    return silver_scan_pruned(spark, path, CARACT.silver_schema, F.col("dep") == F.lit(dep))


def partition_reconcile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows per department in the cleaned source and in the written silver table."""
    out_dir = fresh_dir(spark, "accident-silver")
    path = f"{out_dir}/caract"
    source = distinct_accidents(load_raw(spark, source_dir, CARACT))
    parquet_write_partitioned(clean.clean_table(load_raw(spark, source_dir, CARACT), CARACT), path, "dep")
    written = read_silver(spark, path, CARACT)
    return quality.partition_reconcile(source, written, "dep")


def accident_gold_store(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store severity by weather as one Parquet and one CSV file; return the Parquet copy."""
    out_dir = fresh_dir(spark, "accident-gold")
    result = severity_by_weather(spark, source_dir)
    gold_write(result, f"{out_dir}/severity_by_weather.parquet", "parquet")
    gold_write(result, f"{out_dir}/severity_by_weather.csv", "csv")
    schema = "atm int, nb_usagers bigint, pct_tues double"
    return spark.read.schema(schema).parquet(f"{out_dir}/severity_by_weather.parquet")


# --------------------------------------------------------------------------
# Whole job
# --------------------------------------------------------------------------


def load_summary(tables: dict[str, DataFrame]) -> DataFrame:
    """Per loaded table: rows, rows without key and the exact sum of keys."""
    return quality.union_all(
        [
            df.agg(
                F.count(F.lit(1)).alias("n_rows"),
                F.count_if(F.col(KEY).isNull()).alias("n_null_key"),
                F.coalesce(F.sum(F.col(KEY).cast("decimal(38,0)")), F.lit(0).cast("decimal(38,0)"))
                .cast("decimal(38,0)")
                .alias("key_sum"),
            ).select(F.lit(name).alias("table_name"), "n_rows", "n_null_key", "key_sum")
            for name, df in tables.items()
        ]
    )


def bronze_to_gold(tables: dict[str, DataFrame], out_dir: str) -> DataFrame:
    """The whole accident job over raw tables: profile, clean, store silver and gold.

    Writes ``silver/<table>`` partitioned by each table's low-cardinality
    column, ``quality/null_counts`` and ``gold/<analysis>`` under ``out_dir``;
    the analyses read the silver tables rather than recomputing the
    cleaning.  Returns rows read and kept per table.
    """
    spark = next(iter(tables.values())).sparkSession
    specs = {s.name: s for s in ACCIDENT_TABLES}
    paths = write_silver(tables, f"{out_dir}/silver")
    silver = {name: read_silver(spark, p, specs[name]) for name, p in paths.items()}
    nulls = quality.union_all([quality.null_counts(df, n) for n, df in silver.items()])
    gold_write(nulls, f"{out_dir}/quality/null_counts")
    gold_write(weather_severity(silver["usagers"], silver["caract"]), f"{out_dir}/gold/severity_by_weather")
    gold_write(weekday_hour_counts(silver["caract"]), f"{out_dir}/gold/accidents_by_weekday_hour")
    gold_write(department_counts_ranked(silver["caract"]), f"{out_dir}/gold/department_ranking")
    read = quality.row_counts(tables).withColumnRenamed("n_rows", "rows_read")
    kept = quality.row_counts(silver).withColumnRenamed("n_rows", "rows_kept")
    return read.join(kept, "table_name").select("table_name", "rows_read", "rows_kept")


def upsert_accidents(spark: SparkSession, target_path: str, changes_path: str, out_path: str) -> DataFrame:
    """Replace silver accident rows by key with corrected rows and insert new keys.

    The merged table is written to ``out_path``; the target stays readable
    until the new table is complete.  Returns the merged table as written.
    """
    schema = CARACT.silver_schema
    target = spark.read.schema(schema).parquet(target_path)
    changes = spark.read.schema(schema).parquet(changes_path)
    upsert_by_key(target, changes, [KEY]).write.mode("errorifexists").parquet(out_path)
    return spark.read.schema(schema).parquet(out_path)


def severity_by_light_condition(spark: SparkSession, source_dir: str) -> DataFrame:
    """Persons involved and percent killed per light condition (``lum``) of the accident."""
    persons = distinct_persons(load_raw(spark, source_dir, USAGERS), "grav")
    acc = distinct_accidents(load_raw(spark, source_dir, CARACT))
    return aggregate.outcome_rate_by_group(
        persons.select(KEY, "grav"), acc.select(KEY, "lum"), KEY, "lum", F.col("grav") == KILLED
    )
