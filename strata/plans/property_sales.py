"""Property-sale jobs: valid dwellings, price per square metre, commune rankings and trends.

``mutations`` holds one row per lot of a transaction; the transaction's price
(``valeur_fonciere``) is repeated on each of its lots.  Identical rows are
copies and are kept once.  Token prices (1 or less), missing prices and
empty surfaces are excluded from price analyses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions import safe_ratio
from strata.operators import aggregate, clean, sketch, window
from strata.sources import csv_scan_typed, gold_write, parquet_write_partitioned, read_table
from strata.specs import MUTATIONS
from strata.workspace import fresh_dir, stored

DWELLING_TYPES = ("Maison", "Appartement")
MIN_PRICE = 1.0


def load_mutations(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, MUTATIONS.name, MUTATIONS.schema)


def priced(df: DataFrame) -> DataFrame:
    """Rows with a real price: not null and above the token value."""
    return df.where(F.col("valeur_fonciere").isNotNull() & (F.col("valeur_fonciere") > MIN_PRICE))


def dwellings(df: DataFrame) -> DataFrame:
    """Distinct priced houses and flats with a positive built surface."""
    kept = priced(df).where(
        F.col("type_local").isin(*DWELLING_TYPES)
        & F.col("surface_reelle_bati").isNotNull()
        & (F.col("surface_reelle_bati") > 0)
    )
    return clean.drop_exact_duplicates(kept)


DWELLING_COLUMNS = (
    "id_mutation",
    "date_mutation",
    "code_departement",
    "code_commune",
    "nom_commune",
    "type_local",
    "valeur_fonciere",
    "surface_reelle_bati",
)


def dwellings_valid(spark: SparkSession, source_dir: str) -> DataFrame:
    """Priced dwellings with a real surface, one row per distinct lot."""
    return dwellings(load_mutations(spark, source_dir)).select(*DWELLING_COLUMNS)


def with_price_per_m2(df: DataFrame) -> DataFrame:
    return df.withColumn("prix_m2", safe_ratio("valeur_fonciere", "surface_reelle_bati"))


def dwelling_price_per_m2(spark: SparkSession, source_dir: str) -> DataFrame:
    """Price per square metre of each distinct row; null without a positive surface or a price."""
    rows = clean.drop_exact_duplicates(load_mutations(spark, source_dir))
    return with_price_per_m2(rows).select(
        "id_mutation", "type_local", "valeur_fonciere", "surface_reelle_bati", "prix_m2"
    )


def commune_prices(dwelling_rows: DataFrame) -> DataFrame:
    """Per commune: its smallest name, rows, mean and exact median price per square metre.

    The median is found without gathering a commune's prices in one place
    (see :func:`strata.operators.sketch.exact_percentiles_per_group`), which
    reads the rows twice; they are stored so that copies are removed once.
    """
    rows = stored(with_price_per_m2(dwelling_rows).select("code_commune", "nom_commune", "prix_m2"), "commune-prices")
    return sketch.exact_percentiles_per_group(
        rows,
        "code_commune",
        "prix_m2",
        [0.5],
        ["median_prix_m2"],
        extra=[
            # A set of names groups by hash, where the smallest text would need a sort.
            F.array_min(F.collect_set("nom_commune")).alias("nom_commune"),
            F.count(F.lit(1)).alias("n_rows"),
            F.avg("prix_m2").alias("mean_prix_m2"),
        ],
    )


def price_per_m2_by_commune(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean and median price per square metre of dwellings per commune."""
    return commune_prices(dwellings(load_mutations(spark, source_dir)))


def commune_ranking(dwelling_rows: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` communes of each department by mean price per square metre (dense rank)."""
    # Names are compared after rows are counted, so the large step groups by hash.
    named = with_price_per_m2(dwelling_rows).groupBy("code_commune", "code_departement", "nom_commune").agg(
        F.count("prix_m2").alias("n"), F.sum(F.col("prix_m2").cast("decimal(38,10)")).alias("total")
    )
    prices = named.groupBy("code_commune").agg(
        F.array_min(F.collect_set("code_departement")).alias("code_departement"),
        F.array_min(F.collect_set("nom_commune")).alias("nom_commune"),
        (F.sum("total").cast("double") / F.sum("n")).alias("mean_prix_m2"),
    )
    ranked = window.dense_rank_by(
        prices, [F.col("mean_prix_m2").desc()], within=["code_departement"], top=top
    )
    return ranked.select(
        "code_departement", "code_commune", "nom_commune", "mean_prix_m2", F.col("rang").cast("int")
    )


def communes_ranked_by_price(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten most expensive communes per department by mean price per square metre."""
    return commune_ranking(dwellings(load_mutations(spark, source_dir)))


def property_transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per transaction: its rows, its one price, its built surface and the price per square metre.

    The price is null where a transaction's rows state none or several.
    """
    rows = clean.drop_exact_duplicates(load_mutations(spark, source_dir))
    price = F.when(F.min("valeur_fonciere") == F.max("valeur_fonciere"), F.min("valeur_fonciere"))
    whole = rows.groupBy("id_mutation").agg(
        F.count(F.lit(1)).alias("n_rows"), price.alias("valeur_fonciere"), F.sum("surface_reelle_bati").alias("surface_bati")
    )
    return whole.withColumn("prix_m2", safe_ratio("valeur_fonciere", "surface_bati"))


def property_type_shares(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows and share of all rows per type of premises (bare land is the null type)."""
    rows = clean.drop_exact_duplicates(load_mutations(spark, source_dir))
    return aggregate.category_shares(rows.select("type_local"), "type_local")


def monthly_price_trend(dwelling_rows: DataFrame) -> DataFrame:
    """Monthly transactions and mean price per square metre, with the change from the month before."""
    rows = with_price_per_m2(dwelling_rows).select(
        F.substring("date_mutation", 1, 7).alias("month"), "id_mutation", "prix_m2"
    )
    months = rows.groupBy("month").agg(
        F.count_distinct("id_mutation").alias("n_transactions"), F.avg("prix_m2").alias("mean_prix_m2")
    )
    prev = window.previous_value(months, [F.col("month")], "mean_prix_m2")
    return months.withColumn("change_pct", F.lit(100.0) * (F.col("mean_prix_m2") / prev - F.lit(1.0)))


def mutations_monthly_price_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly dwelling sales and mean price per square metre with month-on-month change."""
    return monthly_price_trend(dwellings(load_mutations(spark, source_dir)))


def clean_mutations(df: DataFrame) -> DataFrame:
    """Silver rows: one copy of identical rows, priced above the token value."""
    return clean.drop_exact_duplicates(priced(df))


def store(cleaned: DataFrame, out_dir: str) -> DataFrame:
    """Store cleaned sales as silver by department and the price analyses as gold; returns silver as read back.

    An empty department has no folder name of its own and comes back as null.
    """
    path = f"{out_dir}/silver/mutations"
    parquet_write_partitioned(cleaned, path, "code_departement")
    silver = cleaned.sparkSession.read.schema(cleaned.schema).parquet(path).select(*cleaned.columns)
    dw = dwellings(silver)
    gold_write(commune_prices(dw), f"{out_dir}/gold/price_per_m2_by_commune")
    gold_write(commune_ranking(dw), f"{out_dir}/gold/communes_ranked_by_price")
    gold_write(monthly_price_trend(dw), f"{out_dir}/gold/mutations_monthly_price_trend")
    return silver


def bronze_to_gold(mutations: DataFrame, out_dir: str) -> DataFrame:
    """The property job: clean, store silver by department, store the price analyses.

    Returns raw rows, kept rows and kept transactions per department.
    """
    silver = store(clean_mutations(mutations), out_dir)
    raw = aggregate.count_by_key(mutations, ["code_departement"], "n_rows_in").withColumnRenamed(
        "code_departement", "_d"
    )
    kept = silver.groupBy("code_departement").agg(
        F.count(F.lit(1)).alias("n_rows_kept"), F.count_distinct("id_mutation").alias("n_transactions")
    )
    joined = raw.join(kept, raw["_d"].eqNullSafe(kept["code_departement"]), "full_outer")
    return joined.select(
        F.coalesce(F.col("_d"), F.col("code_departement")).alias("code_departement"),
        F.coalesce("n_rows_in", F.lit(0)).cast("long").alias("n_rows_in"),
        F.coalesce("n_rows_kept", F.lit(0)).cast("long").alias("n_rows_kept"),
        F.coalesce("n_transactions", F.lit(0)).cast("long").alias("n_transactions"),
    )


def mutations_bronze_to_gold(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the property job into a fresh folder of the session's shared storage."""
    return bronze_to_gold(load_mutations(spark, source_dir), fresh_dir(spark, "property"))


def files_to_gold(spark: SparkSession, paths, out_dir: str) -> DataFrame:
    """The property job from comma-separated UTF-8 files with quoted text; returns the silver table.

    ``date_mutation`` becomes a date, null unless it is a real one written ``YYYY-MM-DD``.
    """
    rows = clean_mutations(csv_scan_typed(spark, paths, MUTATIONS.schema, sep=",", quoted=True))
    text = F.col("date_mutation")
    date = F.when(text.rlike(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), F.try_to_date(text, "yyyy-MM-dd"))
    return store(rows.withColumn("date_mutation", date), out_dir)


def load_delivered(spark: SparkSession, paths, sep: str = "|", encoding: str = "ISO-8859-1") -> DataFrame:
    """Read compressed, Latin-1 delimited property files with the declared schema.

    The codec is chosen from the file extension; text keeps its accents.
    """
    return csv_scan_typed(spark, paths, MUTATIONS.schema, sep=sep, encoding=encoding)


def encoded_load(spark: SparkSession, paths, sep: str = "|", encoding: str = "ISO-8859-1") -> DataFrame:
    """Names, types and prices of the sales in delivered property files."""
    rows = load_delivered(spark, paths, sep, encoding)
    return rows.select("id_mutation", "nom_commune", "adresse_nom_voie", "type_local", "valeur_fonciere")


def dwelling_price_by_rooms(spark: SparkSession, source_dir: str) -> DataFrame:
    """Valid dwellings per type and number of main rooms: rows and mean price per square metre."""
    rows = with_price_per_m2(dwellings(load_mutations(spark, source_dir)))
    return rows.groupBy("type_local", "nombre_pieces_principales").agg(
        F.count(F.lit(1)).alias("n_rows"), F.avg("prix_m2").alias("mean_prix_m2")
    )
