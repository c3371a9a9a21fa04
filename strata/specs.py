"""Declared table specifications.

A :class:`TableSpec` carries what a job needs to know about one raw table:
its schema (bound by position when reading delimited text), its join key,
the columns written with a decimal comma, the inclusive range rules applied
during cleaning, and the low-cardinality column its silver copy is
partitioned by.  Declaring schemas up front avoids a costly inference pass
over the raw files and keeps types stable from bronze to gold.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql.types import (
    DoubleType,
    StructField,
    StructType,
    _parse_datatype_string,
)


@dataclass(frozen=True)
class RangeRule:
    """Inclusive bounds for one numeric column; values outside become null."""

    column: str
    lower: float
    upper: float


@dataclass(frozen=True)
class TableSpec:
    name: str
    ddl: str
    key: str | None = None
    partition_by: str | None = None
    decimal_comma: tuple[str, ...] = ()
    rules: tuple[RangeRule, ...] = field(default_factory=tuple)

    @property
    def schema(self) -> StructType:
        """Raw schema, every field nullable, as declared."""
        parsed = _parse_datatype_string(self.ddl)
        return StructType([StructField(f.name, f.dataType, True) for f in parsed.fields])

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]

    @property
    def silver_schema(self) -> StructType:
        """Schema after cleaning: decimal-comma columns become doubles."""
        return StructType(
            [
                StructField(f.name, DoubleType() if f.name in self.decimal_comma else f.dataType, True)
                for f in self.schema.fields
            ]
        )


# Inclusive cleaning bounds of the accident data: coordinates of metropolitan
# France and overseas departments, plausible birth years, possible speed limits.
LAT_RULE = RangeRule("lat", -22.0, 51.1)
LONG_RULE = RangeRule("long", -178.0, 168.0)
BIRTH_YEAR_RULE = RangeRule("an_nais", 1900.0, 2024.0)
SPEED_LIMIT_RULE = RangeRule("vma", 0.0, 300.0)

CARACT = TableSpec(
    name="caract",
    ddl=(
        "Num_Acc BIGINT, jour INT, mois INT, an INT, hrmn STRING, lum INT, dep STRING, "
        "com STRING, agg INT, `int` INT, atm INT, col INT, adr STRING, lat STRING, `long` STRING"
    ),
    key="Num_Acc",
    partition_by="dep",
    decimal_comma=("lat", "long"),
    rules=(LAT_RULE, LONG_RULE),
)

LIEUX = TableSpec(
    name="lieux",
    ddl=(
        "Num_Acc BIGINT, catr INT, voie STRING, v1 STRING, v2 STRING, circ INT, nbv INT, "
        "vosp INT, prof INT, pr STRING, pr1 STRING, plan INT, lartpc STRING, larrout STRING, "
        "surf INT, infra INT, situ INT, vma INT"
    ),
    key="Num_Acc",
    partition_by="catr",
    rules=(SPEED_LIMIT_RULE,),
)

VEHICULES = TableSpec(
    name="vehicules",
    ddl=(
        "Num_Acc BIGINT, id_vehicule STRING, num_veh STRING, senc INT, catv INT, obs INT, "
        "obsm INT, choc INT, manv INT, motor INT, occutc INT"
    ),
    key="Num_Acc",
    partition_by="catv",
)

USAGERS = TableSpec(
    name="usagers",
    ddl=(
        "Num_Acc BIGINT, id_usager STRING, id_vehicule STRING, num_veh STRING, place INT, "
        "catu INT, grav INT, sexe INT, an_nais INT, trajet INT, secu1 INT, secu2 INT, "
        "secu3 INT, locp INT, actp STRING, etatp INT"
    ),
    key="Num_Acc",
    partition_by="catu",
    rules=(BIRTH_YEAR_RULE,),
)

# The four linked accident tables, in the order jobs report them.
ACCIDENT_TABLES: tuple[TableSpec, ...] = (CARACT, LIEUX, VEHICULES, USAGERS)

TRIPS = TableSpec(
    name="trips",
    ddl=(
        "VendorID INT, tpep_pickup_datetime TIMESTAMP_NTZ, tpep_dropoff_datetime TIMESTAMP_NTZ, "
        "passenger_count BIGINT, trip_distance DOUBLE, RatecodeID BIGINT, "
        "store_and_fwd_flag STRING, PULocationID BIGINT, DOLocationID BIGINT, "
        "payment_type BIGINT, fare_amount DOUBLE, extra DOUBLE, mta_tax DOUBLE, "
        "tip_amount DOUBLE, tolls_amount DOUBLE, improvement_surcharge DOUBLE, "
        "total_amount DOUBLE, congestion_surcharge DOUBLE, Airport_fee DOUBLE"
    ),
)

ZONES = TableSpec(
    name="zones",
    ddl="LocationID BIGINT, Borough STRING, Zone STRING, service_zone STRING",
    key="LocationID",
)

MUTATIONS = TableSpec(
    name="mutations",
    ddl=(
        "id_mutation STRING, date_mutation STRING, numero_disposition INT, "
        "nature_mutation STRING, valeur_fonciere DOUBLE, adresse_numero INT, "
        "adresse_nom_voie STRING, code_postal STRING, code_commune STRING, nom_commune STRING, "
        "code_departement STRING, id_parcelle STRING, type_local STRING, "
        "surface_reelle_bati DOUBLE, nombre_pieces_principales BIGINT, surface_terrain DOUBLE, "
        "longitude DOUBLE, latitude DOUBLE"
    ),
    partition_by="code_departement",
)

MOVIES = TableSpec(
    name="movies",
    ddl="movieId BIGINT, title STRING, genres STRING",
    key="movieId",
)

RATINGS = TableSpec(
    name="ratings",
    ddl="userId BIGINT, movieId BIGINT, rating DOUBLE, `timestamp` BIGINT",
)

ALL_SPECS = {s.name: s for s in (*ACCIDENT_TABLES, TRIPS, ZONES, MUTATIONS, MOVIES, RATINGS)}

__all__ = [
    "ACCIDENT_TABLES",
    "ALL_SPECS",
    "BIRTH_YEAR_RULE",
    "CARACT",
    "LAT_RULE",
    "LIEUX",
    "LONG_RULE",
    "MOVIES",
    "MUTATIONS",
    "RATINGS",
    "RangeRule",
    "SPEED_LIMIT_RULE",
    "TRIPS",
    "TableSpec",
    "USAGERS",
    "VEHICULES",
    "ZONES",
]
