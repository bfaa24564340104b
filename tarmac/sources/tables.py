"""Reading the input tables.

The three hierarchy tables hold strings only; an empty field is ``""``.
Readers return the DataFrames untouched: column pruning and filter pushdown
into the Parquet scan come from Catalyst once the loaders select and filter.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

TABLE_NAMES = ("countries", "airports", "runways", "airport_feed", "csv_lines", "search_terms")

# Declared schemas of the input tables.  Reading with a declared schema skips
# the footer-reading job that schema inference launches for every scan, and
# pins the column types the operators rely on.
TABLE_SCHEMAS = {
    "countries": "id string, code string, name string, continent string, wikipedia_link string, "
                 "keywords string",
    "airports": "id string, ident string, type string, name string, latitude_deg string, "
                "longitude_deg string, elevation_ft string, continent string, iso_country string, "
                "iso_region string, municipality string, scheduled_service string, gps_code string, "
                "iata_code string, local_code string, home_link string, wikipedia_link string, "
                "keywords string",
    "runways": "id string, airport_ref string, airport_ident string, length_ft string, "
               "width_ft string, surface string, lighted string, closed string, le_ident string, "
               "le_heading_degT string, he_ident string",
    "airport_feed": "seq bigint, airport_id string, op string, event_time timestamp_ntz, "
                    "arrival_time timestamp_ntz, name string, iso_country string, type string, "
                    "iata_code string",
    "csv_lines": "file string, line_no bigint, text string",
    "search_terms": "term_id bigint, term string, asked_at timestamp_ntz",
}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one Parquet table ``<base_dir>/<name>.parquet`` with its declared schema."""
    reader = spark.read
    if name in TABLE_SCHEMAS:
        reader = reader.schema(TABLE_SCHEMAS[name])
    return reader.parquet(table_path(base_dir, name))


@dataclass(frozen=True)
class GeoTables:
    """The raw country, airport and runway tables, before any validation."""

    countries: DataFrame
    airports: DataFrame
    runways: DataFrame

    @classmethod
    def from_parquet(cls, spark: SparkSession, base_dir: str) -> "GeoTables":
        return cls(
            countries=read_table(spark, base_dir, "countries"),
            airports=read_table(spark, base_dir, "airports"),
            runways=read_table(spark, base_dir, "runways"),
        )
