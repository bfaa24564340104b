"""Key-validating loaders and the blank-key bookkeeping.

Each loader keeps the rows whose required keys are present and projects the
columns the hierarchy uses.  Values are passed through unchanged: no
trimming, unquoting, case change or de-duplication.  The projection and the
filter are plain ``select``/``filter`` calls, so the Parquet scan reads only
the needed columns.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.functions.keys import missing_keys, present

COUNTRY_COLUMNS = ("code", "name")
AIRPORT_COLUMNS = ("id", "name", "iata_code", "iso_country")
RUNWAY_COLUMNS = ("id", "airport_ref", "surface", "le_ident")

# Required (non-blank) columns of each table, in reporting order.
REQUIRED_KEYS = {
    "countries": ("code",),
    "airports": ("id", "iso_country"),
    "runways": ("id", "airport_ref"),
}

LOADER_COLUMNS = {
    "countries": COUNTRY_COLUMNS,
    "airports": AIRPORT_COLUMNS,
    "runways": RUNWAY_COLUMNS,
}


def keys_present(table_name: str) -> "F.Column":
    """Predicate that keeps rows with every required key of ``table_name``."""
    return reduce(lambda a, b: a & b, [present(k) for k in REQUIRED_KEYS[table_name]])


def load_countries(countries: DataFrame) -> DataFrame:
    """Countries ``(code, name)`` whose code is present."""
    return countries.filter(keys_present("countries")).select(*COUNTRY_COLUMNS)


def load_airports(airports: DataFrame) -> DataFrame:
    """Airports ``(id, name, iata_code, iso_country)`` with id and iso_country present."""
    return airports.filter(keys_present("airports")).select(*AIRPORT_COLUMNS)


def load_runways(runways: DataFrame) -> DataFrame:
    """Runways ``(id, airport_ref, surface, le_ident)`` with id and airport_ref present."""
    return runways.filter(keys_present("runways")).select(*RUNWAY_COLUMNS)


def require_keys(countries: DataFrame, airports: DataFrame, runways: DataFrame) -> DataFrame:
    """Rows in, kept and dropped by the key rule, one row per table.

    One pass per table; the counts are partial aggregates, so nothing but a
    few numbers per task crosses the shuffle.
    """
    parts = []
    for name, df in (("countries", countries), ("airports", airports), ("runways", runways)):
        parts.append(
            df.agg(
                F.count(F.lit(1)).alias("rows_in"),
                F.count(F.when(keys_present(name), F.lit(1))).alias("rows_kept"),
            ).select(
                F.lit(name).alias("table_name"),
                F.col("rows_in").cast("bigint"),
                F.col("rows_kept").cast("bigint"),
                (F.col("rows_in") - F.col("rows_kept")).cast("bigint").alias("rows_dropped"),
            )
        )
    return reduce(DataFrame.unionByName, parts)


def quarantine_blank_keys(countries: DataFrame, airports: DataFrame,
                          runways: DataFrame) -> DataFrame:
    """Every row a loader drops, with the blank required columns that caused it."""
    parts = []
    for name, df in (("countries", countries), ("airports", airports), ("runways", runways)):
        parts.append(
            df.filter(~keys_present(name)).select(
                F.lit(name).alias("table_name"),
                F.col("id"),
                missing_keys(*REQUIRED_KEYS[name]).alias("missing"),
            )
        )
    return reduce(DataFrame.unionByName, parts)


def write_quarantine(quarantine: DataFrame, path: str) -> None:
    """Write the quarantine as a Parquet table partitioned by source table."""
    quarantine.write.mode("overwrite").partitionBy("table_name").parquet(path)


# Valid rows of the three tables, as SQL common table expressions; the
# oracle queries below and in other modules start from these.
VALID_TABLES_SQL = r"""
WITH vc AS (
  SELECT code, name FROM countries WHERE regexp_matches(code, '[^\x00-\x20]')
), va AS (
  SELECT id, name, iata_code, iso_country FROM airports
  WHERE regexp_matches(id, '[^\x00-\x20]') AND regexp_matches(iso_country, '[^\x00-\x20]')
), vr AS (
  SELECT id, airport_ref, surface, le_ident FROM runways
  WHERE regexp_matches(id, '[^\x00-\x20]') AND regexp_matches(airport_ref, '[^\x00-\x20]')
)
"""

LOAD_COUNTRIES_SQL = VALID_TABLES_SQL + "SELECT code, name FROM vc"
LOAD_AIRPORTS_SQL = VALID_TABLES_SQL + "SELECT id, name, iata_code, iso_country FROM va"
LOAD_RUNWAYS_SQL = VALID_TABLES_SQL + "SELECT id, airport_ref, surface, le_ident FROM vr"

REQUIRE_KEYS_SQL = VALID_TABLES_SQL + r"""
SELECT 'countries' AS table_name, (SELECT count(*) FROM countries) AS rows_in,
       (SELECT count(*) FROM vc) AS rows_kept,
       (SELECT count(*) FROM countries) - (SELECT count(*) FROM vc) AS rows_dropped
UNION ALL
SELECT 'airports', (SELECT count(*) FROM airports), (SELECT count(*) FROM va),
       (SELECT count(*) FROM airports) - (SELECT count(*) FROM va)
UNION ALL
SELECT 'runways', (SELECT count(*) FROM runways), (SELECT count(*) FROM vr),
       (SELECT count(*) FROM runways) - (SELECT count(*) FROM vr)
"""

QUARANTINE_BLANK_KEYS_SQL = r"""
SELECT 'countries' AS table_name, id, ['code'] AS missing
FROM countries WHERE NOT regexp_matches(code, '[^\x00-\x20]')
UNION ALL
SELECT 'airports', id,
       list_filter([CASE WHEN NOT regexp_matches(id, '[^\x00-\x20]') THEN 'id' END,
                    CASE WHEN NOT regexp_matches(iso_country, '[^\x00-\x20]') THEN 'iso_country' END],
                   lambda x: x IS NOT NULL)
FROM airports
WHERE NOT regexp_matches(id, '[^\x00-\x20]') OR NOT regexp_matches(iso_country, '[^\x00-\x20]')
UNION ALL
SELECT 'runways', id,
       list_filter([CASE WHEN NOT regexp_matches(id, '[^\x00-\x20]') THEN 'id' END,
                    CASE WHEN NOT regexp_matches(airport_ref, '[^\x00-\x20]') THEN 'airport_ref' END],
                   lambda x: x IS NOT NULL)
FROM runways
WHERE NOT regexp_matches(id, '[^\x00-\x20]') OR NOT regexp_matches(airport_ref, '[^\x00-\x20]')
"""
