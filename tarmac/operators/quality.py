"""Data-quality views: orphans, childless parents, copies and repeated keys.

Anti joins always run against the *distinct* keys of the other table (a
partial aggregate), so neither a hot key nor a large parent table forces a
skewed shuffle of the side being checked.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.operators.joins import country_airport_pairs
from tarmac.sources.loaders import VALID_TABLES_SQL, keys_present

KEY_COLUMNS = {"countries": "code", "airports": "id", "runways": "id"}


def orphan_airports(countries: DataFrame, airports: DataFrame) -> DataFrame:
    """Valid airport rows whose ``iso_country`` is the code of no valid country."""
    codes = countries.select(F.col("code").alias("_code")).distinct()
    return airports.join(codes, airports["iso_country"] == codes["_code"], "left_anti").select(
        "id", "name", "iata_code", "iso_country")


def orphan_runways(airports: DataFrame, runways: DataFrame) -> DataFrame:
    """Valid runway rows whose ``airport_ref`` is the id of no valid airport."""
    ids = airports.select(F.col("id").alias("_id")).distinct()
    return runways.join(ids, runways["airport_ref"] == ids["_id"], "left_anti").select(
        "id", "airport_ref", "surface", "le_ident")


def airports_without_runways(countries: DataFrame, airports: DataFrame,
                             runways: DataFrame) -> DataFrame:
    """(country row, airport row) pairs whose airport no valid runway references."""
    pairs = country_airport_pairs(countries, airports)
    refs = runways.select(F.col("airport_ref").alias("_ref")).distinct()
    return pairs.join(refs, pairs["airport_id"] == refs["_ref"], "left_anti").select(
        "country_code", "country_name", "airport_id", "airport_name", "iata_code")


def countries_without_airports(countries: DataFrame, airports: DataFrame) -> DataFrame:
    """Distinct valid countries ``(code, name)`` that no valid airport references."""
    codes = airports.select(F.col("iso_country").alias("_code")).distinct()
    keys = countries.select("code", "name").distinct()
    return keys.join(codes, keys["code"] == codes["_code"], "left_anti")


def _row_digest(df: DataFrame) -> Column:
    """SHA-256 of a whole row of strings; each value stands with its length, so that only equal rows agree."""
    values = [F.coalesce(F.concat(F.octet_length(c).cast("string"), F.lit(":"), F.col(c)), F.lit("-")) for c in df.columns]
    return F.unhex(F.sha2(F.concat(*values), 256))


def duplicate_rows(tables: dict[str, DataFrame]) -> DataFrame:
    """Whole rows occurring more than once, per raw input table.

    Rows are compared by digests, so that the wide rows themselves are never
    shuffled.  Copies inside one task are counted before the shuffle, so a
    large group of copies never lands in one task row by row.
    """
    parts = []
    for name, df in tables.items():
        counted = df.groupBy("id", _row_digest(df).alias("row")).agg(F.count(F.lit(1)).alias("n_copies"))
        parts.append(counted.filter(F.col("n_copies") > 1).select(
            F.lit(name).alias("table_name"), F.col("id"), F.col("n_copies").cast("bigint")))
    return reduce(DataFrame.unionByName, parts)


def repeated_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """Key values of valid rows shared by rows that are not all identical.

    Two partial aggregations over keys and digests of whole rows: distinct
    rows with their counts, then per key the number of rows and of distinct
    rows.
    """
    parts = []
    for name, df in tables.items():
        valid = df.filter(keys_present(name))
        rows = valid.groupBy(F.col(KEY_COLUMNS[name]).alias("key_value"), _row_digest(df).alias("row")).agg(
            F.count(F.lit(1)).alias("c"))
        per_key = rows.groupBy("key_value").agg(F.sum("c").alias("n_rows"), F.count(F.lit(1)).alias("n_distinct"))
        parts.append(per_key.filter(F.col("n_distinct") >= 2).select(
            F.lit(name).alias("table_name"), "key_value",
            F.col("n_rows").cast("bigint"), F.col("n_distinct").cast("bigint")))
    return reduce(DataFrame.unionByName, parts)


ORPHAN_AIRPORTS_SQL = VALID_TABLES_SQL + """
SELECT id, name, iata_code, iso_country FROM va
WHERE iso_country NOT IN (SELECT code FROM vc)
"""

ORPHAN_RUNWAYS_SQL = VALID_TABLES_SQL + """
SELECT id, airport_ref, surface, le_ident FROM vr
WHERE airport_ref NOT IN (SELECT id FROM va)
"""

AIRPORTS_WITHOUT_RUNWAYS_SQL = VALID_TABLES_SQL + """
SELECT vc.code AS country_code, vc.name AS country_name, va.id AS airport_id,
       va.name AS airport_name, va.iata_code
FROM vc JOIN va ON va.iso_country = vc.code
WHERE va.id NOT IN (SELECT airport_ref FROM vr)
"""

COUNTRIES_WITHOUT_AIRPORTS_SQL = VALID_TABLES_SQL + """
SELECT DISTINCT code, name FROM vc WHERE code NOT IN (SELECT iso_country FROM va)
"""

# Columns of the raw input tables, in file order.
RAW_COLUMNS = {
    "countries": ("id", "code", "name", "continent", "wikipedia_link", "keywords"),
    "airports": ("id", "ident", "type", "name", "latitude_deg", "longitude_deg", "elevation_ft",
                 "continent", "iso_country", "iso_region", "municipality", "scheduled_service",
                 "gps_code", "iata_code", "local_code", "home_link", "wikipedia_link", "keywords"),
    "runways": ("id", "airport_ref", "airport_ident", "length_ft", "width_ft", "surface",
                "lighted", "closed", "le_ident", "le_heading_degT", "he_ident"),
}

_VALID_WHERE = {
    "countries": r"regexp_matches(code, '[^\x00-\x20]')",
    "airports": r"regexp_matches(id, '[^\x00-\x20]') AND regexp_matches(iso_country, '[^\x00-\x20]')",
    "runways": r"regexp_matches(id, '[^\x00-\x20]') AND regexp_matches(airport_ref, '[^\x00-\x20]')",
}


def _duplicate_rows_sql() -> str:
    parts = []
    for name, cols in RAW_COLUMNS.items():
        c = ", ".join(cols)
        parts.append(f"SELECT '{name}' AS table_name, id, n AS n_copies FROM "
                     f"(SELECT {c}, count(*) AS n FROM {name} GROUP BY {c}) WHERE n > 1")
    return "\nUNION ALL\n".join(parts)


def _repeated_keys_sql() -> str:
    parts = []
    for name, cols in RAW_COLUMNS.items():
        c = ", ".join(cols)
        key = KEY_COLUMNS[name]
        parts.append(
            f"SELECT '{name}' AS table_name, {key} AS key_value, sum(cnt) AS n_rows, "
            f"count(*) AS n_distinct FROM (SELECT {c}, count(*) AS cnt FROM {name} "
            f"WHERE {_VALID_WHERE[name]} GROUP BY {c}) GROUP BY {key} HAVING count(*) >= 2")
    return "\nUNION ALL\n".join(parts)


DUPLICATE_ROWS_SQL = _duplicate_rows_sql()
REPEATED_KEYS_SQL = _repeated_keys_sql()
