"""The two left outer joins of the hierarchy, written to survive skew.

``countries -> airports`` and ``airports -> runways`` are left outer joins:
childless parents survive with null child columns and orphan children vanish.
A plain left join would shuffle airports by country code, and one country may
hold a large share of all airports; a runway-heavy airport skews the second
join on its *build* side, which adaptive execution cannot split for a left
outer join.  So each left join is expressed as

* an **inner** join that streams the large child table (countries are small
  enough for Spark's size-checked broadcast; if they are not, the join falls
  back to a sort-merge join whose skewed partitions adaptive execution splits),
* plus the parents with no child, found with an anti join against the
  *distinct* child keys (a partial aggregate, so hot keys collapse map-side).

Repeated rows on any level multiply, exactly as in a left join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.sources.loaders import VALID_TABLES_SQL

COUNTRY_OUT = ("country_code", "country_name")
AIRPORT_OUT = ("airport_id", "airport_name", "iata_code", "iso_country")
RUNWAY_OUT = ("runway_id", "airport_ref", "surface", "le_ident")
HIERARCHY_COLUMNS = COUNTRY_OUT + AIRPORT_OUT + RUNWAY_OUT


def _countries_out(countries: DataFrame) -> DataFrame:
    return countries.select(F.col("code").alias("country_code"),
                            F.col("name").alias("country_name"))


def _airports_out(airports: DataFrame) -> DataFrame:
    return airports.select(F.col("id").alias("airport_id"), F.col("name").alias("airport_name"),
                           "iata_code", "iso_country")


def _runways_out(runways: DataFrame) -> DataFrame:
    return runways.select(F.col("id").alias("runway_id"), "airport_ref", "surface", "le_ident")


def _nulls(names):
    return [F.lit(None).cast("string").alias(n) for n in names]


def country_airport_pairs(countries: DataFrame, airports: DataFrame) -> DataFrame:
    """Inner join: one row per (country row, airport row) with iso_country = code."""
    a = _airports_out(airports)
    c = _countries_out(countries)
    return a.join(c, a["iso_country"] == c["country_code"], "inner").select(
        *COUNTRY_OUT, *AIRPORT_OUT)


def countries_without_airport_rows(countries: DataFrame, airports: DataFrame) -> DataFrame:
    """Country rows (repeats kept) that no airport references."""
    codes = airports.select(F.col("iso_country").alias("_code")).distinct()
    c = _countries_out(countries)
    return c.join(codes, c["country_code"] == codes["_code"], "left_anti")


def join_country_airports(countries: DataFrame, airports: DataFrame) -> DataFrame:
    """Left outer join of countries to airports on ``iso_country = code``."""
    matched = country_airport_pairs(countries, airports)
    lonely = countries_without_airport_rows(countries, airports).select(
        *COUNTRY_OUT, *_nulls(AIRPORT_OUT))
    return matched.unionByName(lonely)


def join_hierarchy(countries: DataFrame, airports: DataFrame, runways: DataFrame) -> DataFrame:
    """Country -> airport -> runway left outer join, one row per leaf combination."""
    pairs = country_airport_pairs(countries, airports)
    r = _runways_out(runways)
    with_runways = r.join(pairs, r["airport_ref"] == pairs["airport_id"], "inner").select(
        *HIERARCHY_COLUMNS)
    refs = runways.select(F.col("airport_ref").alias("_ref")).distinct()
    without_runways = pairs.join(refs, pairs["airport_id"] == refs["_ref"], "left_anti").select(
        *COUNTRY_OUT, *AIRPORT_OUT, *_nulls(RUNWAY_OUT))
    lonely = countries_without_airport_rows(countries, airports).select(
        *COUNTRY_OUT, *_nulls(AIRPORT_OUT), *_nulls(RUNWAY_OUT))
    return with_runways.unionByName(without_runways).unionByName(lonely)


JOIN_COUNTRY_AIRPORTS_SQL = VALID_TABLES_SQL + """
SELECT vc.code AS country_code, vc.name AS country_name, va.id AS airport_id,
       va.name AS airport_name, va.iata_code, va.iso_country
FROM vc LEFT JOIN va ON va.iso_country = vc.code
"""

HIERARCHY_SQL = VALID_TABLES_SQL + """
SELECT vc.code AS country_code, vc.name AS country_name, va.id AS airport_id,
       va.name AS airport_name, va.iata_code, va.iso_country, vr.id AS runway_id,
       vr.airport_ref, vr.surface, vr.le_ident
FROM vc LEFT JOIN va ON va.iso_country = vc.code
        LEFT JOIN vr ON vr.airport_ref = va.id
"""
