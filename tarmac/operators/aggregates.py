"""Counts and lists per country, per airport and per runway attribute.

All per-country figures are computed bottom-up: runways are first reduced
per airport reference, airports per (id, country code), and only those small
aggregates are joined upward.  Every ``groupBy`` here is made of partial
aggregates (count, sum, distinct), so a hot key - a country holding a large
share of airports, an airport with many runways, an identifier such as
``H1`` - is collapsed inside each map task before the shuffle.

Multiplicities follow the left-join semantics of the hierarchy: a country
``(code, name)`` that occurs ``m`` times and an airport row repeated ``k``
times contribute ``m * k`` pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarmac.sources.loaders import VALID_TABLES_SQL

def empty_strings():
    """An empty ``array<string>`` literal."""
    return F.array().cast("array<string>")


def country_rows(countries: DataFrame) -> DataFrame:
    """Distinct countries ``(code, name)`` with ``n_rows``, their number of rows."""
    return countries.groupBy("code", "name").agg(F.count(F.lit(1)).alias("n_rows"))


def airports_per_code(airports: DataFrame) -> DataFrame:
    """``(code, n_code)``: airport rows per country code."""
    return airports.groupBy(F.col("iso_country").alias("code")).agg(
        F.count(F.lit(1)).alias("n_code"))


def runways_per_airport(runways: DataFrame) -> DataFrame:
    """``(id, n_runways)``: runway rows per airport reference."""
    return runways.groupBy(F.col("airport_ref").alias("id")).agg(
        F.count(F.lit(1)).alias("n_runways"))


def airport_counts(countries: DataFrame, airports: DataFrame) -> DataFrame:
    """``(code, name, n_airports)`` for every distinct country; 0 without airports."""
    return counted_countries(countries, airports_per_code(airports))


def counted_countries(countries: DataFrame, per_code: DataFrame) -> DataFrame:
    """``(code, name, n_airports)`` from the airports per country code (``code``, ``n_code``)."""
    return country_rows(countries).join(per_code, "code", "left").select(
        "code", "name",
        (F.col("n_rows") * F.coalesce(F.col("n_code"), F.lit(0))).cast("bigint").alias("n_airports"))


def country_stats(countries: DataFrame, airports: DataFrame, runways: DataFrame) -> DataFrame:
    """Per distinct country: airports, runways, runway-less airports and leaf rows.

    Columns ``code, name, n_rows, n_airports, n_runways,
    n_airports_without_runways, n_leaf_rows`` where ``n_leaf_rows`` is the
    number of rows the country contributes to the joined hierarchy.
    """
    per_airport = airports.groupBy("id", F.col("iso_country").alias("code")).agg(
        F.count(F.lit(1)).alias("k"))
    r = runways_per_airport(runways)
    joined = per_airport.join(r, "id", "left").withColumn(
        "r", F.coalesce(F.col("n_runways"), F.lit(0)))
    per_code = joined.groupBy("code").agg(
        F.sum("k").alias("a"),
        F.sum(F.col("k") * F.col("r")).alias("rr"),
        F.sum(F.when(F.col("r") == 0, F.col("k")).otherwise(0)).alias("w"),
        F.sum(F.col("k") * F.greatest(F.col("r"), F.lit(1))).alias("leaf"),
    )
    c = country_rows(countries)
    m = F.col("n_rows")
    return c.join(per_code, "code", "left").select(
        "code", "name", m.cast("bigint").alias("n_rows"),
        (m * F.coalesce("a", F.lit(0))).cast("bigint").alias("n_airports"),
        (m * F.coalesce("rr", F.lit(0))).cast("bigint").alias("n_runways"),
        (m * F.coalesce("w", F.lit(0))).cast("bigint").alias("n_airports_without_runways"),
        (m * F.coalesce("leaf", F.lit(1))).cast("bigint").alias("n_leaf_rows"),
    )


def runway_counts_by_country(countries: DataFrame, airports: DataFrame,
                             runways: DataFrame) -> DataFrame:
    """``(code, name, n_runways, n_airports_without_runways)`` per distinct country."""
    return country_stats(countries, airports, runways).select(
        "code", "name", "n_runways", "n_airports_without_runways")


def country_surface_pairs(airports: DataFrame, runways: DataFrame) -> DataFrame:
    """Distinct ``(code, surface)`` reached through airport references."""
    rs = runways.select(F.col("airport_ref").alias("id"), "surface").distinct()
    ap = airports.select("id", F.col("iso_country").alias("code")).distinct()
    return rs.join(ap, "id").select("code", "surface").distinct()


def surfaces_by_country(countries: DataFrame, airports: DataFrame, runways: DataFrame) -> DataFrame:
    """``(code, name, surfaces, n_surfaces)``: sorted distinct surfaces, ``[]`` if none."""
    return listed_surfaces(countries, country_surface_pairs(airports, runways))


def listed_surfaces(countries: DataFrame, pairs: DataFrame) -> DataFrame:
    """The same from distinct ``(code, surface)``."""
    per_code = pairs.groupBy("code").agg(F.sort_array(F.collect_list("surface")).alias("surfaces"))
    c = countries.select("code", "name").distinct()
    return c.join(per_code, "code", "left").select(
        "code", "name",
        F.coalesce(F.col("surfaces"), empty_strings()).alias("surfaces"),
    ).withColumn("n_surfaces", F.size("surfaces").cast("bigint"))


def ident_counts(runways: DataFrame) -> DataFrame:
    """``(le_ident, n_runways)`` over all valid runways, orphans included."""
    return runways.groupBy("le_ident").agg(F.count(F.lit(1)).cast("bigint").alias("n_runways"))


def surface_counts(countries: DataFrame, airports: DataFrame, runways: DataFrame) -> DataFrame:
    """``(surface, n_runways, n_countries)``: runways per surface and countries reached."""
    per_surface = runways.groupBy("surface").agg(F.count(F.lit(1)).alias("n_runways"))
    codes = countries.select("code").distinct()
    reach = (country_surface_pairs(airports, runways)
             .join(codes, "code", "left_semi")
             .groupBy("surface").agg(F.count(F.lit(1)).alias("n_countries")))
    return per_surface.join(reach, "surface", "left").select(
        "surface", F.col("n_runways").cast("bigint"),
        F.coalesce(F.col("n_countries"), F.lit(0)).cast("bigint").alias("n_countries"))


def idents_by_country(countries: DataFrame, airports: DataFrame, runways: DataFrame,
                      k: int = 3) -> DataFrame:
    """The ``k`` most common ``le_ident`` per distinct country, ties cut at ``k``."""
    r = runways.groupBy(F.col("airport_ref").alias("id"), "le_ident").agg(
        F.count(F.lit(1)).alias("c"))
    a = airports.groupBy("id", F.col("iso_country").alias("code")).agg(F.count(F.lit(1)).alias("ka"))
    per_code = (r.join(a, "id")
                .groupBy("code", "le_ident").agg(F.sum(F.col("c") * F.col("ka")).alias("s")))
    c = country_rows(countries)
    counted = c.join(per_code, "code").select(
        "code", "name", "le_ident", (F.col("n_rows") * F.col("s")).cast("bigint").alias("n_runways"))
    w = Window.partitionBy("code", "name").orderBy(F.desc("n_runways"), F.desc("le_ident"))
    return (counted.withColumn("rank", F.row_number().over(w).cast("bigint"))
            .filter(F.col("rank") <= k)
            .select("code", "name", "rank", "le_ident", "n_runways"))


AIRPORT_COUNTS_SQL = VALID_TABLES_SQL + """
SELECT vc.code, vc.name, count(va.id) AS n_airports
FROM vc LEFT JOIN va ON va.iso_country = vc.code
GROUP BY vc.code, vc.name
"""

SURFACES_BY_COUNTRY_SQL = VALID_TABLES_SQL + """
SELECT code, name, surfaces, len(surfaces) AS n_surfaces FROM (
  SELECT vc.code, vc.name, list_sort(list_distinct(list(vr.surface))) AS surfaces
  FROM vc LEFT JOIN va ON va.iso_country = vc.code
          LEFT JOIN vr ON vr.airport_ref = va.id
  GROUP BY vc.code, vc.name)
"""

IDENT_COUNTS_SQL = VALID_TABLES_SQL + """
SELECT le_ident, count(*) AS n_runways FROM vr GROUP BY le_ident
"""

RUNWAY_COUNTS_BY_COUNTRY_SQL = VALID_TABLES_SQL + """
SELECT vc.code, vc.name, count(vr.id) AS n_runways,
       count(*) FILTER (WHERE va.id IS NOT NULL AND vr.id IS NULL) AS n_airports_without_runways
FROM vc LEFT JOIN va ON va.iso_country = vc.code
        LEFT JOIN vr ON vr.airport_ref = va.id
GROUP BY vc.code, vc.name
"""

SURFACE_COUNTS_SQL = VALID_TABLES_SQL + """
SELECT s.surface, s.n_runways, coalesce(x.n_countries, 0) AS n_countries
FROM (SELECT surface, count(*) AS n_runways FROM vr GROUP BY surface) s
LEFT JOIN (SELECT vr.surface, count(DISTINCT vc.code) AS n_countries
           FROM vr JOIN va ON vr.airport_ref = va.id JOIN vc ON va.iso_country = vc.code
           GROUP BY vr.surface) x ON x.surface = s.surface
"""

IDENTS_BY_COUNTRY_SQL = VALID_TABLES_SQL + """
, t AS (
  SELECT vc.code, vc.name, vr.le_ident, count(*) AS n
  FROM vc JOIN va ON va.iso_country = vc.code JOIN vr ON vr.airport_ref = va.id
  GROUP BY vc.code, vc.name, vr.le_ident)
SELECT code, name, rank, le_ident, n_runways FROM (
  SELECT code, name, row_number() OVER (PARTITION BY code, name
                                        ORDER BY n DESC, le_ident DESC) AS rank,
         le_ident, n AS n_runways FROM t)
WHERE rank <= 3
"""
