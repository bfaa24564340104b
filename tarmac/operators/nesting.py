"""Nested search results: runways inside airports inside countries.

The nested shape puts a whole country (or a whole airport) into one row, and
such a row can neither spill nor be split.  It is built in two short steps
that only ever group *already reduced* data:

1. runways are restricted to the wanted airports (a semi join, which also
   partitions them by airport reference) and collected per airport
   reference - the only grouping over runway rows;
2. the per-airport lists are attached to the distinct airport records and
   those are collected per country.

Repeated rows multiply as in the joined hierarchy: an airport record that
occurs ``k`` times under a country that occurs ``m`` times lists each of its
runways ``m * k`` times (adjacent, so the list stays sorted).  For results too
large to nest, ``search_leaf_rows`` and ``search_airport_grain`` in
``tarmac.operators.search`` return the same data at a flat grain.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarmac.functions.positions import with_position
from tarmac.operators.aggregates import country_rows
from tarmac.sources.loaders import VALID_TABLES_SQL

RUNWAY_TYPE = "struct<id:string,airport_ref:string,surface:string,le_ident:string>"
AIRPORT_TYPE = ("struct<id:string,name:string,iata_code:string,iso_country:string,"
                f"runways:array<{RUNWAY_TYPE}>>")
RUNWAYS_TYPE = f"array<{RUNWAY_TYPE}>"
AIRPORTS_TYPE = f"array<{AIRPORT_TYPE}>"


def empty_runways() -> Column:
    return F.array().cast(RUNWAYS_TYPE)


def empty_airports() -> Column:
    return F.array().cast(AIRPORTS_TYPE)


def runway_lists(runways: DataFrame) -> DataFrame:
    """``(_aid, runways)``: sorted runway structs per airport reference."""
    return runways.groupBy(F.col("airport_ref").alias("_aid")).agg(
        F.sort_array(F.collect_list(F.struct("id", "airport_ref", "surface", "le_ident")))
        .alias("runways"))


def _repeat_each(arr: Column, times: Column) -> Column:
    """Each element ``times`` times in place; the array itself when ``times`` is 1."""
    repeated = F.flatten(F.transform(arr, lambda r: F.array_repeat(r, times.cast("int"))))
    return F.when(times == 1, arr).otherwise(repeated)


def nest_runways(countries: DataFrame, airports: DataFrame, runways: DataFrame) -> DataFrame:
    """One row per (distinct country, distinct airport record) with its runway list.

    Columns ``code, name, airport_id, airport_name, iata_code, iso_country,
    runways``; countries without airports give no row.
    """
    crow = country_rows(countries)
    arec = airports.groupBy("id", "name", "iata_code", "iso_country").agg(
        F.count(F.lit(1)).alias("k"))
    pairs = arec.join(crow.withColumnRenamed("name", "_cname"),
                      arec["iso_country"] == crow["code"], "inner")
    wanted = airports.select(F.col("id").alias("_wid"))
    lists = runway_lists(runways.join(wanted, runways["airport_ref"] == wanted["_wid"], "left_semi"))
    joined = pairs.join(lists, pairs["id"] == lists["_aid"], "left")
    base = F.coalesce(F.col("runways"), empty_runways())
    return joined.select(
        "code", F.col("_cname").alias("name"), F.col("id").alias("airport_id"),
        F.col("name").alias("airport_name"), "iata_code", "iso_country",
        _repeat_each(base, F.col("n_rows") * F.col("k")).alias("runways"),
    )


def nest_airports(countries: DataFrame, airports: DataFrame, runways: DataFrame) -> DataFrame:
    """One row per distinct country with its sorted airports, each with its runways."""
    per_airport = nest_runways(countries, airports, runways)
    per_country = per_airport.groupBy("code", "name").agg(
        F.sort_array(F.collect_list(F.struct(
            F.col("airport_id").alias("id"), F.col("airport_name").alias("name"),
            "iata_code", "iso_country", "runways"))).alias("airports"))
    keys = countries.select("code", "name").distinct()
    return keys.join(per_country, ["code", "name"], "left").select(
        "code", "name", F.coalesce(F.col("airports"), empty_airports()).alias("airports"))


def order_hierarchy(nested: DataFrame, countries: DataFrame) -> DataFrame:
    """Number the nested rows by (code, name) and sort them.

    Positions are computed on the distinct country keys only (a small
    dimension) and joined back, so the wide nested rows never meet in one
    partition.  A position also says which partition its row belongs to: a sort
    that looks for ranges itself would build all nested rows twice.
    """
    parts = int(nested.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keys = countries.select("code", "name").distinct().select(
        "code", "name",
        F.row_number().over(Window.orderBy("code", "name")).cast("bigint").alias("pos"),
        F.count(F.lit(1)).over(Window.partitionBy()).alias("_n"))
    placed = nested.join(F.broadcast(keys), ["code", "name"]).withColumn("_part", F.floor((F.col("pos") - 1) * parts / F.col("_n")).cast("int"))
    return placed.repartitionById(parts, "_part").sortWithinPartitions("pos").select("pos", "code", "name", "airports")


def flatten_search(by_airport: DataFrame) -> DataFrame:
    """One row per runway, runway-less airport and airport-less country, from one row per airport.

    ``by_airport`` is the search at airport grain
    (``tarmac.operators.search.search_airport_grain``).  ``airport_pos`` and
    ``runway_pos`` are 0-based positions within the country and the airport,
    null where the child is absent.  All airports are numbered together and
    each country's first number is subtracted, so no list holds a whole country.
    """
    country = ["code", "name"]
    airport = ["airport_id", "airport_name", "iata_code", "iso_country"]
    numbered = with_position(by_airport, [F.col(c) for c in country + airport])
    first = numbered.groupBy(F.col("code").alias("_code"), F.col("name").alias("_name")).agg(
        F.min("pos").alias("first"))
    same = (F.col("code") == F.col("_code")) & F.col("name").eqNullSafe(F.col("_name"))
    placed = numbered.join(first, same).select(
        *country, *airport, "runways",
        F.when(F.col("airport_id").isNotNull(), F.col("pos") - F.col("first")).alias("airport_pos"))
    return placed.select("*", F.posexplode_outer("runways").alias("runway_pos", "runway")).select(
        *country, "airport_pos", "airport_id", "airport_name", "iata_code",
        F.col("runway_pos").cast("bigint"),
        F.col("runway.id").alias("runway_id"), F.col("runway.surface").alias("surface"),
        F.col("runway.le_ident").alias("le_ident"),
    )


def _runways_by_airport_sql(countries_cte: str) -> str:
    return f"""
, nr AS (
  SELECT c.code, c.name, va.id AS airport_id, va.name AS airport_name, va.iata_code, va.iso_country,
         list_sort(list_filter(list({{'id': vr.id, 'airport_ref': vr.airport_ref,
                                       'surface': vr.surface, 'le_ident': vr.le_ident}}),
                               lambda x: x.id IS NOT NULL)) AS runways
  FROM {countries_cte} c JOIN va ON va.iso_country = c.code
                        LEFT JOIN vr ON vr.airport_ref = va.id
  GROUP BY c.code, c.name, va.id, va.name, va.iata_code, va.iso_country)
"""


def _airports_by_country_sql(countries_cte: str) -> str:
    return _runways_by_airport_sql(countries_cte) + f"""
, na AS (
  SELECT k.code, k.name,
         list_sort(list_filter(list({{'id': nr.airport_id, 'name': nr.airport_name,
                                       'iata_code': nr.iata_code, 'iso_country': nr.iso_country,
                                       'runways': nr.runways}}),
                               lambda x: x.id IS NOT NULL)) AS airports
  FROM (SELECT DISTINCT code, name FROM {countries_cte}) k
  LEFT JOIN nr ON nr.code = k.code AND nr.name = k.name
  GROUP BY k.code, k.name)
"""


NEST_RUNWAYS_SQL = VALID_TABLES_SQL + _runways_by_airport_sql("vc") + "SELECT * FROM nr"

NEST_AIRPORTS_SQL = VALID_TABLES_SQL + _airports_by_country_sql("vc") + "SELECT * FROM na"

ORDER_HIERARCHY_SQL = VALID_TABLES_SQL + _airports_by_country_sql("vc") + """
SELECT row_number() OVER (ORDER BY code, name) AS pos, code, name, airports FROM na
"""
