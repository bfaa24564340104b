"""Country search: a literal, case-insensitive substring test on code or name.

A single term is a filter on the (small) country table, applied before any
join, so airports and runways are cut down by semi joins on the matched codes.

Many terms at once (the search log) are matched without comparing every term
with every country: each distinct country is indexed by every substring of
its upper-cased code and name (the empty substring included), and terms are
equi-joined with that index on their upper-cased text.  The index grows with
the country table only (about ``length^2 / 2`` keys per country), and the
equi-join lets Spark broadcast it or hash-partition both sides; a very
frequent term is a skewed key that adaptive execution splits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.functions.keys import contains_ignore_case
from tarmac.operators.aggregates import country_stats
from tarmac.operators.joins import join_hierarchy
from tarmac.operators.nesting import (RUNWAYS_TYPE, _airports_by_country_sql,
                                      _runways_by_airport_sql, nest_airports, nest_runways)
from tarmac.sources.loaders import VALID_TABLES_SQL


def match_countries(countries: DataFrame, term: str = "ar", trim: bool = False,
                    min_length: int = 0) -> DataFrame:
    """Valid country rows whose code or name contains ``term``, ignoring case."""
    if trim:
        term = term.strip()
    if len(term) < min_length:
        return countries.select("code", "name").filter(F.lit(False))
    hit = contains_ignore_case("code", term) | contains_ignore_case("name", term)
    return countries.filter(hit).select("code", "name")


def _restrict(matched: DataFrame, airports: DataFrame) -> DataFrame:
    codes = matched.select(F.col("code").alias("_code")).distinct()
    return airports.join(codes, airports["iso_country"] == codes["_code"], "left_semi")


def country_search(countries: DataFrame, airports: DataFrame, runways: DataFrame,
                   term: str = "ar") -> DataFrame:
    """Matching countries, each with its sorted airports and their sorted runways."""
    matched = match_countries(countries, term)
    return nest_airports(matched, _restrict(matched, airports), runways)


def search_leaf_rows(countries: DataFrame, airports: DataFrame, runways: DataFrame,
                     term: str = "ar") -> DataFrame:
    """The matching part of the joined hierarchy, one flat row per leaf."""
    matched = match_countries(countries, term)
    return join_hierarchy(matched, _restrict(matched, airports), runways)


def search_airport_grain(countries: DataFrame, airports: DataFrame, runways: DataFrame,
                         term: str = "ar") -> DataFrame:
    """One row per matching country and airport record with its runway list.

    A matching country without airports gives one row with null airport
    columns and null runways.
    """
    matched = match_countries(countries, term)
    a = _restrict(matched, airports)
    rows = nest_runways(matched, a, runways)
    codes = a.select(F.col("iso_country").alias("_code")).distinct()
    keys = matched.select("code", "name").distinct()
    lonely = keys.join(codes, keys["code"] == codes["_code"], "left_anti").select(
        "code", "name", *[F.lit(None).cast("string").alias(c)
                          for c in ("airport_id", "airport_name", "iata_code", "iso_country")],
        F.lit(None).cast(RUNWAYS_TYPE).alias("runways"))
    return rows.unionByName(lonely)


def country_substring_index(countries: DataFrame, normalise=F.upper) -> DataFrame:
    """``(key, code, name)``: every distinct substring of the normalised code and name.

    ``normalise`` maps a column to the text that is indexed (upper case by
    default).  The empty substring is included, so an empty term matches all.
    """
    keys = countries.select("code", "name").distinct()
    texts = keys.select("code", "name",
                        F.explode(F.array_distinct(F.array(normalise(F.col("code")),
                                                           normalise(F.col("name"))))).alias("t"))
    starts = texts.select("code", "name", "t",
                          F.explode(F.sequence(F.lit(1), F.length("t") + 1)).alias("s"))
    spans = starts.select("code", "name", "t", "s",
                          F.explode(F.sequence(F.lit(0), F.length("t") - F.col("s") + 1)).alias("l"))
    return spans.select(F.expr("substring(t, s, l)").alias("key"), "code", "name").distinct()


def term_matches(terms: DataFrame, countries: DataFrame) -> DataFrame:
    """``(term_id, code, name)`` for every term and distinct country it matches."""
    index = country_substring_index(countries)
    t = terms.select("term_id", F.upper("term").alias("key"))
    return t.join(index, "key").select("term_id", "code", "name")


def batch_search(terms: DataFrame, countries: DataFrame, airports: DataFrame,
                 runways: DataFrame) -> DataFrame:
    """Per (term, matching country): its airport and runway counts."""
    stats = country_stats(countries, airports, runways).select(
        "code", "name", "n_airports", "n_runways")
    return term_matches(terms, countries).join(stats, ["code", "name"]).select(
        "term_id", "code", "name", "n_airports", "n_runways")


def search_match_counts(terms: DataFrame, countries: DataFrame, airports: DataFrame,
                        runways: DataFrame) -> DataFrame:
    """Per logged term: matching countries, airport pairs and hierarchy rows (0 if none).

    Figures are summed once per distinct upper-cased term and then joined to the log.
    """
    stats = country_stats(countries, airports, runways).select(
        "code", "name", "n_airports", "n_leaf_rows")
    asked = terms.select("term_id", F.upper("term").alias("key"))
    per_key = (asked.select("key").distinct().join(country_substring_index(countries), "key")
               .join(stats, ["code", "name"])
               .groupBy("key").agg(
                   F.count(F.lit(1)).alias("n_countries"),
                   F.sum("n_airports").alias("n_airports"),
                   F.sum("n_leaf_rows").alias("n_leaf_rows")))
    return asked.join(per_key, "key", "left").select(
        "term_id",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
          for c in ("n_countries", "n_airports", "n_leaf_rows")])


def _matched_sql(term: str) -> str:
    t = term.replace("'", "''")
    return f"""
, mc AS (
  SELECT code, name FROM vc
  WHERE contains(upper(code), upper('{t}')) OR contains(upper(name), upper('{t}')))
"""


def country_search_sql(term: str = "ar") -> str:
    return (VALID_TABLES_SQL + _matched_sql(term) + _airports_by_country_sql("mc")
            + "SELECT * FROM na")


def search_airport_grain_sql(term: str = "ar") -> str:
    return (VALID_TABLES_SQL + _matched_sql(term) + _runways_by_airport_sql("mc") + """
SELECT * FROM nr
UNION ALL
SELECT DISTINCT code, name, NULL, NULL, NULL, NULL, NULL FROM mc
WHERE code NOT IN (SELECT iso_country FROM va)
""")


def search_leaf_rows_sql(term: str = "ar") -> str:
    return VALID_TABLES_SQL + _matched_sql(term) + """
SELECT mc.code AS country_code, mc.name AS country_name, va.id AS airport_id,
       va.name AS airport_name, va.iata_code, va.iso_country, vr.id AS runway_id,
       vr.airport_ref, vr.surface, vr.le_ident
FROM mc LEFT JOIN va ON va.iso_country = mc.code
        LEFT JOIN vr ON vr.airport_ref = va.id
"""


def flatten_search_sql(term: str = "ar") -> str:
    return VALID_TABLES_SQL + _matched_sql(term) + """
, leaf AS (
  SELECT mc.code, mc.name, va.id AS airport_id, va.name AS airport_name, va.iata_code,
         va.iso_country, vr.id AS runway_id, vr.airport_ref, vr.surface, vr.le_ident
  FROM mc JOIN va ON va.iso_country = mc.code JOIN vr ON vr.airport_ref = va.id
  UNION ALL
  SELECT DISTINCT mc.code, mc.name, va.id, va.name, va.iata_code, va.iso_country,
         NULL, NULL, NULL, NULL
  FROM mc JOIN va ON va.iso_country = mc.code
  WHERE va.id NOT IN (SELECT airport_ref FROM vr)
  UNION ALL
  SELECT DISTINCT code, name, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL
  FROM mc WHERE code NOT IN (SELECT iso_country FROM va))
SELECT code, name,
       CASE WHEN airport_id IS NULL THEN NULL ELSE
         dense_rank() OVER (PARTITION BY code, name
                            ORDER BY airport_id, airport_name, iata_code, iso_country) - 1 END
         AS airport_pos,
       airport_id, airport_name, iata_code,
       CASE WHEN runway_id IS NULL THEN NULL ELSE
         row_number() OVER (PARTITION BY code, name, airport_id, airport_name, iata_code, iso_country
                            ORDER BY runway_id, airport_ref, surface, le_ident) - 1 END
         AS runway_pos,
       runway_id, surface, le_ident
FROM leaf
"""


SEARCH_LINES_TEMPLATE = """
SELECT row_number() OVER (ORDER BY code, name, airport_pos, runway_pos) AS pos,
       CASE WHEN airport_id IS NULL THEN code || ' | ' || name || ' | <wo airports>'
            WHEN runway_id IS NULL THEN code || ' | ' || name || ' | ' || iata_code || ' | '
                                        || airport_name || ' | ' || airport_id || ' | <wo runways>'
            ELSE code || ' | ' || name || ' | ' || iata_code || ' | ' || airport_name || ' | '
                 || airport_id || ' | ' || runway_id END AS line
FROM flat
"""


def search_lines_sql(term: str = "ar") -> str:
    return "WITH flat AS (" + flatten_search_sql(term) + ")" + SEARCH_LINES_TEMPLATE


_TERM_MATCHES_SQL = """
, tm AS (
  SELECT DISTINCT t.term_id, k.code, k.name
  FROM search_terms t
  JOIN (SELECT DISTINCT code, name FROM vc) k
    ON contains(upper(k.code), upper(t.term)) OR contains(upper(k.name), upper(t.term)))
, na AS (
  SELECT vc.code, vc.name, count(va.id) AS n_airports
  FROM vc LEFT JOIN va ON va.iso_country = vc.code GROUP BY vc.code, vc.name)
, nl AS (
  SELECT vc.code, vc.name, count(vr.id) AS n_runways, count(*) AS n_leaf_rows
  FROM vc LEFT JOIN va ON va.iso_country = vc.code LEFT JOIN vr ON vr.airport_ref = va.id
  GROUP BY vc.code, vc.name)
"""

BATCH_SEARCH_SQL = VALID_TABLES_SQL + _TERM_MATCHES_SQL + """
SELECT tm.term_id, tm.code, tm.name, na.n_airports, nl.n_runways
FROM tm JOIN na ON na.code = tm.code AND na.name = tm.name
        JOIN nl ON nl.code = tm.code AND nl.name = tm.name
"""

SEARCH_MATCH_COUNTS_SQL = VALID_TABLES_SQL + _TERM_MATCHES_SQL + """
SELECT t.term_id, count(tm.code) AS n_countries,
       coalesce(sum(na.n_airports), 0) AS n_airports,
       coalesce(sum(nl.n_leaf_rows), 0) AS n_leaf_rows
FROM search_terms t
LEFT JOIN tm ON tm.term_id = t.term_id
LEFT JOIN na ON na.code = tm.code AND na.name = tm.name
LEFT JOIN nl ON nl.code = tm.code AND nl.name = tm.name
GROUP BY t.term_id
"""

MATCH_COUNTRIES_SQL = VALID_TABLES_SQL + _matched_sql("ar") + "SELECT code, name FROM mc"


def search_term_daily(terms: DataFrame, countries: DataFrame) -> DataFrame:
    """Per day of ``asked_at``: terms asked, distinct terms, and terms that find nothing.

    ``(day, n_terms, n_distinct_terms, n_without_match)``; a term finds nothing
    when no valid country's code or name contains it (ignoring case).  Matching
    reuses the substring-index equi-join, on distinct upper-cased terms only.
    """
    t = terms.select("term_id", "term", F.to_date("asked_at").alias("day"))
    keys = t.select(F.upper("term").alias("key")).distinct()
    found = keys.join(country_substring_index(countries).select("key").distinct(), "key", "left_semi")
    flagged = t.join(found.withColumn("_hit", F.lit(True)), F.upper(t["term"]) == found["key"], "left")
    return flagged.groupBy("day").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_terms"),
        F.countDistinct("term").cast("bigint").alias("n_distinct_terms"),
        F.count(F.when(F.col("_hit").isNull(), 1)).cast("bigint").alias("n_without_match"))


SEARCH_TERM_DAILY_SQL = VALID_TABLES_SQL + """
, hit AS (
  SELECT DISTINCT t.term_id FROM search_terms t
  JOIN (SELECT DISTINCT code, name FROM vc) k
    ON contains(upper(k.code), upper(t.term)) OR contains(upper(k.name), upper(t.term)))
SELECT CAST(t.asked_at AS DATE) AS day, count(*) AS n_terms, count(DISTINCT t.term) AS n_distinct_terms,
       count(*) FILTER (WHERE hit.term_id IS NULL) AS n_without_match
FROM search_terms t LEFT JOIN hit ON hit.term_id = t.term_id
GROUP BY CAST(t.asked_at AS DATE)
"""
