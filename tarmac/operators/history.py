"""Airports over time: their history from the change feed, daily counts, and two deliveries compared."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarmac.functions.keys import present
from tarmac.operators.aggregates import airports_per_code, country_rows
from tarmac.operators.feed import used
from tarmac.operators.search import term_matches

RECORD = ("name", "iso_country", "type", "iata_code")


def airport_history(airports: DataFrame, feed: DataFrame) -> DataFrame:
    """``(id, valid_from, valid_to, name, iso_country, type, iata_code)``: what held from when to when.

    Of feed rows with the same airport and event time, the one with the
    largest ``seq`` counts.  A row of the airport table has no ``valid_from``
    and ends at the first event of its id.  What still holds has no ``valid_to``.

    The next event is looked up within a day first, and days follow one
    another through a table of first events per day.  So an airport with very
    many events is spread over its days.
    """
    events = (
        used(feed).groupBy("airport_id", "event_time").agg(F.max(F.struct("seq", "op", *RECORD)).alias("e"))
        .select(F.col("airport_id").alias("id"), F.to_date("event_time").alias("day"),
                F.col("event_time").alias("valid_from"), "e")
    )
    days = events.groupBy("id", "day").agg(F.min("valid_from").alias("first")).withColumn(
        "next_day", F.lead("first").over(Window.partitionBy("id").orderBy("day")))
    followed = events.withColumn(
        "next", F.lead("valid_from").over(Window.partitionBy("id", "day").orderBy("valid_from")))
    changes = followed.join(days.select("id", "day", "next_day"), ["id", "day"]).filter("e.op = 'upsert'").select(
        "id", "valid_from", F.coalesce("next", "next_day").alias("valid_to"), *[f"e.{c}" for c in RECORD])
    ends = used(feed).groupBy(F.col("airport_id").alias("id")).agg(F.min("event_time").alias("valid_to"))
    before = airports.select("id", *RECORD).join(ends, "id", "left").withColumn(
        "valid_from", F.lit(None).cast("timestamp_ntz"))
    return changes.unionByName(before)


def country_counts_daily(countries: DataFrame, airports: DataFrame, feed: DataFrame) -> DataFrame:
    """``(day, code, name, n_airports)``: airports per valid country at the end of each day of the feed.

    Every airport record adds one on the day it starts to hold and takes one
    away on the day it ends, so a day's count is a running sum of daily changes.
    """
    history = airport_history(airports, feed).filter(present("id") & present("iso_country"))
    change = F.explode(F.array(
        F.struct(F.to_date("valid_from").alias("day"), F.lit(1).alias("n")),
        F.struct(F.to_date("valid_to").alias("day"), F.when(F.col("valid_to").isNotNull(), -1).alias("n"))))
    changes = history.select(F.col("iso_country").alias("code"), change.alias("c")).groupBy(
        "code", F.col("c.day").alias("day")).agg(F.sum("c.n").alias("n"))
    date = F.to_date("event_time")
    span = used(feed).agg(F.sequence(F.min(date), F.max(date))).scalar()
    days = country_rows(countries).select("code", "name", "n_rows", F.explode(span).alias("day"))
    at_start = changes.filter("day IS NULL").select("code", F.col("n").alias("n_start"))
    so_far = F.sum("n").over(Window.partitionBy("code", "name").orderBy("day"))
    return days.join(changes, ["code", "day"], "left").join(at_start, "code", "left").select(
        "day", "code", "name",
        (F.col("n_rows") * (F.coalesce("n_start", F.lit(0)) + F.coalesce(so_far, F.lit(0)))).cast("bigint").alias("n_airports"))


def _known_changes(airports: DataFrame, feed: DataFrame) -> DataFrame:
    """``(code, at, n)``: how the number of valid airports per country changed when feed rows arrived.

    What holds for an airport at any moment is the arrived row with the latest
    event.  Arrivals are compared within a day and days with each other, so an
    airport with very many rows is spread over its days.
    """
    def valid(row: str) -> Column:
        return (F.col(f"{row}.op") == "upsert") & present("airport_id") & present(f"{row}.iso_country")

    arrived = used(feed).groupBy("airport_id", F.to_date("arrival_time").alias("day"), F.col("arrival_time").alias("at")).agg(
        F.max(F.struct("event_time", "seq", "op", "iso_country")).alias("new"))
    before = (Window.unboundedPreceding, -1)
    days = arrived.groupBy("airport_id", "day").agg(F.max("new").alias("best")).select(
        "airport_id", "day", F.max("best").over(Window.partitionBy("airport_id").orderBy("day").rowsBetween(*before)).alias("earlier"))
    today = F.max("new").over(Window.partitionBy("airport_id", "day").orderBy("at").rowsBetween(*before))
    events = arrived.withColumn("today", today).join(days, ["airport_id", "day"]).withColumn(
        "old", F.greatest("earlier", "today")).filter("old IS NULL OR new > old")
    first = events.filter("old IS NULL").select(F.col("airport_id").alias("id"), "at")
    rows = airports.filter(present("id") & present("iso_country")).select("id", F.col("iso_country").alias("code"))
    return (
        events.filter(valid("new")).select(F.col("new.iso_country").alias("code"), "at", F.lit(1).alias("n"))
        .unionByName(events.filter(valid("old")).select(F.col("old.iso_country").alias("code"), "at", F.lit(-1).alias("n")))
        .unionByName(rows.join(first, "id").select("code", "at", F.lit(-1).alias("n")))
        .groupBy("code", "at").agg(F.sum("n").alias("n"))
    )


def airports_at_search(terms: DataFrame, countries: DataFrame, airports: DataFrame, feed: DataFrame) -> DataFrame:
    """``(term_id, code, name, n_airports)``: the countries each logged search found, with the count it would have shown.

    A count is the country's airports in the table plus all changes that had
    arrived when the search was asked: those of earlier days from a table of
    daily sums, those of the same day from a running sum over changes and searches.
    """
    changes = _known_changes(airports, feed).withColumn("day", F.to_date("at"))
    asked = term_matches(terms, countries).join(terms.select("term_id", F.col("asked_at").alias("at")), "term_id").withColumn(
        "day", F.to_date("at"))
    # Changes at the very moment of a search count, as rows of equal time share a running sum.
    so_far = F.coalesce(F.sum("n").over(Window.partitionBy("code", "day").orderBy("at")), F.lit(0))
    today = asked.unionByName(changes, allowMissingColumns=True).withColumn("today", so_far).filter("term_id IS NOT NULL")
    daily = changes.groupBy("code", "day").agg(F.sum("n").alias("n")).unionByName(
        asked.select("code", "day", F.lit(0).alias("n")).distinct()).groupBy("code", "day").agg(F.sum("n").alias("n"))
    earlier = F.sum("n").over(Window.partitionBy("code").orderBy("day")) - F.col("n")
    at_start = airports_per_code(airports.filter(present("id") & present("iso_country")))
    count = F.coalesce("n_code", F.lit(0)) + F.col("earlier") + F.col("today")
    return (
        today.drop("n").join(daily.select("code", "day", earlier.alias("earlier")), ["code", "day"])
        .join(country_rows(countries), ["code", "name"]).join(at_start, "code", "left")
        .select("term_id", "code", "name", (F.col("n_rows") * count).cast("bigint").alias("n_airports"))
    )


def delivery_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """``(id, change, changed_columns)``: airports added, removed or changed between two deliveries.

    An airport's content is the set of its distinct rows.  ``changed_columns``
    names the columns whose set of values differs; it is empty for airports
    added or removed.  Rows without an id or country take no part.
    """
    def delivered(df: DataFrame, is_new: bool) -> DataFrame:
        return df.filter(present("id") & present("iso_country")).select(
            "id", *RECORD, F.lit(not is_new).alias("in_old"), F.lit(is_new).alias("in_new"))

    sides = [F.max(side).alias(side) for side in ("in_old", "in_new")]
    rows = delivered(old, False).unionByName(delivered(new, True)).groupBy("id", *RECORD).agg(*sides)
    changed = rows.groupBy("id").agg(*sides, F.max(F.col("in_old") != F.col("in_new")).alias("differs")).filter("differs")
    both = changed.filter("in_old AND in_new").select("id")
    columns = (
        rows.join(both, "id", "left_semi")
        .select("id", "in_old", "in_new", F.posexplode(F.array(*RECORD)).alias("at", "value"))
        .groupBy("id", "at", "value").agg(*sides).filter("in_old != in_new")
        .groupBy("id").agg(F.sort_array(F.collect_set("at")).alias("at"))  # at most one entry per column
    )
    names = F.array(*[F.lit(c) for c in RECORD])
    return changed.join(columns, "id", "left").select(
        "id", F.when(~F.col("in_old"), "added").when(~F.col("in_new"), "removed").otherwise("changed").alias("change"),
        F.coalesce(F.transform("at", lambda i: F.get(names, i)), F.array().cast("array<string>")).alias("changed_columns"))


_EVENTS_SQL = r"""
WITH u AS (
  SELECT airport_id AS id, event_time, seq, lower(regexp_replace(op, '^\s+|\s+$', '', 'g')) AS op,
         name, iso_country, type, iata_code
  FROM airport_feed WHERE lower(regexp_replace(op, '^\s+|\s+$', '', 'g')) IN ('upsert', 'delete')),
e AS (
  SELECT *, lead(event_time) OVER (PARTITION BY id ORDER BY event_time) AS valid_to FROM (
    SELECT *, row_number() OVER (PARTITION BY id, event_time ORDER BY seq DESC) AS rn FROM u) WHERE rn = 1),
h AS (
  SELECT id, event_time AS valid_from, valid_to, name, iso_country, type, iata_code FROM e WHERE op = 'upsert'
  UNION ALL
  SELECT a.id, NULL, f.first, a.name, a.iso_country, a.type, a.iata_code
  FROM airports a LEFT JOIN (SELECT id, min(event_time) AS first FROM u GROUP BY id) f ON f.id = a.id)
"""

AIRPORT_HISTORY_SQL = _EVENTS_SQL + "SELECT * FROM h"

COUNTRY_COUNTS_DAILY_SQL = _EVENTS_SQL + r"""
, d AS (SELECT CAST(unnest(generate_series(min(event_time)::DATE, max(event_time)::DATE, INTERVAL 1 DAY)) AS DATE) AS day
        FROM u)
SELECT d.day, c.code, c.name, count(h.id) AS n_airports
FROM d CROSS JOIN (SELECT code, name FROM countries WHERE regexp_matches(code, '[^\x00-\x20]')) c
LEFT JOIN h ON h.iso_country = c.code AND regexp_matches(h.id, '[^\x00-\x20]')
           AND (h.valid_from IS NULL OR h.valid_from::DATE <= d.day)
           AND (h.valid_to IS NULL OR h.valid_to::DATE > d.day)
GROUP BY d.day, c.code, c.name
"""

AIRPORTS_AT_SEARCH_SQL = r"""
WITH u AS (
  SELECT airport_id AS id, arrival_time, event_time, seq, iso_country, lower(regexp_replace(op, '^\s+|\s+$', '', 'g')) AS op
  FROM airport_feed WHERE lower(regexp_replace(op, '^\s+|\s+$', '', 'g')) IN ('upsert', 'delete')),
c AS (SELECT code, name, count(*) AS n_rows FROM countries WHERE regexp_matches(code, '[^\x00-\x20]') GROUP BY code, name),
w AS (
  SELECT t.term_id, u.id, arg_max(struct_pack(op := u.op, code := u.iso_country), (u.event_time, u.seq)) AS s
  FROM search_terms t JOIN u ON u.arrival_time <= t.asked_at GROUP BY t.term_id, u.id),
a AS (
  SELECT term_id, s.code AS code, 1 AS n FROM w
  WHERE s.op = 'upsert' AND regexp_matches(id, '[^\x00-\x20]') AND regexp_matches(s.code, '[^\x00-\x20]')
  UNION ALL
  SELECT w.term_id, p.iso_country, -1 FROM w JOIN airports p ON p.id = w.id
  WHERE regexp_matches(p.id, '[^\x00-\x20]') AND regexp_matches(p.iso_country, '[^\x00-\x20]')),
d AS (SELECT term_id, code, sum(n) AS n FROM a GROUP BY term_id, code),
b AS (SELECT iso_country AS code, count(*) AS n FROM airports
      WHERE regexp_matches(id, '[^\x00-\x20]') AND regexp_matches(iso_country, '[^\x00-\x20]') GROUP BY iso_country)
SELECT t.term_id, c.code, c.name, CAST(c.n_rows * (coalesce(b.n, 0) + coalesce(d.n, 0)) AS BIGINT) AS n_airports
FROM search_terms t JOIN c ON contains(upper(c.code), upper(t.term)) OR contains(upper(c.name), upper(t.term))
LEFT JOIN b ON b.code = c.code LEFT JOIN d ON d.code = c.code AND d.term_id = t.term_id
"""
