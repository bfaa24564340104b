"""Merging the airport change feed into the airport table.

Feed rows carry ``op`` = upsert or delete (any case, surrounding white
space ignored); other ops are rejected.  Per airport id the *winner* is the
used row with the latest ``event_time``, ties broken by the larger ``seq``;
arrival order is irrelevant and a redelivered copy changes nothing.

The winner is ``max(struct(event_time, seq, ...))`` per id: an ordinary
partial aggregate, so a heavily updated airport is reduced inside each map
task, and the result is independent of how the feed is split into batches -
the property the streaming version relies on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

USED_OPS = ("upsert", "delete")
MERGED_COLUMNS = ("id", "name", "iso_country", "type", "iata_code", "source")
WINNER_FIELDS = ("event_time", "seq", "op", "name", "iso_country", "type", "iata_code")


def normalised_op(op: Column | None = None) -> Column:
    c = F.col("op") if op is None else op
    return F.lower(F.regexp_replace(c, r"^\s+|\s+$", ""))


def used(feed: DataFrame) -> DataFrame:
    """Feed rows whose op is upsert or delete, with ``op`` normalised."""
    return feed.withColumn("op", normalised_op()).filter(F.col("op").isin(*USED_OPS))


def rejected(feed: DataFrame) -> DataFrame:
    """Feed rows with an unknown op, as delivered."""
    return feed.filter(~F.coalesce(normalised_op().isin(*USED_OPS), F.lit(False)))


def winners(feed: DataFrame) -> DataFrame:
    """``(airport_id, w)``: the winning used feed record per airport id."""
    return used(feed).groupBy("airport_id").agg(F.max(F.struct(*WINNER_FIELDS)).alias("w"))


def merge_winners(airports: DataFrame, won: DataFrame) -> DataFrame:
    """Apply winners ``(airport_id, w)`` to the airport table.

    Winning upserts become rows with ``source = 'feed'``; ids whose winner is
    a delete disappear; airport rows whose id has no winner stay as they are,
    repeats included, with ``source = 'table'``.
    """
    ups = won.filter(F.col("w.op") == "upsert").select(
        F.col("airport_id").alias("id"), F.col("w.name").alias("name"),
        F.col("w.iso_country").alias("iso_country"), F.col("w.type").alias("type"),
        F.col("w.iata_code").alias("iata_code"), F.lit("feed").alias("source"))
    ids = won.select(F.col("airport_id").alias("_fid"))
    kept = airports.join(ids, airports["id"] == ids["_fid"], "left_anti").select(
        "id", "name", "iso_country", "type", "iata_code", F.lit("table").alias("source"))
    return ups.unionByName(kept)


def apply_airport_feed(airports: DataFrame, feed: DataFrame) -> DataFrame:
    """The airport table after the whole feed: ``(id, name, iso_country, type, iata_code, source)``."""
    return merge_winners(airports, winners(feed))


APPLY_AIRPORT_FEED_SQL = r"""
WITH f AS (
  SELECT DISTINCT * FROM airport_feed
  WHERE lower(regexp_replace(op, '^\s+|\s+$', '', 'g')) IN ('upsert', 'delete')),
w AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY airport_id ORDER BY event_time DESC, seq DESC) AS rn
    FROM f) WHERE rn = 1)
SELECT airport_id AS id, name, iso_country, type, iata_code, 'feed' AS source
FROM w WHERE lower(regexp_replace(op, '^\s+|\s+$', '', 'g')) = 'upsert'
UNION ALL
SELECT id, name, iso_country, type, iata_code, 'table' FROM airports
WHERE id NOT IN (SELECT airport_id FROM f)
"""

MERGED_AIRPORT_COUNTS_SQL = "WITH m AS (" + APPLY_AIRPORT_FEED_SQL + """)
SELECT iso_country, count(*) AS n_airports FROM m GROUP BY iso_country
"""

FEED_WINDOWS_SQL = r"""
WITH f AS (
  SELECT DISTINCT seq, op, event_time, arrival_time, iso_country FROM airport_feed
  WHERE lower(regexp_replace(op, '^\s+|\s+$', '', 'g')) IN ('upsert', 'delete')
    AND arrival_time - event_time <= INTERVAL 2 HOUR)
SELECT date_trunc('hour', event_time) AS window_start, iso_country,
       count(*) FILTER (WHERE lower(regexp_replace(op, '^\s+|\s+$', '', 'g')) = 'upsert') AS n_upserts,
       count(*) FILTER (WHERE lower(regexp_replace(op, '^\s+|\s+$', '', 'g')) = 'delete') AS n_deletes
FROM f GROUP BY ALL
"""

LATE_ROWS_SQL = r"""
SELECT DISTINCT seq, airport_id, event_time, arrival_time,
       CAST(floor(epoch_us(arrival_time - event_time) / 1000000) AS BIGINT) AS delay_seconds
FROM airport_feed
WHERE arrival_time - event_time > INTERVAL 2 HOUR
"""
