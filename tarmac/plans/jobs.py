"""Every job bound to a folder of Parquet tables.

Each function takes ``(spark, base_dir, **parameters)``, reads the tables it
needs from ``<base_dir>/<table>.parquet`` and returns a lazy DataFrame.
Jobs that write files put them in a fresh folder below the session's
``spark.checkpoint.dir`` unless an explicit ``out_dir`` is given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.operators import (aggregates, components, feed, fuzzy, history, joins, nearest, nesting,
                              profile, quality, ranking, reachable, reattach, regional, search, sketches, text_search)
from tarmac.plans.report import build_report
from tarmac.plans import hierarchy_table, service, startup
from tarmac.session import fresh_dir, shared_dir
from tarmac.sources import csv_text, json_io, loaders, text_export
from tarmac.sources.tables import GeoTables, read_table
from tarmac.streaming import airports as stream_airports
from tarmac.streaming import counts as stream_counts
from tarmac.streaming import csv_ingest as stream_csv
from tarmac.streaming import feed as stream_feed
from tarmac.streaming.common import run_to_end, stream_table


def _valid(spark: SparkSession, base_dir: str):
    t = GeoTables.from_parquet(spark, base_dir)
    return (loaders.load_countries(t.countries), loaders.load_airports(t.airports),
            loaders.load_runways(t.runways))


# Loaders and key rule ----------------------------------------------------------------

def load_countries(spark: SparkSession, base_dir: str) -> DataFrame:
    return loaders.load_countries(read_table(spark, base_dir, "countries"))


def load_airports(spark: SparkSession, base_dir: str) -> DataFrame:
    return loaders.load_airports(read_table(spark, base_dir, "airports"))


def load_runways(spark: SparkSession, base_dir: str) -> DataFrame:
    return loaders.load_runways(read_table(spark, base_dir, "runways"))


def require_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    t = GeoTables.from_parquet(spark, base_dir)
    return loaders.require_keys(t.countries, t.airports, t.runways)


def quarantine_blank_keys(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the rows with blank keys to a quarantine table and return it."""
    t, out = GeoTables.from_parquet(spark, base_dir), out_dir or fresh_dir(spark, "quarantine")
    dropped = loaders.quarantine_blank_keys(t.countries, t.airports, t.runways)
    loaders.write_quarantine(dropped, out)
    return spark.read.schema(dropped.schema).parquet(out).select(*dropped.columns)


# Joins ------------------------------------------------------------------------------

def join_country_airports(spark: SparkSession, base_dir: str) -> DataFrame:
    c, a, _ = _valid(spark, base_dir)
    return joins.join_country_airports(c, a)


def join_hierarchy(spark: SparkSession, base_dir: str) -> DataFrame:
    return joins.join_hierarchy(*_valid(spark, base_dir))


# Aggregates and rankings --------------------------------------------------------------

def airport_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    c, a, _ = _valid(spark, base_dir)
    return aggregates.airport_counts(c, a)


def surfaces_by_country(spark: SparkSession, base_dir: str) -> DataFrame:
    return aggregates.surfaces_by_country(*_valid(spark, base_dir))


def ident_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    _, _, r = _valid(spark, base_dir)
    return aggregates.ident_counts(r)


def runway_counts_by_country(spark: SparkSession, base_dir: str) -> DataFrame:
    return aggregates.runway_counts_by_country(*_valid(spark, base_dir))


def surface_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return aggregates.surface_counts(*_valid(spark, base_dir))


def idents_by_country(spark: SparkSession, base_dir: str, k: int = 3) -> DataFrame:
    return aggregates.idents_by_country(*_valid(spark, base_dir), k=k)


def bottom_countries(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    c, a, _ = _valid(spark, base_dir)
    return ranking.bottom_countries(aggregates.airport_counts(c, a), k)


def top_countries(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    c, a, _ = _valid(spark, base_dir)
    return ranking.top_countries(aggregates.airport_counts(c, a), k)


def top_idents(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    _, _, r = _valid(spark, base_dir)
    return ranking.top_idents(aggregates.ident_counts(r), k)


def country_airport_ranking(spark: SparkSession, base_dir: str) -> DataFrame:
    c, a, _ = _valid(spark, base_dir)
    return ranking.country_airport_ranking(aggregates.airport_counts(c, a))


def report(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    return build_report(*_valid(spark, base_dir), k=k).rows()


# Nesting and search ------------------------------------------------------------------

def nest_runways(spark: SparkSession, base_dir: str) -> DataFrame:
    return nesting.nest_runways(*_valid(spark, base_dir))


def nest_airports(spark: SparkSession, base_dir: str) -> DataFrame:
    return nesting.nest_airports(*_valid(spark, base_dir))


def order_hierarchy(spark: SparkSession, base_dir: str) -> DataFrame:
    c, a, r = _valid(spark, base_dir)
    return nesting.order_hierarchy(nesting.nest_airports(c, a, r), c)


def match_countries(spark: SparkSession, base_dir: str, term: str = "ar", trim: bool = False,
                    min_length: int = 0) -> DataFrame:
    c, _, _ = _valid(spark, base_dir)
    return search.match_countries(c, term, trim=trim, min_length=min_length)


def country_search(spark: SparkSession, base_dir: str, term: str = "ar") -> DataFrame:
    return search.country_search(*_valid(spark, base_dir), term=term)


def search_leaf_rows(spark: SparkSession, base_dir: str, term: str = "ar") -> DataFrame:
    return search.search_leaf_rows(*_valid(spark, base_dir), term=term)


def search_airport_grain(spark: SparkSession, base_dir: str, term: str = "ar") -> DataFrame:
    return search.search_airport_grain(*_valid(spark, base_dir), term=term)


def flatten_search(spark: SparkSession, base_dir: str, term: str = "ar") -> DataFrame:
    return nesting.flatten_search(search.search_airport_grain(*_valid(spark, base_dir), term=term))


def search_lines(spark: SparkSession, base_dir: str, term: str = "ar", out_dir: str | None = None) -> DataFrame:
    """Write the search result as ordered text files and return its lines."""
    lines = text_export.search_lines(flatten_search(spark, base_dir, term))
    text_export.write_lines(lines, out_dir or fresh_dir(spark, "search-text"))
    return lines


def report_lines(spark: SparkSession, base_dir: str, k: int = 10, out_dir: str | None = None) -> DataFrame:
    """Write the report as one text file and return its lines."""
    lines = text_export.report_lines(report(spark, base_dir, k), k).checkpoint()
    text_export.write_single_file(lines, out_dir or fresh_dir(spark, "report-text"))
    return lines


def batch_search(spark: SparkSession, base_dir: str) -> DataFrame:
    terms = read_table(spark, base_dir, "search_terms")
    return search.batch_search(terms, *_valid(spark, base_dir))


def search_match_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    terms = read_table(spark, base_dir, "search_terms")
    return search.search_match_counts(terms, *_valid(spark, base_dir))


def airport_text_search(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    return text_search.airport_text_search(read_table(spark, base_dir, "search_terms"), read_table(spark, base_dir, "airports"), k)


def regional_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return regional.regional_report(read_table(spark, base_dir, "airports"), read_table(spark, base_dir, "runways"))


# Data quality ------------------------------------------------------------------------

def orphan_airports(spark: SparkSession, base_dir: str) -> DataFrame:
    c, a, _ = _valid(spark, base_dir)
    return quality.orphan_airports(c, a)


def orphan_runways(spark: SparkSession, base_dir: str) -> DataFrame:
    _, a, r = _valid(spark, base_dir)
    return quality.orphan_runways(a, r)


def airports_without_runways(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.airports_without_runways(*_valid(spark, base_dir))


def countries_without_airports(spark: SparkSession, base_dir: str) -> DataFrame:
    c, a, _ = _valid(spark, base_dir)
    return quality.countries_without_airports(c, a)


def reattach_orphans(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the airport and runway tables with corrected keys, and return the orphans with the parents found."""
    t, out = GeoTables.from_parquet(spark, base_dir), out_dir or fresh_dir(spark, "reattached")
    orphans = reattach.reattach_orphans(t.countries, t.airports, t.runways).checkpoint()
    for name, rows in (("airports", t.airports), ("runways", t.runways)):
        reattach.corrected(name, rows, orphans).write.parquet(f"{out}/{name}")
    return orphans


def _raw(spark: SparkSession, base_dir: str) -> dict[str, DataFrame]:
    t = GeoTables.from_parquet(spark, base_dir)
    return {"countries": t.countries, "airports": t.airports, "runways": t.runways}


def duplicate_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.duplicate_rows(_raw(spark, base_dir))


def column_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    return profile.column_profile(_raw(spark, base_dir))


def repeated_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.repeated_keys(_raw(spark, base_dir))


# Raw CSV text --------------------------------------------------------------------------

def _lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "csv_lines")


def scan_csv(spark: SparkSession, base_dir: str) -> DataFrame:
    return csv_text.scan_csv(_lines(spark, base_dir))


def scan_csv_raw(spark: SparkSession, base_dir: str) -> DataFrame:
    return csv_text.scan_csv_raw(_lines(spark, base_dir))


def select_by_header(spark: SparkSession, base_dir: str) -> DataFrame:
    return csv_text.select_by_header(_lines(spark, base_dir), "airports")


def validate_headers(spark: SparkSession, base_dir: str) -> DataFrame:
    return csv_text.validate_headers(_lines(spark, base_dir))


def ingest_csv_files(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    out = out_dir or fresh_dir(spark, "ingest")
    csv_text.ingest_csv_files(_lines(spark, base_dir), out)
    return csv_text.read_ingested(spark, out, "status")


def airports_from_lines(lines: DataFrame) -> DataFrame:
    """The valid airports of CSV lines or records (see ``csv_files``), whatever the order of each file's columns."""
    return loaders.load_airports(csv_text.select_by_header(lines, "airports"))


def startup_report(spark: SparkSession, base_dir: str, k: int = 10, dialect: str = "standard",
                   out_dir: str | None = None) -> DataFrame:
    """The start-up report over the table of CSV lines (see ``report_from_lines``)."""
    return report_from_lines(_lines(spark, base_dir), k, dialect, out_dir)


def report_from_lines(lines: DataFrame, k: int = 10, dialect: str = "standard", out_dir: str | None = None) -> DataFrame:
    """Write the header check, key counts and report of CSV lines, and return the kept report.

    For files on disk, take the lines from ``csv_files.read_csv_files``.
    ``startup.start`` gives a service the same results in memory instead.
    """
    spark = lines.sparkSession
    out = out_dir or fresh_dir(spark, "startup")
    started = startup.start(spark, lines, k=k, dialect=dialect)
    try:
        for name, rows in (("headers", started.header_check), ("key_counts", started.key_counts),
                           ("report", started.report.rows())):
            rows.write.mode("overwrite").parquet(f"{out}/{name}")
    finally:
        started.stop()
    return spark.read.parquet(f"{out}/report")


# JSON ----------------------------------------------------------------------------------

def search_to_json(spark: SparkSession, base_dir: str, term: str = "ar",
                   out_dir: str | None = None) -> DataFrame:
    out = out_dir or fresh_dir(spark, "search-json")
    json_io.write_search_json(country_search(spark, base_dir, term), out)
    return _json_with_keys(spark.read.text(out))


def _json_with_keys(text: DataFrame) -> DataFrame:
    head = F.from_json(F.from_json("value", "array<string>")[0], json_io.COUNTRY_JSON_TYPE)
    return text.select(head["code"].alias("code"), head["name"].alias("name"),
                       F.col("value").alias("json"))


def search_from_json(spark: SparkSession, base_dir: str, term: str = "ar",
                     out_dir: str | None = None) -> DataFrame:
    out = out_dir or fresh_dir(spark, "search-json")
    json_io.write_search_json(country_search(spark, base_dir, term), out)
    return json_io.parse_search_json(spark.read.text(out))


def report_to_json(spark: SparkSession, base_dir: str, k: int = 10,
                   out_dir: str | None = None) -> DataFrame:
    out = out_dir or fresh_dir(spark, "report-json")
    json_io.write_report_json(json_io.report_json(report(spark, base_dir, k)), out)
    return spark.read.text(out).withColumnRenamed("value", "json")


def report_from_json(spark: SparkSession, base_dir: str, k: int = 10,
                     out_dir: str | None = None) -> DataFrame:
    out = out_dir or fresh_dir(spark, "report-json")
    json_io.write_report_json(json_io.report_json(report(spark, base_dir, k)), out)
    return json_io.parse_report_json(spark.read.text(out))


# Feed, cache and written hierarchy ---------------------------------------------------------

def apply_airport_feed(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    airports = read_table(spark, base_dir, "airports")
    feed_df = read_table(spark, base_dir, "airport_feed")
    out = out_dir or fresh_dir(spark, "airport-merge")
    feed.rejected(feed_df).write.mode("overwrite").parquet(f"{out}/rejects")
    feed.apply_airport_feed(airports, feed_df).write.mode("overwrite").parquet(f"{out}/airports")
    return spark.read.parquet(f"{out}/airports")


#: Kept services by Spark application and folder.
_services: dict[tuple[str, str], service.GeoService] = {}


def kept_service(spark: SparkSession, base_dir: str) -> service.GeoService:
    """The cached service over a folder of tables; later calls get the same one until ``release``.

    What a stopped application kept went with it, so its entries are only forgotten.
    """
    application = spark.sparkContext.applicationId
    for old in [key for key in _services if key[0] != application]:
        del _services[old]
    if (application, base_dir) not in _services:
        _services[application, base_dir] = service.GeoService(GeoTables.from_parquet(spark, base_dir))
    return _services[application, base_dir]


def release(spark: SparkSession, base_dir: str) -> None:
    """Free what ``kept_service`` or ``materialize`` keeps for a folder."""
    kept = _services.pop((spark.sparkContext.applicationId, base_dir), None)
    if kept is not None:
        kept.release()


def materialize(spark: SparkSession, base_dir: str) -> DataFrame:
    """Keep the tables, hierarchy and report of a folder afresh and return the hierarchy."""
    release(spark, base_dir)
    return kept_service(spark, base_dir).hierarchy


def _write_hierarchy(spark: SparkSession, base_dir: str, out: str) -> None:
    c, a, r = _valid(spark, base_dir)
    sizes = aggregates.country_stats(c, a, r).groupBy(F.col("code").alias("country_code")).agg(
        F.sum("n_leaf_rows").alias("n"))
    hierarchy_table.write_hierarchy_table(joins.join_hierarchy(c, a, r), out, rows_per_code=sizes)


def hierarchy_table_write(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    out = out_dir or fresh_dir(spark, "hierarchy")
    _write_hierarchy(spark, base_dir, out)
    return hierarchy_table.read_hierarchy_table(spark, out)


def hierarchy_table_search(spark: SparkSession, base_dir: str, term: str = "ar",
                           table_dir: str | None = None) -> DataFrame:
    """Search the partitioned hierarchy in ``table_dir``, reading only matching countries.

    Without a ``table_dir`` the table is written first.
    """
    out = table_dir or fresh_dir(spark, "hierarchy")
    if table_dir is None:
        _write_hierarchy(spark, base_dir, out)
    c, _, _ = _valid(spark, base_dir)
    return hierarchy_table.search_hierarchy_table(spark, out, c, term)


def hierarchy_table_refresh(spark: SparkSession, base_dir: str, table_dir: str | None = None) -> DataFrame:
    """Apply the airport change feed to the hierarchy in ``table_dir`` and return the table.

    Without a ``table_dir`` the table is written first.
    """
    out = table_dir or fresh_dir(spark, "hierarchy")
    if table_dir is None:
        _write_hierarchy(spark, base_dir, out)
    airports, feed_df = read_table(spark, base_dir, "airports"), read_table(spark, base_dir, "airport_feed")
    c, _, r = _valid(spark, base_dir)
    won = feed.winners(feed_df).checkpoint()
    touched = won.select(F.col("w.iso_country").alias("code")).unionByName(
        airports.join(won, airports["id"] == won["airport_id"], "left_semi").select(F.col("iso_country").alias("code")))
    merged = loaders.load_airports(feed.merge_winners(airports, won))
    hierarchy_table.refresh_hierarchy_table(out, c, merged, r, touched)
    return hierarchy_table.read_hierarchy_table(spark, out)


# Airports over time --------------------------------------------------------------------------

def airport_history(spark: SparkSession, base_dir: str) -> DataFrame:
    return history.airport_history(read_table(spark, base_dir, "airports"), read_table(spark, base_dir, "airport_feed"))


def country_counts_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    return history.country_counts_daily(
        load_countries(spark, base_dir), read_table(spark, base_dir, "airports"), read_table(spark, base_dir, "airport_feed"))


def airports_at_search(spark: SparkSession, base_dir: str) -> DataFrame:
    return history.airports_at_search(
        read_table(spark, base_dir, "search_terms"), load_countries(spark, base_dir), read_table(spark, base_dir, "airports"),
        read_table(spark, base_dir, "airport_feed"))


def nearest_scheduled_airport(spark: SparkSession, base_dir: str) -> DataFrame:
    return nearest.nearest_scheduled_airport(read_table(spark, base_dir, "airports"))


def reachable_airports(spark: SparkSession, base_dir: str, max_leg_km: float = 1000.0, start_id: str | None = None) -> DataFrame:
    return reachable.reachable_airports(read_table(spark, base_dir, "airports"), max_leg_km, start_id)


# Sketches, fuzzy lookup and duplicate groups ------------------------------------------------

def approx_distinct_idents(spark: SparkSession, base_dir: str) -> DataFrame:
    return sketches.approx_distinct_idents(*_valid(spark, base_dir))


def approx_top_idents(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    _, _, r = _valid(spark, base_dir)
    return sketches.approx_top_idents(r, k)


def approx_airport_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    c, a, _ = _valid(spark, base_dir)
    return sketches.approx_airport_counts(c, a)


def fuzzy_country_search(spark: SparkSession, base_dir: str, max_distance: int = 1,
                         min_length: int = 3) -> DataFrame:
    c, _, _ = _valid(spark, base_dir)
    terms = read_table(spark, base_dir, "search_terms")
    return fuzzy.fuzzy_country_search(terms, c, max_distance, min_length)


def search_term_top(spark: SparkSession, base_dir: str, k: int = 10, max_distance: int = 1,
                    min_length: int = 3) -> DataFrame:
    return fuzzy.search_term_top(read_table(spark, base_dir, "search_terms"), load_countries(spark, base_dir),
                                 k, max_distance, min_length)


def airport_duplicate_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    shared_dir(spark)
    return components.airport_duplicate_groups(read_table(spark, base_dir, "airports"))


# Streams -------------------------------------------------------------------------------------

def _stream_dirs(spark: SparkSession, label: str, out_dir: str | None) -> tuple[str, str]:
    out = out_dir or fresh_dir(spark, label)
    return out, f"{out}/_checkpoints"


def stream_ident_counts(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    out, cp = _stream_dirs(spark, "ident-stream", out_dir)
    run_to_end(stream_counts.start_ident_counts(
        stream_table(spark, base_dir, "runways"), out, f"{cp}/counts"))
    return stream_counts.current_ident_counts(spark, out)


def stream_airport_feed(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge what has arrived since the last run into the airport table below ``out_dir``, batch by batch."""
    out, cp = _stream_dirs(spark, "feed-stream", out_dir)
    run_to_end(stream_airports.start_merge(
        read_table(spark, base_dir, "airports"), stream_table(spark, base_dir, "airport_feed"), out, f"{cp}/merge"))
    return stream_airports.current_airports(spark, out)


def stream_airport_counts(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    out, cp = _stream_dirs(spark, "feed-counts", out_dir)
    run_to_end(stream_airports.start_counts(
        read_table(spark, base_dir, "airports"), stream_table(spark, base_dir, "airport_feed"), out, f"{cp}/counts"))
    return stream_airports.current_counts(spark, out)


def live_report(spark: SparkSession, base_dir: str, k: int = 10, out_dir: str | None = None) -> DataFrame:
    """The four-section report, brought up to date with what has arrived in the change feed since the last run."""
    out, cp = _stream_dirs(spark, "live-report", out_dir)
    run_to_end(stream_airports.start_report(
        load_countries(spark, base_dir), read_table(spark, base_dir, "airports"), load_runways(spark, base_dir),
        stream_table(spark, base_dir, "airport_feed"), out, f"{cp}/report", k))
    return stream_airports.current_report(spark, out)


def stream_feed_windows(spark: SparkSession, base_dir: str, lateness_seconds: int = 7200,
                        out_dir: str | None = None) -> DataFrame:
    out, cp = _stream_dirs(spark, "feed-hours", out_dir)
    run_to_end(stream_feed.start_feed_windows(
        stream_table(spark, base_dir, "airport_feed"), out, f"{cp}/hours", lateness_seconds))
    return stream_feed.current_feed_windows(spark, out)


def stream_late_rows(spark: SparkSession, base_dir: str, lateness_seconds: int = 7200,
                     out_dir: str | None = None) -> DataFrame:
    out, cp = _stream_dirs(spark, "feed-late", out_dir)
    run_to_end(stream_feed.start_late_rows(
        stream_table(spark, base_dir, "airport_feed"), out, f"{cp}/late", lateness_seconds))
    return stream_feed.current_late_rows(spark, out)


def stream_csv_ingest(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    out, cp = _stream_dirs(spark, "csv-stream", out_dir)
    run_to_end(stream_csv.start_csv_ingest(stream_table(spark, base_dir, "csv_lines"), out,
                                           f"{cp}/ingest"))
    return stream_csv.ingested_status(spark, out)


def search_term_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    c, _, _ = _valid(spark, base_dir)
    return search.search_term_daily(read_table(spark, base_dir, "search_terms"), c)
