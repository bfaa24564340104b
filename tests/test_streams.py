"""Streaming jobs: results after a stop and restart equal the batch results.

Each test writes its made-up input as several Parquet files, streams the first
part, stops, adds the rest and restarts from the same checkpoint.  Later files
hold records that arrive late, copies of earlier records and, for the CSV
stream, a header that arrives after some of its file's lines.
"""

import datetime as dt

from tarmac.operators import aggregates
from tarmac.sources import loaders
from tarmac.sources.tables import TABLE_SCHEMAS
from tarmac.streaming import counts
from tarmac.streaming import feed as sfeed
from tarmac.streaming.common import run_to_end, stream_parquet
from tests.oracle import normalise

T0 = dt.datetime(2025, 1, 1, 10, 0, 0)


def _write_parts(spark, folder, schema, parts, first=0):
    for i, rows in enumerate(parts):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{folder}/part{first + i}")


def _stream(spark, src, schema):
    return stream_parquet(spark, src + "/*", spark.createDataFrame([], schema).schema,
                          max_files_per_trigger=1)


def _feed_row(seq, aid, op, minutes, delay_minutes, name="n", iso="AA"):
    e = T0 + dt.timedelta(minutes=minutes)
    return (seq, aid, op, e, e + dt.timedelta(minutes=delay_minutes), name, iso, "small_airport", "")


FEED_PARTS = [
    [_feed_row(1, "1", "upsert", 0, 1, "one", "AA"), _feed_row(2, "2", "delete", 5, 1),
     _feed_row(3, "9", "UPSERT ", 10, 1, "new", None), _feed_row(4, "1", "update", 20, 1),
     _feed_row(4, "1", "update", 20, 1)],
    [_feed_row(5, "1", "upsert", 30, 1, "one-b", "BB"), _feed_row(1, "1", "upsert", 0, 1, "one", "AA"),
     _feed_row(6, "3", "upsert", 40, 1, "three", "aa"), _feed_row(7, "9", "delete", 50, 1)],
    [_feed_row(8, "1", "upsert", 25, 600, "late-loser", "CC"),
     _feed_row(9, "9", "upsert", 55, 300, "late-winner", "DD"), _feed_row(10, "4", "", 60, 1)],
]
AIRPORTS = [("1", "One", "AA", "small_airport", ""), ("1", "One", "AA", "small_airport", ""),
            ("2", "Two", "AA", "heliport", ""), ("3", "Three", "BB", "closed", "TRE"),
            ("5", "Five", None, "closed", "")]
AIRPORT_SCHEMA = "id string, name string, iso_country string, type string, iata_code string"


def test_ident_counts_survive_restart(spark, tmp_path):
    schema = TABLE_SCHEMAS["runways"]
    def runway(rid, ref, ident):
        return (rid, ref, "", "", "", "ASP", "0", "0", ident, "", "")

    rows = [runway("1", "10", "09"), runway("2", "10", "H1"), runway("3", " ", "H1"),
            runway("4", "99", ""), runway("4", "99", ""), runway("5", "11", "h1")]
    src, out, cp = str(tmp_path / "src"), str(tmp_path / "out"), str(tmp_path / "cp")
    _write_parts(spark, src, schema, [rows[:3]])
    run_to_end(counts.start_ident_counts(_stream(spark, src, schema), out, cp))
    _write_parts(spark, src, schema, [rows[3:]], first=1)
    run_to_end(counts.start_ident_counts(_stream(spark, src, schema), out, cp))
    want = aggregates.ident_counts(loaders.load_runways(spark.createDataFrame(rows, schema)))
    assert normalise(counts.current_ident_counts(spark, out).collect()) == normalise(want.collect())


def _feed_batch(spark):
    return spark.createDataFrame([r for p in FEED_PARTS for r in p], TABLE_SCHEMAS["airport_feed"])


COUNTRIES = [("AA", "Aland"), ("AA", "Aland"), ("BB", "Beland"), ("DD", "Deland"), ("EE", "Eland")]
RUNWAYS = [("1", "ASP"), ("1", "GRS"), ("2", "ASP"), ("3", "ice"), ("9", "CON"), ("9", ""), ("77", "ASP")]


def test_feed_windows_and_late_rows(spark, tmp_path):
    schema = TABLE_SCHEMAS["airport_feed"]
    src, out = str(tmp_path / "src"), str(tmp_path / "w")
    # Row 11 arrives exactly two hours after its event and counts.
    parts = FEED_PARTS + [[_feed_row(11, "6", "upsert", 500, 120)]]
    closed = []
    for i, part in enumerate(parts):  # each part after a stop and restart
        _write_parts(spark, src, schema, [part], first=i)
        stream = _stream(spark, src, schema)
        run_to_end(sfeed.start_feed_windows(stream, out, str(tmp_path / "cpw")))
        closed.append(sfeed.closed_feed_windows(spark, out).count())
    hours = {(r.window_start, r.iso_country): (r.n_upserts, r.n_deletes)
             for r in sfeed.current_feed_windows(spark, out).collect()}
    # Rows 8 and 9 arrive hours late and are not counted; copies count once;
    # "update" and "" are not used ops.
    first = {(T0, "AA"): (1, 2), (T0, None): (1, 0), (T0, "BB"): (1, 0), (T0, "aa"): (1, 0)}
    assert hours == first | {(T0 + dt.timedelta(hours=8), "AA"): (1, 0)}
    # The first hour closes with the third part, whose late rows arrive after 13:00.
    assert closed == [0, 0, 4, 4]
    assert {(r.window_start, r.iso_country): (r.n_upserts, r.n_deletes)
            for r in sfeed.closed_feed_windows(spark, out).collect()} == first
    # Row 12 and a copy of row 9 reach the stream after rows that arrived weeks later.
    _write_parts(spark, src, schema, [[_feed_row(13, "7", "delete", 90_000, 1)], [_feed_row(12, "8", "", 30, 121), FEED_PARTS[2][1]]], first=9)
    run_to_end(sfeed.start_late_rows(_stream(spark, src, schema), str(tmp_path / "l"), str(tmp_path / "cpl")))
    late = sfeed.current_late_rows(spark, str(tmp_path / "l")).collect()
    assert sorted((r.seq, r.delay_seconds) for r in late) == [(8, 36000), (9, 18000), (12, 7260)]
