"""Inputs beyond sizes that once had a limit: many identifiers, long chains, long fields, tables in part files."""

import os
import random

from pyspark.sql import functions as F
from tarmac.operators.components import connected_components
from tarmac.operators.sketches import approx_airport_counts, approx_top_idents
from tarmac.operators.aggregates import airport_counts
from tarmac.plans import jobs
from tarmac.sources.tables import TABLE_SCHEMAS, read_table


def test_frequent_identifiers_among_thirty_thousand(spark):
    even = spark.range(60_000).select((F.col("id") % 30_000).cast("string").alias("le_ident"))
    more = spark.range(10).select(F.lit("X").alias("le_ident"))
    top = approx_top_idents(even.unionByName(more), k=3).collect()
    assert (top[0].le_ident, top[0].n_runways_est) == ("X", 10.0)
    assert [r.n_runways_est for r in top[1:]] == [2.0, 2.0]


def test_long_chains_become_one_component(spark):
    nodes = list(range(3000))
    random.Random(5).shuffle(nodes)
    edges = spark.createDataFrame(list(zip(nodes, nodes[1:])) + [(9001, 9000)], "src long, dst long")
    labels = dict(connected_components(edges).collect())
    assert labels == {n: 0 for n in nodes} | {9000: 9000, 9001: 9000}


def test_streams_read_tables_in_part_files(spark, data_root, tmp_path):
    source = os.path.join(data_root, "sf0.001")
    for name in TABLE_SCHEMAS:
        read_table(spark, source, name).repartition(3).write.parquet(str(tmp_path / f"{name}.parquet"))
    streamed = jobs.stream_ident_counts(spark, str(tmp_path)).collect()
    assert sorted(map(tuple, streamed)) == sorted(map(tuple, jobs.ident_counts(spark, source).collect()))


def test_written_exports_and_released_caches(spark, data_root, tmp_path):
    source = os.path.join(data_root, "sf0.001")
    lines = jobs.report_lines(spark, source, out_dir=str(tmp_path / "report"))
    assert len(list((tmp_path / "report").glob("part-*"))) == 1
    assert [r.value for r in spark.read.text(str(tmp_path / "report")).collect()] == [
        r.line for r in lines.orderBy("pos").collect()]
    found = jobs.search_lines(spark, source, out_dir=str(tmp_path / "search"))
    assert spark.read.text(str(tmp_path / "search")).count() == found.count()
    kept = len(spark.sparkContext._jsc.getPersistentRDDs())
    jobs.startup_report(spark, source, out_dir=str(tmp_path / "startup")).count()
    assert spark.read.parquet(str(tmp_path / "startup/key_counts")).count() == 3
    jobs.materialize(spark, source).count()
    jobs.release(spark, source)
    assert len(spark.sparkContext._jsc.getPersistentRDDs()) <= kept


def test_airport_estimates_equal_counts(spark, data_root):
    c, a, _ = jobs._valid(spark, os.path.join(data_root, "sf0.001"))
    estimates = {(r.code, r.name): r.n_airports_est for r in approx_airport_counts(c, a).collect()}
    assert estimates == {(r.code, r.name): float(r.n_airports) for r in airport_counts(c, a).collect()}
