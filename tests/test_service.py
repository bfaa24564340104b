"""The cached service and distributed positions."""

import os
import random
import subprocess
import sys

from pyspark.sql import Window
from pyspark.sql import functions as F

from tarmac.functions.positions import take_ordered, with_position
from tarmac.operators.search import country_search
from tarmac.plans.service import GeoService
from tarmac.sources.tables import GeoTables
from tests.oracle import data_dir, normalise


def test_cached_and_uncached_results_agree(spark):
    tables = GeoTables.from_parquet(spark, data_dir("odd"))
    cached = GeoService(tables)
    plain = GeoService(tables, cache=False)
    try:
        assert normalise(cached.hierarchy.collect()) == normalise(plain.hierarchy.collect())
        assert normalise(cached.report().rows().collect()) == normalise(plain.report().rows().collect())
        assert normalise(cached.search("qua").collect()) == normalise(plain.search("qua").collect())
        assert cached.hierarchy.is_cached
    finally:
        cached.release()
    assert not cached.hierarchy.is_cached


def test_distributed_positions_equal_row_numbers(spark):
    rng = random.Random(7)
    rows = [(rng.choice(["a", "b", "c", "é", ""]), rng.randint(0, 50), i) for i in range(3000)]
    df = spark.createDataFrame(rows, "k string, v int, i int").repartition(7)
    order = [F.col("k"), F.desc("v"), F.col("i")]
    got = {r.i: r.pos for r in with_position(df, order, num_partitions=5).collect()}
    want = {r.i: r.pos for r in df.select("i", F.row_number().over(Window.orderBy(*order))
                                          .alias("pos")).collect()}
    assert got == want


def test_take_ordered_cuts_ties(spark):
    df = spark.createDataFrame([(c, n) for c, n in [("A", 1), ("B", 1), ("C", 1), ("D", 0)]],
                               "code string, n bigint")
    got = [(r.pos, r.code) for r in take_ordered(df, [F.desc("n"), F.desc("code")], 2).collect()]
    assert sorted(got) == [(1, "C"), (2, "B")]
    assert take_ordered(df, [F.col("n")], 0).count() == 0


def test_search_on_service_tables_matches_direct_search(spark):
    tables = GeoTables.from_parquet(spark, data_dir("sf0.001"))
    svc = GeoService(tables, cache=False)
    direct = country_search(svc.countries, svc.airports, svc.runways, "ar")
    assert normalise(svc.search("ar").collect()) == normalise(direct.collect())


def test_distributed_positions_with_adaptive_partitions(spark):
    df = spark.createDataFrame([(i % 13, i) for i in range(2000)], "g int, i int").repartition(5)
    order = [F.desc("g"), F.col("i")]
    got = {r.i: r.pos for r in with_position(df, order).collect()}
    want = {r.i: r.pos for r in df.select("i", F.row_number().over(Window.orderBy(*order))
                                          .alias("pos")).collect()}
    assert got == want


# Runs in a process of its own, since it stops its Spark sessions.
TWO_SESSIONS = """
import sys
from tarmac.plans import jobs
from tarmac.session import build_session
base = sys.argv[1]
rows = []
for _ in range(2):
    spark = build_session("local[2]", shuffle_partitions=2)
    hierarchy = jobs.materialize(spark, base)
    assert hierarchy.is_cached and jobs.kept_service(spark, base).hierarchy is hierarchy
    assert jobs.materialize(spark, base).is_cached and not hierarchy.is_cached
    rows.append((jobs.kept_service(spark, base).hierarchy.count(), jobs.kept_service(spark, base).report().rows().count()))
    if len(rows) == 2:
        jobs.release(spark, base)
        jobs.release(spark, base)
        assert spark.sparkContext._jsc.getPersistentRDDs().isEmpty()
    spark.stop()
assert rows[0] == rows[1] and min(rows[0]) > 0, rows
"""


def test_kept_tables_of_a_stopped_session_are_built_anew():
    here = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    done = subprocess.run([sys.executable, "-c", TWO_SESSIONS, data_dir("sf0.001")], capture_output=True, text=True, timeout=600,
                          env=os.environ | {"PYTHONPATH": os.pathsep.join([here, os.environ.get("PYTHONPATH", "")])})
    assert done.returncode == 0, done.stderr[-3000:]
