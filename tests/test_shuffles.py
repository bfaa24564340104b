"""Large tables stay where they are when they meet a table with a row per file, block or country."""

import pytest

from tarmac.operators import components, nearest, nesting
from tarmac.operators.joins import HIERARCHY_COLUMNS
from tarmac.plans import hierarchy_table


@pytest.fixture
def by_true_size(spark):
    """Joins are planned as for tables too large to broadcast, unless the code says that a side is small."""
    key = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(key)
    spark.conf.set(key, "-1")
    yield
    spark.conf.set(key, before)


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_written_hierarchy_is_shuffled_once(spark, by_true_size):
    rows = spark.createDataFrame([("AA", *"bcdefghij"), ("BB", *"bcdefghij")], ", ".join(f"{c} string" for c in HIERARCHY_COLUMNS))
    spread = hierarchy_table._spread(rows, spark.createDataFrame([("AA", 3), ("BB", 1)], "country_code string, n long"), 2)
    assert _plan(spread).count("Exchange hashpartitioning") == 1
    assert spread.count() == 2


def test_airports_are_not_copied_to_the_cubes_around_them(spark):
    places = spark.createDataFrame([(1.0, 0.0, 0.0), (0.0, 1.0, 0.0), (0.0, 0.0, 1.0)], "x double, y double, z double")
    candidates = spark.createDataFrame([(1.0, 0.0, 0.0, "a", "b")], "x double, y double, z double, low_id string, high_id string")
    near = nearest._nearest_within(places, candidates, 0.5)
    plan = near._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Generate explode") == 5  # one per axis for candidates, and one per table for parts
    assert sorted((r.x, [c.id for c in r.near]) for r in near.collect()) == [(0.0, []), (0.0, []), (1.0, ["a", "b"])]


def test_only_smallest_ids_take_part_in_the_rounds_of_grouping(spark, monkeypatch):
    # Made-up airports: all share an ident, and all but the smallest id a gps_code.
    rows = [(f"{i:02}", "I", "G" if i else "", "", "AA") for i in range(50)]
    airports = spark.createDataFrame(rows, "id string, ident string, gps_code string, iata_code string, iso_country string")
    seen, grouped = [], components.connected_components
    monkeypatch.setattr(components, "connected_components", lambda edges: seen.append(edges) or grouped(edges))
    assert {tuple(r) for r in components.airport_duplicate_groups(airports).collect()} == {(r[0], "00", 50) for r in rows}
    assert {tuple(r) for r in seen[0].filter("src != dst").collect()} == {("01", "00")}


def test_nested_rows_are_built_once_to_be_sorted(spark):
    countries = spark.createDataFrame([(f"{i:02}", "n") for i in range(30, 0, -1)], "code string, name string")
    nested = countries.withColumn("airports", nesting.empty_airports())
    ordered = nesting.order_hierarchy(nested, countries)
    assert "rangepartitioning" not in _plan(ordered)  # which reads its input once more, to find the ranges
    assert [(r.pos, r.code) for r in ordered.collect()] == [(i, f"{i:02}") for i in range(1, 31)]
