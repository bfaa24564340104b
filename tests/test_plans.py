"""Physical plans: no Python in the hot path, pruned scans, top-k and broadcasts."""

import contextlib
import io
import re

import pytest

from tarmac.plans import jobs
from tests.oracle import data_dir


def plan_of(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


def sent_columns(df, node: str) -> set[str]:
    """Names of the columns that enter the plan's nodes of one kind."""
    inputs = re.findall(rf"\(\d+\) {node}\nInput \[\d+\]: \[(.*)\]", plan_of(df))
    return {re.sub(r"#\d+L?$", "", c) for columns in inputs for c in columns.split(", ")}


@pytest.mark.parametrize("name", [
    "report", "country_search", "batch_search", "search_match_counts", "fuzzy_country_search",
    "join_hierarchy", "idents_by_country", "scan_csv", "select_by_header", "apply_airport_feed",
    "approx_distinct_idents", "approx_top_idents", "duplicate_rows",
])
def test_no_python_evaluation(spark, name):
    plan = plan_of(getattr(jobs, name)(spark, data_dir("sf0.001")))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas"):
        assert marker not in plan


def test_top_k_uses_take_ordered(spark):
    for name in ("top_countries", "bottom_countries", "top_idents"):
        assert "TakeOrderedAndProject" in plan_of(getattr(jobs, name)(spark, data_dir("sf0.001")))


def test_loader_scan_is_pruned_and_filtered(spark):
    plan = plan_of(jobs.load_airports(spark, data_dir("sf0.001")))
    assert "ReadSchema: struct<id:string,name:string,iso_country:string,iata_code:string>" in plan
    assert "RLIKE" in plan


def test_search_filters_countries_before_joins(spark):
    plan = plan_of(jobs.search_leaf_rows(spark, data_dir("sf0.001"), term="zz"))
    scan_filters = [line for line in plan.splitlines() if "Contains(upper(" in line]
    assert scan_filters, "the search term must be applied to the country scan"


def test_hierarchy_streams_airports_past_small_countries(spark):
    plan = plan_of(jobs.join_hierarchy(spark, data_dir("sf0.001")))
    assert "BroadcastHashJoin" in plan
    assert "LeftAnti" in plan


@pytest.mark.parametrize("name", ["duplicate_rows", "repeated_keys"])
def test_copies_are_found_without_sending_whole_rows(spark, name):
    sent = sent_columns(getattr(jobs, name)(spark, data_dir("sf0.001")), "Exchange")
    assert "id" in sent and not sent & {"name", "keywords", "surface"}


def test_text_search_never_broadcasts_airports(spark, monkeypatch):
    monkeypatch.setattr(type(spark.range(1)), "checkpoint", lambda df, *args: df)  # the plan stays whole
    sent = sent_columns(jobs.airport_text_search(spark, data_dir("sf0.001")), "BroadcastExchange")
    assert "run" in sent and "texts" not in sent
