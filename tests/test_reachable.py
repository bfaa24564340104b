"""Fewest legs between airports against plain breadth-first search over small made-up rows."""

import random

import pyarrow.parquet as pq
import pytest

from tarmac.operators import reachable
from tests.test_nearest_and_terms import _km

SCHEMA = "id string, latitude_deg string, longitude_deg string, iso_country string, type string, scheduled_service string"


def _legs(places, start, limit):
    legs = {p: 0 for p in places if p[0] == start}
    last = list(legs)
    while last:
        new = [p for p in places if p not in legs and any(_km(p[1:], q[1:]) <= limit for q in last)]
        legs |= {p: legs[last[0]] + 1 for p in new}
        last = new
    return {p: legs.get(p) for p in places}


@pytest.mark.parametrize("crowd, limit", [(64, 2500.0), (3, 2500.0), (3, 21_000.0), (64, 0.0)])
def test_legs_match_plain_search(spark, monkeypatch, crowd, limit):
    monkeypatch.setattr(reachable, "CROWD", crowd)
    rng = random.Random(3)
    rows = [(f"a{i:02}", str(round(rng.uniform(-90, 90), 4)), str(round(rng.uniform(-180, 180), 4)), "AA", "heliport", "no") for i in range(60)]
    # A dense cluster, and places at the same position, across the date line and at a pole.
    rows += [(f"c{i:02}", str(round(rng.gauss(20, 0.5), 5)), str(round(rng.gauss(30, 0.5), 5)), "AA", "closed" if i == 7 else None, "no") for i in range(40)]
    rows += [("b", "10.5", "179.999", "AA", "large_airport", "yes"), ("b", "-60", "3", "AA", "large_airport", "no"), ("d", " 10.5", "-180", "AA", "", "yes"),
             ("e", "10.50", "179.999", "AA", "", "no"), ("e", "10.50", "179.999", "AA", "", "no"), ("p", "90", "5", "AA", "", "no"), ("q", "9e1", "-100", "AA", "", "no")]
    odd = [("a", "1", "1", "AA", "closed", "yes"), ("a", "91", "1", "AA", "", "yes"), ("a", "1", None, "AA", "", "yes"), (" ", "1", "1", "AA", "", "yes"),
           ("a", "1", "1", "\t", "", "yes"), (None, "1", "1", "AA", "", "yes")]
    got = reachable.reachable_airports(spark.createDataFrame(rows + odd, SCHEMA), limit).collect()
    assert len(got) == len({r[:3] for r in rows if r[4] != "closed"})
    assert {tuple(r[:3]): r.legs for r in got} == _legs({r[:3] for r in rows if r[4] != "closed"}, "b", limit)


def test_legs_without_a_start(spark):
    rows = spark.createDataFrame([("1", "0", "0", "AA", "", "no")], SCHEMA)
    assert [tuple(r) for r in reachable.reachable_airports(rows).collect()] == [("1", "0", "0", None)]
    assert [r.legs for r in reachable.reachable_airports(rows, start_id="1").collect()] == [0]
    assert reachable.reachable_airports(rows.limit(0)).count() == 0


def test_rounds_keep_only_what_they_reach(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(reachable, "fresh_dir", lambda *_: str(tmp_path / "rounds"))
    # Made-up groups of 20 airports along the equator, each one leg from the next.
    rows = [(f"{group}-{i:02}", str(i / 100), str(8.0 * group), "AA", "", "no") for group in range(8) for i in range(20)]
    got = reachable.reachable_airports(spark.createDataFrame(rows, SCHEMA), start_id="0-00").collect()
    assert {r.id: r.legs for r in got} == {r[0]: 0 if r[0] == "0-00" else max(1, int(r[0][0])) for r in rows}
    assert sum(pq.read_metadata(f).num_rows for f in (tmp_path / "rounds").rglob("*.parquet")) < 3 * len(rows)
