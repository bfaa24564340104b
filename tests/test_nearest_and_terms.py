"""Nearest airports, weekly terms and CSV files on disk against plain Python over small made-up rows."""

import csv
import datetime as dt
import io
import math
import random
from collections import Counter

import pytest

from tarmac.operators import nearest
from tarmac.operators.fuzzy import search_term_top
from tarmac.operators.nearest import nearest_scheduled_airport


def _km(a, b):
    (p, q), (r, s) = ([math.radians(float(v)) for v in x] for x in (a, b))
    h = math.sin((r - p) / 2) ** 2 + math.cos(p) * math.cos(r) * math.sin((s - q) / 2) ** 2
    return 2 * 6371.0088 * math.asin(min(1, math.sqrt(h)))


@pytest.mark.parametrize("crowd", [64, 1])
def test_nearest_airport_matches_brute_force(spark, monkeypatch, crowd):
    monkeypatch.setattr(nearest, "CROWD", crowd)
    rng = random.Random(5)
    rows = [(str(i), str(round(rng.uniform(-90, 90), 4)), str(round(rng.uniform(-180, 180), 4)), "AA",
             rng.choice(["yes", "no", "no", "no"])) for i in range(80)]
    rows += [("d1", "10.5", "179.999", "AA", "yes"), ("d2", " 10.5", "-180", "AA", "no"), ("d2", " 10.5", "-180", "AA", "no"),
             ("p1", "90", "5", "AA", "yes"), ("p1", "90", "77", "AA", "yes"), ("p2", "9e1", "-100", "AA", "no"),
             ("s1", "1.25", "1.5", "AA", "yes"), ("s2", "1.25", "1.50", "AA", "yes"), ("x1", "91", "0", "AA", "yes"),
             ("x2", "", "0", "AA", "yes"), ("x3", "1,5", "0", "AA", "no"), ("x4", "NaN", "0", "AA", "no"),
             ("m1", "1.25001", "1.5", "AA", "yes"), ("m2", "1.25", "1.50002", "AA", "no"),
             (" ", "1", "1", "AA", "yes"), ("x5", "1", "1", "", "yes")]
    schema = "id string, latitude_deg string, longitude_deg string, iso_country string, scheduled_service string"
    got = nearest_scheduled_airport(spark.createDataFrame(rows, schema)).collect()
    valid = [r for r in rows if r[0].strip() and r[3].strip()]
    assert sorted(r[:3] for r in got) == sorted({r[:3] for r in valid})
    placed = {r[:3]: r for r in valid if r[0] not in ("x1", "x2", "x3", "x4")}
    for r in got:
        if r[:3] not in placed:
            assert r.nearest_id is None and r.distance_km is None
            continue
        far = {c[0]: min(_km(r[1:3], d[1:3]) for d in placed.values() if d[0] == c[0] and d[4] == "yes")
               for c in placed.values() if c[4] == "yes" and c[0] != r.id}
        assert math.isclose(r.distance_km, min(far.values()), rel_tol=1e-6, abs_tol=1e-6)
        assert math.isclose(far[r.nearest_id], r.distance_km, rel_tol=1e-6, abs_tol=1e-6)
    lonely = nearest_scheduled_airport(spark.createDataFrame([("1", "0", "0", "AA", "yes")], schema)).collect()
    assert [tuple(r) for r in lonely] == [("1", "0", "0", None, None)]
    # Opposite points, which rounding puts a little further apart than the diameter.
    opposite = nearest_scheduled_airport(spark.createDataFrame(
        [("1", "-30.08", "50.5", "AA", "no"), ("2", "30.08", "-129.5", "AA", "yes")], schema)).collect()
    assert {r.id: r.nearest_id for r in opposite} == {"1": "2", "2": None}


def _edits_to_substring(term, text):
    row = [0] * (len(text) + 1)
    for i, t in enumerate(term, 1):
        last, row = row, [i]
        for j, c in enumerate(text, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (t != c)))
    return min(row)


def test_weekly_terms_match_brute_force(spark):
    countries = [("AR", "Arbania"), ("BA", "Barland "), ("BA", "Barland "), ("ÖS", "Östmark"), ("CC", None)]
    monday = dt.datetime(2025, 1, 6)
    asked = [(0, " AR"), (0, "ar"), (1, "barlnd"), (6, "zzz"), (6, ""), (7, "östmrk\t"), (7, "ba"), (8, "BA"), (9, "x"), (-1, "arb")]
    terms = [(i, t, monday + dt.timedelta(days=d, hours=23)) for i, (d, t) in enumerate(asked)]
    got = search_term_top(spark.createDataFrame(terms, "term_id bigint, term string, asked_at timestamp_ntz"),
                          spark.createDataFrame(countries, "code string, name string"), k=3).collect()
    named = [[(t or "").strip().lower() for t in c] for c in set(countries)]
    counts = Counter(((monday + dt.timedelta(days=d // 7 * 7)).date(), t.strip().lower()) for d, t in asked)
    want = []
    for week in sorted({w for w, _ in counts}):
        top = sorted(((n, t.encode(), t) for (w, t), n in counts.items() if w == week), reverse=True)[:3]
        for pos, (n, _, term) in enumerate(top, 1):
            exact = sum(any(term in x for x in c) for c in named)
            near = sum(any(_edits_to_substring(term, x) <= 1 for x in c) for c in named) if len(term) >= 3 else 0
            want.append((week, pos, term, n, exact, near))
    assert sorted(tuple(r) for r in got) == want
