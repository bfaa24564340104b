"""Jobs without a SQL statement, checked against brute-force versions."""

import csv
from collections import Counter

import pandas as pd
import pytest

from tarmac.operators.components import airport_duplicate_groups
from tarmac.operators.fuzzy import fuzzy_country_search
from tarmac.operators.sketches import approx_distinct_idents, approx_top_idents
from tarmac.plans import jobs
from tarmac.sources import loaders
from tarmac.sources.tables import read_table
from tests.oracle import data_dir, duckdb_rows


def _present(v):
    return v is not None and any(ord(ch) > 0x20 for ch in v)


def _substring_distance(t, x):
    prev = list(range(len(t) + 1))
    best = prev[-1]
    for ch in x:
        cur = [0]
        for i in range(1, len(t) + 1):
            cur.append(min(prev[i - 1] + (t[i - 1] != ch), prev[i] + 1, cur[i - 1] + 1))
        prev = cur
        best = min(best, cur[-1])
    return best


def test_fuzzy_matches_brute_force(spark):
    # Made-up countries and search terms, with misspellings, partial names,
    # surrounding spaces and accents.
    countries = spark.createDataFrame(
        [("VM", "Velmora"), ("KI", "Karst Isles"), ("TQ", "Tarquen"), ("TQ", "Tarquen"),
         ("EZ", "Ezézland"), ("ZZ", "Zanzibarre (North)")], "code string, name string")
    terms = spark.createDataFrame(
        [(1, "velmra"), (2, "  kars "), (3, "TARQUEN"), (4, "ezez"), (5, "xyz"), (6, "ab"),
         (7, "(north"), (8, "zanzibare"), (9, "rque"), (10, "")], "term_id bigint, term string")
    for d, m in ((1, 3), (2, 3), (1, 1)):
        got = {tuple(r) for r in fuzzy_country_search(terms, countries, d, m).collect()}
        want = set()
        for tid, term in terms.collect():
            t = term.strip().lower()
            if len(t) < m:
                continue
            for code, name in set(countries.collect()):
                dist = min(_substring_distance(t, name.strip().lower()),
                           _substring_distance(t, code.strip().lower()))
                if dist <= d:
                    want.add((tid, code, name, dist))
        assert got == want, (d, m)


def test_duplicate_groups_match_union_find(spark):
    # Made-up airports: chains through ident, gps_code and (iata_code, country).
    rows = [("1", "I1", "", "", "AA"), ("2", "I1", "G1", "", "AA"), ("3", "", "G1", "XYZ", "BB"),
            ("4", "", "", "XYZ", "BB"), ("5", "", "", "XYZ", "CC"), ("6", "I6", "", "", "CC"),
            ("7", "I7", "", "QQQ", "CC"), ("7", "I8", "", "", "CC"), ("8", "I8", "", "", "CC"),
            ("", "I1", "", "", "AA"), ("9", "", "", "", "DD"), ("10", "I10", "", "", " ")]
    cols = ["id", "ident", "gps_code", "iata_code", "iso_country"]
    df = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in cols))
    got = {tuple(r) for r in airport_duplicate_groups(df).collect()}
    assert got == {("1", "1", 4), ("2", "1", 4), ("3", "1", 4), ("4", "1", 4),
                   ("7", "7", 2), ("8", "7", 2)}


def test_duplicate_groups_on_tables(spark):
    base = data_dir("odd")
    a = pd.read_parquet(f"{base}/airports.parquet")
    a = a[a.id.map(_present) & a.iso_country.map(_present)]
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for keys in (["ident"], ["gps_code"], ["iata_code", "iso_country"]):
        sub = a[a[keys[0]] != ""]
        for _, ids in sub.groupby(keys).id:
            ids = list(ids)
            for i in ids[1:]:
                ra, rb = find(ids[0]), find(i)
                if ra != rb:
                    parent[max(ra, rb, key=str.encode)] = min(ra, rb, key=str.encode)
    comps = {}
    for i in set(a.id):
        comps.setdefault(find(i), set()).add(i)
    want = {(i, min(ids, key=str.encode), len(ids))
            for ids in comps.values() if len(ids) > 1 for i in ids}
    got = {tuple(r) for r in airport_duplicate_groups(read_table(spark, base, "airports")).collect()}
    assert got == want


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_sketch_error_bounds(spark, scale):
    base = data_dir(scale)
    c, a, r = jobs._valid(spark, base)
    rows = duckdb_rows(loaders.VALID_TABLES_SQL + """
        SELECT vc.code, vc.name, count(DISTINCT vr.le_ident) AS n
        FROM vc JOIN va ON va.iso_country = vc.code JOIN vr ON vr.airport_ref = va.id
        GROUP BY vc.code, vc.name""", base)[0]
    exact = {(code, name): n for code, name, n in rows}
    est = {(x.code, x.name): x.n_idents_est for x in approx_distinct_idents(c, a, r).collect()}
    assert est.keys() == exact.keys()
    assert all(abs(est[k] - exact[k]) <= 0.05 * exact[k] for k in exact)

    counts = Counter(x.le_ident for x in r.collect())
    ck = sorted(counts.values(), reverse=True)[9]
    top = approx_top_idents(r, 10).collect()
    assert len(top) <= 10 and [x.pos for x in top] == list(range(1, len(top) + 1))
    assert all(abs(x.n_runways_est - counts[x.le_ident]) <= 0.02 * counts[x.le_ident] for x in top)
    assert all(counts[x.le_ident] >= 0.98 * ck for x in top)
    assert {i for i, v in counts.items() if v > 1.02 * ck} <= {x.le_ident for x in top}


def _python_csv_tables(base):
    lines = pd.read_parquet(f"{base}/csv_lines.parquet").sort_values(["file", "line_no"])
    needed = {"countries": loaders.COUNTRY_COLUMNS, "airports": loaders.AIRPORT_COLUMNS,
              "runways": loaders.RUNWAY_COLUMNS}
    out = {k: [] for k in needed}
    for file, group in lines.groupby("file"):
        kind = next((k for k in needed if file.startswith(k)), None)
        texts = [t[:-1] if t.endswith("\r") else t for t in group.text]
        header = [h.strip('"') for h in texts[0].split(",")]
        for t in texts[1:]:
            if t.count('"') % 2:
                continue
            fields = [""] if t == "" else next(csv.reader([t]))
            out[kind].append(tuple(fields[header.index(c)] if c in header and header.index(c) < len(fields)
                                   else "" for c in needed[kind]))
    return {k: pd.DataFrame(v, columns=list(needed[k])) for k, v in out.items()}
