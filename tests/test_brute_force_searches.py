"""Text search, reattached orphans and the regional report against plain Python over whole tables."""

import re
import unicodedata
from collections import Counter, defaultdict

import pytest

from tarmac.plans import jobs
from tarmac.sources.tables import read_table
from tests.oracle import data_dir

BLANK = "".join(map(chr, range(33)))


def _rows(spark, scale, name):
    return read_table(spark, data_dir(scale), name).collect()


def _present(*values):
    return all(v is not None and v.strip(BLANK) for v in values)


def _fold(text):
    text = unicodedata.normalize("NFD", text.strip(BLANK))
    text = "".join(c for c in text if unicodedata.category(c) != "Mn")
    for a, b in zip("øđłØĐŁ", "odlODL"):
        text = text.replace(a, b)
    return text.upper()


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_text_search(spark, scale):
    airports = {(r.id, r.name, r.iata_code) for r in _rows(spark, scale, "airports") if _present(r.id, r.iso_country)}
    texts = [(a, [_fold(t) for t in a[1:] if t is not None]) for a in airports]
    got = {r.term: r for r in jobs.airport_text_search(spark, data_dir(scale)).collect()}
    terms = {_fold(r.term) for r in _rows(spark, scale, "search_terms") if r.term is not None}
    assert set(got) == {t for t in terms if len(t) >= 2}
    for term, row in got.items():
        found = [(min(t.index(term) for t in own if term in t), *[(v is not None, (v or "").encode()) for v in a], a)
                 for a, own in texts if any(term in t for t in own)]
        assert row.n_airports == len(found)
        assert [tuple(h) for h in row.hits] == [f[-1] for f in sorted(found)[:10]]
    assert any(r.n_airports > 10 for r in got.values()) and any(not r.n_airports for r in got.values())


def _key(text):
    return re.sub("^0+", "", (text or "").strip(BLANK + '"')).upper()


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_orphans_are_reattached(spark, scale, tmp_path):
    countries, airports, runways = (_rows(spark, scale, t) for t in ("countries", "airports", "runways"))
    airports_seen, runways_seen = ([r for r in rows if _present(r.id)] for rows in (airports, runways))

    def only(pairs):
        keys = defaultdict(set)
        for text, key in pairs:
            keys[_key(text)].add(key)
        return {text: min(found) for text, found in keys.items() if text and len(found) == 1}

    codes, ids = {r.code for r in countries if _present(r.code)}, {r.id for r in airports_seen}
    by_code, by_id = only((c, c) for c in codes), only((i, i) for i in ids)
    by_ident = only((r.ident, r.id) for r in airports_seen)
    want = Counter()
    for r in airports_seen:
        if r.iso_country not in codes:
            hint = by_code.get(_key((r.iso_region or "").split("-")[0]))
            want["airports", r.id, r.iso_country, r.iso_region, by_code.get(_key(r.iso_country)), hint] += 1
    for r in runways_seen:
        if r.airport_ref not in ids:
            want["runways", r.id, r.airport_ref, r.airport_ident, by_id.get(_key(r.airport_ref)), by_ident.get(_key(r.airport_ident))] += 1
    want = {(*k[:4], k[4] or k[5], "key" if k[4] else "hint" if k[5] else None, n) for k, n in want.items()}
    got = [tuple(r) for r in jobs.reattach_orphans(spark, data_dir(scale), out_dir=str(tmp_path / "out")).collect()]
    assert len(got) == len(want) and set(got) == want and {g[5] for g in got} == {"key", "hint", None}
    new = {(g[0], g[2], g[3]): g[4] for g in got if g[4]}
    for name, rows, key, hint in (("airports", airports, "iso_country", "iso_region"), ("runways", runways, "airport_ref", "airport_ident")):
        fixed = [tuple((r.asDict() | {key: new.get((name, r[key], r[hint]), r[key]) if _present(r.id) else r[key]}).values()) for r in rows]
        assert Counter(map(tuple, spark.read.parquet(str(tmp_path / "out" / name)).collect())) == Counter(fixed)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_regional_report(spark, scale):
    lengths, counts = defaultdict(list), Counter()
    runways = defaultdict(list)
    for r in _rows(spark, scale, "runways"):
        if _present(r.id, r.airport_ref):
            runways[r.airport_ref].append((r.length_ft or "").strip(BLANK))
    for a in _rows(spark, scale, "airports"):
        if _present(a.id, a.iso_country):
            for level in range(4):
                place = (level, *[v if i < level else None for i, v in enumerate((a.continent, a.iso_country, a.iso_region))])
                counts[place] += 1
                lengths[place] += runways[a.id]
    got = jobs.regional_report(spark, data_dir(scale)).collect()
    assert {tuple(r)[:6] for r in got} == {(*p, n, len(lengths[p])) for p, n in counts.items()} and len(got) == len(counts)
    for r in got:
        own = [float(x) for x in lengths[tuple(r)[:4]] if re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", x)]
        for p, value in zip((0.25, 0.5, 0.75), tuple(r)[6:]):
            if not own:
                assert value is None
                continue
            assert sum(x <= value for x in own) >= (p - 0.01) * len(own) and sum(x >= value for x in own) >= (0.99 - p) * len(own)
