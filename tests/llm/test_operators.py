"""Training-data operators on small rows invented for the tests, odd ones included."""

import hashlib
import os
import random
import re
from collections import Counter
from math import log, log10, sqrt

import numpy as np
import pytest
from pyspark.sql import functions as F

from tarmac.llm import (language, licences, lm_score, mixing, near_dedup, packing, quality, top_k, toxicity, warc)

DOCS = "doc_id long, text string, source string, score double"


def words(seed: int, n: int, of: str = "abcdefgh") -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(of, k=rng.randint(2, 5))) for _ in range(n))


def brute_groups(rows, size, percent):
    sets = {}
    for i, text in rows:
        w = (text or "").lower().split()
        sets[i] = {tuple(w[k:k + size]) for k in range(max(1, len(w) - size + 1))} if w else set()
    label = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                    label[a] = label[b] = min(label[a], label[b])
        if all(label[label[i]] == label[i] for i in label):
            break
    return {i: (len(sets[i]), label[i]) for i in sets}


@pytest.mark.parametrize("large", [2, 64])
def test_near_duplicates_equal_brute_force(spark, monkeypatch, large):
    monkeypatch.setattr(near_dedup, "LARGE", large)
    base, rng, rows = words(1, 120).split(), random.Random(2), [(0, None), (1, ""), (2, "one"), (3, "ONE"), (4, "one two")]
    for i in range(5, 45):
        copy = list(base)
        for _ in range(rng.randint(0, 14)):
            copy[rng.randrange(len(copy))] = f"edit{rng.random()}"
        rows.append((i, " ".join(copy)))
    rows += [(i, words(i, 60)) for i in range(45, 55)] + [(60, words(45, 60))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    for size in (2, 5):
        got = {r.doc_id: (r.n_shingles, r.component_id) for r in
               near_dedup.near_duplicates(docs, shingle_words=size).collect()}
        assert got == brute_groups(rows, size, 80)


def test_near_duplicates_find_trimmed_copies_around_the_sketch_size(spark):
    rows = []
    for n in range(50, 67):
        text = words(n, n + 4, "abcdefghijklmnop").split()
        rows += [(2 * n, " ".join(text)), (2 * n + 1, " ".join(text[:-(-4 * n // 5) + 4]))]
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in
           near_dedup.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == brute_groups(rows, 5, 80)
    assert all(got[2 * n + 1][1] == 2 * n for n in range(50, 67))


def test_near_duplicates_of_nothing(spark):
    assert near_dedup.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_packing_round_trip(spark):
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    rows = [(1, None), (2, ""), (3, "A|b c d\x1ce İ!"), (4, words(3, 3000)), (4, "again"), (None, "x")]
    got = packing.pack(spark.createDataFrame(rows, "doc_id long, text string"), path, end_id=2, longest=1024).collect()
    for length in {r.length for r in got}:
        assert length & (length - 1) == 0 and length <= 1024
    assert len({r.sequence_id for r in got}) == len(got)
    tokenizer = Tokenizer.from_file(path)
    for i, text in rows[:4]:
        want = tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        pieces = sorted((r for r in got if r.doc_id == i and r.doc_tokens == len(want)), key=lambda r: r.start)
        assert np.frombuffer(b"".join(r.tokens for r in pieces), "<u4").tolist() == want


def test_quotas_follow_highest_quotients(spark):
    targets = {"a": 53.0, "b": 24.0, "c": 23.0, "d": 0.4, None: 7.0}
    rows = spark.createDataFrame(list(targets.items()), "source string, target double")
    for blocks in (1, 7, 100):
        got = {r.source: r.quota for r in mixing.apportion(rows, blocks).collect()}
        best = sorted(((t / (2 * k - 1), s or "~") for s, t in targets.items() for k in range(1, blocks + 1)), reverse=True)
        assert {s or "~": n for s, n in got.items() if n} == dict(Counter(s for _, s in best[:blocks]))


def test_mix_takes_target_words_and_keeps_columns(spark):
    rows = [(i, words(i, 40 + i), f"s{i % 4}", 0.5) for i in range(200)] + [(900, None, None, None), (901, "a b c", None, 1.0)]
    docs = spark.createDataFrame(rows, DOCS)
    plan = mixing.plan_mix(docs, block_words=8)
    taken = mixing.words_taken(docs, plan).select("source", "mix.*").collect()
    assert len(taken) == len(rows) and all(r.taken <= 3 * r.size for r in taken)
    for source in {r.source for r in taken}:
        own = [r for r in taken if r.source == source]
        assert abs(sum(r.taken for r in own) - own[0].target) <= 8
    mixed = mixing.mixed_documents(docs, plan)
    assert mixed.columns == docs.columns
    assert sum(len(r.text.split()) for r in mixed.collect()) == sum(r.taken for r in taken)


def test_small_sources_keep_their_words_in_many_shards(spark):
    rows = [(i, words(i, 50), "large", 0.5) for i in range(400)] + [(900 + i, words(i, 15), "small", 0.5) for i in range(3)]
    docs = spark.createDataFrame(rows, DOCS)
    plan = mixing.plan_mix(docs, block_words=8, shard_words=1500)
    (small,) = mixing.words_taken(docs, plan).filter("source = 'small'").groupBy("mix.target").agg(F.sum("mix.taken").alias("n")).collect()
    assert abs(small.n - small.target) <= 8
    quotas = {(r.source, r.shard): r.quota for r in mixing.shard_quotas(plan).collect()}
    shards = {shard for _, shard in quotas}
    for r in plan.collect():
        own = [quotas[r.source, s] for s in shards]
        assert sum(own) == r.quota and max(own) - min(own) <= 1
    mixed = mixing.mixed_documents(docs, plan, shards=True).groupBy("shard").agg(F.sum(mixing.word_count(F.col("text"))).alias("n")).collect()
    assert {r.shard for r in mixed} == shards and len(shards) == 14 and all(700 < r.n < 2300 for r in mixed)


def test_targets_equal_plain_water_filling(spark):
    rng = random.Random(4)
    for n in (1, 3, 9):
        sizes = {f"s{i}": rng.choice([0, 1, 50, 1000, 40_000]) for i in range(n)} | {None: 7}
        weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(sorted(sizes, key=lambda s: s or "~"))}
        full, total = set(), sum(sizes.values())
        while True:
            level = (total - sum(3 * sizes[s] for s in full)) / max(sum(weight[s] for s in sizes if s not in full), 1e-9)
            more = {s for s in sizes if s not in full and weight[s] * level > 3 * sizes[s]}
            if not more:
                break
            full |= more
        got = mixing.source_targets(spark.createDataFrame(list(sizes.items()), "source string, source_size long")).collect()
        assert {r.source: r.target for r in got} == pytest.approx({s: 3.0 * sizes[s] if s in full else weight[s] * level for s in sizes})


def test_text_statistics_and_learned_rules(spark):
    text = "a b c d\n\na b c d\n  \n#x* Y"
    row = quality.text_statistics(spark.createDataFrame([(text,), (None,)], "text string"), F.col("text")).collect()
    assert tuple(row[0].stats) == (10, 12, 2, 3, 1, 8, 1)
    assert set(row[1].stats) == {0}
    rows = [(i, words(i, 80) + (" $$ %%" * 30 if i % 5 == 0 else ""), "s", 0.0) for i in range(300)]
    docs = spark.createDataFrame(rows, DOCS)
    labels = docs.select("doc_id", F.expr("int(doc_id % 5 != 0)").alias("quality"))
    rules = quality.learn(docs, labels)
    kept = quality.kept_documents(docs, rules)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {i for i in range(300) if i % 5}
    assert quality.learn(docs, labels.limit(0)).rules == ()


def test_toxicity_on_held_out_rows(spark):
    # "grumblewort" stands for abuse; it is made up for the test.
    rows = [(i, words(i, 60) + (" grumblewort " if i % 4 == 0 else " ") + words(i + 999, 20), "s", 0.0) for i in range(400)]
    docs = spark.createDataFrame(rows + [(1000, None, None, None), (1001, "", "", 0.0)], DOCS)
    labels = docs.select("doc_id", F.expr("int(doc_id % 4 = 0 AND doc_id < 1000)").alias("toxic")).filter("doc_id < 300")
    model = toxicity.fit(docs, labels)
    scores = {r.doc_id: r.s for r in docs.select("doc_id", toxicity.score(F.col("text"), model).alias("s")).collect()}
    assert all((scores[i] >= 0.5) == (i % 4 == 0) for i in range(300, 400))
    assert scores[1000] == scores[1001] < 0.5
    signs = "".join(map(chr, np.random.default_rng(3).integers(0x4E00, 0x9FA5, 1_500_000)))
    long = spark.createDataFrame([(0, signs), (1, signs + " grumblewort " + signs[:99])], "i int, t string")
    clean, toxic = [r.s for r in long.orderBy("i").select(toxicity.score(F.col("t"), model).alias("s")).collect()]
    assert clean == scores[1001] and toxic >= 0.5


def test_languages_of_mixed_and_odd_texts(spark):
    rows = [(i, words(i, 50, "abcde" if i % 2 else "vwxyz"), "s", 0.0) for i in range(60)]
    docs = spark.createDataFrame(rows, DOCS).withColumn("lang", F.expr("if(doc_id % 2 = 1, 'one', 'two')"))
    model = language.fit(docs, docs)
    texts = [words(501, 30, "abcde") + " " + words(502, 20, "vwxyz"), None, "12 ½ !", "漢字", "½ " * 51]
    got = [r.f for r in spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string").coalesce(1)
           .select(language.identify(F.col("t"), model).alias("f")).collect()]
    assert [s.lang for s in got[0].spans] == ["one", "two"] and got[0].lang == "one"
    assert got[0].spans[1].start == len(words(501, 30, "abcde")) + 1
    assert [g.lang for g in got[1:3]] == ["und", "und"] and got[3].lang in ("one", "two")
    assert got[4].lang == "und"


@pytest.mark.parametrize("block", [7, 4096])
def test_top_k_equals_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(top_k, "QUERIES", block)
    monkeypatch.setattr(top_k, "CANDIDATES", 3 * block)
    rng = np.random.default_rng(1)
    values = rng.integers(-9, 9, (150, 10))
    rows = [(i, v.tolist()) for i, v in enumerate(values)] + [(500, None), (501, []), (None, [1] * 10), (502, [1, 2]), (503, [9] * 9 + [None])]
    got = top_k.top_k(spark.createDataFrame(rows, "vec_id long, v array<long>"), F.col("vec_id") % 20 == 0, 5).collect()
    want = []
    for q in range(0, 150, 20):
        best = sorted((-int(values[q] @ values[i]), i) for i in range(150) if i != q)[:5]
        want += [(q, k + 1, i, -s) for k, (s, i) in enumerate(best)]
    assert sorted(map(tuple, got)) == want


def test_bounds_close_most_pairs_of_clustered_vectors():
    rng = np.random.default_rng(2)
    centres = rng.integers(-60, 60, (20, 64))
    vectors = np.repeat(centres, 50, axis=0) + rng.integers(-3, 4, (1000, 64))
    queries = vectors[::50]
    scores = queries @ vectors.T
    least = np.sort(scores, axis=1)[:, -10]
    open_ = top_k.open_pairs(queries, vectors, least.astype(float))
    assert open_[scores >= least[:, None]].all() and open_.mean() < 0.3
    assert (top_k._exact(queries, vectors, open_)[open_] == scores[open_]).all()
    few = open_ & (rng.random(open_.shape) < 0.1)
    assert (top_k._exact(queries, vectors, few)[few] == scores[few]).all()


def test_archives_round_trip_with_revisits(spark, tmp_path):
    html = "<p>é</p>" * 40
    rows = [(5, "http://b.a.example/x?y=1", html), (3, "http://a.example/\r\nX: 1", html), (9, None, html), (7, "http://[bad", "short"),
            (8, "http://a.example/", "short"), (10, "http://a.example/", None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    catalogue = warc.write_index(warc.write_archives(pages, str(tmp_path)), str(tmp_path))
    got = {r.page_id: r for r in warc.read_captures(pages, catalogue).collect()}
    assert {i: r.refers_to for i, r in got.items()} == {5: 3, 3: None, 9: 3, 7: None, 8: None, 10: None}
    for i, _, text in rows:
        payload = (text or "").encode()
        assert (got[i].payload_bytes, got[i].payload_digest) == (len(payload), hashlib.sha256(payload).hexdigest())
        assert got[i].payload == (None if got[i].record_type == "revisit" else payload)


def test_licences_are_matched_and_inherited(spark):
    rows = [("a/LICENSE", "Released under the MIT License."), ("a/b/c/x.py", "code"), ("a/b/COPYING", "Licensed under CC BY-NC 4.0."),
            ("a/y.py", "# Licensed under the Apache License, Version 2.0.\ncode"), ("z.py", None), (None, "text"), ("a2/x.py", ""),
            # Terms made up for the test, unlike any public licence.
            ("a/vendor/LICENSE", "Copyright Example Ltd. All rights reserved. No licence to copy is granted."), ("a/vendor/src/v.c", "code"),
            ("a/both/LICENSE.txt", "Nothing is allowed here."), ("a/both/COPYING", "Released under the MIT License."), ("a/both/b.c", "")]
    got = {r.path: (r.licence, r.licensed_by) for r in
           licences.file_licences(spark.createDataFrame(rows, "path string, text string")).collect()}
    assert got == {"a/LICENSE": ("MIT", "a/LICENSE"), "a/b/c/x.py": ("CC-BY-NC-4.0", "a/b/COPYING"),
                   "a/b/COPYING": ("CC-BY-NC-4.0", "a/b/COPYING"), "a/y.py": ("Apache-2.0", "a/y.py"),
                   "z.py": (None, None), None: (None, None), "a2/x.py": (None, None),
                   "a/vendor/LICENSE": ("unknown", "a/vendor/LICENSE"), "a/vendor/src/v.c": ("unknown", "a/vendor/LICENSE"),
                   "a/both/LICENSE.txt": ("unknown", "a/both/LICENSE.txt"), "a/both/COPYING": ("MIT", "a/both/COPYING"),
                   "a/both/b.c": ("MIT", "a/both/COPYING")}


def test_notices_match_by_tf_idf_cosine(spark):
    templates = [("one", "free to copy and change this work"), ("two", "free to copy but not to sell this work"), ("three", "ask the owner")]
    notices = ["free to copy and change", "this work is not to sell but to copy", "ask", "copy copy copy work", "nothing alike", "Ask the OWNER!"]
    notices += [words(i, 4, "ab") + " free to copy this" for i in range(20)]
    split = lambda text: Counter(re.findall(r"[^\W_]+", text.lower()))
    texts = [*map(split, notices), *(split(t) for _, t in templates)]
    df = Counter(term for t in texts for term in t)
    weigh = lambda t: {term: n * (1 + log((1 + len(texts)) / df[term])) for term, n in t.items()}
    norm = lambda v: sqrt(sum(x * x for x in v.values()))
    want = {}
    for notice in notices:
        v = weigh(split(notice))
        scores = []
        for name, text in templates:
            w = weigh(split(text))
            scores.append((round(sum(v.get(t, 0) * x for t, x in w.items()) / norm(v) / norm(w), 6), name))
        if max(scores)[0] >= 0.5:
            want[hashlib.md5(notice.encode()).digest()] = max(scores)
    got = licences.match_notices(spark.createDataFrame([(n,) for n in notices], "notice string"), templates, 0.5).collect()
    assert {bytes(r.key): (round(r.score, 6), r.licence) for r in got} == want and len(want) > 3


def test_licence_files_and_headers_are_recognised(spark):
    names = ["Apache-2.0", "BSD-2-Clause", "BSD-3-Clause", "GPL-2.0", "GPL-3.0", "LGPL-3.0", "MIT", "MPL-2.0"]
    folder = os.path.join(os.path.dirname(licences.__file__), "licence_texts")
    rows = [(f"{n}/LICENSE", "Copyright 2020 Example Authors\n\n" + open(f"{folder}/{n}.txt", encoding="utf-8").read()) for n in names]
    want = {f"{n}/LICENSE": n for n in names} | {
        "gpl.py": "GPL-3.0", "apache.c": "Apache-2.0", "spdx.rs": "GPL-2.0", "isc.go": "ISC", "MIT/src/x.py": "MIT"}
    gpl = ("This program is free software: you can redistribute it and/or modify\nit under the terms of the GNU General Public License as "
           "published by\nthe Free Software Foundation, either version 3 of the License, or\n(at your option) any later version.")
    apache = open(f"{folder}/Apache-2.0.txt", encoding="utf-8").read().split("[name of copyright owner]")[1].strip().splitlines()
    rows += [("gpl.py", "# " + gpl.replace("\n", "\n# ") + "\nimport os\nprint(os.name)"), ("MIT/src/x.py", "code"),
             ("apache.c", "/*\n" + "\n".join(f" * {line.strip()}" for line in apache) + "\n */\nint main() { return 0; }"),
             ("spdx.rs", "// SPDX-License-Identifier: GPL-2.0-only\nfn main() {}"), ("isc.go", "/* SPDX-License-Identifier: ISC */")]
    got = licences.file_licences(spark.createDataFrame(rows, "path string, text string")).collect()
    assert {r.path: r.licence for r in got} == want


def test_language_model_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(lm_score, "COMMON_WORDS", 20)
    monkeypatch.setattr(lm_score, "PAIRED_WORDS", 5)
    rows = [(i, words(i, 30, "ab")) for i in range(40)] + [(50, None), (51, "only"), (52, " ")]
    texts = {i: (t or "").split() for i, t in rows}
    single = Counter(w for t in texts.values() for w in t)
    pairs = Counter(p for t in texts.values() for p in zip(t, t[1:]))
    held = Counter(p for t in texts.values() for p in set(zip(t, t[1:])))
    total = sum(single.values())
    got = {r.doc_id: r for r in lm_score.score_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    for i, t in texts.items():
        score = sum(log10(pairs[p] / single[p[0]]) if held[p] > 1 else log10(0.4 * single[p[1]] / total) for p in zip(t, t[1:]))
        assert got[i].n_words == len(t)
        assert got[i].log_score == (pytest.approx((score + log10(single[t[0]] / total)) / len(t)) if t else None)
