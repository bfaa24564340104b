"""Manifests, rearranged documents and token files, compared with plain Python on rows made up for the tests."""

import hashlib
import os
import random
import re
import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tarmac.llm import fill_middle, manifest, token_files
from tarmac.session import fresh_dir

DOCS = "doc_id long, source string, text string, tree int, size double"


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def merkle(nodes: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The last node of a tree and, for each leaf, the joined digests before and after it in each run."""
    steps, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for leaf, place in enumerate(at):
            start = place - place % 3
            steps[leaf].append(("".join(nodes[start:place]), "".join(nodes[place + 1:start + 3])))
            at[leaf] = place // 3
        nodes = [digest(*nodes[i:i + 3]) for i in range(0, len(nodes), 3)]
    return nodes[0], steps


@pytest.mark.parametrize("levels", [1, 7])
def test_manifest_equals_plain_merkle_trees(spark, monkeypatch, levels):
    monkeypatch.setattr(manifest, "LEVELS", levels)
    rng = random.Random(levels)
    sources = ["hot"] * 40 + ["é", "z", "", "one", "four", "four", "four", "four", None, None]
    rows = [(i, s, f"text {rng.random()}", 1, 0.5) for i, s in enumerate(sources)]
    rows += [(None, "hot", None, 1, None), (7, "hot", "again", 1, None), (7, "hot", "again", 1, None)]
    docs = spark.createDataFrame(rows, DOCS).withColumn("leaf", manifest.digest_of(F.col("doc_id"), F.col("text")))
    value = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    trees = {s: sorted(((i is not None, i or 0, digest(value(i), value(t))) for i, o, t, *_ in rows if o == s))
             for s in set(sources)}
    names = sorted(trees, key=lambda s: (s is not None, (s or "").encode()))
    own = {s: merkle([leaf for *_, leaf in trees[s]]) for s in names}
    root, upper = merkle([own[s][0] for s in names])
    want = sorted((s or "~", leaf, own[s][0], root, own[s][1][k] + upper[n])
                  for n, s in enumerate(names) for k, (*_, leaf) in enumerate(trees[s]))
    proved = manifest.prove(docs, "source", "doc_id")
    assert proved.columns == [*docs.columns, "subroot", "root", "steps"]
    got = proved.withColumn("folded", manifest.fold(F.col("leaf"), F.col("steps"))).withColumn(
        "forged", manifest.fold(F.sha2(F.lit("x"), 256), F.col("steps"))).collect()
    assert sorted((r.source or "~", r.leaf, r.subroot, r.root, [tuple(s) for s in r.steps]) for r in got) == want
    assert all(r.folded == root != r.forged for r in got)


def test_manifest_of_few_rows(spark):
    docs = spark.createDataFrame([(1, "a", "x", 0, 0.0)], DOCS).withColumn("leaf", F.sha2("text", 256))
    assert manifest.prove(docs.limit(0), "source", "doc_id").count() == 0
    (row,) = manifest.prove(docs, "source", "doc_id").select("*", manifest.siblings(F.col("steps")).alias("all")).collect()
    assert row.leaf == row.subroot == row.root == digest("x") and row.all == ""


UNITS = re.compile(r"[A-Za-z]+|[^A-Za-z]", re.S)


def test_middles_are_cut_between_units(spark):
    rng = random.Random(5)
    signs = "abzAZ@[`{ \n\té߿漢\U0001F600\x00\x7f-"
    texts = ["".join(rng.choices(signs, k=rng.randint(0, 40))) for _ in range(500)]
    texts += [None, "", "a", "é", "\U0001F600" * 9, "x" * 100_000 + "é" * 100_000, "holds <S> itself", "<P", "M>" * 20]
    docs = spark.createDataFrame([(i, "s", t, 1, 0.5) for i, t in enumerate(texts)] + [(None, "s", "no id", 1, 0.5)], DOCS)
    moved = fill_middle.fill_in_middle(docs)
    assert moved.columns == [*docs.columns, "fim"]
    forms = set()
    for r in moved.withColumn("back", fill_middle.restore(F.col("fim.output"), F.col("fim.form"))).collect():
        text, units = r.text or "", UNITS.findall(r.text or "")
        h = hashlib.sha256(f"1:{'' if r.doc_id is None else r.doc_id}".encode()).hexdigest()
        h = [int(h[8 * i:8 * i + 8], 16) for i in range(4)]
        a, b = sorted(x % (len(units) + 1) for x in h[:2])
        p, m, s = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
        form = "plain" if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90 else "spm" if h[3] % 100 < 20 else "psm"
        want = {"plain": (None, None, text), "psm": (p, m, f"<P>{p}<S>{s}<M>{m}"), "spm": (p, m, f"<S>{s}<P>{p}<M>{m}")}[form]
        assert tuple(r.fim) == (len(units), form, *want) and r.back == text
        forms.add(form)
    assert forms == {"plain", "psm", "spm"}
    assert fill_middle.fill_in_middle(docs.limit(0)).count() == 0


def test_token_files_round_trip_and_partial_reads(spark):
    from tokenizers import Tokenizer
    path, rng = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), random.Random(1)
    rows = [(i, "s", " ".join(rng.choices(["Red", "green,", "l'été", "12.5%", "a|b", "漢字。"], k=rng.randint(0, 30))), 1, 0.5)
            for i in rng.sample(range(10_000), 3000)] + [(20_000, "s", None, 1, 0.5), (None, "s", "", 1, 0.5), (20_001, "s", "word " * 50_000, 1, 0.5)]
    docs, folder, tokenizer = spark.createDataFrame(rows, DOCS), fresh_dir(spark, "test-tokens"), Tokenizer.from_file(path)
    token_files.write_token_files(docs.repartition(5), folder, path, end_id=1, page_rows=100)
    got = token_files.read_token_files(spark, folder).withColumn("crc", token_files.ids_crc32(F.col("tokens"))).collect()
    got, start = {r.doc_id: r for r in got}, 0
    for i, _, text, *_ in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0)):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        assert (got[i].start, got[i].n_tokens, got[i].tokens) == (start, len(ids), ids)
        assert got[i].crc == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)
    some = token_files.read_token_files(spark, folder, first=500, last=900)
    assert {r.doc_id for r in some.select("doc_id").collect()} == {i for i, *_ in rows if i is not None and 500 <= i <= 900}
    assert "ReadSchema: struct<doc_id:bigint,file:int>" in some.select("doc_id")._jdf.queryExecution().toString()


def test_token_files_are_encoded_as_described(spark, tmp_path):
    path, folder = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), str(tmp_path / "t")
    docs = spark.createDataFrame([(i, "s", "some words " * 20, 1, 0.5) for i in range(5000)], DOCS)
    token_files.write_token_files(docs, folder, path, end_id=1, page_rows=100)
    file = next(f for f in (tmp_path / "t" / "tokens").iterdir() if f.suffix == ".parquet")
    group = pq.ParquetFile(file).metadata.row_group(0)
    columns = {group.column(i).path_in_schema: group.column(i) for i in range(group.num_columns)}
    assert "DELTA_BINARY_PACKED" in columns["doc_id"].encodings and columns["doc_id"].has_offset_index
    assert "RLE_DICTIONARY" in columns["tokens.list.element"].encodings
    empty = str(tmp_path / "empty")
    token_files.write_token_files(docs.limit(0), empty, path, end_id=1)
    assert token_files.read_token_files(spark, empty).count() == 0
