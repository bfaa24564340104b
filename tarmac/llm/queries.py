"""The training-data operations bound to a folder of Parquet tables.

Each function takes ``(spark, base_dir)``, reads ``<base_dir>/<table>.parquet``
whole and returns one row per result, with ids and figures instead of texts.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm import (fill_middle, language, lm_score, manifest, mixing, near_dedup, packing, quality, token_files, top_k, toxicity,
                        warc)
from tarmac.llm.common import fold
from tarmac.session import fresh_dir
from tarmac.sources.tables import read_table


def _tokenizer(folder: str | None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packed_sequences(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Documents cut into unpadded sequences of power-of-two length, with a checksum of each one's token ids."""
    packed = packing.pack(read_table(spark, base_dir, "documents"), _tokenizer(tokenizer_dir), end_id=2, longest=4096)
    return packed.select("doc_id", "start", "length", F.crc32("tokens").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")


def mixed_sources(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words a mix of the sources in the weights 5, 2, 1 takes from each document."""
    docs = read_table(spark, base_dir, "documents")
    return mixing.words_taken(docs, mixing.plan_mix(docs)).select(
        "doc_id", "mix.size", "mix.source_size", "mix.target", "mix.taken")


def near_duplicate_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of documents linked by a similarity of 0.8 of their two-word shingles; the smallest id is kept."""
    groups = near_dedup.near_duplicates(read_table(spark, base_dir, "documents"), shingle_words=2, percent=80)
    return groups.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def quality_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Text statistics of every document and whether the base rules and the learned rules keep it."""
    docs = read_table(spark, base_dir, "documents")
    rules = quality.learn(docs, read_table(spark, base_dir, "labels"))
    return quality.judge(docs.select("doc_id", "text"), rules).select(
        "doc_id", *[f"stats.{c}" for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")],
        "base_failed", "kept")


def toxicity_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity of every document; one label in five is held out of training to measure accuracy."""
    docs = read_table(spark, base_dir, "documents")
    held_out = fold("doc_id", 5) == 0
    model = toxicity.fit(docs, read_table(spark, base_dir, "labels").filter(~held_out))
    return docs.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"),
                       toxicity.score(F.col("text"), model).alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int"))


def nearest_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 vectors with the highest inner product for every vector whose id is divisible by 20."""
    vectors = read_table(spark, base_dir, "embeddings").select("vec_id", top_k.quantised(F.col("embedding")).alias("v"))
    return top_k.top_k(vectors, F.col("vec_id") % 20 == 0, 20)


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Language of every document; one document in four is held out of training to measure accuracy."""
    docs = read_table(spark, base_dir, "documents")
    held_out = fold("doc_id", 4) == 2
    model = language.fit(docs, docs.filter(~held_out))
    return docs.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"),
                       language.identify(F.col("text"), model).alias("found")).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def archived_pages(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write all pages to web archives, index them, and read every record back through the index."""
    pages, folder = read_table(spark, base_dir, "pages"), out_dir or fresh_dir(spark, "archive")
    catalogue = warc.write_index(warc.write_archives(pages, folder), folder)
    stored = F.col("payload").isNotNull()
    return warc.read_captures(pages, catalogue).select(
        "page_id",
        F.when(stored, F.octet_length("payload")).otherwise(F.col("payload_bytes")).cast("long").alias("payload_bytes"),
        F.when(stored, F.sha2("payload", 256)).otherwise(F.col("payload_digest")).alias("payload_digest"),
        "record_type", "refers_to")


def language_model_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean log score of every document's words under a two-word model of all documents."""
    return lm_score.score_documents(read_table(spark, base_dir, "documents"))


def dataset_manifest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Proof of every document in a Merkle manifest, checked against copies of which half lost their line feeds."""
    docs = read_table(spark, base_dir, "documents")
    values = ["doc_id", "source", "lang", "n_chars"]
    changed = F.when(fold("doc_id", 2) == 0, F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text"))
    leaves = docs.select("doc_id", "source", manifest.digest_of(*map(F.col, values), F.col("text")).alias("leaf"),
                         manifest.digest_of(*map(F.col, values), changed).alias("received"))
    return manifest.prove(leaves, "source", "doc_id").select(
        "doc_id", "leaf", "subroot", "root", F.sha2(manifest.siblings(F.col("steps")), 256).alias("proof_sha256"),
        manifest.fold(F.col("received"), F.col("steps")).alias("folded_root")).withColumn(
        "verified", F.col("folded_root") == F.col("root"))


def filled_middles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document rearranged for filling in the middle, with digests of the result and of the text restored from it."""
    moved = fill_middle.fill_in_middle(read_table(spark, base_dir, "documents").select("doc_id", "text"))
    return moved.select(
        "doc_id", "fim.n", "fim.form", F.length("fim.prefix").cast("long").alias("prefix_chars"),
        F.length("fim.middle").cast("long").alias("middle_chars"), F.sha2("fim.output", 256).alias("output_sha256"),
        F.sha2(fill_middle.restore(F.col("fim.output"), F.col("fim.form")), 256).alias("restored_sha256"))


def token_file_rows(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None, out_dir: str | None = None) -> DataFrame:
    """Write the token ids of all documents to Parquet files and read them back, with a checksum of each one's ids."""
    folder = out_dir or fresh_dir(spark, "token-files")
    token_files.write_token_files(read_table(spark, base_dir, "documents"), folder, _tokenizer(tokenizer_dir), end_id=1)
    return token_files.read_token_files(spark, folder).select(
        "doc_id", "start", "n_tokens", token_files.ids_crc32(F.col("tokens")).alias("ids_crc32"))
