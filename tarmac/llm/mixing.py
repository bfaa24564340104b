"""Mixing sources to target weights in equal blocks of words.

A mix repeats or cuts sources so that each supplies its target number of
words.  Targets follow weights but stop at a multiple of what a source holds;
the excess goes to the others.  The mix consists of equal blocks, dealt to the
sources by the highest quotients target / (2 k - 1) (the Sainte-Laguë method).
A source's blocks are spread over the shards of the mix, so every source has an
integer quota per shard, and those of two shards differ by one block at most.
A source's documents stand in a seeded random order; the mix reads that order
from the start, again and again, until the quota is filled.

No document list is sorted or moved: how far the last round reads is found
from a histogram of the seeded hashes and one of its bins, and each document
then knows its share from its own hash and the small table of sources.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: A table of sources up to this many rows is sent to every executor; a larger one is joined by shuffling.
BROADCAST_SOURCES = 100_000


def word_count(text: Column) -> Column:
    """Runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.size(F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda w: w != "")), F.lit(0)).cast("long")


def _place(seed: int) -> Column:
    """A document's place (63 bits) in the seeded order of its source."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text"), 1)


def source_targets(sizes: DataFrame, weights: Sequence[float] = (5, 2, 1), most_copies: int = 3) -> DataFrame:
    """``(source, source_size, target)`` from ``(source, source_size)``, one row per source.

    Sources in code point order, null last, get ``weights`` in turn.  Targets
    share the sum of all sizes by weight; none exceeds ``most_copies`` times
    its source, and what is cut off is shared again by weight.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    # In this order the sources whose target is capped come first.
    by_room = Window.orderBy(F.col("_cap") / F.col("_weight"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    before, onward = by_room.rowsBetween(Window.unboundedPreceding, -1), by_room.rowsBetween(0, Window.unboundedFollowing)
    return (
        sizes
        .withColumn("_weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                                            (F.row_number().over(by_name) - 1) % len(weights) + 1))
        .withColumn("_cap", (most_copies * F.col("source_size")).cast("double"))
        .withColumn("_total", F.sum("source_size").over(everything).cast("double"))
        .withColumn("_level", (F.col("_total") - F.coalesce(F.sum("_cap").over(before), F.lit(0.0)))
                    / F.sum("_weight").over(onward))
        .withColumn("_capped", F.col("_cap") <= F.col("_level") * F.col("_weight"))
        .withColumn("_rest", F.col("_total") - F.sum(F.when(F.col("_capped"), F.col("_cap")).otherwise(0.0)).over(everything))
        .withColumn("_open", F.sum(F.when(~F.col("_capped"), F.col("_weight")).otherwise(0.0)).over(everything))
        .select("source", "source_size", F.when(F.col("_capped"), F.col("_cap"))
                .otherwise(F.col("_rest") * F.col("_weight") / F.col("_open")).alias("target"))
    )


def apportion(targets: DataFrame, blocks: Column | int) -> DataFrame:
    """Add ``quota``: how many of ``blocks`` blocks each source gets by highest quotients target / (2 k - 1).

    Only quotients near the cut are ranked, at most three per source: with n
    sources, the divisor that hands out all blocks lies within n / 2 blocks of
    the proportional one.
    """
    everything = Window.partitionBy()
    shares = (
        targets
        .withColumn("_blocks", (blocks if isinstance(blocks, Column) else F.lit(blocks)).cast("double"))
        .withColumn("_share", F.coalesce(F.try_divide("target", F.sum("target").over(everything)), F.lit(0.0)))
        .withColumn("_slack", F.count(F.lit(1)).over(everything) / 2)
        .withColumn("_sure", F.greatest(F.ceil(F.col("_share") * (F.col("_blocks") - F.col("_slack")) - 0.5), F.lit(0)))
        .withColumn("_most", F.floor(F.col("_share") * (F.col("_blocks") + F.col("_slack")) + 0.5) + 1)
        .withColumn("_left", F.col("_blocks") - F.sum("_sure").over(everything))
    )
    ranked = (
        shares.select("source", "target", "_left", F.explode(F.sequence(F.col("_sure") + 1, F.greatest(
            F.col("_most"), F.col("_sure") + 1))).alias("_k"))
        .withColumn("_rank", F.row_number().over(Window.orderBy(
            (F.col("target") / (2 * F.col("_k") - 1)).desc(), F.col("source").asc_nulls_last(), "_k")))
        .filter((F.col("_rank") <= F.col("_left")) & (F.col("target") > 0))
        .groupBy("source").agg(F.count(F.lit(1)).alias("_won"))
    )
    return (
        shares.alias("s").join(ranked.alias("r"), F.col("s.source").eqNullSafe(F.col("r.source")), "left")
        .select(*[f"s.{c}" for c in targets.columns],
                (F.col("_sure") + F.coalesce("_won", F.lit(0))).cast("long").alias("quota"))
    )


def plan_mix(docs: DataFrame, *, weights: Sequence[float] = (5, 2, 1), most_copies: int = 3, block_words: int = 64,
             shard_words: int = 1 << 30, seed: int = 0) -> DataFrame:
    """One row per source: its size, target, quota and where the last round over its documents stops.

    The mix has as many words as ``docs``, in shards of about ``shard_words``.
    Columns: ``source``, ``source_size``, ``target``, ``quota`` (blocks in the
    mix), ``shards`` (their number), ``rounds`` (complete copies of the source), ``stop`` (place of the
    document where the last round ends; earlier ones are in it whole) and
    ``stop_words`` (words taken of that document).  Rows equal in ``doc_id``
    and ``text`` share one place and split those words.
    """
    places = docs.select("source", word_count(F.col("text")).alias("size"), _place(seed).alias("place")).checkpoint()
    bins = (places.groupBy("source", F.shiftright("place", 47).alias("bin")).agg(F.sum("size").alias("words"))
            .checkpoint())
    targets = source_targets(bins.groupBy("source").agg(F.sum("words").alias("source_size")), weights, most_copies)
    total = Window.partitionBy()
    targets = targets.withColumn("shards", F.greatest(F.ceil(F.sum("source_size").over(total) / shard_words), F.lit(1))).withColumn(
        "_blocks", F.greatest(F.round(F.sum("source_size").over(total) / block_words), F.lit(1)))
    quotas = (
        apportion(targets, F.col("_blocks"))
        .withColumn("_taken", F.least(F.col("quota") * block_words, most_copies * F.col("source_size")))
        .withColumn("rounds", F.coalesce(F.expr("try_divide(_taken - _taken % nullif(source_size, 0), source_size)"),
                                         F.lit(0)).cast("long"))
        .withColumn("_rest", F.coalesce(F.expr("_taken - rounds * source_size"), F.lit(0)).cast("long"))
        .drop("_blocks", "_taken").checkpoint()
    )

    def last(rows: DataFrame, order: str, words: str) -> DataFrame:
        """Of each source, the row in which the rest of its words runs out, and what is left there."""
        so_far = F.sum(words).over(Window.partitionBy("source").orderBy(order)) - F.col(words)
        return rows.withColumn("_left", F.col("_rest") - so_far).filter(
            (F.col("_left") >= 0) & (F.col("_left") < F.col(words)))

    rest = quotas.select(F.col("source").alias("_source"), "_rest")
    stop_bin = last(bins.join(rest, F.col("source").eqNullSafe(F.col("_source"))), "bin", "words").select(
        F.col("source").alias("_source"), "bin", F.col("_left").alias("_rest"))
    stop = last(
        places.withColumn("_bin", F.shiftright("place", 47))
        .join(stop_bin, F.col("source").eqNullSafe(F.col("_source")) & (F.col("_bin") == F.col("bin")))
        .groupBy("source", "place", "_rest").agg(F.sum("size").alias("words"), F.count(F.lit(1)).alias("_rows")),
        "place", "words")
    stop = stop.select(F.col("source").alias("_source"), F.col("place").alias("stop"),
                       F.floor(F.col("_left") / F.col("_rows")).alias("stop_words"))
    return quotas.join(stop, F.col("source").eqNullSafe(F.col("_source")), "left").select(
        "source", "source_size", "target", "quota", "shards", "rounds", "stop", "stop_words").checkpoint()


def shard_quotas(plan: DataFrame) -> DataFrame:
    """``(source, shard, quota)``: how many of a source's blocks each shard gets; shards count from 0."""
    shard, end = F.col("shard"), lambda k: F.floor(F.col("quota") * k / F.col("shards"))
    return plan.withColumn("shard", F.explode(F.sequence(F.lit(0).cast("long"), F.col("shards") - 1))).select(
        "source", "shard", (end(shard + 1) - end(shard)).alias("quota"))


def words_taken(docs: DataFrame, plan: DataFrame, *, seed: int = 0) -> DataFrame:
    """Every document with a struct ``mix``: its ``size``, ``source_size``, ``target``, words ``taken`` and place in the mix.

    ``taken`` counts repeats.  An existing column ``mix`` is replaced.  Null
    and empty texts have size 0 and none taken.
    """
    small = plan.count() <= BROADCAST_SOURCES
    plan = plan.select(F.struct("*").alias("_plan"))
    rows = docs.drop("mix").withColumn("_size", word_count(F.col("text"))).withColumn("_at", _place(seed))
    taken = F.col("_plan.rounds") * F.col("_size") + F.when(F.col("_at") < F.col("_plan.stop"), F.col("_size")).when(
        F.col("_at") == F.col("_plan.stop"), F.least("_plan.stop_words", "_size")).otherwise(0)
    # Words of the source in the mix: whole rounds, and the share of its order that the last one reads.
    planned = F.col("_plan.source_size") * (F.col("_plan.rounds") + F.coalesce(F.col("_plan.stop") / float(1 << 63), F.lit(0.0)))
    return (
        rows.join(F.broadcast(plan) if small else plan, F.col("source").eqNullSafe(F.col("_plan.source")))
        .withColumn("mix", F.struct(F.col("_size").alias("size"), F.col("_plan.source_size").alias("source_size"),
                                    F.col("_plan.target").alias("target"), taken.alias("taken"), F.col("_plan.shards").alias("shards"),
                                    (F.col("_at") / float(1 << 63)).alias("place"), planned.alias("planned")))
        .drop("_plan", "_size", "_at")
    )


def mixed_documents(docs: DataFrame, plan: DataFrame, *, seed: int = 0, shards: bool = False) -> DataFrame:
    """The mix itself, with the columns of ``docs``: a row per copy of a document.

    With ``shards``, a column ``shard`` is added: a source's copies follow its
    seeded order from shard to shard, so that each gets about its quota, to
    within the chance of that order and whole documents.

    Of each source one document at most is cut: its first words, joined by
    spaces, complete the quota.  Documents without words are left out.
    """
    words = F.filter(F.split("text", r"[\x20\x09-\x0D]+"), lambda w: w != "")
    rows = words_taken(docs.select(F.struct("*").alias("_row"), "doc_id", "text", "source"), plan, seed=seed)
    copies = rows.filter("mix.taken > 0").withColumn("_copy", F.explode(F.sequence(
        F.lit(1), F.ceil(F.col("mix.taken") / F.col("mix.size")))))
    left = F.col("mix.taken") - (F.col("_copy") - 1) * F.col("mix.size")
    cut = F.when(left < F.col("mix.size"), F.array_join(F.slice(words, 1, left.cast("int")), " ")).otherwise(F.col("text"))
    read = (F.col("_copy") - 1 + F.col("mix.place")) * F.col("mix.source_size") / F.col("mix.planned")
    shard = F.least(F.floor(read * F.col("mix.shards")), F.col("mix.shards") - 1).alias("shard")
    return copies.select(F.col("_row").withField("text", cut).alias("_row"), shard).select("_row.*", *["shard"] * shards)
