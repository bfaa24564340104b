"""A Merkle manifest of a dataset: one digest that proves every row.

Rows are the leaves of a tree per group.  Each run of ``ARITY`` nodes becomes
the digest of their digests until one is left, and the groups' last nodes form
a tree of their own, whose last node stands for the dataset.  A row's proof
holds the digests beside its path; with them anyone can recompute the root
from the row alone.

Trees are rolled up in blocks of ``ARITY ** LEVELS`` nodes.  A node's rank,
written in base ``ARITY``, names its place: grouping away the last digit nests
the runs as structs below their parent, and so on until a block is one row.
Only the digests of blocks go on to the next round.  Proofs come from
unfolding these rows again, from the root down, so neither a hot group nor a
large dataset ever meets in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.functions.positions import with_position

ARITY, LEVELS = 3, 7
#: A table of groups up to this many rows is sent to every executor; a longer one is joined by shuffling.
BROADCAST_GROUPS = 100_000


def digest_of(*inputs: Column) -> Column:
    """Digest of a row's values: ``-`` for a null, otherwise its length in bytes, a colon and the value."""
    texts = [value.cast("string") for value in inputs]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def _joined(digests: Column) -> Column:
    return F.array_join(digests, "")


def _parent(kids: Column, runs: Column) -> Column:
    """The node above ``kids``; a tree that is down to one node already (not ``runs``) keeps it."""
    digests = F.transform(kids, lambda kid: kid["digest"])
    return F.when(runs, F.sha2(_joined(digests), 256)).otherwise(digests[0])


def _roll_up(nodes: DataFrame) -> DataFrame:
    """``(tree, size, block, node)``: a row per block of ``nodes`` (``tree``, ``size``, ``rank``, ``node``).

    ``size`` counts the tree's nodes.  A node is a struct with its ``digest``.
    """
    digits = [f"digit_{level}" for level in range(LEVELS)]
    rows = nodes.select("tree", "size", F.floor(F.col("rank") / ARITY ** LEVELS).alias("block"), "node", *[
        (F.floor(F.col("rank") / ARITY ** level) % ARITY).alias(d) for level, d in enumerate(digits)])
    # All groups below lie within one block, so this exchange serves them all.
    rows = rows.repartition("tree", "block")
    for level, digit in enumerate(digits):
        rows = (
            rows.groupBy("tree", "size", "block", *digits[level + 1:])
            .agg(F.array_sort(F.collect_list(F.struct(digit, "node.*"))).alias("kids"))  # at most ARITY
            .withColumn("node", F.struct(_parent(F.col("kids"), F.col("size") > ARITY ** level).alias("digest"), "kids"))
            .drop("kids")
        )
    return rows


def _build(nodes: DataFrame, largest: int) -> list[DataFrame]:
    """The blocks of every round, from the leaves up; those of the last one hold a whole tree each."""
    rounds = []
    while not rounds or largest > 1:
        rounds.append(_roll_up(nodes).checkpoint())
        largest = -(-largest // ARITY ** LEVELS)
        nodes = rounds[-1].select(
            "tree", F.ceil(F.col("size") / ARITY ** LEVELS).alias("size"), F.col("block").alias("rank"),
            F.struct("node.digest").alias("node"))
    return rounds


def _one_level_down(runs: Column):
    """For a found node, its children with the steps from each to the block's node."""
    def kids_of(parent: Column) -> Column:
        digests = F.transform(parent["node"]["kids"], lambda kid: kid["digest"])

        def found(kid: Column, i: Column) -> Column:
            step = F.struct(_joined(F.slice(digests, F.lit(1), i)).alias("before"),
                            _joined(F.slice(digests, i + 2, F.lit(ARITY))).alias("after"))
            steps = F.when(runs, F.concat(F.array(step), parent["steps"])).otherwise(parent["steps"])
            return F.struct(kid.alias("node"), steps.alias("steps"), (parent["rank"] * ARITY + i).alias("rank"))
        return F.transform(parent["node"]["kids"], found)
    return kids_of


def _unfold(blocks: DataFrame, above: DataFrame) -> DataFrame:
    """A row per node of the blocks: ``tree``, ``rank``, ``node`` and ``up``, the way from it to the root.

    ``above`` has one row for each block (``tree``, ``block``, ``up``).  ``up``
    is a struct whose ``steps`` hold, for each run on the way, the digests
    ``before`` and ``after`` the node's own.
    """
    paths = (
        blocks.unionByName(above, allowMissingColumns=True).groupBy("tree", "block")
        .agg(*[F.first(c, ignorenulls=True).alias(c) for c in ("size", "node", "up")])
        .select("tree", "size", "block", "up", F.array(F.struct("node", F.array().cast(
            "array<struct<before: string, after: string>>").alias("steps"), F.col("block").alias("rank"))).alias("found"))
    )
    for level in reversed(range(LEVELS)):
        paths = paths.withColumn("found", F.flatten(F.transform("found", _one_level_down(F.col("size") > ARITY ** level))))
    return paths.select("tree", "up", F.explode("found").alias("f")).select(
        "tree", "f.rank", "f.node",
        F.col("up").withField("steps", F.concat("f.steps", "up.steps")).alias("up"))


def _proved(rounds: list[DataFrame], above: DataFrame) -> DataFrame:
    """``(tree, rank, node, up)`` for every leaf, from the way between the last nodes and the root (``tree``, ``up``)."""
    above = above.withColumn("block", F.lit(0).cast("long"))
    for blocks in reversed(rounds[1:]):
        above = _unfold(blocks, above).select("tree", F.col("rank").alias("block"), "up")
    return _unfold(rounds[0], above)


def prove(leaves: DataFrame, group: str, *order: str) -> DataFrame:
    """The rows of ``leaves`` with ``subroot``, ``root`` and ``steps``, the proof of each row.

    ``leaves`` has a ``leaf`` digest per row.  Within each value of ``group``
    rows stand by ``order``, then by ``leaf``; groups stand by their UTF-8 bytes,
    null first.  Columns must be sortable, so maps are not allowed; names may
    be any.  Rows that repeat are leaves of their own.  An empty table gives no
    rows.  ``steps`` lists, from the leaf to the root, the digests ``before``
    and ``after`` each node (joined, empty if none).
    """
    rows = leaves.select(F.col(group).alias("tree"), F.struct("*").alias("row")).checkpoint()
    ranked = with_position(rows, [F.col("tree"), *[F.col(f"row.{c}") for c in (*order, "leaf")]], "at")
    groups = with_position(ranked.groupBy("tree").agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("size")),
                           [F.col("tree")], "place").checkpoint()
    number, largest = groups.agg(F.count(F.lit(1)), F.coalesce(F.max("size"), F.lit(0))).first()
    named = groups.select(F.col("tree").alias("name"), "first", "size")
    nodes = ranked.join(F.broadcast(named) if number <= BROADCAST_GROUPS else named, F.col("tree").eqNullSafe(F.col("name"))).select(
        "tree", "size", (F.col("at") - F.col("first")).alias("rank"), F.struct(F.col("row.leaf").alias("digest"), "row").alias("node"))
    rounds = _build(nodes, largest)
    subroots = rounds[-1].select(F.col("tree").alias("name"), "node.digest").join(groups.select(
        F.col("tree").alias("of"), "place"), F.col("name").eqNullSafe(F.col("of")))
    tops = _build(subroots.select(
        F.lit(0).alias("tree"), F.lit(number).cast("long").alias("size"), (F.col("place") - 1).alias("rank"),
        F.struct("digest", "name").alias("node")), number)
    none = F.array().cast("array<struct<before: string, after: string>>")
    root = tops[-1].select("tree", F.struct(F.col("node.digest").alias("root"), none.alias("steps")).alias("up"))
    above = _proved(tops, root).select(F.col("node.name").alias("tree"), F.struct(
        F.col("node.digest").alias("subroot"), "up.root", "up.steps").alias("up"))
    return _proved(rounds, above).select("node.row.*", "up.subroot", "up.root", "up.steps")


def siblings(steps: Column) -> Column:
    """All digests of a proof, joined from the leaf's run to the root's."""
    return _joined(F.transform(steps, lambda step: F.concat(step["before"], step["after"])))


def fold(leaf: Column, steps: Column) -> Column:
    """The root that a leaf and its proof lead to; equal to the dataset's root if neither was changed."""
    return F.aggregate(steps, leaf, lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256))
