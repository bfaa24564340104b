"""Groups of airport ids that describe the same airport.

Two ids are linked when rows with them share a non-empty ``ident``, a
non-empty ``gps_code``, or a non-empty ``iata_code`` together with the same
``iso_country``.  Groups are the connected components of those links.

No pairs are ever emitted: each shared value links its ids to the smallest id
holding it (a star, found with a partial ``min`` aggregate), so a value shared
by a third of all rows yields one edge per id, not a quadratic number.
Components are then found by alternating star steps, which turn every component
into a star around its smallest node in a number of rounds that grows with the
logarithm of the chain lengths.  Every round's edges are checkpointed to the
shared checkpoint folder, so lineage stays short and a lost executor costs at
most one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.session import fresh_dir
from tarmac.sources.loaders import keys_present


def link_edges(airports: DataFrame) -> DataFrame:
    """``(src, dst)``: each id linked to the smallest id sharing one of its values, and that one to itself."""
    values = F.array(
        F.when(F.col("ident") != "", F.concat(F.lit("i:"), F.col("ident"))),
        F.when(F.col("gps_code") != "", F.concat(F.lit("g:"), F.col("gps_code"))),
        F.when(F.col("iata_code") != "", F.concat(F.lit("a:"), F.to_json(F.array("iata_code", "iso_country")))))
    kv = airports.filter(keys_present("airports")).select("id", F.explode(F.array_compact(values)).alias("k"))
    shared = kv.groupBy("k").agg(F.min("id").alias("root"), F.max("id").alias("last")).filter("root != last")
    return kv.join(shared, "k").select(F.col("id").alias("src"), F.col("root").alias("dst"))


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, label)``: the smallest node of each component, for nodes with an edge.

    A large-star step links each node's larger neighbours to its smallest
    neighbour, a small-star step links its smaller ones there.  Both keep the
    components and pull nodes towards their smallest member; the steps
    alternate until no edge changes.
    """
    edges = edges.filter(F.col("src") != F.col("dst")).select(
        F.greatest("src", "dst").alias("a"), F.least("src", "dst").alias("b")).distinct().checkpoint()
    seen = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.join(least, "a").filter(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("m").alias("b"))
        large = large.filter(F.col("a") != F.col("b")).distinct()
        root = large.groupBy("a").agg(F.min("b").alias("m"))
        edges = large.join(root, "a").select(F.explode(F.array(
            F.struct(F.col("a"), F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b"))
        )).alias("e")).select("e.*").filter(F.col("a") != F.col("b")).distinct().checkpoint()
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            break
        seen = state
    return edges.select(F.col("a").alias("node"), F.col("b").alias("label")).unionByName(
        edges.select(F.col("b").alias("node"), F.col("b").alias("label")).distinct())


def airport_duplicate_groups(airports: DataFrame) -> DataFrame:
    """``(id, group_id, group_size)`` for ids in a group of two or more.

    Each id joins the smallest id it is linked to.  Its further links then hold
    between those few smallest ids, and only they take part in the rounds.
    """
    spark = airports.sparkSession
    linked = link_edges(airports).groupBy("src").agg(F.collect_set("dst").alias("roots")).select(
        F.col("src").alias("id"), F.array_min("roots").alias("root"), "roots")
    path = fresh_dir(spark, "linked-airports")
    linked.write.parquet(path)
    linked = spark.read.schema(linked.schema).parquet(path)
    labels = connected_components(linked.select(F.explode("roots").alias("src"), F.col("root").alias("dst")))
    grouped = linked.select("id", "root").join(labels, F.col("root") == F.col("node"), "left").select(
        "id", F.coalesce("label", "root").alias("group_id"))
    sizes = grouped.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_size"))
    return grouped.join(sizes, "group_id").select("id", "group_id", F.col("group_size").cast("bigint"))
