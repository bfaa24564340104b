"""The fewest legs of limited length from one airport to every other.

The search goes outwards from the start: each round finds what lies within one
leg of what the round before reached.  Positions are points on a sphere of
radius 1, in a tree of cubes.  The cubes called blocks are so small that one leg
joins any two positions within: once a round reaches a part of a block, the next
reaches the rest.  So a block is searched only until it is first reached, and
starts others in that round and the next; no round touches all positions.

Pairs of cubes are followed from coarse to fine only while the boxes that their
positions span leave it open whether a leg joins them.  So dense regions never
compare all their airports.
"""

from __future__ import annotations

from math import pi, sin

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.functions.keys import present
from tarmac.operators.nearest import AXES, EARTH_RADIUS_KM, on_sphere
from tarmac.session import fresh_dir

#: Positions in the finest cubes, at most.
CROWD = 64
#: Parts that an edge is cut in from one size of cube to the next.
PARTS = 4
#: Decimals of positions, which keep them to a tenth of a millimetre, and what a leg may be longer for it (as an angle).
_DECIMALS, _SLACK = 11, 5e-11
_POSITION = "x double, y double, z double"
_REACHED = "t struct<x: long, y: long, z: long>, whole boolean, legs long"


def _cube(edge: float) -> Column:
    return F.struct(*[F.floor(F.col(a) / edge).alias(a) for a in AXES])


def _edges(places: DataFrame, edge: float) -> list[float]:
    """The sizes of cubes: ``edge``, blocks, and on down to one of which each holds at most ``CROWD`` places."""
    edges = [edge, edge / PARTS]
    while (places.groupBy(_cube(edges[-1])).count().agg(F.max("count")).first()[0] or 0) > CROWD:
        edges.append(edges[-1] / PARTS)
    return edges


def _boxes(places: DataFrame, level: int, edges: list[float], side: str) -> DataFrame:
    """The cubes of a level that hold ``places`` (after the last level the places themselves), with what they span."""
    above = _cube(edges[level - 1]).alias(f"{side}_above")
    if level == len(edges):
        return places.select(F.struct(*AXES).alias(side), above)
    return places.groupBy(_cube(edges[level]).alias(side), above).agg(F.struct(
        *[F.min(a).alias(f"low_{a}") for a in AXES], *[F.max(a).alias(f"high_{a}") for a in AXES]).alias(f"{side}_box"))


def _spanned(boxes: DataFrame, side: str) -> Column:
    """What a row's cube spans, or the place that it is."""
    if f"{side}_box" in boxes.columns:
        return F.col(f"{side}_box")
    return F.struct(*[F.col(side)[a].alias(f"{end}_{a}") for end in ("low", "high") for a in AXES])


def _near(t: Column, f: Column, chord: float) -> Column:
    """Whether a leg may join two boxes."""
    return sum(F.greatest(t[f"low_{a}"] - f[f"high_{a}"], f[f"low_{a}"] - t[f"high_{a}"], F.lit(0.0)) ** 2 for a in AXES) <= chord ** 2


def _within(t: Column, f: Column, chord: float) -> Column:
    """Whether a leg joins any two positions of two boxes."""
    return sum(F.greatest(t[f"high_{a}"] - f[f"low_{a}"], f[f"high_{a}"] - t[f"low_{a}"]) ** 2 for a in AXES) <= chord ** 2


def _judged(met: DataFrame, chord: float) -> DataFrame:
    """``(t, hit, open)``: cubes wholly within one leg of any start cube, or the start cubes that leave it open."""
    t, f = _spanned(met, "t"), _spanned(met, "f")
    return (
        met.filter(F.col("hit") | _near(t, f, chord))
        # The cubes around one are few, whatever they hold.
        .groupBy("t").agg(F.bool_or(F.col("hit") | F.coalesce(_within(t, f, chord), F.lit(False))).alias("hit"),
                          F.collect_list(F.struct("f", f.alias("box"))).alias("open"))
    )


def _near_blocks(starts: DataFrame, blocks: DataFrame, chord: float) -> DataFrame:
    """The blocks that a leg may join to any of the blocks ``starts``, as ``_judged``."""
    around = F.array(*[F.struct(*[(F.col(f"f_above.{a}") + step).alias(a) for a, step in zip(AXES, (i, j, k))])
                       for i in (-1, 0, 1) for j in (-1, 0, 1) for k in (-1, 0, 1)])
    return _judged(starts.withColumn("t_above", F.explode(around)).join(blocks, "t_above").withColumn("hit", F.lit(False)), chord)


def _within_one_leg(judged: DataFrame, starts: DataFrame, others: DataFrame, edges: list[float], chord: float) -> DataFrame:
    """The positions (``x``, ``y``, ``z``) of ``others`` that a leg joins to any of ``starts``, from their blocks on."""
    for level in range(2, len(edges) + 1):
        parts = judged.withColumnRenamed("t", "t_above").join(_boxes(others, level, edges, "t"), "t_above")
        box = _spanned(parts, "t")
        parts = parts.withColumn("hit", F.col("hit") | F.exists("open", lambda f: _within(box, f["box"], chord)))
        left = F.transform(F.filter("open", lambda f: _near(box, f["box"], chord)), lambda f: f["f"])
        # A cube that was reached needs no partner; the name of the one above spreads such rows.
        pairs = parts.withColumn("f_above", F.explode(F.when(F.col("hit"), F.array("t_above")).otherwise(left))).drop("t_above", "open")
        judged = _judged(pairs.join(_boxes(starts, level, edges, "f"), "f_above", "left"), chord)
    return judged.filter("hit").select("t.*")


def reachable_airports(airports: DataFrame, max_leg_km: float = 1000.0, start_id: str | None = None) -> DataFrame:
    """``(id, latitude_deg, longitude_deg, legs)``: the fewest legs of at most ``max_leg_km`` from ``start_id``.

    Airports take part that have an id, a country, a position (two decimal
    numbers within range) and a type other than ``closed``.  Without a
    ``start_id`` the search starts at the smallest id with scheduled service.
    ``legs`` is 0 for every position of that id and null where no chain of
    legs leads, or if there is no start.  Another airport at the same position
    is one leg away.
    """
    usable = airports.filter(present("id") & present("iso_country") & ~F.col("type").eqNullSafe("closed")).select(
        "id", "latitude_deg", "longitude_deg", "scheduled_service",
        *[F.round(c, _DECIMALS).alias(a) for a, c in zip(AXES, on_sphere())]).filter("x IS NOT NULL")
    if start_id is None:
        start_id = usable.filter("scheduled_service = 'yes'").agg(F.min("id")).first()[0]
    rows = usable.select("id", "latitude_deg", "longitude_deg", *AXES).distinct().checkpoint()
    is_start = F.coalesce(F.col("id") == F.lit(start_id).cast("string"), F.lit(False))
    angle = max(max_leg_km, 0.0) / EARTH_RADIUS_KM + _SLACK
    chord = 2 * sin(angle / 2) if angle < pi else 2.1  # beyond half the way round, everything is near
    spark = airports.sparkSession
    folder = fresh_dir(spark, "reachable")

    def kept(name: str, table: DataFrame) -> DataFrame:
        """The table read back from a file, so that joins are planned by its true size."""
        table.write.parquet(f"{folder}/{name}")
        return spark.read.schema(table.schema).parquet(f"{folder}/{name}")

    places = kept("places", rows.select(*AXES).distinct())
    # Slightly longer edges, so that rounding never puts two near places more than one cube apart.
    edges = _edges(places, chord * 1.001)
    block = _cube(edges[1])
    blocks = kept("blocks", _boxes(places, 1, edges, "t"))

    def reached(legs: int, found: DataFrame, whole: DataFrame) -> DataFrame:
        """The blocks that a round reached first: those of the positions found, and whole ones."""
        new = found.select(block.alias("t")).distinct().withColumn("whole", F.lit(False)).unionByName(
            whole.select("t", F.lit(True).alias("whole")))
        return kept(f"reached/legs={legs}", new)

    def within(table: DataFrame, cubes: DataFrame) -> DataFrame:
        return table.join(cubes.select(F.col("t").alias("_block")), block == F.col("_block"), "left_semi")

    legs, before = 0, None
    found = kept("found/legs=0", rows.filter(is_start).select(*AXES).distinct())
    last = reached(0, found, blocks.limit(0))
    while last.limit(1).count() or (before is not None and before.limit(1).count()):
        # Positions found a round ago in blocks that start now as a whole lead to nothing new.
        whole = last.filter("whole") if before is None else last.filter("whole").unionByName(before.filter("NOT whole"))
        starts = _boxes(found, 1, edges, "f").unionByName(blocks.join(whole, "t", "left_semi").select(
            F.col("t").alias("f"), F.col("t_above").alias("f_above"), F.col("t_box").alias("f_box")))
        known = spark.read.schema(_REACHED).parquet(f"{folder}/reached")
        near = kept(f"near-{legs}", _near_blocks(starts, blocks, chord).join(known, "t", "left_anti"))
        open_ = near.filter("NOT hit")
        partners = open_.select(F.explode("open.f").alias("t")).distinct()
        found = kept(f"found/legs={legs + 1}", _within_one_leg(
            open_, found.unionByName(within(places, whole.join(partners, "t", "left_semi"))), within(places, open_), edges, chord))
        legs += 1
        before, last = last, reached(legs, found, near.filter("hit"))
    first = spark.read.schema(_REACHED).parquet(f"{folder}/reached").select(F.col("t").alias("_block"), "whole", "legs")
    exact = spark.read.schema(_POSITION).parquet(f"{folder}/found").select(*AXES, F.lit(True).alias("found"))
    return rows.join(first, block == F.col("_block"), "left").join(exact, [*AXES], "left").withColumn(
        "legs", F.when(F.col("whole") | F.col("found"), F.col("legs")).otherwise(F.col("legs") + 1)).select(
        "id", "latitude_deg", "longitude_deg", F.when(is_start, 0).otherwise(F.greatest("legs", F.when(
            F.col("legs").isNotNull(), 1))).cast("long").alias("legs"))
