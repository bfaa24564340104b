"""The nearest airport with scheduled service, over the whole globe.

Positions are points on a sphere of radius 1, in a grid of cubes.  A position
meets the candidates in its own cube and the 26 around it.  What is found
within one cube's edge is the nearest of all, since everything that near lies
in those cubes.  Positions without it go on to cubes four times as large, the
last of which cover the sphere.  The first cubes are the largest of which none
holds many candidates.

Only candidates are copied to the cubes around them, never the far more
numerous airports, and each cube's distances are computed where its rows meet.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.functions.keys import present
from tarmac.functions.numbers import decimal_number
from tarmac.session import fresh_dir

EARTH_RADIUS_KM = 6371.0088
#: The edge of the largest cubes, as a part of the radius, and of the smallest: a few millimetres.
DIAMETER, SMALLEST = 2.0, 1e-9
#: Candidates in the first cubes, at most.
CROWD = 200
#: Cubes that hold more positions or candidates than this are dealt out in parts.
BLOCK = 50_000
#: Distances held at once.
DISTANCES = 1_000_000
AXES = ("x", "y", "z")


def _degrees(name: str, limit: int) -> Column:
    number = decimal_number(name)
    return F.when(F.abs(number) <= limit, number)


def on_sphere() -> list[Column]:
    """``x``, ``y`` and ``z`` of a row's position on a sphere of radius 1; all null unless both degrees are within range."""
    lat, lon = F.radians(_degrees("latitude_deg", 90)), F.radians(_degrees("longitude_deg", 180))
    return [F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.when(lon.isNotNull(), F.sin(lat))]


def _cell(axis: str, edge: float) -> Column:
    return F.floor(F.col(axis) / edge)


def _on_surface(edge: float) -> Column:
    """Whether the sphere runs through the cube ``cx``, ``cy``, ``cz``; no other can hold a position."""
    ends = [(F.col(f"c{a}") * edge, (F.col(f"c{a}") + 1) * edge) for a in AXES]
    nearest = sum(F.greatest(low, -high, F.lit(0.0)) ** 2 for low, high in ends)
    farthest = sum(F.greatest(-low, high) ** 2 for low, high in ends)
    return (nearest <= 1 + 1e-9) & (farthest >= 1 - 1e-9)


def _most(places: DataFrame, edge: float) -> int:
    """The number of places in the fullest cube."""
    return places.groupBy(*[_cell(a, edge) for a in AXES]).count().agg(F.max("count")).first()[0] or 0


def _edges(candidates: DataFrame) -> list[float]:
    """The sizes of cubes, from the largest that hold at most ``CROWD`` candidates each."""
    edges = [DIAMETER]
    while edges[0] > SMALLEST and _most(candidates, edges[0]) > CROWD:
        edges[0] /= 2
    while edges[-1] < DIAMETER:
        edges.append(min(4 * edges[-1], DIAMETER))
    return edges


def _two_nearest(places: pa.Table, candidates: pa.Table) -> pa.Table:
    """Each place with its nearest candidate and the nearest that has another id than that one."""
    n, m = len(places), len(candidates)
    chords, ids = np.full((2, n), np.inf), np.full((2, n), None, object)
    if n and m:  # a side without rows has no columns either
        low, high = (candidates[c].to_numpy() for c in ("low_id", "high_id"))
        codes = candidates["low_id"].combine_chunks().dictionary_encode().indices.to_numpy()
        alone = low == high
        at, to = ([table[a].to_numpy() for a in AXES] for table in (places, candidates))
        step = max(1, DISTANCES // m)
        for start in range(0, n, step):
            rows = slice(start, start + step)
            squares = sum((p[rows, None] - c) ** 2 for p, c in zip(at, to))
            best = squares.argmin(axis=1)
            chords[0, rows], ids[0, rows] = np.sqrt(squares.min(axis=1)), low[best]
            squares[alone & (codes == codes[best][:, None])] = np.inf
            other = squares.argmin(axis=1)
            chords[1, rows] = np.sqrt(squares.min(axis=1))
            ids[1, rows] = np.where(codes[other] == codes[best], high[other], low[other])
    return pa.table([*[places[a] if n else pa.array([], pa.float64()) for a in AXES], pa.array(chords[0]), pa.array(ids[0], pa.string()),
                     pa.array(chords[1]), pa.array(ids[1], pa.string())], [*AXES, "chord", "id", "next_chord", "next_id"])


def _nearest_within(places: DataFrame, candidates: DataFrame, edge: float) -> DataFrame:
    """``places`` with ``near``: the nearest candidates of the cubes around them, with two ids if there are as many."""
    n, m = (_most(table, edge) // BLOCK + 1 for table in (places, candidates))

    def dealt(table: DataFrame, own: str, parts: int, other: str, others: int) -> DataFrame:
        """The rows in parts, each of which meets every part of the other table."""
        return table.withColumn(own, F.pmod(F.xxhash64(*AXES), F.lit(parts))).withColumn(
            other, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(others - 1).cast("long"))))

    own = dealt(places, "p", n, "c", m).select("*", *[_cell(a, edge).alias(f"c{a}") for a in AXES])
    around = dealt(candidates, "c", m, "p", n)
    for axis in AXES:
        around = around.withColumn(f"c{axis}", F.explode(F.array(*[_cell(axis, edge) + step for step in (-1, 0, 1)])))
    around = around.filter(_on_surface(edge))
    key = [*[f"c{a}" for a in AXES], "p", "c"]
    met = own.groupBy(*key).cogroup(around.groupBy(*key)).applyInArrow(
        _two_nearest, "x double, y double, z double, chord double, id string, next_chord double, next_id string")
    near = F.array(F.struct("chord", "id"), F.struct(F.col("next_chord").alias("chord"), F.col("next_id").alias("id")))
    met = met.select(*AXES, F.filter(near, lambda c: c["chord"] < float("inf")).alias("near"))
    return met if m == 1 else met.groupBy(*AXES).agg(F.array_sort(F.flatten(F.collect_list("near"))).alias("near"))


def _nearest_other(own_id: Column) -> Column:
    """The first of ``near`` with another id."""
    return F.get(F.filter("near", lambda c: c["id"] != own_id), F.lit(0))


def nearest_scheduled_airport(airports: DataFrame) -> DataFrame:
    """``(id, latitude_deg, longitude_deg, nearest_id, distance_km)`` for every valid airport.

    Candidates have another id, a position and ``scheduled_service`` equal to
    ``yes``.  The nearest one is null for airports without a position (two
    decimal numbers within range) or if there is no candidate.  Each position
    is searched once, for the nearest candidates of two ids, as one of them is
    another than the airport's own; of the candidates at one position two ids
    are enough for the same reason.
    """
    spark, folder = airports.sparkSession, fresh_dir(airports.sparkSession, "nearest")

    def kept(rows: DataFrame, name: str) -> DataFrame:
        """The rows read back from a file, which takes less room than a checkpoint."""
        rows.write.parquet(f"{folder}/{name}")
        return spark.read.schema(rows.schema).parquet(f"{folder}/{name}")

    # Positions are read from their text once, as that takes longer than the search.
    valid = kept(airports.filter(present("id") & present("iso_country")).select(
        "id", "latitude_deg", "longitude_deg", *[c.alias(a) for a, c in zip(AXES, on_sphere())],
        F.col("scheduled_service").eqNullSafe("yes").alias("scheduled"),
    ).groupBy("id", "latitude_deg", "longitude_deg", *AXES).agg(F.max("scheduled").alias("scheduled")), "airports")
    placed = valid.filter("x IS NOT NULL AND z IS NOT NULL")
    candidates = kept(placed.filter("scheduled").groupBy(*AXES).agg(
        F.min("id").alias("low_id"), F.max("id").alias("high_id")), "candidates")
    left, found = kept(placed.select(*AXES).distinct(), "places"), []
    for edge in _edges(candidates):
        met = kept(_nearest_within(left, candidates, edge), f"near-{len(found)}")
        # In the last round every candidate was met, also one whose distance rounding puts beyond the diameter.
        sure = F.lit(True) if edge == DIAMETER else F.coalesce(_nearest_other(F.col("near")[0]["id"])["chord"] <= edge, F.lit(False))
        found.append(met.filter(sure))
        left = met.filter(~sure).select(*AXES)
        if left.isEmpty():
            break
    nearest = reduce(DataFrame.unionByName, found)
    half = F.col("best.chord") / 2
    distance = 2 * EARTH_RADIUS_KM * F.asin(F.when(half > 1, 1.0).otherwise(half))  # rounding may exceed 1
    return valid.join(nearest, [*AXES], "left").withColumn(
        "best", _nearest_other(F.col("id"))).select(
        "id", "latitude_deg", "longitude_deg", F.col("best.id").alias("nearest_id"), distance.alias("distance_km"))
