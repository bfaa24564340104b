"""The drill-down report: airports, runways and runway lengths from the whole world down to regions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.functions.keys import present
from tarmac.functions.numbers import decimal_number

PLACES = ("continent", "iso_country", "iso_region")
#: Size of a quantile sketch: ranks are off by 0.3% at most, nearly always.
SKETCH = 1200


def regional_report(airports: DataFrame, runways: DataFrame) -> DataFrame:
    """``(level, continent, iso_country, iso_region, n_airports, n_runways, length_q1, length_median, length_q3)``.

    Level 0 is the world, 1 a continent, 2 a country, 3 a region.  Repeated
    airports and runways multiply.  Lengths that are no finite numbers are left
    out of the quartiles, which are null without any.

    Runways are summarised per region while they are read; the levels above
    add up counts and merge the regions' sketches, so they never see a runway.
    """
    valid = airports.filter(present("id") & present("iso_country")).select("id", *PLACES)
    lengths = runways.filter(present("id") & present("airport_ref")).select(
        F.col("airport_ref").alias("id"), decimal_number("length_ft").alias("length"))
    regions = valid.groupBy(*PLACES).agg(F.count(F.lit(1)).alias("n_airports")).unionByName(
        valid.join(lengths, "id").groupBy(*PLACES).agg(
            F.count(F.lit(1)).alias("n_runways"), F.count("length").alias("n_lengths"),
            F.kll_sketch_agg_double("length", F.lit(SKETCH)).alias("sketch")), allowMissingColumns=True)
    levels = regions.rollup(*PLACES).agg(
        (3 - F.bit_count(F.grouping_id())).cast("bigint").alias("level"),
        *[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in ("n_airports", "n_runways", "n_lengths")],
        F.kll_merge_agg_double("sketch", F.lit(SKETCH)).alias("sketch"))
    quartiles = [F.when(F.col("n_lengths") > 0, F.kll_sketch_get_quantile_double("sketch", F.lit(p))).alias(name)
                 for p, name in ((0.25, "length_q1"), (0.5, "length_median"), (0.75, "length_q3"))]
    return levels.select("level", *PLACES, "n_airports", "n_runways", *quartiles)
