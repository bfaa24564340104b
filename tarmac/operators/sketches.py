"""Estimated counts: mergeable sketches where they save work, exact counts where they do not.

* Distinct identifiers per country: one HyperLogLog sketch per airport
  reference (built map-side), merged per country with ``hll_union_agg``.  Only
  one small binary sketch per airport crosses the join, never the runways.
* Frequent identifiers: plain partial-aggregate counts, which no number of
  distinct identifiers can distort.
* Airports per country: a plain partial-aggregate count.  Counting a key
  costs one scan, which is also what any sketch or sample would cost in Spark
  (a row sample still reads every file), so the estimate is the exact count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.functions.positions import take_ordered
from tarmac.operators.aggregates import airport_counts

# HyperLogLog ignores empty strings, so every value gets a one-character prefix
# (an injective mapping that keeps "" as its own value).
_HLL_PREFIX = "v"


def approx_distinct_idents(countries: DataFrame, airports: DataFrame, runways: DataFrame,
                           lg_config_k: int = 14) -> DataFrame:
    """``(code, name, n_idents_est)`` for countries with at least one runway."""
    per_airport = runways.groupBy(F.col("airport_ref").alias("id")).agg(
        F.hll_sketch_agg(F.concat(F.lit(_HLL_PREFIX), F.col("le_ident")), lg_config_k).alias("sk"))
    a = airports.select("id", F.col("iso_country").alias("code")).distinct()
    per_code = per_airport.join(a, "id").groupBy("code").agg(F.hll_union_agg("sk").alias("sk"))
    keys = countries.select("code", "name").distinct()
    return keys.join(per_code, "code").select(
        "code", "name", F.hll_sketch_estimate("sk").cast("double").alias("n_idents_est"))


def approx_top_idents(runways: DataFrame, k: int = 10) -> DataFrame:
    """``(pos, le_ident, n_runways_est)``: the k most frequent identifiers.

    The counts are exact: partial aggregation shrinks the rows of a task to
    its distinct identifiers, and no limit on those can push a frequent one out.
    """
    counts = runways.groupBy("le_ident").agg(F.count(F.lit(1)).cast("double").alias("n_runways_est"))
    return take_ordered(counts, [F.desc("n_runways_est"), F.desc("le_ident")], k).select(
        "pos", "le_ident", "n_runways_est")


def approx_airport_counts(countries: DataFrame, airports: DataFrame) -> DataFrame:
    """``(code, name, n_airports_est)`` for every distinct country."""
    return airport_counts(countries, airports).select(
        "code", "name", F.col("n_airports").cast("double").alias("n_airports_est"))
