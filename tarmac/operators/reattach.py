"""Parents for orphans: which country or airport a mistyped key was meant to name."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.functions.keys import present

#: Per table: the key that names a parent, and the column that hints at it.
KEYS = {"airports": ("iso_country", "iso_region"), "runways": ("airport_ref", "airport_ident")}


def folded_key(key: Column) -> Column:
    """A key without surrounding quotes and characters up to U+0020, leading zeros and case."""
    return F.upper(F.regexp_replace(F.regexp_replace(key, r'^[\x00-\x20"]+|[\x00-\x20"]+\z', ""), "^0+", ""))


def _only_parents(parents: DataFrame, text: Column, name: str) -> DataFrame:
    """``(folded_<name>, by_<name>)``: the parent key for each folded text that leads to one key only."""
    return (
        parents.select(folded_key(text).alias(f"folded_{name}"), "key").filter(F.col(f"folded_{name}") != "")
        .groupBy(f"folded_{name}").agg(F.min("key").alias(f"by_{name}"), F.max("key").alias("other"))
        .filter(F.col(f"by_{name}") == F.col("other")).drop("other")
    )


def _reattached(table: str, rows: DataFrame, parents: DataFrame, hint: Column, hinted: Column) -> DataFrame:
    """Distinct orphans of ``rows``; ``parents`` has ``key`` and what ``hinted`` reads."""
    key, hint_name = KEYS[table]
    keys = parents.select(F.col("key").alias(key)).distinct()
    orphans = rows.join(keys, key, "left_anti").groupBy("id", F.col(key).alias("old_key"), F.col(hint_name).alias("hint")).agg(
        F.count(F.lit(1)).alias("n_rows"))
    return (
        orphans.withColumn("folded_key", folded_key(F.col("old_key"))).withColumn("folded_hint", folded_key(hint))
        .join(_only_parents(parents, F.col("key"), "key"), "folded_key", "left")
        .join(_only_parents(parents, hinted, "hint"), "folded_hint", "left")
        .select(F.lit(table).alias("table_name"), "id", "old_key", "hint", F.coalesce("by_key", "by_hint").alias("new_key"),
                F.when(F.col("by_key").isNotNull(), "key").when(F.col("by_hint").isNotNull(), "hint").alias("found_by"), "n_rows")
    )


def reattach_orphans(countries: DataFrame, airports: DataFrame, runways: DataFrame) -> DataFrame:
    """``(table_name, id, old_key, hint, new_key, found_by, n_rows)`` for every distinct orphan.

    A parent is found if the orphan's key, folded, leads to one key only, or
    else if its hint does: the region's country for an airport, the airport's
    identifier for a runway.  Otherwise ``new_key`` is null.  Rows without an id
    and countries without a code take no part.
    """
    airports, runways = airports.filter(present("id")), runways.filter(present("id"))
    codes = countries.filter(present("code")).select(F.col("code").alias("key"))
    ids = airports.select(F.col("id").alias("key"), "ident")
    return _reattached("airports", airports, codes, F.substring_index("hint", "-", 1), F.col("key")).unionByName(
        _reattached("runways", runways, ids, F.col("hint"), F.col("ident")))


def corrected(table: str, rows: DataFrame, orphans: DataFrame) -> DataFrame:
    """All ``rows`` of a table as they are, but for the keys of orphans whose parent was found."""
    key, hint = KEYS[table]
    found = orphans.filter((F.col("table_name") == table) & F.col("new_key").isNotNull()).select(
        "old_key", F.col("hint").alias("old_hint"), "new_key").distinct()
    is_orphan = F.col(key).eqNullSafe(F.col("old_key")) & F.col(hint).eqNullSafe(F.col("old_hint")) & present("id")
    new = F.coalesce("new_key", key).alias(key)
    return rows.join(found, is_orphan, "left").select(*[new if c == key else c for c in rows.columns])
