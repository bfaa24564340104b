"""Column profiles of tables before they are loaded."""

from __future__ import annotations

import re
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.functions.keys import is_blank
from tarmac.sources.tables import TABLE_SCHEMAS


def column_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """How full, varied and long the values of every column are, and the most common one.

    ``(table_name, column_name, n_rows, n_blank, n_distinct, max_length,
    top_value, n_top)``.  All columns hold strings.  Equal values are counted
    before they are shuffled.  A null counts as blank and is no value; of
    values equally common the largest by UTF-8 bytes is the top one.  Columns
    of an empty table have no length and no top value.
    """
    parts = []
    for name, table in tables.items():
        values = table.unpivot([], table.columns, "column_name", "value").groupBy("column_name", "value").agg(
            F.count(F.lit(1)).alias("n"))
        # So that the columns of an empty table appear, too.
        columns = table.sparkSession.createDataFrame(
            [(c, None, 0) for c in table.columns], "column_name string, value string, n bigint")
        parts.append(values.unionByName(columns).withColumn("table_name", F.lit(name)))
    top = F.max(F.when(F.col("value").isNotNull(), F.struct("n", "value")))
    return reduce(DataFrame.unionByName, parts).groupBy("table_name", "column_name").agg(
        F.sum("n").alias("n_rows"), F.sum(F.when(is_blank("value"), F.col("n")).otherwise(0)).alias("n_blank"),
        F.count("value").alias("n_distinct"), F.max(F.length("value")).cast("bigint").alias("max_length"),
        top["value"].alias("top_value"), F.coalesce(top["n"], F.lit(0)).alias("n_top"))


COLUMN_PROFILE_SQL = " UNION ALL ".join(rf"""
SELECT '{table}' AS table_name, '{c}' AS column_name, CAST(coalesce(sum(n), 0) AS BIGINT) AS n_rows,
       CAST(coalesce(sum(n) FILTER (WHERE v IS NULL OR NOT regexp_matches(v, '[^\x00-\x20]')), 0) AS BIGINT) AS n_blank,
       count(v) AS n_distinct, max(length(v)) AS max_length,
       first(v ORDER BY n DESC, v DESC) FILTER (WHERE v IS NOT NULL) AS top_value,
       coalesce(max(n) FILTER (WHERE v IS NOT NULL), 0) AS n_top
FROM (SELECT "{c}" AS v, count(*) AS n FROM {table} GROUP BY "{c}")
""" for table in ("countries", "airports", "runways") for c in re.findall(r"(\w+) string", TABLE_SCHEMAS[table]))
