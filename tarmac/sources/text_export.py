"""Pipe-separated text exports of a search result and of the report."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarmac.functions.positions import with_position
from tarmac.plans.report import REPORT_SQL

SEPARATOR = " | "
RULE = "-" * 46
# Titles and column headings of the four report sections, in output order.
REPORT_TITLES = (
    ("bottom", "BOTTOM {k} COUNTRIES BY NUM OF AIRPORTS:", "COUNTRY CODE | COUNTRY NAME | NUM OF AIRPORTS"),
    ("top", "TOP {k} COUNTRIES BY NUM OF AIRPORTS:", "COUNTRY CODE | COUNTRY NAME | NUM OF AIRPORTS"),
    ("surfaces", "SURFACES PER COUNTRIES:", "COUNTRY CODE | COUNTRY NAME | LIST OF SURFACES"),
    ("idents", "TOP {k} MOST COMMON RUNWAY IDENTS:", "IDENT | NUM OF IDENTS"),
)
NO_AIRPORTS = "<wo airports>"
NO_RUNWAYS = "<wo runways>"


def search_lines(flat: DataFrame) -> DataFrame:
    """``(pos, line)``: one line per runway, runway-less airport and airport-less country.

    ``flat`` is the unnested search (``tarmac.operators.nesting.flatten_search``).
    Positions are assigned without gathering the lines in one partition.
    """
    sep = F.lit(SEPARATOR)
    airport_part = F.concat_ws(SEPARATOR, "code", "name", "iata_code", "airport_name", "airport_id")
    line = (F.when(F.col("airport_id").isNull(),
                   F.concat(F.col("code"), sep, F.col("name"), sep, F.lit(NO_AIRPORTS)))
            .when(F.col("runway_id").isNull(), F.concat(airport_part, sep, F.lit(NO_RUNWAYS)))
            .otherwise(F.concat(airport_part, sep, F.col("runway_id"))))
    order = [F.col("code"), F.col("name"), F.col("airport_pos"), F.col("runway_pos")]
    lines = flat.select("code", "name", "airport_pos", "runway_pos", line.alias("line"))
    return with_position(lines, order).select("pos", "line")


def report_lines(report_rows: DataFrame, k: int = 10) -> DataFrame:
    """``(pos, line)``: the report as four titled, pipe-separated sections.

    The report is bounded (``3k`` rows plus one per country), so the final
    numbering is an ordinary window over it.
    """
    spark = report_rows.sparkSession
    fixed = []
    for i, (section, title, heading) in enumerate(REPORT_TITLES):
        fixed.append((i, 0, 0, title.format(k=k)))
        fixed.append((i, 1, 0, heading))
        if section != "idents":
            fixed.append((i, 3, 0, RULE))
            fixed.append((i, 4, 0, ""))
    frame = spark.createDataFrame(fixed, "sec int, part int, pos bigint, line string")
    sec = F.when(F.col("section") == "bottom", 0).when(F.col("section") == "top", 1) \
        .when(F.col("section") == "surfaces", 2).otherwise(3)
    row_line = (F.when(F.col("section") == "idents",
                       F.concat_ws(SEPARATOR, "le_ident", F.col("n").cast("string")))
                .when(F.col("section") == "surfaces",
                      F.concat_ws(SEPARATOR, "code", "name", F.array_join("surfaces", ",")))
                .otherwise(F.concat_ws(SEPARATOR, "code", "name", F.col("n").cast("string"))))
    body = report_rows.select(sec.alias("sec"), F.lit(2).alias("part"), "pos", row_line.alias("line"))
    allrows = frame.unionByName(body)
    w = Window.orderBy("sec", "part", "pos")
    return allrows.select(F.row_number().over(w).cast("bigint").alias("pos"), "line")


def write_lines(lines: DataFrame, path: str) -> None:
    """Write the lines of ``search_lines`` as text.  They stand in order already, from one part file to the next."""
    lines.select("line").write.mode("overwrite").text(path)


def write_single_file(lines: DataFrame, path: str) -> None:
    """Write the few ``(pos, line)`` rows of a report as one ordered text file."""
    lines.coalesce(1).sortWithinPartitions("pos").select("line").write.mode("overwrite").text(path)


def _report_lines_sql() -> str:
    fixed = []
    for i, (section, title, heading) in enumerate(REPORT_TITLES):
        fixed.append(f"({i}, 0, 0, '{title.format(k=10)}')")
        fixed.append(f"({i}, 1, 0, '{heading}')")
        if section != "idents":
            fixed.append(f"({i}, 3, 0, '{RULE}')")
            fixed.append(f"({i}, 4, 0, '')")
    return ("WITH rep AS (" + REPORT_SQL + "), body AS (SELECT * FROM (VALUES "
            + ", ".join(fixed) + """) v(sec, part, pos, line)
  UNION ALL
  SELECT CASE section WHEN 'bottom' THEN 0 WHEN 'top' THEN 1 WHEN 'surfaces' THEN 2 ELSE 3 END,
         2, pos,
         CASE WHEN section = 'idents' THEN le_ident || ' | ' || CAST(n AS VARCHAR)
              WHEN section = 'surfaces' THEN code || ' | ' || name || ' | '
                                            || array_to_string(surfaces, ',')
              ELSE code || ' | ' || name || ' | ' || CAST(n AS VARCHAR) END
  FROM rep)
SELECT row_number() OVER (ORDER BY sec, part, pos) AS pos, line FROM body
""")


REPORT_LINES_SQL = _report_lines_sql()
