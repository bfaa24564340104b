"""JSON export and import of search results and of the report.

The JSON layout keeps the original record field names (``iataCode``,
``countryCode``, ``airportId``, ``ident``) and writes pairs as two-element
arrays: a search line is ``[country, [[airport, [runway, ...]], ...]]``.
Records are encoded with ``to_json`` and pairs are concatenated around them,
all as column expressions; decoding uses ``from_json`` with ``array<string>``,
which hands back each nested element as its own JSON text to be decoded with
its own type.  Nothing is parsed or formatted in Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

COUNTRY_JSON_TYPE = "struct<code:string,name:string>"
AIRPORT_JSON_TYPE = "struct<id:string,name:string,iataCode:string,countryCode:string>"
RUNWAYS_JSON_TYPE = "array<struct<id:string,airportId:string,surface:string,ident:string>>"
# Keys of the report document, in output order, with the section each one holds.
REPORT_KEYS = (
    ("bottom10CountriesToAirportsNum", "bottom"),
    ("top10CountriesToAirportsNum", "top"),
    ("countriesToSurfaces", "surfaces"),
    ("top10MostCommonRunwayIdents", "idents"),
)


def _pair(left: Column, right: Column) -> Column:
    return F.concat(F.lit("["), left, F.lit(","), right, F.lit("]"))


def _json_list(items: Column) -> Column:
    return F.concat(F.lit("["), F.array_join(items, ","), F.lit("]"))


def _json_string(c: Column) -> Column:
    """A string column as a JSON string literal (quoted and escaped)."""
    return F.regexp_replace(F.to_json(F.array(c)), r"^\[|\]$", "")


def _country_json() -> Column:
    return F.to_json(F.struct("code", "name"))


def search_json(nested: DataFrame) -> DataFrame:
    """``(code, name, json)``: one compact JSON text per country of a nested search."""
    def airport_pair(a: Column) -> Column:
        airport = F.to_json(F.struct(a["id"].alias("id"), a["name"].alias("name"),
                                     a["iata_code"].alias("iataCode"),
                                     a["iso_country"].alias("countryCode")))
        runways = F.to_json(F.transform(a["runways"], lambda r: F.struct(
            r["id"].alias("id"), r["airport_ref"].alias("airportId"),
            r["surface"].alias("surface"), r["le_ident"].alias("ident"))))
        return _pair(airport, runways)

    airports = _json_list(F.transform("airports", airport_pair))
    return nested.select("code", "name", _pair(_country_json(), airports).alias("json"))


def write_search_json(nested: DataFrame, path: str) -> None:
    """Write a nested search as JSON lines, ordered by code and name; rows are sorted before they are encoded.

    The files are compressed with gzip: a country's line can be very long, and
    such a file is read once, by one task.  Parts of a plain file would each be
    searched for the end of a line that began long before.
    """
    search_json(nested.orderBy("code", "name")).select("json").write.mode("overwrite").text(path, compression="gzip")


def parse_search_json(text: DataFrame, column: str = "value") -> DataFrame:
    """Decode search JSON lines back into the typed nested search table."""
    parts = F.from_json(F.col(column), "array<string>")
    country = F.from_json(parts[0], COUNTRY_JSON_TYPE)

    def airport(p: Column) -> Column:
        pair = F.from_json(p, "array<string>")
        a = F.from_json(pair[0], AIRPORT_JSON_TYPE)
        rs = F.from_json(pair[1], RUNWAYS_JSON_TYPE)
        return F.struct(
            a["id"].alias("id"), a["name"].alias("name"), a["iataCode"].alias("iata_code"),
            a["countryCode"].alias("iso_country"),
            F.transform(rs, lambda r: F.struct(
                r["id"].alias("id"), r["airportId"].alias("airport_ref"),
                r["surface"].alias("surface"), r["ident"].alias("le_ident"))).alias("runways"))

    airports = F.transform(F.from_json(parts[1], "array<string>"), airport)
    return text.select(country["code"].alias("code"), country["name"].alias("name"),
                       airports.alias("airports"))


def report_json(report_rows: DataFrame) -> DataFrame:
    """``(json)``: the report as one JSON document (a single row).

    The report is bounded (``3k`` entries plus one per country), so the one
    aggregation that assembles the document stays small.
    """
    country = _country_json()
    item = (F.when(F.col("section").isin("bottom", "top"),
                   _pair(country, F.col("n").cast("string")))
            .when(F.col("section") == "surfaces", _pair(country, F.to_json("surfaces")))
            .otherwise(_pair(_json_string(F.col("le_ident")), F.col("n").cast("string"))))
    entries = report_rows.select("section", "pos", item.alias("item"))
    aggs = []
    for key, section in REPORT_KEYS:
        listed = F.sort_array(F.collect_list(
            F.when(F.col("section") == section, F.struct("pos", "item"))))
        aggs.append(_json_list(F.transform(listed, lambda s: s["item"])).alias(key))
    doc = entries.agg(*aggs)
    pieces = []
    for i, (key, _) in enumerate(REPORT_KEYS):
        pieces += [F.lit(("{" if i == 0 else ",") + f'"{key}":'), F.col(key)]
    return doc.select(F.concat(*pieces, F.lit("}")).alias("json"))


def write_report_json(doc: DataFrame, path: str) -> None:
    """Write the report document as a single text file."""
    doc.coalesce(1).write.mode("overwrite").text(path)


def parse_report_json(text: DataFrame, column: str = "value") -> DataFrame:
    """Decode a report document back into ``(section, pos, code, name, le_ident, n, surfaces)``."""
    schema = "struct<" + ",".join(f"{k}:array<string>" for k, _ in REPORT_KEYS) + ">"
    doc = text.select(F.from_json(F.col(column), schema).alias("d"))
    parts = []
    for key, section in REPORT_KEYS:
        e = doc.select(F.posexplode(f"d.{key}").alias("p", "item")).select(
            (F.col("p") + 1).cast("bigint").alias("pos"),
            F.from_json("item", "array<string>").alias("x"))
        if section == "idents":
            parts.append(e.select(
                F.lit(section).alias("section"), "pos",
                F.lit(None).cast("string").alias("code"), F.lit(None).cast("string").alias("name"),
                F.col("x")[0].alias("le_ident"), F.col("x")[1].cast("bigint").alias("n"),
                F.lit(None).cast("array<string>").alias("surfaces")))
            continue
        c = F.from_json(F.col("x")[0], COUNTRY_JSON_TYPE)
        is_surfaces = section == "surfaces"
        parts.append(e.select(
            F.lit(section).alias("section"), "pos", c["code"].alias("code"), c["name"].alias("name"),
            F.lit(None).cast("string").alias("le_ident"),
            (F.lit(None).cast("bigint") if is_surfaces else F.col("x")[1].cast("bigint")).alias("n"),
            (F.from_json(F.col("x")[1], "array<string>") if is_surfaces
             else F.lit(None).cast("array<string>")).alias("surfaces")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def search_json_sql(term: str = "ar") -> str:
    """DuckDB statement of the search JSON lines, for comparison as parsed JSON."""
    from tarmac.operators.search import country_search_sql

    return "WITH na2 AS (" + country_search_sql(term) + """)
SELECT code, name,
       '[' || to_json({'code': code, 'name': name}) || ',[' ||
       array_to_string(list_transform(airports, lambda a:
         '[' || to_json({'id': a.id, 'name': a.name, 'iataCode': a.iata_code,
                         'countryCode': a.iso_country}) || ',' ||
         to_json(list_transform(a.runways, lambda r:
           {'id': r.id, 'airportId': r.airport_ref, 'surface': r.surface, 'ident': r.le_ident}))
         || ']'), ',') || ']]' AS json
FROM na2
"""


def report_json_sql() -> str:
    """DuckDB statement of the report JSON document, for comparison as parsed JSON."""
    from tarmac.plans.report import REPORT_SQL

    return "WITH rep AS (" + REPORT_SQL + """), items AS (
  SELECT section, pos,
         CASE WHEN section IN ('bottom', 'top')
                THEN '[' || to_json({'code': code, 'name': name}) || ',' || CAST(n AS VARCHAR) || ']'
              WHEN section = 'surfaces'
                THEN '[' || to_json({'code': code, 'name': name}) || ',' || to_json(surfaces) || ']'
              ELSE '[' || to_json(le_ident) || ',' || CAST(n AS VARCHAR) || ']' END AS item
  FROM rep)
SELECT '{"bottom10CountriesToAirportsNum":[' ||
       coalesce((SELECT string_agg(item, ',' ORDER BY pos) FROM items WHERE section = 'bottom'), '') ||
       '],"top10CountriesToAirportsNum":[' ||
       coalesce((SELECT string_agg(item, ',' ORDER BY pos) FROM items WHERE section = 'top'), '') ||
       '],"countriesToSurfaces":[' ||
       coalesce((SELECT string_agg(item, ',' ORDER BY pos) FROM items WHERE section = 'surfaces'), '') ||
       '],"top10MostCommonRunwayIdents":[' ||
       coalesce((SELECT string_agg(item, ',' ORDER BY pos) FROM items WHERE section = 'idents'), '') ||
       ']}' AS json
"""


SEARCH_JSON_SQL = search_json_sql("ar")
REPORT_JSON_SQL = report_json_sql()
