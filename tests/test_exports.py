"""JSON and text exports: exact round trips, odd characters and empty lists."""

import json

import pytest

from tarmac.operators.nesting import flatten_search
from tarmac.operators.search import country_search, search_airport_grain
from tarmac.plans import jobs
from tarmac.sources import json_io, text_export


@pytest.fixture(scope="module")
def tables(spark):
    # Made-up rows with quotes, backslashes, non-ASCII text, commas and empty values.
    countries = spark.createDataFrame(
        [("AR", 'Ar "quoted" \\ land'), ("ÅR", "Årøy, Ærø"), ("NA", "Namar"), ("ZA", "Zar")],
        "code string, name string")
    airports = spark.createDataFrame(
        [("1", "Åirport «one»", "", "AR"), ("2", "Two\\Back", "TWO", "AR"), ("3", "Three", "", "ZA"),
         ("3", "Three", "", "ZA")],
        "id string, name string, iata_code string, iso_country string")
    runways = spark.createDataFrame(
        [("10", "1", "", ""), ("11", "1", 'A"SP', "09"), ("12", "3", "GRS", "H1")],
        "id string, airport_ref string, surface string, le_ident string")
    return countries, airports, runways


def test_search_json_round_trip(spark, tables, tmp_path):
    nested = country_search(*tables, term="ar")
    out = str(tmp_path / "search")
    json_io.write_search_json(nested, out)
    text = spark.read.text(out)
    lines = [json.loads(r.value) for r in text.collect()]
    assert [line[0]["code"] for line in lines] == sorted(line[0]["code"] for line in lines)
    assert list(lines[0][0]) == ["code", "name"]
    back = json_io.parse_search_json(text)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, nested.collect()))
    na = [line for line in lines if line[0]["code"] == "NA"][0]
    assert na[1] == []


def test_search_json_layout(spark, tables):
    nested = country_search(*tables, term="ar")
    rows = {r.code: json.loads(r.json) for r in json_io.search_json(nested).collect()}
    airport, runways = rows["AR"][1][0]
    assert list(airport) == ["id", "name", "iataCode", "countryCode"]
    assert list(runways[0]) == ["id", "airportId", "surface", "ident"]
    assert airport["name"] == "Åirport «one»"


def test_search_lines(spark, tables):
    # "Årøy, Ærø" does not contain "AR": there is no accent folding.
    lines = text_export.search_lines(flatten_search(search_airport_grain(*tables, term="ar")))
    got = [r.line for r in lines.orderBy("pos").collect()]
    assert got == [
        'AR | Ar "quoted" \\ land |  | Åirport «one» | 1 | 10',
        'AR | Ar "quoted" \\ land |  | Åirport «one» | 1 | 11',
        'AR | Ar "quoted" \\ land | TWO | Two\\Back | 2 | <wo runways>',
        "NA | Namar | <wo airports>",
        "ZA | Zar |  | Three | 3 | 12",
        "ZA | Zar |  | Three | 3 | 12",
    ]


def test_written_lines_keep_their_order(spark, tmp_path):
    countries = spark.createDataFrame([(f"C{i % 7}", f"Land {i % 7}") for i in range(7)], "code string, name string")
    airports = spark.createDataFrame([(str(i), "A", "", f"C{i % 5}") for i in range(900)], "id string, name string, iata_code string, iso_country string")
    runways = spark.createDataFrame([(str(i), str(i % 600), "ASP", "09") for i in range(2000)], "id string, airport_ref string, surface string, le_ident string")
    lines = text_export.search_lines(flatten_search(search_airport_grain(countries, airports, runways, term="c")))
    text_export.write_lines(lines, str(tmp_path / "lines"))
    written = "".join(f.read_text() for f in sorted((tmp_path / "lines").glob("part-*")))
    assert written.splitlines() == [r.line for r in lines.orderBy("pos").collect()]


def test_a_search_file_is_read_by_one_task(spark, tables, tmp_path):
    key = "spark.sql.files.maxPartitionBytes"
    old, out = spark.conf.get(key), str(tmp_path / "search")
    json_io.write_search_json(country_search(*tables, term="ar"), out)
    spark.conf.set(key, "100")  # less than a line
    try:
        assert spark.read.text(out).rdd.getNumPartitions() == len(list((tmp_path / "search").glob("part-*")))
    finally:
        spark.conf.set(key, old)


def test_an_imported_search_is_decoded_where_its_file_is_read(spark, tables, tmp_path):
    for name, rows in zip(("countries", "airports", "runways"), tables):
        rows.coalesce(1).write.parquet(str(tmp_path / f"{name}.parquet"))
    key, out = "spark.sql.files.maxPartitionBytes", tmp_path / "search"
    old = spark.conf.get(key)
    spark.conf.set(key, "100")  # less than a line
    try:
        back = jobs.search_from_json(spark, str(tmp_path), out_dir=str(out))
        assert back.rdd.getNumPartitions() == len(list(out.glob("part-*")))
        assert sorted(map(tuple, back.collect())) == sorted(map(tuple, country_search(*tables, term="ar").collect()))
    finally:
        spark.conf.set(key, old)
