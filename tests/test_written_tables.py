"""Written tables: re-runs replace instead of adding, and partitions keep odd codes."""

import os

from tarmac.operators import joins
from tarmac.plans import hierarchy_table, jobs
from tests.oracle import data_dir, normalise


def test_hierarchy_table_rerun_replaces(spark, tmp_path):
    base = data_dir("odd")
    out = str(tmp_path / "hierarchy")
    first = normalise(jobs.hierarchy_table_write(spark, base, out_dir=out).collect())
    again = normalise(jobs.hierarchy_table_write(spark, base, out_dir=out).collect())
    assert first == again
    codes = {r.country_code for r in hierarchy_table.read_hierarchy_table(spark, out).collect()}
    assert codes == {r.code for r in jobs.load_countries(spark, base).collect()}


def _files(folder):
    return {os.path.join(at, f): os.stat(os.path.join(at, f)).st_mtime_ns
            for at, _, names in os.walk(folder) for f in names if f.endswith(".parquet")}


def test_refresh_rewrites_changed_countries_only(spark, tmp_path):
    schemas = {"code": "code string, name string", "id": "id string, name string, iata_code string, iso_country string"}
    countries = spark.createDataFrame([("AA", "Aland"), ("BB", "Bland")], schemas["code"])
    runways = spark.createDataFrame([("7", "3", "ASP", "09")], "id string, airport_ref string, surface string, le_ident string")
    old = [("1", "One", "", "AA"), ("2", "Two", "", "BB")]
    out = str(tmp_path / "hierarchy")

    def airports(rows):
        return spark.createDataFrame(rows, schemas["id"])

    hierarchy_table.write_hierarchy_table(joins.join_hierarchy(countries, airports(old), runways), out)
    before, new = _files(out), airports(old + [("3", "Three", "", "BB")])
    for run in range(2):
        hierarchy_table.refresh_hierarchy_table(out, countries, new, runways, countries)
        after = _files(out)
        assert {f for f in before if "=AA" in f} == {f for f in after if "=AA" in f}
        assert not {f for f in before if "=BB" in f} & set(after)
        assert normalise(hierarchy_table.read_hierarchy_table(spark, out).collect()) == normalise(
            joins.join_hierarchy(countries, new, runways).collect())
        kept = after if run == 0 else kept
    assert kept == after
