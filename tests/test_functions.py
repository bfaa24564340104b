"""Column functions: the blank-key rule, substring search and CSV splitting."""

import csv
from tarmac.functions.keys import contains_ignore_case, is_blank, missing_keys, present


def test_blank_rule(spark):
    values = ["", " ", "\t", "\x00\x1f ", " ", '""', "ZZ", " a ", None]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = dict(df.select("v", is_blank("v").alias("b")).collect())
    assert got == {"": True, " ": True, "\t": True, "\x00\x1f ": True, " ": False,
                   '""': False, "ZZ": False, " a ": False, None: True}
    assert df.filter(present("v")).count() == 4


def test_missing_keys_in_order(spark):
    df = spark.createDataFrame([("", " "), ("x", "\t"), ("x", "y")], "id string, iso_country string")
    got = [r[0] for r in df.select(missing_keys("id", "iso_country")).collect()]
    assert got == [["id", "iso_country"], ["iso_country"], []]


def test_substring_search_is_literal(spark):
    df = spark.createDataFrame([("AR", "Armenia"), ("A_", "Under_score"), ("PE", "Perú"),
                                ("XX", "a%b")], "code string, name string")

    def hits(term):
        cond = contains_ignore_case("code", term) | contains_ignore_case("name", term)
        return sorted(r.code for r in df.filter(cond).collect())

    assert hits("ar") == ["AR"]
    assert hits("_") == ["A_"]
    assert hits("%") == ["XX"]
    assert hits("peru") == []
    assert hits("PERÚ") == ["PE"]
    assert hits("") == ["AR", "A_", "PE", "XX"]


# Made-up CSV lines for the test, including damaged ones.
LINES = [
    '"1","AR","Armenia"',
    '2,"Bo, Land",x',
    '3,"say ""hi""",',
    '',
    ',',
    'a,b,,',
    '"open quote,x',
    ' spaced , "q" ',
    'tail\r',
    '"",""',
    'x"y,"z',
    'a"b,"never, closed ""c""',
]


def _python_fields(line):
    if line.endswith("\r"):
        line = line[:-1]
    if line.count('"') % 2:
        return None
    if line == "":
        return [""]
    return next(csv.reader([line]))


def test_match_countries_options(spark):
    from tarmac.operators.search import match_countries

    df = spark.createDataFrame([("AR", "Arbania"), ("AR", "Arbania"), ("NR", "Narland")],
                               "code string, name string")
    assert match_countries(df, " ar ").count() == 0
    assert match_countries(df, " ar ", trim=True).count() == 3
    assert match_countries(df, "a", min_length=2).count() == 0
    assert match_countries(df, "", min_length=0).count() == 3
