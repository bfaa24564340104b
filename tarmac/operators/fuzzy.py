"""Fuzzy country lookup: a misspelt or partial name still finds the country.

The distance of a term to a text is the least number of single-character
insertions, deletions and substitutions that turn the term into *some*
contiguous substring of the text (approximate substring matching).  A
country matches when the smaller of the distances to its name and to its
code is at most ``max_distance``.  Terms, names and codes are trimmed of
white space and lower-cased first.

Candidates come from an equi-join, never from comparing every term with
every country: a term cut into ``max_distance + 1`` pieces keeps at least one
piece intact under ``max_distance`` edits (pigeonhole), so it can only match
where one of its pieces occurs verbatim.  Pieces are joined with an index of
every substring of every country name and code together with its position
(the index grows with the country table only).  An intact piece at text
position ``s`` and term offset ``o`` pins the matching substring to start
within ``max_distance`` of ``s - o``, so each hit is verified exactly with
``levenshtein`` against at most ``(2 * max_distance + 1) ** 2`` substrings,
inside one row, on the executors.  Terms are de-duplicated before matching,
so a term asked very often is matched once.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarmac.operators.search import country_substring_index


# Leading or trailing white space, Unicode-aware.
_EDGE_SPACE = r"(?U)^\s+|\s+$"


def normalise(c: Column) -> Column:
    """Trimmed of white space and lower-cased."""
    return F.lower(F.regexp_replace(c, _EDGE_SPACE, ""))


def _pieces(t: Column, parts: int) -> Column:
    """``array<struct<key, off>>``: the term cut into ``parts`` near-equal pieces.

    ``off`` is the 0-based offset of the piece in the term.
    """
    n = F.length(t)

    def piece(i: Column) -> Column:
        start = F.floor(i * n / parts)
        end = F.floor((i + 1) * n / parts)
        return F.struct(F.substring(t, (start + 1).cast("int"), (end - start).cast("int")).alias("key"),
                        start.cast("int").alias("off"))

    return F.transform(F.sequence(F.lit(0), F.lit(parts - 1)), piece)


def substring_positions(countries: DataFrame, normalise: Callable[[Column], Column] = normalise) -> DataFrame:
    """``(key, code, name, text, s)``: every substring of the normalised name and code.

    ``s`` is the 1-based start of the substring in ``text``.  The index grows
    with the country table only.
    """
    keys = countries.select("code", "name").distinct()
    texts = keys.select("code", "name", F.explode(F.array_distinct(F.array(
        normalise(F.col("name")), normalise(F.col("code"))))).alias("text"))
    starts = texts.select("code", "name", "text",
                          F.explode(F.sequence(F.lit(1), F.length("text") + 1)).alias("s"))
    spans = starts.select("code", "name", "text", "s", F.explode(
        F.sequence(F.lit(0), F.length("text") - F.col("s") + 1)).alias("l"))
    return spans.select(F.expr("substring(text, s, l)").alias("key"), "code", "name", "text", "s")


def local_distance(t: Column, text: Column, start: Column, max_distance: int) -> Column:
    """Least edit distance of ``t`` to a substring of ``text`` starting near ``start``.

    When an intact piece of the term sits at a known place in the text, the
    best substring starts within ``max_distance`` of ``start`` and its length
    is within ``max_distance`` of the term's, so only those few substrings are
    compared.  Null when every one is farther than ``max_distance``.
    """
    n = F.length(t)
    lengths = F.sequence(F.greatest(n - max_distance, F.lit(0)), n + max_distance)
    starts = F.sequence(F.greatest(start - max_distance, F.lit(1)),
                        F.greatest(F.least(start + max_distance, F.length(text) + 1), F.lit(1)))

    def at(a: Column) -> Column:
        def length(ln: Column) -> Column:
            d = F.levenshtein(t, F.substring(text, a, ln), max_distance)
            return F.when(d >= 0, d)
        return F.array_min(F.transform(lengths, length))

    return F.array_min(F.transform(starts, at))


def fuzzy_country_search(terms: DataFrame, countries: DataFrame, max_distance: int = 1,
                         min_length: int = 3,
                         normalise: Callable[[Column], Column] = normalise) -> DataFrame:
    """``(term_id, code, name, distance)`` for every term and country within the bound.

    ``normalise`` is applied to terms, names and codes before they are compared.
    """
    named = terms.select("term_id", normalise(F.col("term")).alias("t")).filter(
        F.length("t") >= min_length)
    distinct_terms = named.select("t").distinct()
    pieces = distinct_terms.select(
        "t", F.explode(_pieces(F.col("t"), max_distance + 1)).alias("p")).select(
        "t", F.col("p.key").alias("key"), F.col("p.off").alias("off")).distinct()
    hits = pieces.join(substring_positions(countries, normalise), "key")
    scored = hits.select(
        "t", "code", "name",
        local_distance(F.col("t"), F.col("text"), F.col("s") - F.col("off"), max_distance)
        .alias("d")).groupBy("t", "code", "name").agg(F.min("d").alias("distance")).filter(
        F.col("distance").isNotNull())
    return named.join(scored, "t").select(
        "term_id", "code", "name", F.col("distance").cast("bigint"))


def fold(c: Column) -> Column:
    """Lower-cased, without characters up to U+0020 at both ends."""
    return F.lower(F.regexp_replace(c, r"^[\x00-\x20]+|[\x00-\x20]+\z", ""))


def search_term_top(terms: DataFrame, countries: DataFrame, k: int = 10, max_distance: int = 1,
                    min_length: int = 3) -> DataFrame:
    """``(week_start, pos, term, n_asked, n_exact, n_fuzzy)``: each week's most asked terms and what they find.

    Weeks start on Monday.  ``n_exact`` countries hold the term literally,
    ``n_fuzzy`` within ``max_distance`` edits (0 for terms under ``min_length``
    characters).  Terms and countries are compared after ``fold``.  Only the
    terms that reach a week's top are looked up.
    """
    week = F.to_date(F.date_trunc("week", F.to_date("asked_at"))).alias("week_start")
    asked = terms.select(week, fold(F.col("term")).alias("term")).groupBy("week_start", "term").agg(
        F.count(F.lit(1)).alias("n_asked"))
    order = Window.partitionBy("week_start").orderBy(F.desc("n_asked"), F.desc("term"))
    top = asked.withColumn("pos", F.row_number().over(order).cast("bigint")).filter(F.col("pos") <= k)
    looked_up = top.select("term").distinct()
    exact = looked_up.join(country_substring_index(countries, fold).withColumnRenamed("key", "term"), "term").groupBy(
        "term").agg(F.count(F.lit(1)).alias("n_exact"))
    near = fuzzy_country_search(looked_up.select(F.col("term").alias("term_id"), "term"), countries, max_distance,
                                min_length, fold).groupBy(F.col("term_id").alias("term")).agg(
        F.count(F.lit(1)).alias("n_fuzzy"))
    return top.join(exact, "term", "left").join(near, "term", "left").fillna(0, ["n_exact", "n_fuzzy"]).select(
        "week_start", "pos", "term", "n_asked", "n_exact", "n_fuzzy")
