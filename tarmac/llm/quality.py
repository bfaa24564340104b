"""Quality rules: text statistics and a decision list learned from labels.

The statistics are plain column expressions over the whole text.  The list is
learned by sequential covering: a rule grows one threshold condition at a time
by information gain on two thirds of a bounded labelled sample, is pruned on
the rest, and the rows it covers leave the sample before the next rule.  The
result is an ordered ``CASE WHEN`` expression that people can read and edit.
Nothing here runs Python on the executors, and applying the list needs no
shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from math import log2

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.llm.common import WORD_SEPARATORS, labelled_texts

#: Ratios the rules test, by name, over the columns of ``text_statistics``.
FEATURES = {
    "words": "cast(n_words AS double)",
    "word_length": "word_chars / greatest(n_words, 1)",
    "symbols_per_word": "n_symbols / greatest(n_words, 1)",
    "repeated_lines": "n_dup_lines / greatest(n_lines, 1)",
    "repeated_words": "n_repeat_words / greatest(n_words, 1)",
    "upper_case": "n_upper / greatest(word_chars, 1)",
}


def text_statistics(rows: DataFrame, text: Column) -> DataFrame:
    """Add a struct column ``stats`` with the statistics of ``text`` to ``rows``.

    Words are runs of characters other than ASCII white space.  Fields, all
    long: ``n_words``; ``word_chars``, code points in words; ``n_symbols``,
    characters of ``#*$%&|<>``; ``n_lines``, lines holding a word;
    ``n_dup_lines``, those equal to an earlier line; ``n_repeat_words``, words
    inside a three-word window found twice or more, the first included;
    ``n_upper``, letters A-Z.  A null text counts as empty.
    """
    separators = F.lit(WORD_SEPARATORS)
    return (
        rows.withColumn("_text", F.coalesce(text, F.lit("")))
        .withColumn("_words", F.filter(F.split("_text", r"[\x20\x09-\x0D]+"), lambda w: w != ""))
        .withColumn("_lines", F.filter(F.split("_text", "\n"), lambda x: F.btrim(x, separators) != ""))
        .withColumn("_hashes", F.when(F.size("_words") > 3, F.transform(
            F.slice("_words", 1, F.size("_words") - 2),
            lambda w, i: F.xxhash64(w, F.get("_words", i + 1), F.get("_words", i + 2)))).otherwise(F.array()))
        # Only texts that repeat a window are sorted: equal windows then are neighbours.
        .withColumn("_windows", F.when(F.size(F.array_distinct("_hashes")) < F.size("_hashes"), F.sort_array(
            F.transform("_hashes", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))).otherwise(F.array()))
        .withColumn("_repeated", F.filter("_windows", lambda w, i: (
            (w["h"] == F.get("_windows", i - 1)["h"]) | (w["h"] == F.get("_windows", i + 1)["h"]))))
        .withColumn("stats", F.struct(
            F.size("_words").cast("long").alias("n_words"),
            F.length(F.array_join("_words", "")).cast("long").alias("word_chars"),
            F.regexp_count("_text", F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
            F.size("_lines").cast("long").alias("n_lines"),
            (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
            F.size(F.array_distinct(F.flatten(F.transform("_repeated", lambda w: F.array(
                w["i"], w["i"] + 1, w["i"] + 2))))).cast("long").alias("n_repeat_words"),
            F.regexp_count("_text", F.lit("[A-Z]")).cast("long").alias("n_upper"),
        ))
        .drop("_text", "_words", "_lines", "_hashes", "_windows", "_repeated")
    )


@dataclass(frozen=True)
class Condition:
    """``feature > threshold`` or, if not ``above``, ``feature <= threshold``."""

    feature: str
    above: bool
    threshold: float

    def sql(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold!r}D"


@dataclass(frozen=True)
class DecisionList:
    """Rules in order; a text that meets every condition of any rule is rejected."""

    rules: tuple[tuple[Condition, ...], ...]

    def keeps(self, stats: str = "stats") -> Column:
        """Whether a text with these statistics is kept, as an ordered conditional expression."""
        verdict = F.lit(True)
        for rule in reversed(self.rules):
            test = " AND ".join(f"({c.sql()})" for c in rule)
            for name, ratio in FEATURES.items():
                test = test.replace(f"({name} ", f"(({_qualified(ratio, stats)}) ")
            verdict = F.when(F.expr(test), False).otherwise(verdict)
        return verdict


def _qualified(ratio: str, stats: str) -> str:
    for field in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_lines", "n_repeat_words", "n_upper"):
        ratio = ratio.replace(field, f"{stats}.{field}")
    return ratio


def _gain(bad: int, good: int, all_bad: int, all_good: int) -> float:
    return bad * (log2(bad / (bad + good)) - log2(all_bad / (all_bad + all_good))) if bad else 0.0


def _best_condition(rows: DataFrame, cuts: dict[str, Sequence[float]]) -> tuple[Condition | None, int]:
    """The condition with the highest gain for label 0, from one aggregated histogram."""
    bins = F.array(*[F.struct(F.lit(name).alias("feature"), F.expr(
        f"size(filter(array({', '.join(f'{t!r}D' for t in at)}), t -> {name} > t))").alias("bin"))
        for name, at in cuts.items()])
    held = {(r.feature, r.bin): (r.bad, r.good) for r in rows.select("label", F.explode(bins).alias("b"))
            .groupBy("b.feature", "b.bin").agg(F.count(F.when(F.col("label") == 0, 1)).alias("bad"),
                                               F.count(F.when(F.col("label") != 0, 1)).alias("good")).collect()}
    best, most, good_left = None, 0.0, 0
    for name, at in cuts.items():
        column = [held.get((name, b), (0, 0)) for b in range(len(at) + 1)]
        bad, good = sum(b for b, _ in column), sum(g for _, g in column)
        if not bad or not good:
            return None, 0
        low_bad = low_good = 0
        for i, threshold in enumerate(at):
            low_bad, low_good = low_bad + column[i][0], low_good + column[i][1]
            for above, b, g in ((False, low_bad, low_good), (True, bad - low_bad, good - low_good)):
                if (gain := _gain(b, g, bad, good)) > most:
                    best, most, good_left = Condition(name, above, threshold), gain, g
    return best, good_left


def _covers(rule: Sequence[Condition]) -> Column:
    return F.expr(" AND ".join(c.sql() for c in rule) or "true")


def _pruned(rule: list[Condition], rows: DataFrame, min_precision: float) -> list[Condition]:
    """The prefix of a rule that does best on rows it was not grown on; empty if none is precise enough."""
    counts = rows.agg(*[F.count(F.when(_covers(rule[:n]) & (F.col("label") == label), 1))
                        for n in range(1, len(rule) + 1) for label in (0, 1)]).first()
    worth, size = 0.0, 0
    for n in range(1, len(rule) + 1):
        bad, good = counts[2 * n - 2], counts[2 * n - 1]
        if bad and bad / (bad + good) >= min_precision and bad - good > worth:
            worth, size = bad - good, n
    return rule[:size]


def learn(docs: DataFrame, labels: DataFrame, *, label: str = "quality", max_rows: int = 20_000, max_rules: int = 8,
          max_conditions: int = 3, min_precision: float = 0.9, cuts: int = 40) -> DecisionList:
    """Learn when to reject a text from labels (0: reject), on at most ``max_rows`` labelled documents.

    ``cuts`` quantiles per statistic serve as thresholds.  Without labelled
    rows of both kinds the list is empty and keeps every text.
    """
    rows = text_statistics(labelled_texts(docs, labels, label, max_rows), F.col("text")).select(
        F.expr("int(label > 0)").alias("label"), (F.abs(F.xxhash64("text")) % 3 == 0).alias("prune"),
        *[F.expr(_qualified(ratio, "stats")).alias(name) for name, ratio in FEATURES.items()]).checkpoint()
    levels = rows.agg(*[F.percentile_approx(name, [i / cuts for i in range(cuts + 1)], 1000) for name in FEATURES]).first()
    if levels[0] is None:
        return DecisionList(())
    thresholds = {}
    for name, level in zip(FEATURES, levels):
        distinct = sorted(set(level))
        thresholds[name] = [(low + high) / 2 for low, high in zip(distinct, distinct[1:])]
    rules: list[tuple[Condition, ...]] = []
    while len(rules) < max_rules:
        rule: list[Condition] = []
        while len(rule) < max_conditions:
            condition, good = _best_condition(rows.filter(~F.col("prune") & _covers(rule)), thresholds)
            if condition is None:
                break
            rule.append(condition)
            if not good:
                break
        rule = rule and _pruned(rule, rows.filter("prune"), min_precision)
        if not rule:
            break
        rules.append(tuple(rule))
        rows = rows.filter(~_covers(rule))
    return DecisionList(tuple(rules))


def base_failed(stats: str = "stats") -> Column:
    """Under 50 words, or more than half of the words in repeated three-word windows."""
    return F.expr(f"{stats}.n_words < 50 OR 100 * {stats}.n_repeat_words > 50 * {stats}.n_words")


def judge(docs: DataFrame, rules: DecisionList) -> DataFrame:
    """Every document with the columns ``stats``, ``base_failed`` and ``kept``, replacing any of these names.

    ``kept`` is false where the base rules fail and the list's verdict elsewhere.
    """
    return (text_statistics(docs, F.col("text")).withColumn("base_failed", base_failed())
            .withColumn("kept", ~F.col("base_failed") & rules.keeps()))


def kept_documents(docs: DataFrame, rules: DecisionList) -> DataFrame:
    """The documents that the base rules and the list keep, with their own columns only."""
    judged = judge(docs.select(F.struct("*").alias("_row"), "text"), rules)
    # Spark does not move a filter below a column that is not deterministic.  Moved there, it would
    # repeat the statistics for every place the rules use them.
    return judged.withColumn("_at", F.monotonically_increasing_id()).filter("kept AND _at >= 0").select("_row.*")
