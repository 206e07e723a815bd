"""Quality filter: fixed limits, then a decision list learned from labelled documents.

The list is grown by sequential covering. A rule is a conjunction of
thresholds on text statistics; conditions are added while they separate bad
from good documents better, trailing ones are pruned on documents that took no
part in growing, and the documents a rule covers are set aside before the next
rule is grown. Rules that would drop too many good documents end the list. It
becomes one ordered conditional expression, so filtering stays inside Spark's
own functions.

Null and empty texts have no words and fail the fixed limits. Documents with
several labels count once for each; null labels teach nothing.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.session import stored

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

# Labelled documents that take part in learning: those with the smallest hashed ids, at most this many.
MAX_EXAMPLES = 20_000
MAX_RULES, MAX_CONDITIONS, THRESHOLDS = 8, 3, 24
# A rule has to be right this often, on at least this many documents that it was not grown on.
MIN_PRECISION, MIN_COVERED = 0.95, 5

_SPACES = " \t\n\x0b\f\r"
_SYMBOLS = "#*$%&|<>"


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often the body uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _count(text: Column, characters: str) -> Column:
    rest = text
    for character in characters:
        rest = F.replace(rest, F.lit(character), F.lit(""))
    return F.length(text) - F.length(rest)


def _repeated_words(words: Column) -> Column:
    """Words inside three-word runs that occur twice or more in the text."""
    def repeated(placed: Column) -> Column:
        def same(run: Column, other: Column) -> Column:
            return F.coalesce(run["run"] == F.get(placed, other)["run"], F.lit(False))

        return F.filter(placed, lambda run, at: same(run, at - 1) | same(run, at + 1))

    def covered(places: Column) -> Column:
        # A run adds three words, or fewer if the next repeated run starts before its end.
        return F.aggregate(F.transform(places, lambda place, at: F.least(
            F.lit(3), F.coalesce(F.get(places, at + 1) - place, F.lit(3)))), F.lit(0), lambda total, added: total + added)

    def count(runs: Column) -> Column:
        placed = F.sort_array(F.transform(runs, lambda run, place: F.struct(run.alias("run"), place.alias("place"))))
        found = _let(placed, lambda placed: _let(F.sort_array(F.transform(repeated(placed), lambda run: run["place"])), covered))
        # Most texts repeat no run, which is quicker to see without sorting.
        return F.when(F.size(F.array_distinct(runs)) == F.size(runs), F.lit(0)).otherwise(found)

    starts = F.slice(words, F.lit(1), F.greatest(F.size(words) - 2, F.lit(0)))
    return _let(F.transform(starts, lambda word, at: F.xxhash64(word, F.get(words, at + 1), F.get(words, at + 2))), count)


def text_statistics(text: Column) -> Column:
    """A struct of counts: words, their characters, symbols, exclamation marks, repeated lines and repeated words."""
    def of(text: Column) -> Column:
        trimmed = F.btrim(text, F.lit(_SPACES))
        words = F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, "[\\x20\\x09-\\x0D]+"))
        lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(_SPACES)) != "")
        return _let(words, lambda words: F.struct(
            F.size(words).cast("long").alias("n_words"), F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
            _count(text, _SYMBOLS).cast("long").alias("n_symbols"), _count(text, "!").cast("long").alias("n_exclamations"),
            _let(lines, lambda lines: F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
            _repeated_words(words).cast("long").alias("n_repeat_words")))

    return _let(F.coalesce(text, F.lit("")), of)


def features(statistics: Column) -> dict[str, Column]:
    """What rules may ask for: lengths and shares that do not depend on the length of the text."""
    words = F.greatest(statistics["n_words"], F.lit(1))
    return {"words": statistics["n_words"].cast("double"), "word_length": statistics["word_chars"] / words,
            "symbols_per_word": statistics["n_symbols"] / words, "exclamations_per_word": statistics["n_exclamations"] / words,
            "repeated_lines": statistics["n_dup_lines"].cast("double"), "repeated_words": statistics["n_repeat_words"] / words}


@dataclass(frozen=True)
class Condition:
    feature: str
    at_least: bool
    threshold: float

    def holds(self, values: dict[str, Column]) -> Column:
        value = values[self.feature]
        return value >= self.threshold if self.at_least else value < self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>=' if self.at_least else '<'} {self.threshold:.4g}"


Rule = tuple[Condition, ...]


def _all_hold(rule: Rule, values: dict[str, Column]) -> Column:
    held = F.lit(True)
    for condition in rule:
        held = held & condition.holds(values)
    return held


def _gain(bad: int, good: int, bad_before: int, good_before: int) -> float:
    """Information gained on the bad documents that a condition keeps."""
    return bad * (math.log2(bad / (bad + good)) - math.log2(bad_before / (bad_before + good_before))) if bad else 0.0


def _best_condition(rows: DataFrame, names: list[str], thresholds: dict[str, list[float]]) -> tuple[Condition | None, int]:
    """The condition with the highest gain on these rows, and how many good documents it lets through."""
    bins = [F.struct(F.lit(name).alias("feature"), sum((F.col(name) >= t).cast("int") for t in thresholds[name]).alias("bin"))
            for name in names if thresholds[name]]
    # A count for each feature and gap between thresholds.
    counts = {(row["feature"], row["bin"]): (row["bad"], row["good"]) for row in
              rows.select("bad", F.explode(F.array(*bins)).alias("at")).groupBy("at.feature", "at.bin")
              .agg(F.sum("bad").alias("bad"), F.sum(1 - F.col("bad")).alias("good")).collect()}
    best, most, left = None, 0.0, 0
    for name in names:
        by_bin = [counts.get((name, i), (0, 0)) for i in range(len(thresholds[name]) + 1)]
        bad_all, good_all = (sum(pair[i] for pair in by_bin) for i in (0, 1))
        bad_below = good_below = 0
        for threshold, (bad, good) in zip(thresholds[name], by_bin):
            bad_below, good_below = bad_below + bad, good_below + good
            for at_least, bad_in, good_in in ((True, bad_all - bad_below, good_all - good_below), (False, bad_below, good_below)):
                if (gain := _gain(bad_in, good_in, bad_all, good_all)) > most + 1e-9:
                    best, most, left = Condition(name, at_least, threshold), gain, good_in
    return best, left


def learn_rules(examples: DataFrame, names: list[str]) -> list[Rule]:
    """Ordered rules for bad documents. ``examples`` has the features, ``bad`` (0 or 1) and ``grows`` (which part)."""
    points = [i / THRESHOLDS for i in range(1, THRESHOLDS)]
    quantiles = examples.groupBy("bad").agg(*(F.percentile_approx(name, points, 1000).alias(name) for name in names)).collect()
    thresholds = {name: sorted({value for row in quantiles for value in row[name] or ()}) for name in names}
    values, rules, left = {name: F.col(name) for name in names}, [], examples
    while any(thresholds.values()) and len(rules) < MAX_RULES:
        rule: Rule = ()
        while len(rule) < MAX_CONDITIONS:
            condition, good = _best_condition(left.where("grows").where(_all_hold(rule, values)), names, thresholds)
            if condition is None:
                break
            rule += (condition,)
            if not good:
                break
        # Every shorter form of the rule is judged on the other part of the examples at once.
        forms = [rule[:n] for n in range(1, len(rule) + 1)]
        if not forms:
            break
        judged = left.where("not grows").agg(*(F.sum(F.when(_all_hold(form, values), share)) for form in forms
                                               for share in (F.col("bad"), F.lit(1)))).first()
        scored = [((judged[2 * i] or 0), (judged[2 * i + 1] or 0), form) for i, form in enumerate(forms)]
        sound = [(bad, -len(form), form) for bad, covered, form in scored
                 if covered >= MIN_COVERED and bad >= MIN_PRECISION * covered]
        if not sound:
            break
        rules.append(max(sound, key=lambda entry: entry[:2])[2])
        left = left.where(~_all_hold(rules[-1], values))
    return rules


def matching_rule(rules: list[Rule], values: dict[str, Column]) -> Column:
    """The text of the first rule that a document meets, else null."""
    found = F.when(F.lit(False), F.lit(""))
    for rule in rules:
        found = found.when(_all_hold(rule, values), F.lit(" and ".join(map(str, rule))))
    return found


def fails_limits(statistics: Column) -> Column:
    """Too few words, or too many of them in repeated runs."""
    return ((statistics["n_words"] < MIN_WORDS)
            | (100 * statistics["n_repeat_words"] > MAX_REPEATED_PERCENT * statistics["n_words"]))


def labelled_examples(docs: DataFrame, labels: DataFrame, limit: int = MAX_EXAMPLES) -> DataFrame:
    """Features of at most ``limit`` labelled documents that pass the fixed limits."""
    chosen = (labels.where("doc_id is not null and quality is not null").select("doc_id", (1 - F.col("quality")).alias("bad"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit))
    # The chosen labels are bounded by the limit, so they may be sent to every task.
    # Stored, or else Spark checks the limits before the join, for every document.
    texts = stored(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"), "labelled_texts")
    found = texts.select("doc_id", "bad", text_statistics(F.col("text")).alias("statistics"))
    return stored(found.where(~fails_limits(F.col("statistics"))).select(
        "bad", (F.pmod(F.xxhash64("doc_id"), F.lit(3)) > 0).alias("grows"),
        *(value.alias(name) for name, value in features(F.col("statistics")).items())), "quality_examples")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Per document: its statistics, whether it fails the fixed limits, and whether the learned rules keep it."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    examples = labelled_examples(docs, spark.read.parquet(f"{root}/labels.parquet"))
    rules = learn_rules(examples, [c for c in examples.columns if c not in ("bad", "grows")])
    judged = docs.select("doc_id", text_statistics(F.col("text")).alias("statistics"))
    found = judged.select("doc_id", "statistics.*", fails_limits(F.col("statistics")).alias("base_failed"),
                          matching_rule(rules, features(F.col("statistics"))).alias("failed_rule"))
    return found.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                        (~F.col("base_failed") & F.col("failed_rule").isNull()).alias("kept"), "failed_rule")
