"""Quality rules: a decision list learned from labelled document statistics.

Statistics, learning and verdicts are DataFrame expressions. The driver sees
only counts per threshold, whose number does not depend on the data.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mdspark.llm.columns import SPACE, let
from mdspark.llm.storage import stored

_THIRDS = 3
_SYMBOLS = "[^#*$%&|<>]+"
# What rules may look at, from the counts of ``document_statistics``.
FEATURES = {
    "symbol_share": "n_symbols / word_chars",
    "repeat_share": "n_repeat_words / n_words",
    "duplicate_line_share": "n_dup_lines / n_lines",
    "capital_share": "n_capitals / word_chars",
    "distinct_share": "n_distinct_words / n_words",
    "word_length": "word_chars / n_words",
    "words": "double(n_words)",
}


@dataclass(frozen=True)
class Condition:
    feature: str
    above: bool
    threshold: float

    def column(self) -> Column:
        value = F.col(self.feature)
        return value >= self.threshold if self.above else value < self.threshold


@dataclass(frozen=True)
class DecisionList:
    """Ordered rules; a document that meets all conditions of one is rejected."""

    rules: tuple[tuple[Condition, ...], ...]

    def first_match(self) -> Column:
        """Number of the first rule that a document meets, from 1; null if none."""
        chain = F.when(F.lit(False), F.lit(0))
        for number, rule in enumerate(self.rules, 1):
            met = F.lit(True)
            for condition in rule:
                met = met & condition.column()
            chain = chain.when(met, F.lit(number))
        return chain


def _repeated_words(words: Column) -> Column:
    """Words in three-word windows that occur at least twice."""
    hashes = F.transform(F.sequence(F.lit(0), F.size(words) - 3), lambda i: F.xxhash64(
        F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)))

    def covered(found: Column) -> Column:
        placed = F.sort_array(F.transform(found, lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))
        again = let(placed, lambda s: F.filter(s, lambda x, i: F.coalesce(
            (F.get(s, i - 1)["hash"] == x["hash"]) | (F.get(s, i + 1)["hash"] == x["hash"]),
            F.get(s, i - 1)["hash"] == x["hash"], F.get(s, i + 1)["hash"] == x["hash"], F.lit(False))))
        each = F.flatten(F.transform(again, lambda x: F.array(x["at"], x["at"] + 1, x["at"] + 2)))
        return F.when(F.size(F.array_distinct(found)) == F.size(found), 0).otherwise(F.size(F.array_distinct(each)))

    return F.when(F.size(words) < 4, 0).otherwise(let(hashes, covered))


def document_statistics(docs: DataFrame) -> DataFrame:
    """Counts over every whole text, one row per row of ``docs``.

    Words are runs without ASCII white space. Null counts as an empty text;
    an empty table gives an empty result. Only ``doc_id`` and ``text`` are read.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    lines = F.filter(F.split(text, "\n", -1), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    counts = let(F.array_remove(F.split(text, SPACE, -1), ""), lambda words: F.struct(
        F.size(words).cast("long").alias("n_words"),
        F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
        F.size(F.array_distinct(words)).cast("long").alias("n_distinct_words"),
        _repeated_words(words).cast("long").alias("n_repeat_words")))
    by_line = let(lines, lambda found: F.struct(
        F.size(found).cast("long").alias("n_lines"),
        (F.size(found) - F.size(F.array_distinct(found))).cast("long").alias("n_dup_lines")))
    return docs.select(
        "doc_id", counts.alias("by_word"), by_line.alias("by_line"),
        F.length(F.regexp_replace(text, _SYMBOLS, "")).cast("long").alias("n_symbols"),
        F.length(F.regexp_replace(text, r"\P{Lu}+", "")).cast("long").alias("n_capitals"),
    ).select("doc_id", "by_word.*", "by_line.*", "n_symbols", "n_capitals")


def with_features(statistics: DataFrame) -> DataFrame:
    """Add the ratios that rules compare; a ratio over nothing is 0."""
    return statistics.select("*", *(
        F.expr(f"coalesce(try_divide({sql.replace(' / ', ', ')}), 0D)" if "/" in sql else sql).alias(name)
        for name, sql in FEATURES.items()))


def _best_condition(counts: dict, covered: tuple[int, int], cuts: dict[str, list[float]]) -> tuple[float, Condition, dict] | None:
    """The condition that gains most information on the rejected documents."""
    bad, good = covered
    start = math.log2(bad / (bad + good))
    best = None
    for at, (name, thresholds) in enumerate(cuts.items()):
        for place, threshold in enumerate(thresholds):
            for above in (True, False):
                kept = {
                    key: sum(n for (f, b, *k), n in counts.items() if f == at and tuple(k) == key and (b > place) == above)
                    for key in ((0, True), (1, True), (0, False), (1, False))
                }
                p, n = kept[0, True], kept[1, True]
                gain = p * (math.log2(p / (p + n)) - start) if p else 0.0
                if gain > 1e-9 and (best is None or gain > best[0]):
                    best = gain, Condition(name, above, threshold), kept
    return best


def _holds(bad: int, good: int, grown_bad: int, grown_good: int, precision: float, support: int) -> bool:
    """Whether a rule that covers these rows is precise enough.

    Few rows are held back, so they need not reach the precision, but may not
    fall short of it by more than chance explains.
    """
    slack = 1.64 * math.sqrt(precision * (1 - precision) / max(bad + good, 1))
    enough = bad + grown_bad >= max(support, precision * (bad + good + grown_bad + grown_good))
    return enough and bad > 0 and bad >= (precision - slack) * (bad + good)


def learn_rules(
    labelled: DataFrame, precision: float = 0.9, support: int = 3, max_rules: int = 8, max_conditions: int = 4
) -> DecisionList:
    """Learn rules that reject low quality by sequential covering.

    ``labelled`` has the columns of ``with_features`` and ``quality`` (0 or 1);
    rows with another label teach nothing. A rule grows one threshold
    condition at a time on two thirds of the rows, and is cut back to the
    conditions that separate best on the other third. It is kept if it covers
    at least ``support`` low-quality rows, at least ``precision`` of all it
    covers are such rows, and the third it has not grown on doesn't speak
    against that. Otherwise another third is held back, and learning ends when
    no third gives a rule. Rows that a rule covers are set aside for the next
    one. Without low-quality rows there are no rules.
    """
    names = list(FEATURES)
    known = labelled.where("quality in (0, 1)")
    quantiles = [i / 20 for i in range(1, 20)] + [0.98, 0.99]
    found = known.groupBy("quality").agg(*(F.percentile_approx(n, quantiles, 10_000).alias(n) for n in names)).collect()
    cuts = {n: sorted({v for row in found for v in row[n] or []}) for n in names}
    bins = F.array(*(_bin(n, cuts[n]) for n in names))
    rows = stored(known.select(
        *names, F.col("quality").cast("int").alias("quality"), bins.alias("bins"),
        F.pmod(F.xxhash64("doc_id"), F.lit(_THIRDS)).alias("third")), "labelled")

    rules: list[tuple[Condition, ...]] = []
    held_back = failed = 0
    while len(rules) < max_rules and failed < _THIRDS:
        rest = rows.where(DecisionList(tuple(rules)).first_match().isNull())
        conditions: list[Condition] = []
        tried: list[tuple[float, int, int]] = []
        covered = None
        while len(conditions) < max_conditions:
            now = rest
            for condition in conditions:
                now = now.where(condition.column())
            grow = (F.col("third") != held_back).alias("grow")
            table = now.select("quality", grow, F.posexplode("bins").alias("feature", "bin")).groupBy(
                "feature", "bin", "quality", "grow").count().collect()
            counts = {(r["feature"], r["bin"], r["quality"], r["grow"]): r["count"] for r in table}
            if covered is None:
                covered = tuple(sum(n for (f, _, q, g), n in counts.items() if f == 0 and q == label and g) for label in (0, 1))
            if not covered[0] or not covered[1]:
                break
            best = _best_condition(counts, covered, cuts)
            if best is None:
                break
            conditions.append(best[1])
            kept = best[2]
            covered = kept[0, True], kept[1, True]
            bad, good = kept[0, False], kept[1, False]
            tried.append(((bad - good) / max(bad + good, 1), bad, good, *covered))
        length = max(range(len(tried)), key=lambda i: tried[i][0], default=-1) + 1
        if length and _holds(*tried[length - 1][1:], precision, support):
            rules.append(tuple(conditions[:length]))
            failed = 0
        else:
            held_back, failed = (held_back + 1) % _THIRDS, failed + 1
    return DecisionList(tuple(rules))


def _bin(name: str, cuts: list[float]) -> Column:
    """How many of ``cuts`` are at most the value."""
    return F.size(F.filter(F.array(*map(F.lit, cuts)), lambda cut: cut <= F.col(name)))


def judge_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Statistics and verdict for every document.

    ``labels`` has ``doc_id`` and ``quality``. Returns the counts,
    ``base_failed`` (under 50 words, or more than half of them in repeated
    windows), ``kept`` (neither failed nor rejected) and ``rule``, the number
    of the rejecting rule. Rows with a null id or repeated rows are judged
    like any other.
    """
    judged = stored(with_features(document_statistics(docs)), "statistics")
    known = labels.select(F.col("doc_id").alias("_labelled"), "quality")
    rules = learn_rules(judged.join(known, F.col("doc_id") == F.col("_labelled")).drop("_labelled"))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return judged.withColumn("base_failed", failed).withColumn("rule", rules.first_match()).withColumn(
        "kept", ~F.col("base_failed") & F.col("rule").isNull())
