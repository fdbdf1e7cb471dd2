"""Quality rules: a decision list over text statistics, learned from labelled documents.

The statistics are built-in Spark expressions over whole texts. Sequential covering learns the list: a
rule grows by the threshold that tells rejected from accepted documents best, loses its last conditions
while that helps on examples it has not seen, and is kept if it is precise; then it takes the documents
that it covers out of the examples. The list becomes one ordered Spark ``CASE`` expression, and every
rule can be read as text.

Words are runs of characters other than blank, tab, line feed, vertical tab, form feed and carriage
return. A null or empty text has statistics of 0. Without labelled documents the list is empty and
keeps everything.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from perilscope.llm.samples import balanced_labels

STATISTICS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_upper", "n_marks", "n_distinct_words"]
#: What rules test: these statistics, most of them for each word or character.
FEATURES = {
    "words": "cast(n_words as double)",
    "chars_a_word": "word_chars / greatest(n_words, 1)",
    "symbols_a_word": "n_symbols / greatest(n_words, 1)",
    "repeated_share": "n_repeat_words / greatest(n_words, 1)",
    "repeated_lines": "cast(n_dup_lines as double)",
    "upper_share": "n_upper / greatest(word_chars, 1)",
    "marks_a_word": "n_marks / greatest(n_words, 1)",
    "distinct_share": "n_distinct_words / greatest(n_words, 1)",
}
WINDOW = 5


def repeated_words(words: Column) -> Column:
    """Words inside windows of five that occur at least twice in the array; n log n in its length."""
    starts = F.when(F.size(words) >= WINDOW, F.sequence(F.lit(0), F.size(words) - WINDOW)).otherwise(F.array().cast("array<int>"))
    windows = F.transform(starts, lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(WINDOW)]))

    def covered(sorted_windows: Column) -> Column:
        # The lambda's argument keeps the sorted array from being built again for each element.
        same = lambda x, k: F.get(sorted_windows, k)["hash"] == x["hash"]
        twice = F.filter(sorted_windows, lambda x, k: F.coalesce(same(x, k - 1), F.lit(False)) | F.coalesce(same(x, k + 1), F.lit(False)))
        places = F.sort_array(F.transform(twice, lambda x: x["at"]))
        start = F.struct(F.lit(-WINDOW).alias("last"), F.lit(0).alias("total"))
        return F.aggregate(places, start, lambda a, x: F.struct(x.alias("last"), (a["total"] + F.least(F.lit(WINDOW), x - a["last"])).alias("total")), lambda a: a["total"])

    def count(hashes: Column) -> Column:
        placed = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(F.get(F.transform(F.array(placed), covered), F.lit(0)))

    return F.get(F.transform(F.array(windows), count), F.lit(0))


def without(text: Column, pattern: str) -> Column:
    """Characters of ``text`` that match ``pattern``."""
    return F.length(text) - F.length(F.regexp_replace(text, pattern, ""))


def text_statistics(docs: DataFrame) -> DataFrame:
    """``docs`` with one long column for each name in ``STATISTICS``, replacing columns of the same names.

    The statistics come out of one generator, so that filters on them stay above it and texts are split once.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    words = F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")
    lines = F.filter(F.split(text, "\n", -1), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))

    def count(split: Column) -> Column:
        words, lines = split["words"], split["lines"]
        counts = [
            F.size(words), F.length(F.array_join(words, "")), split["symbols"], F.size(lines) - F.size(F.array_distinct(lines)),
            repeated_words(words), split["upper"], split["marks"], F.size(F.array_distinct(words)),
        ]
        return F.struct(*[c.cast("long").alias(name) for name, c in zip(STATISTICS, counts)])

    split = F.struct(
        words.alias("words"), lines.alias("lines"), without(text, r"[#*$%&|<>]+").alias("symbols"),
        without(text, r"\p{Lu}+").alias("upper"), without(text, r"[!?]+").alias("marks"),
    )
    return docs.drop(*STATISTICS).select("*", F.inline(F.transform(F.array(split), count)))


@dataclass(frozen=True)
class Rule:
    """Documents that meet every (feature, sign, threshold) are rejected; ``right`` of ``covered`` unseen examples were."""

    conditions: tuple[tuple[str, str, float], ...]
    right: int
    covered: int

    def __str__(self) -> str:
        return " and ".join(f"{name} {sign} {value:.6g}" for name, sign, value in self.conditions)

    def column(self) -> Column:
        return F.expr(" and ".join(f"({FEATURES[name]}) {sign} {value!r}D" for name, sign, value in self.conditions))


def covers(x: np.ndarray, conditions: list[tuple[int, str, float]]) -> np.ndarray:
    out = np.ones(len(x), bool)
    for at, sign, value in conditions:
        out &= x[:, at] >= value if sign == ">=" else x[:, at] <= value
    return out


def best_condition(x: np.ndarray, bad: np.ndarray, steps: int = 64) -> tuple[int, str, float] | None:
    """The threshold with the largest gain of information about rejected rows, if any has one."""
    best, gain = None, 1e-9
    before = np.log2(max(bad.sum(), 1e-9) / len(bad))
    for at in range(x.shape[1]):
        values = np.unique(np.quantile(x[:, at], np.linspace(0, 1, steps), method="nearest"))
        for value in (values[1:] + values[:-1]) / 2:
            above = x[:, at] >= value
            for sign, side in ((">=", above), ("<=", ~above)):
                right = (side & bad).sum()
                if right and (found := right * (np.log2(right / side.sum()) - before)) > gain:
                    best, gain = (at, sign, float(value)), found
    return best


def learn_rules(x: np.ndarray, bad: np.ndarray, names: list[str], precision: float = 0.9, least: int = 3, most_conditions: int = 4) -> list[Rule]:
    """Sequential covering over rows of features; ``bad`` marks those to reject.

    A rule stays if ``precision`` of what it covers among unseen rows, at least ``least`` of them, is bad.
    """
    unseen = np.random.default_rng(3).permutation(len(bad)) % 3 == 0
    rules: list[Rule] = []
    left = np.ones(len(bad), bool)
    while (left & bad & ~unseen).any():
        grow, conditions = left & ~unseen, []
        while len(conditions) < most_conditions and (~bad[grow]).any():
            found = best_condition(x[grow], bad[grow])
            if not found:
                break
            conditions.append(found)
            grow = grow & covers(x, [found])

        def worth(size: int) -> tuple[float, int]:
            hit = left & unseen & covers(x, conditions[:size])
            return ((bad[hit].sum() - (~bad[hit]).sum()) / max(1, hit.sum()), -size)

        if not conditions:
            break
        conditions = conditions[:max(range(1, len(conditions) + 1), key=worth)]
        hit = left & unseen & covers(x, conditions)
        if hit.sum() < least or bad[hit].mean() < precision:
            break
        rules.append(Rule(tuple((names[at], sign, value) for at, sign, value in conditions), int(bad[hit].sum()), int(hit.sum())))
        left &= ~covers(x, conditions)
    return rules


def fit_rules(docs: DataFrame, labels: DataFrame, sample_rows: int = 6000) -> list[Rule]:
    """Learn from at most ``sample_rows`` labelled documents (``quality`` 0 or 1); the driver gets their features alone."""
    chosen = docs.select("doc_id", "text").join(F.broadcast(balanced_labels(labels, "quality", sample_rows)), "doc_id")
    statistics = text_statistics(chosen).where(~base_failed())
    rows = statistics.selectExpr("quality", *[f"{f} as {name}" for name, f in FEATURES.items()]).collect()
    if not rows:
        return []
    table = np.array(sorted(map(tuple, rows)), float)
    return learn_rules(table[:, 1:], table[:, 0] == 0, list(FEATURES))


def base_failed(fewest_words: int = 10, repeated_percent: int = 20) -> Column:
    """Documents that are too short, or of which too many words stand in repeated windows."""
    return (F.col("n_words") < fewest_words) | (100 * F.col("n_repeat_words") > repeated_percent * F.col("n_words"))


def judge_quality(docs: DataFrame, rules: list[Rule]) -> DataFrame:
    """``docs`` with its statistics, ``base_failed``, ``rule`` (text of the first rule that rejects it, else null) and ``kept``."""
    rule = F.lit(None).cast("string")
    for own in reversed(rules):
        rule = F.when(own.column(), str(own)).otherwise(rule)
    judged = text_statistics(docs).withColumns({"base_failed": base_failed(), "rule": rule})
    return judged.withColumn("kept", ~F.col("base_failed") & F.col("rule").isNull())
