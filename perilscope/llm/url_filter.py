"""URL filter: fixed host and path rules first, gradient-boosted trees on lexical features for the rest.

Features and trees are built-in Spark expressions. The trees are fitted on URLs that are already judged
(allowed or blocked), of which the driver gets a bounded sample of features. Two features are the shares of
blocked URLs of the suffix and of the site; they are kept as tables with every name and joined to the URLs. A URL that is null or has no
``://`` has an empty host and path and is judged by its features alone. Without judged URLs of both kinds
the trees say what the judged ones say, or allow.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from perilscope.llm.scratch import Scratch

FEATURES = ["length", "host_length", "depth", "digit_ratio", "entropy", "parameters", "hyphens", "labels", "suffix_blocked", "word_blocked"]
#: Parts of the judged URLs; a URL that trees are fitted on gets the shares of the other parts, which do not know its verdict.
PARTS = 5


@dataclass(frozen=True)
class Rule:
    """``place`` is a host and the beginning of a path, like ``example.com/en/``; it fits subdomains too."""

    verdict: str
    place: str

    def fits(self, host: Column, path: Column) -> Column:
        name, slash, rest = self.place.partition("/")
        return ((host == name) | host.endswith("." + name)) & path.startswith(slash + rest)


def with_parts(urls: DataFrame) -> DataFrame:
    """``urls`` with ``host`` (A-Z lower-cased) and ``path``."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    url = F.coalesce(F.col("url").cast("string"), F.lit(""))
    host = F.translate(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), upper, upper.lower())
    return urls.withColumns({"host": host, "path": F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1)})


def matched_rule(rules: list[Rule], column: str) -> Column:
    """``place`` or ``verdict`` of the longest rule that fits, else null. Meant for a short list of rules."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r.place), r.place)):
        found = F.when(rule.fits(F.col("host"), F.col("path")), getattr(rule, column)).otherwise(found)
    return found


def entropy(text: Column) -> Column:
    """Bits for each character of ``text`` by its own frequencies."""
    runs = F.regexp_extract_all(F.array_join(F.sort_array(F.split(text, "")), ""), F.lit(r"(?s)(.)\1*"), F.lit(0))
    size = F.greatest(F.length(text), F.lit(1))
    return F.log2(size) - F.aggregate(runs, F.lit(0.0), lambda a, run: a + F.length(run) * F.log2(F.greatest(F.length(run), F.lit(1)))) / size


@dataclass(frozen=True)
class Model:
    """Trees as nested (feature, threshold, below, above) with numbers as leaves.

    ``suffixes`` and ``words`` have a row for each name: ``name``, ``_share`` blocked, and ``_others``, the share without each part.
    """

    trees: tuple
    start: float
    suffixes: DataFrame
    words: DataFrame


def suffix(host: Column) -> Column:
    return F.substring_index(host, ".", -2)


def own_word(host: Column) -> Column:
    """The label before the suffix, which names the site."""
    return F.substring_index(F.substring_index(host, ".", -3), ".", 1)


def part() -> Column:
    return F.pmod(F.xxhash64("url"), F.lit(PARTS)).cast("int")


def shares(judged: DataFrame, name: Column) -> DataFrame:
    """``name``, ``_share`` and ``_others`` of every name; two more on each side keep rare names near one half."""
    share = lambda blocked, n: (F.coalesce(blocked, F.lit(0)) + 2) / (n + 4)
    others = [share(F.sum(F.when(part() != k, F.col("blocked"))), F.count(F.when(part() != k, 1))) for k in range(PARTS)]
    return judged.groupBy(name.alias("name")).agg(share(F.sum("blocked"), F.count("*")).alias("_share"), F.array(*others).alias("_others"))


def with_shares(urls: DataFrame, suffixes: DataFrame, words: DataFrame, share: Column) -> DataFrame:
    """``urls`` with ``_suffix`` and ``_word``: ``share`` of their names, -1 for names that no judged URL has."""
    for column, name, known in (("_suffix", suffix(F.col("host")), suffixes), ("_word", own_word(F.col("host")), words)):
        found = urls.withColumn("_name", name).join(known.withColumnRenamed("name", "_name"), "_name", "left")
        urls = found.withColumn(column, F.coalesce(share, F.lit(-1.0))).drop("_name", "_share", "_others")
    return urls


def features() -> dict[str, Column]:
    url, host, path = F.coalesce(F.col("url").cast("string"), F.lit("")), F.col("host"), F.col("path")
    count = lambda text, pattern: F.length(text) - F.length(F.regexp_replace(text, pattern, ""))
    columns = [
        F.length(url), F.length(host), count(path, "/"), count(url, "[0-9]") / F.greatest(F.length(url), F.lit(1)), entropy(url),
        count(url, "="), count(host, "-"), count(host, r"\."), F.col("_suffix"), F.col("_word"),
    ]
    return {name: column.cast("double") for name, column in zip(FEATURES, columns)}


def grow(x: np.ndarray, gradient: np.ndarray, weight: np.ndarray, depth: int, rate: float):
    """A regression tree by Newton steps; thresholds stand between neighbouring quantiles."""
    value = float(rate * gradient.sum() / (weight.sum() + 1))
    best, gain = None, 1e-6
    if depth and len(x) >= 10:
        whole = gradient.sum() ** 2 / (weight.sum() + 1)
        for at in range(x.shape[1]):
            values = np.unique(np.quantile(x[:, at], np.linspace(0, 1, 33), method="nearest"))
            for cut in (values[1:] + values[:-1]) / 2:
                low = x[:, at] < cut
                g, h = gradient[low].sum(), weight[low].sum()
                found = g * g / (h + 1) + (gradient.sum() - g) ** 2 / (weight.sum() - h + 1) - whole
                if found > gain:
                    best, gain = (at, float(cut)), found
    if not best:
        return value
    at, cut = best
    low = x[:, at] < cut
    return at, cut, grow(x[low], gradient[low], weight[low], depth - 1, rate), grow(x[~low], gradient[~low], weight[~low], depth - 1, rate)


def apply_tree(tree, x: np.ndarray) -> np.ndarray:
    if isinstance(tree, float):
        return np.full(len(x), tree)
    at, cut, low, high = tree
    return np.where(x[:, at] < cut, apply_tree(low, x), apply_tree(high, x))


def tree_column(tree) -> Column:
    if isinstance(tree, float):
        return F.lit(tree)
    at, cut, low, high = tree
    return F.when(F.col("_f")[FEATURES[at]] < cut, tree_column(low)).otherwise(tree_column(high))


def boost(x: np.ndarray, blocked: np.ndarray, trees: int = 20, depth: int = 3, rate: float = 0.3) -> tuple[tuple, float]:
    """Trees and starting log-odds of gradient boosting with the logistic loss."""
    mean = np.clip(blocked.mean(), 1e-3, 1 - 1e-3)
    start, out = float(np.log(mean / (1 - mean))), []
    score = np.full(len(x), start)
    for _ in range(trees if 0 < blocked.sum() < len(blocked) else 0):
        p = 1 / (1 + np.exp(-score))
        out.append(grow(x, blocked - p, p * (1 - p), depth, rate))
        score += apply_tree(out[-1], x)
    return tuple(out), start


def fit(judged: DataFrame, sample_rows: int = 8000) -> Model:
    """Fit on at most ``sample_rows`` rows (by a hash of the url) of ``url``, ``host``, ``path`` and ``verdict``.

    The shares of suffixes and sites count all rows of ``judged``. Each URL is learned with its shares, without that
    of its site, and without both. Blocked and allowed URLs without shares count alike, so that URLs of unknown sites and
    suffixes are judged by their other features alone and not by how many URLs are blocked elsewhere.
    """
    scratch = Scratch(judged.sparkSession, "url-filter")
    rated = judged.select("url", "host", "path", (F.col("verdict") == "block").cast("int").alias("blocked"))
    suffixes = scratch.save(shares(rated, suffix(F.col("host"))), "suffixes")
    words = scratch.save(shares(rated, own_word(F.col("host"))), "words")
    sample = with_shares(rated.orderBy(F.xxhash64("url"), "url").limit(sample_rows).withColumn("_part", part()), suffixes, words, F.col("_others")[F.col("_part")])
    rows = sample.select("blocked", *[c.alias(n) for n, c in features().items()]).collect()
    if not rows:
        return Model((), -10.0, suffixes, words)
    table = np.array(sorted(map(tuple, rows)), float)
    known_suffix, unknown = table.copy(), table.copy()
    known_suffix[:, -1] = unknown[:, -2:] = -1
    sides = [side for side in (unknown[unknown[:, 0] == 0], unknown[unknown[:, 0] == 1]) if len(side)]
    longest = max(map(len, sides))
    table = np.concatenate((table, known_suffix, *(np.resize(side, (longest, side.shape[1])) for side in sides)))
    return Model(*boost(table[:, 1:], table[:, 0]), suffixes, words)


def judge_urls(urls: DataFrame, rules: list[Rule], model: Model | None = None) -> DataFrame:
    """``urls`` with ``host``, ``path``, ``rule`` (null if none fits), ``blocked_score`` (0 to 1) and ``verdict``.

    Without a model, one is fitted on the URLs that the rules decide.
    """
    parts = with_parts(urls).withColumns({"rule": matched_rule(rules, "place"), "rule_verdict": matched_rule(rules, "verdict")})
    model = model or fit(parts.where("rule is not null").withColumn("verdict", F.col("rule_verdict")))
    score = F.lit(model.start)
    for tree in model.trees:
        score = score + tree_column(tree)
    known = with_shares(parts, model.suffixes, model.words, F.col("_share"))
    scored = known.select("*", F.struct(*[c.alias(n) for n, c in features().items()]).alias("_f")).withColumn("blocked_score", 1 / (1 + F.exp(-score)))
    verdict = F.coalesce("rule_verdict", F.when(F.col("blocked_score") >= 0.5, "block").otherwise("allow"))
    return scored.withColumn("verdict", verdict).drop("_f", "_suffix", "_word", "rule_verdict")
