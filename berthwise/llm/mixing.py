"""Mixing documents to target weights of domains they belong to in part.

A naive Bayes classifier, fitted on a table of labelled documents, gives each
document its chances to belong to each domain. A document then gets a rate, the
number of times it is expected to be used, so that the domains' expected totals of
words match targets. The rates solve a least-squares problem with projected
gradient steps: each step sums the domains' totals over all documents in Spark and
moves every rate against the error, but not out of its bounds, until the totals are
within a tolerance of their targets or the bounds let them come no nearer. A rate
depends on its document's chances and the steps so far alone, so only the steps are
kept, and documents with equal chances are summed once.

The classifier looks at a text's make-up: how many of its words are distinct, the
shares of capitals and of symbols, and the mean length of a word, each in bins.

All work is in DataFrame functions; the driver sees a few numbers per domain, step
and bin.

Defined results: null and empty texts have no words and the labels' overall shares
as chances. Null or unknown labels are not learned from. Repeated rows get equal
rates. An empty table gives an empty one.
"""

from __future__ import annotations

import json
import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from berthwise.llm.tables import stored

#: Bins of each of the four features.
BINS = 16
FEATURES = 4


def constant(values: list, kind: str) -> Column:
    """A list as one literal, not as an expression for each of its members."""
    return F.from_json(F.lit(json.dumps(values)), kind)


def summed(values: Column | str) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda total, x: total + x)


def table_lookup(table: Column) -> Callable[[Column], Column]:
    return lambda place: F.element_at(table, place + 1)


def text_features(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id``, number of words and, for texts with words, the bins of each document."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    words = F.filter(F.split(text, r"\s+"), lambda w: w != "")
    kept = lambda pattern: F.length(F.regexp_replace(text, pattern, ""))
    counted = docs.select(
        F.col(id_col).alias("id"), F.length(text).alias("n_chars"), kept("[^A-Z]+").alias("capitals"),
        kept(r"[^!#$%&*|?+=~^<>{}\\]+").alias("symbols"), words.alias("words"),
    ).select("*", F.size("words").cast("long").alias("n_words"), F.size(F.array_distinct("words")).alias("n_distinct"))
    shares = [
        F.col("n_distinct") / F.col("n_words") * 12,
        F.col("capitals") / F.col("n_chars") * 30,
        F.ceil(F.col("symbols") / F.col("n_chars") * 50),
        F.col("n_chars") / F.col("n_words"),
    ]
    bins = F.array(*(F.least(F.floor(x), F.lit(BINS - 1)).cast("int") + BINS * i for i, x in enumerate(shares)))
    return counted.select("id", "n_words", F.when(F.col("n_words") > 0, bins).otherwise(F.array().cast("array<int>")).alias("bins"))


def domain_chances(features: DataFrame, labels: DataFrame, domains: list[str]) -> DataFrame:
    """``features`` with ``chances``, one for each domain; ``labels`` has ``id`` and ``domain``."""
    learn = features.join(labels.where(F.col("domain").isin(domains)), "id").select("domain", "bins")
    sizes = {r["domain"]: r["count"] for r in learn.groupBy("domain").count().collect()}
    uses = learn.select("domain", F.explode("bins").alias("bin")).groupBy("domain", "bin").count().collect()
    used = {(r["domain"], r["bin"]): r["count"] for r in uses}
    start, weights = [], []
    for d in domains:
        n = sizes.get(d, 0)
        chance = [(used.get((d, b), 0) + 0.5) / (n + 1) for b in range(BINS * FEATURES)]
        start.append(math.log((n + 1) / (sum(sizes.values()) + len(domains))))
        weights.append([math.log(p) for p in chance])
    base = [sum(w[b] for w in weights) / len(domains) for b in range(BINS * FEATURES)]
    odds = []
    for s, w in zip(start, weights, strict=True):
        table = constant([round(x - m, 6) for x, m in zip(w, base, strict=True)], "array<double>")
        odds.append(summed(F.transform("bins", table_lookup(table))) + s)
    prior = constant([(sizes.get(d, 0) + 1) / (sum(sizes.values()) + len(domains)) for d in domains], "array<double>")
    scaled = features.withColumn("odds", F.array(*odds))
    raised = F.transform("odds", lambda x: F.exp(x - F.array_max("odds")))
    scaled = scaled.withColumn("raised", raised)
    chances = F.when(F.size("bins") == 0, prior).otherwise(F.transform("raised", lambda x: x / summed("raised")))
    return scaled.select("id", "n_words", chances.alias("chances"))


def fit_rates(
    members: DataFrame, targets: dict[str, float], most: float = 1.0, steps: int = 200, pull: float = 0.0, tolerance: float = 0.005
) -> DataFrame:
    """``members`` (``n_words``, ``chances``) with ``rate`` from 0 to ``most``.

    ``targets`` are the domains' shares of as many words as there are, in the
    order of ``chances``. The fit ends when each total is within ``tolerance`` of its
    target, as a share of it. A domain that can't reach its target within the
    bounds comes as near as it can: then the fit ends when the totals stand still, or
    after ``steps``. ``pull`` weighs how much a rate is drawn to 1.
    """
    shares = [t / sum(targets.values()) for t in targets.values()]
    alike = stored(members.groupBy("chances").agg(F.sum("n_words").alias("n_words")), "equal-chances")
    domains = range(len(shares))
    chance = [F.get("chances", F.lit(k)) for k in domains]
    products = [F.sum(F.col("n_words") * chance[k] * chance[m]) for k in domains for m in domains]
    first = alike.agg(F.sum("n_words"), *(F.sum(F.col("n_words") * c) for c in chance), *products).first()
    total = first[0] or 1
    begun, shared = ([(x or 0) / total for x in part] for part in (first[1 : len(shares) + 1], first[len(shares) + 1 :]))
    # Errors count relative to the larger of a domain's total and target: small domains move as fast as large ones.
    scale = [1 / max(b, t, 1e-9) for b, t in zip(begun, shares, strict=True)]
    # No step overshoots: this is at least the largest eigenvalue of the scaled products of chances.
    bound = max(sum(shared[k * len(shares) + m] * math.sqrt(scale[k] * scale[m]) for m in domains) for k in domains) + pull
    moves: list[list[float]] = []

    def rate() -> Column:
        step = lambda r, m: F.greatest(
            F.lit(0.0),
            F.least(F.lit(most), r - summed(F.zip_with("chances", m, lambda c, e: c * e)) - pull / (bound or 1) * (r - 1)),
        )
        return F.aggregate(constant(moves, "array<array<double>>"), F.lit(1.0), step)

    sums, before = begun, None
    while len(moves) < steps:
        allowed = [tolerance * max(t, 0.001) for t in shares]
        near = lambda others, part: all(abs(s - o) <= part * a for s, o, a in zip(sums, others, allowed, strict=True))
        if near(shares, 1) or (before and near(before, 0.01)):
            break
        moves.append([(s - t) * w / (bound or 1) for s, t, w in zip(sums, shares, scale, strict=True)])
        used = [F.sum(F.col("n_words") * F.col("rate") * c) for c in chance]
        before, sums = sums, [(s or 0) / total for s in alike.withColumn("rate", rate()).agg(*used).first()]
    return members.withColumn("rate", rate())


def mixing_rates(docs: DataFrame, labels: DataFrame, targets: dict[str, float], most: float = 1.0) -> DataFrame:
    """``doc_id``, ``n_words``, ``chances`` by domain and ``rate`` of each document."""
    features = stored(text_features(docs), "text-features")
    members = stored(domain_chances(features, labels, list(targets)), "domain-chances")
    rated = fit_rates(members, targets, most)
    chances = F.map_from_arrays(F.array(*map(F.lit, targets)), F.col("chances"))
    return rated.select(F.col("id").alias("doc_id"), "n_words", chances.alias("chances"), "rate")


def quality_domains(labels: DataFrame) -> DataFrame:
    """Each labelled document's domain: poor or good."""
    domain = F.when(F.col("quality") == 0, "poor").when(F.col("quality") == 1, "good")
    return labels.select(F.col("doc_id").alias("id"), domain.alias("domain"))
