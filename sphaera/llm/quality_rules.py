"""Quality rules learned as a decision list.

Sequential covering: a rule that rejects documents is grown one threshold at a
time on two thirds of the labelled rows, cut back on the other third, and kept
while it is precise there; the rows that it covers are then set aside and the
next rule is learned. The list is applied as an ordered Spark conditional
expression, so it can be read, stored and edited.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sphaera.llm.statistics import features, with_statistics

#: Labelled documents that the list is learned from at most: those with the smallest hashed ids.
FIT_ROWS = 40_000
_CUTS = 64


@dataclass(frozen=True)
class Rule:
    """Rejects a document when every condition (feature, ">=" or "<=", threshold) holds."""

    conditions: tuple[tuple[str, str, float], ...]

    def covers(self, x: Mapping[str, np.ndarray]) -> np.ndarray:
        tests = [x[f] >= t if op == ">=" else x[f] <= t for f, op, t in self.conditions]
        return np.logical_and.reduce(tests)

    def condition(self, columns: Mapping[str, Column]) -> Column:
        out = F.lit(True)
        for f, op, t in self.conditions:
            out = out & (columns[f] >= t if op == ">=" else columns[f] <= t)
        return out

    def __str__(self) -> str:
        return " and ".join(f"{f} {op} {t:.6g}" for f, op, t in self.conditions)


def _grow(x: Mapping[str, np.ndarray], bad: np.ndarray, longest: int) -> Rule:
    """Adds the threshold of highest information gain until no good row is covered."""
    conditions: list[tuple[str, str, float]] = []
    rows = np.arange(len(bad))
    while len(conditions) < longest and bad[rows].sum() < len(rows):
        p, n = bad[rows].sum(), len(rows)
        best = (0.0, None)
        for f, values in x.items():
            v = values[rows]
            cuts = np.unique(np.quantile(v, np.linspace(0, 1, _CUTS)))
            cuts = (cuts[1:] + cuts[:-1]) / 2
            order = np.argsort(v)
            total = np.concatenate(([0], np.cumsum(bad[rows][order])))
            below = np.searchsorted(v[order], cuts, side="right")
            for op, hit, size in (("<=", total[below], below), (">=", p - total[below], n - below)):
                with np.errstate(divide="ignore", invalid="ignore"):
                    gain = np.where(hit > 0, hit * (np.log2(hit / size) - np.log2(p / n)), 0.0)
                if len(gain) and gain.max() > best[0]:
                    best = (float(gain.max()), (f, op, float(cuts[gain.argmax()])))
        if best[1] is None:
            break
        conditions.append(best[1])
        rows = rows[Rule((best[1],)).covers({f: v[rows] for f, v in x.items()})]
    return Rule(tuple(conditions))


def _worth(rule: Rule, x: Mapping[str, np.ndarray], bad: np.ndarray) -> float:
    covered = rule.covers(x)
    p, n = int((covered & bad).sum()), int((covered & ~bad).sum())
    return (p - n) / (p + n) if p + n else -1.0


def learn_rules(
    x: Mapping[str, np.ndarray], bad: np.ndarray, precision: float = 0.95, longest: int = 4, most: int = 24, seed: int = 0
) -> list[Rule]:
    """An ordered list of rejecting rules, each right for at least ``precision`` of the held-back rows it covers."""
    rng = np.random.default_rng(seed)
    held = rng.random(len(bad)) < 1 / 3
    rules: list[Rule] = []
    left = np.ones(len(bad), dtype=bool)
    while len(rules) < most and (left & ~held & bad).any():
        grow, prune = np.flatnonzero(left & ~held), np.flatnonzero(left & held)
        rule = _grow({f: v[grow] for f, v in x.items()}, bad[grow], longest)
        test = {f: v[prune] for f, v in x.items()}
        if not rule.conditions:
            break
        shorter = [Rule(rule.conditions[:i]) for i in range(1, len(rule.conditions) + 1)]
        rule = max(shorter, key=lambda r: _worth(r, test, bad[prune]))
        if _worth(rule, test, bad[prune]) < 2 * precision - 1:
            break
        rules.append(rule)
        left &= ~rule.covers(x)
    return rules


def verdict(rules: Sequence[Rule], columns: Mapping[str, Column]) -> Column:
    """Number of the first rule that rejects the document, from 1; 0 when none does."""
    if not rules:
        return F.lit(0)
    out = F.when(rules[0].condition(columns), 1)
    for i, rule in enumerate(rules[1:], 2):
        out = out.when(rule.condition(columns), i)
    return out.otherwise(0)


def fit_rules(docs: DataFrame, labels: DataFrame, fit_rows: int = FIT_ROWS) -> list[Rule]:
    """Rules learned from documents (``doc_id``, ``text``) and their labels (``doc_id``, ``quality`` 0 or 1).

    At most ``fit_rows`` labels are used, which bounds what is broadcast and
    collected. Rows without a doc_id or a label teach nothing; without labels of
    both kinds there are no rules.
    """
    labels = labels.where("quality is not null and doc_id is not null").select(F.col("doc_id").alias("_id"), F.col("quality").alias("_quality"))
    chosen = labels.orderBy(F.xxhash64("_id"), "_id", "_quality").limit(fit_rows)
    labelled = docs.select("doc_id", "text").join(F.broadcast(chosen), F.col("doc_id") == F.col("_id"))
    rows = with_statistics(labelled, ["doc_id", "_quality"]).select("doc_id", "_quality", *[c.alias(f) for f, c in features().items()])
    rows = rows.toPandas().sort_values(["doc_id", "_quality"])
    bad = rows["_quality"].to_numpy() == 0
    if bad.all() or not bad.any():
        return []
    return learn_rules({f: rows[f].to_numpy() for f in features()}, bad)


def apply_quality_rules(docs: DataFrame, labels: DataFrame, columns: Sequence[str] = ("doc_id",), fit_rows: int = FIT_ROWS) -> DataFrame:
    """Documents with their counts and whether they pass the quality rules.

    ``docs`` has ``doc_id`` and ``text``. Returns ``columns`` of it, a struct
    ``_statistics``, ``_base_failed`` (fewer than 50 words, or over half of them in
    repeated three-word phrases), ``_rule`` (number of the learned rule that
    rejects the document, 0 for none) and ``_kept``. Null texts count as empty,
    and empty texts fail. Repeated rows are judged alike.
    """
    rules = fit_rules(docs, labels, fit_rows)
    failed = F.expr("_statistics.n_words < 50 or 100 * _statistics.n_repeat_words > 50 * _statistics.n_words")
    judged = with_statistics(docs, columns).withColumn("_base_failed", failed).withColumn("_rule", verdict(rules, features()))
    return judged.withColumn("_kept", ~F.col("_base_failed") & (F.col("_rule") == 0))
