"""Empirical Bayes for rates in nested groups, such as pages of hosts of domains.

Sparse groups are shrunk towards the level above, by how much groups of that
level really differ. For every level this estimates ``rho``, the share of the
variance of single outcomes that lies between groups of the same parent. A group's
prior comes from all other groups, through the levels above, and never from its own
outcomes, so none counts twice. It is as uncertain as they leave it: the
uncertainty of each level's mean is handed down with the mean.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: What ``rho`` is assumed to be without data, and how many pairs of outcomes that assumption counts for.
USUAL_RHO, USUAL_WEIGHT = 1 / 11, 1.0


def _between_groups(groups: DataFrame, parents: Sequence[str]) -> float:
    """``rho`` of groups (n, hits) within their parents: analysis of variance, summed over all parents."""
    n, hits = F.col("n"), F.col("hits")
    of_parent = groups.where("n > 0").groupBy(*parents).agg(
        F.count("*").alias("groups"), F.sum(n).alias("total"), F.sum(hits).alias("hits"), F.sum(n * n).alias("squares"), F.sum(hits * hits / n).alias("explained"))
    total, rate, apart = F.col("total"), F.col("hits") / F.col("total"), F.col("groups") - 1
    chance = rate * (1 - rate) * total / F.greatest(total - 1, F.lit(1.0))
    sums = of_parent.agg(
        F.sum(F.col("explained") - total * rate * rate - chance * apart).alias("spread"),
        F.sum(chance * (total - F.col("squares") / total - apart)).alias("possible"),
    ).first()
    rho = ((sums["spread"] or 0.0) + USUAL_RHO * USUAL_WEIGHT) / (max(sums["possible"] or 0.0, 0.0) + USUAL_WEIGHT)
    return min(max(rho, 1e-3), 0.9)


def _weight(rho: float) -> Column:
    """How much one outcome says about the level above: outcomes of one group resemble each other."""
    return 1 / (1 + F.greatest(F.col("n") - 1, F.lit(0.0)) * rho)


def with_priors(groups: DataFrame, levels: Sequence[str]) -> DataFrame:
    """Add the beta prior of each group's rate, ``prior_hits`` and ``prior_misses``.

    ``groups`` has one row for each combination of ``levels`` (from the widest to the
    narrowest; nulls are a value like any other), with ``n`` outcomes, which may be 0,
    of which ``hits`` are positive. The mean over everything starts from a flat prior.
    """
    tables = [groups.select(*levels, F.col("n").cast("double").alias("n"), F.col("hits").cast("double").alias("hits"))]
    rhos: list[float] = []
    for depth in range(len(levels) - 1, -1, -1):
        rhos.insert(0, _between_groups(tables[0], levels[:depth]))
        weight = _weight(rhos[0])
        sums = [F.coalesce(F.sum(F.col(c) * weight), F.lit(0.0)).alias(c) for c in ("n", "hits")]
        tables.insert(0, tables[0].groupBy(*levels[:depth]).agg(*sums))
    above = tables[0].select((F.col("hits") + 1).alias("a"), (F.col("n") - F.col("hits") + 1).alias("b"))
    for depth, (rho, table) in enumerate(zip(rhos, tables[1:])):
        weight, shared = _weight(rho), levels[:depth]
        same = F.lit(True)
        for level in shared:
            same = same & table[level].eqNullSafe(F.col(f"of_{level}"))
        joined = table.join(above.withColumnsRenamed({c: f"of_{c}" for c in shared}), same) if shared else table.crossJoin(F.broadcast(above))
        a, b = F.col("a") - F.col("hits") * weight, F.col("b") - (F.col("n") - F.col("hits")) * weight  # without the group's own outcomes
        strength = 1 / (rho + (1 - rho) / (a + b + 1)) - 1
        priors = joined.select(*[table[c] for c in levels[: depth + 1]], "n", "hits", (strength * a / (a + b)).alias("prior_hits"), (strength * b / (a + b)).alias("prior_misses"))
        above = priors.select(*levels[: depth + 1], (F.col("prior_hits") + F.col("hits")).alias("a"), (F.col("prior_misses") + F.col("n") - F.col("hits")).alias("b"))
    return priors
