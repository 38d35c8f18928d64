"""Sampling documents so that their tokens meet target shares in several dimensions at once.

Iterative proportional fitting (raking): the tokens of each combination of values are scaled
to one dimension's targets after the other until all of them hold.  The scale becomes the
probability with which a document of that combination is drawn.

Every value has a target of its own.  A table of few combinations is raked on the driver; a
larger one stays in Spark, where each step is an aggregate over one dimension.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skein.operators.common import checked_broadcast, materialize

# Combinations of values up to which the driver rakes them itself.
LOCAL_CELLS = 50_000


def text_form(text: Column) -> Column:
    """What kind of text a document is: a table, a note, an article or a long read."""
    size = F.length(text)
    return (F.when(text.isNull() | (size == 0), "empty").when(F.instr(text, " | ") > 0, "table")
            .when(size < 600, "note").when(size < 6000, "article").otherwise("long read"))


def tempered(tokens: dict[str, float], power: float) -> dict[str, float]:
    """Target shares between the present ones (power 1) and equal ones (power 0)."""
    raised = {value: n ** power for value, n in tokens.items() if n > 0}
    total = sum(raised.values())
    return {value: n / total for value, n in raised.items()}


def rake(tokens: np.ndarray, members: list[np.ndarray], targets: list[np.ndarray],
         tolerance: float = 1e-6, rounds: int = 1_000) -> np.ndarray:
    """Weight of each cell so that weighted tokens meet every target share.

    ``members[d][i]`` is the value of cell i in dimension d, and ``targets[d]`` its shares.
    Values without tokens cannot be met and keep nothing.
    """
    weights = np.ones(len(tokens))
    for _ in range(rounds):
        worst = 0.0
        for value, target in zip(members, targets):
            now = np.bincount(value, weights * tokens, len(target))
            share = now / max(now.sum(), 1e-300)
            factor = np.divide(target, share, out=np.zeros_like(target), where=share > 0)
            weights = weights * factor[value]
            worst = max(worst, float(np.abs(target - share)[share > 0].max(initial=0)))
        if worst < tolerance:
            break
    return weights


def chances(tokens: np.ndarray, weights: np.ndarray, keep: float) -> np.ndarray:
    """Probabilities in proportion to ``weights``, 1 at most, that draw the share ``keep`` of
    all tokens."""
    low, high = 0.0, 1.0
    goal = keep * tokens[weights > 0].sum()
    while (np.minimum(1, high * weights) * tokens).sum() < goal * (1 - 1e-9) and high < 1e300:
        high *= 2
    for _ in range(100):
        middle = (low + high) / 2
        if (np.minimum(1, middle * weights) * tokens).sum() < goal:
            low = middle
        else:
            high = middle
    return np.minimum(1, high * weights)


def _local_odds(cells: DataFrame, powers: dict[str, float], keep: float,
                targets: dict[str, dict[str, float]]) -> DataFrame:
    """The combinations of ``cells`` with the probability ``_p`` of each, found on the driver."""
    table = cells.toPandas()
    sizes = table["_n"].to_numpy(float)
    members, goals = [], []
    for i, name in enumerate(powers):
        codes, values = table[f"_{i}"].factorize()
        present = dict(zip(values, np.bincount(codes, sizes, len(values))))
        goal = targets.get(name) or tempered(present, powers[name])
        members.append(codes)
        goals.append(np.array([goal.get(v, 0.0) for v in values]))
    weights = rake(sizes, members, goals)
    table["_p"] = np.where(sizes > 0, chances(sizes, weights, keep), 1.0)
    return cells.sparkSession.createDataFrame(
        table.drop(columns="_n"), ", ".join(f"_{i} string" for i in range(len(powers))) + ", _p double")


def _spread_odds(cells: DataFrame, powers: dict[str, float], keep: float,
                 targets: dict[str, dict[str, float]], tolerance: float = 1e-6,
                 rounds: int = 1_000) -> DataFrame:
    """``_local_odds`` for any number of combinations.  Also stops when targets that exclude
    each other keep the shares from coming closer."""
    goals = []
    for i, name in enumerate(powers):
        if targets.get(name):
            goal = cells.sparkSession.createDataFrame(
                [(v, float(x)) for v, x in targets[name].items()], f"_{i} string, goal double")
        else:
            raised = (cells.groupBy(f"_{i}").agg(F.sum("_n").alias("n")).where("n > 0")
                      .select(f"_{i}", F.pow("n", F.lit(float(powers[name]))).alias("goal")))
            total = raised.agg(F.sum("goal")).first()[0] or 1.0
            goal = raised.withColumn("goal", F.col("goal") / total)
        goals.append(materialize(goal))

    weighed, before = cells.withColumn("_w", F.lit(1.0)), float("inf")
    for _ in range(rounds):
        worst = 0.0
        for i, goal in enumerate(goals):
            now = materialize(weighed.groupBy(f"_{i}").agg(F.sum(F.col("_w") * F.col("_n")).alias("now"))
                              .join(goal, f"_{i}", "left"))
            total = now.agg(F.sum("now")).first()[0] or 1.0
            share, target = F.col("now") / total, F.coalesce("goal", F.lit(0.0))
            off = now.where("now > 0").agg(F.max(F.abs(target - share))).first()[0]
            worst = max(worst, off or 0.0)
            factors = now.select(f"_{i}", F.when(share > 0, target / share).otherwise(0.0).alias("_f"))
            weighed = materialize(weighed.join(checked_broadcast(factors), f"_{i}")
                                  .withColumn("_w", F.col("_w") * F.col("_f")).drop("_f"))
        if worst < tolerance or worst > before * (1 - 1e-4):
            break
        before = worst

    def drawn(factor: float) -> Column:
        return F.least(F.lit(1.0), F.lit(factor) * F.col("_w"))

    goal = keep * (weighed.where("_w > 0").agg(F.sum("_n")).first()[0] or 0.0) * (1 - 1e-9)
    low, high = -1_000.0, 1_000.0
    while high - low > 1e-9:
        # One pass tries many factors, so few passes are needed.
        steps = np.linspace(low, high, 65)
        sums = weighed.agg(*[F.sum(drawn(2.0 ** x) * F.col("_n")) for x in steps[1:-1]]).first()
        first = 1 + sum((x or 0.0) < goal for x in sums)
        low, high = float(steps[first - 1]), float(steps[first])
    odds = F.when(F.col("_n") > 0, drawn(2.0 ** high)).otherwise(1.0)
    return materialize(weighed.select(*[f"_{i}" for i in range(len(powers))], odds.alias("_p")))


def mix_documents(df: DataFrame, powers: dict[str, float], tokens: Column, keep: float,
                  id_col: str = "doc_id",
                  targets: dict[str, dict[str, float]] | None = None, seed: int = 17) -> DataFrame:
    """The drawn rows of ``df``, with ``mix_probability``, the chance each had.

    ``powers`` names the dimensions and how far each one's shares of ``tokens`` are evened out
    (see ``tempered``); ``targets`` gives shares outright instead.  About the share ``keep`` of
    all tokens is drawn.  No document is drawn twice: where that share of a combination asks
    for more than there is, all of it is taken.  Draws depend on the row's id and ``seed``
    alone, so a recomputed task draws the same rows.

    Nulls are a value of their own.  Rows without tokens are drawn like the others of their
    combination, and all of them if it has no tokens.  An input column ``mix_probability`` is replaced.
    """
    keys = {f"_{i}": F.coalesce(F.col(c).cast("string"), F.lit("(none)")) for i, c in enumerate(powers)}
    cells = materialize(df.select(*[k.alias(i) for i, k in keys.items()], tokens.cast("double").alias("_n"))
                        .groupBy(*keys).agg(F.coalesce(F.sum("_n"), F.lit(0.0)).alias("_n")))
    find = _local_odds if cells.count() <= LOCAL_CELLS else _spread_odds
    odds = find(cells, powers, keep, targets or {})
    draw = F.shiftrightunsigned(F.xxhash64(F.col(id_col), F.lit(seed)), 11) / F.lit(float(1 << 53))
    return (df.drop("mix_probability").withColumns(keys).join(checked_broadcast(odds), list(keys))
            .where(draw < F.col("_p")).withColumnRenamed("_p", "mix_probability").drop(*keys))
