"""Quality filter by robust multivariate outliers, for each language and source.

Each text is a vector of transformed statistics. A minimum-covariance-determinant
estimate describes the usual texts of a cell, one language of one source: the centre
and covariance of those three quarters of its texts that lie closest together.
Texts too far from the centre, in Mahalanobis distance, are rejected. All texts take
part in the estimate. It is refined in steps, each an aggregation over the table,
so a source with a third of all texts is no heavier for any task than a small one.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corrgraph.llm.storage import saved
from corrgraph.llm.text_stats import text_counts

#: The vector's parts, and the spread that is normal for each even where a cell shows less.
PARTS = {
    "log(n_words)": 1.0,
    "word_chars / n_words": 0.5,
    "log1p(n_symbols / n_words)": 0.05,
    "n_dup_lines / n_lines": 0.1,
    "n_repeat_words / n_words": 0.15,
}
NAMES = [f"x{i}" for i in range(len(PARTS))]
CENTRAL = 0.75
FEWEST = 200


def chi2_cdf(x: float, k: int) -> float:
    """The chi-squared distribution function with ``k`` degrees of freedom."""
    value, at = (math.erf(math.sqrt(x / 2)), 1) if k % 2 else (1 - math.exp(-x / 2), 2)
    while at < k:
        value -= (x / 2) ** (at / 2) * math.exp(-x / 2) / math.gamma(at / 2 + 1)
        at += 2
    return value


def chi2_quantile(p: float, k: int) -> float:
    low, high = 0.0, 1000.0
    for _ in range(80):
        middle = (low + high) / 2
        low, high = (middle, high) if chi2_cdf(middle, k) < p else (low, middle)
    return high


def _cells(vectors: DataFrame) -> DataFrame:
    """Adds ``cell``: language and source, or the language, or all, whichever has ``FEWEST`` texts first."""
    sizes = vectors.groupBy("lang", "source").agg(F.count("*").alias("n"))
    by_lang = F.expr("sum(if(n < {0}, n, 0)) over (partition by lang)".format(FEWEST))
    cell = (
        F.when(F.col("n") >= FEWEST, F.to_json(F.struct("lang", "source")))
        .when(by_lang >= FEWEST, F.to_json(F.struct("lang")))
        .otherwise("all")
    )
    cells = saved(sizes.select(F.col("lang").alias("l"), F.col("source").alias("s"), cell.alias("cell")))
    same = F.col("lang").eqNullSafe(F.col("l")) & F.col("source").eqNullSafe(F.col("s"))
    return saved(vectors.join(cells, same).drop("l", "s"))


def _inverted(rows: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Centre and inverse covariance from a cell's moments; the normal spread keeps the matrix regular."""
    d = len(PARTS)
    scale = CENTRAL / chi2_cdf(chi2_quantile(CENTRAL, d), d + 2)
    for part in rows:
        moments = part.drop(columns="cell").to_numpy(float)
        spread = np.zeros((len(part), d, d))
        i, j = np.triu_indices(d)
        spread[:, i, j] = spread[:, j, i] = moments[:, d:]
        inverse = np.linalg.inv(scale * spread + np.diag(np.square(list(PARTS.values()))))
        yield pd.DataFrame({"cell": part["cell"], "centre": list(moments[:, :d]), "inverse": list(inverse.reshape(-1, d * d))})


def _distance() -> Column:
    """Squared Mahalanobis distance from the cell's centre."""
    d = len(NAMES)
    off = [F.col(x) - F.col("centre")[i] for i, x in enumerate(NAMES)]
    return sum((F.col("inverse")[i * d + j] * off[i] * off[j] for i in range(d) for j in range(d)), F.lit(0.0))


def _estimate(texts: DataFrame) -> DataFrame:
    """``(cell, centre, inverse)`` from the texts given for each cell."""
    means = [F.avg(x) for x in NAMES]
    products = [F.covar_pop(x, y) for i, x in enumerate(NAMES) for y in NAMES[i:]]
    moments = texts.groupBy("cell").agg(*[m.alias(f"m{i}") for i, m in enumerate(means + products)])
    return saved(moments.mapInPandas(_inverted, "cell string, centre array<double>, inverse array<double>"))


def judge(docs: DataFrame, rejected_share: float = 1e-5, steps: int = 5) -> DataFrame:
    """Verdicts on whole texts: their counts, ``base_failed``, ``distance`` and ``kept``, one row for each of ``docs``.

    ``base_failed`` marks texts with fewer than 20 words or with over 30 % of their words in repeated runs; they
    aren't kept and don't enter the estimates. Of normally distributed texts, ``rejected_share`` would
    be rejected. Null languages and sources are values of their own. Null and empty texts fail.
    """
    failed = F.expr("n_words < 20 or 100 * n_repeat_words > 30 * n_words")
    parts = {x: F.when(~F.col("base_failed"), F.expr(part)).cast("double") for x, part in zip(NAMES, PARTS)}
    counted = saved(text_counts(docs).withColumn("base_failed", failed).withColumns(parts))
    usual = _cells(counted.where("not base_failed").select("doc_id", "lang", "source", *NAMES))
    middles = usual.groupBy("cell").agg(*[F.percentile_approx(x, 0.5).alias(f"c{i}") for i, x in enumerate(NAMES)])
    # the first subset: the texts closest to the median, measured in normal spreads
    spreads = [1 / s**2 if i == j else 0.0 for i, s in enumerate(PARTS.values()) for j in range(len(PARTS))]
    model = saved(middles.select("cell", F.array(*[f"c{i}" for i in range(len(NAMES))]).alias("centre"), F.array(*map(F.lit, spreads)).alias("inverse")))
    for _ in range(steps):
        measured = usual.join(model, "cell").select("cell", *NAMES, _distance().alias("distance"))
        reach = saved(measured.groupBy("cell").agg(F.percentile_approx("distance", CENTRAL).alias("reach")))
        model = _estimate(measured.join(reach, "cell").where("distance <= reach"))
    cells = usual.select("lang", "source", "cell").distinct().join(model, "cell").withColumnsRenamed({"lang": "l", "source": "s"})
    same = F.col("lang").eqNullSafe(F.col("l")) & F.col("source").eqNullSafe(F.col("s"))
    judged = counted.join(saved(cells), same, "left").withColumn("distance", F.sqrt(_distance()))
    limit = math.sqrt(chi2_quantile(1 - rejected_share, len(PARTS)))
    kept = ~F.col("base_failed") & (F.col("distance") <= limit)
    return judged.withColumn("kept", F.coalesce(kept, F.lit(False))).drop("l", "s", "cell", "centre", "inverse", *NAMES)
