"""Statistical models fitted on Spark: least squares from one aggregate pass.

Only sufficient statistics (means and covariances, a handful of numbers) reach the
driver; the rows stay on the executors.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def least_squares(df: DataFrame, target: str, inputs: Sequence[str]) -> tuple[list[float], float, float]:
    """Ordinary least squares with intercept, every row weighted equally.

    Returns ([intercept, *coefficients], r2, rows). Means and population covariances are
    aggregated in one pass with Spark's numerically stable merging; the k-by-k normal
    equations on centred data are then solved on the driver.
    """
    cols = [F.col(c).cast("double") for c in (target, *inputs)]
    names = ["y", *[f"x{i}" for i in range(len(inputs))]]
    data = df.select(*[c.alias(n) for c, n in zip(cols, names)]).dropna()
    aggs = [F.count(F.lit(1)).alias("n")]
    aggs += [F.avg(n).alias(f"m_{n}") for n in names]
    for i, a in enumerate(names):
        for b in names[i:]:
            aggs.append(F.covar_pop(a, b).alias(f"c_{a}_{b}"))
    s = data.agg(*aggs).first()
    rows = s["n"]
    k = len(inputs)
    if not rows:
        return [float("nan")] * (k + 1), float("nan"), 0

    def cov(a: str, b: str) -> float:
        key = f"c_{a}_{b}" if f"c_{a}_{b}" in s.asDict() else f"c_{b}_{a}"
        return float(s[key])

    xs = names[1:]
    sxx = np.array([[cov(a, b) for b in xs] for a in xs])
    sxy = np.array([cov(a, "y") for a in xs])
    beta = np.linalg.lstsq(sxx, sxy, rcond=None)[0]  # the shortest solution if inputs are collinear
    intercept = float(s["m_y"]) - float(sum(beta[i] * float(s[f"m_{x}"]) for i, x in enumerate(xs)))
    syy = cov("y", "y")
    r2 = float(beta @ sxy / syy) if syy > 0 else float("nan")
    return [intercept, *[float(b) for b in beta]], r2, rows
