"""Distribution tails and quantiles as Spark expressions.

Tests reduce a table to a handful of moments; the tail probabilities are
then evaluated on those reduced rows with Apache Commons Math, which ships
with Spark, through ``reflect``. Nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_BETA = "org.apache.commons.math3.special.Beta"
_GAMMA = "org.apache.commons.math3.special.Gamma"
_ERF = "org.apache.commons.math3.special.Erf"

# Standard normal quantiles used by power calculations.
Z_975 = 1.959963984540054
Z_80 = 0.8416212335729143


def _d(c) -> Column:
    return (F.col(c) if isinstance(c, str) else c).cast("double")


def _call(cls: str, method: str, *args: Column) -> Column:
    return F.reflect(F.lit(cls), F.lit(method), *args).cast("double")


def reg_beta(x, a, b) -> Column:
    """Regularised incomplete beta I_x(a, b); NULL when any input is NULL."""
    x, a, b = _d(x), _d(a), _d(b)
    return F.when(x.isNotNull() & a.isNotNull() & b.isNotNull(),
                  _call(_BETA, "regularizedBeta", x, a, b))


def t_two_sided(t, df) -> Column:
    """Two-sided p of Student's t with ``df`` degrees of freedom."""
    t, df = _d(t), _d(df)
    ok = t.isNotNull() & df.isNotNull() & (df > 0) & ~F.isnan(t)
    return F.when(ok, reg_beta(df / (df + t * t), df / 2.0, F.lit(0.5)))


def normal_two_sided(z) -> Column:
    """Two-sided p of a standard normal statistic."""
    z = _d(z)
    return F.when(z.isNotNull() & ~F.isnan(z),
                  _call(_ERF, "erfc", F.abs(z) / F.lit(2.0 ** 0.5)))


def chi2_upper(x, dof) -> Column:
    """Upper tail of the chi-square distribution."""
    x, dof = _d(x), _d(dof)
    return F.when(x.isNotNull() & dof.isNotNull() & (dof > 0),
                  F.when(x <= 0, F.lit(1.0)).otherwise(
                      _call(_GAMMA, "regularizedGammaQ", dof / 2.0, x / 2.0)))


def f_upper(f, d1, d2) -> Column:
    """Upper tail of the F distribution with (d1, d2) degrees of freedom."""
    f, d1, d2 = _d(f), _d(d1), _d(d2)
    ok = f.isNotNull() & (d1 > 0) & (d2 > 0)
    return F.when(ok, F.when(f <= 0, F.lit(1.0)).otherwise(
        reg_beta(d2 / (d2 + d1 * f), d2 / 2.0, d1 / 2.0)))


def t_quantile(p: float, df, iterations: int = 70) -> Column:
    """Quantile ``p`` (> 0.5) of Student's t by bisection on the two-sided tail.

    Evaluated once per reduced row; 70 halvings of [0, 1e6] reach double
    precision.
    """
    df = _d(df)
    tail = F.lit(2.0 * (1.0 - p))

    def step(acc, _i):
        mid = (acc["lo"] + acc["hi"]) / 2.0
        p_mid = _call(_BETA, "regularizedBeta", df / (df + mid * mid), df / 2.0,
                      F.lit(0.5))
        return F.when(p_mid > tail,
                      F.struct(mid.alias("lo"), acc["hi"].alias("hi"))
                      ).otherwise(F.struct(acc["lo"].alias("lo"), mid.alias("hi")))

    init = F.struct(F.lit(0.0).alias("lo"), F.lit(1e6).alias("hi"))
    return F.when(df > 0, F.aggregate(F.sequence(F.lit(1), F.lit(iterations)), init, step,
                                      lambda acc: (acc["lo"] + acc["hi"]) / 2.0))
