"""Per-group least squares regression, computed from moments that Spark merges across tasks."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Two predictors are treated as collinear if each leaves less than this fraction of the other's variance unexplained.
COLLINEARITY_TOLERANCE = 1e-12
# A fit is treated as exact if its residual variance is below this fraction of the total, i.e. only rounding error.
EXACT_FIT_TOLERANCE = 1e-14


def fit_two_feature_ols(
    df: DataFrame,
    keys: Sequence[Column | str],
    y: str,
    a: str,
    b: str,
    ridge: float = 0.0,
) -> DataFrame:
    """Fit y = intercept + slope_a * a + slope_b * b for each group by ordinary least squares.

    Output columns besides the keys: `observations`, `intercept`, `slope_a`, `slope_b` and `rmse`. The last
    four are null if the fit isn't unique, because a predictor is constant or the two are collinear.
    A positive `ridge` is added to both predictors' variances, which makes every fit unique.
    Runs in a single pass using centred moments, which are numerically stable at any row count.
    """
    moments = df.groupBy(*keys).agg(
        F.count("*").alias("observations"),
        F.expr(f"min({a}) < max({a}) AND min({b}) < max({b})").alias("both_vary"),
        *[
            F.avg(column).alias(f"mean_{name}")
            for name, column in zip("yab", (y, a, b))
        ],
        *[F.var_pop(column).alias(name * 2) for name, column in zip("yab", (y, a, b))],
        F.covar_pop(a, b).alias("ab"),
        F.covar_pop(a, y).alias("ay"),
        F.covar_pop(b, y).alias("by"),
    )
    if ridge:
        moments = moments.withColumns(
            {
                "aa": F.col("aa") + ridge,
                "bb": F.col("bb") + ridge,
                "both_vary": F.lit(True),
            }
        )
    has_unique_fit = (
        f"both_vary AND aa * bb - ab * ab > {COLLINEARITY_TOLERANCE} * aa * bb"
    )
    return (
        moments.selectExpr(
            "*", f"IF({has_unique_fit}, aa * bb - ab * ab, NULL) AS determinant"
        )
        .selectExpr(
            "*",
            "(bb * ay - ab * by) / determinant AS slope_a",
            "(aa * by - ab * ay) / determinant AS slope_b",
        )
        .selectExpr("*", "yy - slope_a * ay - slope_b * by AS unexplained")
        .selectExpr(
            *moments.columns[: len(keys)],
            "observations",
            "mean_y - slope_a * mean_a - slope_b * mean_b AS intercept",
            "slope_a",
            "slope_b",
            f"IF(unexplained < {EXACT_FIT_TOLERANCE} * yy, 0D, sqrt(unexplained)) AS rmse",
        )
    )
