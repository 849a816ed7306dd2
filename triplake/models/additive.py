"""Additive models that are fitted on pre-aggregated data, stored as a weights table and scored with joins.

A model has an intercept, a coefficient per numeric column and an effect per level of each categorical column. Trips
with identical features are first aggregated into one weighted row, so training passes don't scale with trip count.

MLlib fits the numeric columns and the low-cardinality columns, such as the hour, whose levels this library defines.
High-cardinality columns, such as zones, may have any number of levels. Each of those levels gets its regularised
mean residual from a group-by aggregation, and the two steps alternate (backfitting).
"""

import logging
from collections.abc import Mapping, Sequence

from pyspark.ml.feature import CountVectorizer, VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression, LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from triplake.functions.numbers import clamp
from triplake.operators.cleaning import union_all
from triplake.operators.lookup import materialise_lookup, broadcast_if_small
from triplake.sources.constants import create_literal_df

log = logging.getLogger(__name__)

# Cap the Newton step on log odds, which overshoots when it starts far from the optimum.
MAX_LOGISTIC_STEP = 2.0

# `level` is null for the intercept and the numeric coefficients.
WEIGHTS_SCHEMA = "feature string, level string, weight double"
INTERCEPT = "intercept"

Weight = tuple[str, str | None, float]


def fit_additive_model(
    aggregated_df: DataFrame,
    numeric_cols: Sequence[str],
    low_cardinality_cols: Sequence[str],
    high_cardinality_cols: Sequence[str],
    logistic: bool = False,
    prior_weight: float = 5.0,
    num_iterations: int = 3,
) -> DataFrame:
    """Fit an additive model and return its weights table.

    Each row of `aggregated_df` holds the mean `label` of `trips` trips. Checkpoint it before calling.
    With `logistic`, the label is the fraction of trips with the outcome and the model predicts its log odds.
    `prior_weight` is the ridge penalty, expressed as the sample weight at which an effect is shrunk by half.
    Order `high_cardinality_cols` from coarse to fine, so that a level with few trips shrinks towards its parent.
    """
    trip_count, label_sum = aggregated_df.selectExpr(
        "sum(trips)", "sum(trips * label)"
    ).first()
    if not trip_count:
        log.warning("There are no trips to train on; the model is neutral")
        return create_literal_df(
            aggregated_df.sparkSession, [(INTERCEPT, None, 0.0)], WEIGHTS_SCHEMA
        )

    tokens = F.array_compact(
        F.array(
            *[
                F.expr(f"concat('{name}=', string({name}))")
                for name in low_cardinality_cols
            ]
        )
    )
    aggregated_df = aggregated_df.withColumn("tokens", tokens)
    encoder = CountVectorizer(inputCol="tokens", outputCol="levels").fit(aggregated_df)
    encoded_df = VectorAssembler(
        inputCols=[*numeric_cols, "levels"], outputCol="features"
    ).transform(encoder.transform(aggregated_df))
    features = [(name, None) for name in numeric_cols] + [
        token.split("=", 1) for token in encoder.vocabulary
    ]

    # MLlib's penalty is relative to the total weight, to which a trip with a binary outcome contributes p * (1 - p).
    if logistic:
        base_rate = (label_sum + 1) / (trip_count + 2)
        penalty = prior_weight / (trip_count * base_rate * (1 - base_rate))
        estimator = GeneralizedLinearRegression(
            family="binomial", regParam=penalty, tol=1e-3, offsetCol="score"
        )
    else:
        estimator = LinearRegression(
            solver="normal", standardization=False, regParam=prior_weight / trip_count
        )

    effects: dict[str, DataFrame] = {}
    for _ in range(num_iterations):
        label = F.col("label") if logistic else F.col("label") - F.col("score")
        training_df = _with_effects(encoded_df, F.lit(0.0), effects)
        training_df = training_df.select(
            "features", label.alias("label"), "trips", "score"
        )
        try:
            model = estimator.setWeightCol("trips").fit(training_df.persist())
        finally:
            training_df.unpersist()
        weights = [
            (*feature, float(weight))
            for feature, weight in zip(features, model.coefficients.toArray())
        ]
        weights.append((INTERCEPT, None, model.intercept))
        for name in high_cardinality_cols:
            scored_df = _with_effects(
                aggregated_df, _build_score_expr(weights), effects
            )
            effects[name] = materialise_lookup(
                _refit_effects(scored_df, name, logistic, prior_weight)
            )

    weight_dfs = [
        effect_df.selectExpr(
            f"'{name}' AS feature",
            f"string({name}) AS level",
            f"{name}_effect AS weight",
        )
        for name, effect_df in effects.items()
    ]
    return union_all(
        [
            create_literal_df(aggregated_df.sparkSession, weights, WEIGHTS_SCHEMA),
            *weight_dfs,
        ]
    )


def with_score(
    df: DataFrame, weights_df: DataFrame, high_cardinality_cols: Sequence[str]
) -> DataFrame:
    """Add the model's linear predictor as a `score` column. Levels not seen in training contribute zero.

    The input isn't shuffled unless the high-cardinality columns have too many levels to broadcast.
    """
    dtypes = dict(df.dtypes)
    num_weights = weights_df.count()
    effects = {
        name: weights_df.filter(F.col("feature") == name).select(
            F.col("level").try_cast(dtypes[name]).alias(name),
            F.col("weight").alias(f"{name}_effect"),
        )
        for name in high_cardinality_cols
    }
    inline_weights = weights_df.filter(
        ~F.col("feature").isin(*high_cardinality_cols)
    ).collect()
    return _with_effects(
        df,
        _build_score_expr(inline_weights),
        {name: broadcast_if_small(effects[name], num_weights) for name in effects},
    )


def _build_score_expr(weights: Sequence[Weight]) -> Column:
    """Build one expression that sums the intercept, numeric terms and low-cardinality effects."""
    coefficients = {name: weight for name, level, weight in weights if level is None}
    terms = [
        F.lit(coefficients.pop(INTERCEPT)),
        *(coef * F.col(name) for name, coef in coefficients.items()),
    ]
    for name in sorted({name for name, level, _ in weights if level is not None}):
        cases = " ".join(
            f"WHEN '{level}' THEN {weight!r}D"
            for feature, level, weight in weights
            if feature == name
        )
        terms.append(F.expr(f"CASE string({name}) {cases} ELSE 0D END"))
    return sum(terms)


def _with_effects(
    df: DataFrame, score: Column, effects: Mapping[str, DataFrame]
) -> DataFrame:
    for name, effect_df in effects.items():
        df = df.join(effect_df, name, "left")
        score += F.coalesce(f"{name}_effect", F.lit(0.0))
    return df.withColumn("score", score)


def _refit_effects(
    scored_df: DataFrame, feature_col: str, logistic: bool, prior_weight: float
) -> DataFrame:
    """Update each level's effect with one Newton step on the penalised likelihood (exact for a linear model)."""
    effect_col = f"{feature_col}_effect"
    current_effect = (
        F.coalesce(F.max(effect_col), F.lit(0.0))
        if effect_col in scored_df.columns
        else F.lit(0.0)
    )
    prediction = F.expr("1 / (1 + exp(-score))" if logistic else "score")
    hessian = F.sum(F.col("trips") * (prediction * (1 - prediction) if logistic else 1))
    step = (
        F.sum(F.col("trips") * (F.col("label") - prediction))
        - prior_weight * current_effect
    ) / (hessian + prior_weight)
    step = clamp(step, -MAX_LOGISTIC_STEP, MAX_LOGISTIC_STEP) if logistic else step
    return (
        scored_df.filter(F.col(feature_col).isNotNull())
        .groupBy(feature_col)
        .agg((current_effect + step).alias(effect_col))
    )
