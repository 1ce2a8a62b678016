"""Linear models fitted with MLlib and scored as plain SQL expressions.

Training rows are those with a non-null ``label``. Features are SQL expressions; nulls become 0.
"""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeward.functions.columns import alias_expressions
from lakeward.operators.joins import salted_lookup_join

# A minimal ridge penalty keeps coefficients from diverging on separable or collinear features.
_REG_PARAM = 1e-4
_NUM_FOLDS = 5


def with_target_encoding(
    df: DataFrame, row_id: str, target_sql: str, **prior_weights: int
) -> DataFrame:
    """Add ``<column>_effect`` for each named column: the group's mean target minus the global mean.

    ``target_sql`` must be null outside the training rows. Group means are smoothed toward the
    global mean, using the column's prior weight as a pseudo-count. Training rows are encoded
    out-of-fold to prevent target leakage.
    """
    global_mean = df.selectExpr(f"coalesce(avg({target_sql}), 0)").collect()[0][0]
    encoded_df = folds_df = df.selectExpr(
        "*",
        f"{target_sql} - {global_mean!r}D AS _excess",
        f"IF({target_sql} IS NULL, {_NUM_FOLDS}, pmod(hash({row_id}), {_NUM_FOLDS})) AS _fold",
    )
    for column, prior_weight in prior_weights.items():
        out_of_fold_exprs = (
            f"IF(_fold = {fold}, NULL, _excess)" for fold in range(_NUM_FOLDS + 1)
        )
        effects_sql = ", ".join(
            f"sum({expr}) / (count({expr}) + {prior_weight})"
            for expr in out_of_fold_exprs
        )
        effects_df = folds_df.groupBy(column).agg(
            *alias_expressions(_effects=f"array({effects_sql})")
        )
        encoded_df = salted_lookup_join(
            encoded_df, effects_df, [column], keys_from=df
        ).selectExpr("* EXCEPT (_effects)", f"_effects[_fold] AS {column}_effect")
    return encoded_df.drop("_excess", "_fold")


def fit_logistic_regression(df: DataFrame, features: Sequence[str]) -> str:
    """Fit a logistic regression and return SQL for the probability of label 1.

    Falls back to the smoothed positive rate if either class is missing.
    """
    positive_count, label_count = df.selectExpr(
        "count_if(label = 1)", "count(label)"
    ).first()
    if positive_count in (0, label_count):
        return f"{(positive_count + 1) / (label_count + 2)!r}D"
    model = LogisticRegression(regParam=_REG_PARAM, tol=1e-4).fit(
        _build_training_data(df, features)
    )
    return f"1 / (1 + exp(-{_linear_predictor_sql(model.intercept, model.coefficients, features)}))"


def fit_linear_regression(df: DataFrame, features: Sequence[str]) -> str:
    """Fit a least-squares model and return SQL for its prediction, or 0 if there are no labels."""
    min_label, max_label = df.selectExpr("min(label)", "max(label)").first()
    if min_label == max_label:
        return f"{float(min_label or 0)!r}D"
    model = LinearRegression(regParam=_REG_PARAM, solver="normal").fit(
        _build_training_data(df, features)
    )
    return _linear_predictor_sql(model.intercept, model.coefficients, features)


def _numeric_feature_sql(feature: str) -> str:
    return f"coalesce(double({feature}), 0)"


def _build_training_data(df: DataFrame, features: Sequence[str]) -> DataFrame:
    vector = array_to_vector(
        F.expr(f"array({', '.join(map(_numeric_feature_sql, features))})")
    )
    return df.filter("label IS NOT NULL").select("label", vector.alias("features"))


def _linear_predictor_sql(
    intercept: float, weights: Sequence[float], features: Sequence[str]
) -> str:
    terms = (
        f"{float(weight)!r}D * {_numeric_feature_sql(feature)}"
        for weight, feature in zip(weights, features)
    )
    return f"({intercept!r}D + {' + '.join(terms)})"
