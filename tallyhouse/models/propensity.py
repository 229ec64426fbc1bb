"""Predict each visitor's short-term purchase propensity."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_if,
    exp,
    lit,
    log1p,
    struct,
    unix_micros,
    when,
)

from tallyhouse.functions.numbers import floor_div
from tallyhouse.functions.times import DAY, to_micros
from tallyhouse.scratch import materialize

HORIZON_DAYS = 7
HALF_LIFE_DAYS = 7
REGULARIZATION = 0.01

# Floating-point sums depend on partitioning; rounding the weights keeps scores reproducible.
WEIGHT_DIGITS = 5

_BEHAVIORS = ("fav", "cart", "buy")


def score_purchase_propensity(
    events: DataFrame, cutoff: datetime, horizon_days: int = HORIZON_DAYS
) -> DataFrame:
    """Score each visitor seen before ``cutoff`` by purchase probability over the next ``horizon_days``.

    A logistic regression is trained on features and labels from one horizon earlier, so no data at
    or after the cutoff leaks into ``score``. ``bought`` is the actual outcome, for evaluation.
    """
    age = floor_div(to_micros(cutoff) - 1 - unix_micros("ts"), to_micros(DAY)).alias(
        "age"
    )
    daily_counts = (
        events.filter(col("user_id").isNotNull())
        .filter(col("ts") < cutoff + timedelta(days=horizon_days))
        .groupBy("user_id", age)
        .agg(
            count("*").alias("events"),
            *(count_if(col("behavior") == name).alias(name) for name in _BEHAVIORS),
        )
    )
    visitors = daily_counts.groupBy("user_id").agg(
        _build_example(col("age") - horizon_days, horizon_days).alias("earlier"),
        _build_example(col("age"), horizon_days).alias("now"),
    )
    visitors = materialize(visitors, "visitor-features")
    score = _fit(visitors.select("earlier.*").filter("seen"))
    scoring_examples = visitors.select("user_id", "now.*").filter("seen")
    return scoring_examples.select("user_id", "bought", score.alias("score"))


def _build_example(age: Column, horizon_days: int) -> Column:
    """Build a visitor's point-in-time features and the label for the following horizon.

    ``age`` is the number of whole days before the reference time, and is negative after it.
    """
    is_past = age >= 0
    decay = F.pow(0.5, age / HALF_LIFE_DAYS)
    metrics = [lit(1), col("events"), *map(col, _BEHAVIORS)]
    sum_features = [
        F.sum(when(is_past, metric * weight))
        for metric in metrics
        for weight in (1, decay)
    ]
    age_features = [F.min(when(is_past, age)), F.max(when(is_past, age))]
    return struct(
        bool_or(is_past).alias("seen"),
        array(*(log1p(value) for value in sum_features + age_features)).alias(
            "features"
        ),
        bool_or(age.between(-horizon_days, -1) & (col("buy") > 0)).alias("bought"),
    )


def _fit(examples: DataFrame) -> Column:
    """Fit a model predicting ``bought`` and return its score as an expression over ``features``."""
    num_examples, num_buyers = examples.agg(count("*"), count_if("bought")).first()
    if num_buyers in (0, num_examples):
        return lit((num_buyers + 1) / (num_examples + 2))
    training = examples.select(
        array_to_vector("features").alias("features"),
        col("bought").cast("double").alias("label"),
    )
    model = LogisticRegression(regParam=REGULARIZATION).fit(training)
    margin = lit(round(model.intercept, WEIGHT_DIGITS))
    for index, weight in enumerate(model.coefficients.toArray().tolist()):
        margin += round(weight, WEIGHT_DIGITS) * col("features")[index]
    return 1 / (1 + exp(-margin))
