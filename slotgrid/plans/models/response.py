"""Predicting which recipients will sign up after a message.

A logistic regression learns from how each user took earlier messages and from how often they signed
up unprompted. Each past delivery is one example, described by the rest of its user's history.
"""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotgrid.functions.clock import timestamp_literal, format_timestamp
from slotgrid.plans.evaluation import EvaluationResult
from slotgrid.plans.reminders.insights import deliveries_with_responses
from slotgrid.storage.scratch import materialize

_HISTORY_COLUMNS = ["answered", "ignored", "unprompted"]


def backtest_response_model(
    send_log: DataFrame, signups: DataFrame
) -> EvaluationResult:
    """Predict the latest campaign's conversions from what was known before its first delivery.

    The baseline scores each user by their number of earlier conversions.
    """
    deliveries = materialize(deliveries_with_responses(send_log, signups))
    campaign, cut = _latest_campaign(deliveries)
    recipients = deliveries.where(F.col("campaign") == campaign).select(
        "user_id", "campaign", F.isnotnull("responded_at").alias("converted")
    )
    scored = materialize(
        predict_responses(recipients, user_histories(deliveries, signups, cut))
    )
    tally = materialize(scored.groupBy("converted", "probability", "answered").count())
    has_both = tally.select("converted").distinct().count() == 2
    areas = [
        _area_under_roc(tally, by) if has_both else None
        for by in ("probability", "answered")
    ]
    return EvaluationResult(
        scored.drop(*_HISTORY_COLUMNS), "area under the ROC curve", *areas
    )


def user_histories(deliveries: DataFrame, signups: DataFrame, cut: Column) -> DataFrame:
    """Each user's ``answered`` and ``ignored`` messages and ``unprompted`` sign-ups by ``cut``."""
    answered = (F.col("responded_at") < cut).eqNullSafe(True).cast("int")
    messages = deliveries.where(F.col("delivered_at") < cut)
    earlier_signups = signups.where(
        F.isnotnull("user_id") & (F.col("enrolled_at") < cut)
    )
    return materialize(
        messages.select("user_id", answered, 1 - answered, -answered)
        .union(earlier_signups.selectExpr("user_id", "0", "0", "1"))
        .toDF("user_id", *_HISTORY_COLUMNS)
        .groupBy("user_id")
        .agg(
            *[
                F.greatest(F.sum(name), F.lit(0)).alias(name)
                for name in _HISTORY_COLUMNS
            ]
        )
    )


def predict_responses(recipients: DataFrame, histories: DataFrame) -> DataFrame:
    """Add to each recipient their history and the ``probability`` that they respond."""
    described = recipients.join(histories, "user_id", "left").fillna(
        0, _HISTORY_COLUMNS
    )
    return described.withColumn(
        "probability", _fit(_build_training_examples(histories))
    )


def _build_training_examples(histories: DataFrame) -> DataFrame:
    """Each past delivery's ``label`` and its user's other history; equal ones as a ``weight``."""
    alike = materialize(histories.groupBy(*_HISTORY_COLUMNS).count())

    def leaving_out(kind: str, label: int) -> DataFrame:
        deliveries = F.col(kind)
        return alike.where(deliveries > 0).withColumns(
            {
                "label": F.lit(label),
                "weight": F.col("count") * deliveries,
                kind: deliveries - 1,
            }
        )

    return leaving_out("answered", 1).union(leaving_out("ignored", 0))


def _feature_columns() -> list[Column]:
    never_signed_up = F.col("answered") + F.col("unprompted") == 0
    return [
        *[F.log1p(name) for name in _HISTORY_COLUMNS],
        never_signed_up.cast("double"),
    ]


def _fit(examples: DataFrame) -> Column:
    """The fitted probability as an expression; a smoothed rate unless both labels occur."""
    per_label = dict(examples.groupBy("label").agg(F.sum("weight")).collect())
    if len(per_label) < 2:
        return F.lit((per_label.get(1, 0) + 1) / (sum(per_label.values()) + 2))
    training = examples.withColumn(
        "features", array_to_vector(F.array(*_feature_columns()))
    )
    model = LogisticRegression(weightCol="weight", regParam=1e-4, tol=1e-4).fit(
        training
    )
    terms = [
        float(weight) * feature
        for weight, feature in zip(model.coefficients, _feature_columns())
    ]
    return 1 / (1 + F.exp(-sum(terms, F.lit(model.intercept))))


def _latest_campaign(deliveries: DataFrame) -> tuple[Column, Column]:
    """The campaign of the latest delivery and the time of its first; nulls without deliveries."""
    spans = deliveries.groupBy("campaign").agg(
        format_timestamp(F.min("delivered_at")).alias("began"),
        F.max("delivered_at").alias("ended"),
    )
    latest = (
        spans.orderBy(F.desc("ended"), F.desc("campaign"))
        .select("campaign", "began")
        .first()
    )
    campaign, began = latest or (None, None)
    return F.lit(campaign), timestamp_literal(began)


def _area_under_roc(tally: DataFrame, score: str) -> float:
    scores = tally.select(
        F.col(score).cast("double"), F.col("converted").cast("double"), "count"
    )
    exact = BinaryClassificationEvaluator(
        rawPredictionCol=score, labelCol="converted", weightCol="count", numBins=0
    )
    return exact.evaluate(scores)
