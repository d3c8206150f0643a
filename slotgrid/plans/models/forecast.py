"""Forecasting each seminar's daily sign-ups a week ahead.

Single seminars are too noisy to model alone, so the forecast is made top down: all sign-ups follow
a weekday pattern with weekly growth, and each seminar keeps its recent share of them. Every past
day counts in full, with a weight that fades with its age. Pattern and growth are weighted medians,
so that a flood of copies, or the spike after one reminder campaign, is not forecast to return.
"""

import math
from collections.abc import Iterable, Mapping
from datetime import date
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotgrid.plans.enrollment.report import select_seminars
from slotgrid.plans.evaluation import EvaluationResult
from slotgrid.plans.planning.audiences import choices
from slotgrid.storage.scratch import materialize

DAYS_PER_WEEK = 7

# A day's weight halves with every so many days of age: in the pattern, and in a seminar's share.
PATTERN_HALF_LIFE_DAYS = 28
SHARE_HALF_LIFE_DAYS = 4


def daily_signups(signups: DataFrame, seminars: DataFrame) -> DataFrame:
    """The ``actual`` sign-ups per known seminar and ``signup_date``, where there are any."""
    timed = choices(signups, seminars, "enrolled_at").where("enrolled_at IS NOT NULL")
    per_day = timed.groupBy("seminar_id", F.to_date("enrolled_at").alias("signup_date"))
    return per_day.agg(F.count("*").alias("actual"))


def forecast_week(
    daily: DataFrame,
    seminars: DataFrame,
    first_day: date,
    pattern_half_life: float = PATTERN_HALF_LIFE_DAYS,
    share_half_life: float = SHARE_HALF_LIFE_DAYS,
) -> DataFrame:
    """Every seminar's ``predicted`` sign-ups for a week, learnt only from before ``first_day``.

    One total per calendar day is collected.
    """
    history = daily.withColumn(
        "age", F.datediff(F.lit(first_day), "signup_date")
    ).where("age > 0")
    per_day = history.groupBy("age").agg(F.sum("actual").alias("total"))
    past = dict(per_day.collect())
    totals = _forecast_daily_totals(past, pattern_half_life)

    # The further a day lies above the median day, the less it says about the seminars' shares.
    excess = F.greatest(
        F.col("total") / _decay_weighted_median(past.items(), pattern_half_life, 1) - 1,
        F.lit(0),
    )
    trust = F.pow(0.5, F.col("age") / share_half_life) / (1 + excess**2)
    all_weight = per_day.agg(F.sum(trust * F.col("total"))).first()[0] or 1.0
    share = (F.sum(trust * F.col("actual")) / all_weight).alias("share")
    shares = history.join(per_day, "age").groupBy("seminar_id").agg(share)
    return (
        select_seminars(seminars)
        .join(shares, "seminar_id", "left")
        .select("*", F.posexplode(F.lit(totals)).alias("ahead", "everyone"))
        .select(
            "seminar_id",
            F.date_add(F.lit(first_day), "ahead").alias("signup_date"),
            (F.zeroifnull("share") * F.col("everyone")).alias("predicted"),
        )
    )


def _decay_weighted_median(
    by_age: Iterable[tuple[int, float]], half_life: float, default: float
) -> float:
    """The value with half of all weight on either side, where weights halve with age."""
    ordered = sorted(by_age, key=lambda entry: entry[1])
    below = list(accumulate(0.5 ** (age / half_life) for age, _ in ordered))
    return next(
        (v for (_, v), weight in zip(ordered, below) if 2 * weight >= below[-1]),
        default,
    )


def _forecast_daily_totals(totals: Mapping[int, int], half_life: float) -> list[float]:
    """Seven days' expected sign-ups in all seminars, from past totals by their age in days."""
    logs = {age: math.log(total) for age, total in totals.items()}
    past = {
        age: logs.get(age, -math.inf) for age in range(1, max(totals, default=0) + 1)
    }
    gains = [
        (age, logs[age] - logs[age + DAYS_PER_WEEK])
        for age in logs
        if age + DAYS_PER_WEEK in logs
    ]
    growth = _decay_weighted_median(gains, half_life, 0)
    expected = []
    for ahead in range(DAYS_PER_WEEK):
        alike = [age for age in past if (age + ahead) % DAYS_PER_WEEK == 0] or list(
            past
        )
        grown = [
            (age, past[age] + growth * (age + ahead) / DAYS_PER_WEEK) for age in alike
        ]
        expected.append(math.exp(_decay_weighted_median(grown, half_life, -math.inf)))
    return expected


def backtest_forecast(signups: DataFrame, seminars: DataFrame) -> EvaluationResult:
    """Forecast the last seven days from those before. The baseline repeats the week before."""
    daily = materialize(daily_signups(signups, seminars))
    first_day = daily.agg(F.date_sub(F.max("signup_date"), DAYS_PER_WEEK - 1)).first()[
        0
    ]
    forecast = forecast_week(daily, seminars, first_day or date.today())
    week_before = daily.select(
        "seminar_id", F.date_add("signup_date", DAYS_PER_WEEK), "actual"
    )
    key = ["seminar_id", "signup_date"]
    compared = (
        forecast.where(F.lit(first_day is not None))
        .join(daily, key, "left")
        .join(week_before.toDF(*key, "repeated"), key, "left")
        .fillna(0, ["actual", "repeated"])
    )
    errors = [
        F.expr(f"sum(pow({guess} - actual, 2))") for guess in ("predicted", "repeated")
    ]
    rows = compared.select(*key, "actual", "predicted")
    return EvaluationResult(
        rows, "sum of squared errors", *compared.agg(*errors).first()
    )
