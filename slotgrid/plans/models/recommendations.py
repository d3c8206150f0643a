"""Learning from sign-ups which further seminars to suggest to each user."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotgrid.functions.clock import interval, timestamp_literal, format_timestamp
from slotgrid.operators.cooccurrence import rank_by_popularity, count_cooccurrences
from slotgrid.operators.joins import lookup_join
from slotgrid.operators.suggestions import recommend_items
from slotgrid.plans.enrollment.report import select_seminars
from slotgrid.plans.evaluation import EvaluationResult
from slotgrid.plans.planning.audiences import choices
from slotgrid.storage.scratch import materialize

NUM_RECOMMENDATIONS = 5
HOLD_OUT = timedelta(days=7)


def backtest_recommendations(
    signups: DataFrame,
    seminars: DataFrame,
    places: int = NUM_RECOMMENDATIONS,
    hold_out: timedelta = HOLD_OUT,
) -> EvaluationResult:
    """Suggest seminars from all but the last ``hold_out`` of choices, and count hits on those.

    The baseline suggests the most popular seminars that the user has not chosen. With a zero
    ``hold_out`` the model learns from everything, as it should for a real mailing.
    """
    latest = signups.agg(format_timestamp(F.max("enrolled_at"))).first()[0]
    cut = timestamp_literal(latest) - interval(hold_out)
    is_late = (F.col("enrolled_at") > cut).eqNullSafe(True)
    seminar = F.col("seminar_id")
    # Both sets are bounded by the catalogue, however many rows a shared account has.
    users = materialize(
        choices(signups, seminars, "enrolled_at")
        .groupBy("user_id")
        .agg(
            F.sort_array(F.collect_set(F.when(~is_late, seminar))).alias("items"),
            F.collect_set(F.when(is_late, seminar)).alias("later"),
        )
        .where(F.size("items") > 0)
    )
    counts = count_cooccurrences(users)
    ranking = rank_by_popularity(select_seminars(seminars), counts)
    suggested = recommend_items(
        users.select("user_id", "items"), counts, ranking, places
    )
    suggested = materialize(suggested.toDF("user_id", "place", "seminar_id", "score"))

    held_out = users.withColumn(
        "seminar_id", F.explode(F.array_except("later", "items"))
    )
    hits = suggested.join(held_out, ["user_id", "seminar_id"]).count()
    baseline = _count_baseline_hits(held_out, ranking.rows, places)
    return EvaluationResult(suggested, "held-out hits", hits, baseline)


def _count_baseline_hits(held_out: DataFrame, ranking: DataFrame, places: int) -> int:
    """How many held-out choices are among their user's most popular unchosen seminars.

    A choice's place is its rank less the number of the user's own seminars that rank higher.
    """
    ranked = lookup_join(
        held_out, ranking.selectExpr("item AS seminar_id", "rank"), "seminar_id"
    )
    near_top = ranked.where(F.col("rank") <= F.size("items") + places)
    own = near_top.select("user_id", "rank", F.explode("items").alias("item"))
    return (
        lookup_join(own, ranking.selectExpr("item", "rank AS own_rank"), "item")
        .groupBy("user_id", "rank")
        .agg(F.expr("count_if(own_rank < rank) AS passed_over"))
        .where(F.col("rank") - F.col("passed_over") <= places)
        .count()
    )
