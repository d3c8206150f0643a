"""Measure audience overlap and cluster seminars and counselors by shared attendees."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotgrid.operators.components import connected_components, build_star_edges
from slotgrid.operators.cooccurrence import (
    build_baskets,
    compute_overlaps,
    count_cooccurrences,
)
from slotgrid.operators.joins import lookup_join, skew_split_join
from slotgrid.plans.enrollment.report import select_seminars
from slotgrid.plans.occupancy.report import select_counselors


def choices(signups: DataFrame, seminars: DataFrame, *columns: str) -> DataFrame:
    """Select ``user_id`` and ``seminar_id`` for sign-ups with a user and a known seminar."""
    user_signups = signups.where("user_id IS NOT NULL").select(
        "user_id", "seminar_id", *columns
    )
    return skew_split_join(
        user_signups, select_seminars(seminars), "seminar_id", "semi"
    )


def audience_overlaps(signups: DataFrame, seminars: DataFrame) -> DataFrame:
    """Count users in both (``shared``) and in ``either`` of overlapping seminars ``a`` < ``b``."""
    return compute_overlaps(
        count_cooccurrences(
            build_baskets(choices(signups, seminars), "user_id", "seminar_id")
        )
    )


def cluster_seminars_into_tracks(
    signups: DataFrame,
    seminars: DataFrame,
    min_shared: int = 3,
    inverse_min_jaccard: int = 20,
) -> DataFrame:
    """Assign each seminar to a track, its connected component in the audience overlap graph.

    Two seminars have an edge if they share at least ``min_shared`` users and their Jaccard
    similarity is at least ``1 / inverse_min_jaccard``. A track's id is its smallest seminar id.
    """
    shared = F.col("shared")
    edges = audience_overlaps(signups, seminars).where(
        (shared >= min_shared) & (shared * inverse_min_jaccard >= F.col("either"))
    )
    members = connected_components(select_seminars(seminars), edges)
    members = members.toDF("seminar_id", "track_id", "track_size")
    attendance = (
        skew_split_join(choices(signups, seminars), members, "seminar_id")
        .groupBy("track_id")
        .agg(F.count_distinct("user_id").alias("track_users"))
    )
    return lookup_join(members, attendance, "track_id", "left").fillna(
        0, ["track_users"]
    )


def independent_counselor_groups(
    counseling: DataFrame, counselors: DataFrame
) -> DataFrame:
    """Group counselors into connected components, so that no two groups share a user."""
    appointments = counseling.select("counselor_id", "user_id").dropna()
    valid_appointments = skew_split_join(
        appointments, select_counselors(counselors), "counselor_id", "semi"
    )
    edges = build_star_edges(valid_appointments, "counselor_id", "user_id")
    groups = connected_components(select_counselors(counselors), edges)
    return groups.toDF("counselor_id", "group_id", "group_size")
