"""Key integrity and cross-table consistency checks for the source tables."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotgrid.operators.cooccurrence import build_baskets
from slotgrid.operators.joins import broadcast_if_small, lookup_join
from slotgrid.operators.keys import audit_key
from slotgrid.plans.enrollment.upkeep import SIGNUP_KEY
from slotgrid.plans.occupancy.report import SLOT_KEY
from slotgrid.plans.planning.audiences import choices
from slotgrid.sources.schemas import SIGNUPS
from slotgrid.sources.tables import Sources


def audit_source_keys(sources: Sources) -> DataFrame:
    """Count primary and foreign key violations for each table whose key the jobs rely on."""
    user_ids = sources.users.select("user_id")
    signup_foreign_keys = {
        "seminar_id": broadcast_if_small(sources.seminars.select("id")),
        "seminar_number": broadcast_if_small(sources.slots.select("seminar_number")),
        "user_id": user_ids,
    }
    slot_foreign_keys = {
        "counselor_id": sources.counselors.select("id"),
        "user_id": user_ids,
    }
    audits = {
        "seminar_numbers": audit_key(sources.slots, ["seminar_number"]),
        SIGNUPS: audit_key(sources.signups, SIGNUP_KEY, signup_foreign_keys),
        "counseling": audit_key(sources.counseling, SLOT_KEY, slot_foreign_keys),
        "bot_users": audit_key(user_ids, ["user_id"]),
    }
    results = [
        audit.select(F.lit(name).alias("table_name"), "*")
        for name, audit in audits.items()
    ]
    return reduce(lambda acc, df: acc.union(df), results)


def reconcile_user_seminars(
    users: DataFrame, signups: DataFrame, seminars: DataFrame
) -> DataFrame:
    """Reconcile each user's stored seminar title, which reminders use, with their sign-ups.

    Titles are resolved to IDs first, so sign-ups are shuffled only once and without text columns.
    """
    user_baskets = build_baskets(choices(signups, seminars), "user_id", "seminar_id")
    ids_by_title = build_baskets(seminars, "title", "id").toDF("seminar", "meant")
    user_seminars = lookup_join(
        users.select("user_id", "seminar").distinct(), user_baskets, "user_id", "left"
    )
    is_prompted = F.isnull("seminar")
    is_signed_up = F.isnotnull("items")
    status = (
        F.when(is_prompted & is_signed_up, "prompted_but_signed_up")
        .when(is_prompted, "not_signed_up")
        .when(~is_signed_up, "reminded_but_not_signed_up")
        .when(F.arrays_overlap("items", "meant"), "match")
        .otherwise("other_seminar")
    )
    n_seminars = F.zeroifnull(F.array_size("items")).cast("long")
    return lookup_join(
        user_seminars, broadcast_if_small(ids_by_title), "seminar", "left"
    ).select(
        "user_id", "seminar", n_seminars.alias("n_seminars"), status.alias("status")
    )
