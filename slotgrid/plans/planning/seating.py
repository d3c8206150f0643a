"""Build seminar waitlists and assign rooms to sessions by attendance."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from slotgrid.operators.joins import find_hot_keys, lookup_join, skew_split_join
from slotgrid.operators.ordering import SortedGroups
from slotgrid.plans.enrollment.report import select_seminars
from slotgrid.plans.planning.agendas import select_seminar_bookings
from slotgrid.plans.planning.overlaps import with_time_interval
from slotgrid.sources.tables import Sources
from slotgrid.storage.scratch import materialize
from slotgrid.storage.table import Table

_SESSION_KEY = ["seminar_id", "starts_at"]


def room_capacities(benches: DataFrame) -> DataFrame:
    """Sum seats per ``room`` as ``capacity``, excluding rooms without seats."""
    valid_benches = benches.where("room IS NOT NULL AND seats > 0")
    return valid_benches.groupBy("room").agg(F.sum("seats").alias("capacity"))


def build_waitlists(sources: Sources) -> DataFrame:
    """Return each user's queue position per requested session, ordered by request time.

    ``status`` is ``admitted`` up to the room's capacity, then ``waiting`` with a ``wait_no``, or
    ``unknown_capacity`` if the capacity is unknown. Requests with no timestamp sort last, and ties
    are broken by ascending user id. Long queues are split across tasks for numbering.
    """
    bookings = select_seminar_bookings(sources.signups, sources.slots, "enrolled_at")
    requests = materialize(
        bookings.groupBy(*_SESSION_KEY, "user_id").agg(
            F.min("enrolled_at").alias("requested_at")
        )
    )
    order_by = ["is_untimed", "requested_at", "user_id"]
    hot_keys = find_hot_keys(requests, _SESSION_KEY)
    flagged = requests.withColumn("is_untimed", F.isnull("requested_at"))
    ranked = (
        SortedGroups.of(flagged, order_by, hot_keys).with_row_number("queue_no").rows()
    )
    capacities = room_capacities(sources.benches)
    rooms = lookup_join(
        select_seminars(sources.seminars, "room"), capacities, "room", "left"
    )
    overflow = F.col("queue_no") - F.col("capacity")
    status = F.when(overflow > 0, "waiting").when(overflow <= 0, "admitted")
    return skew_split_join(
        ranked, materialize(rooms), "seminar_id", sample_from=requests
    ).select(
        *requests.columns,
        "queue_no",
        status.otherwise("unknown_capacity").alias("status"),
        F.when(overflow > 0, overflow).alias("wait_no"),
    )


def assign_rooms(sources: Sources) -> DataFrame:
    """Assign a ``room`` to each booked session and count the ``attendees`` left ``unseated``.

    At each start time, the largest sessions get the largest free rooms; ``room`` is null if none
    remains. Availability depends on earlier assignments, so start times are processed sequentially,
    each with one join of ranked sessions to ranked free rooms.
    """
    bookings = select_seminar_bookings(sources.signups, sources.slots)
    attendance = bookings.groupBy(*_SESSION_KEY).agg(
        F.count_distinct("user_id").alias("attendees")
    )
    durations = select_seminars(sources.seminars).join(
        sources.seminar_durations, "seminar_id", "left"
    )
    sessions = with_time_interval(
        lookup_join(attendance, durations, "seminar_id"), "starts_at"
    )
    attendance_window = Window.partitionBy("starts_at").orderBy(
        F.desc("attendees"), "seminar_id"
    )
    ranked = materialize(
        sessions.withColumn("turn", F.row_number().over(attendance_window))
    )
    rooms = materialize(room_capacities(sources.benches))
    assignments = Table.scratch(rooms.sparkSession, "rooms")
    assignments.replace(
        ranked.unionByName(rooms, allowMissingColumns=True).where("false")
    )
    for starts_at, begins, n_sessions in sorted(
        ranked.groupBy("starts_at", "begins").count().collect()
    ):
        free_rooms = _largest_free_rooms(
            rooms, assignments.read().where(F.col("ends") > begins), n_sessions
        )
        assignments.append(
            lookup_join(
                ranked.where(F.col("starts_at") == starts_at),
                free_rooms,
                "turn",
                "left",
            )
        )
    unseated = F.greatest(F.col("attendees") - F.zeroifnull("capacity"), F.lit(0))
    return assignments.read().select(
        *_SESSION_KEY, "attendees", *rooms.columns, unseated.alias("unseated")
    )


def _largest_free_rooms(
    rooms: DataFrame, active_sessions: DataFrame, limit: int
) -> DataFrame:
    """Return the ``limit`` largest rooms not in ``active_sessions``, with the rank in ``turn``."""
    order_by = [F.desc("capacity"), "room"]
    free_rooms = (
        lookup_join(rooms, active_sessions.select("room"), "room", "anti")
        .orderBy(*order_by)
        .limit(limit)
    )
    return free_rooms.withColumn(
        "turn", F.row_number().over(Window.partitionBy(F.lit(0)).orderBy(order_by))
    )
