"""Render reminders into an outbox with ``user_id``, ``message`` and ``reply_markup`` columns."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotgrid.functions.messages import Button, MessageTemplate
from slotgrid.operators.joins import broadcast_if_small, lookup_join
from slotgrid.plans.enrollment.report import select_seminars
from slotgrid.plans.planning.agendas import select_seminar_bookings
from slotgrid.sources.tables import Sources
from slotgrid.storage.table import Table

# The bot's message texts, button labels and callbacks. The prompt says "Less than 15 minutes until
# the seminars. Time to sign up!"; the reminder says which seminar starts in which room.
MENU_BUTTON = Button("В меню", "menu")
SEMINARS_BUTTON = Button("Семинары", "seminar_registration")
PROMPT_TEXT = "До семинаров осталось меньше 15 минут. Самое время записаться!"
REMINDER_TEXT = (
    'Семинар "{seminar}" начнётся в аудитории {room} уже менее чем через 15 минут!'
)
UNKNOWN_ROOM = "None"

# Target number of slot reminders that each task renders and sorts into output partitions.
MESSAGES_PER_TASK = 500_000


@dataclass(frozen=True)
class ReminderTemplates:
    """Message templates: ``prompt`` for users without a seminar, ``reminder`` for the rest."""

    prompt: MessageTemplate = MessageTemplate(PROMPT_TEXT, ((MENU_BUTTON,),))
    reminder: MessageTemplate = MessageTemplate(
        REMINDER_TEXT, ((SEMINARS_BUTTON,), (MENU_BUTTON,))
    )

    def pick(self, to_column: Callable[[MessageTemplate], Column]) -> Column:
        """Apply ``to_column`` to the prompt if ``seminar`` is null, otherwise to the reminder."""
        return F.when(needs_prompt(), to_column(self.prompt)).otherwise(
            to_column(self.reminder)
        )


DEFAULT_TEMPLATES = ReminderTemplates()


def needs_prompt() -> Column:
    """Return true where ``seminar`` is null. An empty title still counts as signed up."""
    return F.isnull("seminar")


def with_reminders(
    users: DataFrame, templates: ReminderTemplates = DEFAULT_TEMPLATES
) -> DataFrame:
    """Add ``message``, ``reply_markup`` and ``callbacks`` to a batch or streaming DataFrame."""
    fields = {"seminar": F.col("seminar"), "room": F.lit(UNKNOWN_ROOM)}
    return users.withColumns(
        {
            "message": templates.pick(lambda template: template.render(**fields)),
            "reply_markup": templates.pick(MessageTemplate.reply_markup),
            "callbacks": templates.pick(MessageTemplate.callbacks),
        }
    )


def render_outbox(
    users: DataFrame, templates: ReminderTemplates = DEFAULT_TEMPLATES
) -> DataFrame:
    """Render one message per row of ``users``, including duplicates, without a shuffle."""
    return with_reminders(users, templates).select("user_id", "message", "reply_markup")


def deduplicate_users(users: DataFrame) -> DataFrame:
    """Return one row per user, keeping the minimum ``seminar`` in code point order."""
    return users.groupBy("user_id").agg(F.min("seminar").alias("seminar"))


def render_slot_reminders(
    sources: Sources,
    template: MessageTemplate = DEFAULT_TEMPLATES.reminder,
    fields: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Render one message per bot user, booked seminar and start time, skipping null titles.

    The template may use ``{seminar}``, ``{room}`` and ``{starts_at}``. ``fields`` adds or overrides
    placeholders with expressions over ``title``, ``room``, ``starts_at`` and the IDs. Text columns
    are joined last, so only IDs are shuffled. Spark would size tasks by that small shuffle rather
    than the rendered output, so the partition count is derived from the number of bookings.
    """
    default_fields = {
        "seminar": F.col("title"),
        "room": F.coalesce("room", F.lit(UNKNOWN_ROOM)),
        "starts_at": F.col("starts_at"),
    }
    message = template.render(**{**default_fields, **(fields or {})}).alias("message")
    titled_seminars = select_seminars(sources.seminars, "title", "room").where(
        "title IS NOT NULL"
    )
    bookings = select_seminar_bookings(sources.signups, sources.slots)
    bot_user_bookings = lookup_join(
        bookings.distinct(), sources.users.select("user_id").distinct(), "user_id"
    )
    num_partitions = bookings.count() // MESSAGES_PER_TASK + 1
    # Range partitioning splits skewed start times and limits each task to a few output partitions.
    repartitioned = bot_user_bookings.repartitionByRange(
        num_partitions, "starts_at", "user_id"
    )
    enriched = lookup_join(
        repartitioned, broadcast_if_small(titled_seminars), "seminar_id"
    )
    return enriched.select("user_id", "seminar_id", "starts_at", message)


def store_by_start_time(messages: DataFrame, outbox: Table) -> DataFrame:
    """Overwrite ``outbox`` with ``messages`` partitioned by start time, and return its rows."""
    with_partition_key = messages.withColumn(
        "start_folder", _start_time_folder_name(F.col("starts_at"))
    )
    outbox.replace(with_partition_key, partition_by=["start_folder"])
    return outbox.read().drop("start_folder")


def read_by_start_time(outbox: Table, starts_at: str) -> DataFrame:
    """Read the stored messages for one start time, pruning all other partitions."""
    partition_filter = F.col("start_folder") == _start_time_folder_name(
        F.lit(starts_at)
    )
    return outbox.read().where(partition_filter).drop("start_folder")


def _start_time_folder_name(starts_at: Column) -> Column:
    """Return a path-safe partition value, e.g. ``09-30-00`` for a time, or else a SHA-256 hash."""
    is_time = starts_at.rlike(r"\A[0-9:.]{1,20}\z")
    return F.when(is_time, F.translate(starts_at, ":", "-")).otherwise(
        F.sha2(starts_at, 256)
    )
