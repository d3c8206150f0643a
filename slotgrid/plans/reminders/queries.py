"""Reminder queries over a directory of Parquet tables. All sends are dry runs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotgrid.plans.reminders import campaigns, insights, outbox
from slotgrid.sources.tables import ParquetSources
from slotgrid.storage.table import Table


def reminder_outbox(spark: SparkSession, data_dir: str) -> DataFrame:
    """Send every bot user a seminar reminder or sign-up prompt, with its buttons."""
    outbox_table = Table.scratch(spark, "outbox")
    receipts = Table.scratch(spark, "receipts")
    return campaigns.send_reminders(recipients(spark, data_dir), outbox_table, receipts)


def recipients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the bot user columns needed to render reminders."""
    return ParquetSources(spark, data_dir).users.select("user_id", "seminar")


def recipient_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each bot user with their message template: ``prompt`` or ``reminder``."""
    template = F.when(outbox.needs_prompt(), "prompt").otherwise("reminder")
    return recipients(spark, data_dir).withColumn("template", template)


def reminder_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview each bot user's message text without storing or sending it."""
    return outbox.with_reminders(recipients(spark, data_dir)).select(
        "user_id", "message"
    )


def reminder_keyboards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview each bot user's button callbacks and reply markup JSON."""
    rendered = outbox.with_reminders(recipients(spark, data_dir))
    return rendered.select("user_id", "callbacks", "reply_markup")


def reminder_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume the latest campaign for users who have not yet received it."""
    sources = ParquetSources(spark, data_dir)
    outbox_table = Table.scratch(spark, "outbox")
    send_log = sources.working_copy("send_log")
    pending = campaigns.resume_last_campaign(sources.users, outbox_table, send_log)
    return pending.select("user_id", "campaign", "attempts", "message")


def slot_reminders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store reminders for booked seminars with their assigned rooms, partitioned by start time."""
    messages = outbox.render_slot_reminders(ParquetSources(spark, data_dir))
    return outbox.store_by_start_time(messages, Table.scratch(spark, "slot-outbox"))


def campaign_delivery_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize attempts, failures, reach and duplicate deliveries per campaign."""
    return insights.delivery_summary(ParquetSources(spark, data_dir).send_log)


def approx_send_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail send latency per campaign and outcome."""
    return insights.latency_quantiles(ParquetSources(spark, data_dir).send_log)


def campaign_send_pace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each campaign's send rate and throttling per minute, to help tune the quota."""
    return insights.send_rate_by_minute(ParquetSources(spark, data_dir).send_log)


def retry_success_by_wait(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report retry success rates by failure type and retry delay."""
    return insights.retry_success_rates(ParquetSources(spark, data_dir).send_log)


def unreachable_recipients(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the users who have blocked the bot, so that the next campaign can skip them."""
    sources = ParquetSources(spark, data_dir)
    return insights.find_unreachable_users(sources.send_log, sources.users)


def reminder_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how many recipients of each campaign signed up within 15 minutes."""
    sources = ParquetSources(spark, data_dir)
    return insights.conversion_by_campaign(sources.send_log, sources.signups)
