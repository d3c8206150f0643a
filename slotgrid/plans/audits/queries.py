"""Audit queries over a directory of Parquet tables."""

from pyspark.sql import DataFrame, SparkSession

from slotgrid.plans.audits import consistency, labels
from slotgrid.sources.tables import ParquetSources


def pivot_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find enrollment and occupancy report cells that multiple source rows map to."""
    return labels.find_cell_conflicts(ParquetSources(spark, data_dir))


def label_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find near-duplicate titles and names that would become separate columns or rows."""
    sources = ParquetSources(spark, data_dir)
    return labels.find_label_variants(sources.seminars, sources.counselors)


def user_seminar_title_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a matching seminar for each misspelled or outdated title that reminders would use."""
    sources = ParquetSources(spark, data_dir)
    return labels.suggest_titles(sources.users, sources.seminars)


def source_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each source table's violations of the key constraints that the jobs assume."""
    return consistency.audit_source_keys(ParquetSources(spark, data_dir))


def user_seminar_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each user's stored seminar with the sign-up table."""
    sources = ParquetSources(spark, data_dir)
    return consistency.reconcile_user_seminars(
        sources.users, sources.signups, sources.seminars
    )
