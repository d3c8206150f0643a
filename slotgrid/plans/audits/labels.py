"""Trouble with the titles and names that reports and reminders show."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotgrid.functions.labels import fold_label
from slotgrid.operators.crosstab import Axis, require_unique_cells
from slotgrid.operators.joins import lookup_join, skew_split_join
from slotgrid.operators.similarity import nearest_matches
from slotgrid.plans.occupancy.report import (
    CELL_LABELS,
    cell_claims,
    join_counselor_names,
)
from slotgrid.sources.tables import Sources
from slotgrid.storage.scratch import materialize

# A title within this many edits of a stored text is taken to be what was meant.
MAX_EDIT_DISTANCE = 2


def find_cell_conflicts(sources: Sources) -> DataFrame:
    """Every cell of either report that two source rows claim, with the ids of their owners."""
    shared_titles = (
        sources.seminars.groupBy("title")
        .agg(
            F.count("*").alias("claims"),
            F.sort_array(F.collect_set("id")).alias("owner_ids"),
        )
        .where("title IS NOT NULL AND claims > 1")
    )
    times = Axis.of(sources.slots.where("starts_at IS NOT NULL"), "starts_at")
    enrollment = times.repeat_for_each_label(shared_titles).select(
        F.lit("enrollment"), "starts_at", "title", "claims", "owner_ids"
    )
    # Owners are gathered only for the few cells that a plain count shows to be contested.
    slots = join_counselor_names(sources.counseling, sources.counselors)
    repeated = materialize(cell_claims(slots).where("claims > 1").drop("occupied"))
    occupancy = (
        skew_split_join(slots, repeated, CELL_LABELS)
        .groupBy(*CELL_LABELS, "claims")
        .agg(F.sort_array(F.collect_set("counselor_id")).alias("owner_ids"))
        .select(F.lit("occupancy"), "*")
    )
    contested = enrollment.union(occupancy)
    return contested.toDF("report", "row_label", "col_label", "claims", "owner_ids")


def require_no_cell_conflicts(sources: Sources) -> None:
    """A gate to put before publishing: raise ``ContestedCellError`` naming a contested cell."""
    require_unique_cells(
        find_cell_conflicts(sources), ["report", "row_label", "col_label"]
    )


def find_label_variants(seminars: DataFrame, counselors: DataFrame) -> DataFrame:
    """The titles and names that differ from another only in case, spacing or Unicode form."""
    titles = seminars.selectExpr("'seminars' AS source", "id", "title AS label")
    names = counselors.selectExpr("'counselors'", "id", "full_name")
    labels = titles.union(names).where("label IS NOT NULL")
    spellings = labels.select("source", "label").distinct()
    folded = materialize(spellings.withColumn("folded", fold_label(F.col("label"))))
    groups = folded.groupBy("source", "folded").agg(F.count("*").alias("spellings"))
    alike = materialize(
        lookup_join(folded, groups.where("spellings > 1"), ["source", "folded"])
    )
    return skew_split_join(labels, alike, ["source", "label"])


def suggest_titles(
    users: DataFrame, seminars: DataFrame, max_typos: int = MAX_EDIT_DISTANCE
) -> DataFrame:
    """For each seminar text of the users that is no title, the closest title if any is close."""
    titles = seminars.where("title IS NOT NULL").selectExpr(
        "id AS target_id", "title AS target"
    )
    stored = users.where("seminar IS NOT NULL").selectExpr("user_id", "seminar AS text")
    unknown = skew_split_join(
        stored, titles.selectExpr("target AS text").distinct(), "text", "anti"
    )
    texts = unknown.groupBy("text").agg(F.count_distinct("user_id").alias("n_users"))
    return texts.join(
        nearest_matches(texts, titles, max_typos), "text", "left"
    ).selectExpr(
        "text AS seminar",
        "n_users",
        "target_id AS seminar_id",
        "target AS title",
        "distance",
    )
