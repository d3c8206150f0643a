"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of the corpus tables,
and processes the full output of the previous stage. All stages except the last preserve the input
columns, including extra columns of any name. Every stage returns empty output for empty input.
"""

from pyspark.sql import DataFrame, SparkSession

from slotgrid.llm import recipe
from slotgrid.llm.jaccard_join import jaccard_join
from slotgrid.llm.mixing import Mixer
from slotgrid.llm.quality_classifier import fit_ordinal_model, select_documents
from slotgrid.storage.scratch import materialize


def keep_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a classifier on ``labels`` and drop documents more likely junk or toxic than clean.

    Texts that are null or have no words get the lowest observed grade. If there are no usable
    labels, all rows are kept. Each row is scored only on its full text, so null ids and duplicates
    have no effect.
    """
    model = fit_ordinal_model(
        docs, recipe.labels_to_grades(recipe.read_table(spark, sf_dir, "labels"))
    )
    return select_documents(docs, model, least_grade=recipe.CLEAN)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id (nulls last) in each cluster of exact and near duplicates.

    Repeated rows count as duplicates, as do all texts that are null or have no words.
    """
    recipe.use_small_batches(spark)
    return jaccard_join(docs).representatives()


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with a marker and update ``n_chars``. Rows without secrets are unchanged."""
    return recipe.scan_documents(docs).redact(docs, length_column="n_chars")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each row zero, one or two times so that each source approaches its target size.

    Null is treated as a separate source. Texts that are null or have no words are never sampled.
    """
    mixer = Mixer(docs)
    return mixer.mix(recipe.compute_mix_targets(mixer), recipe.MAX_REPEATS)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise and pack all rows, including duplicates, and return segments with token ids."""
    recipe.use_small_batches(spark)
    return recipe.pack_corpus(docs)


STAGES = [
    ("quality_classifier", keep_quality),
    ("near_duplicates", drop_near_duplicates),
    ("secret_scan", redact_secrets),
    ("source_mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materialising each result as Parquet on shared storage."""
    docs = recipe.read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
