"""Corpus table helpers and production settings shared by the queries and the pipeline."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotgrid.llm.mixing import (
    Mixer,
    Source,
    compute_capped_targets,
    assign_cyclic_weights,
)
from slotgrid.llm.packing import pack_documents
from slotgrid.llm.secret_scan import DEFAULT_RULES, BlobLedger, SecretRule
from slotgrid.llm.tokens import Encoder, resolve_tokenizer_path
from slotgrid.storage.table import Table

JUNK, TOXIC, CLEAN = 0, 1, 2

SOURCE_WEIGHTS = (5, 2, 1)
MIX_SHARE = 1.5
MAX_REPEATS = 2

TOKENIZER = "word_bpe_49k.json"
END_ID = 1
SEQUENCE_LENGTH = 2048

ARROW_BATCH_BYTES = 4 * 1024 * 1024


def use_small_batches(spark: SparkSession) -> None:
    """Make the session hand rows to Python in small batches, which changes no result.

    Spark's default of 64 MB is held outside the heap, several times over, by every running task.
    """
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", ARROW_BATCH_BYTES)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``documents``, ``labels``, ``pages`` or ``embeddings`` from ``<name>.parquet``.

    These tables have large rows, so this also calls ``use_small_batches``.
    """
    use_small_batches(spark)
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def labels_to_grades(labels: DataFrame) -> DataFrame:
    """Map the ``quality`` and ``toxic`` labels to a ``grade``: ``JUNK``, ``TOXIC`` or ``CLEAN``.

    Low-quality text is junk regardless of toxicity. The grade is null if a label needed to
    determine it is null.
    """
    quality, toxic = F.col("quality"), F.col("toxic")
    toxicity_grade = F.when(toxic == 0, CLEAN).when(toxic == 1, TOXIC)
    grade = F.when(quality == 0, JUNK).when(quality == 1, toxicity_grade)
    return labels.select("doc_id", grade.alias("grade"))


def scan_documents(
    docs: DataFrame, rules: Sequence[SecretRule] = DEFAULT_RULES
) -> BlobLedger:
    """Scan ``docs`` for secrets and return a new ledger backed by a scratch table."""
    ledger = BlobLedger(Table.scratch(docs.sparkSession, "blob-ledger"), rules)
    ledger.scan(docs)
    return ledger


def compute_mix_targets(mixer: Mixer) -> dict[Source, float]:
    """Allocate ``MIX_SHARE`` times the corpus by ``SOURCE_WEIGHTS``, capped by ``MAX_REPEATS``."""
    sizes = mixer.source_sizes()
    weights = assign_cyclic_weights(sizes, SOURCE_WEIGHTS)
    return compute_capped_targets(
        weights, sizes, MIX_SHARE * sum(sizes.values()), MAX_REPEATS
    )


def pack_corpus(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize ``docs`` and pack them into training sequences, returning one row per chunk."""
    encoder = Encoder(resolve_tokenizer_path(TOKENIZER, tokenizer_dir), by_word=True)
    return pack_documents(docs, encoder, END_ID, SEQUENCE_LENGTH)
