"""Corpus queries: each runs an operator with production settings on a table in ``data_dir``."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from slotgrid.llm import recipe
from slotgrid.llm.html_extraction import TokenWeights, extract_main_text
from slotgrid.llm.jaccard_join import jaccard_join
from slotgrid.llm.mixing import Mixer
from slotgrid.llm.pseudo_likelihood import train_and_score
from slotgrid.llm.quality_classifier import fit_ordinal_model, score_documents
from slotgrid.llm.quality_rules import REPETITIVE, TOO_SHORT, apply_rules
from slotgrid.llm.recipe import read_table
from slotgrid.llm.secret_scan import BASE_RULES, REPORT_RULES
from slotgrid.llm.vector_search import VectorIndex
from slotgrid.llm.warc_writer import write_packages
from slotgrid.storage.scratch import scratch_path

# Embeddings are scaled by this factor and floored to integers so that scores are exact.
VECTOR_STEPS = 64
QUERY_EVERY = 20
NEIGHBOURS = 20


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics, failed quality rules and ``kept`` flag."""
    base_failed = F.arrays_overlap(
        "failed_rules", F.lit([TOO_SHORT.name, REPETITIVE.name])
    )
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return apply_rules(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *count_cols,
        base_failed.alias("base_failed"),
        "kept",
        F.concat_ws(",", "failed_rules").alias("failed_rules"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document chunk's checksum and position in the packed training sequences."""
    chunks = recipe.pack_corpus(read_table(spark, data_dir, "documents"))
    checksum = F.crc32("ids").alias("ids_crc32")
    return chunks.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's cluster of exact and near duplicates, and its match count."""
    return jaccard_join(read_table(spark, data_dir, "documents")).classes()


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC packages, then read back each record's metadata."""
    packages = write_packages(
        read_table(spark, data_dir, "pages"), scratch_path(spark, "archives")
    )
    digest = F.coalesce(
        F.sha2("payload", 256), F.substring_index("payload_digest", ":", -1)
    )
    return packages.records().select(
        "page_id",
        "payload_bytes",
        digest.alias("payload_digest"),
        "record_type",
        "refers_to",
    )


def fluency_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a masked model on the corpus and return each document's pseudo-likelihood."""
    _, scores = train_and_score(read_table(spark, data_dir, "documents"))
    return scores


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text, using weights fitted on pages that mark up their article."""
    pages = read_table(spark, data_dir, "pages")
    return extract_main_text(pages, TokenWeights.fit(pages))


def quality_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's expected grade, probability of being clean and ``kept`` flag."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_ordinal_model(
        docs, recipe.labels_to_grades(read_table(spark, data_dir, "labels"))
    )
    return score_documents(docs, model, least_grade=recipe.CLEAN)


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 other vectors by inner product for each ``vec_id`` divisible by 20."""

    def quantize(x: Column) -> Column:
        return F.when(F.abs(x) < float("inf"), F.floor(x.cast("double") * VECTOR_STEPS))

    vectors = read_table(spark, data_dir, "embeddings")
    vectors = vectors.select(
        "vec_id", F.transform("embedding", quantize).alias("embedding")
    )
    queries = vectors.where(F.col("vec_id") % QUERY_EVERY == 0)
    return VectorIndex.build(vectors).search(queries, NEIGHBOURS, skip_own_id=True)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word count in the training mix, along with its source's target."""
    mixer = Mixer(read_table(spark, data_dir, "documents"))
    source_usage = F.col("uses")[0]
    return mixer.select(
        recipe.compute_mix_targets(mixer), recipe.MAX_REPEATS, "doc_id"
    ).select(
        "doc.doc_id",
        "size",
        source_usage["source_size"].alias("source_size"),
        source_usage["target"].alias("target"),
        (F.col("size") * F.col("copies")).alias("taken"),
        source_usage["source"].alias("source"),
        "copies",
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report secrets per document: counts and a digest for the base rules, plus all spans."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding["kind"].isin(*kinds))

    def format_spans(findings: Column) -> Column:
        spans = F.transform(
            findings, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])
        )
        return F.concat_ws(",", spans)

    docs = read_table(spark, data_dir, "documents")
    base_kinds = [rule.kind for rule in BASE_RULES]
    findings = recipe.scan_documents(docs, REPORT_RULES).findings(docs, "doc_id")
    return findings.select(
        "version.doc_id",
        *[
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ],
        F.sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("findings")).alias("spans"),
    )
