"""End-to-end tests for the corpus pipeline stages, and empty-input tests for all queries."""

import inspect
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from slotgrid.llm import queries
from slotgrid.llm.salting import join_group_aggregates
from slotgrid.storage.scratch import materialize
from tests.llm.corpus import make_documents_df, make_edge_case_documents, make_df, words
from tests.support import read_rows, rows_of

LABELS_SCHEMA = "doc_id long, quality int, toxic int"
QUERIES = [
    query
    for _, query in inspect.getmembers(queries, inspect.isfunction)
    if query.__module__ == queries.__name__
]


def test_each_stage_transforms_previous_stage_output(spark, store, medium_dir):
    labels = read_rows(medium_dir, "labels") + [
        (None, 1, 0),
        (-5, None, 0),
        (-4, 1, None),
    ]
    folder = store(labels=make_df(spark, LABELS_SCHEMA, labels))
    stage_dfs = [
        make_documents_df(
            spark, read_rows(medium_dir, "documents") + make_edge_case_documents()
        )
    ]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], folder)))
    assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs[:-1])
    raw, filtered, deduplicated, redacted, mixed, packed = map(rows_of, stage_dfs)

    retained_ids = {row[0] for row in filtered}
    assert set(filtered) < set(raw) and not retained_ids & {
        doc_id for doc_id, quality, _ in labels if quality == 0
    }
    assert (
        len(
            {doc_id for doc_id, *label_values in labels if label_values == [1, 0]}
            - retained_ids
        )
        <= 3
    )
    assert set(deduplicated) < set(filtered)
    assert (
        0.8 * len(filtered) < len({row[1] for row in deduplicated}) == len(deduplicated)
    )
    assert len(deduplicated) < len({row[1] for row in filtered})
    assert (
        set(deduplicated) - set(redacted)
        == {row for row in deduplicated if "token = " in row[1]}
        != set()
    )
    assert len(redacted) == len(deduplicated)
    assert all(
        row[1].count("token = ") == row[1].count('token = "[REDACTED]"')
        for row in redacted
    )
    assert set(mixed) < set(redacted) and set(Counter(mixed).values()) == {1, 2}
    words_before, words_after = (
        sum(len(words(row[1])) for row in rows) for rows in (redacted, mixed)
    )
    assert words_after == pytest.approx(1.5 * words_before, rel=0.05)
    assert Counter(row[0] for row in packed if row[1] == 0) == Counter(
        row[0] for row in mixed
    )


@pytest.fixture(scope="module")
def empty_corpus(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("empty-corpus")
    tables = {
        "documents": make_documents_df(spark, []),
        "labels": make_df(spark, LABELS_SCHEMA, []),
        "pages": make_df(spark, "page_id long, url string, html string", []),
        "embeddings": make_df(spark, "vec_id long, embedding array<float>", []),
    }
    for name, df in tables.items():
        df.write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


@pytest.mark.parametrize("query", [*QUERIES, corpus_pipeline.run])
def test_empty_input_returns_no_rows(spark, empty_corpus, query):
    assert query(spark, empty_corpus).collect() == []


def test_join_group_aggregates_spreads_hot_keys_across_partitions(spark, spread_out):
    skewed_df = spark.range(3000).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN -1 WHEN 1 THEN id END AS key"
    )
    joined_df = join_group_aggregates(
        skewed_df, "key", F.count("*").alias("size"), spread_by="id"
    )
    actual = rows_of(joined_df.select("size", F.spark_partition_id()))
    assert Counter(size for size, _ in actual) == {1: 1000, 1000: 2000}
    assert max(Counter(partition_id for _, partition_id in actual).values()) < 700
