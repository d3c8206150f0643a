"""Tests for quality rules against a pure-Python reference implementation."""

from collections import Counter
from random import Random

import pytest

from slotgrid.llm.queries import rule_verdicts
from slotgrid.llm.quality_rules import Rule, apply_rules, rules_from_table
from tests.llm.corpus import (
    make_documents_df,
    make_edge_case_documents,
    sort_rows,
    prose,
    make_df,
    words,
)
from tests.support import get_physical_plan, read_rows, rows_of


def reference_counts(text):
    tokens = words(text)
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        start + n
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for n in range(3)
    }
    lines = [line for line in (text or "").split("\n") if words(line)]
    symbol_count = sum(char in "#*$%&|<>" for char in text or "")
    failed = len(tokens) < 50 or 100 * len(repeated_positions) > 50 * len(tokens)
    return (
        len(tokens),
        sum(map(len, tokens)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        failed,
    )


def test_counts_match_brute_force(spark, store):
    rng, fragments = Random(1), [
        "a ",
        "b ",
        "ab ",
        "a\n",
        "\n",
        "\r",
        "#",
        "\U0001f600 ",
    ]
    rows = [
        (n, "".join(rng.choices(fragments, k=n))) for n in range(150)
    ] + make_edge_case_documents()
    repeated_text = prose(rng, 15)
    rows += [
        (200 + n, f"{repeated_text} x {prose(rng, n)} y {repeated_text}")
        for n in (27, 28, 29)
    ]
    actual = rows_of(
        rule_verdicts(spark, store(documents=make_documents_df(spark, rows)))
    )
    assert [row[:7] for row in actual] == sort_rows(
        (row[0], *reference_counts(row[1])) for row in rows
    )
    assert [row[6:8] for row in actual[-3:]] == [
        (True, False),
        (False, True),
        (False, True),
    ]
    assert not any(failed and kept for *_, failed, kept, _ in actual)


def test_each_default_rule_flags_its_target_defect(spark):
    tokens = words(prose(Random(2), 80))
    lines = [" ".join(tokens[start : start + 8]) for start in range(0, 80, 8)]
    texts_by_rule = {
        "symbols": " ".join(f"{word}#" if len(word) > 3 else word for word in tokens),
        "stop_words": " ".join(f"word{n}" for n in range(80)),
        "word_length": " ".join(word * 4 if len(word) > 3 else word for word in tokens),
        "duplicate_lines": "\nmore\nmore\n".join(lines),
        "bullet_lines": "\n".join(f" - {line}" for line in lines),
        "ellipsis_lines": "... \n".join(lines),
    }
    rows = list(enumerate([" ".join(tokens), *texts_by_rule.values()]))
    actual = rows_of(
        apply_rules(make_documents_df(spark, rows)).select(
            "doc_id", "failed_rules", "kept"
        )
    )
    assert [row[1:] for row in actual] == [
        ([], True),
        *[([name], False) for name in texts_by_rule],
    ]


def test_threshold_table_compiles_to_single_projection(spark, store):
    schema = "name string, count string, per string, least double, most double"
    rules = rules_from_table(
        make_df(spark, schema, [("long", "n_words", "n_lines", None, 2.0)])
    )
    data_dir = store(
        documents=make_documents_df(spark, [(1, "a b"), (2, "a b c"), (3, None)])
    )
    results_df = apply_rules(spark.read.parquet(f"{data_dir}/documents.parquet"), rules)
    assert rows_of(results_df.select("doc_id", "kept")) == [
        (1, True),
        (2, False),
        (3, True),
    ]
    assert not any(
        node in get_physical_plan(results_df)
        for node in ("Python", "Exchange", "Generate")
    )
    with pytest.raises(ValueError, match="n_vowels"):
        Rule("vowels", "n_vowels")


def test_rules_agree_with_labels(spark, medium_dir):
    labels = {doc_id: is_good for doc_id, is_good, _ in read_rows(medium_dir, "labels")}
    predictions = rows_of(
        rule_verdicts(spark, medium_dir).where("n_words >= 50").select("doc_id", "kept")
    )
    matches = [
        kept == labels[doc_id] for doc_id, kept in predictions if doc_id in labels
    ]
    assert sum(matches) >= 0.99 * len(matches) > 0
