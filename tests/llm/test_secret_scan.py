"""Tests for secret scanning against Python's ``re`` module. All credentials are fake."""

import hashlib
import re
from dataclasses import replace
from random import Random

from pyspark.sql import functions as F

from slotgrid.llm import recipe
from slotgrid.llm.queries import secret_findings
from slotgrid.llm.secret_scan import BlobLedger, SecretRule
from tests.llm.corpus import (
    make_documents_df,
    make_edge_case_documents,
    sort_rows,
    make_df,
)
from tests.support import get_physical_plan, rows_of

ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
BASE_RULES = [
    ("assign", ASSIGNMENT_PATTERN, 2, 6),
    ("access", "AKIA[A-Z0-9]+", 0, 20),
    ("hex", "[0-9a-f]+", 0, 24),
]
HISTORY_SCHEMA = "path string, commit int, text string"


def brute_force_scan(text):
    spans = sorted(
        (match.start(), rule_index, f"{rule_name}:{match.start()}:{match.end()}")
        for rule_index, (rule_name, pattern, group, min_length) in enumerate(BASE_RULES)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    )
    serialized_spans = ",".join(span for *_, span in spans)
    counts = [sum(rule_index == n for _, rule_index, _ in spans) for n in range(3)]
    return (
        *counts,
        hashlib.sha256(serialized_spans.encode()).hexdigest(),
        serialized_spans,
    )


def test_spans_match_brute_force(spark, store):
    fragments = [
        "token",
        "ApiKey'",
        "ſecret",
        "=",
        "= ",
        ':"',
        " ",
        "\n",
        "AKIA",
        "01234567",
        "\U0001f600",
    ]
    rng = Random(0)
    texts = [
        "".join(rng.choices(fragments, [2, 1, 1, 2, 1, 1, 1, 1, 1, 6, 1], k=n))
        for n in range(90)
    ]
    texts += ["token=token = abcdefg", "é token=123456 " * 5000, "f" * 200_000]
    rows = list(enumerate(texts * 2)) + make_edge_case_documents()
    actual = rows_of(
        secret_findings(spark, store(documents=make_documents_df(spark, rows)))
    )
    assert actual == sort_rows((row[0], *brute_force_scan(row[1])) for row in rows)


def test_assignment_span_starts_at_key_and_requires_min_value_length(spark, store):
    spans_by_text = {
        f'\U0001f600 Token = "{"a1" * 12}"': "assign:2:35,hex:11:35",
        "password=12345": "",
        "ftp://ann:madeup@example.org": "url_login:10:16",
    }
    findings_df = secret_findings(
        spark, store(documents=make_documents_df(spark, list(enumerate(spans_by_text))))
    )
    assert rows_of(findings_df.select("doc_id", "spans")) == list(
        enumerate(spans_by_text.values())
    )


def test_scans_only_new_blob_and_rule_version_pairs(spark, spread_out, new_table):
    pin_rule = SecretRule("pin", "[0-9]{4}")
    key_rule = SecretRule("key", "KEY")
    table = new_table()
    initial_rows = [
        ("a", 1, "1234 KEY"),
        ("copy", 1, "1234 KEY"),
        ("a", 2, "clean"),
        (None, None, None),
    ]
    history_df = make_df(
        spark,
        HISTORY_SCHEMA,
        [*initial_rows, ("a", 3, "1234 KEY"), ("b", 3, "x 98765")],
    )

    def scan_and_count_new_pairs(versions_df, *rules):
        count_before = (
            table.read().select(F.explode("rule_versions")).count()
            if table.exists()
            else 0
        )
        BlobLedger(table, rules).scan(versions_df)
        return table.read().select(F.explode("rule_versions")).count() - count_before

    assert (
        scan_and_count_new_pairs(
            make_df(spark, HISTORY_SCHEMA, initial_rows), pin_rule, key_rule
        )
        == 3 * 2
    )
    assert scan_and_count_new_pairs(history_df, pin_rule, key_rule) == 1 * 2
    assert scan_and_count_new_pairs(history_df, pin_rule, key_rule) == 0
    stricter_rules = [replace(pin_rule, pattern="[0-9]{5}"), key_rule]
    assert scan_and_count_new_pairs(history_df, *stricter_rules) == 4 * 1
    findings_df = BlobLedger(table, stricter_rules).findings(
        history_df, "path", "commit"
    )
    assert rows_of(findings_df.select("version.*", F.inline("findings"))) == [
        *[("a", 1, "key", 5, 8), ("a", 3, "key", 5, 8)],
        *[("b", 3, "pin", 2, 7), ("copy", 1, "key", 5, 8)],
    ]
    assert "Python" not in get_physical_plan(findings_df) + get_physical_plan(
        BlobLedger(table).unseen(history_df)
    )


def test_redaction_removes_all_secrets_and_preserves_other_text(spark):
    redactions = {
        f"\U0001f600 token = '{'a1' * 15}' é": "\U0001f600 token = '[REDACTED]' é",
        f"AKIA{'X' * 16} and {'0' * 24}": "[REDACTED] and [REDACTED]",
        "a -----BEGIN EC PRIVATE KEY-----\nbWE=\n-----END EC PRIVATE KEY----- b": "a [REDACTED] b",
        f"ghp_{'x' * 36}, eyJ{'h' * 9}.eyJ{'p' * 9}.{'s' * 9}!": "[REDACTED], [REDACTED]!",
        "ftp://ann:madeup@example.org": "ftp://ann:[REDACTED]@example.org",
    }
    docs_df = make_documents_df(
        spark,
        [(n, text, "en", "a", 0) for n, text in enumerate(redactions)]
        + make_edge_case_documents(),
    )
    expected = [
        (n, text, "en", "a", len(text)) for n, text in enumerate(redactions.values())
    ]
    redacted_df = recipe.scan_documents(docs_df).redact(
        docs_df, length_column="n_chars"
    )
    assert redacted_df.dtypes == docs_df.dtypes
    assert rows_of(redacted_df) == rows_of(
        make_documents_df(spark, expected + make_edge_case_documents())
    )
