"""Tests for the ordinal quality classifier on synthetic held-out documents."""

from random import Random

import numpy as np
import pyarrow as pa
import pytest

from slotgrid.llm import recipe
from slotgrid.llm.quality_classifier import (
    OrdinalModel,
    fit_ordinal_model,
    score_documents,
    select_documents,
)
from tests.llm.corpus import make_documents_df, make_edge_case_documents, prose, make_df
from tests.support import rows_of

RATINGS_SCHEMA = "doc_id long, grade int"
GRADES = [1, 2, 4, 5]


def rated(number):
    """Return a ``(doc_id, text, grade)`` example; more "spam" tokens mean a lower grade."""
    level = number % 4
    return (
        number,
        prose(Random(number), 80) + " spam x" * [40, 15, 4, 0][level],
        GRADES[level],
    )


@pytest.fixture(scope="module")
def model(spark):
    examples = [rated(doc_id) for doc_id in range(200)]
    docs_df = make_documents_df(
        spark, [row[:2] for row in examples] + make_edge_case_documents()
    )
    invalid_ratings = [(None, 9), (1, None), (-1, 9), (-3, 9), (777, 9)]
    return fit_ordinal_model(
        docs_df,
        make_df(
            spark, RATINGS_SCHEMA, [row[::2] for row in examples] + invalid_ratings
        ),
    )


def test_predicts_held_out_grades_with_monotonic_tail_probabilities(model):
    _, texts, grades = zip(*map(rated, range(200, 400)))
    restored = OrdinalModel.from_json(model.to_json())
    assert (
        restored.grades.tolist() == GRADES and (np.diff(restored.thresholds) > 0).all()
    )
    predicted, tail_probs = zip(
        *[restored.predict(pa.array(texts), min_grade) for min_grade in range(1, 7)]
    )
    assert np.abs(predicted[0] - grades).mean() < 0.05
    assert (np.diff(tail_probs, axis=0) <= 0).all() and np.sum(
        tail_probs, axis=0
    ) == pytest.approx(predicted[0])


def test_scoring_and_selection_agree_on_edge_cases(spark, model):
    docs_df = make_documents_df(spark, make_edge_case_documents())
    scores = rows_of(score_documents(docs_df, model, least_grade=4))
    assert [row[1:] for row in scores if row[0] in (-1, -2, -3)] == [
        (1.0, 0.0, False)
    ] * 3
    assert len(scores) == len(make_edge_case_documents())
    assert all(row[3] for row in scores if row[0] in (None, -5, -7))
    selected_df = select_documents(docs_df, model, least_grade=4)
    assert selected_df.columns == docs_df.columns
    assert rows_of(selected_df.select("doc_id")) == [
        row[:1] for row in scores if row[3]
    ]


@pytest.mark.parametrize(
    ("grades", "bounds", "expected"),
    [
        ([], {}, (None, None, True)),
        ([3, 3], {}, (3.0, 1.0, True)),
        ([1, 1], {}, (1.0, 0.0, False)),
        ([1, 3], {"max_entries": 1}, (None, None, True)),
    ],
)
def test_handles_insufficient_training_data(spark, grades, bounds, expected):
    docs_df = make_documents_df(spark, [(0, "one text"), (1, "another text")])
    model = fit_ordinal_model(
        docs_df, make_df(spark, RATINGS_SCHEMA, list(enumerate(grades))), **bounds
    )
    assert rows_of(score_documents(docs_df, model, least_grade=2)) == [
        (0, *expected),
        (1, *expected),
    ]


def test_retains_clean_and_filters_junk_and_toxic_held_out_documents(spark, data_root):
    docs_df, labels_df = (
        recipe.read_table(spark, data_root / "sf0.1", name)
        for name in ("documents", "labels")
    )
    ratings_df = recipe.labels_to_grades(labels_df)
    model = fit_ordinal_model(docs_df, ratings_df.where("hash(doc_id) > 0"))
    scores_df = score_documents(
        docs_df.join(ratings_df.where("hash(doc_id) <= 0"), "doc_id"), model, 2
    )
    eval_df = scores_df.join(ratings_df, "doc_id").selectExpr(
        "grade", "int(kept) AS kept"
    )
    retention = dict(rows_of(eval_df.groupBy("grade").avg("kept")))
    assert (
        retention[recipe.JUNK] < 0.03
        and retention[recipe.TOXIC] < 0.2
        and retention[recipe.CLEAN] > 0.99
    )
