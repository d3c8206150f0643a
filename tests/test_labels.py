"""Check label variant detection and fuzzy title matching against brute force."""

import re
import unicodedata
from collections import defaultdict
from random import Random

import pytest

from slotgrid.operators.similarity import nearest_matches
from slotgrid.plans.audits.queries import label_variants, user_seminar_title_match
from tests.support import create_dataframe, read_rows, rows_of


def edit_distance(a, b, max_distance):
    """Return the Levenshtein distance, or some value above ``max_distance`` if it exceeds that."""
    if abs(len(a) - len(b)) > max_distance:
        return max_distance + 1
    row = list(range(len(b) + 1))
    for char_a in a:
        prev_row, row = row, [row[0] + 1]
        for index, char_b in enumerate(b):
            row.append(
                min(
                    prev_row[index] + (char_a != char_b),
                    prev_row[index + 1] + 1,
                    row[-1] + 1,
                )
            )
        if min(row) > max_distance:
            return max_distance + 1
    return row[-1]


def find_closest_match(text, targets, max_distance):
    best = min(
        (edit_distance(text, target, max_distance), key, target)
        for key, target in targets
    )
    return best if best[0] <= max_distance else None


@pytest.mark.parametrize("limit", [0, 1, 2, 3])
def test_nearest_matches_agrees_with_brute_force(spark, limit):
    rng = Random(limit)

    def generate_word():
        return "".join(
            rng.choices("ab Яя\U0001f600\U0001f601\u0301", k=rng.randrange(10))
        )

    def add_typos(text):
        for _ in range(rng.randrange(5)):
            pos = rng.randrange(len(text) + 1)
            text = (
                text[:pos]
                + generate_word()[: rng.randrange(2)]
                + text[pos + rng.randrange(2) :]
            )
        return text

    targets = [(key, generate_word() + generate_word()) for key in range(80)] + [
        (80, ""),
        (81, "a"),
    ]
    texts = sorted({add_typos(target) for _, target in targets * 6})
    matches_df = nearest_matches(
        create_dataframe(spark, "text string", zip(texts)),
        create_dataframe(spark, "target_id long, target string", targets),
        limit,
    )
    expected = [
        (text, *best)
        for text in texts
        if (best := find_closest_match(text, targets, limit))
    ]
    assert rows_of(matches_df) == expected


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_unknown_titles_are_matched_to_closest_seminar(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    titles = {
        key: title
        for key, title, _ in read_rows(data_dir, "seminars")
        if title is not None
    }
    users_by_title = defaultdict(set)
    for user, text in read_rows(data_dir, "bot_users"):
        if text is not None and text not in titles.values():
            users_by_title[text].add(user)
    expected = []
    for text in sorted(users_by_title):
        distance, key, title = find_closest_match(text, titles.items(), 2) or (
            None,
            None,
            None,
        )
        expected.append((text, len(users_by_title[text]), key, title, distance))
    assert expected and rows_of(user_seminar_title_match(spark, data_dir)) == expected


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_labels_with_multiple_spellings_are_reported(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    groups = defaultdict(dict)
    for source in ("seminars", "counselors"):
        for key, label, *_ in read_rows(data_dir, source):
            if label is not None:
                lowercased = unicodedata.normalize("NFKC", label).lower()
                groups[source, re.sub("[ \t\r\n]+", " ", lowercased).strip(" ")][
                    key
                ] = label
    expected = sorted(
        (source, key, label, normalized, num_variants)
        for (source, normalized), labels in groups.items()
        if (num_variants := len(set(labels.values()))) > 1
        for key, label in labels.items()
    )
    assert expected and rows_of(label_variants(spark, data_dir)) == expected
