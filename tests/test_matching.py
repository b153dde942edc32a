import random

import pytest

from atalaya.operators.matching import fuzzy_match_names
from tests.support import assert_same_rows, make_dataframe


def edit_distance(left, right):
    row = range(len(right) + 1)
    for i, left_char in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    prev_row[j] + (left_char != right_char),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


@pytest.mark.parametrize("max_edits", [0, 1, 2, 3])
def test_substring_blocking_misses_no_candidates(spark, max_edits):
    rng = random.Random(max_edits)

    def make_random_name():
        return "".join(rng.choices("AB\U0001f52a", k=rng.randrange(9)))

    # With only two entries per scope, a missed candidate is rarely masked by a better match.
    catalogue = [
        (entry_id // 2, make_random_name(), entry_id) for entry_id in range(60)
    ]
    names = {(scope, make_random_name()) for scope in range(31) for _ in range(100)}
    actual = fuzzy_match_names(
        make_dataframe(spark, "scope int, name string", names),
        make_dataframe(spark, "scope int, name string, entry int", catalogue),
        ["scope"],
        "name",
        "entry",
        max_edits,
    )
    expected = []
    for scope, name in names:
        candidates = [
            (edit_distance(name, text), entry_id)
            for entry_scope, text, entry_id in catalogue
            if entry_scope == scope
        ]
        distance, entry_id = min(
            (pair for pair in candidates if pair[0] <= max_edits), default=(None, None)
        )
        expected.append((scope, name, entry_id, distance))
    assert_same_rows(actual, expected)
