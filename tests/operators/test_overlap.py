import random
from itertools import combinations_with_replacement

import pytest

from tallyhouse.operators.overlap import count_shared_members
from tests.support.compare import assert_rows_equal
from tests.support.tables import create_df


@pytest.mark.parametrize("labels_per_block", [3, 100], ids=["many blocks", "one block"])
def test_shared_member_counts_match_set_intersections(spark, labels_per_block):
    rng = random.Random(0)
    labels = ["", *"abcdefghijk"]
    rows = [
        (rng.choice([0, rng.randrange(60)]), rng.choice(labels)) for _ in range(150)
    ]
    members = {
        label: {member for member, row_label in rows if row_label == label}
        for label in labels
    }
    expected = [
        (label_a, label_b, len(members[label_a] & members[label_b]))
        for label_a, label_b in combinations_with_replacement(labels, 2)
        if members[label_a] & members[label_b]
    ]
    memberships = create_df(
        spark, "member bigint, label string", [*rows, (None, "a"), (1, None)]
    )
    assert_rows_equal(
        count_shared_members(memberships, "member", "label", labels_per_block), expected
    )
