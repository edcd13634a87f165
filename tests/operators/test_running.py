"""Test that sliced windows match a single pass over each group, regardless of slice boundaries."""

import random
from itertools import groupby

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tallyhouse.operators import running
from tallyhouse.operators.hot_keys import HOT_KEY_THRESHOLD_CONF
from tallyhouse.operators.slices import SLICE_COLUMN, slice_large_groups
from tests.support.compare import assert_rows_equal, collect_rows
from tests.support.tables import create_df

SCHEMA = "key string, time bigint, value bigint"


@pytest.fixture(
    params=[1, 30, 10_000], ids=["every row cut", "large groups cut", "uncut"]
)
def slice_rows(request, configure):
    configure({HOT_KEY_THRESHOLD_CONF: str(request.param)})


def make_random_rows(times):
    rng = random.Random(0)
    keys = ["hot", "hot", "hot", None, "", *"abcd"]
    return [
        (rng.choice(keys), time, rng.choice([None, None, -5, 1, 7])) for time in times
    ]


def test_window_measures_match_single_pass_per_group(spark, slice_rows):
    rows = [*make_random_rows(range(300)), ("only nulls", 0, None)]
    value = col("value")
    measures = {
        "so_far": running.running_sum(value),
        "rest": running.remaining_sum(value),
        "all": running.group_sum(value),
        "before": running.previous(value),
        "after": running.next_non_null(value),
    }
    expected = []
    for _, group in groupby(
        sorted(rows, key=lambda row: repr(row[0])), key=lambda row: row[0]
    ):
        group = list(group)
        for i, row in enumerate(group):
            preceding = [r[2] for r in group[:i] if r[2] is not None]
            following = [r[2] for r in group[i + 1 :] if r[2] is not None]
            current = row[2] or 0
            sums = (
                sum(preceding) + current,
                current + sum(following),
                sum(preceding) + current + sum(following),
            )
            expected.append(
                (*row, *sums, (preceding or [None])[-1], (following or [None])[0])
            )
    result = running.with_window_measures(
        create_df(spark, SCHEMA, rows), ["key"], ["time"], measures
    )
    assert_rows_equal(result, expected)


def test_duplicate_rows_get_consecutive_row_numbers(spark, slice_rows):
    duplicates_df = create_df(spark, SCHEMA, [("same", 1, 1)] * 200)
    numbered_df = running.with_window_measures(
        duplicates_df, [], ["time"], {"n": running.running_sum(lit(1))}
    )
    assert_rows_equal(numbered_df.select("n"), [(n,) for n in range(1, 201)])


def test_prior_sums_exclude_rows_with_same_timestamp(spark, slice_rows):
    rows = make_random_rows([i // 60 for i in range(300)])
    expected = [
        (key, time, value, sum(v or 0 for k, t, v in rows if k == key and t < time))
        for key, time, value in rows
    ]
    events = create_df(spark, SCHEMA, rows)
    assert_rows_equal(
        running.with_prior_sums(events, "key", "time", earlier=col("value")), expected
    )


@pytest.mark.parametrize(
    "hot_time", ["id", "0"], ids=["distinct rows", "identical rows"]
)
def test_hot_key_is_split_into_small_slices(spark, configure, hot_time):
    configure({HOT_KEY_THRESHOLD_CONF: "1000"})
    df = spark.range(90_000).selectExpr(
        "if(id < 30000, -1, id) AS key", f"if(id < 30000, {hot_time}, id) AS time"
    )
    sliced = slice_large_groups(df, ["key"], [col("time")])
    slice_sizes = sliced.rows.groupBy("key", SLICE_COLUMN).count()
    assert collect_rows(slice_sizes.agg(F.max("count")))[0][0] < 2_500
    assert_rows_equal(
        sliced.rows.filter(sliced.is_cut).select("key").distinct(), [(-1,)]
    )
