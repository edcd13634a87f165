import pytest
from pyspark.sql.functions import col, lit, when

from tallyhouse import scratch
from tallyhouse.operators.hot_keys import (
    HOT_KEY_THRESHOLD_CONF,
    NO_HOT_KEYS,
    HotKeys,
    null_safe_key,
    find_hot_keys,
)
from tallyhouse.operators.joins import join_lookup, join_salted, join_skewed, semi_join
from tests.support.compare import (
    assert_rows_equal,
    get_final_plan,
    get_largest_task_share,
    collect_rows,
)
from tests.support.settings import (
    NO_BROADCAST_CONF,
    SPLIT_SMALL_PARTITIONS_CONF,
    NO_AQE_CONF,
)
from tests.support.tables import create_df

LEFT = [("a", 1), ("a", 1), ("a", 2), ("b", 2), ("", 3), (None, 4)]
RIGHT = [("a", 10), ("a", 11), ("", 12), ("c", 13), (None, 14)]
JOIN_TYPES = ["inner", "left", "semi", "anti"]


@pytest.fixture
def sides(spark):
    left = create_df(spark, "key string, x int", LEFT)
    right = create_df(spark, "key string, y int", RIGHT)
    return left.repartition(5), right.repartition(5)


def mark_all_keys_hot(df):
    return HotKeys(
        df.select(
            null_safe_key("key").alias("hot_key"), lit(7).alias("salts")
        ).distinct()
    )


@pytest.mark.parametrize("how", JOIN_TYPES)
def test_skewed_and_salted_joins_match_plain_join(sides, how):
    left, right = sides
    expected = collect_rows(left.join(right, "key", how))
    assert_rows_equal(join_skewed(left, right, "key", how), expected)
    assert_rows_equal(
        join_salted(left, right, "key", how, mark_all_keys_hot(left)), expected
    )


@pytest.mark.parametrize("both", [False, True], ids=["right", "both"])
@pytest.mark.parametrize("how", ["inner", "left"])
def test_salting_right_side_preserves_join_result(sides, how, both):
    left, right = sides
    hot_left = mark_all_keys_hot(left) if both else NO_HOT_KEYS
    result = join_salted(left, right, "key", how, hot_left, mark_all_keys_hot(right))
    assert_rows_equal(result, collect_rows(left.join(right, "key", how)))


@pytest.mark.parametrize(("limit", "is_broadcast"), [(1_000, True), (10, False)])
def test_lookup_is_broadcast_only_within_size_limit(
    monkeypatch, configure, sides, limit, is_broadcast
):
    configure(NO_BROADCAST_CONF)
    monkeypatch.setattr("tallyhouse.operators.joins.MAX_BROADCAST_BYTES", limit)
    left, right = sides
    result = join_lookup(left, right, "key", "left")
    assert_rows_equal(result, collect_rows(left.join(right, "key", "left")))
    assert ("Broadcast" in get_final_plan(result)) == is_broadcast


def test_semi_join_does_not_duplicate_rows(sides):
    assert_rows_equal(semi_join(*sides, "key"), [("a", 1), ("a", 1), ("a", 2), ("", 3)])


def test_rejects_unsupported_join_types(sides):
    with pytest.raises(ValueError, match="full"):
        join_skewed(*sides, "key", "full")
    with pytest.raises(ValueError, match="semi"):
        join_salted(*sides, "key", "semi", hot_right=mark_all_keys_hot(sides[1]))


@pytest.mark.parametrize("hot_key", [0, None])
def test_detects_and_salts_hot_key_from_duplicate_rows(spark, configure, hot_key):
    configure(NO_BROADCAST_CONF | NO_AQE_CONF | {HOT_KEY_THRESHOLD_CONF: "1000"})
    key = when(col("id") < 15_000, hot_key).otherwise(col("id")).alias("key")
    left = spark.range(0, 30_000, 1, 100).select(key)
    right = spark.range(30_000).toDF("key")
    assert_rows_equal(
        find_hot_keys(left, "key").table.select("hot_key.value"), [(hot_key,)]
    )
    assert get_largest_task_share(left.join(right, "key", "left")) > 0.5
    assert get_largest_task_share(join_salted(left, right, "key", "left")) < 0.2


def test_salt_count_scales_with_key_frequency_and_join_avoids_sort(spark, configure):
    configure({HOT_KEY_THRESHOLD_CONF: "3"})
    left = spark.range(15_050).selectExpr("least(id DIV 3, 5000) AS key")
    hot_keys = find_hot_keys(left, "key")
    assert_rows_equal(hot_keys.table.groupBy("salts").count(), [(3, 5_000), (50, 1)])
    right = spark.range(9).toDF("key")
    assert "Sort" not in get_final_plan(
        join_salted(left, right, "key", "left", hot_keys)
    )


def test_hot_keys_exceeding_broadcast_limit_are_still_salted(
    monkeypatch, configure, sides
):
    configure(NO_BROADCAST_CONF | {HOT_KEY_THRESHOLD_CONF: "2"})
    monkeypatch.setattr("tallyhouse.operators.joins.MAX_BROADCAST_BYTES", 0)
    result = join_salted(*sides, "key", "left")
    assert_rows_equal(result, collect_rows(sides[0].join(sides[1], "key", "left")))
    assert "_left_salt" in get_final_plan(result) and "Broadcast" not in get_final_plan(
        result
    )


def test_join_skewed_triggers_aqe_skew_split_unlike_plain_join(spark, configure):
    configure(SPLIT_SMALL_PARTITIONS_CONF)
    left = scratch.materialize(
        spark.range(30_000).selectExpr("greatest(id, 15000) AS key", "id")
    )
    right = scratch.materialize(spark.range(30_000).toDF("key")).distinct()
    assert "skew=true" not in get_final_plan(left.join(right, "key"))
    chained_join_df = join_skewed(
        join_skewed(left, right, "key"), right.filter("key > 0"), "key"
    )
    assert get_final_plan(chained_join_df).count("skew=true") == 2


@pytest.mark.parametrize("hot_rows", ["2", "50000"])
def test_semi_join_over_broadcast_limit_returns_each_match_once(
    monkeypatch, spark, configure, hot_rows
):
    monkeypatch.setattr("tallyhouse.operators.joins.MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr("tallyhouse.operators.sieve.SIEVE_WORDS", 1)
    configure({HOT_KEY_THRESHOLD_CONF: hot_rows})
    df = spark.range(300).selectExpr("nullif(id % 100, 0) AS key", "id")
    expected = [(n % 100, n) for n in range(300) if 0 < n % 100 < 50]
    assert_rows_equal(semi_join(df, df.filter("id % 100 < 50"), "key"), expected)
    assert_rows_equal(semi_join(df.limit(0), df, "key"), [])
