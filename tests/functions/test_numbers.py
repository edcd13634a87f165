from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql.functions import col, lit

from tallyhouse.functions.numbers import integer_divide, ratio_to_two_places
from tests.support.compare import collect_rows
from tests.support.tables import create_df


def test_ratio_rounds_half_away_from_zero(spark):
    pairs = [
        (num, denom) for denom in range(1, 201) for num in range(-denom, denom + 1)
    ]
    ratio = ratio_to_two_places(col("top"), col("bottom"))
    result = create_df(spark, "top bigint, bottom bigint", pairs).withColumn(
        "ratio", ratio
    )
    for num, denom, rounded in collect_rows(result):
        assert rounded == float(
            (Decimal(num) / denom).quantize(Decimal("0.01"), ROUND_HALF_UP)
        )


def test_ratio_is_null_for_zero_denominator(spark):
    zero = col("id")
    assert collect_rows(spark.range(1).select(ratio_to_two_places(zero, zero))) == [
        (None,)
    ]


def test_integer_divide_is_exact_beyond_double_precision(spark):
    assert collect_rows(spark.range(1).select(integer_divide(lit(2**63 - 1), 2))) == [
        (2**62 - 1,)
    ]
