from tallyhouse.functions.text import canonical_label, without_byte_order_mark
from tests.support.compare import assert_rows_equal
from tests.support.tables import create_df


def assert_maps(spark, transform, expected):
    df = create_df(spark, "text string", [(text,) for text in expected])
    assert_rows_equal(
        df.withColumn("result", transform("text")), list(expected.items())
    )


def test_canonical_label_lowercases_trims_spaces_and_normalizes_unicode(spark):
    expected = {
        " Paid Search ": "paid search",
        "CAFE\u0301": "café",
        "ΟΔΟΣ": "οδος",
        "\ttab": "\ttab",
        "  ": None,
        None: None,
    }
    assert_maps(spark, canonical_label, expected)


def test_only_one_leading_byte_order_mark_is_dropped(spark):
    expected = {"\ufeffa": "a", "\ufeff\ufeffa": "\ufeffa", "a\ufeff": "a\ufeff"}
    assert_maps(spark, without_byte_order_mark, expected)
