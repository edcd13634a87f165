import itertools
import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from tallyhouse.llm.arrays import sliding_minima, rebatch_by_key
from tallyhouse.llm.expressions import find_matches, replace_spans, prefix_scan
from tests.llm.corpora import collect_by_doc_id, documents
from tests.support.compare import collect_rows


def test_prefix_scan_computes_running_totals_for_varying_lengths(spark):
    arrays = [(list(range(1, length + 1)),) for length in range(20)]
    result = spark.createDataFrame(arrays, "a array<int>").select(
        "a", prefix_scan(col("a"))
    )
    assert all(
        totals == list(itertools.accumulate(values))
        for values, totals in collect_rows(result)
    )


def test_matches_are_located_and_replaced_by_code_point(spark):
    texts = ["", "none", "1", "😀 12 é 345", "é😀 7" * 3_000]
    matches = find_matches(col("text"), "[0-9]+")
    result = documents(spark, list(enumerate(texts))).select(
        "doc_id",
        matches.alias("found"),
        replace_spans(col("text"), matches, lambda span: lit("#")).alias("replaced"),
    )
    for doc_id, row in collect_by_doc_id(result).items():
        spans = [(span["start"], span["end"]) for span in row["found"]]
        assert spans == [match.span() for match in re.finditer("[0-9]+", texts[doc_id])]
        assert row["replaced"] == re.sub("[0-9]+", "#", texts[doc_id])


def test_replace_spans_merges_overlapping_spans(spark):
    rows = [("abcdefghij", [(6, 7), (2, 5), (1, 3), (3, 4), (5, 6)]), (None, [])]
    df = spark.createDataFrame(
        rows, "text string, spans array<struct<start: int, end: int>>"
    )
    result = df.select(replace_spans(df.text, df.spans, lambda span: lit("#")))
    assert collect_rows(result) == [("a###hij",), (None,)]


@settings(deadline=None)
@given(st.lists(st.integers(0, 9), max_size=30), st.integers(1, 12))
def test_sliding_minima(values, window_size):
    expected = [
        min(values[i : i + window_size]) for i in range(len(values) - window_size + 1)
    ]
    assert sliding_minima(np.array(values), window_size).tolist() == expected


@settings(deadline=None)
@given(st.lists(st.integers(0, 6), max_size=40), st.integers(1, 9), st.integers(1, 20))
def test_rebatch_by_key_keeps_each_key_in_one_batch(keys, batch_rows, target_size):
    table = pa.table({"key": sorted(keys), "text": ["ab"] * len(keys)})
    batches = rebatch_by_key(table.to_batches(batch_rows), "key", "text", target_size)
    batch_keys = [batch["key"].to_pylist() for batch in batches]
    assert sum(batch_keys, []) == sorted(keys)
    assert all(left[-1] < right[0] for left, right in itertools.pairwise(batch_keys))
