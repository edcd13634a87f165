from collections import Counter

import pytest

import corpus_pipeline
from tallyhouse import scratch
from tallyhouse.llm.tables import DOCUMENTS
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    replace_random_words,
    make_random_text,
    collect_records,
)


def test_each_stage_processes_previous_stage_output(spark):
    valid_rows = [
        (n, make_random_text(n, 200), ["a", "b", None][n % 3]) for n in range(30)
    ]
    # The email address is synthetic test data.
    valid_rows += [
        (30, f"{make_random_text(30, 50)} ann@example.com", "a"),
        (31, make_random_text(31, 10_000), "a"),
    ]
    valid_rows += [(32, make_random_text(32, 40), "a")] * 2 + [
        (None, make_random_text(33, 40), "a")
    ]
    duplicate_rows = [
        (40, valid_rows[0][1]),
        (41, replace_random_words(valid_rows[1][1], 1, 2)),
    ]
    low_quality_rows = list(enumerate([*EDGE_CASE_TEXTS, "buy now " * 50], 50))
    docs_df = documents(spark, valid_rows + duplicate_rows + low_quality_rows)
    stage_dfs = []
    for _, stage in corpus_pipeline.STAGES:
        docs_df = scratch.materialize(stage(spark, docs_df, ""))
        stage_dfs.append(docs_df)
    assert all(df.dtypes == DOCUMENTS.empty(spark).dtypes for df in stage_dfs[:-1])

    filtered_ids, deduped_ids, redacted_ids, mixed_ids = (
        Counter(row["doc_id"] for row in collect_records(df)) for df in stage_dfs[:-1]
    )
    assert filtered_ids == Counter(row[0] for row in valid_rows + duplicate_rows)
    assert deduped_ids == redacted_ids == Counter(row[0] for row in valid_rows)
    redacted_doc = collect_by_doc_id(stage_dfs[2])[30]
    assert redacted_doc["text"] == f"{make_random_text(30, 50)} [EMAIL]"
    assert redacted_doc["n_chars"] == len(redacted_doc["text"])
    assert (
        mixed_ids.keys() <= redacted_ids.keys()
        and mixed_ids.total() > redacted_ids.total()
    )
    pieces = [
        piece
        for sequence in collect_records(stage_dfs[-1])
        for piece in sequence["pieces"]
    ]
    assert (
        Counter(piece["doc_id"] for piece in pieces if piece["first_word"] == 0)
        == mixed_ids
    )


@pytest.mark.parametrize("n_docs", [0, 10])
def test_pipeline_runs_end_to_end(spark, tmp_path, n_docs):
    docs_df = documents(spark, [(n, make_random_text(n, 100)) for n in range(n_docs)])
    docs_df.write.parquet(DOCUMENTS.path(str(tmp_path)))
    sequences = collect_records(corpus_pipeline.run(spark, str(tmp_path)))
    assert sum(sequence["n_words"] for sequence in sequences) == 150 * n_docs
