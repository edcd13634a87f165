from tallyhouse.llm import queries
from tallyhouse.llm.paragraphs import remove_repeated_paragraphs
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    find_connected_components,
    documents,
    replace_random_words,
    make_random_text,
    shingles,
    read_texts,
)
from tests.support.compare import assert_rows_equal


def test_keeps_only_first_of_near_duplicate_paragraphs(spark):
    def make_paragraph(n):
        return (
            "Home"
            if n % 11 == 0
            else replace_random_words(make_random_text(n % 17, 100), n, n % 4)
        )

    lines = {
        (doc_id, i): make_paragraph(5 * doc_id + i)
        for doc_id in range(40)
        for i in range(5)
    }
    canonical_keys = find_connected_components(
        {key: shingles(line, 5) for key, line in lines.items() if line != "Home"}
    )
    rows = [
        (doc_id, "".join(f"{lines[doc_id, i]}\n" for i in range(5)))
        for doc_id in range(40)
    ]
    retained_lines = {
        key: f"{line}\n"
        for key, line in lines.items()
        if canonical_keys.get(key, key) == key
    }
    expected = [
        (doc_id, "".join(retained_lines.get((doc_id, i), "") for i in range(5)))
        for doc_id in range(40)
    ]
    assert 30 < len(retained_lines) < 150
    result_df = remove_repeated_paragraphs(documents(spark, rows), passage_words=None)
    assert_rows_equal(result_df.select("doc_id", "text"), expected)


def test_removes_duplicate_passage_and_preserves_surrounding_text(spark):
    passages = [
        make_random_text(n, 34 if n % 4 == 0 else 50 + n // 20) for n in range(40)
    ]
    contexts = {
        n: (
            f"😀 {make_random_text(n + 0.1, n % 60)} ",
            f" {make_random_text(n + 0.2, 60)}",
        )
        for n in range(120)
    }
    rows = [
        (doc_id, passages[doc_id % 40].join(context))
        for doc_id, context in contexts.items()
    ]
    result = collect_by_doc_id(remove_repeated_paragraphs(documents(spark, rows)))
    for doc_id, text in rows:
        deduped_text = result[doc_id]["text"]
        if doc_id < 40 or doc_id % 4 == 0:
            assert (deduped_text, result[doc_id]["removed"]) == (text, [])
        else:
            assert deduped_text.startswith(
                contexts[doc_id][0]
            ) and deduped_text.endswith(contexts[doc_id][1])
            assert (
                len(text.split()) - len(deduped_text.split()) >= 35
                and len(result[doc_id]["removed"]) == 1
            )


def test_handles_edge_case_rows_and_very_long_texts(spark):
    line = make_random_text(1, 25)
    long_text = "\n".join(make_random_text(n, 25) for n in range(2, 2_000))
    unchanged = [
        (1, line),
        (1, line),
        (None, line),
        (2, long_text),
        *enumerate(EDGE_CASE_TEXTS * 2, 10),
    ]
    rows = unchanged + [
        (3, long_text),
        (4, f"title\n{line}"),
        (4, "other"),
        (5, f"{line}\n" * 3_000),
    ]
    result_df = remove_repeated_paragraphs(documents(spark, rows)).select(
        "doc_id", "text"
    )
    assert_rows_equal(
        result_df, unchanged + [(3, ""), (4, "title\n"), (4, "other"), (5, "")]
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_paragraphs(documents(spark, [])).isEmpty()


def test_paragraph_dedup_on_sample_documents(spark, sample_dir):
    result = collect_by_doc_id(queries.paragraph_dedup(spark, sample_dir))
    seen = set()
    for doc_id, text in read_texts(spark, sample_dir).items():
        row = result[doc_id]
        assert len(text) - row["n_removed"] == len(row["text"])
        for span in reversed(row["removed"]):
            text = text[: span["start"]] + text[span["end"] :]
        assert text == row["text"]
        long_lines = [line for line in text.split("\n") if len(line.split()) >= 20]
        assert seen.isdisjoint(long_lines)
        seen.update(long_lines)
    assert sum(row["n_spans"] == 0 for row in result.values()) > 0.6 * len(result)
