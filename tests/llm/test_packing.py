from collections import Counter, defaultdict

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import sign

from tallyhouse.llm import queries
from tallyhouse.llm.packing import SEPARATOR, PackingConstraints, best_fit, pack
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    WORD,
    documents,
    make_random_text,
    collect_records,
    read_texts,
)

ITEMS = st.lists(
    st.tuples(st.integers(0, 10), st.sampled_from([1, 2, 4]), st.integers(0, 2))
)


def validate_and_unpack(sequences, constraints):
    """Check every sequence against the constraints and return the reassembled texts by doc_id."""
    pieces_by_doc = defaultdict(dict)
    assert len({sequence["sequence_id"] for sequence in sequences}) == len(sequences)
    for sequence in sequences:
        remaining, texts = sequence["text"], []
        for piece in sequence["pieces"]:
            text = remaining[: piece["n_chars"]]
            remaining = remaining[piece["n_chars"] + len(SEPARATOR) :]
            assert len(WORD.findall(text)) == piece["n_words"]
            assert piece["first_word"] not in pieces_by_doc[piece["doc_id"]]
            pieces_by_doc[piece["doc_id"]][piece["first_word"]] = text
            texts += [text] * (piece["n_words"] > 0)
        assert (
            len(WORD.findall(sequence["text"]))
            == sequence["n_words"]
            <= constraints.capacity
        )
        assert (
            len({piece["source"] for piece in sequence["pieces"]})
            <= constraints.max_sources
        )
        assert len(set(texts)) == len(texts)
    return {
        doc_id: "".join(pieces[offset] for offset in sorted(pieces))
        for doc_id, pieces in pieces_by_doc.items()
    }


@settings(deadline=None)
@given(ITEMS, st.integers(1, 3), st.booleans())
def test_best_fit_assigns_each_item_to_fullest_feasible_bin(
    items, max_sources, distinct_sources
):
    def satisfies_constraints(bin_items):
        sources = [source for _, source, _ in bin_items]
        clusters = [cluster for _, _, cluster in bin_items if cluster]
        return (
            sum(size for size, _, _ in bin_items) <= 10
            and len(set(clusters)) == len(clusters)
            and len(set(sources)) <= max_sources
            and (not distinct_sources or len(set(sources)) == len(sources))
        )

    bins = defaultdict(list)
    for item, assigned_bin in zip(
        items, best_fit(items, PackingConstraints(10, max_sources, distinct_sources))
    ):
        feasible_bins = [
            bin_id for bin_id in bins if satisfies_constraints([*bins[bin_id], item])
        ]
        fullest_bin = max(
            feasible_bins,
            key=lambda n: sum(size for size, _, _ in bins[n]),
            default=len(bins),
        )
        assert assigned_bin == fullest_bin
        bins[assigned_bin].append(item)


def test_packing_with_duplicates_round_trips_and_ignores_input_order(spark):
    texts = [
        make_random_text(1, 9) if n % 3 == 0 else make_random_text(n, n % 130)
        for n in range(400)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        f" \n{make_random_text(2, 20_000)} ",
        make_random_text(3, 100),
        make_random_text(4, 200),
    ]
    rows = [
        (n, text, [None, "a", "b", "c", "a"][n % 5]) for n, text in enumerate(texts)
    ]
    constraints = PackingConstraints(capacity=100, max_sources=2)
    forward_result, reverse_result = (
        collect_records(
            pack(documents(spark, input_rows), constraints, group_docs=100).orderBy(
                "sequence_id"
            )
        )
        for input_rows in (rows, rows[::-1])
    )
    assert validate_and_unpack(forward_result, constraints) == {
        n: text or "" for n, text in enumerate(texts)
    }
    assert forward_result == reverse_result


def test_cluster_members_and_duplicate_rows_are_packed_separately(spark):
    docs_df = documents(spark, [(1, "a"), (2, "b"), (3, "c"), (None, "d"), (None, "d")])
    sequences = collect_records(
        pack(docs_df.withColumn("family", sign("doc_id")), cluster="family")
    )
    sequence_doc_ids = [
        [piece["doc_id"] for piece in sequence["pieces"]] for sequence in sequences
    ]
    assert Counter(sum(sequence_doc_ids, [])) == {1: 1, 2: 1, 3: 1, None: 2}
    assert sorted((len(ids), ids.count(None)) for ids in sequence_doc_ids) == [
        (1, 0),
        (2, 1),
        (2, 1),
    ]


def test_empty_input_returns_no_rows(spark):
    assert pack(documents(spark, [])).isEmpty()


def test_sample_documents_fill_sequences_to_near_capacity(spark, sample_dir):
    sequences = collect_records(queries.packed_sequences(spark, sample_dir))
    assert validate_and_unpack(sequences, PackingConstraints()) == read_texts(
        spark, sample_dir
    )
    assert sum(sequence["n_words"] for sequence in sequences) > 0.98 * 2_048 * len(
        sequences
    )
