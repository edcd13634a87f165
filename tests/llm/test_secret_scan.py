"""All credentials in this file are synthetic test data."""

import hashlib
import random
import re

import pytest

from tallyhouse.llm import queries
from tallyhouse.llm.assignments import find_sensitive_literals
from tallyhouse.llm.secret_scan import find_secrets, redact_secrets, sensitivity_of
from tests.llm.corpora import EDGE_CASE_TEXTS, collect_by_doc_id, documents, read_texts
from tests.support.compare import assert_rows_equal

KEYWORD_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
REFERENCE_DETECTORS = {
    "assign": (KEYWORD_PATTERN, 2, 6),
    "access": ("AKIA[A-Z0-9]+", 0, 20),
    "hex": ("[0-9a-f]+", 0, 24),
}


def find_reference_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in REFERENCE_DETECTORS.items()
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def collect_secret_spans(spark, texts):
    result = collect_by_doc_id(find_secrets(documents(spark, list(enumerate(texts)))))
    return [result[doc_id]["secrets"] for doc_id in range(len(texts))]


@pytest.mark.parametrize(
    "source",
    [
        'db_pass: str = "Fake-1"',
        "const authToken = `Fake-1`;",
        '{"client_secret": "Fake-1", "user": "ann"}',
        "cfg['pwd'] = r'Fake-1'",
        "export DB_PASSWORD=Fake-1",
        "run --api-key=Fake-1 --user=ann",
        "smtp:\n  passphrase: Fake-1\n",
        "- name: DB_PWD\n  value: Fake-1",
        '<add key="ApiKey" value="Fake-1"/>',
        "<password>Fake-1</password>",
        '#define SIGNING_KEY "Fake-1"',
        'login.setPassword("Fake-1")',
        'var pwd string = "Fake-1"',
        "$login = array('pwd' => 'Fake-1');",
        'link = "Server=db;Pwd=Fake-1;User=ann"',
        "url: https://example.com/a?user=ann&token=Fake-1",
        'it\'s here: pwd = """Fake-1"""',
        'a = "old"\na = "Fake-1"\nb = a\npwd = b\na = "new"',
        "A=Fake-1\nPWD=${A}",
        'a = "Fake-1"; pwd = f"{a}"',
    ],
)
def test_traces_literal_to_sensitive_assignment_target(source):
    literals = find_sensitive_literals(source, sensitivity_of)
    values = {
        source[literal.start : literal.end]
        for literal in literals
        if literal.sensitivity > 0.6
    }
    assert values == {"Fake-1"}


def test_pattern_spans_match_reference_detectors_on_random_text(spark):
    rng = random.Random(1)
    fragments = "ToKen api_key paſsword secret = : ' \" abc AKIA ABCDEFGH 0123456789ab 😀 é".split()
    texts = [
        "".join(rng.choices([*fragments, " ", "\n"], k=25)) for _ in range(1_500)
    ] + EDGE_CASE_TEXTS
    for text, spans in zip(texts, collect_secret_spans(spark, texts)):
        actual = [
            (span["kind"], span["start"], span["end"])
            for span in spans
            if not span["target"]
        ]
        assert actual == find_reference_spans(text), text


def test_secret_fragments_are_scored_by_concatenated_value(spark):
    source = '😀 head = "Fk9"\ntail = "x-Q2z"\nother = "Fk9x-Q2z"\ndbPwd = head + tail'
    (spans,) = collect_secret_spans(spark, [source])
    actual = [(source[span["start"] : span["end"]], span["target"]) for span in spans]
    assert actual == [("Fk9", "dbPwd"), ("x-Q2z", "dbPwd")]


def test_benign_assignments_are_not_flagged(spark):
    benign_texts = [
        'pwd_file = "/etc/Fake-123"',
        'pwd = os.environ["PWD_1234"]',
        'pwd = "${DB_PWD}"',
        'pwd = "changeme"',
        'pwd = "Enter your password:"',
        "pwd = user_input",
        'public_key = "Fake-123456"',
        'compass = "North-123456"',
        'key = "user_id"',
        "The mountain pass: beautiful in June.",
    ]
    assert collect_secret_spans(spark, benign_texts) == [[]] * len(benign_texts)


def test_handles_very_long_texts(spark):
    assignment_chain = 'v0 = "Fake-123456"\n' + "".join(
        f"v{n + 1} = v{n} + v{n}\n" for n in range(20_000)
    )
    texts = [
        assignment_chain + "pwd = v20000",
        "pwd " + "a=" * 100_000,
        "pwd " + 'a="x" ' * 30_000,
    ]
    texts += ["pwd " + "a=b + " * 30_000, "pwd " + 'a=\\"' * 30_000, "f" * 200_000]
    kinds = [
        [span["kind"] for span in spans] for spans in collect_secret_spans(spark, texts)
    ]
    assert kinds == [["literal"], [], [], [], [], ["hex"]]


def test_redaction_preserves_duplicate_rows_null_ids_and_other_columns(spark):
    docs_df = documents(spark, [(None, 'pwd = "Fake-123456"')] * 2 + [(1, None)])
    result_df = redact_secrets(docs_df)
    assert result_df.columns == docs_df.columns
    assert_rows_equal(
        result_df.select("text"), [(None,)] + [('pwd = "[LITERAL]"',)] * 2
    )
    assert find_secrets(documents(spark, [])).isEmpty()


def test_secret_scan_on_sample_documents(spark, sample_dir):
    result = collect_by_doc_id(queries.secret_scan(spark, sample_dir))
    for doc_id, text in read_texts(spark, sample_dir).items():
        spans, row = [
            f"{kind}:{start}:{end}" for kind, start, end in find_reference_spans(text)
        ], result[doc_id]
        assert (
            row["base_sha256"] == hashlib.sha256(",".join(spans).encode()).hexdigest()
        )
        assert set(spans) <= set(row["spans"].split(","))
        assert all(
            row[f"n_{kind}"] == str(spans).count(kind) for kind in REFERENCE_DETECTORS
        )
