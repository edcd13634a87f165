"""Small test corpora and pure-Python reference implementations for checking the operators."""

import random
import re

import pyarrow as pa

from tallyhouse.llm.tables import DOCUMENTS

WORD = re.compile(r"[^\x20\x09-\x0D]+")
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "\n\n",
    "x",
    "naïve 😀 東京 a\x00b\x1c c",
]
# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "id row host signals kept failed_rules pii secrets spans chunk lot size shard group cluster "
    "pieces root edition removed score start end weight leaf rank"
).split()

_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "source": pa.string(),
        "lang": pa.string(),
    }
)


def documents(spark, rows):
    """Build a DataFrame from (doc_id, text, source, lang) tuples, adding conflicting columns."""
    records = [{"source": "web", **dict(zip(_SCHEMA.names, row))} for row in rows]
    table = pa.Table.from_pylist(records, _SCHEMA)
    lengths = [None if row[1] is None else len(row[1]) for row in rows]
    table = table.append_column("n_chars", pa.array(lengths, pa.int64())).select(
        DOCUMENTS.columns
    )
    for name in CONFLICTING_COLUMNS:
        table = table.append_column(name, pa.array(["clash"] * len(rows), pa.string()))
    return spark.createDataFrame(table).repartition(3)


def make_random_text(seed, n_words):
    """Generate random words. Texts with different seeds share no long word sequences."""
    rng = random.Random(seed)
    letters = "abcdefghijklmnopqrstuvwxyzé"
    words = ("".join(rng.choices(letters, k=rng.randint(2, 9))) for _ in range(n_words))
    return " ".join(words)


def replace_random_words(text, seed, n_edits):
    """Return ``text`` with ``n_edits`` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for i in rng.sample(range(len(words)), n_edits):
        words[i] = make_random_text(rng.random(), 1)
    return " ".join(words)


def collect_records(df):
    return df.toArrow().to_pylist()


def collect_by_doc_id(df):
    return {row["doc_id"]: row for row in collect_records(df)}


def read_texts(spark, data_dir):
    return {
        row["doc_id"]: row["text"]
        for row in collect_records(DOCUMENTS.read(spark, data_dir))
    }


def shingles(text, shingle_size):
    words = [word.encode().lower() for word in WORD.findall(text or "")]
    starts = range(max(len(words) - shingle_size + 1, bool(words)))
    return {tuple(words[start : start + shingle_size]) for start in starts}


def find_connected_components(sets):
    """Map each key to its component's minimum key, linking sets with Jaccard similarity >= 0.8."""
    labels = {key: key for key in sets}
    keys = sorted((key for key in sets if sets[key]), key=lambda key: len(sets[key]))
    for i, left in enumerate(keys):
        for right in keys[i + 1 :]:
            if 4 * len(sets[right]) > 5 * len(sets[left]):
                break
            overlap = len(sets[left] & sets[right])
            if 100 * overlap >= 80 * (len(sets[left]) + len(sets[right]) - overlap):
                min_label, max_label = sorted([labels[left], labels[right]])
                labels = {
                    key: min_label if label == max_label else label
                    for key, label in labels.items()
                }
    return labels
