"""Input table definitions for the corpus operators."""

from tallyhouse.sources.tables import InputTable

DOCUMENTS = InputTable(
    "documents",
    "doc_id bigint, text string, lang string, source string, n_chars bigint",
)
EMBEDDINGS = InputTable("embeddings", "vec_id bigint, embedding array<double>")
