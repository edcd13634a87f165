"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the input table directory.
Every stage except the last returns the ``documents`` schema. This file belongs to the
``tallyhouse.llm`` package.
"""

from __future__ import annotations

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from tallyhouse import scratch
from tallyhouse.llm import near_duplicates, packing, pii, quality
from tallyhouse.llm.queries import production_mix
from tallyhouse.llm.tables import DOCUMENTS
from tallyhouse.session import build_session


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents that fail a quality rule or come from a rejected host."""
    return (
        quality.assess_quality(docs, keep=DOCUMENTS.columns)
        .filter("kept")
        .select(DOCUMENTS.columns)
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates (Jaccard threshold 0.8, 5-word shingles), keeping the lowest ID."""
    return near_duplicates.drop_near_duplicates(docs.select(DOCUMENTS.columns))


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with tags such as ``[EMAIL]`` and recompute ``n_chars``."""
    redacted_df = pii.redact_pii(docs.select(DOCUMENTS.columns))
    return redacted_df.withColumn("n_chars", length("text").cast("bigint"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents by source weight into shuffled shards."""
    return (
        production_mix(docs.select(DOCUMENTS.columns))
        .documents()
        .select(DOCUMENTS.columns)
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into sequences of up to 2,048 words, separating copies of a document."""
    return packing.pack(docs).withColumn("doc_ids", col("pieces.doc_id"))


STAGES = [
    ("quality_rules", keep_good_documents),
    ("minhash_near_dedup", drop_near_copies),
    ("pii_redaction", redact_personal_data),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build training sequences from ``documents``, materializing each stage's output."""
    docs = DOCUMENTS.read(spark, sf_dir)
    for name, stage in STAGES:
        stage_dir = scratch.create_scratch_dir(spark, name)
        with scratch.cleanup(), scratch.releasing_shuffles(spark):
            docs = scratch.materialize(stage(spark, docs, sf_dir), stage_dir)
    return docs


def main() -> None:
    """Run the pipeline on a folder of input tables and write its sequences to a new folder."""
    parser = ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "--data", required=True, help="folder that holds documents.parquet"
    )
    parser.add_argument("--output", required=True, help="new folder for the sequences")
    args = parser.parse_args()
    run(build_session(), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
