"""Turn raw documents into packed training sequences: quality and toxicity filters, near-deduplication, packing.

Each stage reads the output of the previous one. The three filters preserve all input columns, regardless of
their names. Null and empty texts fail the quality rules, long texts are scored in full and packed in chunks,
duplicate rows are reduced to one, and every stage accepts an empty table. The filter models are trained on
the documents and labels in the data directory, including those that an earlier stage has dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from finpanel.llm import queries
from finpanel.llm.quality import drop_low_quality
from finpanel.llm.simhash import drop_near_duplicates
from finpanel.llm.toxicity import drop_toxic
from finpanel.storage import resolve_run_dir, write_table


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are short, repetitive or dissimilar to the trusted documents."""
    return drop_low_quality(docs, queries.train_quality_model(spark, sf_dir))


def keep_non_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the subword classifier flags as toxic."""
    return drop_toxic(docs, queries.train_toxicity_model(spark, sf_dir))


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove near duplicates by SimHash fingerprint, keeping the document with the smallest id in each cluster."""
    return drop_near_duplicates(docs, queries.SHINGLE_WORDS, queries.MAX_BIT_DISTANCE)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the token ids of each document chunk and its position in a training sequence."""
    return queries.pack_documents(docs)


STAGES = [
    ("quality_rules", keep_good_quality),
    ("toxicity", keep_non_toxic),
    ("simhash_near_dedup", keep_one_of_near_duplicates),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run the stages on the ``documents`` table.

    Each stage writes a Parquet table named after the stage, which the next stage reads.
    """
    run_dir = resolve_run_dir(spark, output_dir)
    docs = queries.load(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, sf_dir), f"{run_dir}/{name}")
    return docs
