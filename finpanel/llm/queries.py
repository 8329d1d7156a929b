"""Predefined jobs over a data directory with the tables ``documents``, ``labels``, ``embeddings`` and ``pages``.

Each job runs one operator with its production settings and returns digests in place of large outputs.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, get, length, lit, sha2

from finpanel.llm import (
    bpe,
    language_model,
    licenses,
    main_text,
    packing,
    quality,
    simhash,
    token_files,
    toxicity,
)
from finpanel.llm.infill import fill_in_middle, restore_text
from finpanel.llm.personal_data import find_personal_data, fit_tagger
from finpanel.llm.personal_examples import create_synthetic_dataset
from finpanel.llm.personal_patterns import BASE_KINDS
from finpanel.llm.tokens import read_tokenizer
from finpanel.llm.vector_duplicates import find_near_duplicate_vectors
from finpanel.llm.whitening import fit_whitening, whiten
from finpanel.session import apply_planner_defaults
from finpanel.storage import resolve_run_dir

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
EOS_TOKEN_ID = 2
SEQUENCE_LENGTH = 1024
SHINGLE_WORDS = 3
MAX_BIT_DISTANCE = 2
SMALL_TABLE_BYTES = 16 << 20
BYTES_PER_SMALL_TASK = 1 << 20

# DuckDB reference query for ``infill_round_trip``, implemented with lists of lines.
INFILL_ROUND_TRIP_SQL = r"""
WITH drawn AS (
    SELECT doc_id, coalesce(text, '') AS body, regexp_extract_all(body, '[^\n]*\n|[^\n]+') AS lines, len(lines) AS n,
        [('0x' || substr(sha256('7:' || doc_id), 8 * place + 1, 8))::BIGINT FOR place IN range(4)] AS draws
    FROM documents
), cut AS (
    SELECT *, least(draws[1] % (n + 1), draws[2] % (n + 1)) AS a, greatest(draws[1] % (n + 1), draws[2] % (n + 1)) AS b,
        CASE WHEN body = '' OR regexp_matches(body, '<[PSM]>') THEN 'plain'
            WHEN draws[4] % 100 < 50 THEN 'spm' ELSE 'psm' END AS form,
        coalesce(array_to_string(lines[1:a], ''), '') AS head,
        coalesce(array_to_string(lines[a + 1:b], ''), '') AS middle,
        coalesce(array_to_string(lines[b + 1:], ''), '') AS tail
    FROM drawn
)
SELECT doc_id, n, form,
    IF(form = 'plain', NULL, length(head)) AS prefix_chars, IF(form = 'plain', NULL, length(middle)) AS middle_chars,
    sha256(CASE form WHEN 'psm' THEN '<P>' || head || '<S>' || tail || '<M>' || middle
        WHEN 'spm' THEN '<S>' || tail || '<P>' || head || '<M>' || middle ELSE body END) AS output_sha256,
    sha256(body) AS restored_sha256
FROM cut"""


def load(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a Parquet table. Small tables are often a single row group, so they are repartitioned for parallelism."""
    apply_planner_defaults(spark)
    df = spark.read.parquet(f"{data_dir}/{table}.parquet")
    size_bytes = int(str(df._jdf.queryExecution().analyzed().stats().sizeInBytes()))
    n_partitions = min(
        size_bytes // BYTES_PER_SMALL_TASK, spark.sparkContext.defaultParallelism
    )
    return (
        df.repartition(n_partitions)
        if size_bytes <= SMALL_TABLE_BYTES and n_partitions > 1
        else df
    )


def in_fold(n_folds: int, fold: int) -> Column:
    """Test whether the CRC-32 of ``doc_id`` as a string, modulo ``n_folds``, equals ``fold``. False for null ids."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % n_folds).eqNullSafe(
        fold
    )


def train_quality_model(spark: SparkSession, data_dir: str) -> np.ndarray:
    """Fit log ratios for all documents labelled as high quality, against the whole corpus."""
    trusted_ids = load(spark, data_dir, "labels").filter("quality = 1")
    return quality.fit_on_trusted_ids(load(spark, data_dir, "documents"), trusted_ids)


def train_toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """Train a classifier on two thirds of the toxicity labels, holding out the rest for evaluation."""
    labels = load(spark, data_dir, "labels").filter(~in_fold(3, 1))
    return toxicity.fit_toxicity(load(spark, data_dir, "documents"), labels)


def pack_documents(documents: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize documents with byte-level BPE and pack them into 1,024-token sequences."""
    tokenizer_definition = read_tokenizer(
        documents.sparkSession, BYTE_TOKENIZER, tokenizer_dir
    )
    return packing.pack(documents, tokenizer_definition, EOS_TOKEN_ID, SEQUENCE_LENGTH)


def simhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash of 3-word shingles and its cluster at a maximum Hamming distance of 2."""
    clusters = simhash.find_near_duplicates(
        load(spark, data_dir, "documents"), SHINGLE_WORDS, MAX_BIT_DISTANCE
    )
    return clusters.selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
    )


def ppm_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a PPM model and a word model, both trained on six sevenths of the corpus."""
    held_out = in_fold(7, 2)
    scores = language_model.score_documents(
        load(spark, data_dir, "documents"), learn_from=~held_out
    )
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's length and repetition metrics, and whether it passes the quality filter."""
    return quality.assess_quality(
        load(spark, data_dir, "documents"), train_quality_model(spark, data_dir)
    )


def best_fit_packing(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the position of each document chunk after packing into 1,024-token sequences."""
    return pack_documents(load(spark, data_dir, "documents"), tokenizer_dir).drop("ids")


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return digests of each document's word-level BPE token ids and of the decoded text."""
    tokenizer_definition = read_tokenizer(spark, WORD_TOKENIZER, tokenizer_dir)
    return bpe.encode(
        load(spark, data_dir, "documents"), tokenizer_definition, with_decoded=True
    ).selectExpr(
        "doc_id",
        "length(ids) DIV 4 AS n_tokens",
        "sha2(ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def token_file_round_trip(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents to ``tokens`` as rANS-encoded token ids, then read them back and summarise each one."""
    path = f"{resolve_run_dir(spark, output_dir)}/tokens"
    tokenizer_definition = read_tokenizer(spark, BYTE_TOKENIZER, tokenizer_dir)
    token_files.write_tokens(
        load(spark, data_dir, "documents"), tokenizer_definition, path, EOS_TOKEN_ID
    )
    stored_tokens = token_files.read_tokens(spark, path)
    return stored_tokens.selectExpr(
        "doc_id", "start", "length(ids) DIV 4 AS n_tokens", "crc32(ids) AS ids_crc32"
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licences that each document names or quotes."""
    return licenses.scan_licenses(load(spark, data_dir, "documents"))


def embedding_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's edges and cluster, linking same-label vectors with cosine similarity of at least 0.93."""
    return find_near_duplicate_vectors(
        load(spark, data_dir, "embeddings"), threshold=0.93
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and whether its label was held out of training."""
    scores = toxicity.score_toxicity(
        load(spark, data_dir, "documents"), train_toxicity_model(spark, data_dir)
    )
    return scores.select(
        "doc_id", in_fold(3, 1).alias("held_out"), "score", "predicted"
    )


def html_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page, using a model trained on an automatically labelled sample."""
    pages = load(spark, data_dir, "pages")
    return main_text.extract_main_text(
        pages, main_text.fit_extractor(main_text.label_pages(pages))
    )


def infill_round_trip(
    spark: SparkSession, data_dir: str, *, seed: int = 7
) -> DataFrame:
    """Return digests of each document's line-level fill-in-the-middle output and of the text restored from it."""
    return fill_in_middle(load(spark, data_dir, "documents"), "line", seed).select(
        "doc_id",
        "n",
        "form",
        *(
            length(part).cast("long").alias(f"{part}_chars")
            for part in ("prefix", "middle")
        ),
        sha2("output", 256).alias("output_sha256"),
        sha2(restore_text(col("output"), col("form")), 256).alias("restored_sha256"),
    )


def personal_data_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan each document for PII, returning counts and a digest of the base spans, and all spans as ``kind:start:end``."""

    def format_spans_sql(column_name: str) -> str:
        return f"array_join(transform({column_name}, span -> concat_ws(':', span.kind, span.start, span.end)), ',')"

    detections = find_personal_data(
        load(spark, data_dir, "documents"), fit_tagger(create_synthetic_dataset(spark))
    )
    return detections.selectExpr(
        "*", "filter(spans, span -> span.base) AS base"
    ).selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter(base, span -> span.kind = '{kind}'))) AS n_{kind}"
            for kind in BASE_KINDS
        ),
        f"sha2({format_spans_sql('base')}, 256) AS base_sha256",
        f"{format_spans_sql('spans')} AS spans",
    )


def embedding_whitening(
    spark: SparkSession, data_dir: str, *, components: int = 4
) -> DataFrame:
    """Return each valid vector's whitened coordinates, one row per principal component, with fit statistics."""
    embeddings = load(spark, data_dir, "embeddings")
    model = fit_whitening(embeddings, components)
    explained_variance_ratios = lit(
        (model.variances / model.total_variance).tolist()
    ).cast("array<double>")
    coordinates = whiten(embeddings, model).selectExpr(
        "*", "posexplode(whitened) AS (place, value)"
    )
    return coordinates.select(
        "vec_id",
        (col("place") + 1).alias("component"),
        lit(model.count).cast("long").alias("n"),
        "deviation",
        col("value").alias("whitened"),
        get(explained_variance_ratios, "place").alias("explained"),
        lit(model.identity_error).alias("identity_error"),
        "wide_deviation",
    )


JOBS = (
    simhash_near_dedup,
    ppm_scoring,
    quality_rules,
    best_fit_packing,
    bpe_round_trip,
    token_file_round_trip,
    license_scan,
    embedding_near_dedup,
    toxicity_scores,
    html_extraction,
    infill_round_trip,
    personal_data_scan,
    embedding_whitening,
)
