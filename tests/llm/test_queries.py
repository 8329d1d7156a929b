"""Test the predefined jobs and the corpus pipeline on sample tables and synthetic documents."""

from __future__ import annotations

import hashlib
import html
import re
import zlib

import numpy as np
import pandas as pd
import pytest

import corpus_pipeline
from finpanel.llm import queries
from finpanel.session import create_small_dataframe
from tests.helpers import assert_rows_equal, write_data_folder, reference_roc_auc
from tests.llm.corpus import documents, reference_token_ids, prose
from tests.llm.test_licenses import reference_scan
from tests.llm.test_quality import junk
from tests.llm.test_simhash import reference_fingerprint
from tests.llm.test_toxicity import INSULTS, make_toxic_text


@pytest.fixture(scope="module")
def texts(tiny_dir) -> pd.Series:
    return (
        pd.read_parquet(f"{tiny_dir}/documents.parquet")
        .set_index("doc_id")
        .text.sort_index()
    )


def test_fingerprints_and_license_scan_match_reference(spark, tiny_dir, texts):
    fingerprints_df = queries.simhash_near_dedup(spark, tiny_dir).select(
        "doc_id", "fingerprint"
    )
    assert_rows_equal(
        fingerprints_df,
        [
            (doc_id, f"{reference_fingerprint(text):016x}")
            for doc_id, text in texts.items()
        ],
    )
    license_rows = [row[:6] for row in queries.license_scan(spark, tiny_dir).collect()]
    assert_rows_equal(
        license_rows,
        [(doc_id, *reference_scan(text)) for doc_id, text in texts.items()],
    )


def test_token_id_digests_match_reference(spark, tiny_dir, texts):
    word_ids = [
        np.array(ids, "<u4")
        for ids in reference_token_ids(queries.WORD_TOKENIZER, texts)
    ]
    expected = zip(
        texts.index,
        map(len, word_ids),
        (hashlib.sha256(ids).hexdigest() for ids in word_ids),
    )
    assert_rows_equal(
        queries.bpe_round_trip(spark, tiny_dir).drop("decoded_sha256"), expected
    )

    ids_with_eos = [
        np.array([*ids, 2], "<u4")
        for ids in reference_token_ids(queries.BYTE_TOKENIZER, texts)
    ]
    starts = np.cumsum([0, *map(len, ids_with_eos)]).tolist()
    assert_rows_equal(
        queries.token_file_round_trip(spark, tiny_dir),
        zip(texts.index, starts, map(len, ids_with_eos), map(zlib.crc32, ids_with_eos)),
    )


def test_language_model_excludes_held_out_fold_from_training(spark, tiny_dir):
    scores = queries.ppm_scoring(spark, tiny_dir).toPandas()
    assert scores.held_out.tolist() == [
        zlib.crc32(str(doc_id).encode()) % 7 == 2 for doc_id in scores.doc_id
    ]
    assert set(scores.train_tokens) == {scores.n_tokens[~scores.held_out].sum()}
    assert (
        (scores.n_known < scores.n_tokens).sum()
        == (scores.n_known < scores.n_tokens)[scores.held_out].sum()
        > 0
    )


def test_quality_and_toxicity_predictions_agree_with_labels(spark, data_dir):
    labels = pd.read_parquet(f"{data_dir}/labels.parquet")
    quality_results = (
        queries.quality_rules(spark, data_dir)
        .toPandas()
        .merge(labels)
        .query("not base_failed")
    )
    assert (quality_results.kept == quality_results.quality).mean() > 0.98
    held_out = (
        queries.toxicity_scores(spark, data_dir)
        .toPandas()
        .merge(labels)
        .query("held_out")
    )
    assert reference_roc_auc(held_out.toxic, held_out.score) > 0.85
    assert (held_out.predicted == held_out.toxic).mean() > 0.93


def test_html_extraction_and_embedding_link_counts_match_reference(spark, tiny_dir):
    def extract_article(page: str) -> str:
        blocks = re.split(
            "</?(?:p|h1)>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        return "\n".join(
            filter(
                None,
                (
                    " ".join(html.unescape(re.sub("<.*?>", "", block)).split())
                    for block in blocks
                ),
            )
        )

    pages = pd.read_parquet(f"{tiny_dir}/pages.parquet")
    assert_rows_equal(
        queries.html_extraction(spark, tiny_dir).drop("n_chars"),
        zip(pages.page_id, pages.url, map(extract_article, pages.html)),
    )
    embeddings = pd.read_parquet(f"{tiny_dir}/embeddings.parquet")
    vectors = np.stack(embeddings.embedding).astype(float)
    labels = embeddings.label.to_numpy()
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    link_counts = ((vectors @ vectors.T >= 0.93) & (labels[:, None] == labels)).sum(
        axis=1
    ) - 1
    assert_rows_equal(
        queries.embedding_near_dedup(spark, tiny_dir).select("vec_id", "n_links"),
        zip(embeddings.vec_id, link_counts.tolist()),
    )


def test_pipeline_filters_at_each_stage_and_packs_remaining_documents(spark, tmp_path):
    clean = [(seed, prose(seed, 100_000 if seed == 1 else 120)) for seed in range(600)]
    toxic = [(seed, make_toxic_text(seed, INSULTS)) for seed in range(600, 680)]
    low_quality = [
        *((seed, junk(seed)) for seed in range(680, 740)),
        (740, None),
        (741, ""),
        (742, "again and " * 90),
    ]
    duplicates = [clean[5], (800, clean[6][1]), (801, clean[7][1].replace(" ", "  "))]
    label_rows = [
        (seed, int(seed < 680), int(600 <= seed < 680)) for seed in range(0, 740, 2)
    ]
    df = documents(spark, [*clean, *toxic, *low_quality, *duplicates])
    input_dir = write_data_folder(
        tmp_path,
        documents=df,
        labels=create_small_dataframe(
            spark, label_rows, "doc_id long, quality int, toxic int"
        ),
    )

    packed_df = corpus_pipeline.run(spark, input_dir, str(tmp_path / "out"))
    for (name, _), expected in zip(
        corpus_pipeline.STAGES, [clean + toxic + duplicates, clean + duplicates, clean]
    ):
        stage_df = spark.read.parquet(f"{tmp_path}/out/{name}")
        assert stage_df.columns == df.columns
        assert_rows_equal(stage_df.select("doc_id", "text"), expected)
    lengths = [
        len(ids) + 1
        for ids in reference_token_ids(
            queries.BYTE_TOKENIZER, [text for _, text in clean]
        )
    ]
    assert_rows_equal(packed_df.groupBy("doc_id").sum("length"), enumerate(lengths))


def test_pipeline_handles_empty_input(spark, tmp_path):
    labels_df = create_small_dataframe(spark, [], "doc_id long, quality int, toxic int")
    assert (
        corpus_pipeline.run(
            spark,
            write_data_folder(
                tmp_path, documents=documents(spark, []), labels=labels_df
            ),
        ).collect()
        == []
    )
