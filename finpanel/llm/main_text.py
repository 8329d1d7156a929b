"""Extract the main text of web pages by classifying blocks with a conditional random field (CRF)."""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, length
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from finpanel.llm.crf import LabelledSequence, ChainModel, fit_crf
from finpanel.llm.fitting import bounded_sample
from finpanel.llm.html_blocks import extract_blocks
from finpanel.llm.page_layouts import generate_labelled_pages
from finpanel.llm.texts import TextBatch, apply_text_udf, iter_text_slices, encode_utf8
from finpanel.storage import materialize

_PAGES_PER_TASK = 50


def label_pages(
    pages: DataFrame, sample_pages: int = 200, layouts: int = 800
) -> DataFrame:
    """Generate training data (``html`` and its main ``text``) from at most ``sample_pages`` unlabelled pages.

    The result contains the sampled pages that declare an article, plus about ``layouts`` synthetic pages that
    render the sampled prose in new layouts.
    """
    sample_df = materialize(
        bounded_sample(
            pages.select("page_id", encode_utf8("html").alias("html")),
            ["page_id", "html"],
            sample_pages,
        )
    )
    layouts_per_page = math.ceil(layouts / max(sample_df.count(), 1))

    def label_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for page in TextBatch.of(batch["html"]):
                if examples := list(
                    generate_labelled_pages(
                        page.decode(errors="replace"), layouts_per_page
                    )
                ):
                    yield pa.record_batch(
                        [pa.array(column) for column in zip(*examples)],
                        ["html", "text"],
                    )

    return sample_df.repartition(math.ceil(sample_pages / _PAGES_PER_TASK)).mapInArrow(
        label_batches, "html string, text string"
    )


def fit_extractor(labelled_df: DataFrame, max_chunks: int = 4000) -> ChainModel:
    """Train the extractor on rows of ``html`` and ``text``, where ``text`` has one main-content block per line.

    Executors parse the pages and split them into chunks of up to 48 blocks, and the CRF is fitted on at most
    ``max_chunks`` of them. Pages may be any size. If there are no training blocks, the model extracts nothing.
    """
    schema = StructType.fromDDL(
        "features array<array<string>>, joints array<int>, labels array<int>"
    )
    arrow_schema = to_arrow_schema(schema)

    def featurize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch, texts in iter_text_slices(batches):
            sequences = (
                _build_labelled_sequence(html.decode(errors="replace"), main_text or "")
                for html, main_text in zip(texts, batch["main"].to_pylist())
            )
            yield pa.RecordBatch.from_pylist(
                [
                    chunk._asdict()
                    for sequence in sequences
                    for chunk in sequence.pieces()
                ],
                arrow_schema,
            )

    chunks_df = materialize(
        labelled_df.select(
            encode_utf8("html").alias("text"), col("text").alias("main")
        ).mapInArrow(featurize_batches, schema)
    )
    return fit_crf(
        [
            LabelledSequence(*row)
            for row in bounded_sample(chunks_df, schema.names, max_chunks).collect()
        ]
    )


def extract_main_text(pages: DataFrame, model: ChainModel) -> DataFrame:
    """Return ``page_id``, ``url``, the main ``text`` (one block per line) and ``n_chars`` (code points) for each row.

    The text is empty if the HTML is null, empty or has no article. Malformed markup and pages of any size
    or nesting depth are parsed in full. Rows are processed independently, so there is no shuffle.
    """

    def extract_batch(texts: TextBatch) -> pa.Array:
        return pa.array(
            [extract_page_text(html.decode(errors="replace"), model) for html in texts],
            pa.string(),
        )

    extracted_df = pages.select(
        "page_id", "url", apply_text_udf(extract_batch, "html", "string").alias("text")
    )
    return extracted_df.withColumn("n_chars", length("text").cast("long"))


def extract_page_text(html: str, model: ChainModel) -> str:
    """Extract the main text from a single page."""
    blocks = extract_blocks(html)
    labels = model.decode(
        [block.features for block in blocks],
        [block.follows_sibling for block in blocks],
    )
    return "\n".join(block.text for block, label in zip(blocks, labels) if label)


def _build_labelled_sequence(html: str, text: str) -> LabelledSequence:
    """Label each block as main text if it aligns with a line of the reference ``text``.

    A greedy forward pass matches each line to the first available block. A backward pass then moves the matches as
    close to the last one as possible, so that a headline is not matched to a menu entry with the same text.
    Duplicate blocks do not slow down the alignment.
    """
    blocks = extract_blocks(html)
    indices_by_text = defaultdict(list)
    for index, block in enumerate(blocks):
        indices_by_text[block.text].append(index)
    matched, last_index = [], -1
    for candidates in map(indices_by_text.__getitem__, text.split("\n")):
        if candidates and candidates[-1] > last_index:
            matched.append(candidates)
            last_index = candidates[bisect_right(candidates, last_index)]
    labels = [0] * len(blocks)
    next_index = last_index + 1
    for candidates in reversed(matched):
        next_index = candidates[bisect_left(candidates, next_index) - 1]
        labels[next_index] = 1
    return LabelledSequence(
        [block.features for block in blocks],
        [int(block.follows_sibling) for block in blocks],
        labels,
    )
