"""Detect license names and notices in documents using diagonal voting, in pure Spark SQL.

Each word n-gram of a document is hashed and joined to the template n-grams. Each match votes for a
diagonal: its document position minus its template position. An exact copy of a template puts all its
votes on one diagonal, and each inserted or deleted word shifts the remaining votes to an adjacent one.
Diagonals near a peak are merged into a candidate span, which is then aligned with the template word by word.
Texts are scanned once, templates are broadcast, and only votes and word counts are persisted and shuffled.
"""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    arrays_zip,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    expr,
    flatten,
    inline,
    lit,
    posexplode_outer,
    split,
    struct,
    translate,
    when,
    xxhash64,
)

from finpanel.llm.license_texts import TEMPLATES, LicenseTemplate
from finpanel.llm.texts import identity
from finpanel.storage import resolve_run_dir, write_table

NGRAM_SIZE = 3
# Templates with at most this many words are treated as license names and require an exact match.
MAX_NAME_WORDS = 8
MAX_TEMPLATE_CHARS = 20_000
MAX_TEMPLATES = 2000

_SEPARATORS = "".join(char for char in map(chr, range(128)) if not char.isalnum())
# levenshtein() compares characters, so each distinct template word is encoded as one CJK ideograph.
_BASE_CODE_POINT = 0x4E00


def find_license_spans(
    documents: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    min_similarity: float = 0.7,
) -> DataFrame:
    """Return one row per match: ``doc_id``, ``label``, zero-based ``first_word`` and ``last_word``, and ``similarity``.

    Similarity is 1 minus the word-level edit distance between span and template, normalized by the longer length.
    Words not covered by a matching n-gram count as mismatches. The ``min_similarity`` threshold is inclusive.
    Matches are deduplicated across rows with the same id and text.
    """
    catalog = _build_template_catalog(documents.sparkSession, templates, min_similarity)
    spans = _find_verified_spans(
        _match_ngrams(documents, catalog), catalog, min_similarity
    )
    return spans.select(
        "document.doc_id", "label", "first_word", "last_word", "similarity"
    )


def scan_licenses(
    documents: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    min_similarity: float = 0.7,
) -> DataFrame:
    """Summarize license matches per input row: ``n_words``, sorted ``labels`` and the best similarity as ``score``.

    ``n_base`` counts base template matches, ``first_word`` and ``last_word`` are the start positions of the first
    and last of them, and ``base_labels`` lists their labels. Words are runs of letters, digits and non-ASCII
    characters, with A-Z lowercased. A text with no matches, including a null or empty one, has empty labels,
    null positions and a score of 0.
    """

    def concat_labels_sql(label_expr: str) -> str:
        return f"array_join(sort_array(collect_set({label_expr})), ',')"

    catalog = _build_template_catalog(documents.sparkSession, templates, min_similarity)
    votes = write_table(
        _match_ngrams(documents, catalog), resolve_run_dir(documents.sparkSession, None)
    )
    match_summary = (
        _find_verified_spans(votes, catalog, min_similarity)
        .groupBy("document")
        .agg(
            expr("count_if(base) AS n_base"),
            expr("min(if(base, first_word, NULL)) AS first_word"),
            expr("max(if(base, first_word, NULL)) AS last_word"),
            expr(f"{concat_labels_sql('if(base, label, NULL)')} AS base_labels"),
            expr(f"{concat_labels_sql('label')} AS labels"),
            expr("max(similarity) AS score"),
        )
    )
    word_counts = votes.filter("template IS NULL").select("document", "n_words")
    return word_counts.join(match_summary, "document", "left").selectExpr(
        "document.doc_id",
        "n_words",
        "coalesce(n_base, 0) AS n_base",
        "first_word",
        "last_word",
        "coalesce(base_labels, '') AS base_labels",
        "coalesce(labels, '') AS labels",
        "coalesce(score, 0) AS score",
    )


def _match_ngrams(documents: DataFrame, catalog: DataFrame) -> DataFrame:
    """Join document n-grams to template n-grams, adding one placeholder row with a null ``template`` per input row."""
    sizes = sorted(
        size for (size,) in catalog.select("gram_words").distinct().collect()
    )
    template_ngrams = _grams(
        catalog, ["template", "slack", "words"], array("gram_words")
    )
    template_ngrams = template_ngrams.filter("position + size <= size(words)")
    template_ngrams = template_ngrams.selectExpr(
        "hash", "template", "slack", "position AS template_position"
    )
    tokenized_df = documents.select(
        identity().alias("document"), _words("text").alias("words")
    )
    # Emit a zero-length n-gram at the start of each text. It never matches, and becomes the placeholder row.
    ngram_sizes = when(col("position") > 0, lit(sizes)).otherwise(lit([0, *sizes]))
    ngram_sql = "slice(array(window.*), 1, size) AS gram"
    return (
        _grams(
            tokenized_df.withColumn("n_words", F.size("words").cast("long")),
            ["document", "n_words"],
            ngram_sizes,
        )
        .join(broadcast(template_ngrams), "hash", "left")
        .filter("template IS NOT NULL OR size = 0")
        .selectExpr(
            "document",
            "n_words",
            "template",
            "slack",
            "position - template_position AS diagonal",
            "position",
            ngram_sql,
        )
    )


def _find_verified_spans(
    votes: DataFrame, catalog: DataFrame, min_similarity: float
) -> DataFrame:
    by_diagonal = votes.filter("template IS NOT NULL").groupBy(
        "document", "template", "slack", "diagonal"
    )
    diagonals = by_diagonal.agg(collect_set(struct("position", "gram")).alias("votes"))
    return _align_spans(
        _merge_diagonals(diagonals).join(broadcast(catalog), "template"), min_similarity
    )


def _build_template_catalog(
    spark: SparkSession, templates: Sequence[LicenseTemplate], min_similarity: float
) -> DataFrame:
    """Build a lookup table of each template's words, n-gram size and ``slack`` (the tolerance for merging diagonals).

    The slack is the maximum drift allowed by ``min_similarity``, capped at half the distance to an adjacent copy.
    """
    if not 0 < len(templates) <= MAX_TEMPLATES or any(
        len(template.text) > MAX_TEMPLATE_CHARS for template in templates
    ):
        raise ValueError(
            f"Give 1 to {MAX_TEMPLATES} templates of at most {MAX_TEMPLATE_CHARS} characters"
        )

    def to_struct(template_id: int, template: LicenseTemplate) -> Column:
        alphabet = "".join(
            chr(_BASE_CODE_POINT + offset)
            for offset in range(len(template.text) // 2 + 2)
        )
        fields = {"template": template_id, **template._asdict(), "letters": alphabet}
        return struct(*(lit(value).alias(name) for name, value in fields.items()))

    templates_df = spark.range(0, 1, 1, 1).select(
        inline(array(*(to_struct(*item) for item in enumerate(templates))))
    )
    tokenized_df = (
        templates_df.withColumn("words", _words("text"))
        .drop("text")
        .filter("size(words) > 0")
    )
    max_drift = 1 / max(min_similarity, 2 / 3) - 1
    return tokenized_df.selectExpr(
        "*",
        f"least(size(words), {NGRAM_SIZE}) AS gram_words",
        f"if(size(words) <= {MAX_NAME_WORDS}, 0, greatest(int({max_drift} * size(words)), 1)) AS slack",
    )


def _words(text_col: str) -> Column:
    """Tokenize a text column. Translating separators to spaces and splitting is much faster than a regex tokenizer."""
    normalized = translate(
        text_col,
        string.ascii_uppercase + _SEPARATORS,
        string.ascii_lowercase + " " * len(_SEPARATORS),
    )
    return array_remove(split(coalesce(normalized, lit("")), " "), "")


def _grams(df: DataFrame, key_cols: list[str], sizes: Column) -> DataFrame:
    """Explode ``words`` into the sliding ``window`` at each ``position`` and the ``hash`` of its first ``size`` words."""
    offsets = range(NGRAM_SIZE)
    shifted = (
        F.slice("words", offset + 1, F.size("words")).alias(f"w{offset}")
        for offset in offsets
    )
    windows = df.select(
        "*", posexplode_outer(arrays_zip(*shifted)).alias("position", "window")
    )
    ngram_cols = [
        when(col("size") > offset, col(f"window.w{offset}")) for offset in offsets
    ]
    return windows.withColumn("size", explode(sizes)).select(
        *key_cols,
        col("position").cast("long"),
        "window",
        "size",
        xxhash64("size", *ngram_cols).alias("hash"),
    )


def _merge_diagonals(diagonals: DataFrame) -> DataFrame:
    """Merge the votes around each peak (the diagonal with the most votes within its slack) into a candidate span.

    Spurious matches next to a notice also fall on nearby diagonals, so each span has several candidate ``starts``
    and ``ends``: the bounds of diagonals that extend beyond the peak's, and the edges of all gaps between votes.
    """
    slack_window = (
        Window.partitionBy("document", "template")
        .orderBy(expr("diagonal / (slack + 0.5D)"))
        .rangeBetween(-1, 1)
    )
    top_diagonal = expr("max_by(diagonal, struct(size(votes), -diagonal))").over(
        slack_window
    )
    peaks = collect_list(when(col("is_peak"), col("diagonal"))).over(slack_window)
    members = diagonals.withColumn(
        "is_peak", top_diagonal == col("diagonal")
    ).withColumn("peaks", peaks)
    members = members.selectExpr(
        "*",
        "explode(peaks) AS peak",
        "array_min(votes.position) AS low",
        "array_max(votes.position) AS high",
    )
    spans = members.groupBy("document", "template", "peak").agg(
        flatten(collect_list("votes")).alias("votes"),
        expr("max(if(diagonal = peak, struct(low, high), NULL)) AS core"),
        collect_set("low").alias("starts"),
        collect_set("high").alias("ends"),
    )

    def gap_edges_sql(step: int, comparison: str) -> str:
        boundaries = f"array_except(votes.position, transform(votes.position, at -> at + {step}))"
        return f"filter({boundaries}, at -> 2 * at {comparison} core.low + core.high)"

    starts = (
        f"array_union(filter(starts, at -> at <= core.low), {gap_edges_sql(1, '<=')})"
    )
    ends = (
        f"array_union(filter(ends, at -> at >= core.high), {gap_edges_sql(-1, '>=')})"
    )
    return spans.withColumns({"starts": expr(starts), "ends": expr(ends)})


def _align_spans(spans: DataFrame, min_similarity: float) -> DataFrame:
    """Verify candidate spans by word-level edit distance, selecting the best start first and then the best end."""

    def encode_word_sql(word: str) -> str:
        return f"substr(letters, coalesce(array_position(words, {word}), 0) + 1, 1)"

    def similarity_sql(first: str, last: str) -> str:
        encoded_span = f"array_join(transform(sequence({first}, {last}), place -> {encode_word_sql('word_at[place]')}), '')"
        return f"1 - levenshtein({encoded_span}, expected) / greatest({last} - {first} + 1, size(words))"

    def best_boundary_sql(candidates: str, first: str, last: str) -> str:
        return f"inline(array(array_max(transform({candidates}, at -> struct({similarity_sql(first, last)}, at)))))"

    threshold = when(col("slack") == 0, 1.0).otherwise(min_similarity)
    word_entries_sql = "transform(vote.gram, (word, place) -> struct(vote.position + place AS position, word))"
    return (
        spans.filter(F.size("votes") * col("gram_words") >= threshold * F.size("words"))
        .selectExpr(
            "*",
            f"map_from_entries(array_distinct(flatten(transform(votes, vote -> {word_entries_sql})))) AS word_at",
            f"array_join(transform(words, word -> {encode_word_sql('word')}), '') AS expected",
            "transform(ends, at -> at + gram_words - 1) AS last_words",
        )
        .selectExpr(
            "*",
            f"{best_boundary_sql('starts', 'at', 'array_max(last_words)')} AS (untrimmed, first_word)",
        )
        .selectExpr(
            "*",
            f"{best_boundary_sql('last_words', 'first_word', 'at')} AS (similarity, last_word)",
        )
        .filter(col("similarity") >= threshold)
    )
