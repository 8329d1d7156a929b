"""Median imputation, robust scaling and one-hot encoding, fitted on training data.

Spark ML has equivalent stages, but their medians are not interpolated and their scaler
zeroes out any column with a zero interquartile range, which includes every rare binary flag.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial
from typing import NamedTuple

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    array_repeat,
    coalesce,
    col,
    concat,
    expr,
    from_json,
    lit,
    struct,
    to_json,
)
from pyspark.sql.types import ArrayType

from finpanel.functions.sql import quoted
from finpanel.models.categories import ENTRY_SCHEMA, CategoryDictionary
from finpanel.operators.quantiles import (
    enclosing_ranks,
    interpolate,
    count_non_null_values,
    find_values_at_ranks,
)
from finpanel.operators.sets import cells, split_columns_by_type, stack
from finpanel.schemas import CATEGORICAL_FEATURES, NUMERIC_FEATURES
from finpanel.session import run_concurrently, create_small_dataframe
from finpanel.storage import read_json, write_json, write_table

CATEGORY_LIMIT_SETTING = "spark.finpanel.maxCategories"
DEFAULT_CATEGORY_LIMIT = 10_000
SKETCH_ERROR = 1 / 4000

SCALE_SCHEMA = "feature string, value_count bigint, center double, q1 double, q3 double, scale double"
_LAYOUT_SCHEMA = "position int, feature string, category string, center double, scale double, is_fill boolean"


class RobustScale(NamedTuple):
    """A numeric feature's median, and its quartiles after median imputation."""

    feature: str
    value_count: int
    center: float
    q1: float
    q3: float

    @property
    def scale(self) -> float:
        """The interquartile range, or 1 if it is zero."""
        return (self.q3 - self.q1) or 1.0


class Vocabulary(NamedTuple):
    """A categorical feature's sorted categories, and the mode used to impute missing values."""

    feature: str
    categories: tuple[str, ...]
    fill: str


@dataclass(frozen=True)
class Preprocessor:
    """Encodes rows as feature vectors: numeric features first, then one element per category.

    Features that are all null in the training data are omitted. Up to ``spark.finpanel.maxCategories``
    categories are held on the driver in ``vocabularies``. Above that limit, they are stored in the
    DataFrame-backed ``dictionary`` and only sparse vectors are supported.
    """

    numeric: tuple[str, ...] = NUMERIC_FEATURES
    categorical: tuple[str, ...] = CATEGORICAL_FEATURES
    scales: tuple[RobustScale, ...] | None = None
    vocabularies: tuple[Vocabulary, ...] | None = None
    dictionary: CategoryDictionary | None = None

    @classmethod
    def for_columns(cls, rows: DataFrame) -> Preprocessor:
        """Create an unfitted preprocessor for all numeric and string columns of ``rows``."""
        return cls(*split_columns_by_type(rows))

    def fit(self, rows: DataFrame, *, approximate: bool = False) -> Preprocessor:
        """Return a fitted copy. ``rows`` is scanned several times."""
        fit_scales = partial(
            sketch_scales if approximate else exact_scales, rows, self.numeric
        )
        fit_categories = partial(_fit_vocabularies, rows, self.categorical)
        scales, (vocabularies, dictionary) = run_concurrently(
            rows.sparkSession, [fit_scales, fit_categories]
        )
        return replace(
            self, scales=scales, vocabularies=vocabularies, dictionary=dictionary
        )

    def transform(self, rows: DataFrame, *, sparse: bool = False) -> DataFrame:
        """Replace the feature columns with ``features``: an array, or a Spark ML vector if ``sparse`` is set."""
        self._require_fitted()
        if sparse:
            return self.with_vectors(rows, "features").drop(
                *self.numeric, *self.categorical
            )
        if self.dictionary:
            raise ValueError(
                f"So many categories need sparse vectors, or a fit with a higher {CATEGORY_LIMIT_SETTING}"
            )
        features = concat(self._numbers(), *map(_one_hot_encode, self.vocabularies))
        return rows.withColumn("features", features).drop(
            *self.numeric, *self.categorical
        )

    def with_vectors(self, rows: DataFrame, output_col: str) -> DataFrame:
        """Add a sparse vector column with the numeric features and at most one entry per categorical feature."""
        self._require_fitted()
        dictionary = self._dictionary(rows.sparkSession)
        num_numeric = len(self.scales)
        category_indices = F.transform("_slots", lambda slot: slot + num_numeric)
        indices = concat(
            lit(list(range(num_numeric))).cast("array<int>"), category_indices
        )
        values = concat(self._numbers(), array_repeat(lit(1.0), F.size("_slots")))
        vector = _build_sparse_vector(num_numeric + dictionary.size, indices, values)
        return (
            dictionary.with_slots(rows, "_slots")
            .withColumn(output_col, vector)
            .drop("_slots")
        )

    def layout(self, spark: SparkSession) -> DataFrame:
        """Return one row per feature vector element, with its fitted parameters."""
        self._require_fitted()
        numeric_rows = [
            (i, stats.feature, None, stats.center, stats.scale, None)
            for i, stats in enumerate(self.scales)
        ]
        categories_df = (
            self._entries(spark)
            .withColumn("position", col("slot") + len(numeric_rows))
            .drop("slot")
        )
        return stack(
            [create_small_dataframe(spark, numeric_rows, _LAYOUT_SCHEMA), categories_df]
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the fitted parameters to the directory at ``path``."""
        self._require_fitted()
        if self.dictionary:
            write_table(self.dictionary.entries, f"{path}/categories")
        write_json(
            spark,
            f"{path}/preprocessor.json",
            {**vars(self), "dictionary": bool(self.dictionary)},
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Preprocessor:
        """Load a preprocessor written by :meth:`save`."""
        saved = read_json(spark, f"{path}/preprocessor.json")
        return cls(
            tuple(saved["numeric"]),
            tuple(saved["categorical"]),
            tuple(RobustScale(*fields) for fields in saved["scales"]),
            tuple(
                Vocabulary(name, tuple(values), fill)
                for name, values, fill in saved["vocabularies"]
            ),
            (
                CategoryDictionary.of_entries(spark.read.parquet(f"{path}/categories"))
                if saved.get("dictionary")
                else None
            ),
        )

    def _numbers(self) -> Column:
        scaled_sql = ", ".join(
            f"nanvl(coalesce(({quoted(stats.feature)} - double('{stats.center}')) / double('{stats.scale}'), 0D), 0D)"
            for stats in self.scales
        )
        return expr(f"CAST(array({scaled_sql}) AS array<double>)")

    def _entries(self, spark: SparkSession) -> DataFrame:
        if self.dictionary:
            return self.dictionary.entries
        pairs = (
            (vocab, category)
            for vocab in self.vocabularies
            for category in vocab.categories
        )
        entries = [
            (vocab.feature, value, slot, value == vocab.fill)
            for slot, (vocab, value) in enumerate(pairs)
        ]
        return create_small_dataframe(spark, entries, ENTRY_SCHEMA)

    def _dictionary(self, spark: SparkSession) -> CategoryDictionary:
        return self.dictionary or CategoryDictionary.of_entries(self._entries(spark))

    def _require_fitted(self) -> None:
        if self.scales is None:
            raise ValueError(
                "Fit the preprocessor on training rows, or load a fitted one, first"
            )


def _one_hot_encode(vocabulary: Vocabulary) -> Column:
    """One-hot encode by slicing a constant ``0 ... 0 1 0 ... 0`` array. Unseen values encode as all zeros."""
    size = len(vocabulary.categories)
    template = expr(
        f"concat(array_repeat(0D, {size - 1}), array(1D), array_repeat(0D, {size}))"
    )
    value = coalesce(col(vocabulary.feature).cast("string"), lit(vocabulary.fill))
    position = array_position(lit(list(vocabulary.categories)), value).cast("int")
    return F.slice(template, size + 1 - position, size)


def _build_sparse_vector(size: int, indices: Column, values: Column) -> Column:
    """Build a sparse vector via JSON, since Spark SQL has no vector constructor and this avoids a Python UDF."""
    fields = {"type": lit(0), "size": lit(size), "indices": indices, "values": values}
    vector_json = to_json(
        array(struct(*(value.alias(name) for name, value in fields.items())))
    )
    return from_json(vector_json, ArrayType(VectorUDT()))[0]


def _fit_vocabularies(
    rows: DataFrame, features: Sequence[str]
) -> tuple[tuple[Vocabulary, ...], CategoryDictionary | None]:
    counts_df = cells(rows, features, "string").groupBy("place", "value").count()
    limit = int(
        rows.sparkSession.conf.get(CATEGORY_LIMIT_SETTING, str(DEFAULT_CATEGORY_LIMIT))
    )
    count_rows = counts_df.orderBy("place", "value").limit(limit + 1).collect()
    if len(count_rows) > limit:
        return (), CategoryDictionary.of_counts(counts_df, features)
    vocabularies = []
    for feature_index, feature in enumerate(features):
        if counts := {
            value: count for index, value, count in count_rows if index == feature_index
        }:
            vocabularies.append(
                Vocabulary(feature, tuple(counts), max(counts, key=counts.get))
            )
    return tuple(vocabularies), None


def exact_scales(rows: DataFrame, features: Sequence[str]) -> tuple[RobustScale, ...]:
    """Compute exact medians and quartiles with a single rank selection.

    Imputation inserts copies of the median into the middle of the sorted values, so the counts
    alone are enough to map each quartile of the imputed column to a rank in the original column.
    """
    row_count, counts = count_non_null_values(rows, features)

    def to_original_rank(imputed_rank: int, count: int) -> int | None:
        null_count = row_count - count
        midpoint = count // 2
        if imputed_rank < midpoint:
            return imputed_rank
        return (
            imputed_rank - null_count if imputed_rank >= midpoint + null_count else None
        )

    def get_required_ranks(count: int) -> set[int]:
        imputed_ranks = (
            *enclosing_ranks(row_count, 0.25),
            *enclosing_ranks(row_count, 0.75),
        )
        return {
            *enclosing_ranks(count, 0.5),
            *(to_original_rank(rank, count) for rank in imputed_ranks),
        } - {None}

    rank_values = find_values_at_ranks(
        rows,
        counts,
        {name: get_required_ranks(count) for name, count in counts.items()},
    )

    def compute_scale(feature: str, count: int) -> RobustScale:
        center = interpolate(rank_values[feature].__getitem__, count, 0.5)

        def get_imputed_value(rank: int) -> float:
            return rank_values[feature].get(to_original_rank(rank, count), center)

        q1, q3 = (
            interpolate(get_imputed_value, row_count, probability)
            for probability in (0.25, 0.75)
        )
        return RobustScale(feature, count, center, q1, q3)

    return tuple(compute_scale(feature, count) for feature, count in counts.items())


def sketch_scales(rows: DataFrame, features: Sequence[str]) -> tuple[RobustScale, ...]:
    """Estimate medians and quartiles from quantile sketches, with a relative rank error of at most 1/4000."""
    row_count, counts = count_non_null_values(rows, features)
    # Imputed values fall in the middle of the sorted column, which shifts its quartiles toward the median.
    tail_probs = {
        name: min(0.25 * row_count / count, 0.5) for name, count in counts.items()
    }
    feature_probs = {name: (0.5, tail, 1 - tail) for name, tail in tail_probs.items()}
    probabilities = sorted(set().union(*feature_probs.values()))
    estimates = (
        rows.approxQuantile(list(map(quoted, counts)), probabilities, SKETCH_ERROR)
        if counts
        else []
    )
    return tuple(
        RobustScale(
            name,
            count,
            *(
                values[probabilities.index(probability)]
                for probability in feature_probs[name]
            ),
        )
        for (name, count), values in zip(counts.items(), estimates)
    )
