"""Spark ML stages that wrap the preprocessor, for use in a ``Pipeline``, a ``CrossValidator`` or a saved model."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasOutputCol
from pyspark.ml.util import (
    DefaultParamsReadable,
    DefaultParamsReader,
    DefaultParamsWritable,
    DefaultParamsWriter,
    MLReadable,
    MLWritable,
)
from pyspark.sql import DataFrame

from finpanel.functions.sql import quoted
from finpanel.models.preprocessor import Preprocessor
from finpanel.schemas import CATEGORICAL_FEATURES, NUMERIC_FEATURES
from finpanel.sources.tables import nan_to_null
from finpanel.storage import materialize


class FeatureEncoder(
    Estimator, HasOutputCol, DefaultParamsReadable, DefaultParamsWritable
):
    """Estimator for median imputation, robust scaling and one-hot encoding; see :class:`Preprocessor`.

    Null and NaN are treated as missing.
    """

    numericCols = Param(
        Params._dummy(),
        "numericCols",
        "columns to fill and scale",
        TypeConverters.toListString,
    )
    categoricalCols = Param(
        Params._dummy(),
        "categoricalCols",
        "columns to fill and code",
        TypeConverters.toListString,
    )
    approximate = Param(
        Params._dummy(),
        "approximate",
        "take quantiles from sketches",
        TypeConverters.toBoolean,
    )

    def __init__(
        self,
        *,
        numericCols: Sequence[str] = NUMERIC_FEATURES,
        categoricalCols: Sequence[str] = CATEGORICAL_FEATURES,
        approximate: bool = False,
        outputCol: str = "features",
    ):
        super().__init__()
        self._set(
            numericCols=list(numericCols),
            categoricalCols=list(categoricalCols),
            approximate=approximate,
            outputCol=outputCol,
        )

    def _fit(self, dataset: DataFrame) -> FeatureEncoderModel:
        numeric, categorical = (
            tuple(self.getOrDefault(param))
            for param in (self.numericCols, self.categoricalCols)
        )
        numeric_exprs = (
            f"double({quoted(name)}) AS {quoted(name)}" for name in numeric
        )
        # Fitting takes several passes, so materialize the input to avoid recomputing upstream pipeline stages.
        train_df = materialize(
            nan_to_null(dataset.selectExpr(*numeric_exprs, *map(quoted, categorical)))
        )
        preprocessor = Preprocessor(numeric, categorical).fit(
            train_df, approximate=self.getOrDefault(self.approximate)
        )
        return self._copyValues(FeatureEncoderModel(preprocessor)._resetUid(self.uid))


class FeatureEncoderModel(Model, HasOutputCol, MLReadable, MLWritable):
    """Adds a sparse feature vector column, preserving all input columns."""

    def __init__(self, preprocessor: Preprocessor = Preprocessor()):
        super().__init__()
        self.preprocessor = preprocessor
        self._setDefault(outputCol="features")

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return self.preprocessor.with_vectors(dataset, self.getOutputCol())

    def write(self) -> DefaultParamsWriter:
        """Return a writer that saves the params and the fitted preprocessor."""
        return _ModelWriter(self)

    @classmethod
    def read(cls) -> DefaultParamsReader:
        """Return a reader for models saved with :meth:`write`."""
        return _ModelReader(cls)


class _ModelWriter(DefaultParamsWriter):
    def saveImpl(self, path: str) -> None:
        super().saveImpl(path)
        self.instance.preprocessor.save(self.sparkSession, f"{path}/data")


class _ModelReader(DefaultParamsReader):
    def load(self, path: str) -> FeatureEncoderModel:
        model = super().load(path)
        model.preprocessor = Preprocessor.load(self.sparkSession, f"{path}/data")
        return model
