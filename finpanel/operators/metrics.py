"""Model evaluation metrics. Classification scores are 0 when their denominator is zero."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr

from finpanel.functions.sql import explode_structs, ratio_or_zero

_CONFUSION_CELLS = {"tp": (1, 1), "fp": (0, 1), "fn": (1, 0), "tn": (0, 0)}
_TOTAL_COUNT_SQL = "(tp + fp + fn + tn)"
SCORES = ("accuracy", "precision", "recall", "f1")


def confusion_counts(
    predictions: DataFrame, keys: Sequence[str] = (), groups: DataFrame | None = None
) -> DataFrame:
    """Count ``tp``, ``fp``, ``fn`` and ``tn`` per key by comparing ``label`` with ``prediction``.

    If given, ``groups`` lists the keys to return; those without samples get zero counts.
    """
    count_exprs = [
        expr(f"count_if(label = {actual} AND prediction = {predicted}) AS {cell}")
        for cell, (actual, predicted) in _CONFUSION_CELLS.items()
    ]
    counts = predictions.groupBy(*keys).agg(*count_exprs)
    return (
        counts
        if groups is None
        else groups.join(counts, list(keys), "left").fillna(0, list(_CONFUSION_CELLS))
    )


def _class_scores_sql(tp: str, fp: str, fn: str) -> dict[str, str]:
    return {
        "precision": ratio_or_zero(tp, f"{tp} + {fp}"),
        "recall": ratio_or_zero(tp, f"{tp} + {fn}"),
        "f1": ratio_or_zero(f"2 * {tp}", f"2 * {tp} + {fp} + {fn}"),
    }


def with_scores(counts: DataFrame) -> DataFrame:
    """Add accuracy, and the precision, recall and F1 of class 1, to confusion counts."""
    scores = {
        "accuracy": ratio_or_zero("tp + tn", _TOTAL_COUNT_SQL),
        **_class_scores_sql("tp", "fp", "fn"),
    }
    return counts.selectExpr("*", *(f"{sql} AS {name}" for name, sql in scores.items()))


def classification_report(counts: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Return four rows per key: the scores of each class, and their macro and support-weighted averages."""
    negative = _class_scores_sql("tn", "fn", "fp")
    positive = _class_scores_sql("tp", "fp", "fn")
    macro = {name: f"({negative[name]} + {positive[name]}) / 2" for name in positive}
    weighted = {
        name: ratio_or_zero(
            f"{negative[name]} * (tn + fp) + {positive[name]} * (tp + fn)",
            _TOTAL_COUNT_SQL,
        )
        for name in positive
    }
    entries = {
        "0": {**negative, "support": "tn + fp"},
        "1": {**positive, "support": "tp + fn"},
        "macro": {**macro, "support": _TOTAL_COUNT_SQL},
        "weighted": {**weighted, "support": _TOTAL_COUNT_SQL},
    }
    entries_sql = explode_structs(
        ", ".join(
            [
                f"'{entry}' AS entry",
                *(f"{sql} AS {name}" for name, sql in columns.items()),
            ]
        )
        for entry, columns in entries.items()
    )
    return counts.selectExpr(*keys, entries_sql)


def regression_errors(
    predictions: DataFrame, actual: str, predicted: str, keys: Sequence[str] = ()
) -> DataFrame:
    """Compute mean squared error, mean absolute error and R2 (null for a constant target) per key."""
    mse_sql = f"avg(pow({actual} - {predicted}, 2))"
    return predictions.groupBy(*keys).agg(
        count("*").alias("samples"),
        expr(f"{mse_sql} AS mse"),
        expr(f"avg(abs({actual} - {predicted})) AS mae"),
        expr(f"1 - try_divide({mse_sql}, var_pop({actual})) AS r2"),
    )


def log_loss(predictions: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Compute sample count, positive count and mean log loss of ``probability`` (null with only one class) per key."""
    likelihood_sql = "greatest(IF(label = 1, probability, 1 - probability), 1e-15D)"
    return predictions.groupBy(*keys).agg(
        count("*").alias("samples"),
        expr("count_if(label = 1) AS positives"),
        expr(
            f"IF(min(label) < max(label), -avg(ln({likelihood_sql})), NULL) AS log_loss"
        ),
    )
