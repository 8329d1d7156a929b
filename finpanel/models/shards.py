"""Sharded training data for iterative algorithms.

Samples are shuffled once into size-limited shards, each stored as one row of NumPy arrays on shared
storage. In each pass, every task reduces its shards to one array per model, whose size is independent
of the data, and these partial sums are added up. Multiple models share the same samples and passes.
Each model has its own element of ``targets``, which is null for rows it does not train on.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, pmod, xxhash64

from finpanel.operators.sets import stack
from finpanel.schemas import PANEL_KEY, SHARE_KEY
from finpanel.storage import materialize
from finpanel.workers import register_pickle_by_value, to_matrix

COLLECT_LIMIT_SETTING = "spark.finpanel.maxCollectedBytes"
DEFAULT_COLLECT_LIMIT = 64 << 20

_SHARDS_PER_TASK = 64
_MERGE_FAN_IN = 16
_SUM_SCHEMA = "model bigint, part bigint, total binary"


class Shard(NamedTuple):
    """A shard's arrays, and the state of each model assigned to the current task."""

    number: int
    arrays: dict[str, np.ndarray]
    states: dict[int, Any]

    def targets_of(self, model: int) -> np.ndarray:
        """Return a model's target for every row. Single-model shards store only one target column."""
        targets = self.arrays["targets"]
        return targets[:, model if targets.shape[1] > 1 else 0]

    def samples_of(self, model: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the row indices and values of a model's non-missing targets."""
        targets = self.targets_of(model)
        indices = np.flatnonzero(~np.isnan(targets))
        return indices, targets[indices]


ModelTerms = Iterable[tuple[int, np.ndarray]]
ShardTask = Callable[[Iterable[Shard]], ModelTerms]
Batches = Iterator[pa.RecordBatch]
Encoder = Callable[[pa.ChunkedArray], Any]
# Maps a model index and its fully aggregated sum to the result returned to the driver.
Finalizer = Callable[[int, np.ndarray], np.ndarray]


def _serialize_shard(encoder: Encoder, samples: pa.Table) -> pa.Table:
    samples = samples.sort_by([("share", "ascending"), ("row_no", "ascending")])
    arrays = {
        "inputs": encoder(samples["inputs"]),
        "targets": to_matrix(samples["targets"]),
    }
    arrays["shares"] = samples["share"].to_numpy()
    return pa.Table.from_pylist(
        [{"shard": samples["shard"][0].as_py(), "arrays": pickle.dumps(arrays)}]
    )


def _iter_shard_records(batch: pa.RecordBatch) -> Iterator[dict]:
    """Yield each row of a batch as a dict, with the serialized ``arrays`` as a zero-copy buffer."""
    for row, arrays in zip(batch.drop_columns("arrays").to_pylist(), batch["arrays"]):
        yield {**row, "arrays": arrays.as_buffer()}


def _deserialize_shard(row: dict, states: Mapping[int, Any]) -> Shard:
    assigned_states = {
        model: state
        for model, state in states.items()
        if model % row["teams"] == row["team"]
    }
    return Shard(row["shard"], pickle.loads(row["arrays"]), assigned_states)


def _sum_by_model(terms: ModelTerms) -> dict[int, np.ndarray]:
    totals = {}
    for model, term in terms:
        totals[model] = totals[model] + term if model in totals else term
    return totals


def _to_record_batch(model: int, part: int, total: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist(
        [{"model": model, "part": part, "total": pickle.dumps(total)}]
    )


def _deserialize_terms(partial_sums: pa.Table) -> ModelTerms:
    """Deserialize partial sums in a deterministic order, so rounding does not depend on task completion order."""
    rows = sorted(partial_sums.to_pylist(), key=lambda row: row["part"])
    return ((row["model"], pickle.loads(row["total"])) for row in rows)


def _run_task(task: ShardTask, states: Broadcast, batches: Batches) -> Batches:
    shard_ids = []

    def iter_shards() -> Iterator[Shard]:
        for row in (row for batch in batches for row in _iter_shard_records(batch)):
            shard_ids.append(row["shard"])
            yield _deserialize_shard(row, states.value)

    for model, total in _sum_by_model(task(iter_shards())).items():
        yield _to_record_batch(model, shard_ids[0], total)


def _merge(partial_sums: pa.Table, conclude: Finalizer | None) -> pa.Table:
    ((model, total),) = _sum_by_model(_deserialize_terms(partial_sums)).items()
    result = conclude(model, total) if conclude else total
    return pa.Table.from_batches(
        [_to_record_batch(model, min(partial_sums["part"].to_pylist()), result)]
    )


def _run_and_finalize(
    task: ShardTask, conclude: Finalizer, shards: Iterable[Shard]
) -> ModelTerms:
    return (
        (model, conclude(model, total))
        for model, total in _sum_by_model(task(shards)).items()
    )


def _run_update_task(
    update: Callable[[Shard], dict], states: Broadcast, batches: Batches
) -> Batches:
    for batch in batches:
        for row in _iter_shard_records(batch):
            shard = _deserialize_shard(row, states.value)
            arrays = pickle.dumps({**shard.arrays, **update(shard)})
            yield pa.RecordBatch.from_pylist([{**row, "arrays": arrays}], batch.schema)


def get_collect_limit(spark: SparkSession) -> int:
    """Return the maximum bytes of model state or partial sums to collect in one pass."""
    return int(spark.conf.get(COLLECT_LIMIT_SETTING, str(DEFAULT_COLLECT_LIMIT)))


def pack_shards(
    samples_df: DataFrame, inputs: str, encoder: Encoder, count: int, tasks: int
) -> DataFrame:
    """Hash samples by panel key into ``count`` shards and serialize each. ``tasks`` only affects parallelism."""
    return (
        samples_df.select(
            pmod(xxhash64(*PANEL_KEY), lit(count)).alias("shard"),
            xxhash64(*SHARE_KEY).alias("share"),
            "row_no",
            col(inputs).alias("inputs"),
            col("targets").cast("array<float>"),
        )
        .repartition(tasks, "shard")
        .groupBy("shard")
        .applyInArrow(
            lambda shard: _serialize_shard(encoder, shard),
            "shard bigint, arrays binary",
        )
    )


def replicate_shards(shards_df: DataFrame, teams: int) -> DataFrame:
    """Replicate each shard once per model group (``team``). Model m belongs to group ``m % teams``."""
    return shards_df.selectExpr(
        "shard",
        "arrays",
        f"explode(sequence(0, {teams - 1})) AS team",
        f"{teams} AS teams",
    )


def partition_shards(
    replicas_df: DataFrame, num_partitions: int, teams: int
) -> DataFrame:
    """Split each model group's shards into ``num_partitions`` partitions.

    Partition IDs are assigned explicitly because hash partitioning is skewed when there are few shards.
    """
    partition_id = expr(f"int(team * {num_partitions} + pmod(shard, {num_partitions}))")
    return replicas_df.repartitionById(
        num_partitions * teams, partition_id
    ).sortWithinPartitions("shard")


def sum_terms(
    replicas_df: DataFrame,
    num_partitions: int,
    task: ShardTask,
    states: Mapping[int, Any],
    term_bytes: int,
    conclude: Finalizer | None = None,
) -> dict:
    """Run one pass over the shards and return the per-model sum of the terms that ``task`` yields.

    ``states`` may only hold NumPy and built-in values. Partial sums, at ``term_bytes`` each, are
    tree-aggregated on the executors until they fit the collect limit. If the ``conclude`` finalizer is
    given, aggregation finishes on the executors and only the finalized results are returned.
    """
    if conclude and num_partitions == 1:
        task, conclude = partial(_run_and_finalize, task, conclude), None
    models_per_collect = 1 if conclude else len(states)
    with _broadcast_states(replicas_df.sparkSession, states) as states_bc:
        sums_df = replicas_df.mapInArrow(
            partial(_run_task, task, states_bc), _SUM_SCHEMA
        )
        while (
            num_partitions > 1
            and num_partitions * models_per_collect * term_bytes
            > get_collect_limit(replicas_df.sparkSession)
        ):
            num_partitions = math.ceil(num_partitions / _MERGE_FAN_IN)
            bucket = pmod(
                xxhash64("part", lit(num_partitions)), lit(num_partitions)
            ).alias("bucket")
            sums_df = sums_df.groupBy("model", bucket).applyInArrow(
                lambda group: _merge(group, None), _SUM_SCHEMA
            )
        if conclude:
            num_tasks = min(
                len(states), replicas_df.sparkSession.sparkContext.defaultParallelism
            )
            by_model = sums_df.repartition(num_tasks, "model").groupBy("model")
            sums_df = by_model.applyInArrow(
                lambda group: _merge(group, conclude), _SUM_SCHEMA
            )
        return _sum_by_model(_deserialize_terms(sums_df.toArrow()))


@contextmanager
def _broadcast_states(
    spark: SparkSession, states: Mapping[int, Any]
) -> Iterator[Broadcast]:
    states_bc = spark.sparkContext.broadcast(dict(states))
    try:
        yield states_bc
    finally:
        states_bc.destroy()


class ShardedDataset:
    """Serialized shards, read by ``parts`` tasks per model. Use as a context manager.

    Within the ``with`` block, executors cache their shards and reread only lost ones from shared storage.
    ``reach`` is the fraction of the models that each task processes.
    """

    def __init__(self, shards_df: DataFrame, num_partitions: int, reach: float = 1):
        self.rows = materialize(shards_df).persist()
        self.parts = num_partitions
        self.reach = reach

    def __enter__(self) -> ShardedDataset:
        return self

    def __exit__(self, *_) -> None:
        self.rows.unpersist()

    @classmethod
    def pack(
        cls,
        samples_df: DataFrame,
        inputs: str,
        encoder: Encoder,
        *,
        count: int,
        models: int,
    ) -> ShardedDataset:
        """Hash samples by panel key into at least ``count`` shards, encoding the ``inputs`` column.

        Within a shard, rows with the same share key are contiguous. If there are fewer shards than cores,
        the shards are replicated so that idle cores can train other models.
        """
        num_cores = samples_df.sparkSession.sparkContext.defaultParallelism
        num_partitions = max(
            num_cores // max(num_cores // count, 1), math.ceil(count / _SHARDS_PER_TASK)
        )
        count = num_partitions * math.ceil(count / num_partitions)
        num_replicas = max(min(models, num_cores // num_partitions), 1)
        replicas_df = replicate_shards(
            pack_shards(samples_df, inputs, encoder, count, num_partitions),
            num_replicas,
        )
        return cls(
            (
                partition_shards(replicas_df, num_partitions, num_replicas)
                if num_partitions <= num_cores
                else replicas_df
            ),
            num_partitions,
        )

    @classmethod
    def pack_apart(
        cls,
        training_sets: Sequence[TrainingSet],
        inputs: str,
        encoders: Sequence[Encoder],
        rows_per_shard: int,
    ) -> ShardedDataset:
        """Build separate shards for each model, from its own single-target training set and encoder."""
        num_cores = training_sets[0].rows.sparkSession.sparkContext.defaultParallelism
        num_shards = 0
        shard_dfs = []
        for model, (training_set, encoder) in enumerate(zip(training_sets, encoders)):
            num_model_shards = math.ceil(training_set.size / rows_per_shard)
            shards_df = pack_shards(
                training_set.rows,
                inputs,
                encoder,
                num_model_shards,
                min(num_model_shards, num_cores),
            )
            assignment_cols = {
                "shard": col("shard") + num_shards,
                "team": lit(model),
                "teams": lit(len(training_sets)),
            }
            shard_dfs.append(shards_df.withColumns(assignment_cols))
            num_shards += num_model_shards
        num_partitions = max(
            min(num_shards, num_cores), math.ceil(num_shards / _SHARDS_PER_TASK)
        )
        # Partition by shard range: consecutive shards span few models, so each task emits few partial sums.
        partition_id = expr(f"int(shard * {num_partitions} DIV {num_shards})")
        partitioned_df = (
            stack(shard_dfs)
            .repartitionById(num_partitions, partition_id)
            .sortWithinPartitions("shard")
        )
        return cls(
            partitioned_df,
            num_partitions,
            min(num_shards / num_partitions / len(training_sets), 1),
        )

    def total(
        self,
        task: ShardTask,
        states: Mapping[int, Any],
        term_bytes: int,
        conclude: Finalizer | None = None,
    ) -> dict[int, np.ndarray]:
        """Run :func:`sum_terms` over all shards."""
        return sum_terms(
            self.rows,
            self.parts,
            task,
            states,
            math.ceil(self.reach * term_bytes),
            conclude,
        )

    def update(
        self, update: Callable[[Shard], dict], states: Mapping[int, Any]
    ) -> None:
        """Apply ``update`` to every shard, adding or replacing the arrays it returns."""
        previous_df = self.rows
        with _broadcast_states(previous_df.sparkSession, states) as states_bc:
            updated_df = previous_df.mapInArrow(
                partial(_run_update_task, update, states_bc), previous_df.schema
            )
            self.rows = materialize(updated_df).persist()
        previous_df.unpersist()


class TargetStats(NamedTuple):
    """Summary statistics of one model's target, computed before training."""

    samples: int = 0
    positives: int = 0
    mean: float = 0.0
    varies: bool = False


@dataclass(frozen=True)
class TrainingSet:
    """A DataFrame with the panel key, an input column and ``targets``, plus its summary statistics."""

    rows: DataFrame
    size: int
    width: int
    targets: list[TargetStats]

    @classmethod
    def of(
        cls, df: DataFrame, models: int, vector_sql: str = "features"
    ) -> TrainingSet:
        """Build a training set from a stored or materialized DataFrame. ``vector_sql`` selects one feature vector."""
        stats_exprs = [
            f"struct(count({target}), count_if({target} > 0), coalesce(avg({target}), 0D), "
            f"coalesce(min({target}) < max({target}), false))"
            for target in (f"targets[{model}]" for model in range(models))
        ]
        num_rows, num_features, *target_stats = df.selectExpr(
            "count(*)", f"max(size({vector_sql}))", *stats_exprs
        ).collect()[0]
        return cls(
            df, num_rows, num_features, [TargetStats(*stats) for stats in target_stats]
        )

    def learnable(self, min_samples: int = 1) -> dict[int, TargetStats]:
        """Return the statistics of each model with at least ``min_samples`` samples and a non-constant target."""
        indexed_stats = enumerate(self.targets)
        return {
            model: stats
            for model, stats in indexed_stats
            if stats.varies and stats.samples >= min_samples
        }

    def pack(
        self, inputs: str, encoder: Encoder, rows_per_shard: int
    ) -> ShardedDataset:
        """Split the training set into shards of about ``rows_per_shard`` rows."""
        num_shards = math.ceil(self.size / rows_per_shard)
        return ShardedDataset.pack(
            self.rows, inputs, encoder, count=num_shards, models=len(self.targets)
        )


def with_targets(df: DataFrame, targets: Iterable[str]) -> DataFrame:
    """Add a ``targets`` array column from SQL expressions, dropping rows where every target is null."""
    targets_sql = ", ".join(f"double({target})" for target in targets)
    return df.selectExpr("*", f"array({targets_sql}) AS targets").filter(
        "array_max(targets) IS NOT NULL"
    )


register_pickle_by_value(__name__)
