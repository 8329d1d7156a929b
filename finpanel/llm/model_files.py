"""Save and load fitted models as small JSON files, so they can be reused across document batches."""

from __future__ import annotations

import json

import numpy as np
from pyspark.sql import SparkSession

from finpanel.llm.crf import ChainModel
from finpanel.llm.tagger import Tagger
from finpanel.llm.toxicity import ToxicityModel
from finpanel.llm.whitening import Whitening
from finpanel.storage import exists, read_json, write_bytes

Model = np.ndarray | ToxicityModel | ChainModel | Tagger | Whitening


def save_model(spark: SparkSession, model: Model, path: str) -> None:
    """Write quality log ratios, a toxicity classifier, an HTML extractor, a tagger or a whitening model to a new file."""
    if exists(spark, path):
        raise FileExistsError(f"{path} exists; models are never overwritten")
    payload = {"kind": type(model).__name__, "values": model}
    write_bytes(spark, path, json.dumps(payload, default=np.ndarray.tolist).encode())


def load_model(spark: SparkSession, path: str) -> Model:
    """Load a model written by ``save_model``."""
    match read_json(spark, path):
        case {"kind": "ndarray", "values": log_ratios}:
            return np.array(log_ratios)
        case {"kind": "ToxicityModel", "values": [buckets, vectors, output, bias]}:
            return ToxicityModel(
                np.array(buckets, int),
                np.reshape(vectors, (-1, len(output))),
                np.array(output),
                np.array(bias),
            )
        case {"kind": "ChainModel", "values": [weights, transitions]}:
            return ChainModel(weights, transitions)
        case {"kind": "Tagger", "values": [kinds, features, weights, transitions]}:
            return Tagger(kinds, features, np.float32(weights), np.float32(transitions))
        case {
            "kind": "Whitening",
            "values": [steps, count, sums, components, variances, *stats],
        }:
            components = np.reshape(components, (len(variances), len(sums)))
            return Whitening(
                steps, count, sums, components, np.array(variances), *stats
            )
    raise ValueError(f"{path} holds no model")
