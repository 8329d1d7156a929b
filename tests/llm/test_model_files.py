"""Test model serialization round trips and running jobs by name from the command line."""

from __future__ import annotations

import runpy

import numpy as np
import pytest

from finpanel.llm.crf import ChainModel
from finpanel.llm.model_files import load_model, save_model
from finpanel.llm.tagger import Span, train_tagger
from finpanel.llm.toxicity import ToxicityModel
from finpanel.llm.whitening import Whitening

RNG = np.random.default_rng(0)
MODELS = [
    RNG.normal(size=9),
    *(
        ToxicityModel(
            np.arange(size),
            RNG.normal(size=(size, 4)),
            RNG.normal(size=(4, 2)),
            np.ones(2),
        )
        for size in (0, 3)
    ),
    ChainModel({"bias": 0.1}, RNG.normal(size=(2, 2, 2)).tolist()),
    train_tagger([("one two", [Span("number", 4, 7)])]),
    Whitening(
        256, 9, [2**70, -1], RNG.normal(size=(1, 2)), np.array([3.0]), 4.0, 1e-16
    ),
    Whitening(256, 0, []),
]


@pytest.mark.parametrize("model", MODELS)
def test_model_round_trips_and_cannot_be_overwritten(spark, tmp_path, model):
    path = f"{tmp_path}/model.json"
    save_model(spark, model, path)
    loaded = load_model(spark, path)
    assert type(loaded) is type(model)
    np.testing.assert_equal(loaded, model)
    with pytest.raises(FileExistsError):
        save_model(spark, model, path)


def test_job_runs_from_command_line(spark, tiny_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(
        "sys.argv", ["llm", "bpe_round_trip", tiny_dir, "--save", f"{tmp_path}/digests"]
    )
    runpy.run_module("finpanel.llm", run_name="__main__")
    assert (
        spark.read.parquet(f"{tmp_path}/digests").count()
        == spark.read.parquet(f"{tiny_dir}/documents.parquet").count()
    )
