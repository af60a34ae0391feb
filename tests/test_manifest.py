"""Every job leaves behind what it promises: stages, counts, models and a manifest of them."""

import numpy as np
import pytest
from pyspark.ml import PipelineModel

from liftwise import queries
from liftwise.sources import stage


def test_training_run_from_raw_lines_to_model(spark, root, tmp_path):
    found = queries.end_to_end_training(spark, f"{root}/sf0.01", output=str(tmp_path), settings={"max_rows": 500}).collect()
    entries = {r.stage: r for r in found}
    assert list(sorted(entries)) == ["carrying", "height_cleaned", "model", "raw_csv", "training", "with_headers"]
    assert len({r.version for r in found}) == 1 and entries["training"].row_count == 500 and entries["model"].row_count == 400
    assert entries["carrying"].row_count == entries["height_cleaned"].row_count < entries["with_headers"].row_count
    assert PipelineModel.load(entries["model"].location).stages
    assert len(stage.finished_versions(spark, f"{tmp_path}/carrying")) == 1
