"""Tests that updates are idempotent and independent of batching and order."""

import os

import pyarrow.parquet as pq
import pytest
from panelscore.sources import tables
from panelscore.sources.inputs import Inputs


def test_input_fingerprint_depends_only_on_data_files(spark, tmp_path):
    table_dir = tmp_path / "observations.parquet"
    inputs = Inputs(spark, str(tmp_path))
    table_dir.mkdir()
    (table_dir / "part-0.parquet").touch()
    initial_fingerprint = inputs.fingerprint(["observations"])
    (table_dir / "_SUCCESS").touch()
    os.utime(table_dir, (0, 0))
    assert inputs.fingerprint(["observations"]) == initial_fingerprint
    (table_dir / "part-1.parquet").touch()
    assert inputs.fingerprint(["observations"]) != initial_fingerprint
