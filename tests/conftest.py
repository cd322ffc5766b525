"""Fixtures shared by all tests."""

import pyarrow.parquet as pq
import pytest

from panelscore import build_session
from tests.awkward import make_edge_case_tables, make_edge_case_turns
from tests.support import LARGE_TABLE_SETTINGS, arrow_table, settings, write_inputs


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a local SparkSession in a non-UTC time zone to catch time-zone-dependent results."""
    temp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        local_cores=8,
        settings={
            "spark.checkpoint.dir": str(temp_dir / "checkpoints"),
            "spark.sql.warehouse.dir": str(temp_dir / "catalog"),
            "spark.sql.session.timeZone": "Pacific/Auckland",
            "spark.driver.memory": "6g",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def as_if_large(spark):
    """Force small inputs through the large-table code paths."""
    with settings(spark, LARGE_TABLE_SETTINGS):
        yield


@pytest.fixture(scope="session")
def awkward_folder(spark, tmp_path_factory):
    """Return a directory of small input tables with ties, duplicates and invalid records."""
    input_dir = write_inputs(
        tmp_path_factory.mktemp("awkward"), **make_edge_case_tables()
    )
    turns = arrow_table(
        "conv_id bigint, turn int, role string, text string", make_edge_case_turns()
    )
    pq.write_table(turns, f"{input_dir}/conversations.parquet")
    return input_dir
