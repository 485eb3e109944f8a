import os
import tempfile

import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="tidemark-tests-", dir="/tmp")
    session = (
        SparkSession.builder.master("local[4]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.warehouse.dir", f"{scratch}/warehouse")
        .config("spark.checkpoint.dir", f"{scratch}/checkpoint")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(f"{scratch}/checkpoint")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR names the folder that holds sf0.001, sf0.01 and sf0.1")
    return root


@pytest.fixture
def work_dir():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


HEADER = ["NTD ID", "Legacy NTD ID", "Agency", "Status", "Reporter Type", "UACE CD", "UZA Name", "Mode", "3 Mode", "TOS"]


def sheet(path, name, months, rows):
    """sheet_rows rows of one sheet: the header, then ``rows`` (lists of cell text)."""
    out = [(path, name, 0, HEADER + months)]
    out += [(path, name, i, list(r)) for i, r in enumerate(rows, start=1)]
    return out


SHEET_ROW_SCHEMA = "file_path string, sheet string, row_idx long, cells array<string>"
