import os
from contextlib import suppress
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from edgewise.plans import loops, scratch
from edgewise.plans.settings import session_settings
from edgewise.plans.skew import HOT_KEY_ROWS
from tests.odd_tables import write_edge_case_tables


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "6g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def salted(spark):
    """Lower the hot-key threshold so that small inputs exercise the salted plans."""
    with session_settings(spark, {HOT_KEY_ROWS: "4"}):
        yield


@pytest.fixture
def rows_stored(monkeypatch):
    """Record the row count of every intermediate table written during the test."""
    counts, original = [], scratch._note_in_scope
    monkeypatch.setattr(
        scratch, "_note_in_scope", lambda t: (counts.append(t.count), original(t))
    )
    return counts


@pytest.fixture
def shuffle_bytes(spark):
    """Yield a function returning the size of on-disk shuffle files added since its last call."""
    disk_manager = (
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    )
    local_dirs = [Path(local_dir) for local_dir in disk_manager.localDirsString()]

    def iter_file_sizes():
        for file in (
            file for root in local_dirs for file in root.glob("*/shuffle_*.data")
        ):
            with suppress(FileNotFoundError):
                yield file, file.stat().st_size

    def measure_new_bytes():
        new_files = {
            file: size for file, size in iter_file_sizes() if file not in seen_files
        }
        seen_files.update(new_files)
        return sum(new_files.values())

    seen_files = dict(iter_file_sizes())
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield measure_new_bytes


@pytest.fixture
def all_shuffle_bytes(shuffle_bytes, monkeypatch):
    """Like `shuffle_bytes`, but include the files that loops would normally clean up."""
    monkeypatch.setattr(loops, "_LITTLE_DISK", {})
    return shuffle_bytes


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("set TEST_DATA_DIR to the folder that holds the sample tables")
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sample_dir(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def medium_dir(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return write_edge_case_tables(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_edge_case_tables(tmp_path_factory.mktemp("empty"), empty=True)
