import os
from contextvars import copy_context
from functools import partial

import pytest
from pyspark.sql.classic.dataframe import DataFrame
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from kinfold.operators import skew
from kinfold.session import build_session
from kinfold.workspace import SHARED_FOLDER_SETTING
from tests.archives import to_arrow_table, session_settings, write_archive
from tests.compare import with_plan_recording
from tests.odd_archive import generate_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("kinfold tests", "local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get(SHARED_FOLDER_SETTING, None):
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    return session


@pytest.fixture(scope="session", autouse=True)
def plan_recorder():
    """Patch Spark so that `recorded_plans` captures every write and checkpoint, including those in micro-batches."""
    original_foreach_batch = DataStreamWriter.foreachBatch

    def foreach_batch_with_context(writer, func):
        return original_foreach_batch(writer, partial(copy_context().run, func))

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            DataFrame, "write", property(with_plan_recording(DataFrame.write.fget))
        )
        patch.setattr(
            DataFrame, "checkpoint", with_plan_recording(DataFrame.checkpoint)
        )
        patch.setattr(DataStreamWriter, "foreachBatch", foreach_batch_with_context)
        yield


@pytest.fixture(scope="session")
def sample_dir():
    """Return a function that maps a scale factor to its sample archive folder."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return lambda scale_factor: os.path.join(
        os.environ["TEST_DATA_DIR"], f"sf{scale_factor}"
    )


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return write_archive(
        tmp_path_factory.mktemp("odd"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(params=["sample", "odd"])
def data_dir(request, sample_dir, odd_dir):
    return sample_dir(0.01) if request.param == "sample" else odd_dir


@pytest.fixture(scope="session")
def frame(spark):
    """Return a factory that creates a DataFrame from a DDL schema and row tuples."""

    def create_df(ddl: str, *rows: tuple):
        schema = StructType.fromDDL(ddl)
        return spark.createDataFrame(
            to_arrow_table(schema, [dict(zip(schema.names, row)) for row in rows]),
            schema,
        )

    return create_df


@pytest.fixture
def as_if_large(spark, monkeypatch):
    """Force the large-data code paths: disable automatic broadcasts and check every join for skewed keys."""
    monkeypatch.setattr(skew, "SKEW_CHECK_BYTES", 0)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield
