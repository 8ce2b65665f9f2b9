"""Shared fixtures for the local Spark session and test datasets."""

import os
from itertools import takewhile

import pytest

from tallyweave.operators.skew import MIN_HOT_ROWS, TILE_ROWS
from tallyweave.session import build_session, temporary_settings
from tallyweave.storage import scratch
from tests import datasets


@pytest.fixture(scope="session")
def session(tmp_path_factory):
    tmp_dir = tmp_path_factory.mktemp("spark")
    spark = build_session(
        "tests",
        {
            "spark.master": "local[*,2]",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_dir / "checkpoints"),
            "spark.sql.warehouse.dir": str(tmp_dir / "warehouse"),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    spark.sparkContext.setLogLevel("OFF")
    return spark


@pytest.fixture
def spark(session):
    with scratch.scope(session):
        yield session


@pytest.fixture
def as_if_large(session):
    """Force small inputs through the large-input code paths: salting, tiling and shuffle joins."""
    settings = {
        MIN_HOT_ROWS.name: "3",
        TILE_ROWS.name: "4",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with temporary_settings(session, settings):
        yield


@pytest.fixture
def cost(session):
    """Return a function that lists a metric, such as `shuffleWriteRecords`, for each stage since the test began."""
    sc = session.sparkContext._jsc.sc()
    jvm = session._jvm

    def iter_stages():
        sc.listenerBus().waitUntilEmpty()
        no_quantiles = session.sparkContext._gateway.new_array(jvm.double, 0)
        newest_first = (
            sc.statusStore()
            .stageList(None, False, False, no_quantiles, None)
            .iterator()
        )
        while newest_first.hasNext():
            yield newest_first.next()

    baseline_id = next((stage.stageId() for stage in iter_stages()), -1)
    return lambda metric: [
        getattr(stage, metric)()
        for stage in takewhile(lambda s: s.stageId() > baseline_id, iter_stages())
    ]


@pytest.fixture(scope="session")
def small_data():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_data():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory):
    return datasets.write(
        tmp_path_factory.mktemp("awkward"), datasets.make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory):
    return datasets.write(tmp_path_factory.mktemp("empty"), {})
