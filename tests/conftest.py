"""Fixtures shared by all tests."""

import os
from contextlib import nullcontext
from pathlib import Path

import pytest

import tillbook
from tests import shop
from tests.support import as_if_large, create_raw_df
from tillbook.plans.publish import publish_star_schema
from tillbook.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    return build_session(
        "tillbook-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            # The suite runs thousands of tiny jobs, too short to benefit from the optimising JIT.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
            "spark.log.level": "ERROR",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.executorEnv.PYTHONPATH": str(Path(tillbook.__file__).parents[1]),
            # Use a large UTC offset with DST to catch results that depend on the session time zone.
            "spark.sql.session.timeZone": "Pacific/Auckland",
        },
    )


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def output(tmp_path) -> str:
    """Return a job output path that does not exist yet."""
    return str(tmp_path / "output")


@pytest.fixture(params=["small", "as if large"])
def at_any_size(request, spark):
    """Run a test twice: with default settings, and with the large-table code paths forced."""
    with nullcontext() if request.param == "small" else as_if_large(spark):
        yield


@pytest.fixture(scope="session")
def warehouse(spark, tmp_path_factory):
    """Publish a shared warehouse from the sample shop data. Tests must not modify it."""
    return publish_star_schema(
        create_raw_df(spark, shop.LINES), str(tmp_path_factory.mktemp("shop"))
    )
