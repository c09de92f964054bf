from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from geoevents import cli
from geoevents.session import build_session, local_settings
from tests.odd_tables import write_edge_case_tables

pytest.register_assert_rewrite("tests.comparison", "tests.expectations")


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    settings = {
        **local_settings("*", memory="6g"),
        "spark.sql.shuffle.partitions": "8",
        # Use a non-UTC time zone: results must not depend on the session time zone.
        "spark.sql.session.timeZone": "America/Toronto",
    }
    session = build_session("geoevents tests", settings)
    session.sparkContext.setLogLevel("OFF")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_folder(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    folder = tmp_path_factory.mktemp("odd")
    write_edge_case_tables(folder)
    return str(folder)


@pytest.fixture
def run_command(spark: SparkSession, tmp_path: Path) -> Callable[[str], None]:
    """Return a function that runs a CLI command, replacing '@' with the test's temporary directory."""

    def run(command: str) -> None:
        args = cli.build_parser().parse_args(
            [arg.replace("@", str(tmp_path)) for arg in command.split()]
        )
        args.run(spark, args)

    return run
