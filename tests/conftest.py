import os
from pathlib import Path

import pytest

from tallyline.session import build_session
from tests.support.books import DatasetBuilder
from tests.support.odd_books import generate_edge_case_dataset, with_duplicate_keys


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.driver.memory": "6g",
            # Test tables are small, so the optimizing JIT compiler would cost more time than it saves.
            "spark.driver.extraJavaOptions": (
                "-XX:+UseSerialGC -Xms2g -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=400m"
            ),
            "spark.sql.maxMetadataStringLength": "1000",
            "spark.sql.shuffle.partitions": "4",
            # Use a time zone with daylight saving to expose results that depend on the session time zone.
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the sample data folder sf0.01",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory):
    return generate_edge_case_dataset(seed=1).save(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def repeated_dir(spark, tmp_path_factory):
    return with_duplicate_keys(generate_edge_case_dataset(seed=2)).save(
        tmp_path_factory.mktemp("repeated")
    )


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    return DatasetBuilder().save(tmp_path_factory.mktemp("empty"))
