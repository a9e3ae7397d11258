"""Shared fixtures for the Spark session and test data directories."""

import os

import pytest
from pyspark.sql import SparkSession

from tests import datasets


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "2g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    """The smallest provided dataset (12 stores)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    """The medium provided dataset (100 stores)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return datasets.write_tables(
        tmp_path_factory.mktemp("odd"), **datasets.edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return datasets.write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def no_history_dir(tmp_path_factory):
    """The edge-case dataset with only withdrawn reports in ``store_history``."""
    withdrawn = [
        datasets.report(1, 1, datasets.LAST_DAY, None),
        datasets.report(2, 2, datasets.LAST_DAY, -1),
    ]
    tables = datasets.edge_case_tables() | {"store_history": withdrawn}
    return datasets.write_tables(tmp_path_factory.mktemp("no_history"), **tables)


@pytest.fixture(scope="session")
def chain():
    return datasets.SyntheticChain()


@pytest.fixture(scope="session")
def chain_dir(chain, tmp_path_factory):
    return datasets.write_tables(tmp_path_factory.mktemp("chain"), **chain.tables())


@pytest.fixture(scope="session")
def tampered_dir(chain, tmp_path_factory):
    """The synthetic chain with altered sales and customer counts in the last six weeks of history."""
    return datasets.write_tables(
        tmp_path_factory.mktemp("tampered"), **chain.tables(tampered_days=42)
    )
