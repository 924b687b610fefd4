import os
from pathlib import Path

import pytest

from shelfmeter.session import create_local_session
from shelfmeter.sources.tables import Tables
from tests.made_up import generate_edge_case_tables
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    work_dir = tmp_path_factory.mktemp("spark")
    # Use different DST-observing time zones for the session and the JVM: results must not depend on either.
    jvm_options = f"-Duser.timezone=America/Santiago -Dderby.stream.error.file={work_dir}/derby.log"
    options = {
        "spark.checkpoint.dir": str(work_dir / "shared"),
        "spark.sql.warehouse.dir": str(work_dir / "warehouse"),
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.session.timeZone": "Europe/Madrid",
        "spark.driver.extraJavaOptions": jvm_options,
    }
    session = create_local_session(8, "4g", options)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward(spark, tmp_path_factory) -> Tables:
    """Return small synthetic tables with many nulls, duplicates, ties and edge cases."""
    return Tables(
        spark,
        write_tables(tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()),
    )


@pytest.fixture
def tables(spark, tmp_path_factory):
    """Return a factory that writes tables from lists of rows to a temporary folder. Omitted tables are empty."""
    return lambda **rows_by_table: Tables(
        spark, write_tables(tmp_path_factory.mktemp("tables"), **rows_by_table)
    )
