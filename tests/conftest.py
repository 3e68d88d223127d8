import pytest

from starload import build_session
from starload.operators.running import MIN_ROWS_PER_TASK_SETTING
from tests.messy import write_messy_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Provide a session that uses a DST time zone and splits even small inputs across tasks."""
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            MIN_ROWS_PER_TASK_SETTING: "40",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def messy_folder(tmp_path_factory) -> str:
    return write_messy_tables(tmp_path_factory.mktemp("messy"), seed=1)
