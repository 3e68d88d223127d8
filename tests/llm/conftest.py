import pytest

from tests.builders import settings


@pytest.fixture
def as_if_large(spark, monkeypatch):
    """Lower the size thresholds to force the query plans used for large inputs."""
    monkeypatch.setattr("starload.llm.rows.BROADCAST_ROWS", -1)
    monkeypatch.setattr("starload.llm.near_dedup.LINKS_PER_TASK", -1)
    monkeypatch.setattr("starload.llm.near_dedup.SIGNATURES_PER_BLOCK", 16)
    monkeypatch.setattr("starload.llm.near_dedup.TEXT_PER_BLOCK", 8_000)
    monkeypatch.setattr("starload.llm.exact_dedup.FINGERPRINTS_PER_TASK", 20)
    monkeypatch.setattr("starload.llm.substring_dedup.PORTION_BYTES", 4_000)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield
