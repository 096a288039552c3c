"""Fixtures for the corpus operator tests."""

import pytest

from marquee.llm import rows


@pytest.fixture
def as_if_large(settings, monkeypatch):
    """Force small tables through the same multi-partition shuffles as large ones."""
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    settings({"spark.sql.shuffle.partitions": "3"})
    monkeypatch.setattr(rows, "MAX_BROADCAST_KEYS", -1)
