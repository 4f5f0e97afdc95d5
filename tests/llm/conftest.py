import pytest

from shelfscope.llm import exchange


@pytest.fixture
def small_groups(monkeypatch):
    """Deals even a few short texts into many groups and buckets."""
    monkeypatch.setattr(exchange, "GROUP_BYTES", 1000)
