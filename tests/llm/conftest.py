import pytest

from reelrank.llm import blocks, routing, substring_dedup


@pytest.fixture
def tiny_blocks(monkeypatch, as_if_large):
    """Force the large-corpus code paths: many blocks, multi-stage count aggregation and salted joins."""
    monkeypatch.setattr(blocks, "BLOCK_WORDS", 1)
    monkeypatch.setattr(blocks, "KEYS_PER_TASK", 2_000)
    monkeypatch.setattr(blocks, "FAN_OUT", 3)
    monkeypatch.setattr(routing, "FAN_OUT", 3)
    monkeypatch.setattr(routing, "_ROWS_AT_ONCE", 30)
    monkeypatch.setattr(substring_dedup, "_LANE_WORDS", 10_000)


@pytest.fixture(params=["small", "as if huge"])
def any_size(request, configure):
    if request.param != "small":
        request.getfixturevalue("tiny_blocks")
        configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
