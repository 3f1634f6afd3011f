import pytest

from touchline.llm import exchange, language_model, passages


@pytest.fixture(autouse=True)
def few_partitions(settings):
    settings({"spark.sql.shuffle.partitions": "3"})


@pytest.fixture(params=["usual sizes", "tiny sizes"])
def shard_sizes(request, monkeypatch):
    """Run with default sizes, then tiny ones to force multi-hop shuffles, hot keys and sharding."""
    if request.param == "tiny sizes":
        monkeypatch.setattr(exchange, "FAN_OUT", 2)
        monkeypatch.setattr(language_model, "BLOCK_BYTES", 50_000)
        monkeypatch.setattr(language_model, "RECORDS_PER_BUCKET", 20_000)
        monkeypatch.setattr(passages, "RECORDS_PER_BUCKET", 4000)
        monkeypatch.setattr(passages, "BATCH_BYTES", 2000)
        monkeypatch.setattr(passages, "SHARD_BYTES", 800)
        monkeypatch.setattr(passages, "CROWDED_IN_BATCH", 2)
        monkeypatch.setattr(passages, "CROWDED_IN_CORPUS", 3)
