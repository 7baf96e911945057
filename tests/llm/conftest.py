import pytest
from tokenizers import Tokenizer

from basketry.llm.queries import get_tokenizer_path


@pytest.fixture(scope="session")
def encode():
    """Return a function that encodes a whole text to token ids by calling the tokenizer directly."""
    tokenizer = Tokenizer.from_file(get_tokenizer_path())
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture
def fragmented(configure):
    """Shrink Arrow batches and disable coalescing and broadcasts, so small inputs hit batch and partition boundaries."""
    configure(
        {
            "spark.sql.execution.arrow.maxRecordsPerBatch": "23",
            "spark.sql.shuffle.partitions": "5",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
