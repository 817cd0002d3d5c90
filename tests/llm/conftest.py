import pytest

from shelfcast.llm.tokens import TokenFormat, tokenizer_file
from shelfcast.session import session_settings


@pytest.fixture
def without_broadcasts(spark):
    """Disable auto-broadcast so that size-checked joins use their large-table strategy."""
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.fixture(scope="session")
def token_format() -> TokenFormat:
    return TokenFormat(tokenizer_file("word_bpe_49k.json"), end_id=1)
