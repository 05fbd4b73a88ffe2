import pytest

from fare_ledger.llm.queries import BYTE_TOKENIZER
from fare_ledger.llm.tokens import Encoder, get_tokenizer_path


@pytest.fixture(scope="session")
def encoder(spark):
    return Encoder(spark, get_tokenizer_path(BYTE_TOKENIZER))
