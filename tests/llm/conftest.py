import pytest

from creditloom.llm.queries import TOKENIZER_FILE
from creditloom.llm.tokens import Tokenizer, tokenizer_path
from tests.support import session_settings


@pytest.fixture(autouse=True)
def few_partitions(spark):
    with session_settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        yield


@pytest.fixture(scope="session")
def tokenizer() -> Tokenizer:
    return Tokenizer(tokenizer_path(TOKENIZER_FILE))
