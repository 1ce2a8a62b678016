import os
from pathlib import Path

import pytest
import tokenizers

from lakeward.llm.bpe import DEFAULT_FILE, Tokenizer


@pytest.fixture(scope="session")
def tokenizer(spark):
    return Tokenizer.load(spark)


@pytest.fixture(scope="session")
def library_tokenizer():
    return tokenizers.Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"]) / DEFAULT_FILE)
    )
