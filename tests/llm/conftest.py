"""The reference tokenizer fixture for the encoding and packing tests."""

import os

import pytest
from tokenizers import Tokenizer

from hirelens.llm.chunks import DEFAULT_TOKENIZER


@pytest.fixture(scope="session")
def tokenizer() -> Tokenizer:
    """The default tokenizer, loaded with the tokenizers library."""
    if "TOKENIZER_DIR" not in os.environ:
        pytest.fail(
            f"set TOKENIZER_DIR to the folder that holds {DEFAULT_TOKENIZER}",
            pytrace=False,
        )
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    )
