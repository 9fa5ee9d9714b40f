import os

import pytest
import tokenizers

from deskfunnel.llm import settings

pytest.register_assert_rewrite("tests.llm.texts")


@pytest.fixture(
    scope="session", params=[settings.ENCODING_TOKENIZER, settings.COUNTING_TOKENIZER]
)
def tokenizer_pair(request):
    """Load the same vocabulary with our tokenizer and with the reference `tokenizers` library."""
    tokenizer = settings.load_tokenizer(request.param)
    return tokenizer, tokenizers.Tokenizer.from_file(
        f"{os.environ['TOKENIZER_DIR']}/{request.param}"
    )
