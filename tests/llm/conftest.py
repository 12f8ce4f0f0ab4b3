import os

import pytest

from frostguard.llm.queries import tokenizer_file

#: Made-up texts with what tends to break text code.
ODD_TEXTS = [
    None, "", " ", "\n\t ", "a", "...", "the cat's 3rd day  \n", "<|endoftext|> twice <|endoftext|>", "中文 \U0001f389 é",
    "x" * 5000, "word " * 30000, "a  b\tc", "a b c",
]


@pytest.fixture
def odd_docs(spark):
    """Odd texts, one of them on a repeated row, beside columns whose names the operators use themselves."""
    rows = [(i, t, None, "s", 1, "x") for i, t in enumerate(ODD_TEXTS)] + [(12, "a b c", "en", None, 2, "x")]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, kept int, keep_id string")


@pytest.fixture
def no_docs(odd_docs):
    return odd_docs.limit(0)


@pytest.fixture(scope="session")
def byte_bpe():
    return tokenizer_file("byte_bpe_50k.json")


@pytest.fixture(scope="session")
def piece_model():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        return f.read()
