"""Fixtures shared by the corpus operator tests."""

import pytest
from tokenizers import Tokenizer

from tallyword.llm.encoding import default_vocabulary
from tallyword.sources.scratch import stage
from tests.llm import made_up


@pytest.fixture(scope="session")
def odd_rows() -> list[dict]:
    return made_up.make_edge_case_documents()


@pytest.fixture(scope="session")
def odd_docs(spark, odd_rows):
    """Edge-case documents, with extra columns whose names collide with those the operators use."""
    return made_up.with_conflicting_columns(stage(made_up.create_df(spark, odd_rows)))


@pytest.fixture(scope="session")
def no_docs(spark):
    return stage(made_up.create_df(spark, []))


@pytest.fixture(scope="session")
def library_ids():
    """A cached reference encoder that returns token ids from the `tokenizers` library."""
    tokenizer = Tokenizer.from_file(default_vocabulary())
    cache = {}

    def encode(text: str | None) -> list[int]:
        if text not in cache:
            cache[text] = tokenizer.encode(text or "", add_special_tokens=False).ids
        return cache[text]

    return encode
