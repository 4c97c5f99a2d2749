import os

import pytest
from tokenizers import Tokenizer

from patronscope.llm.bpe import DEFAULT_TOKENIZER
from tests.llm import made_up


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("odd_corpus")
    return made_up.write_corpus(
        corpus_dir, made_up.edge_case_documents(), made_up.edge_case_pages()
    )


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory):
    return made_up.write_corpus(tmp_path_factory.mktemp("empty_corpus"), [], [])


@pytest.fixture(params=["small_dir", "odd_corpus", "empty_corpus"])
def corpus(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def tokenizer_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)


@pytest.fixture(scope="session")
def tokenizer(tokenizer_path):
    return Tokenizer.from_file(tokenizer_path)
