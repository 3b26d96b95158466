"""Corpus fixtures for the operator tests."""

import os

import pytest

from tests.llm.made_up import write_corpus


@pytest.fixture(scope="session")
def typical_corpus():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory):
    return write_corpus(tmp_path_factory.mktemp("odd-corpus"))


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory):
    return write_corpus(tmp_path_factory.mktemp("empty-corpus"), empty=True)


@pytest.fixture(params=["typical", "odd", "empty"])
def corpus(request):
    """Parametrize a test over all corpus folders."""
    return request.getfixturevalue(f"{request.param}_corpus")
