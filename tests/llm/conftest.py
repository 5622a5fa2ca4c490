import pytest


@pytest.fixture(scope="session")
def llm_root(root):
    return root
