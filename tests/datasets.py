"""Where the sample folders are: TEST_DATA_DIR holds sf0.001, sf0.01, sf0.1 and odd."""

import os

import pytest

DATA = os.environ.get("TEST_DATA_DIR")
needs_data = pytest.mark.skipif(DATA is None, reason="TEST_DATA_DIR is not set")


def data_folder(name: str) -> str:
    return os.path.join(DATA, name)
