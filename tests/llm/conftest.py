"""Shared fixtures for the corpus operator tests."""

import os
from pathlib import Path

import pytest

from floorwright.llm.sentence_pieces import load_model


@pytest.fixture(scope="session")
def small_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def piece_model():
    return load_model()
