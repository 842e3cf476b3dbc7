from pathlib import Path

import pytest


@pytest.fixture(scope="session")
def corpus_dir(sample_dir):
    """Return the path to a dataset with enough documents to measure accuracy."""
    return str(Path(sample_dir).with_name("sf0.01"))
