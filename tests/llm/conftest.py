import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest


@pytest.fixture(scope="session")
def vocabularies():
    """Return the directory containing the tokenizer files."""
    return Path(os.environ["TOKENIZER_DIR"])


@pytest.fixture(scope="session")
def sample_rows(sample_data):
    """Return ``(doc_id, text)`` tuples from the smallest sample documents table."""
    table = pq.read_table(sample_data / "sf0.001" / "documents.parquet")
    return list(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))
