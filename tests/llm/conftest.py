"""Rows that the tests of the text operators share."""

from __future__ import annotations

import sys
from pathlib import Path

import pytest

sys.path.insert(0, str(Path(__file__).resolve().parent))
from brute_text import ODD_TEXTS

@pytest.fixture
def odd_docs(spark):
    """Odd texts with repeated rows, a null key and columns whose names operators also use."""
    rows = [(i if i else None, t, "kept?", 7, "src", "en") for i, t in enumerate(ODD_TEXTS)]
    rows.append(rows[-1])
    return spark.createDataFrame(
        rows, "doc_id bigint, text string, kept string, hash int, source string, lang string")
