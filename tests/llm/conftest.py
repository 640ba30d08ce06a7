"""Fixtures for the corpus operator tests."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import pytest
from pyspark.sql import DataFrame

from tests.llm.texts import DOCUMENT_COLUMNS


@pytest.fixture(scope="session")
def documents(frame, shuffling_spark) -> Callable[[Sequence], DataFrame]:
    """Return a factory for document DataFrames from texts (IDs start at 0) or dicts, with broadcast joins disabled."""

    def make_documents(rows: Sequence[str | dict | None]) -> DataFrame:
        records = [
            row if isinstance(row, dict) else {"doc_id": doc_id, "text": row}
            for doc_id, row in enumerate(rows)
        ]
        return frame(DOCUMENT_COLUMNS, records, shuffling_spark).coalesce(3)

    return make_documents
