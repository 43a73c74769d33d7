"""Fixtures for the corpus operators."""

from __future__ import annotations

from collections.abc import Callable

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from deckwash.llm import exchange
from tests.llm.corpus import DOCUMENTS_SCHEMA

# Names the operators use for intermediate and output columns.
CONFLICTING_COLUMN_NAMES = (
    "id key row unit copies count size tokens score label features kept held_out data s "
    "_row _key _rate _count _run _found _spans _copy _identity a.b"
).split()


@pytest.fixture(scope="session")
def documents(table) -> Callable[..., DataFrame]:
    """Return a factory for document DataFrames with extra columns to expose name collisions."""

    def create_documents_df(rows, schema: str = DOCUMENTS_SCHEMA) -> DataFrame:
        docs_df = table(schema, rows)
        return docs_df.withColumns(
            {
                n: lit("extra")
                for n in CONFLICTING_COLUMN_NAMES
                if n not in docs_df.columns
            }
        )

    return create_documents_df


@pytest.fixture
def relayed(monkeypatch) -> None:
    """Force the relayed key exchange that is normally used only for large shard counts."""
    monkeypatch.setattr(exchange, "MAX_DIRECT_UNITS", 1)
