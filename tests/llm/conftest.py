import pytest
from pyspark.sql.functions import lit

from tests.llm.texts import CONFLICTING_COLUMNS, DOCUMENTS_SCHEMA


@pytest.fixture(scope="session")
def documents(frame):
    """Return a corpus factory that adds columns whose names collide with the operators' internal columns."""
    return lambda *rows: frame(DOCUMENTS_SCHEMA, *rows).withColumns(
        {name: lit("mine") for name in CONFLICTING_COLUMNS}
    )
