"""Fixtures for the corpus operators."""

import pytest

from tests.llm.corpus import documents, edge_case_rows, with_clashing_columns


@pytest.fixture
def odd_documents(spark):
    return with_clashing_columns(documents(spark, edge_case_rows()))


@pytest.fixture
def no_documents(spark):
    return documents(spark, [])


@pytest.fixture
def folder_of(tmp_path):
    """Return a function that writes Parquet tables in the directory layout the plans expect."""

    def write_tables(**tables):
        for name, df in tables.items():
            df.write.parquet(str(tmp_path / f"{name}.parquet"))
        return str(tmp_path)

    return write_tables
