"""Python workers of these tests must be able to import the library."""

from __future__ import annotations

import pytest

from tidemark.llm import runs


@pytest.fixture(autouse=True)
def workers(spark):
    runs.let_workers_import(spark)
