"""Fixtures for the corpus operators."""

from __future__ import annotations

import pytest


@pytest.fixture
def documents(spark):
    """Builds a documents table from (doc_id, text) pairs, with an extra column."""
    def build(rows, partitions=3):
        data = [(i, text, f"site{(i or 0) % 4}", f"x{i}") for i, text in rows]
        frame = spark.createDataFrame(data, "doc_id BIGINT, text STRING, source STRING, n STRING")
        return frame.repartition(partitions)
    return build
