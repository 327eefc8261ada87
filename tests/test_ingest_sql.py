"""Ingestion jobs against their reference SQL, on clean and on dirty tables."""

from __future__ import annotations

import pytest

from compare import assert_same_rows
from kinoscope.plans import ingest, ingest_sql

CASES = {
    "replace_delimiter": (ingest.replace_delimiter, ingest_sql.REPLACE_DELIMITER),
    "cast_columns": (ingest.cast_columns, ingest_sql.CAST_COLUMNS),
    "read_ratings": (ingest.read_ratings, ingest_sql.READ_RATINGS),
    "split_fixed": (ingest.split_fixed, ingest_sql.SPLIT_FIXED),
    "read_items": (ingest.read_items, ingest_sql.READ_ITEMS),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_parsers_match_reference(spark, request, name, which):
    folder = request.getfixturevalue(which)
    job, sql = CASES[name]
    assert_same_rows(job(spark, folder), folder, sql)


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_daily_ingest_matches_reference(spark, request, scratch_dir, which):
    folder = request.getfixturevalue(which)
    accepted = ingest.ingest_rating_lines(spark, folder, f"{scratch_dir}/ingest")
    assert_same_rows(accepted, folder, ingest_sql.INGEST_RATING_LINES)


def test_catalogue_ingest_matches_reference(spark, odd_dir, scratch_dir):
    catalogue = ingest.ingest_catalogue_lines(spark, odd_dir, f"{scratch_dir}/catalogue")
    assert_same_rows(catalogue, odd_dir, ingest_sql.INGEST_CATALOGUE_LINES)
