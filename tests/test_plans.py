"""Plan checks: rating-scale jobs stay in the JVM and never funnel rows into one partition."""

from __future__ import annotations

import contextlib
import io

import pytest

from kinoscope.plans import ingest, modeling, preparation, profiling


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def _funnels(plan: str) -> list[str]:
    """Single-partition exchanges other than the final step of a global (one-row) aggregate."""
    lines = plan.splitlines()
    bad = []
    for i, line in enumerate(lines):
        if "Exchange SinglePartition" in line:
            below = lines[i + 1] if i + 1 < len(lines) else ""
            if "HashAggregate(keys=[]" not in below:
                bad.append(line.strip())
    return bad


@pytest.mark.parametrize("job", [
    preparation.clean_ratings, preparation.enrich_ratings, preparation.stratified_split,
    preparation.covered_folds, profiling.weekly_mean, profiling.item_means, profiling.mean_histogram,
    ingest.read_ratings, ingest.cast_columns, modeling.model_item_user,
], ids=lambda j: j.__name__)
def test_no_python_and_no_single_partition(spark, small_dir, job):
    plan = _plan(job(spark, small_dir))
    assert "EvalPython" not in plan and "FlatMapGroupsInPandas" not in plan
    assert _funnels(plan) == []


def test_parquet_scan_reads_only_needed_columns(spark, small_dir):
    plan = _plan(profiling.weekly_count(spark, small_dir))
    assert "ReadSchema: struct<user_id:bigint,item_id:bigint,rating:double,ts:bigint>" in plan


def test_cleaning_builds_no_hash_table_of_ratings(spark, small_dir):
    """Hash tables of all pairs took several times the memory of the plain rows, and grew with the table."""
    assert "HashAggregate" not in _plan(preparation.clean_ratings(spark, small_dir))
