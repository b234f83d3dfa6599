"""History-writing and backfill jobs against their DuckDB reference SQL."""

from __future__ import annotations

import os

import pytest

from dockwise.operators import backfill
from dockwise.plans import history_jobs as H, refresh_jobs as RJ
from tests.conftest import assert_matches_sql, data_root

CASES = [
    (H.scan_history, H.SCAN_HISTORY_SQL),
    (H.append_history, H.APPEND_HISTORY_SQL),
    (H.register_history, H.REGISTER_HISTORY_SQL),
    (H.merge_reading_batches, H.MERGE_READING_BATCHES_SQL),
    (H.expand_snapshot, backfill.EXPAND_SNAPSHOT_SQL),
    (H.backfill_summary, backfill.BACKFILL_SUMMARY_SQL),
    (H.backfill_history, H.BACKFILL_HISTORY_SQL),
    (H.fill_missing_polls, backfill.FILL_MISSING_POLLS_SQL),
    (H.availability_profile, backfill.AVAILABILITY_PROFILE_SQL),
    (RJ.incremental_mart_refresh, RJ.INCREMENTAL_MART_REFRESH_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_history_job_matches_sql(spark, folder, job, sql):
    root = data_root()
    d = os.path.join(root, folder)
    if not os.path.isdir(d):
        d = os.path.join(os.path.dirname(root.rstrip("/")), folder)
    if not os.path.isdir(d):
        pytest.skip(f"no {folder} folder")
    assert_matches_sql(job(spark, d), sql, d)
