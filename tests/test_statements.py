"""Every job with a reference SQL statement returns the same rows as that statement."""

import pytest

from earshot.cli import all_jobs
from earshot.statements import render_statement
from tests.support import assert_same_rows, run_sql_statement

STREAMING_JOB_STATEMENTS = {
    "stream_latest_views": "latest_views",
    "stream_history_recommendations": "live_feeds",
    "stream_catalogue_merge": "merged_catalogue",
    "stream_song_popularity": "song_popularity",
}


def has_sql_statement(job):
    try:
        return bool(render_statement(STREAMING_JOB_STATEMENTS.get(job, job)))
    except KeyError:
        return False


@pytest.mark.parametrize("job", [job for job in all_jobs() if has_sql_statement(job)])
def test_job_matches_reference_sql(result, data_dir, job):
    expected = run_sql_statement(data_dir, STREAMING_JOB_STATEMENTS.get(job, job))
    assert expected
    assert_same_rows(result(all_jobs()[job], data_dir), expected)
