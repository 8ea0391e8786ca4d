import pytest

from revlens.__main__ import find_job
from revlens.plans import monitor, stats


def test_jobs_are_found_by_name():
    assert find_job("stage_outcomes") is monitor.stage_outcomes
    assert find_job("review_stats_monthly") is stats.review_stats_monthly
    with pytest.raises(SystemExit):
        find_job("no_such_job")
