"""Compare every job that can be expressed in SQL against its cross-check query."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from rookery.operators import series
from rookery.plans.catalog import PINNED_JOBS
from rookery.plans.cross_checks import list_cross_checked_jobs
from rookery.schemas import TABLE_SCHEMAS
from tests.support import assert_matches_sql, write_input_tables

ORDERED_JOBS = {
    "best_openings",
    "first_games",
    "games_by_attributes",
    "games_by_date_range",
    "games_by_type",
    "games_projection",
    "most_played_openings",
    "opening_stats",
    "performance_by_day",
    "performance_by_hour",
    "performance_by_hours_awake",
    "performance_by_local_hour",
    "performance_by_pulse",
    "player_games_with_text",
    "rating_history",
    "worst_openings",
}


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory):
    return write_input_tables(
        tmp_path_factory.mktemp("empty"), **dict.fromkeys(TABLE_SCHEMAS, ())
    )


@pytest.fixture(scope="module")
def running_checks(request, spark, data_root, awkward_dir, empty_dir):
    """Yield futures for the selected checks, run concurrently because jobs this small leave most cores idle."""
    data_dirs = {
        "sample": str(data_root / "sf0.01"),
        "awkward": awkward_dir,
        "empty": empty_dir,
    }

    def run_check(job: str, data: str) -> None:
        assert_matches_sql(
            PINNED_JOBS[job](spark, data_dirs[data]),
            job,
            data_dirs[data],
            job in ORDERED_JOBS,
        )

    selected_params = [
        item.callspec.params
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(4) as pool:
        # Use a small block size so the series cross many block boundaries.
        patch.setattr(series, "BLOCK_ROWS", 7)
        yield {
            (params["job"], params["data"]): pool.submit(run_check, **params)
            for params in selected_params
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("data", ["sample", "awkward", "empty"])
@pytest.mark.parametrize("job", list_cross_checked_jobs())
def test_job_matches_sql(running_checks, job, data):
    running_checks[job, data].result()


@pytest.mark.parametrize(
    "job", sorted(PINNED_JOBS.keys() - set(list_cross_checked_jobs()))
)
def test_estimates_and_models_handle_empty_tables(spark, empty_dir, job):
    rows = [tuple(row) for row in PINNED_JOBS[job](spark, empty_dir).collect()]
    assert rows == (
        [(0, 0, 0, None, None, None)] if job == "sleep_effect_interval" else []
    )
