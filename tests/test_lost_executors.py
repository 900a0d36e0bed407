"""Test that results stay correct when shuffle output is lost mid-run and must be recomputed."""

import pytest

from farelake.jobs import joins, reports
from tests.support.compare import assert_same_rows
from tests.support.executors import run_with_and_without_loss


@pytest.mark.parametrize(
    "job",
    [joins.salted_label_join, joins.join_route_tariffs, reports.sort_trips_by_total],
)
def test_shuffle_file_loss_does_not_drop_or_duplicate_rows(
    own_process, awkward_dir, job
):
    actual, expected, num_lost_files = own_process.submit(
        run_with_and_without_loss, job, awkward_dir
    ).result()
    assert num_lost_files
    assert_same_rows(actual, expected)
