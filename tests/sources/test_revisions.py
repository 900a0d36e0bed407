import pytest

from farelake.sources import revisions
from farelake.sources.revisions import RevisedDataset
from tests.support.compare import assert_same_rows, snapshot_file_stats

SCHEMA = "value string, day int, file_month int, revision int"
INITIAL_ROWS = [
    ("old", 1, 7, 0),
    ("old, no day", None, 7, 0),
    ("old stray", 2, 7, 0),
    ("late", 1, 8, 0),
    ("other", 3, 8, 0),
]
RESENT_ROWS = [
    ("broken off", 4, 7, 2),
    ("new", 1, 7, 10),
    ("new", 1, 7, 10),
    ("added", 5, 12, 0),
]
REVISED_ROWS = [*INITIAL_ROWS[3:], *RESENT_ROWS[1:]]


def unchanged(rows):
    return rows


@pytest.fixture
def dataset(table, tmp_path):
    return RevisedDataset.create(table(SCHEMA, INITIAL_ROWS), str(tmp_path), ["day"])


def test_latest_revision_replaces_month_across_all_partitions(spark, table, dataset):
    assert dataset.apply(table(SCHEMA, RESENT_ROWS), unchanged) == {7: 10, 12: 0}
    assert_same_rows(dataset.read(), REVISED_ROWS)
    assert_same_rows(
        spark.read.parquet(dataset.path).select(*dataset.schema.names), REVISED_ROWS
    )


def test_files_of_other_months_are_unchanged(table, dataset, tmp_path):
    august_stats = {
        name: stats
        for name, stats in snapshot_file_stats(tmp_path).items()
        if "file_month=8" in name
    }
    dataset.apply(table(SCHEMA, RESENT_ROWS), unchanged)
    assert (
        august_stats and august_stats.items() <= snapshot_file_stats(tmp_path).items()
    )


def test_applying_same_or_older_revision_is_noop(table, dataset, tmp_path):
    dataset.apply(table(SCHEMA, RESENT_ROWS[:1]), unchanged)
    dataset.apply(table(SCHEMA, RESENT_ROWS), unchanged)
    before = snapshot_file_stats(tmp_path)
    assert dataset.apply(table(SCHEMA, RESENT_ROWS), unchanged) == {}
    assert dataset.apply(table(SCHEMA, [("stale", 1, 7, 9)]), unchanged) == {}
    assert snapshot_file_stats(tmp_path) == before
    assert_same_rows(dataset.read(), REVISED_ROWS)


def test_rerun_completes_interrupted_replacement(table, dataset, monkeypatch):
    def interrupt(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(revisions, "map_concurrently", interrupt)
        dataset.apply(table(SCHEMA, RESENT_ROWS), unchanged)
    dataset.apply(table(SCHEMA, RESENT_ROWS), unchanged)
    assert_same_rows(dataset.read(), REVISED_ROWS)
