"""Tests that tasks recomputed after executor loss stay consistent with tasks that were not rerun."""

import pytest

from farelake.llm import queries
from farelake.llm.packing import pack_documents
from farelake.llm.tokenizing import get_tokenizer_path
from tests.support.compare import assert_same_rows
from tests.support.executors import run_with_and_without_loss


def packed_in_small_shards(spark, data_dir):
    docs = queries.read_documents(spark, data_dir).repartition(5)
    return pack_documents(
        docs, get_tokenizer_path(queries.PACKING_TOKENIZER), 2, shard_documents=200
    )


@pytest.mark.parametrize(
    "job",
    [
        packed_in_small_shards,
        queries.exact_copies,
        queries.near_copies,
        queries.stored_tokens,
    ],
)
def test_results_are_unchanged_after_losing_all_shuffle_files(
    own_process, sample_dir, job
):
    recovered, baseline, lost_files = own_process.submit(
        run_with_and_without_loss, job, sample_dir
    ).result()
    assert lost_files
    assert_same_rows(recovered, baseline)
