from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from types import SimpleNamespace

import pytest

from hoopline.scratch import (
    CHECKPOINT_DIR_KEY,
    checkpointed,
    materialize,
    allocate_scratch_folder,
    ensure_checkpoint_dir,
    tidying_up,
)
from hoopline.session import collect_at_most, run_concurrently
from tests.comparing import list_data_files


def test_scratch_folders_are_unique_and_under_checkpoint_dir(spark):
    first = allocate_scratch_folder(spark).path
    second = allocate_scratch_folder(spark).path
    assert first != second and first.startswith(spark.conf.get(CHECKPOINT_DIR_KEY))


def test_cleanup_removes_only_data_materialized_in_its_scope(spark):
    existing_df = materialize(spark.range(3))
    files_before = list_data_files(ensure_checkpoint_dir(spark))
    with tidying_up():
        assert materialize(existing_df.filter("id > 0")).count() == 2
    assert (
        list_data_files(ensure_checkpoint_dir(spark)) == files_before
        and existing_df.count() == 3
    )


def test_cleanup_covers_checkpoints_and_concurrent_actions_but_not_unrelated_threads(
    spark,
):
    def list_part_files():
        return set(Path(ensure_checkpoint_dir(spark)).rglob("part-*"))

    with tidying_up(), ThreadPoolExecutor(1) as pool:
        unrelated_df = pool.submit(materialize, spark.range(3)).result()
        files_before = list_part_files()
        run_concurrently(
            spark,
            [lambda: checkpointed(unrelated_df), lambda: materialize(unrelated_df)],
        )
    assert list_part_files() <= files_before and unrelated_df.count() == 3


def test_cluster_does_not_fall_back_to_local_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_KEY):
        ensure_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_collect_at_most_raises_instead_of_truncating(spark):
    assert len(collect_at_most(spark.range(3), 3, "rows")) == 3
    with pytest.raises(ValueError, match="at most 3 rows"):
        collect_at_most(spark.range(4), 3, "rows")


def test_run_concurrently_waits_for_all_actions_before_raising(spark):
    counts = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, [lambda: 1 / 0, lambda: counts.append(spark.range(5).count())]
        )
    assert counts == [5]
