from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import functions as F

from hoopline.files import Location
from hoopline.session import create_small_dataframe
from hoopline.sources.tables import DuplicateKeyError, Table, TableSpec
from tests.comparing import list_data_files, collect_sorted_rows
from tests.stopping import InjectedFailure

SCHEMA = "game_id string, player_id bigint, game_date date"
KEY = ("game_id", "player_id")
WEEK_1 = date(2026, 3, 2)
WEEK_2 = date(2026, 3, 9)
WEEK_3 = date(2026, 3, 16)
EXISTING_ROWS = [
    ("001", 1, WEEK_1),
    ("001", 2, WEEK_1),
    ("002", 1, WEEK_1),
    ("003", 1, WEEK_2),
]
UNPARTITIONED_SPEC = TableSpec("lines", SCHEMA, KEY)
WEEKLY_SPEC = TableSpec("lines", SCHEMA, KEY, dated_by=("game_date",))
BUCKETED_SPEC = TableSpec("lines", SCHEMA, KEY, bucket_by="game_id")


@pytest.fixture
def frame(spark):
    return lambda *rows: create_small_dataframe(spark, rows, SCHEMA)


@pytest.fixture(
    params=[WEEKLY_SPEC, BUCKETED_SPEC, UNPARTITIONED_SPEC],
    ids=["weekly", "bucketed", "unpartitioned"],
)
def table(request, spark, tmp_path, frame):
    seeded_table = Table(spark, str(tmp_path), request.param)
    seeded_table.overwrite(frame(*EXISTING_ROWS))
    return seeded_table


def test_missing_table_reads_as_empty_and_can_be_created(spark, tmp_path):
    table = Table(spark, str(tmp_path), WEEKLY_SPEC)
    assert table.read().isEmpty() and not table.exists()
    table.create()
    assert table.exists() and table.read().schema == table.schema


def test_corrupt_table_raises_on_read(spark, tmp_path):
    (tmp_path / "lines").mkdir()
    (tmp_path / "lines" / "part-0.parquet").write_text(
        "made up for the test, and not Parquet"
    )
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        Table(spark, str(tmp_path), WEEKLY_SPEC).read().count()


def test_replace_overwrites_all_rows_for_key_and_is_idempotent(table, frame):
    new_rows = [("001", 9, WEEK_1), ("004", 1, WEEK_3)]
    for _ in range(2):
        table.replace(frame(*new_rows), ["game_id"])
        assert collect_sorted_rows(table.read()) == sorted(EXISTING_ROWS[2:] + new_rows)


def test_replace_removes_stale_rows_when_game_date_changes(table, frame):
    table.replace(frame(("003", 1, WEEK_3)), ["game_id"])
    assert collect_sorted_rows(table.read()) == [*EXISTING_ROWS[:3], ("003", 1, WEEK_3)]


def test_replace_deletes_keys_without_new_rows(table, frame):
    table.replace(frame(), ["game_id"], keys=frame(EXISTING_ROWS[0]))
    assert collect_sorted_rows(table.read()) == EXISTING_ROWS[2:]
    table.replace(frame(), ["game_id"], keys=frame(*EXISTING_ROWS))
    assert table.read().isEmpty()


def test_empty_batch_writes_nothing(table, frame, tmp_path):
    files_before = list_data_files(tmp_path)
    table.replace(frame(), ["game_id"])
    assert list_data_files(tmp_path) == files_before


def test_untouched_partitions_are_not_rewritten(spark, tmp_path, frame):
    table = Table(spark, str(tmp_path), WEEKLY_SPEC)
    table.overwrite(frame(*EXISTING_ROWS))
    untouched_partition = Path(table.location.path, f"week={WEEK_2}")
    files_before = list_data_files(untouched_partition)
    table.replace(frame(("001", 9, WEEK_1)), ["game_id"])
    assert files_before and list_data_files(untouched_partition) == files_before


def test_emptying_partition_preserves_others_and_writes_rows_once(
    spark, tmp_path, frame, monkeypatch
):
    table = Table(spark, str(tmp_path), WEEKLY_SPEC)
    staged_names = set()
    original_move = Location.move_to
    table.overwrite(frame(*EXISTING_ROWS))
    week_1_files = list_data_files(Path(table.location.path, f"week={WEEK_1}"))

    def record_staged_and_move(source, target):
        staged_names.update(
            file.name for file in list_data_files(tmp_path / "_staging")
        )
        original_move(source, target)

    monkeypatch.setattr(Location, "move_to", record_staged_and_move)
    table.replace(frame(("003", 1, WEEK_3)), ["game_id"])
    (new_file,) = list_data_files(table.location.path) ^ week_1_files
    assert new_file.parent.name == f"week={WEEK_3}" and {new_file.name} == staged_names


def test_replace_does_not_read_or_write_unaffected_buckets(spark, tmp_path, frame):
    games = [(f"{number:03d}", 1, WEEK_1) for number in range(200)]
    Table(spark, str(tmp_path), BUCKETED_SPEC, buckets=5).overwrite(frame(*games))
    table = Table(spark, str(tmp_path), BUCKETED_SPEC)
    updates_df = frame(("007", 2, WEEK_2))
    (target_file,) = (
        table.read().filter("game_id = '007'").select(F.input_file_name()).first()
    )
    other_files = {
        file
        for file in list_data_files(table.location.path)
        if file.parent.name not in target_file
    }
    for file in other_files:
        file.write_text("spoiled for the test, so that reading it fails")
    table.replace(updates_df, ["game_id"])
    assert collect_sorted_rows(table.read_matching(updates_df, ["game_id"])) == [
        ("007", 2, WEEK_2)
    ]
    assert len(other_files) == 4 and other_files < list_data_files(table.location.path)


def test_append_keeps_duplicates_and_append_new_deduplicates(table, frame):
    new_row = ("004", 1, WEEK_2)
    table.append_new(frame(EXISTING_ROWS[0], new_row, new_row))
    assert collect_sorted_rows(table.read()) == [*EXISTING_ROWS, new_row]
    table.append(frame(new_row))
    assert collect_sorted_rows(table.read()) == [*EXISTING_ROWS, new_row, new_row]


def test_append_new_ignores_uncommitted_files_from_killed_job(spark, tmp_path, frame):
    table = Table(spark, str(tmp_path), UNPARTITIONED_SPEC)
    new_row = ("004", 1, WEEK_2)
    table.overwrite(frame(*EXISTING_ROWS))
    frame(new_row).write.parquet(
        f"{table.location.path}/_temporary/0/task_of_a_killed_job"
    )
    table.append_new(frame(new_row))
    assert collect_sorted_rows(table.read()) == [*EXISTING_ROWS, new_row]


def test_table_can_be_overwritten_from_itself_and_stays_plain_parquet(
    spark, table, tmp_path
):
    table.overwrite(table.read().filter("player_id = 2"))
    assert collect_sorted_rows(
        spark.read.parquet(table.location.path), *table.schema.names
    ) == [EXISTING_ROWS[1]]
    assert not list_data_files(tmp_path / "_staging")


def test_failed_overwrite_leaves_table_unchanged(table, tmp_path):
    files_before = list_data_files(tmp_path)
    with pytest.raises(PySparkException):
        table.overwrite(
            table.read().withColumn("game_id", F.raise_error("no rows today"))
        )
    with pytest.raises(AnalysisException):
        table.overwrite(table.read().drop("player_id"))
    assert list_data_files(tmp_path) == files_before


@pytest.mark.parametrize("moves", [0, 1])
def test_interrupted_swap_reads_as_committed_and_completes_on_next_write(
    table, frame, monkeypatch, tmp_path, moves
):
    allowed_moves = iter(range(moves))
    original_move = Location.move_to

    def move_or_fail(source, target):
        if next(allowed_moves, None) is None:
            raise InjectedFailure
        original_move(source, target)

    with monkeypatch.context() as patch, pytest.raises(InjectedFailure):
        patch.setattr(Location, "move_to", move_or_fail)
        table.replace(frame(("001", 9, WEEK_1), ("003", 1, WEEK_3)), ["game_id"])

    reopened_table = Table(table.spark, str(tmp_path), table.spec)
    files_before = list_data_files(tmp_path)
    other_rows = [EXISTING_ROWS[2], ("003", 1, WEEK_3)]
    assert collect_sorted_rows(reopened_table.read()) == [
        ("001", 9, WEEK_1),
        *other_rows,
    ]
    assert list_data_files(tmp_path) == files_before
    updates_df = (
        reopened_table.read()
        .filter("game_id = '001'")
        .withColumn("player_id", F.lit(7))
    )
    reopened_table.replace(updates_df, ["game_id"])
    on_disk_df = table.spark.read.parquet(table.location.path)
    assert collect_sorted_rows(on_disk_df, *table.schema.names) == [
        ("001", 7, WEEK_1),
        *other_rows,
    ]


def test_check_key_rejects_duplicates(table, frame):
    table.check_key(frame(*EXISTING_ROWS))
    with pytest.raises(DuplicateKeyError, match="001"):
        table.check_key(frame(*EXISTING_ROWS, ("001", 1, WEEK_3)))
