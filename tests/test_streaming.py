"""Test that streams match batch results despite out-of-order data, restarts and batch replays."""

import random
from itertools import product
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from samefolk.limits import TASK_ROWS
from samefolk.matching.echoes import count_echoes, to_time_bucketed_postings
from samefolk.sources.inputs import read_stream
from samefolk.sources.warehouse import WAREHOUSE_SETTING
from samefolk.streaming import queries
from samefolk.streaming.ingest import PostIngest
from samefolk.streaming.tables import AppendTable, UpsertTable
from tests.support import assert_same_rows, run_reference_sql, settings, to_tuples

SOURCES = {
    "stream_post_ingest": "post_payloads",
    "stream_profile_attempts": "profile_payloads",
    "stream_profile_upserts": "profile_updates",
    "stream_daily_activity": "activity",
    "stream_account_vectors": "activity",
    "stream_cross_posts": "activity",
    "stream_master_records": "profile_vectors",
}


def deliver_input_files(source_dir: str, table: str, input_dir: Path, num_files: int):
    """Write a table's rows to ``input_dir`` in random order, yielding after each file."""
    rows = pq.read_table(f"{source_dir}/{table}.parquet")
    shuffled_indices = random.Random(9).sample(range(rows.num_rows), rows.num_rows)
    (input_dir / f"{table}.parquet").mkdir(parents=True)
    for file_index in range(num_files):
        part = rows.take(shuffled_indices[file_index::num_files])
        pq.write_table(part, input_dir / f"{table}.parquet" / f"{file_index}.parquet")
        yield file_index


def fail_after_next_write(patch) -> None:
    """Inject a failure after the output is written but before Spark commits the batch."""
    original_append = AppendTable.append

    def append_then_fail(table, *args):
        original_append(table, *args)
        raise RuntimeError("stopped on purpose")

    patch.setattr(AppendTable, "append", append_then_fail)


def remove_last_commit(state_dir: Path) -> None:
    """Delete the latest commit log entry to simulate a crash just before the batch commit."""
    (commits_dir,) = state_dir.glob("*/progress/commits")
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    for name in (str(last_batch_id), f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


@pytest.mark.parametrize("name", SOURCES)
def test_stream_handles_out_of_order_data_restarts_and_batch_replay(
    spark, awkward, tmp_path, name
):
    job = getattr(queries, name)
    input_dir = tmp_path / "inbox"
    with settings(spark, {WAREHOUSE_SETTING: tmp_path / "state"}):
        for file_index in deliver_input_files(awkward, SOURCES[name], input_dir, 3):
            assert_same_rows(
                job(spark, str(input_dir)), run_reference_sql(str(input_dir), name)
            )
            if file_index == 1:
                remove_last_commit(tmp_path / "state")


@pytest.mark.parametrize("name", ["stream_cross_posts", "stream_master_records"])
def test_stream_recovers_from_partially_written_batch(
    spark, awkward, tmp_path, monkeypatch, name
):
    job = getattr(queries, name)
    input_dir = tmp_path / "inbox"
    file_deliveries = deliver_input_files(awkward, SOURCES[name], input_dir, 2)
    with settings(spark, {WAREHOUSE_SETTING: tmp_path / "state"}):
        next(file_deliveries)
        with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
            fail_after_next_write(patch)
            job(spark, str(input_dir))
        next(file_deliveries)
        assert_same_rows(job(spark, str(input_dir)), run_reference_sql(awkward, name))


def test_decisions_are_appended_exactly_once_across_restart(
    spark, awkward, tmp_path, monkeypatch
):
    list(deliver_input_files(awkward, "profile_vectors", tmp_path / "inbox", 3))

    def read_one_file_per_batch(session, _, table):
        return read_stream(session, str(tmp_path / "inbox"), table, files_per_batch=1)

    monkeypatch.setattr(queries, "read_stream", read_one_file_per_batch)
    with settings(spark, {WAREHOUSE_SETTING: tmp_path / "state"}):
        with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
            fail_after_next_write(patch)
            queries.stream_match_new_profiles(spark, awkward)
        result = queries.stream_match_new_profiles(spark, awkward)
    assert_same_rows(result, run_reference_sql(awkward, "stream_match_new_profiles"))


def test_rejected_payloads_are_stored_with_reason(spark, awkward, tmp_path):
    job = PostIngest(spark, str(tmp_path))
    job.catch_up(read_stream(spark, awkward, "post_payloads"))
    outcomes = to_tuples(
        run_reference_sql(awkward, "judged_posts").select(["payload_id", "outcome"])
    )
    expected_rejects = [row for row in outcomes if row[1] != "kept"]
    assert_same_rows(job.rejects().select("payload_id", "outcome"), expected_rejects)


def test_upserts_are_idempotent_across_snapshots(spark, tmp_path):
    schema, expected = "key int, value int", {}
    table = UpsertTable(spark, str(tmp_path), schema, ["key"], snapshot_every=3)
    for batch_id in range(8):
        previous_rows = [*expected.items()]
        changes = {batch_id: batch_id, batch_id % 2: batch_id}
        for _ in range(2):
            table.merge(
                spark.createDataFrame([*changes.items()], schema).coalesce(1), batch_id
            )
        expected |= changes
        assert_same_rows(table.read(), [*expected.items()])
        assert_same_rows(table.read(before=batch_id), previous_rows)


def test_compaction_preserves_rows_and_reads_fewer_directories(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), "id bigint", compact_every=3)
    for batch_id in (0, 1, 2, 2, 3, 4, 5, 6):
        table.append(spark.range(batch_id, batch_id + 1, 1, 1), batch_id)
    assert len({Path(file).parent for file in table.read().inputFiles()}) == 3
    for before in (2, 3, 5, 7):
        assert_same_rows(
            table.read(before), [(batch_id,) for batch_id in range(before)]
        )


def test_cross_post_counts_sum_across_slices_of_long_bursts(spark):
    posts = spark.range(200).selectExpr(
        "if(id % 2 = 0, 'GitHub', 'Twitter') AS platform",
        "'a' AS alias",
        "'same' AS post",
        "timestamp_ntz'2024-01-01' + make_dt_interval(0, 0, 0, id * 20) AS date",
    )
    with settings(spark, {TASK_ROWS.setting: 10}):
        (actual,) = count_echoes(
            to_time_bucketed_postings(posts), to_time_bucketed_postings(posts.limit(0))
        ).collect()
    pairs = product(range(0, 200, 2), range(1, 200, 2))
    assert actual.n_echoes == sum(abs(a - b) * 20 <= 1_800 for a, b in pairs)
