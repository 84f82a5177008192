"""Test that shards are balanced, positions are contiguous and rebalancing moves little data."""

import zlib
from collections import Counter, defaultdict

import pytest

from samefolk.llm import queries
from samefolk.llm.sharding import (
    ShardMap,
    with_size_and_hash,
    with_shard_position,
    write_shards,
)
from samefolk.sources.warehouse import WAREHOUSE_SETTING
from tests.llm.support import (
    bag,
    documents,
    make_edge_case_rows,
    random_text,
    read_stored_rows,
)
from tests.support import settings


def compute_shard_loads(rows):
    loads = Counter()
    for row in rows:
        loads[row.shard] += row.size
    return loads


def assert_contiguous_positions(rows, position_col):
    by_shard = defaultdict(list)
    for row in rows:
        by_shard[row.shard].append(row[position_col])
    assert all(
        sorted(positions) == list(range(len(positions)))
        for positions in by_shard.values()
    )


def test_edge_case_rows_get_unique_positions_and_are_written_to_assigned_shards(
    spark, tmp_path
):
    rows = make_edge_case_rows()
    records = with_size_and_hash(documents(spark, rows))
    assigned = ShardMap.plan(records, 3).assign(records)
    actual = with_shard_position(assigned).collect()
    expected_sizes = [(doc_id, len((text or "").encode()) + 8) for doc_id, text in rows]
    assert bag((row.doc_id, row.size) for row in actual) == bag(expected_sizes)
    assert_contiguous_positions(actual, "position")
    write_shards(assigned, str(tmp_path / "shards"))
    written = spark.read.parquet(str(tmp_path / "shards")).select(
        "doc_id", "text", "shard"
    )
    assert bag(written.collect()) == bag(
        (row.doc_id, row.text, row.shard) for row in actual
    )


@pytest.mark.parametrize("copies", [[1_000], [200] * 9])
def test_only_large_duplicate_groups_are_split_across_shards(spark, copies):
    skewed_texts = [
        random_text(900 + n, 20) for n, count in enumerate(copies) for _ in range(count)
    ]
    texts = skewed_texts + [random_text(seed, 20) for seed in range(150)] * 2
    records = with_size_and_hash(documents(spark, list(enumerate(texts))))
    actual = ShardMap.plan(records, 8).assign(records).collect()
    assert max(compute_shard_loads(actual).values()) <= 1.02 * min(
        compute_shard_loads(actual).values()
    )
    assert (
        len(
            {(row.text, row.shard) for row in actual if row.doc_id >= len(skewed_texts)}
        )
        == 150
    )


def test_shard_map_for_empty_input_uses_all_shards(spark):
    records = with_size_and_hash(documents(spark, []))
    shard_map = ShardMap.plan(records, 4)
    assert Counter(shard_map.owners) == dict.fromkeys(range(4), 1_024)
    assert with_shard_position(shard_map.assign(records)).isEmpty()


def test_subsequent_runs_update_stored_shard_map(spark, sample, tmp_path):
    texts = {
        doc["doc_id"]: doc["text"].encode()
        for doc in read_stored_rows(sample, "documents")
    }
    with settings(spark, {WAREHOUSE_SETTING: str(tmp_path)}):
        runs = [
            sorted(queries.slot_sharding(spark, sample, n).collect())
            for n in (24, 24, 25, 20)
        ]
    for version, (actual, n_shards) in enumerate(zip(runs, (24, 24, 25, 20))):
        expected = [
            (i, len(text) + 8, zlib.crc32(text), "bytes") for i, text in texts.items()
        ]
        assert [row[:4] for row in actual] == sorted(expected)
        loads = compute_shard_loads(actual)
        assert set(loads) == set(range(n_shards)) and actual[0].map_version == version
        assert max(loads.values()) <= 1.05 * min(loads.values())
        assert_contiguous_positions(actual, "slot")
    moved_bytes = [
        sum(old.size for old, new in zip(before, after) if old.shard != new.shard)
        for before, after in zip(runs, runs[1:])
    ]
    total_bytes = sum(row.size for row in runs[0])
    assert (
        moved_bytes[0] == 0
        and moved_bytes[1] <= 1.5 * total_bytes / 25
        and moved_bytes[2] <= 1.1 * total_bytes / 5
    )
    assert ShardMap.load(spark, f"{tmp_path}/slot_sharding/shard_map", 2).shards == 25
