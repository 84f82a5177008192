"""Test that shuffle volume and memory usage scale at most linearly with input size.

All profiles, posts and vectors are synthetic.
"""

import gc
import tracemalloc
from contextlib import contextmanager
from pathlib import Path
from types import SimpleNamespace
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import explode, sha2, udf

from samefolk import limits
from samefolk.evaluation.accuracy import compute_recall_at_k
from samefolk.functions import matrices
from samefolk.matching import incremental
from samefolk.matching.variants import cutoff_grades
from samefolk.matching.vocabulary import find_tfidf_matches, build_tfidf_vectors
from samefolk.model import DETAIL_COLUMNS
from samefolk.operators import scoring
from samefolk.operators.neighbours import Scope, Search, find_close_pairs
from samefolk.operators.sweeps import tiles_among, tiles_between
from samefolk.operators.tiles import Part, Tile, coalesce_batches
from samefolk.resolution import persons
from tests.support import assert_same_rows, settings, to_tuples


@contextmanager
def measured(spark):
    """Yield a metrics object, populated on exit with shuffle write ``bytes`` and ``rows``."""
    context = spark.sparkContext
    tag = uuid4().hex
    metrics = SimpleNamespace()
    context.addJobTag(tag)
    try:
        yield metrics
    finally:
        context.removeJobTag(tag)
    jvm_context = context._jsc.sc()
    jvm_context.listenerBus().waitUntilEmpty()
    jobs = map(
        context.statusTracker().getJobInfo,
        jvm_context.statusTracker().getJobIdsForTag(tag),
    )
    stage_ids = {stage_id for job in jobs for stage_id in job.stageIds}
    tracked_stage_ids = filter(context.statusTracker().getStageInfo, stage_ids)
    metrics.stages = [
        jvm_context.statusStore().lastStageAttempt(stage_id)
        for stage_id in tracked_stage_ids
    ]
    metrics.bytes = sum(stage.shuffleWriteBytes() for stage in metrics.stages)
    metrics.rows = sum(stage.shuffleWriteRecords() for stage in metrics.stages)


def scattered(spark, n_records: int, dimensions: int = 64):
    """Generate records with random embeddings across three platforms."""
    random_expr = "xxhash64(id, n) / pow(2, 63)"
    return spark.range(0, n_records, 1, 2).selectExpr(
        "id AS record_id",
        "string(id % 3) AS platform",
        *(f"md5(string(id)) AS {name}" for name in ("alias", *DETAIL_COLUMNS)),
        f"transform(sequence(1, {dimensions}), n -> {random_expr}) AS embedding",
    )


def assert_shuffle_scales_linearly(spark, job):
    """Assert that 4x the records shuffle under 5x the bytes, with both inputs exceeding one tile."""
    shuffle_bytes = []
    with settings(spark, {limits.TILE_ROWS.setting: 200}):
        for n_records in (400, 1_600):
            with measured(spark) as metrics:
                job(scattered(spark, n_records)).toArrow()
            shuffle_bytes.append(metrics.bytes)
    assert shuffle_bytes[1] < 5 * shuffle_bytes[0]


def test_large_nested_rows_are_written_in_small_row_groups(spark, warehouse):
    posts_expr = "transform(sequence(1, 60000), n -> struct(sha2(concat(id, ' ', n), 512) AS post))"
    stored = warehouse.replace(
        "bulky", spark.range(0, 8, 1, 1).selectExpr(f"{posts_expr} AS posts")
    )
    (file,) = stored.inputFiles()
    metadata = pq.read_metadata(Path(file.removeprefix("file://")))
    assert (
        max(metadata.row_group(i).num_rows for i in range(metadata.num_row_groups)) <= 3
    )


@pytest.mark.parametrize("queries", [None, 5, 150])
def test_sweep_bounds_partition_size_and_covers_each_pair_once(spark, queries):
    def emit_all_pairs(tile):
        for left, right in [(tile.left, tile.right)] if queries else tile.both_ways():
            for left_id in left.values("record_id"):
                sizes = [max(len(left), len(right))] * len(right)
                yield {
                    "a": [left_id] * len(right),
                    "b": right.values("record_id"),
                    "size": sizes,
                }

    records = spark.range(150).toDF("record_id")
    with settings(spark, {limits.TILE_ROWS.setting: 15}):
        query_records = records.filter(f"record_id < {queries or 0}")
        tiles = (
            tiles_between(query_records, records) if queries else tiles_among(records)
        )
    actual = to_tuples(tiles.map(emit_all_pairs, "a long, b long, size long"))
    expected = [(a, b) for a in range(queries or 150) for b in range(150)]
    assert sorted(row[:2] for row in actual) == expected
    assert max(row[2] for row in actual) < 30


def test_changed_record_search_shuffle_scales_linearly(spark):
    search = Search(scope=Scope.EACH_PLATFORM)
    assert_shuffle_scales_linearly(
        spark, lambda df: search.run(df.filter("platform > 0"), df)
    )


def test_close_pairs_shuffle_scales_linearly(spark):
    assert_shuffle_scales_linearly(spark, lambda df: find_close_pairs(df, 0.3))


def test_coalesce_batches_limits_buffering_of_small_results():
    batches = list(
        coalesce_batches(pa.table({"number": [number]}) for number in range(5_000))
    )
    assert pa.Table.from_batches(batches)["number"].to_pylist() == list(range(5_000))
    assert max(map(len, batches)) < 1_000


def test_incremental_search_shuffle_scales_linearly(spark):
    def search_across(df):
        new = df.filter("record_id % 3 = 0")
        existing = df.filter("record_id % 3 > 0")
        return Search(scope=Scope.EACH_PLATFORM).across(new, existing)

    assert_shuffle_scales_linearly(spark, search_across)


def test_large_k_search_shuffle_scales_linearly(spark):
    assert_shuffle_scales_linearly(spark, Search(k=50, fetch=["platform"]).among)


def test_person_resolution_shuffle_scales_linearly(spark):
    assert_shuffle_scales_linearly(spark, persons.resolve)


def test_cutoff_grades_shuffle_scales_linearly(spark):
    assert_shuffle_scales_linearly(spark, cutoff_grades)


def test_incremental_person_resolution_shuffle_scales_linearly(spark):
    def extend_persons(df):
        existing = df.filter("record_id % 2 = 0").selectExpr(
            "*", "record_id AS person_id"
        )
        return persons.extend(existing, df.filter("record_id % 2 = 1")).select(
            "person_id"
        )

    assert_shuffle_scales_linearly(spark, extend_persons)


def make_synthetic_posts(spark, n_posts: int, n_accounts: int):
    """Generate posts of eight globally unique words for the accounts created by ``scattered``."""
    return spark.range(0, n_posts, 1, 2).selectExpr(
        f"string(id % {n_accounts} % 3) AS platform",
        f"md5(string(id % {n_accounts})) AS alias",
        "array_join(transform(sequence(1, 8), n -> md5(concat(id, ' ', n))), ' ') AS post",
        *(f"id AS {name}" for name in ("likes", "shares", "comments")),
        "timestamp_ntz '2024-01-01' AS date",
    )


def get_token_count_rows_per_task(metrics) -> float:
    """Return the mean output rows per task for the stage that writes per-account token counts."""
    stage = max(
        metrics.stages, key=lambda stage: (stage.outputRecords(), -stage.stageId())
    )
    return stage.outputRecords() / stage.numTasks()


def test_token_count_parallelism_scales_with_text_size(spark):
    with settings(spark, {limits.PAGE_BYTES.setting: 20_000}), measured(
        spark
    ) as metrics:
        build_tfidf_vectors(make_synthetic_posts(spark, 4_000, 1_000))
    assert get_token_count_rows_per_task(metrics) < 1_000


def test_tfidf_matches_are_correct_with_small_token_count_tasks(spark):
    posts = make_synthetic_posts(spark, 2_000, 500).select("platform", "alias", "post")
    all_posts = posts.union(posts.selectExpr("'elsewhere'", "alias", "post"))
    with settings(spark, {limits.PAGE_BYTES.setting: 20_000}), measured(
        spark
    ) as metrics:
        actual = find_tfidf_matches(all_posts).collect()
    assert len(actual) == 1_000 and all(row.alias == row.match_alias for row in actual)
    assert get_token_count_rows_per_task(metrics) < 1_000


def test_recall_at_k_shuffle_scales_linearly(spark):
    label_expr = "string(record_id DIV 4) AS label"
    assert_shuffle_scales_linearly(
        spark, lambda df: compute_recall_at_k(df.selectExpr("*", label_expr))
    )


def make_records_with_hashed_ids(spark, n_records: int, n_posts: int):
    """Generate five best matches for each of ``n_records`` masters, and records with hashed IDs."""
    records = spark.range(0, n_records, 1, 2).selectExpr(
        "sha2(string(id), 256) AS record_id",
        "string(id % 5) AS platform",
        *(f"string(id) AS {name}" for name in ("alias", *DETAIL_COLUMNS)),
        f"{n_posts}L AS n_entries",
        f"array_repeat(struct('hello' AS post), {n_posts}) AS activities",
    )
    best_matches = spark.range(0, 5 * n_records, 1, 2).selectExpr(
        "string(id DIV 5) AS master_id",
        "string(id % 5) AS match_platform",
        f"sha2(string(pmod(xxhash64(id), {n_records // 5}) * 5 + id % 5), 256) AS match_id",
        "0.5D AS distance",
        "1L AS rank",
    )
    return best_matches, records


def assert_winners_match_masters(masters, best_matches):
    expected = to_tuples(best_matches.select("master_id", "match_id"))
    aliases = masters.select(
        "master_id", explode("platform_records.alias").alias("alias")
    )
    assert_same_rows(masters.select("master_id", explode("winner_ids")), expected)
    assert_same_rows(aliases.select("master_id", sha2("alias", 256)), expected)


def test_large_incremental_batch_is_split_across_tasks(spark, monkeypatch):
    class MemoryLimitedSearch(Search):
        def _contests(self, queries, base):
            if max(len(queries), len(base)) > 1_200:
                raise MemoryError("a task holds too many vectors")
            return super()._contests(queries, base)

    records = scattered(spark, 6_000, dimensions=8)
    existing = records.filter("record_id < 3000")
    new = records.filter("record_id >= 3000")
    stored, expected = (
        incremental.build_initial_masters(df, "record_id") for df in (existing, records)
    )
    monkeypatch.setattr(incremental, "Search", MemoryLimitedSearch)
    with settings(spark, {limits.TILE_ROWS.setting: 8_192}):
        upserts = incremental.compute_master_upserts(stored, existing, new, "record_id")
    columns = ("record_id", "winner_ids")
    assert_same_rows(
        upserts.select(*columns), expected.subtract(stored).select(*columns)
    )


def run_sweep_task(search, vectors, n_queries: int, n_partitions: int) -> pa.Table:
    """Run one search task for the first ``n_queries`` vectors, streaming all vectors by partition."""

    def make_partition(ids):
        columns = {"record_id": ids, "embedding": matrices.to_vectors(vectors[ids])}
        return Part(pa.table(columns | {"platform": ids % 3}))

    query_partition = make_partition(np.arange(n_queries))
    ids = np.arange(len(vectors))
    tiles = (
        Tile(query_partition, make_partition(ids[i::n_partitions]), None)
        for i in reversed(range(n_partitions))
    )
    return pa.concat_tables(map(pa.table, search._running_winners(tiles)))


@pytest.mark.parametrize("k", [1, 50, 700])
@pytest.mark.parametrize("spread", [0, 1e-5, 1e-3, 1])
def test_streaming_top_k_matches_full_sort(spread, k):
    rng = np.random.default_rng(3)
    vectors = rng.choice(rng.normal(size=(3, 16)), 3_001)
    vectors += spread * rng.normal(size=vectors.shape)
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    distance_ticks = matrices.pairwise_distance_ticks(unit_vectors[:600], unit_vectors)
    actual = run_sweep_task(Search(k=k), vectors, 600, 5)
    assert np.array_equal(
        actual["match_id"], np.argsort(distance_ticks, kind="stable")[:, :k].ravel()
    )
    assert np.array_equal(
        actual["distance"],
        np.sort(distance_ticks)[:, :k].ravel() / matrices.TICKS_PER_UNIT,
    )


def test_large_k_search_rescores_few_pairs(monkeypatch):
    pair_counts = []
    original_to_ticks = matrices.to_ticks

    def spy_to_ticks(distances):
        pair_counts.append(np.size(distances))
        return original_to_ticks(distances)

    for module in (matrices, scoring):
        monkeypatch.setattr(module, "to_ticks", spy_to_ticks, raising=False)
    vectors = np.random.default_rng(4).normal(size=(40_000, 16))
    assert len(run_sweep_task(Search(k=50), vectors, 100, 10)) == 100 * 50
    assert sum(pair_counts) < 100 * 50 * 10


def test_per_platform_search_memory_does_not_grow_with_partition_count():
    def make_partition(index, vector):
        columns = {"record_id": np.arange(3) + 3 * index, "platform": np.arange(3)}
        return Part(pa.table(columns | {"embedding": [vector] * 3}))

    def measure_peak_memory(n_partitions):
        query_partition = make_partition(0, [1.0, 0.0])
        tiles = (
            Tile(query_partition, make_partition(i, [1.0, float(i)]), None)
            for i in range(n_partitions)
        )
        tracemalloc.start()
        try:
            actual = list(Search(scope=Scope.EACH_PLATFORM)._running_winners(tiles))
            assert [matches["match_id"].to_pylist() for matches in actual] == [
                [0] * 3,
                [1] * 3,
                [2] * 3,
            ]
            return tracemalloc.get_traced_memory()[1]
        finally:
            tracemalloc.stop()

    measure_peak_memory(1)
    assert measure_peak_memory(1_000) < 2 * measure_peak_memory(100)

    # tracemalloc does not track Arrow allocations, so also count references to Arrow tables.
    def count_table_refs():
        return sum(type(obj) is pa.Table for obj in gc.get_referents(*gc.get_objects()))

    def stream_tiles_with_leak_check(query_partition):
        gc.collect()
        initial_refs = count_table_refs()
        yield from (
            Tile(query_partition, make_partition(i, [1.0, float(i)]), None)
            for i in range(300)
        )
        assert count_table_refs() - initial_refs < 100

    list(
        Search(scope=Scope.EACH_PLATFORM)._running_winners(
            stream_tiles_with_leak_check(make_partition(0, [1.0, 0.0]))
        )
    )


def test_task_discards_candidates_beyond_distance_cutoff():
    vectors = np.random.default_rng(5).normal(size=(900, 64))
    actual = run_sweep_task(
        Search(scope=Scope.EACH_PLATFORM, within=0.3), vectors, 100, 4
    )
    assert sorted(actual["match_id"].to_pylist()) == list(range(100))


@pytest.mark.parametrize("below", [0.0, 0.15])
def test_cutoff_grades_are_independent_of_tile_size(spark, below):
    records = scattered(spark, 600, dimensions=8)
    with settings(spark, {limits.TILE_ROWS.setting: 200}):
        actual = to_tuples(cutoff_grades(records, below))
    assert len(actual) == 600
    assert_same_rows(actual, cutoff_grades(records, below))


def test_tfidf_vectorization_and_matching_parallelism_scales_with_token_count(spark):
    posts = make_synthetic_posts(spark, 1_000, 500).select("platform", "alias", "post")
    all_posts = posts.union(posts.selectExpr("'elsewhere'", "alias", "post"))
    with settings(spark, {"spark.samefolk.taskBytes": 100_000}):
        assert build_tfidf_vectors(all_posts)[0].rdd.getNumPartitions() >= 20
        matches = find_tfidf_matches(all_posts)
    with measured(spark) as metrics:
        actual = matches.collect()
    assert len(actual) == 1_000 and all(row.alias == row.match_alias for row in actual)
    assert max(stage.numTasks() for stage in metrics.stages) >= 30


def test_recall_at_k_scans_input_once_and_queries_only_records_with_true_matches(
    spark, monkeypatch
):
    rows_read = spark.sparkContext.accumulator(0)
    input_sizes = []
    original_run = Search.run

    @udf("string")
    def assign_label(record_id):
        rows_read.add(1)
        return str(record_id // 2 if record_id < 20 else record_id)

    def spy_run(search, queries, base):
        input_sizes.append((queries.count(), base.count()))
        return original_run(search, queries, base)

    monkeypatch.setattr(Search, "run", spy_run)
    actual = compute_recall_at_k(
        scattered(spark, 50).withColumn("label", assign_label("record_id"))
    ).collect()
    assert sum(row.n_queries for row in actual) == 20
    assert all(row.recall_at_50 == 1 for row in actual)
    assert input_sizes == [(20, 50)] and rows_read.value == 50
