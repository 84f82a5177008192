"""Test that results are unchanged when shuffle output is lost during a job."""

import threading
from contextlib import contextmanager

import pytest

from samefolk.llm import queries
from tests.llm.support import bag


@contextmanager
def losing_shuffles(spark):
    """Simulate losing the worker that holds all shuffle output, once per job.

    Yields the IDs of the affected jobs.
    """
    jvm_context = spark._jsc.sc()
    host = jvm_context.env().blockManager().blockManagerId().host()
    tracker = spark.sparkContext.statusTracker()
    affected_job_ids = set()
    stop_event = threading.Event()

    def inject_worker_loss():
        while not stop_event.wait(0.005):
            if new_job_ids := set(tracker.getActiveJobsIds()) - affected_job_ids:
                jvm_context.dagScheduler().workerRemoved(
                    "worker", host, "lost for the test"
                )
                affected_job_ids.update(new_job_ids)

    injector_thread = threading.Thread(target=inject_worker_loss)
    injector_thread.start()
    try:
        yield affected_job_ids
    finally:
        stop_event.set()
        injector_thread.join()


def test_lost_shuffle_output_is_recomputed(spark):
    task_runs = spark.sparkContext.accumulator(0)

    def count_task_runs(batches):
        task_runs.add(1)
        yield from batches

    df = spark.range(0, 100, 1, 2).mapInArrow(count_task_runs, "id bigint")
    with losing_shuffles(spark):
        assert len(df.repartition(1_000, "id").distinct().collect()) == 100
    assert task_runs.value > 2


@pytest.mark.parametrize(
    "job",
    [
        queries.pii_surrogates,
        queries.embedding_duplicates,
        queries.simhash_duplicates,
        queries.slot_sharding,
        queries.best_fit_packing,
    ],
)
def test_row_numbering_jobs_are_deterministic_under_shuffle_loss(spark, sample, job):
    expected = job(spark, sample).collect()
    with losing_shuffles(spark) as affected_job_ids:
        actual = job(spark, sample).collect()
    assert affected_job_ids and bag(actual) == bag(expected)
