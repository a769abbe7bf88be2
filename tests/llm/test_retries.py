"""Test that jobs return the same rows when tasks fail just before completion and are retried."""

import multiprocessing
from concurrent.futures import ProcessPoolExecutor
from unittest.mock import patch

from pyspark import TaskContext

import corpus_pipeline
from daymark.llm import queries
from daymark.runtime import build_session
from tests.comparison import assert_same_rows

JOBS = [queries.archive_pages, queries.search_similar_documents, corpus_pipeline.run]


def collect_job_results(spark, data_dir):
    return [list(map(tuple, job(spark, data_dir).collect())) for job in JOBS]


def results_with_first_attempts_lost(data_dir):
    """Fail the first attempt of every ``mapInArrow`` task and return the job results and retry count.

    Must run in a separate process because the shared test session never retries tasks.
    """
    spark = build_session(
        "retries", "local[2,2]", {"spark.sql.shuffle.partitions": "2"}
    )
    spark.sparkContext.setLogLevel("OFF")
    dataframe_cls = type(spark.range(0))
    retry_count = spark.sparkContext.accumulator(0)
    original_map_in_arrow = dataframe_cls.mapInArrow

    def flaky_map_in_arrow(df, func, schema):
        def fail_first_attempt(batches):
            yield from func(batches)
            if TaskContext.get().attemptNumber() == 0:
                raise ConnectionError("lost after all its work, on purpose")
            retry_count.add(1)

        return original_map_in_arrow(df, fail_first_attempt, schema)

    with spark, patch.object(dataframe_cls, "mapInArrow", flaky_map_in_arrow):
        return collect_job_results(spark, data_dir), retry_count.value


def test_results_are_unaffected_by_task_retries_and_partition_count(spark, small_dir):
    with ProcessPoolExecutor(1, multiprocessing.get_context("spawn")) as pool:
        future = pool.submit(results_with_first_attempts_lost, small_dir)
        baseline_results = collect_job_results(spark, small_dir)
        retried_results, retry_count = future.result()
    assert retry_count > len(JOBS)
    for actual, expected in zip(retried_results, baseline_results, strict=True):
        assert expected
        assert_same_rows(actual, expected)
