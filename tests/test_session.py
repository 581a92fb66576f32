"""Tests for the Spark session utilities used by jobs."""

import threading
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, current_timestamp

from shelfcast.session import (
    SHARED_FOLDER_SETTING,
    apply_defaults,
    matching_paths,
    materialize,
    run_concurrently,
    shared_folder,
    stored,
    stored_result,
    repartition_for_parallelism,
)


def cluster_session(conf):
    context = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: None, setCheckpointDir=lambda path: None
    )
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_shared_folder_is_read_from_cluster_config():
    assert (
        shared_folder(cluster_session({SHARED_FOLDER_SETTING: "hdfs:///shared/"}))
        == "hdfs:///shared"
    )


def test_shared_folder_raises_when_not_configured_on_cluster():
    with pytest.raises(RuntimeError, match=SHARED_FOLDER_SETTING):
        shared_folder(cluster_session({}))


def test_apply_defaults_sets_only_missing_config_keys(spark):
    session = spark.newSession()
    session.conf.unset("spark.sql.files.maxPartitionBytes")
    session.conf.set("spark.sql.files.openCostInBytes", "1m")
    assert apply_defaults(session) == {"spark.sql.files.maxPartitionBytes": "64m"}
    assert session.conf.get("spark.sql.files.maxPartitionBytes") == "64m"
    assert session.conf.get("spark.sql.files.openCostInBytes") == "1m"


@pytest.mark.parametrize("keep", [materialize, stored])
def test_materialized_dataframe_is_not_recomputed(spark, keep):
    df = keep(spark.range(3).select(current_timestamp()))
    assert df.collect() == df.collect()


def test_stored_result_deletes_only_its_own_intermediate_files(spark):
    source_df = stored(spark.range(3))
    intermediate_files = []

    def double_ids(df):
        doubled_df = stored(df.select((col("id") * 2).alias("id")))
        intermediate_files.extend(doubled_df.inputFiles())
        return doubled_df

    def double_ids_twice():
        intermediate_df = stored_result(lambda: double_ids(source_df))
        intermediate_files.extend(intermediate_df.inputFiles())
        return double_ids(intermediate_df)

    assert sorted(row.id for row in stored_result(double_ids_twice).collect()) == [
        0,
        4,
        8,
    ]
    assert intermediate_files and not any(
        matching_paths(spark, file) for file in intermediate_files
    )
    assert len(source_df.collect()) == 3


def test_repartitions_only_when_there_are_too_few_partitions(spark):
    parallelism = spark.sparkContext.defaultParallelism
    df = spark.range(100, numPartitions=parallelism + 1)
    assert repartition_for_parallelism(df) is df
    assert (
        repartition_for_parallelism(df.coalesce(1)).rdd.getNumPartitions()
        == parallelism
    )


def test_jobs_run_concurrently_and_return_results_in_input_order(spark):
    all_started = threading.Barrier(3, timeout=30)

    def job(value):
        all_started.wait()
        return value * 2

    assert run_concurrently(spark, job, [3, 1, 2]) == [6, 2, 4]


def test_job_failure_is_raised_after_other_jobs_complete(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda divisor: results.append(1 / divisor), [0, 1, 2])
    assert sorted(results) == [0.5, 1]
