"""Tests for the task and shuffle overhead of streaming micro-batches."""

from shelfcast.sources.deliveries import stream_landing_folder
from shelfcast.streaming import totals
from tests.comparison import assert_rows
from tests.inspection import physical_plan
from tests.samples import day

SCHEMA = "id bigint, date date, store_nbr bigint, sales double"


def test_file_listing_uses_default_parallelism_unless_configured(spark, tmp_path):
    session = spark.newSession()
    key = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    stream_landing_folder(session, str(tmp_path))
    assert int(session.conf.get(key)) == spark.sparkContext.defaultParallelism
    session.conf.set(key, "77")
    stream_landing_folder(session, str(tmp_path))
    assert session.conf.get(key) == "77"


def test_redelivered_rows_are_deduplicated_in_one_shuffle(spark, frame):
    existing_row = (1, day(0), 1, None)
    new_row = (None, day(0), 1, 2.0)
    df = totals._deduplicate_and_flag_new(
        frame([existing_row, new_row, new_row], SCHEMA), frame([existing_row], SCHEMA)
    )
    assert physical_plan(df).count("Exchange") == 1
    assert_rows(df, [(*existing_row, False), (*new_row, True)])


def test_micro_batch_size_is_limited_by_bytes_per_batch(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    batch_sizes = []
    landing_dir.mkdir()
    for index in range(6):
        (landing_dir / f"daily_sales_{index}.csv").write_text("x" * 10)
    writer = stream_landing_folder(
        spark, str(landing_dir), bytes_per_batch=45
    ).writeStream.trigger(availableNow=True)
    counting_writer = writer.foreachBatch(
        lambda batch_df, _: batch_sizes.append(batch_df.count())
    )
    counting_writer.start(
        checkpointLocation=str(tmp_path / "checkpoint")
    ).awaitTermination()
    assert batch_sizes == [4, 2]
