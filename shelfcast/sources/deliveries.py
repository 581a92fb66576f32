"""Ingestion of deliveries, the many small CSV files that stores send during the day.

A deliveries DataFrame has one row per file: `file_id`, `feed`, `file_name`, `received_at` and the
full text as `content`. Unlike Spark's file reader, this preserves line numbers and each file's
header, so an invalid file can be rejected without failing the load.

A file that is too large for one row is split into *parts*, with each part's line offset in an additional
`lines_before` column. Each part after the first begins with one extra line, which repeats the header.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_position,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    explode,
    first,
    get,
    greatest,
    inline,
    isnotnull,
    isnull,
    lit,
    lower,
    monotonically_increasing_id,
    posexplode_outer,
    regexp_extract,
    regexp_replace,
    replace,
    size,
    sort_array,
    split,
    struct,
    timestamp_micros,
    timestamp_millis,
    transform,
    trim,
    url_decode,
    when,
    xxhash64,
    zeroifnull,
)

from shelfcast.functions.text import csv_field_count, csv_fields, parse_field
from shelfcast.session import empty_files, small_frame, stored
from shelfcast.sources.csv_files import file_stream_options
from shelfcast.sources.feeds import ALL_FEEDS, Feed

DELIVERY_SCHEMA = "file_id bigint, feed string, file_name string, received_at timestamp, content string"
LINES_BEFORE = "lines_before"
HEADER_OK = "ok"
WHOLE_FILE_BYTES = 4 * 2**20
PART_LINES = 20_000

_LISTING_TASKS_SETTING = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
_FILE_METADATA_COLUMNS = ["file_id", "feed", "file_name", "received_at"]
_NUMBERED_NAME = r"^(.*)_(-?\d+)(?:\.at(-?\d{1,18}))?\.csv$"
_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"
_LINE_END = r"\r?\n"
_FIRST_NONBLANK_LINE = rf"\A{_BYTE_ORDER_MARK}?(?: *{_LINE_END})*+{_BYTE_ORDER_MARK}?([^\n]*?)(?:{_LINE_END}|\z)"
_QUOTED_NAME = r'(?<![^,])"([^,]*)"(?![^,])'


def read_landing_folder(
    spark: SparkSession,
    landing_dir: str,
    whole_bytes: int = WHOLE_FILE_BYTES,
    part_lines: int = PART_LINES,
) -> DataFrame:
    """Read all files in `landing_dir` as deliveries.

    Files larger than `whole_bytes` are split into parts of up to `part_lines` lines.

    A file named `<feed>_<number>.csv` uses that number, which must be unique, as its id. Any other file is
    identified by a hash of its path and assigned to the feed that matches its name prefix, if any. The name of
    a feed's bulk file, such as `train`, is accepted as an alias. `received_at` is the modification time, unless
    the file name includes a timestamp in epoch microseconds: `<feed>_<number>.at<time>.csv`.
    """
    raw_df = _read_landing_texts(
        lambda **options: spark.read.text(landing_dir, **options), whole_bytes
    )
    return as_deliveries(raw_df, part_lines).unionByName(
        empty_deliveries(spark, landing_dir)
    )


def empty_deliveries(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Return deliveries for the zero-byte files in `landing_dir`, which Spark's readers skip."""
    listing = small_frame(
        spark,
        empty_files(spark, landing_dir),
        "path string, name string, modified bigint",
    )
    files = listing.withColumns(
        {"modified": timestamp_millis("modified"), "content": lit("")}
    )
    return _with_file_metadata(files).withColumn(LINES_BEFORE, lit(0).cast("bigint"))


def stream_landing_folder(
    spark: SparkSession, landing_dir: str, bytes_per_batch: int = 2**30
) -> DataFrame:
    """Stream the raw text of each file once, regardless of its age. Pass each micro-batch to `as_deliveries`.

    A zero-byte file triggers a batch but yields no row; see `empty_deliveries`. Spark re-lists a batch's files
    with one task per file, so this sets the listing parallelism to one task per core unless already configured.
    """
    if spark.conf.get(_LISTING_TASKS_SETTING, None) is None:
        spark.conf.set(_LISTING_TASKS_SETTING, spark.sparkContext.defaultParallelism)
    # Each batch may rewrite the mart, so limit by bytes to avoid splitting many small files into many batches.
    stream_options = file_stream_options(maxBytesPerTrigger=bytes_per_batch)
    return _read_landing_texts(
        lambda **options: spark.readStream.options(**stream_options).text(
            landing_dir, **options
        )
    )


def _read_landing_texts(
    read_text: Callable[..., DataFrame], whole_bytes: int = WHOLE_FILE_BYTES
) -> DataFrame:
    """Read one row per small file and one per line of a large file, with its input split's byte offset as `split`."""
    # Spark encodes file names as URL paths, where a plus sign is literal and must not be decoded as a space.
    file_name = url_decode(replace(col("_metadata.file_name"), lit("+"), lit("%2B")))
    columns = (
        "_metadata.file_path",
        file_name,
        "_metadata.file_modification_time",
        "value",
    )
    # Spark pushes this filter down to the file listing, so neither reader opens the other's files.
    is_small = col("_metadata.file_size") <= whole_bytes
    small_files = (
        read_text(wholetext=True)
        .filter(is_small)
        .select(*columns, lit(None).cast("bigint"))
    )
    large_file_lines = (
        read_text(lineSep="\n")
        .filter(~is_small)
        .select(*columns, "_metadata.file_block_start")
    )
    return _with_file_metadata(
        small_files.union(large_file_lines).toDF(
            "path", "name", "modified", "content", "split"
        )
    )


def as_deliveries(raw_df: DataFrame, part_lines: int = PART_LINES) -> DataFrame:
    """Convert a micro-batch of `stream_landing_folder` to deliveries. Only the lines of large files are shuffled."""
    whole_files = (
        raw_df.filter(isnull("split"))
        .drop("split")
        .withColumn(LINES_BEFORE, lit(0).cast("bigint"))
    )
    lines = raw_df.filter(isnotnull("split"))
    return (
        whole_files
        if lines.isEmpty()
        else whole_files.unionByName(_group_lines_into_parts(lines, part_lines))
    )


def _group_lines_into_parts(lines: DataFrame, part_lines: int) -> DataFrame:
    """Concatenate lines into parts of up to `part_lines` lines.

    Lines must still be in read order within each input split. The per-file window processes only one row per part.
    """
    part_keys = [*_FILE_METADATA_COLUMNS, "split", "run"]
    nonblank_lines = F.filter(
        "lines", lambda line: _is_nonblank(regexp_replace(line, r"\r\z", ""))
    )
    parts = stored(
        lines.withColumn("place", monotonically_increasing_id())
        .withColumn("run", col("place") - col("place") % part_lines)
        .groupBy(*part_keys)
        .agg(
            sort_array(collect_list(struct("place", "content")))["content"].alias(
                "lines"
            )
        )
        .select(
            *part_keys, size("lines"), get(nonblank_lines, 0), array_join("lines", "\n")
        )
        .toDF(*part_keys, "n_lines", "opening", "text")
    )
    file_window = Window.partitionBy("file_id", "file_name").orderBy("split", "run")
    frame_ending_at = partial(file_window.rowsBetween, Window.unboundedPreceding)
    header = first("opening", ignorenulls=True)
    part_metadata = parts.select(
        *part_keys,
        zeroifnull(F.sum("n_lines").over(frame_ending_at(-1))).alias(LINES_BEFORE),
        header.over(frame_ending_at(-1)).alias("earlier_header"),
        header.over(frame_ending_at(Window.unboundedFollowing)).alias("header"),
    ).fillna("", ["earlier_header", "header"])
    content = (
        when(isnull("opening"), col("header"))
        .when(col(LINES_BEFORE) == 0, col("text"))
        .otherwise(concat_ws("\n", "earlier_header", "text"))
    )
    return parts.join(part_metadata, part_keys).select(
        *_FILE_METADATA_COLUMNS,
        concat(content, lit("\n")).alias("content"),
        LINES_BEFORE,
    )


def _lines_before(deliveries: DataFrame) -> Column:
    return col(LINES_BEFORE) if LINES_BEFORE in deliveries.columns else lit(0)


def _with_file_metadata(files: DataFrame) -> DataFrame:
    file_name = col("name")
    prefix, file_number, epoch_micros = (
        regexp_extract(file_name, _NUMBERED_NAME, group) for group in (1, 2, 3)
    )

    def matches_feed(feed: Feed) -> Column:
        names = feed.name, feed.file_name.removesuffix(".csv")
        return when(file_number != "", prefix.isin(*names)).otherwise(
            file_name.rlike(f"^({'|'.join(names)})[_.]")
        )

    return files.select(
        coalesce(file_number.try_cast("bigint"), xxhash64("path")).alias("file_id"),
        coalesce(
            *[when(matches_feed(feed), feed.name) for feed in ALL_FEEDS], prefix
        ).alias("feed"),
        file_name.alias("file_name"),
        coalesce(timestamp_micros(epoch_micros.try_cast("bigint")), "modified").alias(
            "received_at"
        ),
        *files.drop("path", "name", "modified").columns,
    )


def by_feed(build_expr: Callable[[Feed], Column]) -> Column:
    """Return a column that evaluates `build_expr(feed)` for each row's feed, or null for an unknown feed."""
    return coalesce(
        *[when(col("feed") == feed.name, build_expr(feed)) for feed in ALL_FEEDS]
    )


def _is_nonblank(line: Column) -> Column:
    return trim(line) != ""


def _lines() -> Column:
    return split(regexp_replace("content", rf"\A{_BYTE_ORDER_MARK}", ""), _LINE_END)


def _with_headers(deliveries: DataFrame) -> DataFrame:
    """Add each file's first non-blank line as `header`, and the header validation result as `status`."""
    header = regexp_extract("content", _FIRST_NONBLANK_LINE, 1)
    # No expected column name contains a comma or a quote, so splitting on every comma can't produce a false match.
    actual_columns = split(regexp_replace(lower("header"), _QUOTED_NAME, "$1"), ",")
    expected_columns = by_feed(lambda feed: lit(feed.columns))
    status = (
        when(expected_columns.isNull(), "unknown_feed")
        .when(isnull("header"), "empty")
        .when(actual_columns == expected_columns, HEADER_OK)
        .when(sort_array(actual_columns) == sort_array(expected_columns), "reordered")
        .otherwise("mismatch")
    )
    # Use a generator so that the header is extracted once, however many filters reference the status.
    header_generator = explode(array(when(_is_nonblank(header), header)))
    return deliveries.withColumn("header", header_generator).withColumn(
        "status", status
    )


def check_headers(deliveries: DataFrame, *carried: str) -> DataFrame:
    """Validate each file's header against its feed's columns and count its data lines.

    `status` is 'ok', 'reordered', 'mismatch', 'empty' or 'unknown_feed'. Case and quoting are ignored.
    The columns named in `carried` are passed through as the last columns of the result.
    """
    header_checks = _with_headers(deliveries).select(
        "file_id",
        "feed",
        "status",
        coalesce(csv_field_count(col("header")), lit(0)).alias("header_fields"),
        greatest(size(F.filter(_lines(), _is_nonblank)) - 1, lit(0))
        .cast("bigint")
        .alias("data_lines"),
        *carried,
    )
    if LINES_BEFORE not in deliveries.columns:
        return header_checks
    by_file = header_checks.groupBy(*header_checks.drop("data_lines").columns)
    return by_file.agg(F.sum("data_lines").alias("data_lines")).select(
        header_checks.columns
    )


def _invalid_files(df: DataFrame) -> DataFrame:
    """Return one row per file whose `status` isn't 'ok', keeping only the first part of a multi-part file."""
    return df.filter((col("status") != HEADER_OK) & (_lines_before(df) == 0)).drop(
        "header", LINES_BEFORE
    )


def rejected_files(deliveries: DataFrame, feed: Feed) -> DataFrame:
    """Return the feed's files that header validation rejects in full, with their `status`."""
    return _invalid_files(_with_headers(deliveries.filter(col("feed") == feed.name)))


def unloaded_files(deliveries: DataFrame, feed: Feed) -> DataFrame:
    """Return `rejected_files` plus all files of other feeds, which get the `status` 'other_feed' or 'unknown_feed'."""
    is_other_feed = (col("feed") != feed.name) & (col("status") != "unknown_feed")
    df = _with_headers(deliveries).withColumn(
        "status", when(is_other_feed, "other_feed").otherwise(col("status"))
    )
    return _invalid_files(df)


def data_lines(deliveries: DataFrame) -> DataFrame:
    """Return one row per non-blank line after the header, with its 1-based `line_no` and its file's `status`."""
    file_columns = ["file_id", "feed", "received_at", "status"]
    first_line_no = (
        greatest(_lines_before(deliveries), lit(1))
        .cast("bigint")
        .alias("first_line_no")
    )
    return (
        _with_headers(deliveries)
        .withColumn("lines", _lines())
        .withColumn("header_no", array_position(transform("lines", _is_nonblank), True))
        .select(
            *file_columns,
            "header_no",
            first_line_no,
            posexplode_outer("lines").alias("position", "line"),
        )
        .filter((col("position") >= col("header_no")) & _is_nonblank(col("line")))
        .select(
            *file_columns,
            (col("first_line_no") + col("position")).alias("line_no"),
            "line",
        )
    )


def text_records(deliveries: DataFrame, feed: Feed) -> DataFrame:
    """Return one feed's `data_lines`, with their fields parsed into string columns named as in the feed's schema."""
    lines = data_lines(deliveries.filter(col("feed") == feed.name))
    # Unpack with a generator so that filters on the fields don't each re-parse the line.
    return lines.select("*", inline(array(csv_fields(col("line"), feed.columns))))


def with_declared_types(records: DataFrame, feed: Feed) -> DataFrame:
    """Cast `text_records` to the feed's schema. A malformed number becomes null without affecting other fields."""
    return records.withColumns(
        {
            field.name: parse_field(col(field.name), field.dataType)
            for field in feed.schema
        }
    )


def scan_deliveries(
    deliveries: DataFrame, feed: Feed, check_header: bool = True
) -> DataFrame:
    """Parse one feed's files as CSV with its declared schema, mapping fields by position.

    With `check_header`, files whose header doesn't match the feed's columns are rejected and yield no rows.
    """
    records = text_records(deliveries, feed)
    return with_declared_types(
        records.filter(col("status") == HEADER_OK) if check_header else records, feed
    )
