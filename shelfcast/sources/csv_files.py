"""CSV readers and writer for feeds. Files have a header, one record per line and quotes escaped by doubling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfcast.functions.text import CSV_DIALECT
from shelfcast.sources.feeds import Feed

_COMPRESSED_FILE_ROWS = 250_000


def _reader_options(check_header: bool) -> dict:
    # Disabling multiLine lets Spark split a large file across tasks.
    return CSV_DIALECT | {
        "header": True,
        "multiLine": False,
        "enforceSchema": not check_header,
    }


def file_stream_options(**batch_limit: int) -> dict:
    """Return file stream options that include old files.

    By default, Spark ignores files more than a week older than the newest one.
    """
    return {**batch_limit, "maxFileAge": "36500d"}


def read_csv(
    spark: SparkSession, feed: Feed, path: str, check_header: bool = True
) -> DataFrame:
    """Read a file, directory or glob with the feed's schema. Malformed numbers become null.

    Fields are mapped by position. With `check_header`, a header with mismatched or reordered columns
    fails the read instead of loading values into the wrong fields.
    """
    return (
        spark.read.schema(feed.schema)
        .options(**_reader_options(check_header))
        .csv(path)
    )


def stream_csv(
    spark: SparkSession, feed: Feed, input_dir: str, files_per_batch: int = 1000
) -> DataFrame:
    """Stream the feed's CSV files from `input_dir`, validating their headers."""
    options = _reader_options(check_header=True) | file_stream_options(
        maxFilesPerTrigger=files_per_batch
    )
    return spark.readStream.schema(feed.schema).options(**options).csv(input_dir)


def write_csv(df: DataFrame, output_dir: str, compressed: bool = False) -> None:
    """Append `df` to `output_dir` as CSV files that round-trip through `read_csv`, whitespace included.

    With `compressed`, files are gzipped. Gzip isn't splittable, so the number of rows per file is capped.
    """
    options = CSV_DIALECT | {
        "header": True,
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    }
    if compressed:
        options |= {"compression": "gzip", "maxRecordsPerFile": _COMPRESSED_FILE_ROWS}
    df.write.mode("append").options(**options).csv(output_dir)
