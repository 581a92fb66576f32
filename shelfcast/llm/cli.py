"""Run one corpus operator on a Parquet table, and write its result to a new folder."""

from __future__ import annotations

from argparse import ArgumentParser, Namespace
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, octet_length

from shelfcast.llm.columns import unique_column_name
from shelfcast.llm.decontamination import Decontamination, drop_contaminated
from shelfcast.llm.jaccard_join import JaccardJoin, drop_near_duplicates
from shelfcast.llm.packing import (
    SEQUENCE_LENGTH,
    assemble_sequences,
    split_into_pieces,
    pack_pieces,
)
from shelfcast.llm.repetition import drop_low_quality
from shelfcast.llm.secret_scan import fit_tagger_for, mask_secrets
from shelfcast.llm.sharding import assign_shards, write_shards
from shelfcast.llm.substring_dedup import MIN_SPAN_WORDS, remove_repeated_spans
from shelfcast.llm.token_rollups import (
    TokenRollup,
    count_tokens,
    delete_deltas,
    insert_deltas,
)
from shelfcast.llm.token_store import TokenStore
from shelfcast.llm.tokenizing import SharedTokenizer
from shelfcast.llm.url_filter import UrlClassifier, classify_urls
from shelfcast.session import build_session


def _tokenizer(df: DataFrame, options: Namespace) -> SharedTokenizer:
    return SharedTokenizer.load(df.sparkSession, options.tokenizer, folder=".")


def quality(docs: DataFrame, options: Namespace) -> DataFrame:
    """Drop documents that are too short, repetitive or symbol-heavy."""
    return drop_low_quality(docs)


def dedup(docs: DataFrame, options: Namespace) -> DataFrame:
    """Keep one document from each cluster of exact and near duplicates."""
    return drop_near_duplicates(docs, JaccardJoin(percent=options.percent))


def spans(docs: DataFrame, options: Namespace) -> DataFrame:
    """Remove long word spans that are repeated in the corpus."""
    return (
        remove_repeated_spans(docs, options.min_words)
        .withColumn("text", col("kept_text"))
        .drop("kept_text")
    )


def decontaminate(docs: DataFrame, options: Namespace) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    benchmark = docs.sparkSession.read.parquet(options.benchmark)
    return drop_contaminated(docs, benchmark, Decontamination(options.edit_percent))


def secrets(docs: DataFrame, options: Namespace) -> DataFrame:
    """Mask passwords, keys and tokens."""
    return mask_secrets(docs, fit_tagger_for(docs))


def urls(pages: DataFrame, options: Namespace) -> DataFrame:
    """Allow or block each page using a URL classifier."""
    return classify_urls(
        pages, UrlClassifier.fit(pages.sparkSession.read.parquet(options.labelled))
    )


def count(docs: DataFrame, options: Namespace) -> None:
    """Add or subtract the documents' token counts in the output folder's rollup, and print the totals."""
    rollup = TokenRollup(docs.sparkSession, options.output)
    counts = count_tokens(docs, _tokenizer(docs, options))
    rollup.commit(
        delete_deltas(counts) if options.delete else insert_deltas(counts),
        options.batch,
    )
    rollup.totals().orderBy(desc("n_tokens")).show(truncate=False)


def shard(docs: DataFrame, options: Namespace) -> None:
    """Write the documents, ordered by id, as shards of roughly equal byte size."""
    size_col = unique_column_name(docs, "_size")
    sized_docs = docs.withColumn(size_col, octet_length("text"))
    write_shards(
        assign_shards(sized_docs, options.shards, "doc_id", size_col).drop(size_col),
        options.output,
    )


def pack(docs: DataFrame, options: Namespace) -> DataFrame:
    """Tokenize the documents and pack them into training sequences."""
    pieces = split_into_pieces(
        docs, _tokenizer(docs, options), options.length, options.end_id
    )
    return assemble_sequences(pack_pieces(pieces, options.length))


def store(docs: DataFrame, options: Namespace) -> None:
    """Tokenize the documents into a store that can be read, counted and searched."""
    TokenStore.write(docs, options.output, _tokenizer(docs, options), options.end_id)


_OPTIONS = {
    "input": {"help": "Parquet table with doc_id and text, or with url"},
    "output": {"help": "folder for the result"},
    "--percent": {
        "type": int,
        "default": JaccardJoin.percent,
        "help": "least similarity of copies (%(default)s)",
    },
    "--min-words": {
        "type": int,
        "default": MIN_SPAN_WORDS,
        "help": "shortest span that is cut (%(default)s)",
    },
    "--benchmark": {"required": True, "help": "Parquet table with item_id and text"},
    "--edit-percent": {
        "type": int,
        "default": Decontamination.edit_percent,
        "help": "of words (%(default)s)",
    },
    "--labelled": {"required": True, "help": "Parquet table with url and blocked"},
    "--tokenizer": {"required": True, "help": "JSON file of the tokenizers library"},
    "--end-id": {
        "type": int,
        "default": 0,
        "help": "token that ends each document (%(default)s)",
    },
    "--length": {
        "type": int,
        "default": SEQUENCE_LENGTH,
        "help": "tokens in a sequence (%(default)s)",
    },
    "--batch": {
        "required": True,
        "help": "name of this change; a name that was used before changes nothing",
    },
    "--delete": {"action": "store_true", "help": "the documents have left the corpus"},
    "--shards": {"type": int, "required": True, "help": "how many"},
}
_COMMANDS = {
    quality: [],
    dedup: ["--percent"],
    spans: ["--min-words"],
    decontaminate: ["--benchmark", "--edit-percent"],
    secrets: [],
    urls: ["--labelled"],
    count: ["--tokenizer", "--batch", "--delete"],
    shard: ["--shards"],
    pack: ["--tokenizer", "--end-id", "--length"],
    store: ["--tokenizer", "--end-id"],
}


def parse_arguments(arguments: Sequence[str] | None = None) -> Namespace:
    """Parse the command-line arguments, storing the subcommand's handler as `command`."""
    parser = ArgumentParser(prog="python -m shelfcast.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command, option_names in _COMMANDS.items():
        subparser = subparsers.add_parser(
            command.__name__, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for name in ["input", "output", *option_names]:
            subparser.add_argument(name, **_OPTIONS[name])
    return parser.parse_args(arguments)


def run_command(spark: SparkSession, options: Namespace) -> None:
    """Run a parsed command and write its result, unless the command writes its own output."""
    result = options.command(spark.read.parquet(options.input), options)
    if result is not None:
        result.write.parquet(options.output)


def main(arguments: Sequence[str] | None = None) -> None:
    """Run one command in its own Spark session."""
    options = parse_arguments(arguments)
    with build_session(f"shelfcast corpus {options.command.__name__}") as spark:
        run_command(spark, options)
