"""Tests for the wavelet matrix against NumPy arrays, and for round-tripping a corpus through a token store."""

import tracemalloc
from itertools import accumulate

import numpy as np
import pytest
from pyspark.errors import AnalysisException

from shelfcast.llm.token_store import TokenStore
from shelfcast.llm.wavelet_matrix import WaveletMatrix
from tests.comparison import assert_rows
from tests.llm.corpora import edge_case_documents, random_words, with_clashing_columns

ROWS = [
    (n * 7 % 50, " ".join(random_words(n, 9 * n))) for n in range(50)
] + edge_case_documents()


@pytest.mark.parametrize("length", [0, 1, 63, 64, 511, 512, 513, 3000])
@pytest.mark.parametrize(
    "alphabet", [[0], [0, 1, 2], [5, 255, 256, 50256], [3, 2**20]], ids=str
)
def test_access_rank_and_select_match_numpy(length, alphabet):
    values = np.random.default_rng(length).choice(alphabet, length)
    matrix = WaveletMatrix.of(values)
    assert (
        matrix.decoded().tolist()
        == matrix.access(np.arange(length)).tolist()
        == values.tolist()
    )
    for value in [*alphabet, 4, -1, 2**31]:
        positions = np.flatnonzero(values == value)
        assert (
            matrix.select(value, np.arange(matrix.rank(value, length))).tolist()
            == positions.tolist()
        )
        assert matrix.rank(value, length // 2) == (positions < length // 2).sum()


@pytest.mark.parametrize("length", [2**16 - 1, 2**16, 2**16 + 1, 200_003])
def test_bit_planes_of_long_sequence_match_stable_sort_reference(length):
    values = np.random.default_rng(length).zipf(1.2, length) % 50257
    values[: length // 2] = 50256
    matrix = WaveletMatrix.of(values)
    reordered = values
    for shift, plane in zip(range(15, -1, -1), matrix.planes, strict=True):
        bits = reordered >> shift & 1
        assert np.array_equal(plane.unpacked(), bits)
        reordered = reordered[bits.argsort(stable=True)]
    assert np.array_equal(matrix.decoded(), values)


def test_round_trip_does_not_allocate_full_index_array():
    values = np.random.default_rng(0).integers(0, 50257, 2**21)
    tracemalloc.start()
    try:
        decoded = WaveletMatrix.of(values).decoded()
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert np.array_equal(decoded, values)
    assert peak_bytes < 9 * len(values)


@pytest.fixture(scope="module")
def store(documents, byte_tokenizer, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tokens") / "store")
    conf = documents([]).sparkSession.conf
    conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    token_store = TokenStore.write(
        with_clashing_columns(documents(ROWS)), path, byte_tokenizer, shard_tokens=4000
    )
    conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    return token_store


@pytest.fixture(scope="module")
def in_order(byte_tokenizer, plain_ids):
    """Return (doc ID, start offset, token IDs) for each document in the expected storage order."""
    rows = sorted(ROWS, key=lambda row: [(value is not None, value) for value in row])
    ids = [[*plain_ids(byte_tokenizer, text), 0] for _, text in rows]
    return list(
        zip(
            [doc_id for doc_id, _ in rows],
            accumulate(map(len, ids), initial=0),
            ids,
            strict=False,
        )
    )


def test_documents_round_trip_in_doc_id_order(spark, store, in_order):
    expected = [
        (doc_id, start, len(ids), np.array(ids, "<u4").tobytes())
        for doc_id, start, ids in in_order
    ]
    assert (
        TokenStore(spark, store.folder).documents().orderBy("start").collect()
        == expected
    )


def test_writes_one_file_per_shard(spark, store):
    shards_df = spark.read.parquet(store.folder)
    assert (
        shards_df.count()
        == len(shards_df.inputFiles())
        > shards_df.select("part").distinct().count()
        > 1
    )


def test_reads_counts_and_locates_tokens_without_decoding(store, in_order):
    tokens = [token for _, _, ids in in_order for token in ids]
    assert_rows(
        store.tokens_between(3000, 12_000), list(enumerate(tokens))[3000:12_000]
    )
    assert_rows(
        store.counts([0, 262, 262, 70_000]),
        [(token, tokens.count(token)) for token in (0, 262, 70_000)],
    )
    positions = [
        (start + i, doc_id, i)
        for doc_id, start, ids in in_order
        for i in range(len(ids))
        if ids[i] == 262
    ]
    assert_rows(store.occurrences(262), positions)


def test_write_fails_if_store_exists(documents, byte_tokenizer, store):
    with pytest.raises(AnalysisException, match="already exists"):
        TokenStore.write(documents([]), store.folder, byte_tokenizer)


def test_empty_input_writes_empty_store(documents, byte_tokenizer, tmp_path):
    assert (
        TokenStore.write(documents([]), str(tmp_path / "store"), byte_tokenizer)
        .documents()
        .collect()
        == []
    )
