"""An exact self-join of documents on the Jaccard similarity of their word shingles, in size-banded tiles.

1. Exact deduplication: documents with identical shingle sets are reduced to one representative.
2. Prefix filtering: under any fixed shingle order, two similar sets must share a shingle in their prefixes;
   frequent shingles are ordered last. Sets that share a prefix shingle form a *group*, identified by their
   minimum text hash, so that two near duplicates are grouped only once despite sharing many shingles.
3. Length filtering: a group is partitioned into *bands* by set size, such that similar sets must be in the same
   or adjacent bands. Each band is split into *blocks* of bounded size. A *tile* is a pair of blocks, and is
   processed by one task.
4. Signature filtering and verification: tiles first receive only bitmap signatures, whose bit counts give an
   upper bound on each overlap. The sorted shingle arrays, about twenty times as large, are sent and intersected
   only for sets that still have a candidate not covered by an earlier group. A tile always returns one row per
   set, never one per pair.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    count_if,
    desc,
    explode,
    floor,
    greatest,
    inline,
    isnotnull,
    isnull,
    least,
    lit,
    log,
    nullif,
    pmod,
    row_number,
    sequence,
    shiftleft,
    shiftright,
    struct,
    when,
    xxhash64,
    zeroifnull,
)
from xxhash import xxh3_128_digest

from shelfcast.llm.columns import (
    NO_ID,
    join_by_row_key,
    row_key,
    prefilter_by_row_key,
    unique_column_name,
)
from shelfcast.llm.components import find_component_roots
from shelfcast.llm.shingles import ShingleSets, Signatures, are_similar
from shelfcast.llm.tasks import list_array, map_groups, struct_array, text_udf
from shelfcast.llm.words import ranges
from shelfcast.operators.joins import broadcast_if_small
from shelfcast.session import stored, stored_result

_KEY_TYPE = "struct<doc: bigint, version: bigint>"
_PROFILE_SCHEMA = "n_shingles bigint, digest binary, signature binary, recurring array<struct<shingle: bigint, holders: bigint>>"
_TILE_KEYS = ["group", "low", "high"]
_SLOT_SCHEMA = f"group bigint, low bigint, high bigint, seat int, key {_KEY_TYPE}, copies bigint, candidates binary"
_LINK_SCHEMA = f"a {_KEY_TYPE}, b {_KEY_TYPE}, n_links bigint"
_INITIAL_PROBES = 4
_ADJACENT_BAND_OFFSETS = {"below": -1, "level": 0, "above": 1}


@dataclass(frozen=True)
class JaccardJoin:
    """Settings for the Jaccard similarity self-join.

    Documents are linked if their sets of `shingle_words`-word shingles are at least `percent` (1 to 100) similar.

    The other settings affect only performance: at most `frequent_shingles` shingles are broadcast, at 16 bytes
    each, and a block holds about `block_sets` sets or `block_shingles` shingles, whichever limit is reached first.
    """

    shingle_words: int = 5
    percent: int = 80
    frequent_shingles: int = 2**17
    block_sets: int = 256
    block_shingles: int = 2**19

    def __post_init__(self) -> None:
        if not 1 <= self.percent <= 100:
            raise ValueError(f"percent must be from 1 to 100, not {self.percent}")

    @property
    def band_ratio(self) -> float:
        """The set size ratio between adjacent bands, slightly above the maximum ratio between similar sets."""
        return 100 / self.percent + 0.001


def _compute_profiles(join: JaccardJoin, texts: pa.Array) -> pa.StructArray:
    """Compute the size, digest and signature of each text's shingle set.

    Shingles that occur in at least three texts of the batch are listed as `recurring` for the first of those texts.
    """
    sets = ShingleSets.of(texts, join.shingle_words)
    codes = pa.array(sets.hashes).dictionary_encode().indices.to_numpy()
    first_indices = np.flatnonzero(np.diff(np.maximum.accumulate(codes), prepend=-1))
    doc_freqs = np.bincount(codes)
    recurring_indices = first_indices[doc_freqs > 2]
    recurring = struct_array(
        shingle=sets.hashes[recurring_indices], holders=doc_freqs[doc_freqs > 2]
    )
    return struct_array(
        n_shingles=sets.sizes,
        digest=pa.array(map(xxh3_128_digest, sets.packed()), pa.binary()),
        signature=sets.signatures(),
        recurring=list_array(recurring, sets.rows[recurring_indices], len(texts)),
    )


def _find_frequent_shingles(profiles: DataFrame, join: JaccardJoin) -> pa.Table:
    """Return the most frequent shingles and their group ids, in ascending order of frequency."""
    return (
        profiles.select("key", inline("recurring"))
        .groupBy("shingle")
        .agg(F.sum("holders").alias("holders"), F.min("key.version").alias("group"))
        .orderBy(desc("holders"), "shingle")
        .limit(join.frequent_shingles)
        .toArrow()
        .sort_by("holders")
        .drop_columns("holders")
    )


def _extract_prefix_shingles(
    join: JaccardJoin, frequent: Broadcast, texts: pa.Array
) -> pa.StructArray:
    """Return each set's prefix, which any similar set must overlap, as `rare` shingles and the `groups` of the rest."""
    sets = ShingleSets.of(texts, join.shingle_words)
    frequent_table = frequent.value
    rows = sets.rows
    ranks = pc.index_in(sets.hashes, frequent_table["shingle"]).fill_null(-1).to_numpy()
    order = np.argsort(rows * (len(frequent_table) + 1) + ranks, kind="stable")
    prefix = order[
        ranges(
            sets.bounds[:-1],
            sets.sizes * (100 - join.percent) // 100 + (sets.sizes > 0),
        )
    ]
    rare = prefix[ranks[prefix] < 0]
    common = prefix[ranks[prefix] >= 0]
    return struct_array(
        rare=list_array(sets.hashes[rare], rows[rare], len(texts)),
        groups=list_array(
            frequent_table["group"].to_numpy()[ranks[common]], rows[common], len(texts)
        ),
    )


def _assign_groups(
    texts: DataFrame, profiles: DataFrame, join: JaccardJoin
) -> DataFrame:
    """Return the `groups` of each text hash (`version`) that has any, at most one per prefix shingle.

    Frequent shingles skip the shuffle and ids are not used, so there is no key skew even if most ids are null or equal.
    """
    frequent = texts.sparkSession.sparkContext.broadcast(
        _find_frequent_shingles(profiles, join)
    )
    prefix_udf = text_udf(
        partial(_extract_prefix_shingles, join, frequent),
        "rare array<bigint>, groups array<bigint>",
    )
    prefixes = stored(
        texts.select("key.version", prefix_udf("text").alias("leading")).select(
            "version", "leading.*"
        )
    )
    frequent.destroy()
    min_version, max_version = (
        agg_fn("version").over(Window.partitionBy("shingle"))
        for agg_fn in (F.min, F.max)
    )
    rare_groups = (
        prefixes.select("version", explode("rare").alias("shingle"))
        .select("version", min_version.alias("group"), max_version.alias("last"))
        .filter(col("group") != col("last"))
        .drop("last")
    )
    frequent_groups = prefixes.select(
        "version", explode(array_distinct("groups")).alias("group")
    )
    return (
        rare_groups.union(frequent_groups)
        .groupBy("version")
        .agg(collect_set("group").alias("groups"))
    )


def _build_cells(members: DataFrame, join: JaccardJoin) -> DataFrame:
    """Return each (`group`, `band`) that has pairs to compare, with block counts for it and its adjacent bands.

    The first `n_open` of a band's `n_blocks` are *open*: they hold the sets that aren't marked `settled`.
    """
    block_capacity = ceil(
        join.block_shingles / F.pow(lit(join.band_ratio), col("band") + 1)
    )
    n_open, n_settled = (
        ceil(count_if(condition) / least(block_capacity, lit(join.block_sets)))
        for condition in (~col("settled"), col("settled"))
    )
    block_counts = struct(
        n_open.alias("n_open"), (n_open + n_settled).alias("n_blocks")
    )
    window = Window.partitionBy("group").orderBy("band")
    band_cols = {
        name: F.max("blocks").over(window.rangeBetween(offset, offset))
        for name, offset in _ADJACENT_BAND_OFFSETS.items()
    }
    band_counts = members.groupBy("group", "band").agg(
        count("*").alias("count"), block_counts.alias("blocks")
    )
    has_pairs = (col("count") > 1) | coalesce("below", "above").isNotNull()
    return stored(band_counts.withColumns(band_cols).filter(has_pairs).drop("blocks"))


def _assign_tiles(
    members: DataFrame, cells: DataFrame, profiles: DataFrame, pivots_only: bool = False
) -> DataFrame:
    """Replicate each set to every tile (`group`, `low`, `high`) that includes its `block`.

    Each open block is paired with all blocks in the same and adjacent bands; with `pivots_only`, only the first
    block of each band is. Pairs within such a block are compared in its tile with the first block of the next
    band, or in a separate tile if there is no next band.
    """
    cells_by_set = (
        members.join(cells, ["group", "band"])
        .groupBy("key", "copies", "band")
        .agg(
            collect_list(
                struct("group", "settled", "count", *_ADJACENT_BAND_OFFSETS)
            ).alias("places")
        )
    )
    salt = xxhash64("key")
    n_open = col("level.n_open")
    n_blocks = col("level.n_blocks")
    block_index = when(
        col("settled"), n_open + pmod(salt, n_blocks - n_open)
    ).otherwise(pmod(salt, n_open))

    def encode_block_id(offset: int, index: Column) -> Column:
        return shiftleft(col("band") + offset, 32) + index

    def n_probe_blocks(band: str) -> Column:
        return lit(1) if pivots_only else col(band)["n_open"]

    def get_paired_blocks(band: str, offset: int) -> Column:
        n_paired = when(
            block_index < n_probe_blocks("level"), col(band)["n_blocks"]
        ).otherwise(n_probe_blocks(band))
        block_ids = sequence(
            encode_block_id(offset, lit(0)), encode_block_id(offset, n_paired - 1)
        )
        return when(isnotnull(band) & (n_paired > 0), block_ids).otherwise(array())

    needs_own_tile = isnull("above") & (col("count") > 1)
    is_self_join_tile = (col("high") == col("low")) | (
        col("high") == shiftleft(shiftright("low", 32) + 1, 32)
    )
    return (
        _deduplicate_by_key(
            profiles.select("key", "n_shingles", "signature").join(cells_by_set, "key"),
            col("key"),
        )
        .select("*", inline("places"))
        .withColumn("block", encode_block_id(0, block_index))
        .withColumn(
            "other",
            explode(
                concat(
                    *[
                        get_paired_blocks(name, offset)
                        for name, offset in _ADJACENT_BAND_OFFSETS.items()
                    ]
                )
            ),
        )
        .filter((col("other") != col("block")) | needs_own_tile)
        .withColumns(
            {"low": least("block", "other"), "high": greatest("block", "other")}
        )
        .withColumn("meets_own_block", is_self_join_tile & (col("block") == col("low")))
        .select(
            *_TILE_KEYS,
            "block",
            "meets_own_block",
            "key",
            "copies",
            "n_shingles",
            "signature",
        )
    )


def _deduplicate_by_key(rows: DataFrame, key: Column) -> DataFrame:
    row_number_col = unique_column_name(rows, "_copy")
    numbered = rows.withColumn(
        row_number_col, row_number().over(Window.partitionBy(key).orderBy(key))
    )
    return numbered.filter(col(row_number_col) == 1).drop(row_number_col)


def _assign_slots(members: list[dict], is_candidate: np.ndarray) -> Iterator[dict]:
    """Yield each set in a candidate pair with its slot index (`seat`) and a bitmap of its candidates in lower slots."""
    for slot in np.flatnonzero(
        is_candidate.any(axis=0) | is_candidate.any(axis=1)
    ).tolist():
        yield members[slot] | {
            "seat": slot,
            "candidates": np.packbits(is_candidate[slot, :slot]).tobytes(),
        }


def _candidates(member: dict, slots: np.ndarray) -> np.ndarray:
    """Decode a candidate bitmap from `_assign_slots` into indices into the tile's sorted `slots`."""
    return np.searchsorted(
        slots,
        np.flatnonzero(np.unpackbits(np.frombuffer(member["candidates"], np.uint8))),
    )


def _filter_tile_by_signature(percent: int, members: list[dict]) -> Iterator[dict]:
    """Prune pairs whose signatures rule out a match, and assign slots to the remaining sets."""
    members.sort(key=lambda member: tuple(member["key"].values()))
    signatures = Signatures(
        *([member[name] for member in members] for name in ("signature", "n_shingles"))
    )
    blocks, is_self_join = (
        np.array([member[name] for member in members])
        for name in ("block", "meets_own_block")
    )
    is_candidate = np.tril((blocks[:, None] != blocks) | is_self_join, k=-1)
    for i in np.flatnonzero(is_candidate.any(axis=1)):
        candidates = np.flatnonzero(is_candidate[i])
        is_candidate[i, candidates] = signatures.may_be_similar(i, candidates, percent)
    return _assign_slots(members, is_candidate)


def _deduplicate_tile_candidates(members: list[dict]) -> Iterator[dict]:
    """Drop candidate pairs that share one of their `earlier_groups`, then reassign slots."""
    members.sort(key=itemgetter("seat"))
    slots = np.array([member["seat"] for member in members])
    indices_by_group = defaultdict(list)
    is_candidate = np.zeros((len(members), len(members)), bool)
    for i, member in enumerate(members):
        is_candidate[i, _candidates(member, slots)] = True
        for group in member["earlier_groups"]:
            indices_by_group[group].append(i)
    for member_indices in {
        tuple(indices) for indices in indices_by_group.values() if len(indices) > 1
    }:
        is_candidate[np.ix_(member_indices, member_indices)] = False
    return _assign_slots(members, is_candidate)


def _build_candidate_slots(tiles: DataFrame, join: JaccardJoin) -> DataFrame:
    """Return the sets to intersect in each tile. A pair that shares several groups is compared only in the first.

    Similar sets pass the signature filter wherever they are paired, so only groups in which a set passed are tracked.
    """
    filtered = (
        map_groups(
            tiles,
            _TILE_KEYS,
            partial(_filter_tile_by_signature, join.percent),
            _SLOT_SCHEMA,
        )
        .withColumn("groups", collect_set("group").over(Window.partitionBy("key")))
        .withColumn(
            "earlier_groups", F.filter("groups", lambda group: group < col("group"))
        )
    )
    return map_groups(
        filtered.drop("groups"), _TILE_KEYS, _deduplicate_tile_candidates, _SLOT_SCHEMA
    )


def _with_shingles(slots: DataFrame, docs: DataFrame, join: JaccardJoin) -> DataFrame:
    """Add the sorted shingle array to each slot, computing it only once per set."""
    slots_by_set = slots.groupBy("key").agg(
        collect_list(struct(*slots.drop("key").columns)).alias("seats")
    )
    shingles_udf = text_udf(
        lambda batch: ShingleSets.of(batch, join.shingle_words).packed(), "binary"
    )
    texts = prefilter_by_row_key(docs, slots)[0].select(row_key().alias("key"), "text")
    candidate_texts = _deduplicate_by_key(texts, col("key")).join(slots_by_set, "key")
    return candidate_texts.withColumn("shingles", shingles_udf("text")).select(
        "key", "shingles", inline("seats")
    )


def _link_tile(percent: int, every_link: bool, members: list[dict]) -> Iterator[dict]:
    """Verify a tile's candidates, yielding each linked set with its local component root and linked document count.

    Unless `every_link` is set, pairs already known to be in the same component are skipped.
    """
    members.sort(key=itemgetter("seat"))
    sets = [np.frombuffer(member["shingles"], np.int64) for member in members]
    slots, copies = (
        np.array([member[name] for member in members]) for name in ("seat", "copies")
    )
    n_links = np.zeros_like(copies)
    roots = np.arange(len(members))
    for i, member in enumerate(members):
        candidates = _candidates(member, slots)
        for batch in (
            [candidates] if every_link else np.split(candidates, [_INITIAL_PROBES])
        ):
            to_verify = batch if every_link else batch[roots[batch] != roots[i]]
            if len(to_verify):
                linked = to_verify[
                    are_similar(sets[i], [sets[j] for j in to_verify.tolist()], percent)
                ]
                n_links[i] += copies[linked].sum()
                n_links[linked] += copies[i]
                merge_mask = np.zeros(len(members), bool)
                merge_mask[roots[linked]] = merge_mask[roots[i]] = True
                roots[merge_mask[roots]] = merge_mask.argmax()
    for i in np.flatnonzero(n_links):
        yield {
            "a": members[i]["key"],
            "b": members[roots[i]]["key"],
            "n_links": n_links[i],
        }


def _links(
    tiles: DataFrame, docs: DataFrame, join: JaccardJoin, every_link: bool
) -> DataFrame:
    """Return per-tile edges from each linked set `a` to its component root `b`, with the `n_links` of `a`."""
    slots = _build_candidate_slots(tiles, join)
    link_tile = partial(_link_tile, join.percent, every_link)
    return stored_result(
        lambda: map_groups(
            _with_shingles(stored(slots), docs, join),
            _TILE_KEYS,
            link_tile,
            _LINK_SCHEMA,
        )
    )


def _build_group_members(
    sets: DataFrame, groups: DataFrame, join: JaccardJoin
) -> DataFrame:
    """Return one row per set and group, with the set's size band."""
    return sets.join(groups, col("node.version") == col("version")).select(
        col("node").alias("key"),
        "copies",
        floor(log("n_shingles") / math.log(join.band_ratio)).alias("band"),
        explode("groups").alias("group"),
    )


@dataclass(frozen=True)
class _Corpus:
    """Intermediate tables: document `profiles`, distinct `sets` identified by minimum key, and group `members`."""

    docs: DataFrame
    join: JaccardJoin
    profiles: DataFrame
    sets: DataFrame
    members: DataFrame

    @classmethod
    def of(cls, docs: DataFrame, join: JaccardJoin) -> _Corpus:
        texts = docs.select(row_key().alias("key"), "text")
        profiled = texts.select(
            "key",
            text_udf(partial(_compute_profiles, join), _PROFILE_SCHEMA)("text").alias(
                "profile"
            ),
        )
        profiles = stored(profiled.select("key", "profile.*"))
        sets = stored(
            profiles.filter(col("n_shingles") > 0)
            .groupBy("digest", "n_shingles")
            .agg(F.min("key").alias("node"), count("*").alias("copies"))
        )
        members = stored_result(
            lambda: _build_group_members(
                sets, _assign_groups(texts, profiles, join), join
            )
        )
        return cls(
            docs, join, profiles, sets, members.withColumn("settled", lit(False))
        )

    def all_links(self) -> DataFrame:
        """Compute `_links` for all tiles, verifying every candidate pair."""
        tiles = _assign_tiles(
            self.members, _build_cells(self.members, self.join), self.profiles
        )
        return _links(tiles, self.docs, self.join, every_link=True)

    def roots(self) -> DataFrame:
        """Find the connected components of `all_links`, skipping most comparisons in large near-duplicate groups.

        The first pass compares all sets against one pivot block per band. In groups with a multi-block band, the
        sets in the largest component are then marked `settled` and need not be compared with each other. The
        second pass compares only the remaining sets against the whole group.
        """
        cells = _build_cells(self.members, self.join)
        roots = find_component_roots(
            self._some_links(
                _assign_tiles(self.members, cells, self.profiles, pivots_only=True)
            )
        )
        multi_block_cells = cells.filter(col("level.n_blocks") > 1)
        if multi_block_cells.isEmpty():
            return roots
        members = stored(
            self.members.join(multi_block_cells, "group", "left_semi")
            .join(roots.withColumnRenamed("node", "key"), "key", "left")
            .withColumn("root", coalesce("root", "key"))
        )
        sizes = members.groupBy("group", "root").count()
        largest = stored(
            sizes.groupBy("group").agg(
                F.max(struct("count", "root"))["root"].alias("largest")
            )
        )
        profiles = self.profiles.join(members, "key", "left_semi")
        members = members.join(largest, "group").withColumn(
            "settled", col("root") == col("largest")
        )
        return find_component_roots(
            self._some_links(
                _assign_tiles(members, _build_cells(members, self.join), profiles)
            ).union(roots)
        )

    def by_row(self, results: DataFrame) -> DataFrame:
        """Join each row's profile to its set's `copies` and `results`; `root` defaults to the set's or row's key."""
        set_results = self.sets.join(results, "node", "left").drop("n_shingles")
        return self.profiles.join(set_results, "digest", "left").withColumn(
            "root", coalesce("root", "node", "key")
        )

    def surplus(self) -> DataFrame:
        """Return each `key` that has rows to drop, with `stays` indicating whether to keep one of its rows."""
        key_counts = (
            self.by_row(self.roots())
            .groupBy("key", (col("key") == col("root")).alias("stays"))
            .count()
        )
        return key_counts.filter(~col("stays") | (col("count") > 1)).drop("count")

    def _some_links(self, tiles: DataFrame) -> DataFrame:
        return _links(tiles, self.docs, self.join, every_link=False).select("a", "b")


def find_similar_documents(
    docs: DataFrame, join: JaccardJoin = JaccardJoin()
) -> DataFrame:
    """Cluster similar documents, returning `doc_id`, `n_shingles`, `component_id` and `n_links` for each one.

    `n_links` is the number of other documents similar to it, and `component_id` is the smallest id in its
    connected component, including its own. No similar pair is missed. Exact duplicates take linear time, but
    counting the links among n distinct, mutually similar texts takes n² comparisons.

    A text with too few words becomes a single shingle; a null text or one without words has no shingles or links.
    Every row counts as a document, so duplicate rows link to each other. Null ids sort last, so `component_id`
    is null only if the component has no other id. Other columns are ignored, and empty input gives empty output.
    """
    doc_id, component_id = (
        nullif(col(key)["doc"], lit(NO_ID)) for key in ("key", "root")
    )
    corpus = _Corpus.of(docs, join)
    links = corpus.all_links()
    link_counts = links.groupBy(col("a").alias("node")).agg(
        F.sum("n_links").alias("n_links")
    )
    return corpus.by_row(
        link_counts.join(find_component_roots(links.select("a", "b")), "node", "left")
    ).select(
        doc_id.alias("doc_id"),
        "n_shingles",
        component_id.alias("component_id"),
        (zeroifnull("n_links") + zeroifnull(col("copies") - 1)).alias("n_links"),
    )


def drop_near_duplicates(
    docs: DataFrame, join: JaccardJoin = JaccardJoin()
) -> DataFrame:
    """Keep the row with the smallest id in each `find_similar_documents` component, leaving all columns unchanged.

    Rows with the same id and text are deduplicated. Links are not counted, so a large near-duplicate group takes
    roughly linear time: only sets outside its largest component are compared against the whole group.
    """
    duplicate_keys = stored_result(lambda: _Corpus.of(docs, join).surplus())
    status_col, (candidates, unmatched) = unique_column_name(
        docs, "_verdict"
    ), prefilter_by_row_key(docs, duplicate_keys)
    flagged = join_by_row_key(
        candidates, broadcast_if_small(duplicate_keys), status_col
    )
    retained = flagged.filter(coalesce(col(status_col)["stays"], lit(True))).drop(
        status_col
    )
    return unmatched.union(_deduplicate_by_key(retained, row_key()))
