"""Detect benchmark contamination in documents with size-partitioned MinHash containment search.

A short item and a long document have a tiny Jaccard similarity even if one contains the other,
so no single MinHash configuration suits all sizes. As in Zhu et al., "LSH Ensemble", items are
partitioned by size and each partition is tuned separately. Documents are sketched in windows as
long as a partition's smallest items, which makes recall independent of document length.

An item of q shingles shares at least t * q with a document that meets the containment threshold t.
Under one permutation, each shared shingle is the minimum of both the item and its window of w
shingles with probability at least 1 / (q + w - 1), regardless of its position in the document.
Each partition uses enough permutations to bring the probability of no collision below `miss_rate`.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    lit,
    make_valid_utf8,
    octet_length,
    pmod,
    xxhash64,
)

from meterhouse.llm.documents import restore_original_columns, to_working_rows
from meterhouse.llm.groups import store
from meterhouse.llm.words import (
    Ragged,
    find_sorted,
    hash_words,
    list_array,
    map_chunks,
    minhash_multipliers,
    concat_ranges,
    shingles,
)

CONTAMINATION_MATCHES_SCHEMA = "array<struct<item_id: bigint, containment: double>>"

# Estimated index overhead per item, excluding its text.
_ITEM_BYTES = 512


@dataclass(frozen=True)
class ContaminationConfig:
    """Match criteria and search settings for contamination detection.

    The benchmark is indexed in blocks of about `block_bytes`, which bounds the broadcast size.
    Each block requires one scan of the documents.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    miss_rate: float = 1e-6
    block_bytes: int = 16 * 2**20


class _SizePartition:
    """MinHash index of the items whose shingle count is in `[window, 2 * window)`."""

    def __init__(
        self,
        item_indices: np.ndarray,
        sets: Ragged,
        window: int,
        search: ContaminationConfig,
    ):
        collision_prob = np.min(
            search.threshold * sets.counts / (sets.counts + window - 1)
        )
        num_perm = (
            math.log(search.miss_rate) / math.log1p(-collision_prob)
            if collision_prob < 1
            else 1
        )
        self.window = window
        self.multipliers = minhash_multipliers(math.ceil(num_perm))
        minhashes = [
            np.minimum.reduceat(sets.values * m, sets.starts) for m in self.multipliers
        ]
        order = np.argsort(np.concatenate(minhashes))
        self.minima = np.concatenate(minhashes)[order]
        self.items = np.tile(item_indices, len(minhashes))[order]
        # A bitmap keyed on the hashes' low bits rejects nearly all windows without a binary search.
        self.occupied = np.zeros(16 << len(order).bit_length(), bool)
        self.occupied[self._slots(self.minima)] = True

    def _slots(self, minhashes: np.ndarray) -> np.ndarray:
        return minhashes.view(np.int64) & (len(self.occupied) - 1)

    def collisions(self, texts: Ragged) -> set[tuple[int, int]]:
        """Return (text, item) index pairs where a text window shares a MinHash with the item."""
        window_counts = -(-texts.counts // self.window)
        text_indices = np.repeat(np.arange(len(window_counts)), window_counts)
        starts = texts.starts[text_indices] + self.window * concat_ranges(
            np.zeros_like(window_counts), window_counts
        )
        candidates = set()
        for multiplier in self.multipliers:
            minhashes = np.minimum.reduceat(texts.values * multiplier, starts)
            hits = np.flatnonzero(self.occupied[self._slots(minhashes)])
            match_starts = np.searchsorted(self.minima, minhashes[hits])
            match_counts = (
                np.searchsorted(self.minima, minhashes[hits], "right") - match_starts
            )
            items = self.items[concat_ranges(match_starts, match_counts)]
            candidates.update(
                zip(
                    np.repeat(text_indices[hits], match_counts).tolist(), items.tolist()
                )
            )
        return candidates


class _BenchmarkIndex:
    """Index of one benchmark block, holding its size partitions and each item's shingle set."""

    def __init__(self, items: pa.Table, search: ContaminationConfig):
        self.search = search
        self.item_ids = items["item_id"].combine_chunks()
        self.sets = [
            np.unique(s) for s in self._shingles(items["text"].combine_chunks()).split()
        ]
        sizes = np.array([len(shingle_set) for shingle_set in self.sets], np.int64)
        self.partitions = []
        for power in range(int(sizes.max(initial=0)).bit_length()):
            item_indices = np.flatnonzero(sizes >> power == 1)
            if len(item_indices):
                sets = Ragged(
                    np.concatenate([self.sets[i] for i in item_indices]),
                    sizes[item_indices],
                )
                self.partitions.append(
                    _SizePartition(item_indices, sets, 2**power, search)
                )

    def _shingles(self, texts: pa.Array) -> Ragged:
        return shingles(hash_words(texts), self.search.shingle_words)

    def leaks(self, texts: pa.Array) -> pa.Array:
        """Return each text's candidate items whose exact containment meets the threshold."""
        text_shingles = self._shingles(texts)
        candidates = set().union(
            *(partition.collisions(text_shingles) for partition in self.partitions)
        )
        sequences = text_shingles.split()
        sorted_shingles = {t: np.sort(sequences[t]) for t in {t for t, _ in candidates}}
        pairs = np.array(sorted(candidates), np.int64).reshape(-1, 2)
        containment = np.array(
            [
                np.mean(find_sorted(sorted_shingles[t], self.sets[i]) >= 0)
                for t, i in pairs
            ]
        )
        is_match = containment >= self.search.threshold
        matches = pa.StructArray.from_arrays(
            [self.item_ids.take(pairs[is_match, 1]), pa.array(containment[is_match])],
            ["item_id", "containment"],
        )
        return list_array(
            matches, np.bincount(pairs[is_match, 0], minlength=len(texts))
        )


def _match_benchmark_block(block: DataFrame, search: ContaminationConfig) -> Column:
    """Match `text` against `block`. The index is in the UDF closure, which Spark broadcasts if large."""
    index = _BenchmarkIndex(block.toArrow(), search)

    @arrow_udf(CONTAMINATION_MATCHES_SCHEMA)
    def find_matches(texts: pa.Array) -> pa.Array:
        return map_chunks(index.leaks, texts)

    return find_matches("text")


def _with_contamination_matches(
    docs: DataFrame, benchmark: DataFrame, search: ContaminationConfig
) -> DataFrame:
    """Return working rows with matches in `leaks`. A single-block benchmark needs no shuffle."""
    text = make_valid_utf8(col("text").cast("string")).alias("text")
    items = (
        benchmark.select(col("item_id").cast("long"), text)
        .where("text <> ''")
        .distinct()
    )
    total_bytes = items.agg(F.sum(octet_length("text") + _ITEM_BYTES)).first()[0] or 1
    num_blocks = math.ceil(total_bytes / search.block_bytes)
    block_id = pmod(xxhash64("item_id", "text"), lit(num_blocks))

    rows = to_working_rows(docs)
    result = rows.withColumn(
        "leaks", _match_benchmark_block(items.where(block_id == 0), search)
    )
    for block in range(1, num_blocks):
        match = explode(
            _match_benchmark_block(items.where(block_id == block), search)
        ).alias("leak")
        block_matches = (
            rows.select("doc_key", match)
            .groupBy("doc_key")
            .agg(collect_set("leak").alias("more"))
        )
        result = result.join(store(block_matches, "leaks"), "doc_key", "left")
        merged_matches = coalesce(concat("leaks", "more"), "leaks")
        result = result.withColumn("leaks", merged_matches).drop("more")
    return result


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    search: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Return `doc_id`, `contaminated`, `n_items`, `item_ids` and `max_containment` for every row.

    An item of `benchmark` (`item_id`, `text`) matches a document that contains at least the
    threshold fraction of its distinct word shingles, ignoring case and punctuation. A text shorter
    than a shingle matches only a text with the same words; null and wordless texts match nothing.
    A clean document has no items and a containment of 0. Duplicate items count once, a null item
    id is listed as null, and duplicate rows get the same result. Long texts are searched in
    full, other columns are ignored, and an empty benchmark leaves every document clean.
    """
    return _with_contamination_matches(docs, benchmark, search).selectExpr(
        "doc_id",
        "size(leaks) > 0 AS contaminated",
        "CAST(size(leaks) AS BIGINT) AS n_items",
        "array_sort(leaks.item_id) AS item_ids",
        "coalesce(array_max(leaks.containment), 0D) AS max_containment",
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    search: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Drop the rows that `find_contamination` flags, preserving all input columns."""
    return restore_original_columns(
        _with_contamination_matches(docs, benchmark, search).where("size(leaks) = 0"),
        docs,
    )
