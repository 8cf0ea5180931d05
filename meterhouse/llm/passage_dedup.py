"""Deduplicate passages across documents using paragraph-level MinHash LSH.

1. Shuffle only the band keys at first, and filter out passages with no key collisions.
2. Collapse identical passages into one node, so exact duplicates need no comparisons.
3. Compare the paragraphs in each bucket by exact Jaccard similarity, in blocks of bounded size,
   and cluster the matches into connected components. Non-identical segments that share a bucket
   are matched on their identical windows.
4. Keep each component's passages in its first document and remove them from the others.
"""

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_sort,
    arrow_udf,
    bit_xor,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    explode,
    expr,
    first,
    greatest,
    isnotnull,
    least,
    lit,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    size,
    struct,
    when,
    xxhash64,
)

from meterhouse.llm.components import EDGE_SCHEMA, connected_components, with_component
from meterhouse.llm.documents import (
    DOC_KEY_SCHEMA,
    get_passthrough_column,
    to_working_rows,
)
from meterhouse.llm.groups import (
    aggregate_salted_groups,
    salted_join,
    join_aggregates,
    disable_broadcast,
    store,
    materialize_with_cleanup,
    with_salt,
    with_group_aggregates,
)
from meterhouse.llm.passages import Passages, PassageSearchConfig, find_similarity_edges
from meterhouse.llm.words import (
    chunk_slices,
    chunks,
    hash_words,
    list_array,
    shingles,
    word_spans,
)

Batches = Iterator[pa.RecordBatch]

# Minimum bytes counted per passage when sizing blocks, which also bounds the passages per block.
_MIN_LOAD = 4096

# Columns describing a duplicated span of a node, from word offset `skipped` up to `reach`.
_CLASS_COLUMNS = ["digest", "salts", "skipped", "reach", "class_id", "keeper"]

_REMOVAL_RESULT_SCHEMA = "text string, spans array<struct<start: bigint, end: bigint>>"
_REMOVAL_RESULT_TYPE = pa.struct(
    {
        "text": pa.string(),
        "spans": pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()})),
    }
)


def _drop_singleton_keys(batches: Batches) -> Batches:
    """Drop rows whose bucket occurs only once. The input must be sorted by bucket.

    The first and last rows of a batch are always kept, since a bucket may span batches.
    """
    for batch in batches:
        buckets = batch["bucket"].to_numpy()
        same_bucket = np.concatenate([[True], buckets[1:] == buckets[:-1], [True]])
        yield batch.drop_columns("bucket").filter(same_bucket[:-1] | same_bucket[1:])


def _find_colliding_keys(rows: DataFrame, config: PassageSearchConfig) -> DataFrame:
    """Return the positions (`slots`) of each document's band keys that may have collisions.

    A range-partitioned sort makes equal keys adjacent while splitting hot keys across tasks.
    """

    def compute_band_keys(batches: Batches) -> Batches:
        for chunk in chunks(batches):
            keys = Passages(chunk["text"], config).buckets_by_text
            buckets = list_array(pa.array(keys.values), keys.counts)
            yield pa.record_batch({"tag": chunk["tag"], "buckets": buckets})

    sketches = rows.select("tag", "text").mapInArrow(
        compute_band_keys, "tag long, buckets array<long>"
    )
    keys = store(sketches, "bands").select(
        "tag", posexplode("buckets").alias("slot", "bucket")
    )
    collisions = keys.orderBy("bucket", "tag").mapInArrow(
        _drop_singleton_keys, "tag long, slot int"
    )
    return collisions.groupBy("tag").agg(collect_set("slot").alias("slots"))


def _find_candidate_passages(docs: DataFrame, config: PassageSearchConfig) -> DataFrame:
    """Return candidate passages with their position, colliding `buckets` and content to compare."""

    def extract_candidates(batches: Batches) -> Batches:
        for chunk in chunks(batches):
            passages = Passages(chunk["text"], config)
            keys = passages.buckets_by_text
            slots = chunk["slots"].flatten().to_numpy()
            doc_indices = np.repeat(
                np.arange(len(chunk)), chunk["slots"].value_lengths().to_numpy()
            )
            collision_mask = np.zeros(len(keys.values), bool)
            collision_mask[
                (keys.starts[doc_indices] + slots)[slots < keys.counts[doc_indices]]
            ] = True
            buckets = passages.buckets.where(collision_mask)
            indices = np.flatnonzero(buckets.counts)
            windows = passages.window_hashes(indices)
            yield pa.record_batch(
                {
                    "doc_key": chunk["doc_key"].take(passages.owners[indices]),
                    "start": passages.starts[indices],
                    "length": passages.lengths[indices],
                    "digest": pa.array(passages.digests(indices), pa.binary()),
                    "buckets": list_array(
                        pa.array(buckets.values), buckets.counts[indices]
                    ),
                    "text": passages.paragraph_texts(indices),
                    "windows": list_array(
                        pa.array(windows.values.view(np.int64)), windows.counts
                    ),
                }
            )

    # A hash collision on `tag` is harmless: it only adds a few extra candidates.
    rows = to_working_rows(docs).select(
        "doc_key", "text", xxhash64("doc_key").alias("tag")
    )
    schema = f"""{DOC_KEY_SCHEMA}, start long, length long, digest binary, buckets array<long>,
        text string, windows array<long>"""
    keys = materialize_with_cleanup(
        docs.sparkSession, lambda: _find_colliding_keys(rows, config), "collisions"
    )
    candidate_docs = rows.join(disable_broadcast(keys), "tag")
    candidates = candidate_docs.mapInArrow(extract_candidates, schema)
    candidates = store(
        candidates.withColumn("place", monotonically_increasing_id()), "suspects"
    )
    return with_salt(candidates, "place")


def _get_bucket_members(nodes: DataFrame) -> DataFrame:
    """Return the members of buckets with at least two nodes, merging identical buckets."""
    members = with_salt(
        nodes.select("node", "load", explode("buckets").alias("bucket")), "node"
    )
    bucket_stats = aggregate_salted_groups(
        members,
        ["bucket"],
        having="size > 1",
        size=count("*"),
        bucket_load=F.sum("load"),
        pivot=F.min("node"),
        roster=bit_xor(xxhash64("node")),
    )
    rekeyed = join_aggregates(members, bucket_stats, ["bucket"]).select(
        xxhash64("roster", "size").alias("bucket"),
        "bucket_load",
        "pivot",
        "node",
        "load",
    )
    return store(rekeyed.distinct(), "members")


def _compute_verified_edges(
    tiles: DataFrame, nodes: DataFrame, config: PassageSearchConfig
) -> DataFrame:
    """Compare the nodes in each `tile`, emitting only enough edges to connect similar nodes."""

    def iter_shingles(batches: Batches) -> Iterator[tuple[int, int, np.ndarray]]:
        for chunk in chunks(batches):
            shingle_arrays = shingles(
                hash_words(chunk["text"]), config.shingle_words
            ).split()
            yield from zip(
                chunk["tile"].to_pylist(), chunk["node"].to_pylist(), shingle_arrays
            )

    def iter_edges(batches: Batches) -> Iterator[tuple[int, int]]:
        for _, members in itertools.groupby(
            iter_shingles(batches), key=lambda member: member[0]
        ):
            _, node_ids, shingle_arrays = zip(*members)
            for left, right in find_similarity_edges(shingle_arrays, config.threshold):
                yield node_ids[left], node_ids[right]

    def iter_edge_batches(batches: Batches) -> Batches:
        for edges in itertools.batched(iter_edges(batches), 10_000):
            yield pa.record_batch(list(np.array(edges).T), ["left", "right"])

    texts = tiles.select("tile", "node").join(nodes.select("node", "text"), "node")
    return (
        texts.repartition("tile")
        .sortWithinPartitions("tile")
        .mapInArrow(iter_edge_batches, EDGE_SCHEMA)
    )


def _build_intra_block_tiles(members: DataFrame, block_bytes: int) -> DataFrame:
    """Hash-partition each bucket into blocks.

    The pivot node is replicated to every block, which connects many near-duplicates across blocks.
    """
    num_blocks = f"ceil(bucket_load / {block_bytes})"
    hashed_block = f"pmod(xxhash64(bucket, node), {num_blocks})"
    block_ids = (
        f"IF(node = pivot, sequence(0, {num_blocks} - 1), array({hashed_block}))"
    )
    assignments = members.selectExpr("bucket", "node", f"explode({block_ids}) AS block")
    return assignments.withColumn("tile", xxhash64("bucket", "block"))


def _build_inter_block_tiles(members: DataFrame, block_bytes: int) -> DataFrame:
    """Pair each block outside a bucket's largest component with every block in that bucket.

    Nodes in the largest component are already connected, so only the remaining pairs are needed.
    """
    members = with_salt(store(members, "crowds"), "node")
    members = with_group_aggregates(
        members, ["bucket", "component"], component_load=F.sum("load")
    )
    members = with_group_aggregates(
        members, ["bucket"], main=F.max(struct("component_load", "component"))
    )
    blocks = members.where("main.component_load < bucket_load").selectExpr(
        "bucket",
        "node",
        f"ceil((bucket_load - main.component_load) / {block_bytes}) AS outside",
        f"ceil(main.component_load / {block_bytes}) AS inside",
        """IF(component = main.component, outside + pmod(xxhash64(node), inside),
            pmod(xxhash64(node), outside)) AS block""",
    )
    partner_blocks = "sequence(0, IF(block < outside, outside + inside, outside) - 1)"
    block_pairs = blocks.selectExpr("*", f"explode({partner_blocks}) AS partner")
    pair_key = least("block", "partner"), greatest("block", "partner")
    return block_pairs.withColumn("tile", xxhash64("bucket", *pair_key))


def _cluster_similar_nodes(nodes: DataFrame, config: PassageSearchConfig) -> DataFrame:
    members = _get_bucket_members(nodes)
    intra_block_tiles = _build_intra_block_tiles(members, config.block_bytes)
    components = connected_components(
        _compute_verified_edges(intra_block_tiles, nodes, config)
    )
    oversized_buckets = members.where(col("bucket_load") > config.block_bytes)
    if oversized_buckets.isEmpty():
        return components
    inter_block_tiles = _build_inter_block_tiles(
        with_component(oversized_buckets, components), config.block_bytes
    )
    return connected_components(
        _compute_verified_edges(inter_block_tiles, nodes, config).union(components)
    )


def _find_similar_paragraphs(
    nodes: DataFrame, config: PassageSearchConfig
) -> DataFrame:
    """Return the paragraphs whose connected component spans multiple documents."""
    node_metadata = nodes.select(
        "digest", "salts", "node", "earliest", "latest", "skipped", "reach"
    )
    labeled_nodes = with_salt(
        store(
            with_component(node_metadata, _cluster_similar_nodes(nodes, config)),
            "nodes",
        ),
        "node",
    )
    clusters = aggregate_salted_groups(
        labeled_nodes,
        ["component"],
        having="keeper <> last_holder",
        keeper=F.min("earliest"),
        last_holder=F.max("latest"),
        class_id=F.min(xxhash64("digest")),
    )
    return join_aggregates(labeled_nodes, clusters, ["component"]).select(
        _CLASS_COLUMNS
    )


def _find_duplicate_segments(nodes: DataFrame) -> DataFrame:
    """Return the segments that appear in full in multiple documents."""
    clusters = nodes.withColumns(
        {"class_id": xxhash64("digest"), "keeper": col("earliest")}
    )
    return clusters.where("earliest <> latest").select(_CLASS_COLUMNS)


def _find_duplicate_windows(nodes: DataFrame, config: PassageSearchConfig) -> DataFrame:
    """Return the spans shared by non-identical segments in a bucket, e.g. at the end of a copy."""
    nodes = with_salt(nodes.withColumn("bucket", col("buckets")[0]), "node")
    shared_buckets = aggregate_salted_groups(
        nodes, ["bucket"], having="size > 1", size=count("*")
    )
    candidates = join_aggregates(nodes, shared_buckets, ["bucket"])
    candidates = store(
        candidates.select("digest", "salts", "node", "earliest", "windows"), "rivals"
    )
    windows = candidates.select(
        "node", "earliest", posexplode("windows").alias("shift", "hash")
    )
    windows = with_salt(windows, "node")
    shared_hashes = aggregate_salted_groups(
        windows,
        ["hash"],
        having="keeper <> last_holder",
        keeper=F.min("earliest"),
        last_holder=F.max("earliest"),
    )
    matches = join_aggregates(windows, shared_hashes, ["hash"])
    spans = matches.groupBy("node", "keeper").agg(
        F.min("shift").alias("skipped"),
        (F.max("shift") + config.min_words).alias("reach"),
        F.min("hash").alias("class_id"),
    )
    return spans.join(candidates, "node").select(_CLASS_COLUMNS)


def _find_repeated_spans(docs: DataFrame, config: PassageSearchConfig) -> DataFrame:
    """Return each duplicate passage's word span and its cluster's canonical document (`keeper`)."""
    candidates = _find_candidate_passages(docs, config)
    nodes = aggregate_salted_groups(
        candidates,
        ["digest"],
        node=F.min("place"),
        earliest=F.min("doc_key"),
        latest=F.max("doc_key"),
        reach=first("length"),
        buckets=first("buckets"),
        text=first("text"),
        windows=first("windows"),
        load=F.max(greatest(octet_length("text"), lit(_MIN_LOAD))),
        is_paragraph=F.max(isnotnull("text")),
    ).withColumn("skipped", lit(0))
    paragraphs = nodes.where("is_paragraph")
    segments = nodes.where("NOT is_paragraph")
    clusters = (
        _find_similar_paragraphs(paragraphs, config)
        .union(_find_duplicate_segments(segments))
        .union(_find_duplicate_windows(segments, config))
    )
    occurrences = candidates.select("doc_key", "start", "digest", "salt")
    return salted_join(occurrences, clusters, ["digest"]).selectExpr(
        "doc_key",
        "start + skipped AS start",
        "start + reach AS end",
        "class_id",
        "keeper",
        "doc_key <> keeper AS removed",
    )


def find_repeated_passages(
    docs: DataFrame, config: PassageSearchConfig = PassageSearchConfig()
) -> DataFrame:
    """Find passages that are duplicated across documents.

    Returns `doc_id`, `start_word`, `end_word`, `class_id`, `keep_id` and `removed` for each
    occurrence. Word offsets are zero-based and end-exclusive. `class_id` identifies a cluster of
    matching passages, and `keep_id` is the first document that contains one of them. Passages
    within a document may overlap.
    """
    return _find_repeated_spans(docs, config).selectExpr(
        "doc_key.doc_id",
        "start AS start_word",
        "end AS end_word",
        "class_id",
        "keeper.doc_id AS keep_id",
        "removed",
    )


def _merge_removal_spans(duplicates: DataFrame) -> DataFrame:
    """Merge the passages to remove into disjoint word `spans` for each document in `duplicates`."""
    window = Window.partitionBy("doc_key", "removed").orderBy("start", "end")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    flagged = duplicates.repartition("doc_key").withColumn(
        "opens", col("start") > prev_max_end
    )
    numbered = flagged.withColumn("cut", count_if("opens").over(window))
    merged = numbered.groupBy("doc_key", "removed", "cut").agg(
        struct(F.min("start").alias("start"), F.max("end").alias("end")).alias("span"),
        F.min("keeper").alias("keeper"),
    )
    is_removed = col("removed")
    return merged.groupBy("doc_key").agg(
        array_sort(collect_list(when(is_removed, col("span")))).alias("spans"),
        array_sort(collect_set(when(is_removed, col("keeper.doc_id")))).alias(
            "keep_ids"
        ),
    )


def _remove_spans(texts: pa.Array, removals: pa.Array) -> pa.Array:
    """Return each text with the given word spans removed, along with those spans in code points."""

    def remove_from_text(
        text: str, word_offsets: np.ndarray, spans: list[dict]
    ) -> tuple[str, list]:
        char_spans = [
            (word_offsets[span["start"], 0], word_offsets[span["end"] - 1, 1])
            for span in spans
        ]
        bounds = [0, *itertools.chain(*char_spans), len(text)]
        return (
            "".join(text[start:end] for start, end in itertools.batched(bounds, 2)),
            char_spans,
        )

    def process_chunk(chunk: slice) -> pa.Array:
        word_offsets = word_spans(texts[chunk]).split()
        results = map(
            remove_from_text,
            texts[chunk].to_pylist(),
            word_offsets,
            removals[chunk].to_pylist(),
        )
        return pa.array(list(results), _REMOVAL_RESULT_TYPE)

    return pa.concat_arrays(list(map(process_chunk, chunk_slices(texts))))


def remove_repeated_passages(
    docs: DataFrame, config: PassageSearchConfig = PassageSearchConfig()
) -> DataFrame:
    """Return `doc_id` and `text` for every row, removing passages found in an earlier document.

    `repeated` is true if the document shares a passage with any other, even if it holds the
    retained copy. `n_removed` counts the removed spans, `removed_chars` and `removed_spans`
    describe them in code points, and `keep_ids` lists the first canonical document for each. A
    word is removed if its paragraph is similar to one in an earlier document, or if it is part of
    a run of `min_words` words that also appears in an earlier document. Case and punctuation are
    ignored.

    The document with the smallest id (nulls last) keeps a passage, including any repeats within
    that document. Duplicate rows count as one document and get the same removals. Null, empty and
    short texts are returned unchanged, long texts are searched in full, other columns are ignored
    and empty input returns no rows.
    """
    spark = docs.sparkSession
    removals = materialize_with_cleanup(
        spark,
        lambda: _merge_removal_spans(_find_repeated_spans(docs, config)),
        "removals",
    )
    rows = to_working_rows(docs).withColumn(
        "has_text", get_passthrough_column(docs, "text").isNotNull()
    )
    rows = rows.join(disable_broadcast(removals), "doc_key", "left")
    spans = coalesce("spans", array())
    has_removals = size(spans) > 0
    removal_result = arrow_udf(_remove_spans, _REMOVAL_RESULT_SCHEMA)(
        when(has_removals, col("text")).otherwise(""), spans
    )
    return rows.withColumn("cut", removal_result).select(
        "doc_id",
        col("spans").isNotNull().alias("repeated"),
        size(spans).cast("long").alias("n_removed"),
        expr(
            "aggregate(cut.spans, 0L, (total, s) -> total + s.end - s.start) AS removed_chars"
        ),
        col("cut.spans").alias("removed_spans"),
        coalesce("keep_ids", array()).alias("keep_ids"),
        when(has_removals, col("cut.text"))
        .when(col("has_text"), col("text"))
        .alias("text"),
    )
