"""Fit an n-gram language model to a whole corpus and score documents with it.

No n-gram is pruned, so the model grows with the corpus and is never broadcast. It is stored as a
folder of bounded-size tries. Both counting and scoring shuffle each n-gram to its shard, batched
into one payload per text chunk and shard, and scoring returns partial sums per document. Words are
identified by their 64-bit hashes.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import astuple, dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, least, lit

from meterhouse.llm.documents import to_working_rows
from meterhouse.llm.groups import get_shuffle_partitions, store
from meterhouse.llm.ngram_trie import (
    BOUNDARY,
    QUANTUM,
    CommonNgrams,
    NgramTrie,
    Smoothing,
    deduplicate_ngrams,
    hash_ngrams,
    index_in,
    read_arrays,
    write_arrays,
)
from meterhouse.llm.parcels import split_bytes, join_bytes, pack_rows, unpack_rows
from meterhouse.llm.words import (
    Ragged,
    chunk_slices,
    chunks,
    find_equal_runs,
    hash_tokens,
    list_array,
    to_utf8_bytes,
)
from meterhouse.storage import Storage, scratch_path

Batches = Iterator[pa.RecordBatch]

# Bytes of text or incoming payloads that a task processes at a time.
CHUNK_BYTES = 4 * 2**20

# Fixed-point step for log counts, which makes their sums independent of summation order.
_COUNT_QUANTUM = 2.0**-30

_PAYLOAD_SCHEMA = "shard long, size long, numbers binary, hashes binary"
_CHUNK_METADATA_SCHEMA = "chunk binary, doc_ids array<long>"


@dataclass(frozen=True)
class LanguageModelConfig:
    """The model's `order`, `smoothing` and sharding settings.

    A shard is built from about `shard_tokens` tokens. An n-gram is common if its count is at least
    `common_share` of all tokens, so at most `1 / common_share` of each length are sent to every
    task. Shards stay balanced as long as `common_share` of the corpus is below `shard_tokens`.
    """

    order: int = 2
    smoothing: Smoothing = Smoothing()
    shard_tokens: int = 2**21
    common_share: float = 2.0**-16


@dataclass(frozen=True)
class LanguageModel:
    """A model stored in `folder`, fitted on `tokens` tokens with vocabulary size `word_types`."""

    folder: str
    shards: int
    tokens: int
    word_types: int
    smoothing: Smoothing
    common: CommonNgrams

    @property
    def order(self) -> int:
        return self.common.order

    @property
    def start_backoff(self) -> float:
        """The log10 normalization term for the first token of a text."""
        if self.order == 1:
            return 0.0
        num_texts = self.common.word_counts(np.array([BOUNDARY]))[0]
        priors = self.smoothing.strength(num_texts) * self.smoothing.decay ** np.arange(
            self.order - 1
        )
        return math.log10(1 + np.sum(num_texts / priors))

    def save(self) -> None:
        sizes = np.array([self.shards, self.tokens, self.word_types])
        tables = [*self.common.grams, *self.common.counts]
        smoothing = np.array(astuple(self.smoothing), np.float64)
        write_arrays(f"{self.folder}/model.arrow", [sizes, smoothing, *tables])

    @staticmethod
    def load(folder: str) -> "LanguageModel":
        sizes, smoothing, *tables = read_arrays(f"{folder}/model.arrow")
        half = len(tables) // 2
        ngrams = [
            table.reshape(length, -1) for length, table in enumerate(tables[:half], 1)
        ]
        common = CommonNgrams(ngrams, [table.view(np.int64) for table in tables[half:]])
        return LanguageModel(
            folder, *sizes.tolist(), Smoothing(*smoothing.view(np.float64)), common
        )


def _shard_path(folder: str, shard: int) -> str:
    return f"{folder}/shard-{shard:08}.arrow"


def _extract_ngrams(texts: pa.Array, order: int) -> tuple[np.ndarray, Ragged]:
    """Return the n-gram ending at each token, and the tokens (ASCII-lowercased words + end token)."""
    words = hash_tokens(to_utf8_bytes(pc.ascii_lower(texts)))
    tokens = Ragged(
        np.insert(words.values, np.cumsum(words.counts), BOUNDARY), words.counts + 1
    )
    ngrams = np.empty((order, len(tokens.values)), np.uint64)
    ngrams[0] = tokens.values
    for lag in range(1, order):
        ngrams[lag, 1:] = ngrams[lag - 1, :-1]
        ngrams[lag, tokens.starts] = BOUNDARY
    return ngrams, tokens


def _encode_payloads(
    ngrams: np.ndarray, values: np.ndarray, shard_ids: np.ndarray, common: CommonNgrams
) -> pa.RecordBatch:
    """Encode one payload per run of equal `shard_ids`, pairing each n-gram with its value.

    Common words are encoded as their ranks and all others as hashes.
    """
    run_starts, run_ids = find_equal_runs(shard_ids)
    words = ngrams.T.ravel()
    ranks = index_in(words, common.words)
    rare_indices = np.flatnonzero(ranks < 0)
    return pa.record_batch(
        {
            "shard": shard_ids[run_starts],
            "size": np.bincount(run_ids),
            "numbers": pack_rows(
                np.column_stack([ranks.reshape(-1, len(ngrams)), values]), run_starts
            ),
            "hashes": split_bytes(
                words[rare_indices],
                np.searchsorted(rare_indices, run_starts * len(ngrams)),
            ),
        }
    )


def _decode_payloads(
    payloads: pa.RecordBatch, common: CommonNgrams
) -> tuple[np.ndarray, np.ndarray]:
    rows = unpack_rows(payloads["numbers"], common.order + 1)
    ranks = rows[:, :-1].ravel()
    words = np.append(common.words, BOUNDARY)[ranks]
    words[np.flatnonzero(ranks < 0)] = join_bytes(payloads["hashes"], np.uint64)
    return words.reshape(-1, common.order).T.copy(), rows[:, -1].copy()


def _split_batches(batches: Iterable[pa.RecordBatch]) -> Batches:
    for batch in batches:
        yield from (
            batch[row_slice]
            for row_slice in chunk_slices(batch["numbers"], CHUNK_BYTES)
        )


def _sort_by_shard(
    ngrams: np.ndarray, common: CommonNgrams, num_shards: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-grams' sorted shard ids and original indices, ascending within each shard."""
    sorted_keys = np.sort(
        common.route(ngrams, num_shards) << 32 | np.arange(ngrams.shape[1])
    )
    return sorted_keys >> 32, sorted_keys & (2**32 - 1)


def _sum_ngram_counts(
    ngrams: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    distinct, inverse = deduplicate_ngrams(ngrams)
    return distinct, np.bincount(inverse, counts).astype(np.int64)


def _find_common_candidates(
    texts: DataFrame, fitting: LanguageModelConfig
) -> tuple[int, list[np.ndarray]]:
    """Return the token count and, for each length, a superset of the common n-grams.

    Each chunk emits the n-grams whose local frequency is at least half of `common_share`. An
    n-gram's omitted counts total less than half that share of the corpus, so the emitted counts
    of a common n-gram always reach the other half.
    """
    half_share = fitting.common_share / 2

    def emit_candidates(batches: Batches) -> Batches:
        for chunk in chunks(batches, CHUNK_BYTES):
            ngrams, _ = _extract_ngrams(chunk["text"], max(fitting.order - 1, 1))
            empty_ngram = pa.array([[]], pa.list_(pa.int64()))
            yield pa.record_batch({"words": empty_ngram, "count": [ngrams.shape[1]]})
            for length in range(1, fitting.order):
                keys = hash_ngrams(ngrams[:length])
                codes = pc.dictionary_encode(keys).indices.to_numpy()
                counts = np.bincount(codes)
                example_indices = np.empty(codes.max() + 1, np.int64)
                example_indices[codes] = np.arange(len(codes))
                is_frequent = counts >= half_share * len(keys)
                words = pa.array(
                    ngrams[:length, example_indices[is_frequent]]
                    .T.ravel()
                    .view(np.int64)
                )
                word_lists = list_array(words, np.full(is_frequent.sum(), length))
                yield pa.record_batch(
                    {"words": word_lists, "count": counts[is_frequent]}
                )

    partial_counts = texts.mapInArrow(emit_candidates, "words array<long>, count long")
    totals = store(
        partial_counts.groupBy("words").agg(F.sum("count").alias("count")), "nominees"
    )
    num_tokens = totals.agg(F.max("count")).first()[0] or 0
    candidate_rows = totals.where(totals["count"] >= half_share * num_tokens).collect()
    candidates = sorted(
        {(int(BOUNDARY),), *(tuple(row.words) for row in candidate_rows)}
    )
    return num_tokens, [
        np.array([ngram for ngram in candidates if len(ngram) == n], np.int64)
        .reshape(-1, n)
        .T.view("u8")
        for n in range(1, fitting.order)
    ]


def _find_common_ngrams(
    texts: DataFrame, fitting: LanguageModelConfig
) -> tuple[int, CommonNgrams]:
    """Filter candidates by exact count. `BOUNDARY` is always common: it is every text's start context."""
    num_tokens, candidates_by_length = _find_common_candidates(texts, fitting)

    def count_candidates(batches: Batches) -> Batches:
        for chunk in chunks(batches, CHUNK_BYTES):
            ngrams, _ = _extract_ngrams(chunk["text"], max(fitting.order - 1, 1))
            for length, candidates in enumerate(candidates_by_length, 1):
                indices = index_in(
                    hash_ngrams(ngrams[:length]), hash_ngrams(candidates)
                )
                counts = np.bincount(indices[indices >= 0])
                seen = np.flatnonzero(counts)
                lengths = np.full(len(seen), length)
                yield pa.record_batch(
                    {"length": lengths, "place": seen, "count": counts[seen]}
                )

    partial_counts = texts.mapInArrow(
        count_candidates, "length long, place long, count long"
    )
    counts = [
        np.zeros(candidates.shape[1], np.int64) for candidates in candidates_by_length
    ]
    for length, index, total in (
        partial_counts.groupBy("length", "place").sum("count").collect()
    ):
        counts[length - 1][index] = total
    ngrams, totals = [], []
    for candidates, total in zip(candidates_by_length, counts):
        is_common = (total >= fitting.common_share * num_tokens) | (
            hash_ngrams(candidates) == BOUNDARY
        )
        ranked = np.flatnonzero(is_common)[np.argsort(-total[is_common], kind="stable")]
        ngrams.append(candidates[:, ranked])
        totals.append(total[ranked])
    return num_tokens, CommonNgrams(ngrams, totals)


def _aggregate_shard_counts(
    batches: Batches, common: CommonNgrams, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Collect a shard's n-grams and counts, summing duplicates when they exceed twice `capacity`."""
    ngrams = np.zeros((common.order, 0), np.uint64)
    counts = np.zeros(0, np.int64)
    for payloads in _split_batches(batch.drop_null() for batch in batches):
        batch_ngrams, batch_counts = _decode_payloads(payloads, common)
        ngrams = np.hstack([ngrams, batch_ngrams])
        counts = np.hstack([counts, batch_counts])
        if len(counts) > 2 * capacity:
            ngrams, counts = _sum_ngram_counts(ngrams, counts)
            capacity = max(capacity, len(counts))
    return ngrams, counts


def fit_language_model(
    docs: DataFrame,
    folder: str | None = None,
    fitting: LanguageModelConfig = LanguageModelConfig(),
) -> LanguageModel:
    """Count all n-grams in `docs` and write the shard tries to a new `folder` on shared storage.

    Without a folder, the model is written to scratch storage. Duplicate rows are each counted, a
    null text is one end token, and an empty table gives a model where every token is unknown.
    """
    spark = docs.sparkSession
    folder = folder or scratch_path(spark, "language-model")
    storage = Storage(spark, folder)
    if storage.exists(folder):
        raise FileExistsError(folder)
    storage.make_folder(folder)
    folder = storage.qualify(folder)

    texts = to_working_rows(docs).select("text")
    num_tokens, common = _find_common_ngrams(texts, fitting)
    num_shards = math.ceil(num_tokens / fitting.shard_tokens) or 1

    def emit_counts(batches: Batches) -> Batches:
        for chunk in chunks(batches, CHUNK_BYTES):
            ngrams, _ = _extract_ngrams(chunk["text"], fitting.order)
            ngrams, counts = _sum_ngram_counts(ngrams, np.ones(ngrams.shape[1]))
            shard_ids, indices = _sort_by_shard(ngrams, common, num_shards)
            yield _encode_payloads(
                ngrams.take(indices, axis=1), counts[indices], shard_ids, common
            )

    def build_shard(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Batches:
        ngrams, counts = _aggregate_shard_counts(batches, common, fitting.shard_tokens)
        trie = NgramTrie.build(ngrams, counts, common, num_tokens, fitting.smoothing)
        trie.write(_shard_path(folder, key[0].as_py()))
        yield pa.record_batch({"own_words": [trie.word_types - len(common.words)]})

    all_shards = spark.range(num_shards).toDF("shard")
    payloads = texts.mapInArrow(emit_counts, _PAYLOAD_SCHEMA).unionByName(
        all_shards, True
    )
    shard_stats = store(
        payloads.groupBy("shard").applyInArrow(build_shard, "own_words long"), "shards"
    )
    vocab_size = len(common.words) + shard_stats.agg(F.sum("own_words")).first()[0]
    model = LanguageModel(
        folder,
        num_shards,
        num_tokens,
        min(vocab_size, num_tokens),
        fitting.smoothing,
        common,
    )
    model.save()
    return model


def _build_shard_requests(rows: DataFrame, model: LanguageModel) -> DataFrame:
    """Build each chunk's payloads, plus a null-shard header row with its ids and token counts.

    A document's first n-gram in a payload is marked with the document's 1-based index in the
    chunk, and the others with 0. Each shard is salted across readers in proportion to its share
    of the chunk, so hot n-grams do not overload a single task.
    """
    num_partitions = get_shuffle_partitions(rows)

    def emit_requests(batches: Batches) -> Batches:
        for chunk_index, chunk in enumerate(chunks(batches, CHUNK_BYTES)):
            ngrams, tokens = _extract_ngrams(chunk["text"], model.order)
            shard_ids, indices = _sort_by_shard(ngrams, model.common, model.shards)
            doc_indices = tokens.owners[indices]
            doc_markers = np.zeros(len(indices), np.int64)
            run_starts, _ = find_equal_runs(shard_ids, doc_indices)
            doc_markers[run_starts] = doc_indices[run_starts] + 1
            payloads = _encode_payloads(
                ngrams.take(indices, axis=1), doc_markers, shard_ids, model.common
            )
            token_counts = pack_rows(tokens.counts[:, None], np.array([0]))
            header = pa.record_batch(
                [[None], [len(indices)], token_counts, [None]], payloads.schema
            )
            requests = pa.concat_batches([header, payloads])

            doc_ids = chunk["doc_id"].to_pylist()
            chunk_key = repr(
                (TaskContext.get().partitionId(), chunk_index, doc_ids)
            ).encode()
            chunk_id = xxhash.xxh3_128_digest(chunk_key + tokens.counts.tobytes())
            num_readers = -(
                -requests["size"].to_numpy() * num_partitions // len(indices)
            )
            doc_id_counts = np.append(len(doc_ids), np.zeros(len(payloads), np.int64))
            yield (
                requests.append_column(
                    "reader", pa.array(int.from_bytes(chunk_id[:7]) % num_readers)
                )
                .append_column("chunk", pa.repeat(chunk_id, len(requests)))
                .append_column("doc_ids", list_array(chunk["doc_id"], doc_id_counts))
            )

    return rows.mapInArrow(
        emit_requests, f"{_PAYLOAD_SCHEMA}, reader long, {_CHUNK_METADATA_SCHEMA}"
    )


def _score_payloads(
    payloads: pa.RecordBatch, trie: NgramTrie, common: CommonNgrams
) -> pa.Array:
    """Return (document index, tokens, known tokens, log-count sum, score) per payload and document."""
    ngrams, doc_markers = _decode_payloads(payloads, common)
    distinct, inverse = deduplicate_ngrams(ngrams)
    counts, scores = trie.look_up(distinct)
    log_counts = np.rint(np.log10(counts + 1) / _COUNT_QUANTUM).astype(np.int64)
    starts = np.flatnonzero(doc_markers)
    sizes = payloads["size"].to_numpy()
    sums = [
        np.add.reduceat(metric[inverse], starts)
        for metric in (np.sign(counts), log_counts, scores)
    ]
    rows = np.column_stack(
        [doc_markers[starts] - 1, np.diff(starts, append=len(doc_markers)), *sums]
    )
    return pack_rows(rows, np.searchsorted(starts, np.cumsum(sizes) - sizes))


def _score_shard_requests(requests: DataFrame, model: LanguageModel) -> DataFrame:
    """Replace each payload's `numbers` with its shard's partial scores; header rows pass through."""

    def score_shard(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Batches:
        shard = key[0].as_py()
        path = None if shard is None else _shard_path(model.folder, shard)
        trie = path and NgramTrie.open(path, model.order)
        for payloads in _split_batches(batches):
            values = (
                _score_payloads(payloads, trie, model.common)
                if trie
                else payloads["numbers"]
            )
            yield payloads.select(["chunk", "doc_ids"]).append_column("numbers", values)

    return requests.groupBy("shard", "reader").applyInArrow(
        score_shard, f"{_CHUNK_METADATA_SCHEMA}, numbers binary"
    )


def _aggregate_chunk_scores(responses: pa.Table) -> pa.Table:
    """Sum one chunk's partial scores and validate the token counts against its header row."""
    is_header = pc.list_value_length(responses["doc_ids"]).to_numpy() > 0
    header = responses.filter(is_header)
    partial_scores = responses.filter(~is_header)
    doc_ids = pc.list_flatten(header["doc_ids"])
    doc_indices, *columns = unpack_rows(partial_scores["numbers"].combine_chunks(), 5).T
    sums = np.zeros((4, doc_indices.max(initial=0) + 1), np.int64)
    for total, values in zip(sums, columns):
        np.add.at(total, doc_indices, values)
    if not np.array_equal(
        sums[0], unpack_rows(header["numbers"].combine_chunks(), 1).ravel()
    ):
        raise RuntimeError(
            "the documents changed between attempts; store them before scoring"
        )
    names = ["doc_id", "n_tokens", "n_known", "count_units", "score_units"]
    return pa.table([doc_ids, *sums], names)


def score_documents(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return `doc_id`, `n_tokens`, `n_known`, `base_score`, `score` and `perplexity` for every row.

    `score` is the model's log10 probability of the whole text, and `base_score` is an add-one
    unigram baseline. Null and blank texts are one end token. Duplicate rows are each scored,
    a null id stays null, other columns are ignored and an empty table returns no rows.
    """
    responses = _score_shard_requests(
        _build_shard_requests(to_working_rows(docs).select("doc_id", "text"), model),
        model,
    )
    sums = responses.groupBy("chunk").applyInArrow(
        _aggregate_chunk_scores,
        "doc_id long, n_tokens long, n_known long, count_units long, score_units long",
    )
    num_tokens = col("n_tokens")
    num_unknown = col("n_tokens") - col("n_known")
    add_one_log_total = math.log10(model.tokens + model.word_types + 1)
    unknown_score = -math.log10(model.tokens + 1)
    score = (
        col("score_units") * QUANTUM + num_unknown * unknown_score - model.start_backoff
    )
    return sums.select(
        "doc_id",
        "n_tokens",
        "n_known",
        (col("count_units") * _COUNT_QUANTUM - num_tokens * add_one_log_total).alias(
            "base_score"
        ),
        least(score, lit(0.0)).alias("score"),
    ).withColumn("perplexity", F.pow(10.0, -col("score") / num_tokens))
