"""Count tokens under a unigram model, using a trie to share Viterbi state between prefixes.

The best segmentation of a pre-token (Kudo, "Subword Regularization") is built from the best
segmentations of its prefixes. Each task inserts its distinct pre-tokens into a trie, so that the
forward score of a prefix is computed once for all pre-tokens that start with it.
"""

import math
import os
from array import array
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, octet_length

from meterhouse.llm.documents import get_passthrough_column, to_working_rows
from meterhouse.llm.words import Ragged, map_chunks

SPACE_MARKER = "▁"
DEFAULT_MODEL_FILE = "piece_bpe_32k.model"

# Bytes of text per trie, which bounds the trie's size.
TRIE_TEXT_BYTES = 8 * 2**20

# Subtracted from the lowest piece score to score an out-of-vocabulary character.
UNKNOWN_PENALTY = 10.0

SuffixIndex = Mapping[str, tuple[tuple[int, float], ...]]


def load_piece_scores(path: str | None = None) -> dict[str, float]:
    """Load the log-probability of each non-special piece from a SentencePiece model file.

    The default file is read from the `TOKENIZER_DIR` directory. Unigram model scores are used
    as is. A BPE model has only merge ranks, which are converted to probabilities with Zipf's law;
    the resulting token counts approximate the true BPE counts but do not match them exactly.
    """
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL_FILE)
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    special_checks = (
        model.is_control,
        model.is_unknown,
        model.is_byte,
        model.is_unused,
    )
    scores = {
        model.id_to_piece(piece_id): model.get_score(piece_id)
        for piece_id in range(model.get_piece_size())
        if not any(check(piece_id) for check in special_checks)
    }
    if not all(score.is_integer() for score in scores.values()):
        return scores
    ranked = sorted(scores, key=scores.get, reverse=True)
    harmonic_sum = sum(1 / rank for rank in range(1, len(ranked) + 1))
    return {
        piece: -math.log(rank * harmonic_sum) for rank, piece in enumerate(ranked, 1)
    }


def _build_suffix_index(scores: Mapping[str, float]) -> SuffixIndex:
    """Map each piece prefix to the (length, score) of its in-vocabulary suffixes, longest first."""
    prefixes = {piece[:end] for piece in scores for end in range(len(piece) + 1)} | {""}
    return {
        prefix: tuple(
            (len(prefix) - start, scores[prefix[start:]])
            for start in range(len(prefix))
            if prefix[start:] in scores
        )
        for prefix in prefixes
    }


@dataclass(frozen=True)
class _Trie:
    """A trie stored as depth-first `labels` and `depths`, plus each word's terminal node index."""

    labels: str
    depths: array
    terminals: array

    @staticmethod
    def of_sorted(words: Sequence[str]) -> "_Trie":
        """Build a trie from sorted words, each branching off the previous word's path."""
        branches = []
        depths = array("i")
        terminals = array("q")
        prev_word = ""
        for word in words:
            prefix_len = 0
            for char, prev_char in zip(word, prev_word):
                if char != prev_char:
                    break
                prefix_len += 1
            branches.append(word[prefix_len:])
            depths.extend(range(prefix_len + 1, len(word) + 1))
            terminals.append(len(depths) - 1)
            prev_word = word
        return _Trie("".join(branches), depths, terminals)

    def terminal_counts(
        self, suffix_index: SuffixIndex, unknown_score: float
    ) -> np.ndarray:
        """Return the token count of each word's best segmentation, visiting each node once.

        The lists hold the current path's state, indexed by depth. Each node tracks its longest
        suffix that is a prefix of a piece, so one lookup finds every piece that ends at the node.
        """
        height = max(self.depths) + 1
        forward = [0.0] * height
        token_counts = [0] * height
        suffixes = [""] * height
        counts_by_node = array("q")
        for label, depth in zip(self.labels, self.depths):
            suffix = suffixes[depth - 1] + label
            while suffix not in suffix_index:
                suffix = suffix[1:]
            best_score, length = -math.inf, 0
            for length, score in suffix_index[suffix]:
                score += forward[depth - length]
                if score > best_score:
                    best_score = score
                    count = token_counts[depth - length] + 1
            if length != 1 and forward[depth - 1] + unknown_score > best_score:
                best_score = forward[depth - 1] + unknown_score
                count = token_counts[depth - 1] + len(label.encode())
            forward[depth], token_counts[depth], suffixes[depth] = (
                best_score,
                count,
                suffix,
            )
            counts_by_node.append(count)
        return np.asarray(counts_by_node)[np.asarray(self.terminals)]


def _count_chunk_tokens(
    texts: pa.Array, suffix_index: SuffixIndex, unknown_score: float
) -> pa.Array:
    pre_tokens = pc.split_pattern(texts, " ")
    encoded = pc.dictionary_encode(pre_tokens.flatten())
    order = pc.sort_indices(encoded.dictionary)
    trie = _Trie.of_sorted(
        [SPACE_MARKER + word for word in encoded.dictionary.take(order).to_pylist()]
    )
    counts = np.empty(len(order), np.int64)
    counts[order.to_numpy()] = trie.terminal_counts(suffix_index, unknown_score)
    codes = Ragged(encoded.indices.to_numpy(), pre_tokens.value_lengths().to_numpy())
    has_text = pc.binary_length(texts).to_numpy() > 0
    return pa.array(codes.sums(counts[codes.values]).astype(np.int64) * has_text)


def token_count(
    spark: SparkSession, scores: Mapping[str, float], text: Column | str
) -> Column:
    """Count tokens in a non-null text column. Only the fixed-size vocabulary is broadcast."""
    suffix_index = spark.sparkContext.broadcast(_build_suffix_index(scores))
    unknown_score = min(scores.values(), default=0.0) - UNKNOWN_PENALTY

    @arrow_udf("long")
    def count_tokens_udf(texts: pa.Array) -> pa.Array:
        return map_chunks(
            lambda chunk: _count_chunk_tokens(chunk, suffix_index.value, unknown_score),
            texts,
            TRIE_TEXT_BYTES,
        )

    return count_tokens_udf(text)


def count_tokens(docs: DataFrame, scores: Mapping[str, float]) -> DataFrame:
    """Return `doc_id`, `n_tokens` and `n_bytes` for every row, without a shuffle.

    Text is split on every space, and each pre-token, even an empty one, is prefixed with the
    space marker. Out-of-vocabulary characters fall back to one token per UTF-8 byte, and special
    token names are treated as plain text. Ties go to the segmentation with the longer last piece.
    Null and empty texts have zero tokens. Runtime is linear in text length. Duplicate rows are
    counted separately, other columns are ignored, and empty input returns no rows.
    """
    return to_working_rows(docs).select(
        "doc_id",
        token_count(docs.sparkSession, scores, "text").alias("n_tokens"),
        octet_length("text").cast("long").alias("n_bytes"),
    )


def token_totals(
    docs: DataFrame, scores: Mapping[str, float], group_col: str = "source"
) -> DataFrame:
    """Return `n_documents` and `n_tokens` for each value of `group_col`, including null."""
    tokens = token_count(docs.sparkSession, scores, "text").alias("tokens")
    counts = to_working_rows(docs).select(
        get_passthrough_column(docs, group_col).alias("value"), tokens
    )
    totals = counts.groupBy("value").agg(F.count("*"), F.sum("tokens"))
    return totals.toDF(group_col, "n_documents", "n_tokens")
