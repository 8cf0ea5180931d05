"""PII detection and masking using validated regex matches plus a semi-Markov model."""

from bisect import bisect_right
from collections.abc import Callable, Iterator, Sequence
from itertools import accumulate

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, length, xxhash64

from meterhouse.llm.documents import (
    get_passthrough_column,
    restore_original_columns,
    to_working_rows,
)
from meterhouse.llm.pii_examples import generate_synthetic_examples
from meterhouse.llm.pii_patterns import PATTERN_KINDS, Span, pattern_spans
from meterhouse.llm.pii_segments import ANCHOR, has_anchor
from meterhouse.llm.span_crf import SpanModel, fit_span_model

SPANS_SCHEMA = "array<struct<kind: string, start: bigint, end: bigint>>"
EXAMPLE_SCHEMA = f"text string, spans {SPANS_SCHEMA}"

_SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
)

# Maximum characters per training example, including a quarter on each side for context.
EXAMPLE_CHARS = 240


def _map_anchored_texts(texts: pa.Array, func: Callable[[str], list]) -> list[list]:
    """Apply `func` to texts that may contain PII, returning an empty list for the rest."""
    anchor_mask = pc.match_substring_regex(texts, ANCHOR).to_pylist()
    return [
        func(text.as_py()) if matched else []
        for text, matched in zip(texts, anchor_mask)
    ]


def _extract_pattern_snippets(text: str) -> list[tuple[str, list[Span]]]:
    snippets = []
    for kind, start, end in pattern_spans(text):
        prefix = text[max(start - EXAMPLE_CHARS // 4, 0) : start]
        suffix = text[end : end + EXAMPLE_CHARS // 4]
        if not has_anchor(prefix) and not has_anchor(suffix):
            span = Span(kind, len(prefix), len(prefix) + end - start)
            snippets.append((prefix + text[start:end] + suffix, [span]))
    return snippets


def extract_pattern_examples(docs: DataFrame) -> DataFrame:
    """Build training examples from pattern matches whose context has no other PII candidate."""

    def extract_snippets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            examples = [
                s
                for snippets in _map_anchored_texts(
                    batch["text"], _extract_pattern_snippets
                )
                for s in snippets
            ]
            texts = pa.array([text for text, _ in examples], pa.string())
            spans = pa.array([spans for _, spans in examples], _SPANS_TYPE)
            yield pa.record_batch({"text": texts, "spans": spans})

    return (
        to_working_rows(docs)
        .select("text")
        .mapInArrow(extract_snippets, EXAMPLE_SCHEMA)
    )


def train_span_model(
    examples: DataFrame,
    max_examples: int = 1000,
    num_synthetic: int = 4000,
    epochs: int = 4,
) -> SpanModel:
    """Train the model on labelled `examples` (`text`, `spans`) plus `num_synthetic` generated ones.

    Up to `max_examples` are sampled by hash from the examples of at most `EXAMPLE_CHARS`
    characters. If there are none, the model is trained on synthetic examples only.
    """
    valid_df = (
        examples.select("text", "spans").dropna().where(length("text") <= EXAMPLE_CHARS)
    )
    sampled_rows = (
        valid_df.distinct()
        .orderBy(xxhash64("text", "spans"))
        .limit(max_examples)
        .collect()
    )
    labelled_examples = [
        (text, [Span(*span) for span in spans]) for text, spans in sampled_rows
    ]
    return fit_span_model(
        [*labelled_examples, *generate_synthetic_examples(num_synthetic)], epochs
    )


def _predict_additional_spans(
    text: str, base_spans: Sequence[Span], model: SpanModel
) -> list[Span]:
    """Return the predicted spans that are not fully contained in a pattern match."""
    intervals = sorted(span[1:] for span in base_spans)
    starts = [start for start, _ in intervals]
    max_ends = [0, *accumulate((end for _, end in intervals), max)]
    return [
        span
        for span in model.find(text)
        if max_ends[bisect_right(starts, span.start)] < span.end
    ]


def _detect_spans(text: str, model: SpanModel) -> list[list[Span]]:
    base_spans = pattern_spans(text)
    ranks = {
        kind: rank
        for rank, kind in enumerate(dict.fromkeys([*PATTERN_KINDS, *model.kinds]))
    }
    spans = base_spans + _predict_additional_spans(text, base_spans, model)
    return [
        base_spans,
        sorted(spans, key=lambda span: (ranks[span.kind], span.start, span.end)),
    ]


def find_pii(docs: DataFrame, model: SpanModel) -> DataFrame:
    """Return `doc_id`, `pattern_spans` and all `spans` for every row, without a shuffle.

    The model only adds to the pattern matches. Spans are sorted by kind (pattern kinds first), then
    by start offset; spans of different kinds may overlap. The model breaks ties between
    segmentations in favour of the shorter last segment. Null and empty texts have no spans.
    Runtime is linear in text length. Duplicate rows are preserved, other columns are ignored and
    empty input produces no rows.
    """

    def detect_in_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            results = _map_anchored_texts(
                batch["text"], lambda text: _detect_spans(text, model)
            )
            columns = (
                pa.array([r[i] if r else [] for r in results], _SPANS_TYPE)
                for i in (0, 1)
            )
            yield pa.record_batch(
                [batch["doc_id"], *columns], ["doc_id", "pattern_spans", "spans"]
            )

    texts_df = to_working_rows(docs).select("doc_id", "text")
    return texts_df.mapInArrow(
        detect_in_batches,
        f"doc_id long, pattern_spans {SPANS_SCHEMA}, spans {SPANS_SCHEMA}",
    )


def _mask_spans(text: str, spans: Sequence[Span]) -> str:
    parts, cursor = [], 0
    for kind, start, end in sorted(spans, key=lambda span: (span.start, -span.end)):
        if start >= cursor:
            parts += [text[cursor:start], f"<{kind.upper()}>"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])


def mask_pii(docs: DataFrame, model: SpanModel) -> DataFrame:
    """Replace PII in `text` with placeholders such as `<EMAIL>`, making `text` the last column.

    Overlapping spans merge into one placeholder of the first span's kind. Null texts stay null.
    """

    @arrow_udf("string")
    def mask_texts(texts: pa.Array) -> pa.Array:
        results = _map_anchored_texts(
            texts, lambda text: [_mask_spans(text, _detect_spans(text, model)[1])]
        )
        return pa.array(
            [result[0] if result else None for result in results], pa.string()
        )

    text = coalesce(mask_texts("text"), get_passthrough_column(docs, "text"))
    return restore_original_columns(
        to_working_rows(docs).withColumn("text", text), docs, "text"
    )
