"""Measure how well retrieved notes support a language model's replies, using word overlap."""

from pyspark.sql import DataFrame

from meterhouse.functions.json import as_string, get_field
from meterhouse.functions.text import words
from meterhouse.operators.columns import (
    with_columns,
    with_columns_no_pushdown,
    aggregate_by,
)
from meterhouse.operators.joins import look_up
from meterhouse.sources.json import parse_json
from meterhouse.storage import materialize


def tokenize_replies(responses: DataFrame) -> DataFrame:
    """Tokenize successful responses into distinct words (`wording`), dropping those with none."""
    parsed = parse_json(responses.where("http_status < 400"), "body", "answer")
    tokens_expr = f"array_distinct({words(as_string(get_field('answer', 'text')))})"
    replies = with_columns_no_pushdown(parsed, wording=tokens_expr).where(
        "size(wording) > 0"
    )
    return replies.selectExpr(
        "response_id", "question_id", "with_context IS TRUE AS grounded", "wording"
    )


def compare_support(
    questions: DataFrame, responses: DataFrame, hits: DataFrame
) -> DataFrame:
    """Return each question's reply counts and average support, with and without context.

    Support is the fraction of a reply's distinct words found in the `body` of its question's hits.
    `least_supported_id` flags the grounded reply with the lowest support for review.
    """
    hit_words = hits.selectExpr("question_id", f"explode({words('body')}) AS word")
    context_words = materialize(
        aggregate_by(hit_words, ["question_id"], known="collect_set(word)"), "evidence"
    )
    replies = tokenize_replies(responses)
    replies = look_up(
        replies, "question_id", context_words, "question_id", {"known": "known"}
    )
    overlap_expr = "if(known IS NULL, 0, size(array_intersect(known, wording)))"
    metrics = aggregate_by(
        with_columns(replies, support=f"{overlap_expr} / size(wording)"),
        ["question_id"],
        grounded_replies="count_if(grounded)",
        plain_replies="count_if(NOT grounded)",
        grounded_support="avg(support) FILTER (WHERE grounded)",
        plain_support="avg(support) FILTER (WHERE NOT grounded)",
        least_supported_id="min(if(grounded, struct(support, response_id), NULL)).response_id",
    )
    summary = questions.select("question_id").join(metrics, "question_id", "left")
    return summary.fillna(0, ["grounded_replies", "plain_replies"])
