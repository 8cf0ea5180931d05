"""Build language model prompts, generate answers and store them."""

import heapq
import os
import re
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import pandas_udf, struct

from meterhouse.functions.text import literal
from meterhouse.operators.columns import with_columns, aggregate_by
from meterhouse.retrieval.embedders import DEFAULT_EMBEDDER, Embedder
from meterhouse.retrieval.search import SearchFn, search_by_words, with_note_column
from meterhouse.retrieval.store import rebuild_store
from meterhouse.sinks.files import store_result
from meterhouse.sinks.tables import StoredTable
from meterhouse.sources.web import post_json

NO_ANSWER = "I have no notes on this question."


@dataclass(frozen=True)
class ChatModel:
    """A language model. `connect` runs once per task and returns a completion function.

    That function receives the assembled prompt, plus the context passages and the question for
    models that take them as separate messages.
    """

    name: str
    connect: Callable[[], Callable[[str, Sequence[str], str], str]]


def hosted_chat_model(
    url: str, name: str, key_variable: str | None = None
) -> ChatModel:
    """Create a model backed by a chat-completions endpoint.

    The API key is read on the executors from the environment variable named by `key_variable`,
    which keeps it out of query plans and logs.
    """

    def connect():
        headers = (
            {"Authorization": f"Bearer {os.environ[key_variable]}"}
            if key_variable
            else {}
        )

        def complete(prompt: str, passages: Sequence[str], question: str) -> str:
            payload = {"model": name, "messages": [{"role": "user", "content": prompt}]}
            return post_json(url, payload, headers)["choices"][0]["message"]["content"]

        return complete

    return ChatModel(name, connect)


def _quote_context(prompt: str, passages: Sequence[str], question: str) -> str:
    def tokenize(text: str) -> set[str]:
        return set(re.findall(r"[^\W_]+", text.lower()))

    question_tokens = tokenize(question)
    lines = (line.strip() for passage in passages for line in passage.splitlines())
    overlap = {line: sum(map(len, question_tokens & tokenize(line))) for line in lines}
    top_lines = [
        line for line in heapq.nlargest(3, overlap, key=overlap.get) if overlap[line]
    ]
    return "\n".join(top_lines) or NO_ANSWER


# Stub that lets the jobs run without access to a language model. It returns up to three context
# lines with the highest token overlap with the question.
QUOTING_STUB_MODEL = ChatModel("quoting-stand-in", lambda: _quote_context)


def _prompt_expr(*parts: str) -> str:
    return f"concat_ws('\\n\\n', nullif(system_message, ''), {', '.join(parts)})"


def _with_prompts(questions: DataFrame) -> DataFrame:
    question_expr = "nullif(prompt, '')"
    return with_columns(
        questions,
        grounded_prompt=_prompt_expr("passages", question_expr),
        plain_prompt=_prompt_expr(question_expr),
    )


def build_grounded_prompts(
    questions: DataFrame, hits: DataFrame, notes: DataFrame
) -> DataFrame:
    """Add the retrieved `note_ids` and `passages`, and prompts with and without that context."""
    context_df = aggregate_by(
        with_note_column(hits, notes, "body"),
        ["question_id"],
        hits="sort_array(collect_list(struct(hit_rank, note_id, body)))",
    )
    enriched_df = with_columns(
        questions.join(context_df, "question_id", "left"),
        note_ids="coalesce(hits.note_id, array())",
        passages="coalesce(hits.body, array())",
    )
    return _with_prompts(enriched_df.drop("hits"))


def _generate_and_store_answers(
    prompts: DataFrame, model: ChatModel, path: str
) -> DataFrame:
    connect = model.connect

    @pandas_udf("string")
    def generate_answers(batches: Iterator[pd.DataFrame]) -> Iterator[pd.Series]:
        complete = connect()
        for batch in batches:
            requests = batch.itertuples(index=False)
            answers = [
                (
                    complete(prompt, list(passages), question)
                    if question and question.strip()
                    else None
                )
                for prompt, passages, question in requests
            ]
            yield pd.Series(answers, dtype=object)

    # Repartition explicitly: the planner sizes tasks by data volume, but model latency dominates.
    num_partitions = prompts.sparkSession.sparkContext.defaultParallelism
    answers_df = with_columns(
        prompts.repartition(num_partitions, "question_id"), model=literal(model.name)
    ).select(
        "question_id",
        "prompt",
        "note_ids",
        "model",
        generate_answers(struct("grounded_prompt", "passages", "prompt")).alias(
            "answer"
        ),
    )
    return store_result(answers_df, path)


def answer_from_notes(
    questions: DataFrame,
    notes: DataFrame,
    store: StoredTable,
    path: str,
    model: ChatModel = QUOTING_STUB_MODEL,
    embedder: Embedder = DEFAULT_EMBEDDER,
    search: SearchFn = search_by_words,
) -> DataFrame:
    """Rebuild the store, retrieve context for each question and store the model's answers.

    Blank questions are not sent to the model and get a null answer.
    """
    rebuild_store(store, notes, embedder)
    stored_df = store.read()
    prompts_df = build_grounded_prompts(
        questions, search(questions, stored_df), stored_df
    )
    return _generate_and_store_answers(prompts_df, model, path)


def answer_without_context(
    questions: DataFrame, path: str, model: ChatModel = QUOTING_STUB_MODEL
) -> DataFrame:
    """Store baseline answers generated without context, using the `answer_from_notes` schema."""
    no_context_df = with_columns(
        questions,
        note_ids="CAST(array() AS array<bigint>)",
        passages="CAST(array() AS array<string>)",
    )
    return _generate_and_store_answers(_with_prompts(no_context_df), model, path)
