"""DuckDB reference SQL used by the tests to verify the retrieval queries."""

from meterhouse.responses.expected_sql import at, document, string

_WORD = r"'[\p{L}\p{Nd}]+'"

CURRENT_NOTES = f"""FROM release_notes WHERE regexp_matches(body, {_WORD})
QUALIFY row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, note_id DESC) = 1"""

_HITS = f"""notes AS ({CURRENT_NOTES}),
note_words AS (SELECT note_id, lower(unnest(regexp_extract_all(body, {_WORD}))) AS word FROM notes),
question_words AS (
    SELECT question_id, lower(unnest(regexp_extract_all(prompt, {_WORD}))) AS word
    FROM chat_questions
),
idf AS (
    SELECT word, ln(1 + (SELECT count(*) FROM notes) / count(DISTINCT note_id)) AS idf
    FROM note_words GROUP BY word
),
note_vectors AS (
    SELECT note_id, word, sum(idf) / sqrt(sum(sum(idf) ** 2) OVER (PARTITION BY note_id)) AS x
    FROM note_words JOIN idf USING (word) GROUP BY 1, 2
),
question_vectors AS (
    SELECT question_id, word,
        sum(idf) / sqrt(sum(sum(idf) ** 2) OVER (PARTITION BY question_id)) AS y
    FROM question_words JOIN idf USING (word) GROUP BY 1, 2
),
scores AS (
    SELECT question_id, note_id, sum(x * y) AS score
    FROM question_vectors JOIN note_vectors USING (word) GROUP BY ALL
),
hits AS (
    SELECT *, (row_number() OVER (
        PARTITION BY question_id ORDER BY round(score, 9) DESC, note_id
    ))::int AS hit_rank
    FROM scores QUALIFY hit_rank <= 3
)"""

TOP_NOTES = f"""WITH {_HITS}
SELECT question_id, hit_rank, note_id, url, score FROM hits JOIN notes USING (note_id)"""

PROMPTS = f"""WITH {_HITS},
context AS (
    SELECT question_id, list(note_id ORDER BY hit_rank) AS ids,
        list(body ORDER BY hit_rank) AS texts
    FROM hits JOIN notes USING (note_id) GROUP BY ALL
)
SELECT question_id, coalesce(ids, []) AS note_ids,
    coalesce(array_to_string(
        [p FOR p IN [system_message] || coalesce(texts, []) || [prompt] IF p <> ''],
        repeat(chr(10), 2)
    ), '') AS grounded_prompt,
    coalesce(array_to_string(
        [p FOR p IN [system_message, prompt] IF p <> ''], repeat(chr(10), 2)
    ), '') AS plain_prompt
FROM chat_questions LEFT JOIN context USING (question_id)"""

_IS_VALID_VECTOR = """len([x FOR x IN embedding IF isfinite(x)]) = 128 AND len(embedding) = 128
    AND len([x FOR x IN embedding IF x <> 0]) > 0"""

_VECTOR_HITS = f"""notes AS ({CURRENT_NOTES}),
asked AS MATERIALIZED (
    FROM question_embeddings SEMI JOIN chat_questions USING (question_id) WHERE {_IS_VALID_VECTOR}
),
stored AS MATERIALIZED (FROM note_embeddings JOIN notes USING (note_id) WHERE {_IS_VALID_VECTOR}),
scores AS (
    SELECT question_id, note_id, url, body,
        list_cosine_similarity(asked.embedding::double[], stored.embedding::double[]) AS score
    FROM asked, stored
),
hits AS (
    SELECT *, (row_number() OVER (
        PARTITION BY question_id ORDER BY round(score, 9) DESC, note_id
    ))::int AS hit_rank
    FROM scores WHERE score > 0 QUALIFY hit_rank <= 3
)"""

NEAREST_NOTES = (
    f"WITH {_VECTOR_HITS} SELECT question_id, hit_rank, note_id, url, score FROM hits"
)

ANSWER_SUPPORT = f"""WITH {_VECTOR_HITS},
evidence AS (
    SELECT DISTINCT question_id, lower(unnest(regexp_extract_all(body, {_WORD}))) AS word,
        1 AS found
    FROM hits
),
wording AS (
    SELECT DISTINCT response_id, question_id, with_context IS TRUE AS grounded,
        lower(unnest(regexp_extract_all({string(at(document("body"), "text"))}, {_WORD}))) AS word
    FROM chat_responses WHERE http_status < 400
),
replies AS (
    SELECT response_id, question_id, grounded, count(found) / count(*) AS support
    FROM wording LEFT JOIN evidence USING (question_id, word) GROUP BY ALL
)
SELECT question_id, count(*) FILTER (grounded) AS grounded_replies,
    count(*) FILTER (NOT grounded) AS plain_replies,
    avg(support) FILTER (grounded) AS grounded_support,
    avg(support) FILTER (NOT grounded) AS plain_support,
    first(response_id ORDER BY support, response_id) FILTER (grounded) AS least_supported_id
FROM chat_questions LEFT JOIN replies USING (question_id) GROUP BY question_id"""
