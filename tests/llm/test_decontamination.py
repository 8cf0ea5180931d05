import pytest

from meterhouse.llm.decontamination import (
    ContaminationConfig,
    drop_contaminated,
    find_contamination,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    row_multiset,
    documents,
    generate_text,
    shingle_set,
)

BENCHMARK_ITEMS = [
    *(
        (n, generate_text(1000 + n, num_words))
        for n, num_words in enumerate([5, 6, 9, 14, 30, 60, 60, 60, 200, 900])
    ),
    (20, "one"),
    (21, None),
    (22, " ?! "),
    (None, generate_text(1020, 20)),
    (3, generate_text(1003, 14)),
]


def replace_words_at(text: str, positions) -> str:
    return " ".join(
        "other" if i in positions else word for i, word in enumerate(text.split())
    )


def build_contaminated_rows():
    rows = [
        (n, f"{generate_text(n, 3000)} {text} {generate_text(-n, 9)}")
        for n, (_, text) in enumerate(BENCHMARK_ITEMS)
    ]
    item_words = BENCHMARK_ITEMS[8][1].split()
    return [
        *rows,
        (30, BENCHMARK_ITEMS[4][1].upper().replace(" ", ",\n ")),
        (31, replace_words_at(BENCHMARK_ITEMS[5][1], {20, 40})),
        (32, replace_words_at(BENCHMARK_ITEMS[6][1], {15, 30, 45})),
        (33, " ".join([*item_words[100:], generate_text(33, 5000), *item_words[:100]])),
        (34, f"{BENCHMARK_ITEMS[0][1]} {BENCHMARK_ITEMS[7][1]}"),
        *EDGE_CASE_ROWS,
    ]


def brute_force_contamination(rows):
    items = [
        (item_id, shingle_set(text))
        for item_id, text in set(BENCHMARK_ITEMS)
        if shingle_set(text)
    ]
    for doc_id, text, *_ in rows:
        doc_shingles = shingle_set(text)
        overlaps = {
            item_id: len(shingles & doc_shingles) / len(shingles)
            for item_id, shingles in items
        }
        matches = {
            item_id: overlap for item_id, overlap in overlaps.items() if overlap >= 0.8
        }
        yield doc_id, bool(matches), len(matches), frozenset(matches), max(
            matches.values(), default=0.0
        )


@pytest.fixture
def benchmark_items(spark):
    return spark.createDataFrame(BENCHMARK_ITEMS, "item_id long, text string")


@pytest.mark.parametrize("block_bytes", [2**24, 8000])
def test_contamination_matches_brute_force(spark, benchmark_items, block_bytes):
    rows = build_contaminated_rows()
    config = ContaminationConfig(block_bytes=block_bytes)
    result = find_contamination(
        documents(spark, rows), benchmark_items, config
    ).collect()
    actual = [(*row[:3], frozenset(row.item_ids), row[4]) for row in result]
    assert row_multiset(actual) == row_multiset(brute_force_contamination(rows))
    item_ids_by_doc = {row.doc_id: row.item_ids for row in result}
    assert [item_ids_by_doc[n] for n in (30, 31, 32, 33, 34, 9004)] == [
        [4],
        [5],
        [],
        [8],
        [0, 7],
        [20],
    ]


def test_drop_contaminated_preserves_clean_rows(spark, benchmark_items):
    rows = build_contaminated_rows()
    docs_df = documents(spark, rows)
    clean_rows = [
        row
        for row, contamination in zip(
            docs_df.collect(), brute_force_contamination(rows)
        )
        if not contamination[1]
    ]
    assert row_multiset(
        drop_contaminated(docs_df, benchmark_items).collect()
    ) == row_multiset(clean_rows)
    assert drop_contaminated(docs_df, benchmark_items.limit(0)).count() == len(rows)
