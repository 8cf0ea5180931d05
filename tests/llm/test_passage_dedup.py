import itertools
import random

import pyarrow as pa
import pytest

from meterhouse.llm.passage_dedup import (
    find_repeated_passages,
    remove_repeated_passages,
)
from meterhouse.llm.passages import Passages, PassageSearchConfig
from meterhouse.llm.words import concat_ranges
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    row_multiset,
    find_connected_components,
    documents,
    generate_text,
    shingle_set,
)


def test_tune_bands_picks_most_selective_setting_meeting_recall():
    assert PassageSearchConfig().tune_bands() == (11, 4)
    assert PassageSearchConfig(recall=0.9, max_hashes=128).tune_bands() == (13, 8)
    with pytest.raises(ValueError):
        PassageSearchConfig(threshold=0.1, max_hashes=4).tune_bands()


@pytest.mark.parametrize("period", [1, 3, 20, 1000])
def test_passages_are_bounded_and_cover_each_window_once_in_periodic_text(period):
    text = "\n".join((generate_text(1, period).split() * 1000)[:1000])
    passages = Passages(pa.array([text]), PassageSearchConfig())
    assert len(passages.starts) < 100 and passages.lengths.max() < 75
    assert concat_ranges(passages.starts, passages.lengths - 49).tolist() == list(
        range(951)
    )


def test_removes_exactly_the_words_in_duplicate_windows(spark, without_broadcasts):
    rng = random.Random(5)
    pool = [*generate_text(7, 500).split(), *["la"] * 80]
    # The first text is both a single paragraph and a single window.
    texts = [pool[100:150], [*pool[90:160], "end"]]
    for n in range(40):
        starts = [rng.randrange(len(pool)) for _ in range(3)]
        chunks = [
            [*pool[start : start + rng.randint(30, 70)], f"own{n}x{start}"]
            for start in starts
        ]
        texts.append(list(itertools.chain(*chunks)))
    expected, seen = [], set()
    for words in texts:
        windows = [tuple(words[i : i + 50]) for i in range(len(words) - 49)]
        removed_indices = {
            i + k
            for i, window in enumerate(windows)
            if window in seen
            for k in range(50)
        }
        expected.append(
            [word for i, word in enumerate(words) if i not in removed_indices]
        )
        seen.update(windows)
    assert 10 < sum(map(list.__eq__, texts, expected)) < 30

    docs_df = documents(
        spark, enumerate([" ".join(texts[0]), *map("\n".join, texts[1:])])
    )
    result = remove_repeated_passages(docs_df).orderBy("doc_id").collect()
    assert [row.text.split() for row in result] == expected


def test_removes_duplicate_passages_at_any_offset_and_preserves_other_text(spark):
    passages = [generate_text(500 + n, 50) for n in range(20)]
    originals = [
        (n, f"{generate_text(n, 90)} {text} {generate_text(100 + n, 70)}")
        for n, text in enumerate(passages)
    ]
    uppercased = [text.upper().replace(" ", "\n", n) for n, text in enumerate(passages)]
    duplicates = [
        (
            20 + n,
            f"é\U0001f600 - {generate_text(200 + n, n)} {text} {generate_text(300 + n, 60)}",
        )
        for n, text in enumerate(uppercased)
    ]
    shared_paragraph = generate_text(600, 80)
    unique_paragraph = generate_text(601, 80)
    rows = [
        *originals,
        *duplicates,
        (50, f"first\n{shared_paragraph}"),
        (None, f"{shared_paragraph}\nlast"),
        *((51, f"head\n{shared_paragraph}\ntail") for _ in range(2)),
        *((52, f"{unique_paragraph}\n{unique_paragraph}") for _ in range(2)),
        (53, "again " * 300),
        *EDGE_CASE_ROWS,
    ]
    result = remove_repeated_passages(documents(spark, rows)).collect()
    modified_rows = [row for row in result if row.n_removed]
    assert row_multiset(
        (row.doc_id, *row.keep_ids) for row in modified_rows
    ) == row_multiset(
        [*((20 + n, n) for n in range(20)), (None, 50), (51, 50), (51, 50)]
    )
    assert {row.text for row in modified_rows if row.keep_ids == [50]} == {
        "\nlast",
        "head\n\ntail",
    }
    for row in (row for row in modified_rows if row.keep_ids != [50]):
        input_text, (span,) = dict(duplicates)[row.doc_id], row.removed_spans
        removed_words = input_text[span.start : span.end].lower().split()
        assert (
            passages[row.doc_id - 20]
            in " ".join(removed_words)
            in originals[row.doc_id - 20][1]
        )
        assert row.text == input_text[: span.start] + input_text[span.end :]
        assert row.removed_chars == span.end - span.start

    unchanged_rows = row_multiset(
        (row.doc_id, row.text) for row in result if not row.n_removed
    )
    assert len(result) == len(rows) and unchanged_rows <= row_multiset(
        row[:2] for row in rows
    )
    assert {row.doc_id for row in result if row.repeated} == {*range(40), 50, 51, None}


def test_similar_paragraphs_stay_connected_in_large_lsh_buckets(
    spark, without_broadcasts
):
    rng, texts = random.Random(4), []
    for base_id in range(3):
        variants = [[f"w{base_id}x{i}" for i in range(100)]]
        for _ in range(40):
            words = list(rng.choice(variants))
            for _ in range(rng.choice([1, 2, 3])):
                words[rng.randrange(100)] = f"edit{rng.random()}"
            variants.append(words)
        texts += map(" ".join, variants)
    shingles = list(map(shingle_set, texts))
    pairs = itertools.combinations(range(len(texts)), 2)
    edges = [
        (a, b)
        for a, b in pairs
        if len(shingles[a] & shingles[b]) >= 0.8 * len(shingles[a] | shingles[b])
    ]
    components = find_connected_components(range(len(texts)), edges)
    assert len({min(component) for component in components.values()}) > 10

    config = PassageSearchConfig(recall=0.999999, block_bytes=20_000)
    result = find_repeated_passages(
        documents(spark, enumerate(texts)), config
    ).collect()
    paragraphs = [row for row in result if (row.start_word, row.end_word) == (0, 100)]
    assert {row.doc_id: row.keep_id for row in paragraphs} == {
        doc_id: min(component)
        for doc_id, component in components.items()
        if len(component) > 1
    }
