"""Small test corpora. All generated text is built from random syllables."""

import random
import re
from collections import Counter
from collections.abc import Iterable

import pyarrow as pa

_SYLLABLES = "ka lo mi ren tu sha vé on pri del ño ba".split()

# Names that collide with the operators' internal columns, plus some that need quoting.
CONFLICTING_COLUMNS = """doc_key held_0 salt place kept size score node part rest leaks spans tag draw origin
    copies weight epoch label TEXT a.b""".split()


def words(rng: random.Random, num_words: int) -> list[str]:
    return [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(num_words)
    ]


def generate_text(seed: int, num_words: int) -> str:
    return " ".join(words(random.Random(seed), num_words))


# (doc_id, text, source) rows covering nulls, blanks, duplicate rows and IDs, and very long text.
EDGE_CASE_ROWS = [
    (9001, None, None),
    (9002, "", "odd"),
    (9003, " \t\r\n\x0b\x0c", "odd"),
    (9004, "One", ""),
    (9005, "twice the very same row", "odd"),
    (9005, "twice the very same row", "odd"),
    (9006, "two texts under one id", "odd"),
    (9006, "another text with that id", None),
    (None, "a text that has no id", "odd"),
    (None, None, None),
    (-9007, "Straße İ 文字 \U0001f600 x\x00y \x1c\x85 ... !!", "ödd"),
    (9008, generate_text(9008, 40_000), "odd"),
    (9009, "x" * 300_000, "odd"),
]


def documents(spark, rows: Iterable[tuple], partitions: int = 3):
    """Build a DataFrame from (doc_id, text[, source]) rows, adding the conflicting columns."""
    padded_rows = [(*row, "web")[:3] for row in rows]
    column_types = {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}
    columns = [
        pa.array([row[i] for row in padded_rows], dtype)
        for i, dtype in enumerate(column_types.values())
    ]
    extra_columns = [pa.array(["extra"] * len(padded_rows), pa.string())] * len(
        CONFLICTING_COLUMNS
    )
    table = pa.table([*columns, *extra_columns], [*column_types, *CONFLICTING_COLUMNS])
    return spark.createDataFrame(table).coalesce(partitions)


def row_multiset(rows: Iterable) -> Counter:
    return Counter(map(tuple, rows))


def plain_words(text: str | None) -> list[str]:
    normalized = (
        re.sub(r"[\W_]", "", token.lower()) for token in split_on_whitespace(text)
    )
    return [word for word in normalized if word]


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def shingle_set(text: str | None, width: int = 5) -> set[tuple]:
    tokens = plain_words(text)
    return set(zip(*(tokens[offset:] for offset in range(min(width, len(tokens))))))


def find_connected_components(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    """Map each node to the set of nodes in its connected component by merging sets per edge."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))
    return components
