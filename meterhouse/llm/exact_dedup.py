"""Exact deduplication by most-significant-digit radix partitioning of the text bytes."""

import itertools
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    length,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    sha2,
    struct,
    substr,
    substring,
    when,
)

from meterhouse.llm.documents import filter_kept_documents, to_working_rows
from meterhouse.llm.groups import (
    aggregate_salted_groups,
    salted_join,
    store,
    with_salt,
    with_group_aggregates,
)

WHITESPACE_PATTERN = r"[\x20\x09-\x0D]+"

# Digit width in bytes per level; deeper levels reuse the last. Most texts differ within the first
# few bytes, and the rest are mostly duplicates, which wide digits resolve in few passes.
DIGIT_BYTES = (64, 4096, 2**18, 2**20)


def _refine_partitions(rows: DataFrame, width: int) -> DataFrame:
    """Split each `part` by the next `width` bytes of `rest`.

    Singleton rows get a null `part`. `rest` becomes null for them and for fully consumed rows.
    """
    keys = ["part", "digit"]
    rows = rows.withColumn("digit", substring("rest", 1, width))
    candidate_groups = aggregate_salted_groups(
        rows, keys, having="size > 1", size=count("*")
    ).drop("size")
    candidate_groups = store(
        candidate_groups.withColumn("subpart", monotonically_increasing_id()), "parts"
    )
    is_unresolved = col("subpart").isNotNull() & (length("rest") > width)
    refined = salted_join(rows, candidate_groups, keys, "left").withColumns(
        {
            "part": col("subpart"),
            "rest": when(is_unresolved, substr("rest", lit(width + 1))),
            "place": monotonically_increasing_id(),
        }
    )
    return with_salt(
        store(refined.drop("digit", "subpart", "salt"), "radix-level"), "place"
    )


def radix_partition(
    rows: DataFrame, digit_bytes: tuple[int, ...] = DIGIT_BYTES
) -> DataFrame:
    """Group salted rows by identical `rest`, comparing raw bytes rather than digests.

    The length is the leading digit, so all rows of a partition finish at the same level. Only the
    unread bytes of non-singleton rows pass to the next level. In the result, `level` and `part`
    identify a group and `place` a row within it; `part` is null for a row with no duplicates.
    """
    rows = rows.withColumn("part", length("rest").cast("long"))
    resolved = []
    for level in itertools.count():
        rows = _refine_partitions(rows, digit_bytes[min(level, len(digit_bytes) - 1)])
        resolved.append(
            rows.where("rest IS NULL").drop("rest").withColumn("level", lit(level))
        )
        rows = rows.where("rest IS NOT NULL")
        if rows.isEmpty():
            return reduce(DataFrame.unionByName, resolved)


def _mark_duplicates(
    docs: DataFrame, digit_bytes: tuple[int, ...], **extra_columns: Column
) -> DataFrame:
    rows = to_working_rows(docs).select(
        "doc_key",
        (-length("text")).alias("shortness"),
        regexp_replace("text", WHITESPACE_PATTERN, "").cast("binary").alias("rest"),
    )
    partitioned = radix_partition(
        with_salt(rows.withColumns(extra_columns), "doc_key"), digit_bytes
    )
    sort_key = struct("shortness", "doc_key", "place")
    singletons = partitioned.where("part IS NULL").withColumns(
        {"best": sort_key, "group_size": lit(1).cast("long")}
    )
    duplicates = with_group_aggregates(
        partitioned.where("part IS NOT NULL"),
        ["level", "part"],
        best=F.min(sort_key),
        group_size=count("*"),
    )
    return singletons.unionByName(duplicates).withColumn(
        "kept", col("place") == col("best.place")
    )


def find_exact_duplicates(
    docs: DataFrame, digit_bytes: tuple[int, ...] = DIGIT_BYTES
) -> DataFrame:
    """Return `doc_id`, `keep_id`, `group_size`, `kept` and `text_sha256` for every row.

    Texts are duplicates if they are identical after removing ASCII whitespace, so null, empty and
    blank texts form one group. The row with the most code points is kept, with ties broken by the
    smallest id, nulls last. Exactly one row per group is `kept`, even among identical rows. The
    digest of the whitespace-free text is informational only. Very long texts need more levels,
    other columns are ignored and an empty table returns no rows.
    """
    return _mark_duplicates(
        docs, digit_bytes, text_sha256=sha2("rest", 256)
    ).selectExpr(
        "doc_key.doc_id",
        "best.doc_key.doc_id AS keep_id",
        "group_size",
        "kept",
        "text_sha256",
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return the rows that `find_exact_duplicates` keeps, preserving all input columns."""
    return filter_kept_documents(docs, _mark_duplicates(docs, DIGIT_BYTES))
