"""Mix sources to target weights using hash-threshold sampling instead of a sort.

Each source's target is split into full epochs and a remainder. The remainder is filled with the
documents whose hash is below a threshold. A histogram of word counts per hash bucket locates the
bucket where the cumulative count exceeds the remainder, and only that bucket is refined further.
For a given seed the samples are nested: a larger target selects a superset of a smaller one.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    floor,
    greatest,
    least,
    lit,
    regexp_count,
    shiftright,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
)

from meterhouse.llm.documents import (
    get_passthrough_column,
    restore_original_columns,
    to_working_rows,
)
from meterhouse.llm.groups import (
    aggregate_salted_groups,
    join_aggregates,
    store,
    with_salt,
)
from meterhouse.operators.ranking import add_global_row_number

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
MAX_EPOCHS = 3

_HASH_BITS = 60
_BUCKET_BITS = 12


def assign_cyclic_weights(docs: DataFrame, cycle: int = 3) -> DataFrame:
    """Assign weights 1, 2, ... `cycle`, 1, 2, ... to sources in code point order, nulls last."""
    sources = to_working_rows(docs).select(
        get_passthrough_column(docs, "source").cast("string").alias("source")
    )
    ranked = add_global_row_number(
        sources.distinct(), [asc_nulls_last("source")], "position"
    )
    return ranked.select("source", ((col("position") - 1) % cycle + 1).alias("weight"))


def _prepare_sampling_rows(docs: DataFrame, seed: int) -> DataFrame:
    """Return salted working rows with a sampling hash (`draw`) and a join key (`origin`).

    `origin` wraps the source in a struct to make joins null-safe.
    """
    source = get_passthrough_column(docs, "source").cast("string").alias("source")
    sample_hash = shiftrightunsigned(xxhash64("doc_key", lit(seed)), 64 - _HASH_BITS)
    rows = to_working_rows(docs).withColumns(
        {"origin": struct(source), "draw": sample_hash}
    )
    return with_salt(rows, "draw")


def _solve_words_per_weight(
    sources: DataFrame, budget_share: float, max_epochs: int
) -> float:
    """Solve for words per unit of weight, redistributing the excess from capped sources."""
    rate = 0.0
    while True:
        max_words = col("source_size") * max_epochs
        is_capped = max_words <= col("weight") * rate
        total_words, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(when(is_capped, max_words).otherwise(0)),
            F.sum(when(~is_capped, col("weight"))),
        ).first()
        next_rate = (
            (total_words * budget_share - capped_words) / uncapped_weight
            if uncapped_weight
            else rate
        )
        if next_rate <= rate:
            return rate
        rate = next_rate


def _refine_boundaries(
    doc_sizes: DataFrame, sources: DataFrame, shift: int
) -> DataFrame:
    """Narrow each source's `boundary` to the sub-bucket whose running total exceeds `remainder`."""
    rows = join_aggregates(
        doc_sizes,
        sources.select("origin", "salts", "boundary", "remainder"),
        ["origin"],
    )
    boundary_rows = rows.where(
        shiftright("draw", shift + _BUCKET_BITS) == col("boundary")
    )
    histogram = boundary_rows.groupBy(
        "origin", "remainder", shiftright("draw", shift).alias("boundary")
    ).agg(
        F.sum("size").alias("words"), (F.min("draw") < F.max("draw")).alias("divisible")
    )
    running_total = F.sum("words").over(
        Window.partitionBy("origin").orderBy("boundary")
    )
    remainders = histogram.withColumn(
        "remainder", col("remainder") - (running_total - col("words"))
    )
    boundary_buckets = remainders.where("remainder >= 0 AND remainder < words")
    source_targets = sources.drop("boundary", "remainder", "words", "divisible")
    return store(source_targets.join(boundary_buckets, "origin", "left"), "thresholds")


def _plan_sources(
    docs: DataFrame, weights: DataFrame, budget_share: float, max_epochs: int, seed: int
) -> tuple[DataFrame, DataFrame]:
    """Return materialized document sizes, and `target`, `epochs` and `threshold` per source."""
    word_count = regexp_count("text", lit(WORD_PATTERN)).cast("long").alias("size")
    doc_sizes = store(
        _prepare_sampling_rows(docs, seed).select(
            "doc_id", "origin", "draw", "salt", word_count
        ),
        "sizes",
    )
    weights = weights.groupBy(
        struct(col("source").cast("string").alias("source")).alias("origin")
    ).agg(F.max(col("weight").cast("double")).alias("weight"))
    sources = aggregate_salted_groups(doc_sizes, ["origin"], source_size=F.sum("size"))
    sources = sources.join(weights, "origin", "left")
    sources = store(
        sources.withColumn("weight", greatest("weight", lit(0.0))), "sources"
    )

    rate = _solve_words_per_weight(sources, budget_share, max_epochs)
    target = least(col("weight") * rate, col("source_size") * max_epochs)
    epochs = coalesce(floor(try_divide(target, "source_size")), lit(0))
    sources = sources.withColumns(
        {
            "target": target,
            "epochs": epochs,
            "remainder": F.round(target - epochs * col("source_size")).cast("long"),
            "boundary": lit(0).cast("long"),
        }
    )
    for shift in range(_HASH_BITS - _BUCKET_BITS, -1, -_BUCKET_BITS):
        sources = _refine_boundaries(doc_sizes.where("size > 0"), sources, shift)
        if sources.where("divisible").isEmpty():
            break
    # Include or exclude the boundary document, whichever leaves the source closer to its target.
    # A null boundary means the remainder covers the entire source.
    threshold = f"""CASE WHEN target = epochs * source_size THEN 0
        WHEN boundary IS NULL THEN {2**_HASH_BITS}
        ELSE shiftleft(boundary + IF(2 * remainder >= words, 1, 0), {shift}) END AS threshold"""
    output_columns = ["origin", "salts", "source_size", "target", "epochs"]
    return doc_sizes, sources.selectExpr(*output_columns, threshold)


def _with_copy_counts(rows: DataFrame, sources: DataFrame) -> DataFrame:
    copies = col("epochs") + (col("draw") < col("threshold")).cast("int")
    return join_aggregates(rows, sources, ["origin"]).withColumn(
        "copies", copies.cast("int")
    )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    budget_share: float = 1.0,
    max_epochs: int = MAX_EPOCHS,
    seed: int = 0,
) -> DataFrame:
    """Compute how many copies of each document to include in the mix.

    Returns `doc_id`, `size`, `source_size`, `target`, `taken`, `source` and `copies` for every
    row. Sizes are word counts. The budget, `budget_share` of all words, is allocated to sources by
    `weights` (`source`, `weight`). Each target is capped at `max_epochs` times the source size,
    and the excess is redistributed to the other sources. Documents are never truncated, so a
    source misses its target by at most half a document. Duplicate rows are sampled together and
    count as one document for that bound.

    Null is treated as its own source. Sources without a positive weight are not sampled, and the
    maximum is used if a source has several weights. Null and empty texts have size 0, other
    columns are ignored and empty input returns no rows.
    """
    doc_sizes, sources = _plan_sources(docs, weights, budget_share, max_epochs, seed)
    return _with_copy_counts(doc_sizes, sources).selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "origin.source",
        "copies",
    )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    budget_share: float = 1.0,
    max_epochs: int = MAX_EPOCHS,
    seed: int = 0,
) -> DataFrame:
    """Replicate each row by its `plan_mix` copy count, numbering the copies from 1 in `epoch`.

    Any existing `epoch` column is overwritten.
    """
    _, sources = _plan_sources(docs, weights, budget_share, max_epochs, seed)
    sampled = _with_copy_counts(_prepare_sampling_rows(docs, seed), sources).where(
        "copies > 0"
    )
    return restore_original_columns(
        sampled.selectExpr("*", "explode(sequence(1, copies)) AS epoch"), docs, "epoch"
    )
