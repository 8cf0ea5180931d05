"""Reproducible random sampling."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from meterhouse.functions.hashes import fingerprint
from meterhouse.operators.columns import with_columns, aggregate_by
from meterhouse.operators.ranking import top_n_per_group


def sample_per_group(
    df: DataFrame,
    keys: Sequence[str],
    sample_size: int,
    seed: int,
    rank_col: str = "sample_no",
) -> DataFrame:
    """Sample `sample_size` rows from each group uniformly, without replacement.

    Each row is assigned an exponentially distributed arrival time, and the earliest are selected.
    Times are derived from the row hash, so the sample is independent of input order. Exact
    duplicates share a hash, so they are counted instead: with c copies remaining, the interval to
    the next is exponential with rate c. At most `sample_size` copies of a row can be selected, so
    times are generated only for that many.
    """
    if sample_size < 1:
        raise ValueError("the sample size must be at least 1")
    columns = df.columns
    counts_df = aggregate_by(df, columns, _copies="count(*)")
    candidates_df = with_columns(counts_df, _hash=fingerprint(columns)).selectExpr(
        "*", f"explode(sequence(1L, least(_copies, {sample_size}))) AS _turn"
    )
    uniform_expr = (
        f"(shiftrightunsigned(xxhash64(_hash, turn, {seed}L), 11) + 1) / {2**53}D"
    )
    arrival_time_expr = f"""aggregate(
        sequence(1L, _turn), 0D, (time, turn) -> time - ln({uniform_expr}) / (_copies - turn + 1)
    )"""
    sampled_df = top_n_per_group(
        with_columns(candidates_df, _time=arrival_time_expr),
        keys,
        ["_time", "_hash"],
        sample_size,
        rank_col,
    )
    return sampled_df.select(
        *keys, rank_col, *(name for name in columns if name not in keys)
    )
