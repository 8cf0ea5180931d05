"""Bloom filters that prune non-matching rows before a join's shuffle.

The filters have no false negatives but allow false positives, so an exact join must follow.
Their size is fixed: adding keys only raises the false positive rate.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, expr, xxhash64
from pyspark.sql.types import StructType

from meterhouse.operators.broadcasts import is_broadcastable
from meterhouse.operators.columns import aggregate_by
from meterhouse.storage import materialize

# Filter size in 64-bit words. Each key sets three bits; 10M keys give about 6% false positives.
SIEVE_WORDS = 2**20

_BLOOM_MASK_EXPR = " | ".join(
    f"shiftleft(1L, int(shiftright(_hash, {shift}) & 63))" for shift in (40, 46, 52)
)


def _hash(key: StructType) -> Column:
    """Hash the key columns, casting first since equal values of different types hash differently."""
    return xxhash64(*(col(field.name).try_cast(field.dataType) for field in key)).alias(
        "_hash"
    )


def _words(hashes: DataFrame) -> DataFrame:
    return aggregate_by(
        hashes,
        [f"pmod(_hash, {SIEVE_WORDS}) AS _word"],
        _bits=f"bit_or({_BLOOM_MASK_EXPR})",
    )


@dataclass(frozen=True)
class Sieve:
    """A null-safe Bloom filter on the `key` columns.

    If the keys are small enough to broadcast, `words` is None and all rows pass, unless the filter
    is built with `always=True`.
    """

    key: StructType
    words: DataFrame | None = None

    @classmethod
    def of(cls, table: DataFrame, key: Sequence[str], always: bool = False) -> "Sieve":
        """Build a Bloom filter from all keys of a stored table."""
        keys_df = table.select(*key)
        if not always and is_broadcastable(table):
            return cls(keys_df.schema)
        return cls(keys_df.schema, _words(keys_df.select(_hash(keys_df.schema))))

    @classmethod
    def of_repeated(cls, *tables: DataFrame, always: bool = False) -> "Sieve":
        """Build a Bloom filter from the duplicate keys in the union of `tables`."""
        keys_df = reduce(DataFrame.unionByName, tables)
        if not always and is_broadcastable(keys_df):
            return cls(keys_df.schema)
        counts_df = aggregate_by(
            keys_df.select(_hash(keys_df.schema)), ["_hash"], n="count(*)"
        )
        return cls(
            keys_df.schema, materialize(_words(counts_df.where("n > 1")), "sieve")
        )

    def passing(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose key might be in the filter."""
        return rows if self.words is None else self._where(rows, passes=True)

    def stopped(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose key is definitely absent; the complement of `passing`."""
        return rows.limit(0) if self.words is None else self._where(rows, passes=False)

    def _where(self, rows: DataFrame, passes: bool) -> DataFrame:
        join_condition = expr(f"pmod(_hash, {SIEVE_WORDS}) = _word")
        probed_df = rows.select("*", _hash(self.key)).join(
            broadcast(self.words), join_condition, "left"
        )
        might_contain = expr(f"(({_BLOOM_MASK_EXPR}) & ~coalesce(_bits, 0L)) = 0")
        return probed_df.where(might_contain if passes else ~might_contain).drop(
            "_hash", "_word", "_bits"
        )
