"""A Bloom filter of join keys, for key sets that are too large to broadcast directly.

This is a split-block Bloom filter (Putze et al. 2007): a key hashes to one block of eight words and
sets one bit in each. Each block is a row, so an aggregation builds the filter and a broadcast join
probes it, all in generated JVM code. It uses about three bytes per key, regardless of key length.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortscan.sources.scratch import materialize

_WORD_COLUMNS = [f"_word_{i}" for i in range(8)]
# Size of one block in a join's hash table.
_BLOCK_BYTES = 104
# The false positive rate is about 1 in 1,000 at the target load and 1 in 3 at the maximum load.
_KEYS_PER_BLOCK, _MOST_KEYS_PER_BLOCK = 32, 128


def _bit_mask_sql(word_idx: int) -> str:
    """Build SQL for a key's bit mask in one word, selected by six bits of its hash."""
    return f"shiftleft(1L, int(_hash >> {6 * word_idx} & 63))"


def _with_key_hash(df: DataFrame, keys: Sequence[str], n_blocks: int) -> DataFrame:
    hashed = df.selectExpr("*", f"xxhash64({', '.join(keys)}) AS _hash")
    return hashed.selectExpr("*", f"pmod(xxhash64(_hash), {n_blocks}) AS _key_block")


@dataclass(frozen=True)
class KeyFilter:
    """A Bloom filter over ``keys``, SQL expressions whose types must match on both join sides."""

    blocks: DataFrame
    n_blocks: int
    keys: Sequence[str]

    @classmethod
    def of(
        cls, lookup: DataFrame, keys: Sequence[str], max_bytes: int
    ) -> "KeyFilter | None":
        """Build a filter of at most ``max_bytes``.

        Returns None if the false positive rate would be too high at that size.
        """
        n_keys = lookup.count()
        n_blocks = min(1 + n_keys // _KEYS_PER_BLOCK, max_bytes // _BLOCK_BYTES)
        if n_keys >= n_blocks * _MOST_KEYS_PER_BLOCK:
            return None
        word_aggs = (
            F.expr(f"bit_or({_bit_mask_sql(i)}) AS {word}")
            for i, word in enumerate(_WORD_COLUMNS)
        )
        blocks = (
            _with_key_hash(lookup, keys, n_blocks).groupBy("_key_block").agg(*word_aggs)
        )
        return cls(materialize(blocks), n_blocks, keys)

    def split(self, facts: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``facts`` into possible matches and definite non-matches."""
        probed = _with_key_hash(facts, self.keys, self.n_blocks)
        probed = probed.join(F.broadcast(self.blocks), "_key_block", "left")
        bit_checks = (
            f"{word} & {_bit_mask_sql(i)} != 0" for i, word in enumerate(_WORD_COLUMNS)
        )
        might_contain = " AND ".join(bit_checks)
        temp_cols = ("_hash", "_key_block", *_WORD_COLUMNS)
        candidates = probed.filter(might_contain)
        unmatched = probed.filter(f"({might_contain}) IS NOT TRUE")
        return candidates.drop(*temp_cols), unmatched.drop(*temp_cols)
