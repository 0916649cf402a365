"""Which keys a stored table may hold: Bloom filters kept beside it.

A filter is a table of blocks.  A key's hash picks one block and sets one bit in
each of the block's eight words, so all parts are plain integer functions and a
filter takes about two bytes a key.  A key whose bits are not all set is new for
certain; one in about a thousand new keys looks known and has to be looked up.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORDS = 8
KEYS_PER_BLOCK = 32


def _bit(word: int) -> Column:
    """The bit that a key sets in a word, from six bits of its second hash."""
    return F.expr(f"shiftleft(1L, CAST(shiftrightunsigned(bits, {6 * word}) & 63 AS INT))")


def key_filter(table: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Filter of all keys of ``table``: blocks, block, word_0 to word_7.

    ``blocks``, the number of blocks, is a power of two, so filters of many tables have few different sizes.
    """
    blocks = 1 << max(0, (table.count() - 1) // KEYS_PER_BLOCK).bit_length()
    # Equal keys are merged first, then a block's keys are brought together as two numbers each.
    hashes = table.select(F.xxhash64(*keys).alias("hash")).distinct()
    placed = hashes.select(F.pmod("hash", F.lit(blocks)).alias("block"), F.xxhash64("hash").alias("bits")).repartition("block")
    return (placed.groupBy("block").agg(*[F.bit_or(_bit(i)).alias(f"word_{i}") for i in range(WORDS)])
            .select(F.lit(blocks).cast("long").alias("blocks"), "*"))


def possibly_known(rows: DataFrame, keys: Sequence[str], filters: DataFrame) -> DataFrame:
    """The distinct keys of ``rows`` that one of the ``filters`` may hold; every key that one does hold is among them."""
    sizes = [r.blocks for r in filters.select("blocks").distinct().collect()]  # powers of two: at most 63
    asked = (rows.select(*keys).distinct().withColumn("hash", F.xxhash64(*keys))
             .withColumn("blocks", F.explode(F.array(*[F.lit(n) for n in sizes]).cast("array<bigint>")))
             .withColumn("block", F.pmod("hash", "blocks")).withColumn("bits", F.xxhash64("hash")))
    asked = asked.select(*keys, "blocks", "block", *[_bit(i).alias(f"bit_{i}") for i in range(WORDS)])
    found = (asked["blocks"] == filters["blocks"]) & (asked["block"] == filters["block"])
    for i in range(WORDS):
        found &= asked[f"bit_{i}"].bitwiseAND(filters[f"word_{i}"]) != 0
    return asked.join(filters, found, "left_semi").select(*keys).distinct()
