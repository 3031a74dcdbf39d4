"""SimHash and multi-index Hamming search (Norouzi et al., 2012), using only built-in functions.

If two fingerprints differ in at most ``radius`` bits and are split into ``n_blocks`` blocks, then
some block differs in at most ``radius // n_blocks`` bits. Indexing every value within that distance
of each block therefore lets an equi-join find all fingerprints within the radius.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayline.llm.arrays import let
from stayline.operators.joins import lookup_join


def simhash(features: Column) -> Column:
    """Compute an array's 64-bit SimHash: a bit is set if over half the element hashes set it."""

    def majority_vote(hashes: Column) -> Column:
        def append_bit(acc: Column, position: Column) -> Column:
            votes = F.size(
                F.filter(hashes, lambda x: F.getbit(x, position).cast("boolean"))
            )
            return F.shiftleft(acc, 1).bitwiseOR(
                (2 * votes > F.size(hashes)).cast("long")
            )

        return F.aggregate(
            F.sequence(F.lit(63), F.lit(0)), F.lit(0).cast("long"), append_bit
        )

    return let(
        F.transform(features, lambda feature: F.xxhash64(feature)), majority_vote
    )


def hamming_join(
    probes: DataFrame,
    targets: DataFrame,
    join_keys: Sequence[str],
    radius: int,
    n_blocks: int,
) -> DataFrame:
    """Join probes to targets on ``join_keys`` within a Hamming radius, returning each pair once.

    Probes need a ``fingerprint`` and targets a ``target_fingerprint``; the result adds ``distance``.
    """
    offsets = [64 * block // n_blocks for block in range(n_blocks + 1)]
    widths = [end - start for start, end in zip(offsets, offsets[1:])]
    block_radius = radius // n_blocks

    def split_into_blocks(bits: Column) -> Column:
        shifted = (F.shiftrightunsigned(bits, offset) for offset in offsets)
        return F.array(
            *(part.bitwiseAND(2**width - 1) for part, width in zip(shifted, widths))
        )

    def build_flip_masks(width: int) -> Column:
        bit_combinations = (
            bits
            for n in range(block_radius + 1)
            for bits in combinations(range(width), n)
        )
        return F.expr(
            f"array({', '.join(f'{sum(1 << bit for bit in bits)}L' for bits in bit_combinations)})"
        )

    def explode_blocks(df: DataFrame, fingerprint_column: str) -> DataFrame:
        values = split_into_blocks(F.col(fingerprint_column))
        return df.select("*", F.posexplode(values).alias("block", "bits"))

    index = (
        explode_blocks(targets, "target_fingerprint")
        .withColumn(
            "flip", F.explode(F.array(*map(build_flip_masks, widths))[F.col("block")])
        )
        .withColumn("bits", F.expr("bits ^ flip"))
        .drop("flip")
    )
    diff_bits = F.expr("fingerprint ^ target_fingerprint")
    block_matches = F.transform(
        split_into_blocks(diff_bits), lambda bits: F.bit_count(bits) <= block_radius
    )
    return (
        lookup_join(
            explode_blocks(probes, "fingerprint"), index, [*join_keys, "block", "bits"]
        )
        .withColumn("distance", F.bit_count(diff_bits))
        .filter(F.col("distance") <= radius)
        .filter(F.array_position(block_matches, True) == F.col("block") + 1)
        .drop("block", "bits")
    )
