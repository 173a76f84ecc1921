"""Distances between bit strings packed into ``array<long>`` columns, referenced by name."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def differing_bits(left: str, right: str, n_words: int) -> Column:
    """Count the positions at which two bit strings of ``n_words`` longs differ.

    The sum is unrolled over the words so that it stays in whole-stage codegen.
    """
    return F.expr(
        " + ".join(f"bit_count({left}[{i}] ^ {right}[{i}])" for i in range(n_words))
    )


def hamming_distance(left: str, right: str, n_words: int, n_bits: int) -> Column:
    """Return the Hamming distance between two bit strings, normalized by ``n_bits``."""
    return differing_bits(left, right, n_words) / n_bits
