"""Column expressions for processing arrays within a single row."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once even if ``body`` uses it in a loop."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def array_indices(array: Column | str) -> Column:
    """Return the zero-based indices of an array's elements."""
    return F.transform(array, lambda _, idx: idx)


def to_bitset(members: Column, size: Column) -> Column:
    """Encode an array of integers less than ``size`` as a bitset of 64-bit words."""

    def build_word(word_idx: Column) -> Column:
        def set_bit(acc: Column, member: Column) -> Column:
            mask = F.call_function("shiftleft", F.lit(1).cast("bigint"), member % 64)
            return F.when(
                F.shiftright(member, 6) == word_idx, acc.bitwiseOR(mask)
            ).otherwise(acc)

        return F.aggregate(members, F.lit(0).cast("bigint"), set_bit)

    return F.transform(F.sequence(F.lit(0), F.shiftright(size, 6)), build_word)


def has_bit(bitset: Column, member: Column) -> Column:
    """Return whether a bitset built by ``to_bitset`` contains ``member``."""
    return F.getbit(bitset[F.shiftright(member, 6)], member % 64) == 1


def transitive_closure(adjacency: Column) -> Column:
    """Return the bitset of vertices reachable from each vertex, given index-based adjacency lists.

    Uses Warshall's algorithm and is intended for graphs that fit in a single row.
    """

    def add_paths_via(bitsets: Column, pivot: Column) -> Column:
        def extend_reachable(reachable: Column) -> Column:
            merged = F.zip_with(
                reachable, bitsets[pivot], lambda left, right: left.bitwiseOR(right)
            )
            return F.when(has_bit(reachable, pivot), merged).otherwise(reachable)

        return F.transform(bitsets, extend_reachable)

    adjacency_bitsets = F.transform(
        adjacency, lambda successors: to_bitset(successors, F.size(adjacency))
    )
    return F.aggregate(array_indices(adjacency), adjacency_bitsets, add_paths_via)
