"""Byte-pair merging with a heap and a linked list."""

from collections.abc import Mapping, Sequence
from heapq import heapify, heappop, heappush


def merge_bytes(piece: bytes, ranks: Mapping[bytes, int], left_sizes: Sequence[int] | None = None) -> list[int]:
    """Where the symbols of ``piece`` start after merging its bytes by rank.

    The adjacent pair whose joined bytes have the lowest rank merges first, the
    leftmost among equals, until no pair has a rank. With ``left_sizes``, rank r
    joins only pairs whose left part has ``left_sizes[r]`` bytes. Takes time
    n log n for n bytes. Symbols are linked by their start places; a heap entry
    is stale, and skipped, once either of its symbols has grown or gone.
    """
    n, rank_of = len(piece), ranks.get
    after, before = list(range(1, n + 2)), list(range(-1, n))
    heap = []
    for at in range(n - 1):
        rank = rank_of(piece[at : at + 2])
        if rank is not None:
            heap.append((rank, at, at + 1, at + 2))
    heapify(heap)
    while heap:
        _, at, middle, end = heappop(heap)
        if after[at] != middle or after[middle] != end:
            continue
        after[at], after[middle], before[end] = end, 0, at
        if end < n:
            beyond = after[end]
            rank = rank_of(piece[at:beyond])
            if rank is not None and (left_sizes is None or left_sizes[rank] == end - at):
                heappush(heap, (rank, at, end, beyond))
        previous = before[at]
        if previous >= 0:
            rank = rank_of(piece[previous:end])
            if rank is not None and (left_sizes is None or left_sizes[rank] == at - previous):
                heappush(heap, (rank, previous, at, end))
    starts, at = [], 0
    while at < n:
        starts.append(at)
        at = after[at]
    return starts
