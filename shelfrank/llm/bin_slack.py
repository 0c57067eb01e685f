"""Minimum bin slack packing (Gupta and Ho, 1999) on a histogram of lengths.

Only the number of pieces of each length matters, so the plan's size depends on the capacity and not on the corpus.
"""

from collections.abc import Mapping
from typing import NamedTuple


class SlotRange(NamedTuple):
    """Slots for ``n_pieces`` pieces of the same length, starting at piece index ``first_piece``.

    Positions are global token offsets across all windows. Slots start at ``first_position`` and are ``stride`` apart.
    """

    length: int
    first_piece: int
    n_pieces: int
    first_position: int
    stride: int


def solve_subset_sum(counts: Mapping[int, int], capacity: int) -> dict[int, int]:
    """Return how many pieces of each length to select to fill ``capacity`` as closely as possible.

    Bit s of the ``reachable`` bitset is set if a subset of the pieces tried so far sums to s. Longer pieces are tried
    first and the search stops at an exact fit, which saves the short pieces for the windows that need them.
    """
    capacity_mask = (2 << capacity) - 1
    reachable = 1
    history = []
    for length in sorted(
        (length for length in counts if length <= capacity), reverse=True
    ):
        history.append((length, reachable))
        for _ in range(min(counts[length], capacity // length)):
            reachable |= reachable << length & capacity_mask
        if reachable >> capacity:
            break
    selected, total = {}, reachable.bit_length() - 1
    for length, prev_reachable in reversed(history):
        while not prev_reachable >> total & 1:
            selected[length] = selected.get(length, 0) + 1
            total -= length
    return selected


def plan_windows(
    counts: Mapping[int, int], capacity: int, max_slack: int
) -> list[SlotRange]:
    """Assign slots to all pieces, given the piece count for each length from 1 to ``capacity``.

    Each window takes the longest remaining piece and is filled using ``solve_subset_sum``. That pattern repeats
    while enough pieces remain. Pieces whose best pattern still leaves more than ``max_slack`` tokens unused are
    concatenated after all others, where they may cross window boundaries.
    """
    remaining = {length: n for length, n in counts.items() if n}
    plan, overflow, position = [], {}, 0
    while remaining:
        longest = max(remaining)
        pattern = solve_subset_sum(
            remaining | {longest: remaining[longest] - 1}, capacity - longest
        )
        pattern[longest] = pattern.get(longest, 0) + 1
        lengths = sorted(
            (length for length, n in pattern.items() for _ in range(n)), reverse=True
        )
        if capacity - sum(lengths) > max_slack:
            overflow[longest] = remaining.pop(longest)
            continue
        n_windows = min(remaining[length] // n for length, n in pattern.items())
        offset = 0
        for length in lengths:
            plan.append(
                SlotRange(
                    length,
                    counts[length] - remaining[length],
                    n_windows,
                    position + offset,
                    capacity,
                )
            )
            remaining[length] -= n_windows
            offset += length
        remaining = {length: n for length, n in remaining.items() if n}
        position += n_windows * capacity
    for length, n in overflow.items():
        plan.append(SlotRange(length, counts[length] - n, n, position, length))
        position += n * length
    return plan
