"""Non-recursive suffix array construction by grouping (Baier, "Linear-time Suffix Sorting", 2016).

Suffixes are first grouped by their longest Lyndon prefix, then sorted within each group. Both phases are
sequential within a text, so the work is vectorized across texts: each array operation advances the whole batch.
"""

import numpy as np

from orderflow.llm.kernels.arrays import changes, owners, concat_ranges, find_runs


def build_suffix_arrays(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return the concatenated suffix arrays of all texts, as positions in ``data``."""
    bounds = bounds + np.arange(len(bounds))
    text_ids = owners(bounds)
    sentinels = bounds[1:] - 1
    is_data = np.ones(len(text_ids), bool)
    is_data[sentinels] = False
    symbols = text_ids * 257
    symbols[is_data] += data.astype(np.int16) + 1
    group_ids, prev_smaller = _build_lyndon_groups(symbols, bounds)
    order = _sort_within_groups(group_ids, prev_smaller, bounds)
    return (order - text_ids)[is_data[order]]


class _OrderedGroups:
    """Positions partitioned into ordered groups. Each group is identified by its start index in ``order``."""

    def __init__(self, symbols: np.ndarray):
        slots = np.arange(len(symbols))
        self.order = np.sort(symbols << 32 | slots) & 0xFFFFFFFF
        self.slot = np.empty_like(slots)
        self.group = np.empty_like(slots)
        self.size = np.zeros_like(slots)
        starts, sizes = find_runs(changes(symbols[self.order]))
        self.slot[self.order] = slots
        self.group[self.order] = np.repeat(starts, sizes)
        self.size[starts] = sizes

    def promote(self, positions: np.ndarray, rank: np.ndarray) -> None:
        """Split ``positions`` into one new group per ``rank``, ordered directly after their original group."""
        key = self.group[positions] << 32 | rank
        key_order = key.argsort()
        positions = positions[key_order]
        key = key[key_order]
        old_groups = key >> 32
        run_starts, move_counts = find_runs(changes(old_groups))
        split_groups = old_groups[run_starts]
        self.size[split_groups] -= move_counts
        group_ends = split_groups + self.size[split_groups]
        slots = concat_ranges(group_ends, move_counts)
        starts, sizes = find_runs(changes(key))
        self.group[positions] = slots[starts].repeat(sizes)
        self.size[slots[starts]] = sizes

        existing = self.order[slots]
        freed_slots = self.slot[positions]
        split_points = group_ends.repeat(move_counts)
        displaced = existing[self.group[existing] < split_points]
        freed_slots = freed_slots[freed_slots < split_points]
        self.order[freed_slots], self.slot[displaced] = displaced, freed_slots
        self.order[slots], self.slot[positions] = positions, slots


def _build_lyndon_groups(
    symbols: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each position's group id and the position of its previous smaller suffix.

    Unprocessed positions split a text into Lyndon words, doubly linked by ``prev_word`` and ``next_word``. Groups
    are processed in descending order. Each run of a group's words is appended to the preceding word, which is then
    promoted above the rest of its own group. Longer runs give a higher rank.
    """
    groups = _OrderedGroups(symbols)
    positions = np.arange(len(symbols))
    prev_word = positions - 1
    next_word = positions + 1
    prev_smaller = positions.copy()
    lower, upper = bounds[:-1] + 1, bounds[1:]
    while (active := upper > lower).any():
        lower, upper = lower[active], upper[active]
        group_starts = groups.group[groups.order[upper - 1]]
        members = np.sort(
            groups.order[concat_ranges(group_starts, upper - group_starts)]
        )
        predecessors = prev_word[members]
        is_run_start = np.ones(len(members), bool)
        is_run_start[1:] = predecessors[1:] != members[:-1]
        run_starts, run_lengths = find_runs(is_run_start)
        parents = predecessors[run_starts]
        successors = next_word[members[run_starts + run_lengths - 1]]
        prev_smaller[members] = parents.repeat(run_lengths)
        next_word[parents], prev_word[successors] = successors, parents
        groups.promote(parents, run_lengths)
        upper = group_starts
    return groups.group, prev_smaller


def _sort_within_groups(
    group_ids: np.ndarray, prev_smaller: np.ndarray, bounds: np.ndarray
) -> np.ndarray:
    """Induce the order within each group by scanning the suffixes in ascending order.

    Suffixes whose Lyndon prefix ends just before the current suffix take the next slots in their groups. They are
    found by following the chain of previous smaller suffixes, which ends at the preceding text's sentinel.
    """
    order = np.empty_like(group_ids)
    next_slot = np.arange(len(group_ids))
    is_placed = np.zeros(len(group_ids), bool)
    cursor, last = bounds[:-1].copy(), bounds[1:] - 1
    order[cursor], is_placed[last] = last, True
    chain = last - 1
    while len(chain):
        chain_ended = is_placed[chain]
        positions = chain[~chain_ended]
        target_groups = group_ids[positions]
        order[next_slot[target_groups]], is_placed[positions] = positions, True
        next_slot[target_groups] += 1
        cursor += chain_ended
        if (done := cursor > last).any():
            cursor = cursor[~done]
            last = last[~done]
            chain = chain[~done]
            chain_ended = chain_ended[~done]
        chain = np.where(chain_ended, order[cursor] - 1, prev_smaller[chain])
    return order
