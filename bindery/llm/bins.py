"""Bin packing for a bounded pool of items: best-fit decreasing followed by swap-based local search."""

import itertools
from collections import defaultdict
from collections.abc import Iterator, Sequence

Bin = list[int]
ItemGroup = tuple[int, ...]


class _SizeIndex:
    """Index from size to bin IDs. Sizes are tracked in an integer bitset for nearest-size lookups."""

    def __init__(self):
        self._bins: dict[int, dict[int, None]] = defaultdict(dict)
        self._sizes = 0

    def add(self, size: int, bin_id: int) -> None:
        if not self._bins[size]:
            self._sizes ^= 1 << size
        self._bins[size][bin_id] = None

    def remove(self, size: int, bin_id: int) -> None:
        del self._bins[size][bin_id]
        if not self._bins[size]:
            self._sizes ^= 1 << size

    def newest_bin(self, size: int) -> int:
        return next(reversed(self._bins[size]))

    def largest_up_to(self, max_size: int) -> int:
        """Return the largest indexed size that is at most ``max_size``, or -1 if there is none."""
        return (self._sizes & ((2 << max_size) - 1)).bit_length() - 1

    def smallest_from(self, min_size: int) -> int | None:
        candidate_bits = self._sizes >> min_size
        return (
            min_size + (candidate_bits & -candidate_bits).bit_length() - 1
            if candidate_bits
            else None
        )


class _SwapIndex:
    """Index of swap candidates (groups of one or two items from the same bin) by total size."""

    def __init__(self, bins: list[Bin]):
        self.bins = bins
        self.offers = _SizeIndex()
        self.parcels: dict[int, dict[int, ItemGroup]] = {}
        for bin_id in range(len(bins)):
            self._enter(bin_id)

    def leave(self, bin_id: int) -> None:
        for size in self.parcels.pop(bin_id):
            self.offers.remove(size, bin_id)

    def trade(
        self, items: Bin, outgoing: ItemGroup, bin_id: int, incoming: ItemGroup
    ) -> None:
        """Swap ``outgoing`` from the unindexed bin ``items`` with ``incoming`` from bin ``bin_id``."""
        self.leave(bin_id)
        for group, src, dst in (
            (incoming, self.bins[bin_id], items),
            (outgoing, items, self.bins[bin_id]),
        ):
            for size in group:
                src.remove(size)
                dst.append(size)
        self._enter(bin_id)

    def _enter(self, bin_id: int) -> None:
        self.parcels[bin_id] = dict(_iter_item_groups(self.bins[bin_id]))
        for size in self.parcels[bin_id]:
            self.offers.add(size, bin_id)


def pack_sizes(sizes: Sequence[int], capacity: int) -> list[Bin]:
    """Pack positive sizes into bins, stopping when no swap helps or the bin count hits its lower bound."""
    bins = best_fit_decreasing(sizes, capacity)
    lower_bound = max(
        -(-sum(sizes) // capacity), sum(2 * size > capacity for size in sizes)
    )
    stalled_bin_count = None
    while len(bins) > lower_bound:
        underfull = [items for items in bins if sum(items) < capacity]
        if not _swap_items(underfull, capacity):
            if len(bins) == stalled_bin_count:
                break
            stalled_bin_count = len(bins)
            _release_small_items(
                [items for items in bins if sum(items) == capacity],
                _SwapIndex(underfull),
            )
        bins = [items for items in bins if items]
    return bins


def best_fit_decreasing(sizes: Sequence[int], capacity: int) -> list[Bin]:
    """Place each item, in descending size order, into the fullest bin with enough free capacity."""
    bins: list[Bin] = []
    free_space_index = _SizeIndex()
    for size in sorted(sizes, reverse=True):
        free_space = free_space_index.smallest_from(size)
        if free_space is None:
            free_space, bin_id = capacity, len(bins)
            bins.append([])
        else:
            bin_id = free_space_index.newest_bin(free_space)
            free_space_index.remove(free_space, bin_id)
        bins[bin_id].append(size)
        free_space_index.add(free_space - size, bin_id)
    return bins


def _swap_items(bins: list[Bin], capacity: int) -> bool:
    """For each bin in descending load order, swap items with emptier bins while that increases its load.

    A swap exchanges up to two items for one or two. It shifts load to the fuller bin, which increases the
    sum of squared loads and drains the emptiest bins. Return whether any swap was made.
    """
    bins.sort(key=sum, reverse=True)
    index, has_swapped = _SwapIndex(bins), False
    for bin_id, items in enumerate(bins):
        index.leave(bin_id)
        while items and (free_space := capacity - sum(items)):
            groups = {0: (), **dict(_iter_item_groups(items))}
            gain, out_size = max(
                (index.offers.largest_up_to(size + free_space) - size, size)
                for size in groups
            )
            if gain <= 0:
                break
            other_id = index.offers.newest_bin(out_size + gain)
            if sum(items) + gain <= sum(bins[other_id]):
                break
            index.trade(
                items,
                groups[out_size],
                other_id,
                index.parcels[other_id][out_size + gain],
            )
            has_swapped = True
    return has_swapped


def _release_small_items(full_bins: list[Bin], index: _SwapIndex) -> None:
    """Swap small items out of full bins for larger ones with the same total size, enabling further swaps."""
    for items in full_bins:
        for size, outgoing in list(_iter_item_groups(items)):
            if index.offers.largest_up_to(size) == size:
                other_id = index.offers.newest_bin(size)
                if min(incoming := index.parcels[other_id][size]) > min(outgoing):
                    index.trade(items, outgoing, other_id, incoming)
                    break


def _iter_item_groups(items: Bin) -> Iterator[tuple[int, ItemGroup]]:
    """Yield ``(total size, group)`` for each distinct pair of items, then each distinct single item."""
    sizes = sorted(set(items))
    for first, second in itertools.combinations_with_replacement(sizes, 2):
        if first != second or items.count(first) > 1:
            yield first + second, (first, second)
    for size in sizes:
        yield size, (size,)
