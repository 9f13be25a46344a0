"""Trees as balanced parentheses, with range min-max blocks for jumps to the closing parenthesis."""

from __future__ import annotations

import numpy as np

BLOCK = 64


def sums_before(values: np.ndarray) -> np.ndarray:
    """The running total before each value, with the whole total at the end."""
    return np.concatenate((np.zeros(1, values.dtype), np.cumsum(values)))


class Parentheses:
    """The tree whose nodes have these depths in depth-first order; the root comes first, at depth 0.

    A node is an opening and its closing parenthesis with its subtree between
    them.  The excess of opening ones is stored with its least and greatest value
    in each block of 64, and in each doubling run of blocks.
    """

    def __init__(self, depths: np.ndarray) -> None:
        nodes = np.arange(len(depths))
        self.opens = 2 * nodes - depths
        self.steps = np.full(2 * len(depths), -1)
        self.steps[self.opens] = 1
        blocks = 1 << max(0, (len(self.steps) - 1) // BLOCK).bit_length()
        self.excess = np.zeros(blocks * BLOCK, np.int64)
        self.excess[: len(self.steps)] = np.cumsum(self.steps)
        by_block = self.excess.reshape(blocks, BLOCK)
        self.low, self.high = np.zeros(2 * blocks, np.int64), np.zeros(2 * blocks, np.int64)
        self.low[blocks:], self.high[blocks:] = by_block.min(1), by_block.max(1)
        while blocks > 1:
            blocks //= 2
            self.low[blocks : 2 * blocks] = self.low[2 * blocks : 4 * blocks].reshape(-1, 2).min(1)
            self.high[blocks : 2 * blocks] = self.high[2 * blocks : 4 * blocks].reshape(-1, 2).max(1)

    def find_close(self) -> np.ndarray:
        """Where each node's closing parenthesis stands: the first later place with the excess before the node."""
        target = self.excess[self.opens] - 1
        at, found = self._scan(self.opens + 1, target)
        far = np.flatnonzero(~found)
        at[far], _ = self._scan(BLOCK * self._next_block(at[far] // BLOCK, target[far]), target[far])
        return at

    def leaves_before(self) -> np.ndarray:
        """How many nodes without children open before each place: ``()`` pairs."""
        return sums_before((self.steps == 1) & (np.append(self.steps[1:], 1) == -1))

    def _scan(self, start: np.ndarray, target: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The first place from ``start`` in the same block with the target excess, else the next block's first place."""
        at, found = start.copy(), np.zeros(len(start), bool)
        left = np.arange(len(start))
        # A start may be the first place of the next block already; it's then scanned there.
        end = (start // BLOCK + 1) * BLOCK
        while len(left):
            hit = self.excess[at[left]] == target[left]
            found[left[hit]] = True
            left = left[~hit]
            at[left] += 1
            left = left[at[left] < end[left]]
        return at, found

    def _next_block(self, block: np.ndarray, target: np.ndarray) -> np.ndarray:
        """The first block from ``block`` on that holds the target excess."""
        blocks = len(self.low) // 2
        run = block + blocks
        left = np.arange(len(run))
        while len(left):
            run[left] //= run[left] & -run[left]  # the longest run of blocks that begins here
            left = left[~self._holds(run[left], target[left])]
            run[left] += 1
        while (inner := run < blocks).any():
            run[inner] *= 2
            run[inner] += ~self._holds(run[inner], target[inner])
        return run - blocks

    def _holds(self, run: np.ndarray, target: np.ndarray) -> np.ndarray:
        return (self.low[run] <= target) & (target <= self.high[run])


def least_between(values: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The least value of each range that isn't empty."""
    out, width = np.empty(len(begins), values.dtype), 1
    longest, sizes = values, ends - begins
    while True:
        fits = (sizes >= width) & (sizes < 2 * width)
        out[fits] = np.minimum(longest[begins[fits]], longest[ends[fits] - width])
        if not (sizes >= 2 * width).any():
            return out
        longest = np.minimum(longest[:-width], longest[width:])
        width *= 2
