"""Canonical, length-limited Huffman codes for arrays of ids, in numpy."""

from __future__ import annotations

import numpy as np

#: No code is longer than this, so one table of 2**MAX_BITS entries decodes any of them.
MAX_BITS = 18
#: Ids between two places at which decoding can start.
STRIDE = 256


def code_lengths(counts: np.ndarray) -> np.ndarray:
    """Code length of every id: the best code within MAX_BITS, by package-merge.  Unused ids get 0."""
    used = np.flatnonzero(counts)
    lengths = np.zeros(len(counts), np.uint8)
    if len(used) > 1 << MAX_BITS:
        raise ValueError(f"more than {1 << MAX_BITS} different ids")
    if len(used) < 2:
        lengths[used] = 1
        return lengths
    used = used[np.argsort(counts[used], kind="stable")]
    weights = counts[used].astype(np.float64)
    packages, leaves = np.zeros(0), []
    for _ in range(MAX_BITS):
        merged = np.concatenate([weights, packages])
        order = np.argsort(merged, kind="stable")
        leaves.append(np.cumsum(order < len(weights)))
        merged = merged[order]
        pairs = len(merged) // 2 * 2
        packages = merged[0:pairs:2] + merged[1:pairs:2]
    take = 2 * len(used) - 2
    for known in reversed(leaves):
        if not take:
            break
        chosen = int(known[take - 1])
        lengths[used[:chosen]] += 1
        take = 2 * (take - chosen)
    return lengths


class Code:
    """Codes by id and the table that decodes them, from the code lengths alone."""

    def __init__(self, lengths: np.ndarray):
        self.lengths = lengths.astype(np.int64)
        ids = np.flatnonzero(lengths)
        ids = ids[np.argsort(self.lengths[ids], kind="stable")]
        spans = 1 << (MAX_BITS - self.lengths[ids])
        self.codes = np.zeros(len(lengths), np.uint64)
        self.codes[ids] = np.cumsum(spans) - spans
        self.table = np.zeros(1 << MAX_BITS, np.uint32)
        self.table[:spans.sum()] = np.repeat(ids, spans)

    def encode(self, ids: np.ndarray, sizes: np.ndarray) -> tuple[bytes, np.ndarray, np.ndarray]:
        """Pack consecutive runs of ids, each from a whole byte on.

        Returns the bytes, the first byte of each run (and the end), and the
        bit offset of each checkpoint within its run: every STRIDE ids.
        """
        bits = self.lengths[ids]
        ends = np.concatenate([[0], np.cumsum(bits)])
        first = np.concatenate([[0], np.cumsum(sizes)])
        run_bytes = np.concatenate([[0], np.cumsum(-(-(ends[first[1:]] - ends[first[:-1]]) // 8))])
        inside = ends[:-1] - np.repeat(ends[first[:-1]], sizes)
        at = inside + np.repeat(run_bytes[:-1] * 8, sizes)
        word = at >> 5
        value = self.codes[ids] << (64 - MAX_BITS - (at & 31)).astype(np.uint64)
        n = int(run_bytes[-1]) // 4 + 2
        packed = np.bincount(word, value >> np.uint64(32), n)[:n]
        packed[1:] += np.bincount(word, value & np.uint64(0xFFFFFFFF), n)[:n - 1]
        place = np.arange(len(ids)) - np.repeat(first[:-1], sizes)
        return packed.astype(">u4").tobytes()[:int(run_bytes[-1])], run_bytes, inside[place % STRIDE == 0]

    def decode(self, packed: bytes, checkpoints: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """All ids of a block.  ``checkpoints`` are bit offsets in the block, ``sizes`` the ids that follow each.

        Every checkpoint is a lane; each step reads one id in all lanes.
        """
        data = np.frombuffer(packed + bytes(4), np.uint8).astype(np.uint32)
        window = (data[:-3] << 24) | (data[1:-2] << 16) | (data[2:-1] << 8) | data[3:]
        at = checkpoints.astype(np.int64)
        steps = int(sizes.max(initial=0))
        out = np.empty((steps, len(at)), np.uint32)
        last = len(window) - 1
        for step in range(steps):
            bits = window[np.minimum(at >> 3, last)] >> (32 - MAX_BITS - (at & 7)).astype(np.uint32)
            out[step] = ids = self.table[bits & np.uint32((1 << MAX_BITS) - 1)]
            at += self.lengths[ids]
        return out.T[np.arange(steps) < sizes[:, None]]
