"""Canonical length-limited Huffman codes over token ids, packed and read with NumPy."""

from __future__ import annotations

import numpy as np

MAX_BITS = 20
LANE = 256               # tokens between two checkpoints


def code_lengths(counts: np.ndarray, max_bits: int = MAX_BITS) -> np.ndarray:
    """Optimal code lengths of at most ``max_bits`` by package-merge; unused symbols get 0."""
    lengths = np.zeros(len(counts), np.uint8)
    used = np.flatnonzero(counts)
    if len(used) < 2:
        lengths[used] = 1
        return lengths
    if len(used) > 1 << max_bits:
        raise ValueError(f"{len(used)} symbols do not fit into {max_bits} bits")
    order = used[np.argsort(counts[used], kind="stable")]
    weights = counts[order].astype(np.float64)
    level, packages = weights, []                 # packages: whether each item of a level is a pair
    for _ in range(max_bits - 1):
        pairs = level[:len(level) // 2 * 2].reshape(-1, 2).sum(1)
        both = np.concatenate([weights, pairs])
        place = np.argsort(both, kind="stable")
        packages.append(place >= len(weights))
        level = both[place]
    taken = 2 * len(used) - 2
    for is_pair in reversed(packages):
        pairs = int(is_pair[:taken].sum())
        lengths[order[:taken - pairs]] += 1
        taken = 2 * pairs
    lengths[order[:taken]] += 1
    return lengths


def canonical_codes(lengths: np.ndarray) -> np.ndarray:
    """Codes in order of length, then of symbol, so that the lengths alone describe the code."""
    order = np.lexsort((np.arange(len(lengths)), lengths))
    order = order[lengths[order] > 0]
    codes = np.zeros(len(lengths), np.uint64)
    if len(order):
        top = int(lengths.max())
        steps = np.uint64(1) << (top - lengths[order].astype(np.uint64)).astype(np.uint64)
        codes[order] = (np.cumsum(steps) - steps) >> (top - lengths[order]).astype(np.uint64)
    return codes


def pack(ids: np.ndarray, codes: np.ndarray, lengths: np.ndarray) -> tuple[bytes, np.ndarray]:
    """The bits of ``ids`` in big-endian 32-bit words, and the bit offset of every LANE-th token."""
    if not len(ids):
        return b"", np.empty(0, np.int32)
    size = lengths[ids].astype(np.int64)
    at = np.cumsum(size) - size
    word = at >> 5
    bits = codes[ids] << (64 - size - (at & 31)).astype(np.uint64)
    first = np.flatnonzero(np.diff(word, prepend=-1))      # codes are shorter than a word, so none is skipped
    merged = np.bitwise_or.reduceat(bits, first)
    out = np.zeros(len(merged) + 1, np.uint64)
    out[:-1] = merged >> np.uint64(32)
    out[1:] |= merged & np.uint64(0xFFFFFFFF)
    return out.astype(">u4").tobytes(), at[::LANE].astype(np.int32)


class Decoder:
    """Looks up the next ``max(lengths)`` bits in one table; all lanes advance together."""

    def __init__(self, lengths: np.ndarray):
        self.top = int(lengths.max(initial=0))
        order = np.lexsort((np.arange(len(lengths)), lengths))
        order = order[lengths[order] > 0]
        spans = 1 << (self.top - lengths[order].astype(np.int64))
        self.symbol = np.repeat(order, spans).astype(np.uint32)
        self.size = np.repeat(lengths[order], spans).astype(np.int64)
        missing = (1 << self.top) - len(self.symbol)       # a code of one symbol leaves half of the table free
        self.symbol, self.size = np.pad(self.symbol, (0, missing)), np.pad(self.size, (0, missing), constant_values=1)

    def unpack(self, payloads: list[bytes], checkpoints: list[np.ndarray], tokens: list[int]) -> list[np.ndarray]:
        """The ids of each payload; every checkpoint starts a lane of its own."""
        starts = np.cumsum([0] + [len(p) for p in payloads[:-1]]) * 8
        words = np.frombuffer(b"".join(payloads) + bytes(LANE * MAX_BITS // 8 + 8), ">u4").astype(np.uint64)
        pairs = (words[:-1] << np.uint64(32)) | words[1:]
        at = np.concatenate([c.astype(np.int64) + s for c, s in zip(checkpoints, starts)])
        out = np.empty((LANE, len(at)), np.uint32)
        for step in range(LANE):
            code = (pairs[at >> 5] >> (64 - self.top - (at & 31)).astype(np.uint64)).astype(np.int64) & ((1 << self.top) - 1)
            out[step] = self.symbol[code]
            at += self.size[code]
        lanes = np.cumsum([0] + [len(c) for c in checkpoints])
        flat = np.ascontiguousarray(out.T)
        return [flat[a:b].ravel()[:n] for a, b, n in zip(lanes, lanes[1:], tokens)]
