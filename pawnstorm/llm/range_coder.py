"""Adaptive range coder for blocks of token ids.

Every id is coded with a mix of three predictions that learn as the block goes
on: the id that last followed the same two ids (order 2), the one that last
followed the same id (order 1), and how often each id has occurred (order 0).
How far each is trusted depends on how often it was right lately, counted apart
for guesses that agree or differ and for what was right one id earlier.

A block starts with fresh tables and has its own checksum, so each can be read
alone.  It is cut into lanes of ``STEPS`` ids that advance together as arrays
and learn from each other.  Each lane is one number (the range variant of
asymmetric numeral systems), which grows with each id, the less the larger the
id's share of the range is.  When it gets too large, its lower 32 bits move to a
stream of words that all lanes share.  Numbers are built from the last id to the
first, so that they can be taken apart from the first to the last.
"""

from __future__ import annotations

import zlib

import numpy as np

STEPS = 256
BLOCK = 4096 * STEPS
_IDS = 1 << 16
_PAIRS = 1 << 18
# Weight of one occurrence, where an id never seen has weight 1.
_SEEN = 16
# Counts become shares after 1, 2, 4, 8 and 16 steps, and then each time after so many.
_REFRESH = 32
# Bits of the shares of outcomes (which prediction is right), of ids by order 0, and of both.
_TRUST, _COMMON = 11, 20
_RANGE = np.uint64(_TRUST + _COMMON)
# A lane's number stays between this and 2**63.
_LEAST = np.uint64(1 << (_TRUST + _COMMON))
_WORD = np.uint64(32)


def _shares(weights: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Start and size of each weight's share of ``2**bits``, by rows; every share is at least 1."""
    count = weights.shape[-1]
    ends = np.cumsum(weights, axis=-1)
    ends = ends * ((1 << bits) - count) // ends[..., -1:] + np.arange(1, count + 1)
    sizes = np.diff(ends, axis=-1, prepend=0)
    return ends - sizes, sizes


class _Model:
    """What a block has taught so far, and where its lanes stand."""

    def __init__(self, lanes: int, decodes: bool):
        self.after_one = np.zeros(_IDS, np.int64)
        self.after_two = np.zeros(_PAIRS, np.int64)
        self.last = self.before = np.zeros(lanes, np.int64)
        # Six contexts by four outcomes: order 2 is right, else order 1, else neither; the fourth never occurs.
        self.case = np.full(lanes, 2)
        self.cases = np.tile([1, 1, 1, 0], 6)
        self.weights = np.ones(_IDS, np.int64)
        self.waiting: list[tuple[np.ndarray, np.ndarray]] = []
        self.steps = 0
        self.decodes = decodes
        self._share_out()

    def _share_out(self) -> None:
        if self.waiting:
            ids, cases = map(np.concatenate, zip(*self.waiting))
            self.weights += _SEEN * np.bincount(ids, minlength=_IDS)
            self.cases += np.bincount(cases, minlength=24)
            self.waiting = []
        start, trust = _shares(self.cases.reshape(6, 4), _TRUST)
        self.case_start, self.trust = (start.ravel() << _COMMON).astype(np.uint64), trust.ravel().astype(np.uint64)
        start, size = _shares(self.weights, _COMMON)
        # The last entry is for guesses, which take the whole share of their outcome.
        self.start = np.append(start, 0).astype(np.uint64)
        self.size = np.append(size, 1 << _COMMON).astype(np.uint64)
        if self.decodes:
            self.case_at = np.repeat(np.arange(24), trust.ravel())
            self.id_at = np.repeat(np.arange(_IDS, dtype=np.uint16), size)

    def predict(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Guesses of order 2 and 1, and the first case of each lane's context."""
        self.pair = (self.last * 40503 + self.before * 30011) & (_PAIRS - 1)
        two, one = self.after_two[self.pair], self.after_one[self.last]
        return two, one, (self.case & 3) * 8 + (two == one) * 4

    def learn(self, ids: np.ndarray, case: np.ndarray) -> None:
        self.after_two[self.pair] = ids
        self.after_one[self.last] = ids
        self.before, self.last, self.case = self.last, ids, case
        self.waiting.append((ids, case))
        self.steps += 1
        if self.steps % _REFRESH == 0 or self.steps & (self.steps - 1) == 0:
            self._share_out()

    def interval(self, ids: np.ndarray, case: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and size of each lane's id in the range."""
        entry, trust = np.where(case & 3 == 2, ids, _IDS), self.trust[case]
        return self.case_start[case] + self.start[entry] * trust, self.size[entry] * trust


def _lanes(size: int) -> int:
    return -(-size // STEPS)


def encode_block(ids: np.ndarray) -> bytes:
    """Code of up to ``BLOCK`` ids below 65,536: the lanes' numbers, then the words they share."""
    lanes = _lanes(len(ids))
    # The last lane is filled up with zeros, which cost next to nothing.
    steps = np.zeros(lanes * STEPS, np.int64)
    steps[: len(ids)] = ids
    steps = np.ascontiguousarray(steps.reshape(lanes, STEPS).T)
    model, intervals = _Model(lanes, False), []
    for now in steps if lanes else ():
        two, one, case = model.predict()
        case += np.where(two == now, 0, 2 - (one == now))
        intervals.append(model.interval(now, case))
        model.learn(now, case)
    number, words = np.full(lanes, _LEAST), []
    for start, size in reversed(intervals):
        full = (number >> _WORD >= size).nonzero()[0]
        words.append(number[full].astype("<u4"))
        number[full] >>= _WORD
        whole = number // size
        number += whole * (_LEAST - size) + start
    return number.astype("<u8").tobytes() + b"".join(w.tobytes() for w in reversed(words))


def decode_block(code: bytes, size: int) -> np.ndarray:
    """Inverse of :func:`encode_block` for a block of ``size`` ids.

    A damaged code raises ``ValueError`` or gives wrong ids, which their checksum shows.
    """
    lanes = _lanes(size)
    if len(code) < 8 * lanes or len(code) % 4:
        raise ValueError("the code of a block is damaged")
    number = np.frombuffer(code, "<u8", lanes).astype(np.uint64)
    words, used = np.frombuffer(code, "<u4", offset=8 * lanes), 0
    steps = np.zeros((STEPS, lanes), np.int64)
    model = _Model(lanes, True)
    for step in range(STEPS if lanes else 0):
        two, one, case = model.predict()
        point = number & (_LEAST - np.uint64(1))
        case = model.case_at[(case << _TRUST - 2) + (point >> np.uint64(_COMMON)).astype(np.int64)]
        right = case & 3
        if right.max() == 3:
            raise ValueError("the code of a block is damaged")
        among = (point - model.case_start[case]) // model.trust[case]
        now = np.where(right == 0, two, np.where(right == 1, one, model.id_at[among.astype(np.int64)]))
        start, share = model.interval(now, case)
        number = (number >> _RANGE) * share + point - start
        low = (number < _LEAST).nonzero()[0]
        if used + len(low) > len(words):
            raise ValueError("the code of a block is damaged")
        number[low] = number[low] << _WORD | words[used : used + len(low)]
        used += len(low)
        steps[step] = now
        model.learn(now, case)
    if used < len(words) or (number != _LEAST).any():
        raise ValueError("the code of a block is damaged")
    return steps.T.reshape(-1)[:size].astype(np.uint16)


def checksum(ids: np.ndarray) -> int:
    """CRC-32 of ids as little-endian unsigned 32-bit integers."""
    return zlib.crc32(ids.astype("<u4").tobytes())
