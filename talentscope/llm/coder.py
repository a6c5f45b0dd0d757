"""An adaptive context-mixing range coder for token ids.

Ids are cut into blocks that start from a fresh state each, so any block can be read alone.
For every id the last two ids and the last one each predict a successor. How often such
predictions held so far in the block, at their present confidence, divides the probability
between them and an order-0 model. That model holds the id frequencies of the whole segment
and is stored with it. The range coder turns these probabilities into 32-bit digits.

All blocks of a segment are coded side by side, one id of each per step, with numpy.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np

BLOCK_IDS = 1024
IDS = 1 << 16
CONTEXTS = 1 << 8
#: Predictions and the order-0 model share 256 parts of IDS units each; every one keeps at least one part.
_PARTS, _FREE_PARTS = 256, 253
_WIDTH_BITS, _KEPT_BITS = 62, 30


@dataclass(frozen=True)
class CodedIds:
    """A segment: its order-0 frequencies and its blocks, each after a checksum."""

    frequencies: bytes
    blocks: list[bytes]


def order_zero(ids: np.ndarray) -> np.ndarray:
    """Frequencies of all ids, scaled to the sum IDS; an id that occurs has at least 1."""
    counts = np.bincount(ids, minlength=IDS)
    seen = counts > 0
    scaled = np.where(seen, 1 + counts * (IDS - int(seen.sum())) // max(1, len(ids)), 0)
    scaled[np.argmax(scaled)] += IDS - scaled.sum()
    return scaled


class _Encoder:
    """Range encoders of several blocks; a digit may hold a carry until finish()."""

    def __init__(self, lanes: int, steps: int) -> None:
        self.low = np.zeros(lanes, np.int64)
        self.range = np.full(lanes, 1 << _WIDTH_BITS, np.int64)
        self.digits = np.empty((lanes, steps + 2), np.int64)
        self.first = np.arange(lanes) * (steps + 2)
        self.next = self.first.copy()

    def narrow(self, unit: np.ndarray, start: np.ndarray, count: np.ndarray) -> None:
        """Keep the part of each range that begins at start and is count units wide."""
        active = len(unit)
        low, width = self.low[:active] + unit * start, unit * count
        small = width < 1 << _KEPT_BITS
        self.digits.reshape(-1)[self.next[:active]] = low >> _KEPT_BITS
        self.next[:active] += small
        shift = small * 32
        self.low[:active] = np.where(small, low & ((1 << _KEPT_BITS) - 1), low) << shift
        self.range[:active] = width << shift

    def finish(self) -> list[bytes]:
        out = []
        for row, used, low in zip(self.digits, self.next - self.first, self.low, strict=True):
            row[used : used + 2] = low >> _KEPT_BITS, (low & ((1 << _KEPT_BITS) - 1)) << 2
            digits = row[: used + 2]
            while (carry := digits >> 32).any():
                digits &= 0xFFFFFFFF
                digits[:-1] += carry[1:]
            out.append(digits.astype("<u4").tobytes())
        return out


class _Decoder:
    """Range decoders of several blocks; low is the coded value above the encoder's own low end."""

    def __init__(self, blocks: list[bytes]) -> None:
        longest = max(map(len, blocks)) // 4 + 2
        digits = np.zeros((len(blocks), longest), np.int64)
        for row, block in zip(digits, blocks, strict=True):
            row[: len(block) // 4] = np.frombuffer(block, "<u4")
        # The encoder's first digit holds the top bits of a range, so later digits follow at an offset.
        ahead = (digits[:, :-1] << _KEPT_BITS | digits[:, 1:] >> 2) & 0xFFFFFFFF
        self.low = digits[:, 0] >> 2 << 32 | ahead[:, 0]
        self.range = np.full(len(blocks), 1 << _WIDTH_BITS, np.int64)
        self.digits = ahead.reshape(-1)
        self.next = np.arange(len(blocks)) * (longest - 1) + 1

    def narrow(self, unit: np.ndarray, start: np.ndarray, count: np.ndarray) -> None:
        """Follow the encoder."""
        active = len(unit)
        low, width = self.low[:active] - unit * start, unit * count
        small = width < 1 << _KEPT_BITS
        shift = small * 32
        self.low[:active] = low << shift | self.digits.take(self.next[:active], mode="clip") * small
        self.range[:active] = width << shift
        self.next[:active] += small


class _Prediction:
    """What last followed each context of one order, and how often in a row (0 to 3) that had been foreseen."""

    def __init__(self, lanes: int) -> None:
        self.seen = np.zeros(lanes * CONTEXTS, np.int32)
        self.chance = np.full(lanes * 16, _PARTS * _FREE_PARTS // 8, np.int64)

    def look_up(self, place: np.ndarray) -> None:
        self.place, entry = place, self.seen.take(place, mode="clip")
        self.guess, self.trust = entry >> 2, entry & 3

    def parts(self, state: np.ndarray) -> np.ndarray:
        """The share of probability that predictions in this state have earned."""
        self.state, self.earned = state, self.chance.take(state, mode="clip")
        return (self.earned >> 8) + 1

    def learn(self, ids: np.ndarray, right: np.ndarray, used: np.ndarray) -> None:
        self.chance[self.state] = self.earned + ((used * (_PARTS * _FREE_PARTS) - self.earned) >> 5)
        self.seen[self.place] = (ids << 2) + np.minimum(self.trust + 1, 3) * right


class _Model:
    """Context predictions of several blocks, each on its own, over shared order-0 frequencies."""

    def __init__(self, lanes: int, frequencies: np.ndarray) -> None:
        self.count = frequencies.astype(np.int64)
        self.start = np.cumsum(self.count) - self.count
        self.id_at = np.repeat(np.arange(IDS), frequencies)
        self.one, self.two = _Prediction(lanes), _Prediction(lanes)
        self.contexts, self.states = np.arange(lanes) * CONTEXTS, np.arange(lanes) * 16
        self.last = self.before = np.zeros(lanes, np.int64)

    def step(self, coder: _Encoder | _Decoder, active: int, ids: np.ndarray | None) -> np.ndarray:
        """Code one id of each of the first blocks and learn from it."""
        one, two, last = self.one, self.two, self.last[:active]
        one.look_up(self.contexts[:active] + (last & (CONTEXTS - 1)))
        two.look_up(self.contexts[:active] + (last * 37 + self.before[:active] & (CONTEXTS - 1)))
        state = self.states[:active] + two.trust * 4 + one.trust
        second, first = two.parts(state), one.parts(state)
        guessed = second + first
        rest = _PARTS - guessed
        unit = coder.range[:active] >> 24
        if ids is None:
            value = coder.low[:active].view(np.uint64) // unit.view(np.uint64)
            value = value.view(np.int64)
            by_two, by_any = value < second << 16, value < guessed << 16
            new = self.id_at.take(((value - (guessed << 16)) / rest).astype(np.int64), mode="clip")
            ids = np.where(by_any, np.where(by_two, two.guess, one.guess), new)
        else:
            by_two = ids == two.guess
            by_any = by_two | (ids == one.guess)
        by_one = by_any ^ by_two
        start = np.where(by_any, (second << 16) * by_one, (guessed << 16) + self.start.take(ids) * rest)
        count = np.where(by_any, np.where(by_two, second, first) << 16, self.count.take(ids) * rest)
        coder.narrow(unit, start, count)
        one.learn(ids, ids == one.guess, by_one)
        two.learn(ids, ids == two.guess, by_two)
        self.before, self.last = last, ids
        return ids


def encode_ids(ids: np.ndarray) -> CodedIds:
    """Code ids below IDS in blocks of BLOCK_IDS."""
    if len(ids) and not 0 <= int(ids.min()) <= int(ids.max()) < IDS:
        raise ValueError(f"ids must lie between 0 and {IDS - 1}")
    lanes = -(-len(ids) // BLOCK_IDS)
    if not lanes:
        return CodedIds(b"", [])
    frequencies = order_zero(ids)
    last = len(ids) - (lanes - 1) * BLOCK_IDS
    table = np.zeros((lanes, BLOCK_IDS), np.uint16)
    table.reshape(-1)[: len(ids)] = ids
    by_step = np.ascontiguousarray(table.T)
    steps = BLOCK_IDS if lanes > 1 else last
    coder, model = _Encoder(lanes, steps), _Model(lanes, frequencies)
    for step in range(steps):
        active = lanes if step < last else lanes - 1
        model.step(coder, active, by_step[step, :active].astype(np.int64))
    blocks = [zlib.crc32(block).to_bytes(4, "little") + block for block in coder.finish()]
    return CodedIds(zlib.compress(frequencies.astype("<u4").tobytes(), 1), blocks)


def decode_ids(coded: CodedIds, lengths: list[int]) -> np.ndarray:
    """The ids of a segment's blocks, or of some of them, whose lengths are given; a damaged block raises ValueError."""
    if not coded.blocks:
        return np.zeros(0, np.int64)
    for number, block in enumerate(coded.blocks):
        if zlib.crc32(block[4:]) != int.from_bytes(block[:4], "little"):
            raise ValueError(f"block {number} is damaged")
    sizes = np.array(lengths)
    longest_first = np.argsort(-sizes, kind="stable")
    active = np.searchsorted(np.sort(sizes), np.arange(sizes.max()), side="right")
    out = np.zeros((sizes.max(), len(sizes)), np.uint16)
    frequencies = np.frombuffer(zlib.decompress(coded.frequencies), "<u4").astype(np.int64)
    coder = _Decoder([coded.blocks[number][4:] for number in longest_first])
    model = _Model(len(sizes), frequencies)
    for step, ended in enumerate(active):
        out[step, : len(sizes) - ended] = model.step(coder, len(sizes) - int(ended), None)
    table = np.empty((len(sizes), sizes.max()), np.uint16)
    table[longest_first] = out.T
    return table[np.arange(sizes.max()) < sizes[:, None]]
