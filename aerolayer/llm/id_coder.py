"""Range coding of token ids under a mixture of order-0, order-1 and order-2 predictions.

A block's ids are laid out in lanes that are coded side by side, one id of
every lane per step, all under one adaptive model.  Each lane has its own
arithmetic coder.  The model mixes three predictions: it stakes a share of the
scale on the id that last followed the previous two, another on the id that
last followed the previous one, and deals out the rest by frequency so far.
The stakes follow how often such predictions have come true.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

LANES = 4096
#: Slots of the coder's scale, and of the order-0 table that is scaled into it.
SCALE_BITS, TABLE_BITS = 24, 20
LOW_RANGE, TOP_RANGE = 1 << 32, 1 << 48
PAIR_BITS = 16
HEADER = struct.Struct("<4sIIIII")
MAGIC = b"IDB1"


class _Model:
    """Adaptive predictions shared by the lanes of one block.

    ``after_one`` and ``after_two`` hold, for each previous id or pair of ids,
    four times the id that followed last plus how often in a row it did, up to 3.
    """

    def __init__(self, symbols: int, lanes: int):
        self.counts, self.symbols = np.zeros(symbols, np.int64), np.arange(symbols, dtype=np.uint32)
        self.after_one = np.zeros(symbols, np.int64)
        self.after_two = np.zeros(1 << PAIR_BITS, np.int64)
        self.hits = np.ones((2, 4), np.int64)
        self.tries = np.full((2, 4), 3, np.int64)
        self.last = np.zeros(lanes, np.int64)
        self.before = np.zeros(lanes, np.int64)
        self.step = 0

    def _weigh(self) -> None:
        """Renew the order-0 table, where every id keeps a slot, and the stakes."""
        spare = (1 << TABLE_BITS) - len(self.counts)
        slots = self.counts * spare // max(1, int(self.counts.sum())) + 1
        slots[0] += (1 << TABLE_BITS) - int(slots.sum())
        self.table = np.concatenate(([0], np.cumsum(slots)))
        self.owners = None
        most = (1 << SCALE_BITS) // 16 * 15
        self.stake_two = self.hits[1] * most // self.tries[1]
        self.stake_one = ((most - self.stake_two)[:, None] * self.hits[0] // self.tries[0]).ravel()

    def predict(self) -> None:
        """Stake shares of the scale on the ids that contexts of one and two ids foretell."""
        if self.step & (self.step - 1) == 0 or self.step % 16 == 0:
            self._weigh()
        self.pair = (self.before * 40503 + self.last * 2654435) & ((1 << PAIR_BITS) - 1)
        self.kept_two, self.kept_one = self.after_two[self.pair], self.after_one[self.last]
        self.two, self.one = self.kept_two >> 2, self.kept_one >> 2
        sure = self.kept_two & 3
        self.first = self.stake_two[sure]
        self.both = self.first + self.stake_one[sure * 4 + (self.kept_one & 3)]
        self.rest = (1 << SCALE_BITS) - self.both

    def place(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and width of each lane's id on the scale: the order-2 stake, then order 1, then order 0."""
        self.right_two, self.right_one = self.two == ids, self.one == ids
        low = self.rest * self.table[ids] >> TABLE_BITS
        end = self.rest * self.table[ids + 1] >> TABLE_BITS
        start = np.where(self.right_two, 0, np.where(self.right_one, self.first, self.both + low))
        stop = np.where(self.right_two, self.first, np.where(self.right_one, self.both, self.both + end))
        return start, stop - start

    def find(self, slot: np.ndarray) -> np.ndarray:
        """The id whose place holds each lane's slot."""
        ids = np.where(slot < self.first, self.two, self.one)
        other = np.flatnonzero(slot >= self.both)
        key = ((slot[other] - self.both[other] + 1 << TABLE_BITS) - 1) // self.rest[other]
        if self.owners is None:  # the id that holds each slot of the order-0 table
            self.owners = np.repeat(self.symbols, np.diff(self.table))
        ids[other] = self.owners[key]
        return ids

    def learn(self, ids: np.ndarray) -> None:
        """Take in the ids just placed."""
        if self.step < 16 or self.step % 8 == 0:
            for k, (kept, right) in enumerate(((self.kept_one, self.right_one), (self.kept_two, self.right_two))):
                self.tries[k] += np.bincount(kept & 3, minlength=4)
                self.hits[k] += np.bincount(kept[right] & 3, minlength=4)
        new, most = ids << 2, ids << 2 | 3
        self.after_one[self.last] = np.where(self.right_one, np.minimum(self.kept_one + 1, most), new)
        self.after_two[self.pair] = np.where(self.right_two, np.minimum(self.kept_two + 1, most), new)
        np.add.at(self.counts, ids, 1)
        self.before, self.last = self.last, ids
        self.step += 1


def _lanes(n: int) -> tuple[int, int]:
    lanes = max(1, min(LANES, n // 64))
    return lanes, -(-n // lanes)


def encode_block(ids: np.ndarray) -> bytes:
    """One self-contained block: header with checksums, lane sizes, coded digits."""
    lanes, steps = _lanes(len(ids))
    symbols = int(ids.max()) + 1 if len(ids) else 1
    if symbols > 1 << TABLE_BITS - 1:
        raise ValueError(f"ids up to {(1 << TABLE_BITS - 1) - 1} can be coded, not {symbols - 1}")
    grid = np.zeros(lanes * steps, np.int64)
    grid[: len(ids)] = ids
    grid = np.ascontiguousarray(grid.reshape(lanes, steps).T)
    model = _Model(symbols, lanes)
    low, span = np.zeros(lanes, np.int64), np.full(lanes, TOP_RANGE - 1)
    digits, used, row = np.zeros((2 * steps + 4, lanes), np.int64), np.zeros(lanes, np.int64), np.arange(lanes)

    def put(which: np.ndarray) -> None:
        now = low[which]
        digits[used[which], which] = now >> 32
        used[which] += 1
        low[which] = (now & LOW_RANGE - 1) << 16

    for now in grid:
        model.predict()
        start, width = model.place(now)
        unit = span >> SCALE_BITS
        low += unit * start
        span = unit * width
        while len(small := np.flatnonzero(span < LOW_RANGE)):
            put(small)
            span[small] <<= 16
        model.learn(now)
    for _ in range(3):
        put(row)
    for k in range(len(digits) - 1, 0, -1):  # a digit may hold a carry for the one before it
        digits[k - 1] += digits[k] >> 16
        digits[k] &= 0xFFFF
    body = used.astype("<u4").tobytes() + digits.T[np.arange(len(digits)) < used[:, None]].astype("<u2").tobytes()
    plain = zlib.crc32(ids.astype("<u4").tobytes())
    return HEADER.pack(MAGIC, len(ids), symbols, len(body), zlib.crc32(body), plain) + body


def decode_block(data: memoryview, at: int = 0) -> tuple[np.ndarray, int]:
    """The ids of the block that begins at ``at``, and where it ends."""
    magic, n, symbols, size, coded, plain = HEADER.unpack_from(data, at)
    body = data[at + HEADER.size : at + HEADER.size + size]
    if magic != MAGIC or len(body) != size or zlib.crc32(body) != coded:
        raise ValueError("damaged block of token ids: its coded bytes do not match their checksum")
    lanes, steps = _lanes(n)
    used = np.frombuffer(body, "<u4", lanes).astype(np.int64)
    digits = np.append(np.frombuffer(body, "<u2", offset=4 * lanes), np.zeros(4, np.uint16)).astype(np.int64)
    at_digit = np.cumsum(used) - used
    value = digits[at_digit] << 32 | digits[at_digit + 1] << 16 | digits[at_digit + 2]
    at_digit += 3
    span, model = np.full(lanes, TOP_RANGE - 1), _Model(symbols, lanes)
    grid = np.empty((steps, lanes), np.int64)
    for k in range(steps):
        model.predict()
        unit = span >> SCALE_BITS
        slot = np.minimum(value // unit, (1 << SCALE_BITS) - 1)
        grid[k] = now = model.find(slot)
        start, width = model.place(now)
        value -= unit * start
        span = unit * width
        while len(small := np.flatnonzero(span < LOW_RANGE)):
            value[small] = value[small] << 16 | digits[at_digit[small]]
            at_digit[small] += 1
            span[small] <<= 16
        model.learn(now)
    ids = grid.T.reshape(-1)[:n].astype("<u4")
    if zlib.crc32(ids.tobytes()) != plain:
        raise ValueError("damaged block of token ids: the decoded ids do not match their checksum")
    return ids, at + HEADER.size + size
