"""Context-mixing range coder for token ids.

Ids are cut into blocks that are coded independently, each with its checksum.
Three predictors drive the coder: what followed the last two ids in this
block (order 2), what followed the last id (order 1), and how often each id
occurs in the file (order 0).  How far the first two are trusted is learned as
the block goes on, from how often they were right with the same record of
success and in the block as a whole.  An id is coded as "order 2 is right",
"order 1 is right", or neither and then by its order-0 frequency.  If a file
has more distinct ids than the frequencies can tell apart, neighbouring ids
share one, and the id's place among them follows.

All blocks of a file are coded side by side, one id of each at a time, so that
numpy works on thousands of blocks at once.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import numpy as np

BLOCK_IDS = 4096
SLOTS = 2048  # remembered contexts of each order in a block
FLAG_BITS, ID_BITS = 12, 16
MAGIC = b"IDS1"

U = np.uint64
TOP, LOW32, MASK = U(1 << 32), U(32), U((1 << 48) - 1)


class _Mixer:
    """The predictors of all blocks, and how far each is trusted."""

    def __init__(self, lanes: int):
        self.base = np.arange(lanes) * SLOTS
        self.row = np.arange(lanes) * 32
        self.next1, self.next2 = np.zeros(lanes * SLOTS, np.int32), np.zeros(lanes * SLOTS, np.int32)
        self.sure1, self.sure2 = np.zeros(lanes * SLOTS, np.int8), np.zeros(lanes * SLOTS, np.int8)
        self.rate1, self.rate2 = np.full(lanes * 32, 512, np.int32), np.full(lanes * 32, 512, np.int32)
        self.all1, self.all2 = np.full(lanes, 512, np.int32), np.full(lanes, 512, np.int32)
        self.last, self.before = np.zeros(lanes, np.int64), np.zeros(lanes, np.int64)

    def predict(self, m: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Both predicted ids of the first ``m`` blocks and the chances, of 4096, that they are right."""
        last = self.last[:m]
        self.at1 = self.base[:m] + (last * 40503 >> 5 & SLOTS - 1)
        self.at2 = self.base[:m] + ((last * 40503 + self.before[:m] * 60493) >> 5 & SLOTS - 1)
        two, one = self.next2[self.at2], self.next1[self.at1]
        self.of2, self.of1 = self.sure2[self.at2], self.sure1[self.at1]
        self.state = self.row[:m] + self.of2 * 4 + self.of1 + 16 * (two == one)
        self.seen2, self.seen1 = self.rate2[self.state], self.rate1[self.state]
        return two, one, (self.seen2 + self.all2[:m] >> 1) * 2040 // 4096 + 4, (self.seen1 + self.all1[:m] >> 1) * 2040 // 4096 + 4

    def learn(self, ids: np.ndarray, two: np.ndarray, one: np.ndarray) -> None:
        m = len(ids)
        right2, right1 = ids == two, ids == one
        up2, up1 = right2 * 4095, right1 * 4095
        self.rate2[self.state] = self.seen2 + (up2 - self.seen2 >> 4)
        self.rate1[self.state] = self.seen1 + (up1 - self.seen1 >> 4)
        self.all2[:m] += up2 - self.all2[:m] >> 5
        self.all1[:m] += up1 - self.all1[:m] >> 5
        self.sure2[self.at2] = np.minimum(self.of2 + 1, 3) * right2
        self.sure1[self.at1] = np.minimum(self.of1 + 1, 3) * right1
        self.next2[self.at2] = self.next1[self.at1] = ids
        self.before[:m], self.last[:m] = self.last[:m], ids


def place_bits(distinct: int) -> int:
    """How many bits tell apart the ids that share a frequency."""
    return 0 if distinct <= 1 << ID_BITS else (distinct - 1).bit_length() - ID_BITS + 1


def frequencies(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct ids, and the shares of 65,536, one at least, of each id or group of neighbouring ids."""
    known, counts = np.unique(ids, return_counts=True)
    counts = np.add.reduceat(counts, np.arange(0, len(known), 1 << place_bits(len(known))))
    share = 1 + (counts * ((1 << ID_BITS) - len(counts)) // counts.sum())
    share[counts.argmax()] += (1 << ID_BITS) - share.sum()
    return known.astype(np.uint32), share.astype(np.uint32)


def encode(ids: np.ndarray) -> bytes:
    """A checksummed container of the ids (0 to 2**31 - 1), empty or not."""
    known, share = frequencies(ids) if len(ids) else (np.zeros(0, np.uint32), np.zeros(0, np.uint32))
    table = zlib.compress(known.astype("<u4").tobytes() + (share - (len(share) > 0)).astype("<u2").tobytes())
    lengths = np.diff(np.append(np.arange(0, len(ids), BLOCK_IDS), len(ids)))
    lanes, spare = len(lengths), place_bits(len(known))
    head = MAGIC + struct.pack("<QIII", len(ids), len(known), len(table), zlib.crc32(table)) + table
    if not lanes:
        return head
    starts = np.cumsum(share.astype(U)) - share

    def side_by_side(values: np.ndarray) -> np.ndarray:
        grid = np.zeros((lanes, BLOCK_IDS), np.int32)
        grid.ravel()[:len(ids)] = values
        return np.ascontiguousarray(grid.T)

    grid, places = side_by_side(ids), side_by_side(np.searchsorted(known, ids))
    out, filled = np.zeros((lanes, (3 if spare else 2) * BLOCK_IDS + 4), np.uint16), np.zeros(lanes, np.int64)
    low, span = np.zeros(lanes, U), np.full(lanes, MASK, U)
    mixer, share = _Mixer(lanes), share.astype(U)

    def put(at, start: np.ndarray, size: np.ndarray, bits: int) -> None:
        part = span[at] >> U(bits)
        value, width = low[at] + part * start, part * size
        over = np.flatnonzero(value > MASK)
        if len(over):
            carry = over if isinstance(at, slice) else at[over]
            place = filled[carry] - 1
            while len(carry):
                out[carry, place] += np.uint16(1)
                more = out[carry, place] == 0
                carry, place = carry[more], place[more] - 1
            value &= MASK
        low[at], span[at] = value, width
        short = np.flatnonzero(width < TOP)
        if len(short):
            lane = short if isinstance(at, slice) else at[short]
            out[lane, filled[lane]] = (value[short] >> LOW32).astype(np.uint16)
            filled[lane] += 1
            low[lane], span[lane] = (value[short] << U(16)) & MASK, width[short] << U(16)

    for t in range(lengths[0]):
        m = lanes if t < lengths[-1] else lanes - 1
        now = grid[t, :m]
        two, one, trust2, trust1 = mixer.predict(m)
        right2 = now == two
        right1 = ~right2 & (now == one)
        start = np.where(right2, 0, np.where(right1, trust2, trust2 + trust1))
        size = np.where(right2, trust2, np.where(right1, trust1, (1 << FLAG_BITS) - trust2 - trust1))
        put(slice(0, m), start.astype(U), size.astype(U), FLAG_BITS)
        new = np.flatnonzero(~(right2 | right1))
        rank = places[t, new]
        put(new, starts[rank >> spare], share[rank >> spare], ID_BITS)
        if spare:
            put(new, (rank & (1 << spare) - 1).astype(U), np.ones(len(new), U), spare)
        mixer.learn(now, two, one)
    for k in (32, 16, 0):
        out[np.arange(lanes), filled] = (low >> U(k)).astype(np.uint16)
        filled += 1
    own = ids.astype("<u4", copy=False)
    sums = [zlib.crc32(own[i * BLOCK_IDS:(i + 1) * BLOCK_IDS]) for i in range(lanes)]
    index = np.column_stack([filled, sums]).astype("<u4").tobytes()
    return b"".join([head, index, *(out[i, :n].astype("<u2").tobytes() for i, n in enumerate(filled))])


def decode(data: bytes) -> np.ndarray:
    """The ids of a container; ValueError if a checksum does not fit."""
    if data[:4] != MAGIC:
        raise ValueError("not a container of token ids")
    total, n, size, check = struct.unpack_from("<QIII", data, 4)
    table = data[24:24 + size]
    if zlib.crc32(table) != check:
        raise ValueError("the frequency table is damaged")
    if not total:
        return np.zeros(0, np.uint32)
    table = zlib.decompress(table)
    known, share = np.frombuffer(table, "<u4", n), np.frombuffer(table, "<u2", -1, 4 * n).astype(np.int64) + 1
    starts = (np.cumsum(share) - share).astype(U)
    rank_of, spare = np.repeat(np.arange(len(share)), share), place_bits(n)
    lanes = -(-total // BLOCK_IDS)
    index = np.frombuffer(data, "<u4", 2 * lanes, 24 + size).reshape(-1, 2).astype(np.int64)
    words = np.append(np.frombuffer(data, "<u2", index[:, 0].sum(), 24 + size + 8 * lanes), np.zeros(4, np.uint16)).astype(U)
    place = np.cumsum(index[:, 0]) - index[:, 0]
    code = words[place] << U(32) | words[place + 1] << U(16) | words[place + 2]
    place += 3
    span, share, mixer = np.full(lanes, MASK, U), share.astype(U), _Mixer(lanes)
    grid = np.zeros((BLOCK_IDS, lanes), np.int32)

    def take(at, start: np.ndarray, size: np.ndarray, part: np.ndarray) -> None:
        rest, width = code[at] - part * start, part * size
        code[at], span[at] = rest, width
        short = np.flatnonzero(width < TOP)
        if len(short):
            lane = short if isinstance(at, slice) else at[short]
            code[lane], span[lane] = rest[short] << U(16) | words[place[lane]], width[short] << U(16)
            place[lane] += 1

    tail = total - (lanes - 1) * BLOCK_IDS
    for t in range(min(BLOCK_IDS, total)):
        m = lanes if t < tail else lanes - 1
        two, one, trust2, trust1 = mixer.predict(m)
        part = span[:m] >> U(FLAG_BITS)
        value = np.minimum(code[:m] // part, U((1 << FLAG_BITS) - 1)).astype(np.int64)
        right2 = value < trust2
        right1 = ~right2 & (value < trust2 + trust1)
        start = np.where(right2, 0, np.where(right1, trust2, trust2 + trust1))
        size = np.where(right2, trust2, np.where(right1, trust1, (1 << FLAG_BITS) - trust2 - trust1))
        take(slice(0, m), start.astype(U), size.astype(U), part)
        now = np.where(right2, two, one)
        new = np.flatnonzero(~(right2 | right1))
        part = span[new] >> U(ID_BITS)
        rank = rank_of[np.minimum(code[new] // part, U((1 << ID_BITS) - 1)).astype(np.int64)]
        take(new, starts[rank], share[rank], part)
        if spare:
            part = span[new] >> U(spare)
            place_in = np.minimum(code[new] // part, U((1 << spare) - 1))
            take(new, place_in, np.ones(len(new), U), part)
            rank = np.minimum(rank << spare | place_in.astype(np.int64), n - 1)  # a damaged block may lead beyond the last id
        now[new] = known[rank]
        mixer.learn(now, two, one)
        grid[t, :m] = now
    ids = np.ascontiguousarray(grid.T).ravel()[:total].astype("<u4")
    for i in range(lanes):
        if zlib.crc32(ids[i * BLOCK_IDS:(i + 1) * BLOCK_IDS]) != index[i, 1]:
            raise ValueError(f"block {i} is damaged")
    return ids


def per_document(ids: np.ndarray, counts: np.ndarray) -> Iterator[np.ndarray]:
    ends = np.cumsum(counts)
    for end, n in zip(ends, counts):
        yield ids[end - n:end]
