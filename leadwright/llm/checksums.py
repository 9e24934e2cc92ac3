"""CRC-32C of many byte strings at once, as length-delimited record files carry it."""

from __future__ import annotations

import numpy as np

POLYNOMIAL = 0x82F63B78
LANE_WORDS = 64


def _byte_tables() -> np.ndarray:
    """``tables[k][b]``: the state after byte ``b`` and ``k`` zero bytes."""
    first = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        first = np.where(first & 1, first >> 1 ^ POLYNOMIAL, first >> 1).astype(np.uint32)
    tables = [first]
    for _ in range(3):
        tables.append(tables[-1] >> 8 ^ first[tables[-1] & 255])
    return np.stack(tables)


def _lookup(tables: np.ndarray, state: np.ndarray) -> np.ndarray:
    return (
        tables[3][state & 255] ^ tables[2][state >> 8 & 255] ^ tables[1][state >> 16 & 255] ^ tables[0][state >> 24]
    )


WORD_TABLES = _byte_tables()


def _lane_tables() -> np.ndarray:
    """The same for states that a whole lane of zeros follows."""
    state = np.arange(256, dtype=np.uint32) << np.array([[24], [16], [8], [0]], np.uint32)
    for _ in range(LANE_WORDS):
        state = _lookup(WORD_TABLES, state)
    return state


LANE_TABLES = _lane_tables()


def crc32c(messages: list[bytes]) -> np.ndarray:
    """CRC-32C of each message of at least four bytes.

    A checksum is linear in its message, and zeros before a message change nothing once the start
    value is mixed into the first four bytes. So all messages are padded in front to whole lanes,
    every lane is summed at the same time, and the lanes of a message are then joined in order.
    """
    if not messages:
        return np.zeros(0, np.uint32)
    sizes = np.array([len(message) for message in messages])
    lanes = -(-sizes // (4 * LANE_WORDS))
    ends = np.cumsum(lanes)
    padding = lanes * 4 * LANE_WORDS - sizes
    data = np.frombuffer(
        b"".join(part for pad, message in zip(padding, messages, strict=True) for part in (bytes(pad), message)),
        np.uint8,
    ).copy()
    starts = ends * 4 * LANE_WORDS - sizes
    data[(starts[:, None] + np.arange(4)).ravel()] ^= 255
    lane_state = np.zeros(ends[-1], np.uint32)
    for words in data.view("<u4").reshape(-1, LANE_WORDS).T:
        lane_state = _lookup(WORD_TABLES, lane_state ^ words)
    state = np.zeros(len(messages), np.uint32)
    active = np.arange(len(messages))
    for place in range(lanes.max()):
        active = active[lanes[active] > place]
        state[active] = _lookup(LANE_TABLES, state[active]) ^ lane_state[ends[active] - lanes[active] + place]
    return state ^ np.uint32(0xFFFFFFFF)


def masked(checksums: np.ndarray) -> np.ndarray:
    """Rotated and shifted, so that a checksum stored among data does not weaken a later one."""
    return (checksums >> 15 | checksums << 17) + np.uint32(0xA282EAD8)
