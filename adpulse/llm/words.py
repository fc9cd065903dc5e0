"""64-bit hashes of the words of a text, computed for all its bytes at once."""

from __future__ import annotations

import hashlib
import re

import numpy as np

BLOCK = 1 << 20
_BYTES = np.random.Generator(np.random.PCG64(20)).integers(1, 2**63, 256, dtype=np.uint64)
_BYTES[ord("A"):ord("Z") + 1] = _BYTES[ord("a"):ord("z") + 1]
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 2**64))
with np.errstate(over="ignore"):
    _POWERS = np.cumprod(np.full(2 * BLOCK + 2, _BASE))
    _INVERSES = np.cumprod(np.full(2 * BLOCK + 2, _INVERSE))


def _mask(separators: bytes) -> np.ndarray:
    out = np.zeros(256, bool)
    out[list(separators)] = True
    return out


SPACES = b" \t\n\x0b\x0c\r"
#: White space alone parts words, so marks belong to them.
PLAIN = (_mask(SPACES), re.compile(rb"[ \t-\r]"))
#: All ASCII but letters and digits parts words.
BARE = (_mask(bytes(c for c in range(128) if not chr(c).isalnum())), re.compile(rb"[^0-9A-Za-z\x80-\xff]"))

# Thai to Tibetan, Myanmar, Khmer, and Chinese and Japanese characters and marks.
_UNSPACED = re.compile("([\u0e00-\u0fff\u1000-\u109f\u1780-\u17ff\u3000-\u312f\u31a0-\u9fff\uf900-\ufaff\U00020000-\U0003ffff])")


def spaced(text: str) -> str:
    """``text`` with spaces around each character of scripts that put none between words.

    Each such character then counts as a word. Line breaks stay where they are.
    """
    return text if text.isascii() else _UNSPACED.sub(r" \1 ", text)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every bit of ``h`` over all bits."""
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


def _block(data: bytes, apart: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    raw = np.frombuffer(data, np.uint8)
    inside = np.concatenate([[False], ~apart[raw], [False]])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_BYTES[raw] * _POWERS[:len(raw)])])
    return mix((sums[ends] - sums[starts]) * _INVERSES[starts]), starts


def word_hashes(data: bytes, rule=PLAIN) -> tuple[np.ndarray, np.ndarray]:
    """Hash and first byte of each word of the UTF-8 text ``data``; A-Z count as a-z.

    Equal words have equal hashes; two different ones share one with a chance of
    about 2**-60. Long texts are read in blocks that end between words.
    """
    apart, space = rule
    hashes, starts, at = [], [], 0
    while at < len(data) or not hashes:
        end, long_word = min(len(data), at + BLOCK), b""
        if end < len(data):
            found = space.search(data, end)
            stop = found.start() if found else len(data)
            if stop - at > 2 * BLOCK:  # a word longer than a block is hashed by itself
                before = [m for m in (end - 1 - k for k in range(end - at)) if apart[data[m]]][:1]
                end = before[0] + 1 if before else at
                long_word = data[end:stop]
            else:
                end = stop
        own, first = _block(data[at:end], apart)
        hashes.append(own)
        starts.append(first + at)
        if long_word:
            digest = hashlib.blake2b(long_word.lower(), digest_size=8).digest()
            hashes.append(np.frombuffer(digest, np.uint64))
            starts.append(np.array([end]))
        at = end + len(long_word)
        if not data:
            break
    return np.concatenate(hashes), np.concatenate(starts)


def sequences(words: np.ndarray, n: int) -> np.ndarray:
    """A hash of every ``n`` words in a row; of all of them if there are fewer."""
    if not len(words):
        return words
    n = min(n, len(words))
    out = np.zeros(len(words) - n + 1, np.uint64)
    for k in range(n):
        out = (out + words[k:len(words) - n + 1 + k]) * _BASE
    return mix(out + np.uint64(n))
