"""Word hashes of whole texts as numpy arrays, for tasks that compare texts by their words.

A word is a run of characters other than the space and U+0009..U+000D; A-Z count as a-z. Words are
hashed eight bytes at a time straight from the UTF-8 text, so no word becomes a Python string.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np

BLANK = re.compile(r"[\x20\x09-\x0D]")
#: Characters hashed at a time, which bounds the memory that a very long text takes.
PIECE = 1 << 20

_IN_WORD = np.ones(256, dtype=bool)
_IN_WORD[[9, 10, 11, 12, 13, 32]] = False
#: The bytes of an eight-byte block that belong to a word with 0 to 8 bytes left.
_KEEP = np.array([(1 << (8 * n)) - 1 for n in range(9)], dtype=np.uint64)
_ODD = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, so that any of them can serve as a hash."""
    x = (x ^ (x >> np.uint64(32))) * _ODD
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(32))


def _blocks(aligned: np.ndarray, at: np.ndarray, left: np.ndarray) -> np.ndarray:
    """Up to eight bytes from each byte position on, as integers; left: the bytes of the word from there."""
    first, shift = at >> 3, ((at & 7) << 3).astype(np.uint64)
    block = (aligned[first] >> shift) | ((aligned[first + 1] << (np.uint64(56) - shift)) << np.uint64(8))
    return block & _KEEP[np.minimum(left, 8)]


def _hash_bytes(raw: bytes) -> tuple[np.ndarray, np.ndarray]:
    """The start and the hash of every word of lower-cased text that begins with a blank."""
    raw += b" " * (24 - len(raw) % 8)
    inside = _IN_WORD[np.frombuffer(raw, dtype=np.uint8)]
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, lengths = edges[::2] + 1, edges[1::2] - edges[::2]
    aligned = np.frombuffer(raw, dtype="<u8")
    hashes = mix(_blocks(aligned, starts, lengths) + lengths.astype(np.uint64) * _ODD)
    done, longer = 8, np.flatnonzero(lengths > 8)
    while len(longer):
        block = _blocks(aligned, starts[longer] + done, lengths[longer] - done)
        hashes[longer] = mix(hashes[longer] * _ODD + block)
        done += 8
        longer = longer[lengths[longer] > done]
    return starts, hashes


def _long_text(text: str) -> np.ndarray:
    found, start = [], 0
    while start < len(text):
        blank = BLANK.search(text, min(start + PIECE, len(text)))
        end = blank.start() if blank else len(text)
        found.append(_hash_bytes(b" " + text[start:end].encode("utf-8", "surrogatepass").lower())[1])
        start = end + 1
    return np.concatenate(found)


def _together(raws: list[bytes]) -> Iterator[np.ndarray]:
    starts, hashes = _hash_bytes(b" " + b" ".join(raws))
    ends = np.cumsum([len(raw) + 1 for raw in raws])
    yield from np.split(hashes, np.searchsorted(starts, ends[:-1], side="right"))


def word_hashes(texts: Iterable[str | None]) -> Iterator[np.ndarray]:
    """For each text, the hash of every word, in order; none for a null or blank text.

    Short texts are hashed many at a time, and a very long one in pieces.
    """
    waiting, size = [], 0
    for text in texts:
        if text and len(text) > PIECE:
            if waiting:
                yield from _together(waiting)
                waiting, size = [], 0
            yield _long_text(text)
            continue
        waiting.append((text or "").encode("utf-8", "surrogatepass").lower())
        size += len(waiting[-1])
        if size > PIECE // 4:
            yield from _together(waiting)
            waiting, size = [], 0
    if waiting:
        yield from _together(waiting)


def gram_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """The hash of every run of n words, in order; a shorter text is one run, an empty text none."""
    if len(words) == 0:
        return words
    n = min(n, len(words))
    count = len(words) - n + 1
    grams = words[:count] + np.uint64(n)
    for i in range(1, n):
        grams *= np.uint64(0x100000001B3)
        grams += words[i : i + count]
    return mix(grams)


def distinct(hashes: np.ndarray) -> np.ndarray:
    """The distinct values in ascending order."""
    ordered = np.sort(hashes)
    return ordered[np.concatenate(([True], ordered[1:] != ordered[:-1]))] if len(ordered) else ordered
