"""Numbers that describe the form of a text, whatever its words mean."""

from __future__ import annotations

import numpy as np

from kitledger.llm.words import hash_words


def _classes() -> np.ndarray:
    """(256, kinds) membership of bytes in kinds of characters."""
    kinds = [[b for b in range(256) if test(chr(b), b)] for test in (
        lambda c, b: b < 128 and c.isupper(), lambda c, b: b < 128 and c.islower(), lambda c, b: b < 128 and c.isdigit(),
        lambda c, b: b >= 128, lambda c, b: c == "\n", lambda c, b: c in ".,;:?'\"-()", lambda c, b: c == "!",
        lambda c, b: c in "|\t", lambda c, b: c in "#$%&*+/<=>@\\^_`{}~[]")]
    table = np.zeros((256, len(kinds)))
    for k, members in enumerate(kinds):
        table[members, k] = 1
    return table


CLASSES = _classes()
STATISTICS = CLASSES.shape[1] + 8


def text_statistics(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """(rows, STATISTICS) numbers of a block of texts; zeros for an empty text."""
    rows, size = len(offsets) - 1, np.diff(offsets)
    row = np.repeat(np.arange(rows), size)
    bytes_of = np.bincount(row * 256 + data, minlength=rows * 256).reshape(rows, 256)
    share = bytes_of / np.maximum(size, 1)[:, None]
    hashes, _, bounds = hash_words(data, offsets)
    words = np.diff(bounds)
    word_row = np.repeat(np.arange(rows, dtype=np.uint64), words)
    again = (hashes[1:] == hashes[:-1]) & (word_row[1:] == word_row[:-1])
    kept = np.unique((word_row << np.uint64(44)) | (hashes >> np.uint64(20)))
    distinct = np.bincount((kept >> np.uint64(44)).astype(np.int64), minlength=rows)
    repeats = np.bincount(word_row[1:][again].astype(np.int64), minlength=rows) if len(hashes) else np.zeros(rows)
    lines = bytes_of[:, 10] + 1
    found = np.column_stack([
        share @ CLASSES, np.log1p(size), np.log1p(words), size / np.maximum(words, 1) / 10, repeats / np.maximum(words, 1),
        distinct / np.maximum(words, 1), np.log1p(distinct) / np.maximum(np.log1p(words), 1), np.log1p(words / lines),
        -(share * np.log(np.maximum(share, 1e-12))).sum(axis=1)])
    found[size == 0] = 0
    return found
