"""Words and word n-grams of a text as 64-bit hashes, computed in numpy.

Words are runs of anything but white space in ASCII; letters A to Z are
lower-cased where asked.
"""

from __future__ import annotations

import numpy as np

#: ASCII white space: space and tab to carriage return.
BLANKS = " \t\n\v\f\r"
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit affects every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n + 1, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


class TextWords:
    """Start, end (in code points) and hash of each word of a text."""

    _tables: tuple[np.ndarray, np.ndarray, np.ndarray] | None = None

    def __init__(self, text: str | None, lower: bool = False, letters_only: bool = False):
        codes = np.frombuffer((text or "").encode("utf-32-le", "surrogatepass"), "<u4")
        if lower:
            codes = np.where((codes >= 65) & (codes <= 90), codes + np.uint32(32), codes)
        inside = (codes != 32) & ((codes < 9) | (codes > 13))
        if letters_only:
            inside &= (codes > 127) | ((codes >= 97) & (codes <= 122)) | ((codes >= 48) & (codes <= 57)) | ((codes >= 65) & (codes <= 90))
        edges = np.flatnonzero(np.diff(inside.astype(np.int8), prepend=0, append=0))
        self.starts, self.ends = edges[::2], edges[1::2]
        self.hashes = self._hash(codes)

    def __len__(self) -> int:
        return len(self.starts)

    def _hash(self, codes: np.ndarray) -> np.ndarray:
        """Each word's polynomial in its code points, from sums over the whole text."""
        n = len(codes)
        tables = TextWords._tables
        if tables is None or len(tables[0]) <= n:
            size = max(2 * n, 1 << 16)
            tables = TextWords._tables = (_powers(_BASE, size), _powers(_INVERSE, size), mix(np.arange(1, 4097, dtype=np.uint64)))
        up, down, small = tables
        values = small[codes] if n and codes.max() < len(small) else mix(codes.astype(np.uint64) + np.uint64(1))
        sums = np.zeros(n + 1, np.uint64)
        np.cumsum(values * up[:n], out=sums[1:])
        return mix((sums[self.ends] - sums[self.starts]) * down[self.starts] + (self.ends - self.starts).astype(np.uint64))

    def ngrams(self, n: int) -> np.ndarray:
        """A hash of every ``n`` words in a row."""
        count = len(self) - n + 1
        if count <= 0:
            return np.empty(0, np.uint64)
        total = np.zeros(count, np.uint64)
        for i in range(n):
            total = total * np.uint64(_BASE) + self.hashes[i:i + count]
        return mix(total + np.uint64(n))

    def shingles(self, n: int) -> np.ndarray:
        """The distinct ``n``-grams, sorted; of fewer words, their whole sequence as one."""
        return np.unique(self.ngrams(min(n, len(self)))) if len(self) else np.empty(0, np.uint64)
