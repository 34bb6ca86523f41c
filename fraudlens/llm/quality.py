"""Quality rules: word and line repeats, and compression ratios within bands.

Text that says something new shrinks to about a half or a third.  Repetitive
text shrinks much further, and encoded or random data hardly at all.  As longer
inputs compress better, the accepted band depends on the length.  A document is
judged as a whole and by chunks of fixed size, so that a bad half isn't hidden
by a good one.
"""

from __future__ import annotations

from functools import lru_cache
from itertools import count

import numpy as np
import zstandard
from pyspark.sql import Column

from fraudlens.llm.columns import per_value, utf8

#: Up to so many bytes: the least and the most accepted ratio of plain to compressed size.
BANDS = (
    (128, 0.70, 2.2),
    (256, 0.90, 2.4),
    (512, 1.10, 2.6),
    (1_024, 1.20, 2.8),
    (2_048, 1.35, 3.0),
    (4_096, 1.45, 3.3),
    (16_384, 1.50, 3.7),
    (65_536, 1.55, 4.2),
    (float("inf"), 1.60, 5.0),
)
CHUNK_BYTES = 4_096
#: A document fails if more than this share of its bytes is in chunks outside their band.
BAD_SHARE = 0.5
FEWEST_WORDS = 50
#: In percent of a document's words.
MOST_REPEATED = 50

MEASURES = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,"
    " base_failed boolean, ratio double, bad_share double, kept boolean"
)


@lru_cache(maxsize=1)
def _compressor() -> zstandard.ZstdCompressor:
    return zstandard.ZstdCompressor(level=3)


def compression_ratio(data: bytes) -> float:
    return len(data) / len(_compressor().compress(data))


def in_band(size: int, ratio: float) -> bool:
    low, high = next((low, high) for most, low, high in BANDS if size <= most)
    return low <= ratio <= high


def repeated_words(words: list[bytes]) -> int:
    """Words in windows of three that occur twice or more, first occurrences included."""
    if len(words) < 4:
        return 0
    numbers: dict[bytes, int] = {}
    ids = np.fromiter(map(numbers.setdefault, words, count()), np.int64, len(words))
    pairs = np.unique(ids[:-1] << 32 | ids[1:], return_inverse=True)[1]
    _, window, times = np.unique(
        pairs[:-1] << 32 | ids[2:], return_inverse=True, return_counts=True
    )
    again = times[window] > 1
    covered = np.zeros(len(words), bool)
    for shift in range(3):
        covered[shift : shift + len(again)] |= again
    return int(covered.sum())


def measure(data: bytes) -> dict:
    """All measures of one UTF-8 text; words are parted by ASCII white space."""
    words, size = data.split(), len(data)
    blanks = size - len(data.translate(None, b" \t\n\r\v\f"))
    lines = [line for line in data.split(b"\n") if line and not line.isspace()]
    repeats = repeated_words(words)
    failed = len(words) < FEWEST_WORDS or 100 * repeats > MOST_REPEATED * len(words)
    ratio, bad = compression_ratio(data) if data else 1.0, 0
    for at in range(0, size, CHUNK_BYTES):
        chunk = data[at : at + CHUNK_BYTES]
        bad += 0 if in_band(len(chunk), compression_ratio(chunk)) else len(chunk)
    return {
        "n_words": len(words),
        "word_chars": len(data.decode()) - blanks,
        "n_symbols": size - len(data.translate(None, b"#*$%&|<>")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": repeats,
        "base_failed": failed,
        "ratio": ratio,
        "bad_share": bad / max(size, 1),
        "kept": not failed and in_band(size, ratio) and bad <= BAD_SHARE * size,
    }


def quality(column: str = "text") -> Column:
    """The measures of each whole text as a struct; an empty or NULL text isn't kept."""
    return per_value(measure, f"struct<{MEASURES.replace(' ', ':').replace(',:', ',')}>")(
        utf8(column)
    )
