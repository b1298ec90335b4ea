"""Language-agnostic counts and ratios for text quality filtering, computed over each full document."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa

from emptychair.llm.arrays import (
    mix,
    offsets_to_segment_ids,
    segment_sums,
    window_hashes,
)
from emptychair.llm.texts import Spans, Texts

REPEAT_WINDOW = 8
COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_CHAR_CLASSES = {
    "symbol": b"#*$%&|<>",
    "upper": string.ascii_uppercase.encode(),
    "lower": string.ascii_lowercase.encode(),
    "digit": string.digits.encode(),
    "exclamation": b"!?",
    "stop": b".,;:",
    "bracket": b"()[]{}",
    "wide": bytes(range(0xC0, 0x100)),
    "continuation": bytes(range(0x80, 0xC0)),
    "space": b" \t\n\x0b\x0c\r",
}
_SHARE_FEATURE_CLASSES = ("symbol", "upper", "digit", "exclamation", "stop", "bracket")
_CLASS_MEMBERSHIP = np.array(
    [[byte in members for members in _CHAR_CLASSES.values()] for byte in range(256)],
    float,
)
FEATURES = (
    *(f"{name}_share" for name in _SHARE_FEATURE_CLASSES),
    "letter_share",
    "byte_entropy",
    "log_words",
    "word_length",
    "short_word_share",
    "long_word_share",
    "distinct_word_share",
    "words_per_line",
    "finished_line_share",
    "duplicate_line_share",
    "repeat_word_share",
)


def _scope_hashes_by_text(
    hashes: np.ndarray, text_idx: np.ndarray, n_texts: int
) -> np.ndarray:
    """Pack the text index into each hash's high bits, so keys sort by text and never collide across texts."""
    index_bits = max(n_texts - 1, 1).bit_length()
    return (text_idx.view(np.uint64) << 64 - index_bits) | (hashes >> index_bits)


def _distinct_counts(
    hashes: np.ndarray, text_idx: np.ndarray, n_texts: int
) -> np.ndarray:
    keys = np.sort(_scope_hashes_by_text(hashes, text_idx, n_texts))
    return np.bincount(text_idx, minlength=n_texts) - np.bincount(
        text_idx[1:][keys[1:] == keys[:-1]], minlength=n_texts
    )


def _count_repeated_words(words: Spans, text_idx: np.ndarray) -> np.ndarray:
    """For each text, count the words covered by an n-gram that occurs more than once in that text."""
    hashes = window_hashes(words.hashes, REPEAT_WINDOW)
    ngram_starts = np.flatnonzero(
        text_idx[: len(hashes)] == text_idx[REPEAT_WINDOW - 1 :]
    )
    keys = (
        hashes[ngram_starts] + mix(np.arange(len(words.counts)))[text_idx[ngram_starts]]
    )
    sorted_keys = np.sort(keys)
    duplicate_keys = sorted_keys[1:][sorted_keys[1:] == sorted_keys[:-1]]
    covered = np.zeros(len(text_idx), bool)
    if len(duplicate_keys):
        duplicate_starts = ngram_starts[
            duplicate_keys.take(np.searchsorted(duplicate_keys, keys), mode="clip")
            == keys
        ]
        for offset in range(REPEAT_WINDOW):
            covered[duplicate_starts + offset] = True
    return segment_sums(covered, words.bounds)


def compute_text_statistics(
    column: pa.Array,
) -> tuple[dict[str, np.ndarray], np.ndarray]:
    """Return the :data:`COUNT_COLUMNS` by name and the :data:`FEATURES` matrix for a batch of texts.

    Words are delimited by ASCII whitespace and compared exactly. ``word_chars`` counts their code points, ``n_symbols``
    the characters ``#*$%&|<>``, ``n_dup_lines`` the non-blank lines that duplicate an earlier line, and
    ``n_repeat_words`` the words in any 8-gram that occurs at least twice. Ratios with a zero denominator are 0.
    """
    texts, n_texts = Texts(column), len(column)
    words, lines = texts.words(), texts.lines()
    word_text_idx = offsets_to_segment_ids(words.bounds)
    line_text_idx = offsets_to_segment_ids(lines.bounds)
    bin_idx = np.repeat(256 * np.arange(n_texts), np.diff(texts.bounds))
    bin_idx += texts.data
    byte_counts = np.bincount(bin_idx, minlength=256 * n_texts).reshape(n_texts, 256)
    class_counts = dict(
        zip(_CHAR_CLASSES, (byte_counts @ _CLASS_MEMBERSHIP).astype(np.int64).T)
    )

    is_non_blank = np.searchsorted(words.starts, lines.ends) > np.searchsorted(
        words.starts, lines.starts
    )
    n_words = words.counts
    n_lines = segment_sums(is_non_blank, lines.bounds)
    n_chars = (
        np.diff(texts.bounds) - class_counts["space"] - class_counts["continuation"]
    )
    n_dup_lines = n_lines - _distinct_counts(
        lines.hashes[is_non_blank], line_text_idx[is_non_blank], n_texts
    )
    n_repeat_words = _count_repeated_words(words, word_text_idx)

    def safe_divide(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
        return numerator / np.maximum(denominator, 1)

    byte_freqs = byte_counts / np.diff(texts.bounds)[:, None]
    word_bytes = words.ends - words.starts
    has_terminal_punct = is_non_blank & np.isin(
        texts.data[lines.ends - 1], list(b'.!?"')
    )
    features = {
        **{
            f"{name}_share": safe_divide(class_counts[name], n_chars)
            for name in _SHARE_FEATURE_CLASSES
        },
        "letter_share": safe_divide(
            class_counts["upper"] + class_counts["lower"] + class_counts["wide"],
            n_chars,
        ),
        "byte_entropy": -(
            byte_freqs * np.log2(np.where(byte_counts > 0, byte_freqs, 1))
        ).sum(axis=1),
        "log_words": np.log1p(n_words),
        "word_length": safe_divide(n_chars, n_words),
        "short_word_share": safe_divide(
            segment_sums(word_bytes <= 3, words.bounds), n_words
        ),
        "long_word_share": safe_divide(
            segment_sums(word_bytes > 20, words.bounds), n_words
        ),
        "distinct_word_share": safe_divide(
            _distinct_counts(words.hashes, word_text_idx, n_texts), n_words
        ),
        "words_per_line": safe_divide(n_words, n_lines),
        "finished_line_share": safe_divide(
            segment_sums(has_terminal_punct, lines.bounds), n_lines
        ),
        "duplicate_line_share": safe_divide(n_dup_lines, n_lines),
        "repeat_word_share": safe_divide(n_repeat_words, n_words),
    }
    counts = dict(
        zip(
            COUNT_COLUMNS,
            (n_words, n_chars, class_counts["symbol"], n_dup_lines, n_repeat_words),
        )
    )
    return counts, np.column_stack([features[name] for name in FEATURES])
