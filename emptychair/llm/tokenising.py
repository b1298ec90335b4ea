"""Tokenize text with the ``tokenizers`` library, deduplicating repeated words so each is encoded once."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import lru_cache
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, models, pre_tokenizers

from emptychair.llm.arrays import (
    lengths_to_offsets,
    packed,
    concat_ranges,
    find_run_offsets,
    unpack_column,
)
from emptychair.llm.texts import is_ascii_letter

# Size limit of the segment cache an encoder keeps across chunks. Each entry costs its length plus a fixed overhead.
REMEMBERED_BYTES = 32 << 20
_BYTES_PER_SEGMENT = 32
_BYTES_PER_CALL = 1 << 14
# UTF-8 lead bytes of the non-ASCII whitespace characters.
_UNICODE_SPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)


def _is_word_start(byte: np.ndarray, next_byte: np.ndarray) -> np.ndarray:
    """Return a mask of spaces before a visible character. The byte-level regex splits there whatever precedes them."""
    return np.logical_and.reduce(
        [
            byte == 0x20,
            next_byte > 0x20,
            *[next_byte != lead for lead in _UNICODE_SPACE_LEAD_BYTES],
        ]
    )


class Encoder:
    """Produces the same ids as ``Tokenizer.encode(text, add_special_tokens=False)``, without truncation or padding.

    A plain byte-level BPE only merges within words, so texts are split at guaranteed pre-tokenizer boundaries and
    duplicate segments are encoded once. Texts are encoded whole if they contain an added token or the tokenizer is of
    another type. The most frequent segments are cached for later calls.
    """

    def __init__(self, definition: str) -> None:
        self._tokenizer = tokenizer = Tokenizer.from_str(definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._added = [
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        ]
        vocabulary = tokenizer.get_vocab()
        self._by_word = self._is_plain_byte_level(vocabulary)
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._token_bytes[[vocabulary[token] for token in self._added]] = [
            len(token.encode()) for token in self._added
        ]
        self._known = pa.array([], pa.binary())
        self._uses = np.zeros(0, np.int64)
        self._known_ids = np.zeros(0, "<u4")
        self._known_counts = np.zeros(0, np.int32)

    def _is_plain_byte_level(self, vocabulary: dict[str, int]) -> bool:
        """Return whether words are split only by the byte-level regex and tokens reproduce the input bytes exactly."""
        pre_tokenizer = self._tokenizer.pre_tokenizer
        model = self._tokenizer.model
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        return (
            isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
            and isinstance(model, models.BPE)
            and pre_tokenizer.use_regex
            and self._tokenizer.normalizer is None
            and not (pre_tokenizer.add_prefix_space or model.dropout)
            and not (model.continuing_subword_prefix or model.end_of_word_suffix)
            and not any(
                token.lstrip or token.rstrip or " " in token.content
                for token in added_tokens
            )
            and vocabulary.keys() >= set(pre_tokenizer.alphabet())
        )

    def _segments(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split texts into non-empty segments. Return the segments and each text's offsets into them."""
        data, text_offsets = unpack_column(texts, np.uint8)
        is_boundary = np.zeros(len(data) + 1, bool)
        if self._by_word and len(data) > 1:
            byte, next_byte = data[:-1], data[1:]
            is_boundary[:-2] = _is_word_start(byte, next_byte)
            is_boundary[1:-1] |= (
                (next_byte == ord("\n")) & (byte > 0x20) & (byte < 0x7F)
            )
            is_boundary[1:-1] |= (
                (next_byte == ord(".")) | (next_byte == ord(","))
            ) & is_ascii_letter(byte)
            for token in self._added:
                matching_rows = np.flatnonzero(
                    pc.match_substring(texts, token).to_numpy(zero_copy_only=False)
                )
                is_boundary[
                    concat_ranges(
                        text_offsets[matching_rows],
                        np.diff(text_offsets)[matching_rows],
                    )
                ] = False
        is_boundary[text_offsets] = True
        segment_offsets = np.flatnonzero(is_boundary)
        return packed(data, segment_offsets), np.searchsorted(
            segment_offsets, text_offsets
        )

    def _encode_strings(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode the strings in ``data`` delimited by ``offsets``. Return the ids and each string's offsets into them."""
        strings = packed(data, offsets).cast(pa.string())
        ids = [np.empty(0, "<u4")]
        counts = []
        for start, stop in pairwise(find_run_offsets(offsets[:-1] // _BYTES_PER_CALL)):
            encodings = self._tokenizer.encode_batch_fast(
                strings[start:stop].to_pylist(), add_special_tokens=False
            )
            ids.append(
                np.fromiter(
                    chain.from_iterable(encoding.ids for encoding in encodings), "<u4"
                )
            )
            counts += map(len, encodings)
        return np.concatenate(ids), lengths_to_offsets(np.array(counts, np.int64))

    def _encode_each(self, segments: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode segments. Return the ids and each segment's offsets into them.

        A segment that starts a word is encoded together with the previous one, then separated using token byte lengths.
        """
        data, offsets = unpack_column(segments, np.uint8)
        if not self._by_word:
            return self._encode_strings(data, offsets)
        inner_offsets = offsets[1:-1]
        can_concat = _is_word_start(
            data[inner_offsets], data[np.minimum(inner_offsets + 1, offsets[2:] - 1)]
        )
        ids, _ = self._encode_strings(
            data, np.delete(offsets, 1 + np.flatnonzero(can_concat))
        )
        return ids, np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), offsets)

    def _numbered_segments(
        self, columns: Sequence[pa.Array]
    ) -> tuple[pa.ChunkedArray, Sequence[np.ndarray]]:
        segments, text_offsets = zip(*map(self._segments, columns))
        return (
            pa.chunked_array([self._known, *segments]).dictionary_encode(),
            text_offsets,
        )

    def _remember(
        self,
        segments: pa.Array,
        ids: np.ndarray,
        counts: np.ndarray,
        codes: pa.ChunkedArray,
    ) -> None:
        frequencies = np.pad(self._uses, (0, len(segments) - len(self._uses)))
        for chunk in codes.chunks:
            np.add.at(frequencies, chunk.to_numpy(), 1)
        order = np.argsort(-frequencies)
        top_idx = order[
            np.cumsum(pc.binary_length(segments).to_numpy()[order] + _BYTES_PER_SEGMENT)
            <= REMEMBERED_BYTES
        ]
        self._known, self._uses = segments.take(top_idx), frequencies[top_idx]
        self._known_ids, self._known_counts = (
            ids[concat_ranges(lengths_to_offsets(counts)[top_idx], counts[top_idx])],
            counts[top_idx],
        )

    def encode(
        self, columns: Sequence[pa.Array]
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the flattened token ids and per-text token counts for each text column."""
        (dict_encoded, text_offsets), position = self._numbered_segments(columns), len(
            self._known
        )
        segments = (
            dict_encoded.chunk(0).dictionary if len(dict_encoded) else self._known
        )
        new_ids, new_offsets = self._encode_each(segments[position:])
        ids = np.concatenate([self._known_ids, new_ids])
        id_counts = np.concatenate(
            [self._known_counts, np.diff(new_offsets)], dtype=np.int32
        )
        codes = pa.chunked_array(
            [chunk.indices for chunk in dict_encoded.chunks], pa.int32()
        )
        self._remember(segments, ids, id_counts, codes.slice(position))
        ids_by_segment = packed(ids, lengths_to_offsets(id_counts))
        for offsets in text_offsets:
            column_ids, id_offsets = unpack_column(
                ids_by_segment.take(codes.slice(position, offsets[-1]).to_numpy()),
                "<u4",
            )
            position += offsets[-1]
            yield column_ids, np.diff(id_offsets[offsets])


@lru_cache(maxsize=1)
def shared_encoder(definition: str) -> Encoder:
    """Return this process's cached encoder, so a worker loads the vocabulary and encodes common words only once."""
    return Encoder(definition)
