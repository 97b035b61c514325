"""Serialize sliding word windows for shuffling, and count the phrases that are their prefixes.

A window starts at every word and extends to the maximum phrase length or the next punctuation
mark. Each phrase occurrence is a prefix of exactly one window. Windows are shuffled as lines of
text with their counts, so phrases are compared byte for byte and never by hash.

A block of windows covers only phrases of at least ``shortest`` words, and is bucketed by a hash of
that many leading words. All occurrences of a phrase therefore fall in the same bucket.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from audiencemill.llm.text_arrays import (
    LOWER_CASE,
    TextBuffer,
    WordSpans,
    sizes_to_bounds,
    byte_lookup_table,
    mix64,
    packed,
    concat_ranges,
    find_run_bounds,
    segment_sums,
    unpacked,
)

BLOCK_SCHEMA = (
    "lang STRING, shortest INT, bucket INT, occurrences BIGINT, size BIGINT, "
    "lines BINARY, counts BINARY"
)

_PHRASE_DELIMITERS = b".,;:!?\n\v\f\r"
_ENDS_PIECE = byte_lookup_table(_PHRASE_DELIMITERS)
_ENDS_WORD = byte_lookup_table(_PHRASE_DELIMITERS + b" \t")
_WINDOWS_PER_BATCH = 1 << 19
_MIN_COMPRESSION_BYTES = 512

# Takes phrases and their counts. Returns the distinct selected phrases and, for each input phrase,
# its index among them, or -1 if it was not selected.
PhraseSelector = Callable[[pa.Array, np.ndarray], tuple[pa.Array, np.ndarray]]


class Windows(NamedTuple):
    """Window i spans ``sizes[i]`` words from word ``firsts[i]`` and occurs ``counts[i]`` times."""

    data: np.ndarray
    words: WordSpans
    firsts: np.ndarray
    sizes: np.ndarray
    counts: np.ndarray

    @classmethod
    def of_texts(cls, texts: pa.Array, max_words: int) -> Windows:
        text = TextBuffer.of(texts)
        words = WordSpans.of(text, _ENDS_WORD)
        segment_ends = np.searchsorted(
            words.starts, np.flatnonzero(_ENDS_PIECE.take(text.data))
        )
        first_words = np.arange(len(words.starts))
        remaining_words = (
            np.repeat(segment_ends, np.diff(segment_ends, prepend=0)) - first_words
        )
        sizes = np.minimum(remaining_words, max_words)
        counts = np.ones(len(first_words), np.int64)
        return cls(LOWER_CASE.take(text.data), words, first_words, sizes, counts)

    @classmethod
    def of_blocks(cls, blocks: pa.Table) -> Windows:
        data, _, first_words, sizes, counts = _decode_blocks(blocks)
        words = WordSpans.of(TextBuffer(data, np.array([0, len(data)])), _ENDS_WORD)
        return cls(data, words, first_words, sizes, counts)

    def dealt(
        self, lang: str, min_words: int, buckets: range
    ) -> Iterator[pa.RecordBatch]:
        """Hash-partition the windows into blocks.

        Phrases of exactly ``min_words`` words are keyed on all their words, and longer phrases on
        their first ``min_words + 1`` words.
        """
        word_bytes = _extract_byte_ranges(self.data, self.words.starts, self.words.ends)
        prefixes = self._replace(sizes=np.full(len(self.sizes), min_words))
        for windows, key_length in ((prefixes, min_words), (self, min_words + 1)):
            rows = np.flatnonzero(windows.sizes >= key_length)
            for start in range(0, len(rows), _WINDOWS_PER_BATCH):
                batch_rows = rows[start : start + _WINDOWS_PER_BATCH]
                yield windows._blocks(batch_rows, word_bytes, lang, key_length, buckets)

    def _blocks(
        self,
        rows: np.ndarray,
        word_bytes: pa.Array,
        lang: str,
        key_length: int,
        buckets: range,
    ) -> pa.RecordBatch:
        keys = np.full(len(rows), buckets.start, np.uint64)
        for position in range(key_length):
            keys = mix64(keys + self.words.hashes.take(self.firsts[rows] + position))
        bucket_ids = (keys % np.uint64(len(buckets))).astype(
            np.min_scalar_type(len(buckets))
        )
        order = np.argsort(bucket_ids, kind="stable")
        rows, bucket_ids = rows[order], bucket_ids[order]

        sizes = self.sizes[rows]
        words = word_bytes.take(concat_ranges(self.firsts[rows], sizes))
        space = pa.scalar(b" ", words.type)
        lines = pc.binary_join(
            pa.LargeListArray.from_arrays(sizes_to_bounds(sizes), words), space
        )
        # Dictionary encoding preserves first-occurrence order, so lines stay sorted by bucket.
        encoded = lines.dictionary_encode()
        codes = encoded.indices.to_numpy()
        bucket_starts = find_run_bounds(bucket_ids)[:-1]
        counts = np.bincount(codes, self.counts[rows]).astype(np.int64)
        bounds = np.append(codes[bucket_starts], len(counts))
        text = TextBuffer.of(encoded.dictionary)
        return pa.record_batch(
            {
                "lang": pa.repeat(lang, len(bucket_starts)),
                "shortest": np.full(len(bucket_starts), key_length, np.int32),
                "bucket": bucket_ids[bucket_starts].astype(np.int32)
                + np.int32(buckets.start),
                "occurrences": segment_sums(counts, bounds, np.int64),
                "size": np.diff(text.bounds[bounds]),
                "lines": _compress_blocks(packed(text.data, text.bounds[bounds])),
                "counts": _compress_blocks(packed(counts, bounds)),
            }
        )


def count_phrases(
    blocks: pa.Table, min_words: int, selector: PhraseSelector
) -> Iterator[tuple]:
    """Yield the selected phrases of each length with counts, extending only those selected."""
    data, word_ends, first_words, sizes, counts = _decode_blocks(blocks)
    line_starts = np.append(0, word_ends[first_words[1:] - 1] + 1)
    rows = np.arange(len(first_words))
    length = min_words
    while len(rows):
        phrases = _extract_byte_ranges(
            data, line_starts[rows], word_ends[first_words[rows] + length - 1]
        )
        selected, indices = selector(phrases, counts[rows])
        rows = rows[indices >= 0]
        indices = indices[indices >= 0]
        totals = np.bincount(indices, counts[rows], len(selected)).astype(np.int64)
        yield selected.filter(totals > 0).cast(pa.string()), totals[totals > 0]
        rows = rows[sizes[rows] > length]
        length = length + 1


def min_support_selector(min_support: int) -> PhraseSelector:
    def select_frequent(
        phrases: pa.Array, counts: np.ndarray
    ) -> tuple[pa.Array, np.ndarray]:
        encoded = phrases.dictionary_encode()
        codes = encoded.indices.to_numpy()
        is_frequent = np.bincount(codes, counts) >= min_support
        selected_indices = np.where(is_frequent, np.cumsum(is_frequent) - 1, -1)
        return encoded.dictionary.filter(is_frequent), selected_indices[codes]

    return select_frequent


def candidate_selector(candidates: pa.ChunkedArray) -> PhraseSelector:
    value_set = candidates.cast(pa.large_binary()).combine_chunks()
    return lambda phrases, _: (
        value_set,
        pc.index_in(phrases, value_set).fill_null(-1).to_numpy(),
    )


def _decode_blocks(blocks: pa.Table) -> tuple[np.ndarray, ...]:
    """Return the raw bytes, word end offsets, and each line's first word index, size and count."""
    lines = _decompress_blocks(blocks["lines"], blocks["size"].to_pylist())
    counts = _decompress_blocks(
        blocks["counts"], [8 * block.count(b"\n") for block in lines]
    )
    data = unpacked(lines, np.uint8)
    word_ends = np.flatnonzero((data == ord(" ")) | (data == ord("\n")))
    bounds = np.append(0, np.flatnonzero(data.take(word_ends) == ord("\n")) + 1)
    return data, word_ends, bounds[:-1], np.diff(bounds), unpacked(counts)


def _extract_byte_ranges(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.Array:
    """Return byte ranges as a binary array. The ranges must be ascending and non-overlapping."""
    offsets = np.append(np.column_stack([starts, ends]), len(data))
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    with_gaps = pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)
    return with_gaps.take(np.arange(0, len(with_gaps), 2))


def _compress_blocks(blocks: pa.Array) -> pa.Array:
    """Compress large blocks with Zstandard.

    It halves the size of text that the default shuffle codec barely compresses.
    """
    codec = pa.Codec("zstd")
    is_large = pc.greater_equal(pc.binary_length(blocks), _MIN_COMPRESSION_BYTES)
    compressed = [
        codec.compress(block.as_buffer(), asbytes=True)
        for block in blocks.filter(is_large)
    ]
    return pc.replace_with_mask(blocks, is_large, pa.array(compressed, blocks.type))


def _decompress_blocks(blocks: pa.ChunkedArray, sizes: list[int]) -> list[bytes]:
    codec = pa.Codec("zstd")
    return [
        (
            codec.decompress(block, size, asbytes=True)
            if size >= _MIN_COMPRESSION_BYTES
            else block
        )
        for block, size in zip(blocks.to_pylist(), sizes)
    ]
