"""Count byte-pair encoding (BPE) tokens without materializing them.

A word's symbols are stored in a linked list, with mergeable adjacent pairs in a min-heap. The
lowest-ranked pair is merged until none remain, and the token count is the number of symbols minus
the number of merges. This takes O(n log n) time, even for a 1 MB word. No shuffle is needed, and
each task caches the counts of distinct words.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from heapq import heapify, heappop, heappush
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from audiencemill.llm.frames import sanitize_text, expand_struct
from audiencemill.llm.text_arrays import (
    TextBuffer,
    byte_lookup_table,
    apply_text_udf,
    segment_sums,
)

# Each of a task's two caches is cleared when it reaches this many entries (about 60 MB).
_MAX_CACHED_WORDS = 600_000
_MAX_CACHED_WORD_LENGTH = 64
_POSITION_BITS = 32
_POSITION_MASK = (1 << _POSITION_BITS) - 1
_TOMBSTONE = -1

_PLAIN_LETTERS = "abcdefghijklmnopqrstuvwxyzßàáâãäåæçèéêëìíîïðñòóôõöøùúûüýþÿ"
_PLAIN_WORD = re.compile(f" [{_PLAIN_LETTERS}]+")
_IS_PUNCTUATION = byte_lookup_table(b".,!?")
# An added token containing a space or punctuation would be split across spans, and one made only
# of plain letters would be missed by the fast path.
_UNSAFE_TOKEN = re.compile(f"[ .,!?]|^[{_PLAIN_LETTERS}]+$")

# Normalizer and pre-tokenizer steps whose output is unaffected by splitting a text at word ends.
_SUPPORTED_STEPS = {
    "NFC",
    "NFD",
    "NFKC",
    "NFKD",
    "Lowercase",
    "Replace",
    "Split",
    "ByteLevel",
}
_UNSUPPORTED_OPTIONS = (
    "dropout",
    "continuing_subword_prefix",
    "byte_fallback",
    "ignore_merges",
)
_UNSUPPORTED_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip", "normalized")


class BytePairCounter:
    """The merges of a byte-level ``tokenizer.json`` whose tokens do not span words.

    The file's own normaliser and splitter cut a text into words; the merging is done here.
    """

    def __init__(self, path: str) -> None:
        # Imported lazily because this optional dependency is not needed by other operators.
        from tokenizers import Tokenizer

        config = json.loads(Path(path).read_text(encoding="utf-8"))
        _check_supported(config)
        model = config["model"]
        vocab = model["vocab"]
        suffix = model.get("end_of_word_suffix") or ""
        merges = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        ]
        self._ranks = {
            vocab[a] << _POSITION_BITS | vocab[b]: rank
            for rank, (a, b) in enumerate(merges)
        }
        self._merged = [vocab[a + b] for a, b in merges]
        self._inner = {
            symbol: token_id for symbol, token_id in vocab.items() if len(symbol) == 1
        }
        self._final = {symbol: vocab.get(symbol + suffix) for symbol in self._inner}

        special_tokens = sorted(
            (token["content"] for token in config["added_tokens"]), key=len
        )
        self._special = re.compile(
            "|".join(map(re.escape, reversed(special_tokens))) or "(?!)"
        )
        tokenizer = Tokenizer.from_file(str(path))
        self._normalizer = tokenizer.normalizer
        self._pre_tokenizer = tokenizer.pre_tokenizer
        self._plain_symbols = self._spelling_of_plain_words()
        self._span_counts: dict[bytes, int] = {}
        self._word_counts: dict[str, int] = {}

    def count_texts(self, texts: pa.Array) -> np.ndarray:
        """Return the number of tokens in each text."""
        spans, bounds = _split_into_spans(texts)
        encoded = spans.dictionary_encode()
        distinct_spans = encoded.dictionary.to_numpy(zero_copy_only=False)
        get_cached = self._span_counts.get
        counts = [get_cached(span) or self._count_span(span) for span in distinct_spans]
        return segment_sums(
            np.array(counts, np.int64)[encoded.indices.to_numpy()], bounds, np.int64
        )

    def count_word(self, word: str) -> int:
        """Return the token count of a word in byte-level symbols after applying all merges."""
        symbols = list(map(self._inner.get, word))
        symbols[-1] = self._final.get(word[-1])
        if None in symbols:
            symbols = [symbol for symbol in symbols if symbol is not None]
        count = len(symbols)
        get_rank = self._ranks.get
        merged_ids = self._merged
        # Each heap entry packs a pair's rank into the high bits and its left symbol's position
        # into the low bits, so the leftmost pair wins ties.
        heap = [
            rank << _POSITION_BITS | pos
            for pos in range(count - 1)
            if (rank := get_rank(symbols[pos] << _POSITION_BITS | symbols[pos + 1]))
            is not None
        ]
        heapify(heap)
        next_pos = list(range(1, count + 2))
        prev_pos = list(range(-1, count))
        symbols.append(_TOMBSTONE)

        while heap:
            entry = heappop(heap)
            rank, pos = entry >> _POSITION_BITS, entry & _POSITION_MASK
            right = next_pos[pos]
            if get_rank(symbols[pos] << _POSITION_BITS | symbols[right]) != rank:
                continue
            symbol = symbols[pos] = merged_ids[rank]
            symbols[right] = _TOMBSTONE
            right = next_pos[pos] = next_pos[right]
            prev_pos[right] = pos
            count -= 1
            left = prev_pos[pos]
            if (rank := get_rank(symbols[left] << _POSITION_BITS | symbol)) is not None:
                heappush(heap, rank << _POSITION_BITS | left)
            if (
                rank := get_rank(symbol << _POSITION_BITS | symbols[right])
            ) is not None:
                heappush(heap, rank << _POSITION_BITS | pos)
        return count

    def _count_span(self, span: bytes) -> int:
        text = span.decode()
        if self._plain_symbols and _PLAIN_WORD.fullmatch(text):
            count = 0
            words = [text.translate(self._plain_symbols)]
        else:
            parts = self._special.split(text)
            count = len(parts) - 1
            words = [word for part in parts for word in self._words(part)]
        for word in words:
            cached_count = self._word_counts.get(word)
            count += cached_count or _cache_count(
                self._word_counts, word, self.count_word(word)
            )
        return _cache_count(self._span_counts, span, count)

    def _words(self, text: str) -> list[str]:
        normalized = self._normalizer.normalize_str(text) if self._normalizer else text
        return [word for word, _ in self._pre_tokenizer.pre_tokenize_str(normalized)]

    def _spelling_of_plain_words(self) -> dict[int, str] | None:
        """Build a translation table from space and lowercase Latin letters to byte-level symbols.

        Most words use only these characters, so the table gives a fast path that skips the
        pre-tokenizer. Returns None if the pre-tokenizer does not keep such words intact.
        """
        translation_table = {
            ord(letter): "".join(self._words(letter)) for letter in _PLAIN_LETTERS
        }
        translation_table[ord(" ")] = "".join(self._words(" a")).removesuffix("a")
        probe = f" {_PLAIN_LETTERS}"
        is_intact = self._words(probe) == [probe.translate(translation_table)]
        return translation_table if is_intact else None


def count_tokens(
    docs: DataFrame, tokenizer_path: str, text_column: str = "text"
) -> DataFrame:
    """Add ``n_bytes`` and ``n_tokens`` columns, using the tokenizer defined in a ``.json`` file.

    No BOS or EOS token is added, and a special token in the text counts as one token. Null text
    is treated as empty and has zero tokens, and there is no length limit. Each row is counted
    independently, regardless of its other columns. Existing columns with the output names are
    overwritten, and empty input produces empty output.
    """
    counter = BytePairCounter(tokenizer_path)
    text = sanitize_text(text_column)
    n_tokens = apply_text_udf(
        lambda texts: pa.array(counter.count_texts(texts)), "BIGINT", text
    )
    n_bytes = F.octet_length(text).cast("bigint")
    return expand_struct(
        docs, F.struct(n_bytes.alias("n_bytes"), n_tokens.alias("n_tokens"))
    )


def _split_into_spans(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts where a space or punctuation ends a word; return spans and per-text bounds."""
    data, bounds = TextBuffer.of(texts, end=b"")
    # Printable ASCII and two-byte UTF-8 characters from U+00C0 onward are never whitespace.
    can_end_word = (data > 0x20) & (data < 0x7F)
    can_end_word[1:] |= (data[:-1] >= 0xC3) & (data[:-1] <= 0xDF)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (data[1:] == 0x20) & can_end_word[:-1]
    is_boundary[1:-1] |= (
        _IS_PUNCTUATION.take(data[1:])
        & (data[:-1] >= ord("a"))
        & (data[:-1] <= ord("z"))
    )
    is_boundary[bounds] = True
    offsets = np.flatnonzero(is_boundary)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    spans = pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)
    return spans, np.searchsorted(offsets, bounds)


def _cache_count(cache: dict, key: str | bytes, count: int) -> int:
    if len(cache) >= _MAX_CACHED_WORDS:
        cache.clear()
    if len(key) <= _MAX_CACHED_WORD_LENGTH:
        cache[key] = count
    return count


def _flatten_steps(step: dict | None) -> Iterator[dict]:
    if step and step["type"] == "Sequence":
        for child in step.get("normalizers") or step.get("pretokenizers") or []:
            yield from _flatten_steps(child)
    elif step:
        yield step


def _check_supported(config: dict) -> None:
    model = config["model"]
    steps = [
        *_flatten_steps(config["normalizer"]),
        *_flatten_steps(config["pre_tokenizer"]),
    ]
    step_types = {step["type"] for step in steps}
    if model.get("type") != "BPE" or "ByteLevel" not in step_types:
        raise ValueError("Only byte-level BPE tokenizers can be counted")
    unsupported = [
        *(step_types - _SUPPORTED_STEPS),
        *(option for option in _UNSUPPORTED_OPTIONS if model.get(option)),
        *("add_prefix_space" for step in steps if step.get("add_prefix_space")),
        *(
            token["content"]
            for token in config["added_tokens"]
            if _UNSAFE_TOKEN.search(token["content"])
            or any(map(token.get, _UNSUPPORTED_TOKEN_OPTIONS))
        ),
    ]
    if unsupported:
        raise ValueError(
            f"Cannot count with a tokenizer that uses {', '.join(unsupported)}"
        )
