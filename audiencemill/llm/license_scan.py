"""Licence detection using the Dice coefficient of word bigrams.

A licence is usually a small part of a document, so templates are compared with passages rather than
whole texts. A passage is any contiguous sequence of words, regardless of its context. Reaching a
Dice coefficient of t requires at least t / (2 - t) of a template's bigrams, which prunes most
templates for a text up front. For the remaining candidates, a window is extended from each run of
shared bigrams until it contains too many that are not in the template. Templates are serialised
with the tasks, so no shuffle is required.
"""

from __future__ import annotations

import heapq
import re
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from string import ascii_letters, digits

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from audiencemill.llm.frames import sanitize_text, expand_struct
from audiencemill.llm.license_templates import (
    CATEGORIES,
    NO_LICENSE,
    RESTRICTED,
    RESTRICTIVE_KEYWORDS,
    TEMPLATES,
    LicenseTemplate,
)
from audiencemill.llm.text_arrays import (
    TextBuffer,
    WordSpans,
    byte_lookup_table,
    mix64,
    apply_text_udf,
    concat_ranges,
    find_run_bounds,
)

MIN_DICE = 0.85
_PREFILTER_MASK = np.uint64((1 << 20) - 1)
_IS_SEPARATOR = ~byte_lookup_table(
    [*(ascii_letters + digits).encode(), *range(0x80, 0x100)]
)
# Normalise Unicode spaces, dashes, quotes and spelling variants to ASCII of the same byte length.
_SAME_LENGTH_REPLACEMENTS = {
    r"\x{A0}": "  ",
    r"[\x{2000}-\x{206F}]": "   ",
    "(?i)licence": "license",
    r"(?i)(non?|share)([- ]{1,3})(commercial|derivatives|derivs|alike)": r"\1\3\2",
}

_MATCH_TYPE = pa.struct(
    {
        "license": pa.string(),
        "category": pa.string(),
        "dice": pa.float64(),
        "start": pa.int64(),
        "end": pa.int64(),
    }
)
_MATCHES_SCHEMA = f"ARRAY<{from_arrow_type(_MATCH_TYPE).simpleString()}>"


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    min_dice: float = MIN_DICE,
    text_column: str = "text",
) -> DataFrame:
    """Add all ``matches`` and the effective match's ``license``, ``category`` and ``dice``.

    Matching ignores case, punctuation, line breaks and the spelling of "licence". Each licence is
    listed once, with the byte range [``start``, ``end``) of its best-matching passage. Matches are
    sorted by descending Dice score, then by position. Ties between templates are broken by stricter
    category, then longer passage, then template order. A passage that adds NonCommercial or
    NoDerivatives to a template is classified as restricted. The effective match is the strictest
    licence, except that "All rights reserved" applies only if no other licence matches.

    Text that is null, empty or contains no licence gets no matches and nulls in the other columns.
    Rows are scanned independently, without truncation. Existing columns with the output names are
    overwritten, and empty input produces empty output.
    """
    if not 0 < min_dice <= 1:
        raise ValueError("min_dice must be above 0 and at most 1")
    scanner = LicenseScanner(templates, min_dice)
    matches = apply_text_udf(scanner.scan, _MATCHES_SCHEMA, sanitize_text(text_column))
    scanned_df = expand_struct(docs, F.struct(matches.alias("matches")))

    def precedence_key(match: Column, index: Column) -> Column:
        strictness_rank = F.array_position(F.lit(list(CATEGORIES)), match["category"])
        return F.struct(
            match["license"] == NO_LICENSE, strictness_rank, index, match.alias("match")
        )

    effective_match = F.array_min(F.transform("matches", precedence_key))["match"]
    return scanned_df.withColumns(
        {name: effective_match[name] for name in ("license", "category", "dice")}
    )


class LicenseScanner:
    """Indexes licence templates by word bigram and matches them against batches of text."""

    def __init__(self, templates: Sequence[LicenseTemplate], min_dice: float) -> None:
        _, words, bigrams = _hash_bigrams(
            pa.array([template.text for template in templates], pa.string())
        )
        bigram_sets = [
            frozenset(bigrams[start : max(start, end - 1)].tolist())
            for start, end in zip(words.bounds[:-1], words.bounds[1:])
        ]
        self._templates = list(templates)
        self._sets = bigram_sets
        self._min_dice = min_dice
        sizes = np.array([len(bigram_set) for bigram_set in bigram_sets], int)
        self._least_shared = np.ceil(sizes * min_dice / (2 - min_dice) - 1e-9).astype(
            int
        )
        # Inverted index: all template bigrams, sorted, with a parallel array of template IDs.
        all_bigrams = np.array(
            [bigram for bigram_set in bigram_sets for bigram in bigram_set], np.uint64
        )
        order = np.argsort(all_bigrams)
        self._known = all_bigrams[order]
        self._holders = np.repeat(np.arange(len(bigram_sets)), sizes)[order]
        self._may_know = np.zeros(int(_PREFILTER_MASK) + 1, bool)
        self._may_know[self._known & _PREFILTER_MASK] = True
        restrictive_hashes = _hash_bigrams(pa.array([RESTRICTIVE_KEYWORDS]))[1].hashes
        hashes_by_template = np.split(words.hashes, words.bounds[1:-1])
        self._added_limits = [
            np.setdiff1d(restrictive_hashes, hashes) for hashes in hashes_by_template
        ]
        # Custom categories rank as the strictest.
        ranks = {category: rank for rank, category in enumerate(CATEGORIES, 1)}
        self._strictness = [ranks.get(template.category, 0) for template in templates]

    def scan(self, texts: pa.Array) -> pa.Array:
        """Return the list of licence matches for each text."""
        text_buffer, words, bigrams = _hash_bigrams(texts)
        matches: list[list[tuple]] = [[] for _ in range(len(texts))]
        for text_id, hits, template_ids in self._candidates(words, bigrams):
            word_slice = slice(*words.bounds[text_id : text_id + 2])
            text_offset = text_buffer.bounds[text_id]
            starts = words.starts[word_slice] - text_offset
            ends = words.ends[word_slice] - text_offset
            passages = self._passages(
                bigrams[word_slice.start : word_slice.stop - 1].tolist(),
                hits,
                template_ids,
            )
            best_by_license: dict[str, tuple] = {}
            for dice, first, last, template_id in sorted(
                passages, key=lambda p: (-p[0], p[1])
            ):
                license_id, category, _ = self._templates[template_id]
                if np.isin(
                    self._added_limits[template_id],
                    words.hashes[word_slice][first : last + 2],
                ).any():
                    category = RESTRICTED
                best_by_license.setdefault(
                    license_id,
                    (license_id, category, dice, starts[first], ends[last + 1]),
                )
            matches[text_id] = list(best_by_license.values())
        return pa.array(matches, pa.list_(_MATCH_TYPE))

    def _candidates(self, words: WordSpans, bigrams: np.ndarray) -> Iterator[tuple]:
        """Yield (text ID, hit positions, template IDs) for texts with enough bigram overlap."""
        hits = np.flatnonzero(self._may_know.take(bigrams & _PREFILTER_MASK))
        hits = hits[np.isin(bigrams[hits], self._known)]
        hit_text_ids = np.searchsorted(words.bounds, hits, "right") - 1
        within_text = hits + 1 < words.bounds[hit_text_ids + 1]
        hits = hits[within_text]
        hit_text_ids = hit_text_ids[within_text]

        distinct_hits = np.unique(
            hit_text_ids * len(self._known)
            + np.searchsorted(self._known, bigrams[hits])
        )
        text_ids, posting_starts = np.divmod(distinct_hits, len(self._known))
        posting_sizes = (
            np.searchsorted(self._known, self._known[posting_starts], "right")
            - posting_starts
        )
        pairs = (
            np.repeat(text_ids, posting_sizes) * len(self._sets)
            + self._holders[concat_ranges(posting_starts, posting_sizes)]
        )
        pairs, shared_counts = np.unique(pairs, return_counts=True)
        text_ids, template_ids = np.divmod(pairs, len(self._sets))
        is_candidate = shared_counts >= self._least_shared[template_ids]
        text_ids = text_ids[is_candidate]
        template_ids = template_ids[is_candidate]

        bounds = find_run_bounds(text_ids)
        for start, end in zip(bounds[:-1], bounds[1:]):
            text_id = text_ids[start]
            text_hits = (
                hits[slice(*np.searchsorted(hit_text_ids, [text_id, text_id + 1]))]
                - words.bounds[text_id]
            )
            yield text_id, text_hits.tolist(), template_ids[start:end].tolist()

    def _passages(
        self, bigrams: list[int], hits: list[int], template_ids: list[int]
    ) -> Iterator[tuple]:
        """Yield a text's matching passages, best first, assigning each word to at most one.

        If a window overlaps a better match, its unmatched parts are searched again. The exception
        is a notice quoted inside a much longer licence text, which does not split the longer match.
        """
        heap: list[tuple] = []

        def push_windows(template_id: int, start: int, end: int) -> None:
            hits_in_range = hits[bisect_left(hits, start) : bisect_left(hits, end)]
            for dice, first, last in self._windows(bigrams, hits_in_range, template_id):
                priority = (-dice, self._strictness[template_id], first - last)
                heapq.heappush(heap, (*priority, first, template_id, last, dice))

        for template_id in template_ids:
            push_windows(template_id, 0, len(bigrams))
        matched_mask = bytearray(len(bigrams) + 1)
        while heap:
            *_, first, template_id, last, dice = heapq.heappop(heap)
            window_mask = matched_mask[first : last + 2]
            if (
                window_mask[0]
                or window_mask[-1]
                or 2 * window_mask.count(1) >= len(window_mask)
            ):
                for gap in re.finditer(b"\0{2,}", window_mask):
                    push_windows(
                        template_id, first + gap.start(), first + gap.end() - 1
                    )
            else:
                matched_mask[first : last + 2] = b"\1" * len(window_mask)
                yield dice, first, last, template_id

    def _windows(
        self, bigrams: list[int], hits: list[int], template_id: int
    ) -> Iterator[tuple]:
        """Yield (dice, first, last) for the best window starting at each run of template bigrams.

        Including an adjacent template bigram never lowers the score, so windows need not start
        mid-run. Once every bigram in a window's first run has been repeated, the window scores just
        as well without that run, so it is not extended further. This keeps the running time linear
        even on repetitive text.
        """
        template_bigrams = self._sets[template_id]
        template_size = len(template_bigrams)
        positions = [pos for pos in hits if bigrams[pos] in template_bigrams]
        starts = positions[
            : max(len(positions) - self._least_shared[template_id] + 1, 0)
        ]
        for previous, first in zip([-2, *positions], starts):
            if first == previous + 1:
                continue
            seen = set()
            only_in_first_run = set()
            num_shared = 0
            best = (0.0, first)
            for last in range(first, positions[-1] + 1):
                bigram = bigrams[last]
                num_shared += bigram in template_bigrams and bigram not in seen
                seen.add(bigram)
                num_unmatched = len(seen) - num_shared
                (only_in_first_run.discard if num_unmatched else only_in_first_run.add)(
                    bigram
                )
                if (
                    not only_in_first_run
                    or 2 * template_size / (2 * template_size + num_unmatched)
                    < self._min_dice
                ):
                    break
                dice = 2 * num_shared / (len(seen) + template_size)
                if dice > best[0] or (
                    bigram in template_bigrams and (dice, last - 1) == best
                ):
                    best = (dice, last)
            if best[0] >= self._min_dice:
                yield best[0], first, best[1]


def _hash_bigrams(texts: pa.Array) -> tuple[TextBuffer, WordSpans, np.ndarray]:
    """Normalise and tokenise texts; return the text buffer, word spans and word bigram hashes."""
    for pattern, replacement in _SAME_LENGTH_REPLACEMENTS.items():
        texts = pc.replace_substring_regex(texts, pattern, replacement)
    text_buffer = TextBuffer.of(texts)
    words = WordSpans.of(text_buffer, _IS_SEPARATOR)
    return text_buffer, words, mix64(words.hashes[:-1]) + words.hashes[1:]
