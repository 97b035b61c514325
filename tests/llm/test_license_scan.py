"""Tests for detecting license notices and full license texts."""

import random
import re
from itertools import combinations, pairwise
from operator import itemgetter

import pytest

from audiencemill.llm import queries
from audiencemill.llm.license_scan import scan_licenses
from audiencemill.llm.license_templates import CATEGORIES, TEMPLATES, LicenseTemplate
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)

NOTICES = {
    "Released under the MIT License.": "MIT",
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
    "All rights reserved.": "LicenseRef-All-Rights-Reserved",
}


def scan(spark, texts, **options):
    return scan_licenses(documents(spark, texts), **options).orderBy("doc_id").collect()


def bigrams(text):
    return set(pairwise(re.findall(r"[a-z0-9]+", text.lower())))


BIGRAM_SETS = [bigrams(template.text) for template in TEMPLATES]


def brute_force_best_match(text):
    """Return the best Dice coefficient and the strictest license of each window that reaches it."""
    words = re.findall(r"[a-z0-9]+", text.lower())
    window_bounds = combinations(range(len(words)), 2)
    windows = {
        frozenset(pairwise(words[first : last + 1])) for first, last in window_bounds
    }
    candidates = [
        pair for pair in zip(BIGRAM_SETS, TEMPLATES) if pair[0] & bigrams(text)
    ]
    candidates.sort(key=lambda pair: CATEGORIES.index(pair[1].category))
    window_matches = [
        max(
            (
                (2 * len(window & grams) / (len(window) + len(grams)), t)
                for grams, t in candidates
            ),
            key=itemgetter(0),
        )
        for window in (windows if candidates else [])
    ]
    best_dice = max((dice for dice, _ in window_matches), default=0)
    return best_dice, {
        template.license for dice, template in window_matches if dice == best_dice
    }


def get_longest_template_text(license_id):
    return max(
        (template.text for template in TEMPLATES if template.license == license_id),
        key=len,
    )


def test_detects_every_template_and_its_span_in_long_text(spark):
    rng = random.Random(1)
    texts = [
        f"é {generate_text(rng, 300)}\n{template.text} {generate_text(rng, 300)}"
        for template in TEMPLATES
    ]
    for template, row in zip(TEMPLATES, scan(spark, texts)):
        (match,) = row.matches
        assert (row.license, row.category, row.dice) == (
            template.license,
            template.category,
            1.0,
        )
        assert row.text.encode()[
            match.start : match.end
        ].decode() == template.text.rstrip("./>!")


@pytest.mark.parametrize("min_dice", [0.6, 0.85])
def test_size_pruning_has_no_false_negatives(spark, min_dice):
    rng, texts = random.Random(2), []
    for template in TEMPLATES[-5:] * 12:
        words = template.text.split()[: rng.randint(30, 200)]
        for _ in range(rng.randint(0, 3)):
            words[rng.randrange(4, len(words) - 4)] = "changed"
        texts.append(" ".join(words))
    for text, row in zip(texts, scan(spark, texts, min_dice=min_dice)):
        text_bigrams = bigrams(text)
        best_dice = max(
            2 * len(text_bigrams & other) / (len(text_bigrams) + len(other))
            for other in BIGRAM_SETS
        )
        if best_dice >= min_dice:
            assert row.matches[0].dice >= best_dice - 1e-9


def test_detects_notices_surrounded_by_words_from_other_templates(spark):
    expected_notices = {
        "This software is licensed under the MIT License.": [
            "licensed under the MIT License"
        ],
        "This program is distributed under the ISC License.": [
            "distributed under the ISC License"
        ],
        "All rights reserved. This software is released under CC BY 4.0.": [
            "All rights reserved",
            "released under CC BY 4.0",
        ],
        "This software is licensed under the MIT License. "
        * 5000: ["licensed under the MIT License"],
    }
    for notices, row in zip(expected_notices.values(), scan(spark, expected_notices)):
        assert [row.text[match.start : match.end] for match in row.matches] == notices
        assert {match.dice for match in row.matches} == {1.0}


def test_long_insertion_does_not_split_license_match(spark):
    license_text = get_longest_template_text("MIT")
    # The inserted words are synthetic.
    text = license_text.replace(
        "THE SOFTWARE IS", f"{generate_text(random.Random(3), 20)} THE SOFTWARE IS"
    )
    ((match,),) = [row.matches for row in scan(spark, [text])]
    assert (match.license, match.start, match.end) == ("MIT", 0, len(text) - 1)


@pytest.mark.parametrize("min_dice", [0.6, 0.85, 1])
def test_best_window_matches_brute_force(spark, min_dice):
    rng = random.Random(4)
    texts = [
        "This software is licensed under the MIT License.",
        "This program is distributed under the ISC License.",
    ]
    # Synthetic inputs: corrupted notices mixed with fragments of other templates.
    for _ in range(100):
        words = []
        for _ in range(rng.randint(2, 4)):
            template_words = rng.choice(TEMPLATES + TEMPLATES[-6:] * 8).text.split()
            start = rng.choice([0, rng.randrange(len(template_words))])
            words += template_words[start : start + rng.randint(2, 14)]
        for _ in range(rng.randint(0, 2)):
            words.insert(rng.randrange(len(words)), rng.choice(["changed", *words]))
        texts.append(" ".join(words))
    for text, row in zip(texts, scan(spark, texts, min_dice=min_dice)):
        best_dice, license_ids = brute_force_best_match(text)
        assert [match.dice for match in row.matches[:1]] == [best_dice] * (
            best_dice >= min_dice
        ), text
        assert all(match.license in license_ids for match in row.matches[:1]), text


def test_distinguishes_similar_licenses(spark):
    header = """This {} is free software; you can redistribute it and/or modify it under the terms
    of the GNU {} General Public License as published by the Free Software Foundation; either
    version {} of the License, or (at your option) any later version."""
    bsd = get_longest_template_text("BSD-3-Clause").replace(
        "copyright holder", "University"
    )
    bsd = re.sub(r"COPYRIGHT\sHOLDERS?", "REGENTS", bsd)
    expected = {
        "This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 "
        "International License.": ("CC-BY-NC-SA-4.0", "restricted"),
        "Licensed under CC BY-NC-SA 4.0.": ("CC-BY-NC-SA-4.0", "restricted"),
        f"Copyright (c) The Regents. All rights reserved. {bsd}": (
            "BSD-3-Clause",
            "permissive",
        ),
        header.format("program", "Affero", "3"): ("AGPL-3.0", "copyleft"),
        header.format("library", "Lesser", "2.1"): ("LGPL-2.1", "copyleft"),
        header.format("file", "", "2"): ("GPL-2.0", "copyleft"),
        "Licensed under the GNU Lesser General Public License, "
        "version 2.1.": ("LGPL-2.1", "copyleft"),
        "SPDX-License-Identifier: MIT": ("MIT", "permissive"),
        "// SPDX-License-Identifier: GPL-2.0-or-later": ("GPL-2.0", "copyleft"),
        get_longest_template_text("CC0-1.0"): ("CC0-1.0", "permissive"),
        get_longest_template_text("LGPL-2.1"): ("LGPL-2.1", "copyleft"),
        get_longest_template_text("LGPL-3.0"): ("LGPL-3.0", "copyleft"),
        get_longest_template_text("LGPL-2.1").partition("END OF TERMS")[0]: (
            "LGPL-2.1",
            "copyleft",
        ),
    }
    assert [(row.license, row.category) for row in scan(spark, expected)] == [
        *expected.values()
    ]


def test_non_commercial_notice_is_always_restricted(spark):
    notice = (
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 "
    )
    words = (notice + "International License").split()
    texts = [
        " ".join([*words[:n], "NonCommercial", *words[n:]])
        for n in range(5, len(words) - 2)
    ]
    texts += [
        notice.replace("-ShareAlike", " Non-Commercial Share-Alike")
        + "International License",
        "Licensed under CC BY-NC.",
        "Licensed under a Creative Commons Attribution-Noncommercial-NoDerivs 3.0 Unported License",
        "Released under the MIT License. The pictures are licensed under CC BY-NC-ND 2.0.",
    ]
    assert [row.category for row in scan(spark, texts)] == ["restricted"] * len(texts)


def test_breaks_ties_by_stricter_category_then_template_order(spark):
    # These licenses are fictional.
    categories = {"open": "permissive", "closed": "restricted", "locked": "restricted"}
    templates = [
        LicenseTemplate(name, categories[name], f"one two three four five {name}")
        for name in categories
    ]
    (row,) = scan(spark, ["one two three four five"], templates=templates)
    assert [match.license for match in row.matches] == ["closed"]


def test_embedded_notice_does_not_mask_enclosing_license(spark):
    text = get_longest_template_text("MIT").replace(
        "THE SOFTWARE IS", "All rights reserved. THE SOFTWARE IS"
    )
    (row,) = scan(spark, [text])
    assert (row.license, len(row.matches)) == ("MIT", 2)


def test_handles_spelling_variants_and_adjacent_notices(spark):
    texts = [
        "RELEASED\u00a0UNDER the\n“MIT” Licence",
        "All rights reserved.\nLicensed under CC BY\u2011SA 4.0.",
        "The MIT press released it under the terms of all the rights.",
        "All rights reserved. This work is licensed under the GNU General Public License,\n"
        "version 3.",
        "All rights",
        "reserved",
    ]
    actual = [[match.license for match in row.matches] for row in scan(spark, texts)]
    reserved = "LicenseRef-All-Rights-Reserved"
    assert actual == [
        ["MIT"],
        [reserved, "CC-BY-SA-4.0"],
        [],
        [reserved, "GPL-3.0"],
        [],
        [],
    ]


def test_detects_sample_notices_without_false_positives(spark, sample_dir):
    docs = spark.read.parquet(f"{sample_dir}/documents.parquet")
    scanned = (
        queries.document_licenses(spark, sample_dir).join(docs, "doc_id").collect()
    )
    for row in scanned:
        text = " ".join(row.text.lower().split())
        expected_licenses = {
            name for notice, name in NOTICES.items() if notice.lower() in text
        }
        assert expected_licenses <= {match.license for match in row.matches}
        assert bool(row.matches) <= bool(re.search("licens|rights", text))
    assert any(row.matches for row in scanned)


def test_handles_edge_cases_duplicates_and_conflicting_columns(spark):
    docs = with_conflicting_columns(
        documents(spark, EDGE_CASE_TEXTS * 2), ["license", "matches"]
    )
    rows = (
        scan_licenses(docs).select("license", "category", "dice", "matches").collect()
    )
    assert list(map(tuple, rows)) == [(None, None, None, [])] * 2 * len(EDGE_CASE_TEXTS)


def test_empty_documents_or_templates(spark):
    assert scan(spark, []) == []
    assert [row.matches for row in scan(spark, NOTICES, templates=[])] == [[]] * len(
        NOTICES
    )
