"""Compare licence scans with brute-force Dice scores of every passage and window against every template."""

import re
import textwrap
from collections import Counter
from itertools import pairwise
from random import Random

import pytest

from chronomart.llm.licence_templates import TEMPLATES
from chronomart.llm.licences import scan_licences
from chronomart.session import create_literal_df
from tests.llm.support import (
    make_documents_df,
    replace_random_words,
    get_physical_plan,
    prose,
)


def dice(a: str, b: str) -> float:
    left = set(pairwise(a.split()))
    right = set(pairwise(b.split()))
    return 2 * len(left & right) / max(len(left) + len(right), 1)


def best_dice_score(text: str, template: str) -> float:
    """Return the highest Dice score over the whole text, each line and each window of at least the template's size."""
    scores = [dice(passage, template) for passage in (text, *text.split("\n"))]
    bigrams = list(pairwise(text.split()))
    template_bigrams = set(pairwise(template.split()))
    for start in range(len(bigrams) if template_bigrams.intersection(bigrams) else 0):
        window = set()
        for bigram in bigrams[start:]:
            window.add(bigram)
            if len(window) >= len(template_bigrams):
                scores.append(
                    2
                    * len(window & template_bigrams)
                    / (len(window) + len(template_bigrams))
                )
    return max(scores)


def get_licence_text(licence: str) -> str:
    return " ".join(
        max((text for name, text in TEMPLATES if name == licence), key=len).split()
    )


def scan_embedded_quotes(spark, quotes: list[str]) -> list[tuple]:
    rows = [
        (n, f"{prose(1, 400)} {quote} {prose(2, 400)}")
        for n, quote in enumerate(quotes)
    ]
    return [
        tuple(row[1:])
        for row in sorted(scan_licences(make_documents_df(spark, rows)).collect())
    ]


@pytest.mark.parametrize("threshold", [0.5, 0.85, 1.0])
def test_size_filter_has_no_false_negatives(spark, threshold):
    rng = Random(3)
    templates = [(f"L{n}", prose(n, 2 + n * n)) for n in range(10)] + [
        (None, prose(1, 3)),
        ("empty", None),
    ]
    rows = []
    for n in range(150):
        words = replace_random_words(
            rng.choice(templates[:10])[1], n, rng.randint(0, 1)
        ).split()
        passage = " ".join(
            words[: rng.choice([len(words), rng.randint(1, len(words))])]
        )
        rows.append(
            (
                n,
                f"{prose(500 + n, n % 7)}\n{passage} {prose(900 + n, rng.choice([0, 0, 3, 30]))}",
            )
        )
    expected = {}
    for n, text in rows:
        best_score = max(
            best_dice_score(text, template) for _, template in templates[:10]
        )
        expected[n] = best_score if best_score >= threshold else None
    result_df = scan_licences(
        make_documents_df(spark, rows),
        create_literal_df(spark, templates, "licence string, text string"),
        threshold,
    )
    assert {row.doc_id: row.dice for row in result_df.collect()} == expected


@pytest.mark.parametrize("threshold", [0.5, 0.85])
def test_anchor_filter_keeps_matches_with_edits_insertions_or_repeats(spark, threshold):
    rng, vocabulary = Random(4), prose(4, 25).split()
    template = " ".join(rng.choices(vocabulary, k=40))
    rows = []
    for n in range(120):
        words = replace_random_words(template, n, rng.randint(0, 3)).split()
        for insertion in rng.sample(
            [prose(n, 1), prose(n, 8), "la " * 60, " ".join(words[:9])], n % 3
        ):
            words.insert(rng.randrange(len(words)), insertion)
        prefix = rng.choices(vocabulary, k=n % 4 * 20)
        suffix = rng.choices(vocabulary, k=n % 5 * 20)
        rows.append((n, " ".join(prefix + words + suffix)))
    templates_df = create_literal_df(
        spark, [("L", template)], "licence string, text string"
    )
    results = scan_licences(
        make_documents_df(spark, rows), templates_df, threshold
    ).collect()
    expected = {
        n: (
            best_score
            if (best_score := best_dice_score(text, template)) >= threshold
            else None
        )
        for n, text in rows
    }
    assert {row.doc_id: row.dice for row in results} == expected


def test_detects_licences_across_paragraphs_and_within_lines(spark):
    header = re.sub(
        r" (?=\d\. |THIS SOFTWARE IS)", "\n\n", get_licence_text("BSD-2-Clause")
    )
    quotes = [
        ("BSD-2-Clause", f"\n\n{header}\n\n"),
        ("MIT", "Released under the MIT License. See LICENSE."),
    ]
    quotes += [(name, " ".join(text.split())) for name, text in TEMPLATES]
    results = scan_embedded_quotes(spark, [quote for _, quote in quotes])
    assert results == [(name, 1.0, [name]) for name, _ in quotes]


def test_window_scan_detects_each_quoted_licence_without_false_positives(spark):
    # The company and the Teapot licence are fictional.
    expected = {
        get_licence_text("BSD-3-Clause").replace(
            "the copyright holder nor", "Made Up Ltd nor"
        ): ["BSD-3-Clause"],
        f"{get_licence_text('BSD-2-Clause')} {get_licence_text('BSD-3-Clause')}": [
            "BSD-2-Clause",
            "BSD-3-Clause",
        ],
        f"{get_licence_text('GPL-2.0')} {get_licence_text('LGPL-3.0')}": [
            "GPL-2.0",
            "LGPL-3.0",
        ],
        get_licence_text("MIT").replace(
            "The above", "Released under the ISC License. The above"
        ): ["ISC", "MIT"],
        "Licensed under CC BY 4.0. " * 2000
        + "Licensed under CC BY-NC 4.0.": ["CC-BY-4.0", "CC-BY-NC-4.0"],
        "This project is licensed under the terms of the Teapot License.": [],
        "This work is licensed under CC BY 3.0.": [],
    }
    assert [
        licences for *_, licences in scan_embedded_quotes(spark, list(expected))
    ] == list(expected.values())


def test_detects_every_builtin_template_in_source_comments(spark):
    def make_source_file(text: str) -> str:
        header = textwrap.indent(
            textwrap.fill(text.upper(), 200, break_on_hyphens=False), "# "
        )
        return f"# Copyright (c) 2020 Made Up Ltd\n{header}\n#\n{prose(1, 300)}"

    result_df = scan_licences(
        make_documents_df(
            spark,
            [(n, make_source_file(text)) for n, (_, text) in enumerate(TEMPLATES)],
        )
    )
    assert [(row.licence, row.dice) for row in sorted(result_df.collect())] == [
        (name, 1.0) for name, _ in TEMPLATES
    ]
    assert not re.search(
        "Python|Arrow|Pandas|NestedLoop|Cartesian", get_physical_plan(result_df)
    )


def test_handles_edge_case_rows(spark, as_if_large):
    notice = "Released under the MIT Licence."
    rows = [
        (1, None),
        (2, ""),
        (None, notice),
        (3, notice),
        (3, notice),
        (3, "Released under the weather."),
    ]
    rows += [(4, f"{prose(1, 50_000)}\n{notice}\n© 2021 Someone. All rights reserved.")]
    no_match = (None, None, ())
    mit_match = ("MIT", 1.0, ("MIT",))
    expected = [
        (1, *no_match),
        (2, *no_match),
        (None, *mit_match),
        (3, *mit_match),
        (3, *mit_match),
        (3, *no_match),
    ]
    expected += [(4, "MIT", 1.0, ("LicenseRef-All-Rights-Reserved", "MIT"))]
    results = scan_licences(make_documents_df(spark, rows)).collect()
    assert Counter((*row[:3], tuple(row.licences)) for row in results) == Counter(
        expected
    )
    assert scan_licences(make_documents_df(spark, [])).collect() == []
