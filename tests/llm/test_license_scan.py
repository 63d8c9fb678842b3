import random
import re
import textwrap

import pytest

from reeltally.llm.license_scan import scan_licenses
from reeltally.llm.license_templates import MIT_TEXT, default_templates
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    collect_sorted_by_doc_id,
    generate_text,
)
from tests.support import get_final_plan


def dice_coefficient(first: str, second: str) -> float:
    a, b = (set(zip(text.split(), text.split()[1:])) for text in (first, second))
    return 2 * len(a & b) / max(len(a) + len(b), 1)


def test_detects_notices_and_full_texts_without_python_workers(session):
    mit_header = textwrap.fill(
        " ".join(MIT_TEXT.split()), 60, initial_indent="# ", subsequent_indent="# "
    )
    expected = {
        f"{generate_text(1, 200)}\nReleased under the MIT licence.\n{generate_text(2, 50)}": [
            "MIT"
        ],
        f"{generate_text(3, 30)}. Distributed under CC BY-NC-SA 4.0. {generate_text(4, 30)}": [
            "CC-BY-NC-SA-4.0"
        ],
        "This file is licensed under the GNU General Public License version 2": [
            "GPL-2.0"
        ],
        "// SPDX-License-Identifier: BSD-3-Clause\nint main();": ["BSD-3-Clause"],
        f"# (c) Nobody. All rights reserved.\n#\n{mit_header}\n\n{generate_text(5, 900)}": [
            "MIT",
            "LicenseRef-All-Rights-Reserved",
        ],
        MIT_TEXT.replace("THE AUTHORS", "THE MAKERS OF THIS THING"): ["MIT"],
        "She studied at MIT and holds a license to fish under the bridge.": [],
        **{text: [] for text in EDGE_CASE_TEXTS},
    }
    templates = default_templates()
    scanned_df = scan_licenses(
        create_documents_df(session, [*expected, *(text for _, text in templates)])
    )
    assert not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop", get_final_plan(scanned_df)
    )
    rows = collect_sorted_by_doc_id(scanned_df)
    assert [
        [match.license for match in row.licenses] for row in rows[: len(expected)]
    ] == list(expected.values())
    assert [(row.license, row.similarity) for row in rows[len(expected) :]] == [
        (name, 1.0) for name, _ in templates
    ]


@pytest.mark.parametrize("min_similarity", [0.5, 0.8])
def test_pruned_scan_matches_brute_force_and_breaks_ties_by_name(
    session, min_similarity
):
    rng = random.Random(1)
    template_words = [
        rng.choices(["a", "bb", "ccc", "d", "ee", "f"], k=rng.randint(2, 25))
        for _ in range(12)
    ]
    templates = [
        (f"L{i:02}", " ".join(words))
        for i, words in enumerate([*template_words, template_words[0], ["a"]])
    ]
    texts = [
        " ".join(
            rng.choice(template_words)[rng.randrange(4) :]
            + rng.choice(template_words)[:5]
        )
        for _ in range(300)
    ]
    rows = collect_sorted_by_doc_id(
        scan_licenses(create_documents_df(session, texts), templates, min_similarity)
    )
    for row in rows:
        neg_similarity, name = min(
            (-dice_coefficient(row.text, template_text), name)
            for name, template_text in templates
        )
        assert (row.license, row.similarity) == (
            (name, -neg_similarity)
            if -neg_similarity >= min_similarity
            else (None, None)
        )
    assert 30 < sum(row.license is not None for row in rows) < 300


def test_detects_full_texts_in_long_pages_regardless_of_line_wrapping(session):
    def build_page_variants(text: str) -> list[str]:
        single_line = " ".join(text.split())
        wrapped_texts = [
            text,
            text.replace("\n\n", "\n"),
            textwrap.fill(single_line, 45),
        ]
        pages = [
            f"{generate_text(1, 150)}\n{generate_text(2, 5)}\n{body.strip()}\n{generate_text(3, 5)}\n{generate_text(4, 300)}"
            for body in wrapped_texts
        ]
        return [
            *pages,
            f"{generate_text(5, 300)}. {single_line} {generate_text(6, 300)}",
        ]

    full_texts = [
        (name, f"{text.strip()}.")
        for name, text in default_templates()
        if len(text) > 150
    ]
    cases = [
        (name, page) for name, text in full_texts for page in build_page_variants(text)
    ]
    rows = collect_sorted_by_doc_id(
        scan_licenses(create_documents_df(session, [page for _, page in cases]))
    )
    assert [row.licenses for row in rows] == [[(name, 1.0)] for name, _ in cases]


def test_detects_adjacent_nested_and_repeated_licenses(session):
    license_texts = dict(reversed(default_templates()))
    all_rights_reserved = "LicenseRef-All-Rights-Reserved"
    expected = {
        license_texts["GPL-2.0"] + license_texts["LGPL-3.0"]: {"GPL-2.0", "LGPL-3.0"},
        license_texts["BSD-2-Clause"]
        + license_texts["BSD-3-Clause"]: {"BSD-2-Clause", "BSD-3-Clause"},
        license_texts["BSD-2-Clause"].replace("\n2.", "\nAll rights reserved.\n2."): {
            "BSD-2-Clause",
            all_rights_reserved,
        },
        license_texts["BSD-2-Clause"].replace(
            "\nTHIS SOFTWARE IS", "\nla" * 2_000 + "\nTHIS SOFTWARE IS"
        ): {"BSD-2-Clause"},
        "All rights reserved.\n" * 3_000
        + "Released under\nthe MIT\nLicense": {"MIT", all_rights_reserved},
    }
    rows = collect_sorted_by_doc_id(
        scan_licenses(
            create_documents_df(
                session, [f"{generate_text(1, 200)}\n{text}" for text in expected]
            )
        )
    )
    assert [{match.license for match in row.licenses} for row in rows] == list(
        expected.values()
    )


def test_pruned_scan_matches_brute_force_over_all_line_spans(session):
    rng = random.Random(2)
    template_text = "a bb ccc d a ee bb a d"

    def generate_line() -> str:
        return " ".join(
            [*template_text.split(), "x", "y"][rng.randrange(11) :][: rng.randrange(6)]
        )

    pages = [[generate_line() for _ in range(rng.randint(1, 25))] for _ in range(200)]
    rows = collect_sorted_by_doc_id(
        scan_licenses(
            create_documents_df(session, map("\n".join, pages)),
            [("L", template_text)],
            0.7,
        )
    )
    for row, lines in zip(rows, pages):
        spans = (
            lines[start:end] for end in range(len(lines) + 1) for start in range(end)
        )
        max_similarity = max(
            dice_coefficient(" ".join(span), template_text) for span in spans
        )
        assert row.similarity == (max_similarity if max_similarity >= 0.7 else None)
    assert 30 < sum(row.license is not None for row in rows) < 200


def test_empty_template_list_returns_no_licenses(session):
    assert (
        scan_licenses(create_documents_df(session, ["All rights reserved."]), [])
        .first()
        .licenses
        == []
    )
