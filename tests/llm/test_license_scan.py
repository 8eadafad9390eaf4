"""Tests for license scanning against a brute-force search of every template at every word offset."""

from __future__ import annotations

import random
import re
from itertools import pairwise

import pyarrow as pa
import pytest

from churnhouse.llm import queries
from churnhouse.llm.license_scan import TemplateIndex, scan_licenses, compute_stride
from churnhouse.llm.license_templates import Template, standard_templates
from tests.llm.corpus import (
    documents,
    edge_case_rows,
    random_text,
    read_table_rows,
    to_sorted_tuples,
    with_conflicting_columns,
)

LICENSE_NOTICES = {
    "Released under the MIT License.": "MIT",
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "All rights reserved.": "LicenseRef-All-Rights-Reserved",
}


def extract_bigrams(text):
    return list(pairwise(re.findall(r"[a-z0-9\x80-\U0010ffff]+", text.lower())))


def compute_max_containment(template, text):
    template_bigrams = extract_bigrams(template.text)
    text_bigrams = extract_bigrams(text)
    window_size = 3 * compute_stride(len(template_bigrams)) + 1
    windows = (
        text_bigrams[start : start + window_size] for start in range(len(text_bigrams))
    )
    return max(
        len(set(template_bigrams).intersection(window)) for window in windows
    ) / len(set(template_bigrams))


@pytest.fixture(scope="module")
def index():
    return TemplateIndex(standard_templates(), 80, 1e-4)


def test_uniquely_identifies_each_standard_template_at_any_offset(index):
    cases = [
        (template, f"é{random_text(n, n)} ")
        for template in standard_templates()
        for n in range(1, 18)
    ]
    results = index.scan(
        pa.array(
            [
                f"{prefix}{template.text} {random_text(0, len(prefix) % 3)}"
                for template, prefix in cases
            ]
        )
    )
    assert results == [
        [(template.license, len(prefix), len(prefix + template.text), 1.0)]
        for template, prefix in cases
    ]


def test_corrupted_notices_match_brute_force():
    templates = [
        Template(f"made-up-{num_words}", random_text(num_words, num_words))
        for num_words in (3, 6, 7, 11, 18, 19, 34, 67, 150)
    ]
    rng, texts = random.Random(0), []
    for seed in range(1_000, 1_600):
        words = rng.choice(templates).text.split()
        for pos in rng.sample(range(len(words)), rng.randint(0, len(words) // 6 + 1)):
            words[pos] = rng.choice(["", "other", f"{words[pos]} added"])
        texts.append(
            f"{random_text(seed, rng.randint(2, 90))}\n * {'\n * '.join(words).upper()} {random_text(-seed - 1, 9)}"
        )
    expected = [
        {
            t.license: containment
            for t in templates
            if (containment := compute_max_containment(t, text)) >= 0.8
        }
        for text in texts
    ]
    results = TemplateIndex(templates, 80, 1e-4).scan(pa.array(texts))
    assert [
        {name: containment for name, _, _, containment in matches}
        for matches in results
    ] == expected
    assert 200 < sum(map(bool, expected)) < 550


@pytest.mark.parametrize(
    ("notice", "name"),
    [
        ("Creative Commons Attribution-ShareAlike License 4.0", "CC-BY-SA-4.0"),
        ("GNU General Public License (GPL), version 3", "GPL-3.0"),
        ("Mozilla Public License (MPL), Version 2.0", "MPL-2.0"),
        ('Mozilla Public License (the "MPL"), Version 2.0', "MPL-2.0"),
    ],
)
def test_finds_notice_with_inserted_words_at_any_offset(index, notice, name):
    cases = [
        ("word " * before, " word" * after)
        for before in range(18)
        for after in (0, 1, 9)
    ]
    results = index.scan(
        pa.array([prefix + notice + suffix for prefix, suffix in cases])
    )
    assert results == [
        [(name, len(prefix), len(prefix + notice), 0.8)] for prefix, _ in cases
    ]


@pytest.mark.parametrize("size", [6, 7, 10, 11, 18])
def test_gaps_of_every_width_match_brute_force_at_any_offset(size):
    # Both the notice and the inserted words are synthetic.
    words = [f"term{number}" for number in range(size)]
    template = Template("made-up", " ".join(words))
    stride = compute_stride(size - 1)
    texts = [
        " ".join(
            ["lead"] * offset
            + words[: size // 2]
            + ["gap"] * width
            + words[size // 2 :]
        )
        for offset in range(2 * stride)
        for width in range(4 * stride)
    ]
    expected = [
        (
            [containment]
            if (containment := compute_max_containment(template, text)) >= 0.8
            else []
        )
        for text in texts
    ]
    results = TemplateIndex([template], 80, 1e-4).scan(pa.array(texts))
    assert [
        [containment for *_, containment in matches] for matches in results
    ] == expected
    assert any(expected) and not all(expected)


def test_lower_threshold_tolerates_more_inserted_words():
    lenient_index = TemplateIndex([Template("made-up", "a b c d e f")], 40, 1e-4)
    notice = "a b x c x d x e f"
    results = lenient_index.scan(
        pa.array(["y " * offset + notice for offset in range(9)])
    )
    assert results == [
        [("made-up", 2 * offset, 2 * offset + len(notice), 0.4)] for offset in range(9)
    ]


def test_finds_consecutive_notices_at_any_offset(index):
    notice = "GNU Affero General Public License, version 3"
    for prefix in ("word " * offset for offset in range(9)):
        starts = [len(prefix) + i * (len(notice) + 1) for i in range(4)]
        results = index.scan(pa.array([prefix + f"{notice} " * 4]))
        assert results == [
            [("AGPL-3.0", start, start + len(notice), 1.0) for start in starts]
        ]


def test_lsh_bands_bound_false_negative_rate_for_every_class(index):
    assert all(
        (1 - group.worst_similarity**2) ** group.bands <= 1e-4
        for group in index.classes
    )


def test_matches_do_not_cross_document_boundaries(index):
    assert (
        index.scan(pa.array(["all rights", "reserved", "under the", "mit license", ""]))
        == [[]] * 5
    )


def test_handles_edge_case_rows(spark):
    multi_notice_text = f"All rights reserved. {random_text(1, 200_000)} Released under the MIT License, all rights reserved"
    rows = [
        *edge_case_rows(),
        (None, "CC BY 4.0"),
        (90, multi_notice_text),
        (90, multi_notice_text),
    ]
    scanned_df = scan_licenses(
        with_conflicting_columns(documents(spark, rows), "matches licenses computed")
    )
    licensed_rows = [(None, 1, ["CC-BY-4.0"])] + [
        (90, 3, ["LicenseRef-All-Rights-Reserved", "MIT"])
    ] * 2
    assert to_sorted_tuples(
        scanned_df.selectExpr("doc_id", "size(matches)", "licenses")
    ) == to_sorted_tuples(
        [(doc_id, 0, []) for doc_id, _ in edge_case_rows()] + licensed_rows
    )


def test_breaks_ties_by_license_name():
    tied_index = TemplateIndex(
        [Template("second", "free for all"), Template("first", "Free for all!")],
        80,
        1e-4,
    )
    assert tied_index.scan(pa.array(["free for all"])) == [[("first", 0, 12, 1.0)]]


def test_handles_empty_inputs_and_rejects_single_word_template(spark):
    assert scan_licenses(documents(spark, [])).collect() == []
    assert (
        scan_licenses(documents(spark, [(1, "All rights reserved")]), [])
        .first()
        .licenses
        == []
    )
    with pytest.raises(ValueError, match="at least 2 words"):
        scan_licenses(documents(spark, []), [Template("MIT", "MIT")])


def test_query_finds_expected_licenses_in_sample_data(spark, sample_dir):
    expected = {
        row["doc_id"]: sorted(
            name
            for notice, name in LICENSE_NOTICES.items()
            if set(extract_bigrams(notice)[1:]) <= bigrams
        )
        for row in read_table_rows(sample_dir, "documents")
        for bigrams in [set(extract_bigrams(row["text"]))]
    }
    assert {
        row.doc_id: row.licenses
        for row in queries.license_scan(spark, sample_dir).collect()
    } == expected
    assert any(expected.values())
