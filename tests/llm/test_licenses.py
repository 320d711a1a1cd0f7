"""Test the license scan against a brute-force sliding-window search for every template."""

import random
import re

import pytest

from matchlake.llm import licenses
from matchlake.llm.license_templates import TEMPLATES, Template
from matchlake.llm.licenses import WindowConfig, min_lsh_bands, scan_licenses
from matchlake.llm.queries import license_matches
from tests.builders import read_records, collect_sorted_rows
from tests.llm.texts import (
    make_edge_case_records,
    documents,
    generate_text,
    with_conflicting_columns,
)

TEMPLATE_TEXTS = {template[:2]: template.text for template in TEMPLATES}


def tokenize_words(text):
    return re.findall(r"[^\W_]+", text.lower())


def shingles_of(text):
    words = tokenize_words(text)
    return list(zip(words, words[1:]))


def reference_license_scan(texts, stretch):
    """Find templates with at least 85% of their shingles in a window `stretch` times their length."""
    templates = {name: shingles_of(text) for name, text in TEMPLATE_TEXTS.items()}
    matches = set()
    for doc_id, shingles in enumerate(map(shingles_of, texts)):
        doc_set = set(shingles)
        for name, template_shingles in templates.items():
            template_set, window_size = set(template_shingles), stretch * len(
                template_shingles
            )
            if len(template_set & doc_set) >= 0.85 * len(template_set):
                windows = (
                    shingles[start : start + window_size]
                    for start in range(len(shingles))
                )
                if max(map(len, map(template_set.intersection, windows))) >= 0.85 * len(
                    template_set
                ):
                    matches.add((doc_id, *name))
    return matches


def test_finds_every_template_at_every_offset(spark):
    texts = [
        f"{generate_text(offset, offset)} {template.text.upper()} {generate_text(offset % 3, 'after')}"
        for template in TEMPLATES
        for offset in range(9)
    ]
    best_matches_df = scan_licenses(documents(spark, texts)).where("is_best")
    assert collect_sorted_rows(best_matches_df.drop("text_hash", "is_best")) == [
        (
            9 * n + offset,
            *template[:2],
            1,
            offset,
            offset + len(tokenize_words(template.text)),
        )
        for n, template in enumerate(TEMPLATES)
        for offset in range(9)
    ]


@pytest.mark.parametrize("index_rows", [2_000_000, 2000])
def test_scan_of_edited_copies_agrees_with_brute_force(spark, monkeypatch, index_rows):
    rng, texts = random.Random(3), []
    for n in range(300):
        words = tokenize_words(rng.choice(TEMPLATES).text)
        for _ in range(rng.randrange(5)):
            pos = rng.randrange(len(words) + 1)
            words[pos : pos + rng.randrange(2)] = ["edited"] * rng.randrange(2)
        texts.append(
            " ".join(
                [generate_text(rng.randrange(40), n), *words, generate_text(20, -n)]
            )
        )
    monkeypatch.setattr(licenses, "_INDEX_ROWS", index_rows)
    actual = set(
        collect_sorted_rows(
            scan_licenses(documents(spark, texts)), "doc_id", "license", "form"
        )
    )
    assert len(actual) > 100
    assert (
        reference_license_scan(texts, stretch=1)
        <= actual
        <= reference_license_scan(texts, stretch=3)
    )


@pytest.mark.parametrize("clauses", [(3, 2), (2, 3)])
def test_finds_both_nearby_grants_when_one_template_contains_the_other(spark, clauses):
    names = [f"BSD-{n}-Clause" for n in clauses]
    first, second = (tokenize_words(TEMPLATE_TEXTS[name, "grant"]) for name in names)
    texts, expected = [], []
    for n, gap in enumerate([0, 1, 5, 20, 150, 300]):
        texts.append(" ".join([*first, generate_text(gap, n), *second]))
        start = len(first) + gap
        expected += [
            (n, names[0], 0, len(first)),
            (n, names[1], start, start + len(second)),
        ]
    best_matches_df = scan_licenses(documents(spark, texts)).where("is_best")
    assert collect_sorted_rows(
        best_matches_df, "doc_id", "license", "first_word", "end_word"
    ) == sorted(expected)


def test_min_lsh_bands_meets_false_negative_bound():
    assert WindowConfig(2, 1).similarity(2, 0.85) == 1 and min_lsh_bands(1, 0.001) == 1
    assert WindowConfig(8, 4).similarity(20, 0.85) == 7 / 9
    for similarity in (0.6, 7 / 9):
        band_miss_prob = 1 - similarity**3
        num_bands = min_lsh_bands(similarity, 0.001)
        assert band_miss_prob**num_bands <= 0.001 < band_miss_prob ** (num_bands - 1)


def test_handles_edge_case_rows(spark):
    notice = "Released under\nthe MIT-License."
    records = make_edge_case_records() + [(None, notice), (500, notice), (500, notice)]
    records += [
        (501, f"{generate_text(50_000, 1)} {notice} {generate_text(9, 2)} {notice}")
    ]
    records += [
        (502, f"all rights {generate_text(30, 3)} rights reserved"),
        (503, "under the GNU License"),
    ]
    matches_df = scan_licenses(with_conflicting_columns(documents(spark, records)))
    assert collect_sorted_rows(matches_df, "doc_id", "license", "first_word") == [
        (None, "MIT", 1),
        (500, "MIT", 1),
        (501, "MIT", 50_001),
    ]


def test_handles_empty_table_and_rejects_invalid_templates(no_docs):
    assert collect_sorted_rows(scan_licenses(no_docs)) == []
    for templates in ([], [Template("X", "notice", "too short")]):
        with pytest.raises(ValueError):
            scan_licenses(no_docs, templates)


def test_scans_sample_corpus_without_python_udfs(spark, sample, capsys):
    texts = [row["text"] for row in read_records(sample, "documents")]
    matches_df = license_matches(spark, sample)
    assert (
        set(collect_sorted_rows(matches_df, "doc_id", "license", "form"))
        == reference_license_scan(texts, stretch=1)
        != set()
    )
    matches_df.explain()
    assert not re.search("Python|Arrow|Pandas|NestedLoop", capsys.readouterr().out)
