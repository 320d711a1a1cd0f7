"""Test alignment against a full-matrix reference, and leak detection against injected copies."""

import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from matchlake.llm import decontamination
from matchlake.llm.alignment import Words, smith_waterman
from matchlake.llm.decontamination import drop_leaks, find_leaks
from matchlake.llm.queries import benchmark_leaks
from tests.builders import frame, read_records, collect_sorted_rows
from tests.llm.texts import (
    make_edge_case_records,
    documents,
    sort_records,
    generate_text,
    with_conflicting_columns,
)

ITEM = generate_text(40, "item")


def benchmark(spark, items):
    rows = [
        item if isinstance(item, tuple) else (n, item) for n, item in enumerate(items)
    ]
    return frame(spark, "item_id BIGINT, text STRING", rows)


def embed_in_filler(passage, seed=0):
    return f"{generate_text(200, ('before', seed))} {passage} {generate_text(200, ('after', seed))}"


def reference_alignment_score(item, passage):
    scores = np.zeros((len(item) + 1, len(passage) + 1), int).tolist()
    for i, a in enumerate(item):
        for j, b in enumerate(passage):
            diagonal = scores[i][j] + (2 if a == b else -1)
            scores[i + 1][j + 1] = max(
                0, diagonal, scores[i][j + 1] - 1, scores[i + 1][j] - 1
            )
    return max(map(max, scores))


@given(*[st.lists(st.integers(0, 3), max_size=14)] * 2)
@settings(max_examples=300, deadline=None, database=None)
def test_smith_waterman_returns_optimal_score_and_span(item, passage):
    score, start, end = smith_waterman(np.array(item), np.array(passage))
    assert (
        score
        == reference_alignment_score(item, passage)
        == reference_alignment_score(item, passage[start:end])
    )


def test_tokenization_ignores_case_and_punctuation():
    text = "Ünï, ünÏ; ab-ba 12 漢字 🦊ab"
    words = Words.of(text)
    tokens = [text[start:end] for start, end in zip(words.starts, words.ends)]
    assert tokens == ["Ünï", "ünÏ", "ab", "ba", "12", "漢", "字", "ab"]
    assert [words.hashes.tolist().index(h) for h in words.hashes] == [
        0,
        0,
        2,
        3,
        4,
        5,
        6,
        2,
    ]


@pytest.mark.parametrize("address_bits", [(16, 23), (0, 0)])
def test_finds_edited_copies_even_with_saturated_filter(
    spark, monkeypatch, address_bits
):
    words = ITEM.split()
    copies = [
        words,
        ["other" if n % 4 == 3 else word for n, word in enumerate(words)],
        [word for n, word in enumerate(words) if n % 5],
        [word if n % 4 else f"well {word}" for n, word in enumerate(words)],
        words[20:] + words[:20],
        words[10:23],
    ]
    clean = [words[10:20], words[::-1], words[::2], []]
    texts = [
        embed_in_filler(" ".join(passage), n)
        for n, passage in enumerate(copies + clean)
    ]
    monkeypatch.setattr(decontamination, "_FILTER_ADDRESS_BITS", address_bits)
    leaks_df = find_leaks(
        documents(spark, texts), benchmark(spark, [ITEM, generate_text(30, "absent")])
    )
    actual = collect_sorted_rows(leaks_df.drop("text_hash"))
    scores = [
        reference_alignment_score(words, text.split()) for text in texts[: len(copies)]
    ]
    assert [row[:4] for row in actual] == [
        (n, 0, s, s / 80) for n, s in enumerate(scores)
    ]
    assert all(texts[n][start:end] == span for n, *_, start, end, span in actual)
    assert actual[0][-1] == ITEM


def test_finds_leak_repeated_across_many_documents(spark):
    excerpt = " ".join(ITEM.split()[:15])
    texts = [
        f"{generate_text(5, n)} {excerpt} {generate_text(5, -n)}" for n in range(500)
    ]
    assert find_leaks(documents(spark, texts), benchmark(spark, [ITEM])).count() == 500


def test_finds_partial_item_in_many_edited_copies(spark):
    item = generate_text(48, "question and answer")
    excerpt = item.split()[:20]
    # Synthetic edits: each copy has one word replaced with a unique token.
    copies = [excerpt] + [
        [*excerpt[: n % 20], f"edit{n}", *excerpt[n % 20 + 1 :]] for n in range(1000)
    ]
    texts = [
        f"{generate_text(5, n)} {' '.join(copy)} {generate_text(5, -n)}"
        for n, copy in enumerate(copies)
    ]
    assert find_leaks(documents(spark, texts), benchmark(spark, [item])).count() == 1001


def test_finds_copies_with_no_shared_trigrams(spark):
    words = ITEM.split()
    # The edits are synthetic.
    replaced = ["other" if n % 3 == 2 else word for n, word in enumerate(words)]
    texts = [embed_in_filler(" ".join(replaced)), embed_in_filler(" well ".join(words))]
    leaks_df = find_leaks(documents(spark, texts), benchmark(spark, [ITEM]))
    scores = [reference_alignment_score(words, text.split()) for text in texts]
    assert collect_sorted_rows(leaks_df, "doc_id", "score") == list(enumerate(scores))


@pytest.mark.parametrize("vocabulary", [3, 10, 300])
def test_seeded_alignment_matches_all_pairs_alignment(monkeypatch, vocabulary):
    def sample_words(count):
        return [f"w{rng.randrange(vocabulary)}" for _ in range(count)]

    rng = random.Random(vocabulary)
    rules = decontamination.LeakRules()
    items = [sample_words(count) for count in (3, 4, 8, 12, 17, 26, 40)]
    texts = []
    for item in items * 12:
        edit_rate = rng.random() * 0.7
        edits = (
            rng.choice([[], sample_words(1), sample_words(2), [word, *sample_words(1)]])
            for word in item
        )
        copy = [
            edit if rng.random() < edit_rate else [word]
            for word, edit in zip(item, edits)
        ]
        texts.append(
            sum(copy, sample_words(rng.randrange(60))) + sample_words(rng.randrange(60))
        )
    monkeypatch.setattr(decontamination, "_WORDS_AT_ONCE", 37)
    index = decontamination._SeedIndex(dict(enumerate(map(" ".join, items))), rules)
    best_scores = {}
    for row, item, _, score, *_ in decontamination._align_passages(
        list(map(" ".join, texts)), index
    ):
        best_scores[row, item] = max(score, best_scores.get((row, item), 0))
    assert len(best_scores) > 20
    assert best_scores == {
        (row, item_id): score
        for row, text in enumerate(texts)
        for item_id, item in enumerate(items)
        if (score := reference_alignment_score(item, text)) >= rules.required(len(item))
    }


def test_sharding_benchmark_does_not_change_leaks(spark, monkeypatch):
    items = [generate_text(30, n) for n in range(3)]
    docs_df = documents(spark, [embed_in_filler(item) for item in items])
    benchmark_df = benchmark(spark, [*items, items[0], "one"])
    expected = collect_sorted_rows(find_leaks(docs_df, benchmark_df))
    monkeypatch.setattr(decontamination, "_PART_CHARACTERS", 1)
    assert (
        collect_sorted_rows(find_leaks(docs_df, benchmark_df)) == expected
        and len(expected) == 4
    )


def test_common_boilerplate_is_not_flagged_as_leak(spark):
    phrase = "which of the following is true"
    items = [f"{phrase} {generate_text(20, n)}" for n in range(50)]
    texts = [
        f"{generate_text(5, n)} {phrase} {generate_text(5, -n - 1)}" for n in range(200)
    ] + [embed_in_filler(items[7])]
    leaks_df = find_leaks(documents(spark, texts), benchmark(spark, items))
    assert collect_sorted_rows(leaks_df, "doc_id", "item_id") == [(200, 7)]


def test_handles_edge_case_rows(spark):
    words = ITEM.split()
    short_item = "three short words"
    contaminated = [
        (None, ITEM),
        (500, embed_in_filler(ITEM)),
        (500, embed_in_filler(ITEM)),
        (501, f"{short_item.upper()}!"),
    ]
    contaminated += [(3, f"{generate_text(80_000, 1)} | {' | '.join(words)}")]
    clean = make_edge_case_records() + [(600, "three short"), (601, "words")]
    items = [
        (None, ITEM),
        (1, ITEM),
        (1, ITEM),
        (2, short_item),
        (3, None),
        (4, ""),
        (5, "one"),
    ]
    docs_df = with_conflicting_columns(documents(spark, clean + contaminated))
    benchmark_df = with_conflicting_columns(benchmark(spark, items))
    assert collect_sorted_rows(
        find_leaks(docs_df, benchmark_df), "doc_id", "item_id"
    ) == sort_records(
        [
            (501, 2),
            *((doc_id, item_id) for doc_id in (None, 3, 500) for item_id in (None, 1)),
        ]
    )
    decontaminated_df = drop_leaks(docs_df, benchmark_df)
    assert decontaminated_df.dtypes == docs_df.dtypes
    assert collect_sorted_rows(decontaminated_df, "doc_id", "text") == sort_records(
        row[:2] for row in clean
    )


def test_handles_empty_tables(spark, no_docs):
    assert collect_sorted_rows(find_leaks(no_docs, benchmark(spark, [ITEM]))) == []
    assert drop_leaks(documents(spark, [ITEM]), benchmark(spark, [])).count() == 1


def test_sample_corpus_leaks_match_verbatim_search(spark, sample):
    docs, items = (
        [
            " ".join(["", *re.findall(r"\w+", row["text"].lower()), ""])
            for row in records
        ]
        for records in (
            read_records(sample, "documents"),
            read_records(sample, "benchmark"),
        )
    )
    verbatim_matches = [
        (d, i)
        for d, doc in enumerate(docs)
        for i, item in enumerate(items)
        if item in doc
    ]
    assert (
        collect_sorted_rows(benchmark_leaks(spark, sample), "doc_id", "item_id")
        == verbatim_matches
        != []
    )
