"""Test prefix token counts against the tokenizers library, which encodes each prefix separately."""

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from matchlake.llm.queries import token_counts
from matchlake.llm.tokens import (
    BytePairs,
    PrefixCounter,
    count_tokens,
    tokenizer_file,
    truncate_to_budget,
    with_prefix_tokens,
)
from tests.builders import read_records, collect_sorted_rows
from tests.llm.texts import make_edge_case_records, documents

# Truncating at a boundary between these fragments changes how the preceding text is tokenized.
FRAGMENTS = [
    *"'relvstmd|<>!-1 \n\t\r  \x1c\x85é漢🦊",
    *(
        "<|endoftext|>",
        "'re",
        "'ll",
        "'ve",
        "  ",
        "\n\n",
        "-" * 17,
        " international",
        "2024",
    ),
]
JOINED_FRAGMENTS = st.lists(st.sampled_from(FRAGMENTS), max_size=16).map("".join)


@pytest.fixture(scope="module")
def tokenizer():
    return BytePairs.from_file(tokenizer_file("byte_bpe_50k.json"))


@pytest.fixture(scope="module")
def counter(tokenizer):
    return PrefixCounter(tokenizer)


@pytest.fixture(scope="module")
def encoded_length():
    reference_tokenizer = Tokenizer.from_file(str(tokenizer_file("byte_bpe_50k.json")))
    return lambda text: len(
        reference_tokenizer.encode(text or "", add_special_tokens=False)
    )


@given(texts=st.lists(JOINED_FRAGMENTS | st.text(max_size=30), max_size=4))
@settings(max_examples=1000, deadline=None, database=None, derandomize=True)
def test_prefix_counts_match_reference(counter, encoded_length, texts):
    assert [
        prefix_counts.tolist()
        for prefix_counts in counter.tables(pa.array(texts, pa.string()))
    ] == [[encoded_length(text[:n]) for n in range(len(text) + 1)] for text in texts]


def test_tokenization_matches_reference_across_unicode_planes(counter, encoded_length):
    # A contraction stays intact after a letter or digit, but its apostrophe merges with other symbols.
    code_points = [
        *range(0, 0xD800, 7),
        *range(0xE000, 0x40000, 7),
        *range(0x40000, 0x110000, 997),
    ]
    texts = [f"{chr(code_point)}'s" for code_point in code_points]
    counts = [prefix_counts[-1] for prefix_counts in counter.tables(pa.array(texts))]
    assert [
        text for text, count in zip(texts, counts) if count != encoded_length(text)
    ] == []


def test_longer_prefix_can_have_fewer_tokens(spark, tokenizer, encoded_length):
    assert encoded_length(" internationa") > encoded_length(" international") == 1
    docs = documents(spark, [" international trade", None, ""])
    assert collect_sorted_rows(
        count_tokens(docs, tokenizer, 1), "doc_id", "fit_chars", "fit_tokens"
    ) == [
        (0, 14, 1),
        (1, 0, 0),
        (2, 0, 0),
    ]
    prefix_df = with_prefix_tokens(docs, tokenizer)
    assert collect_sorted_rows(
        prefix_df,
        "doc_id",
        truncate_to_budget(1).alias("one"),
        truncate_to_budget(0).alias("none"),
    ) == [
        (0, " international", ""),
        (1, None, None),
        (2, "", ""),
    ]


def test_counts_tokens_in_edge_case_rows(awkward_docs, tokenizer, encoded_length):
    columns = "text", "n_tokens", "over_limit", "fit_chars", "fit_tokens"
    actual = collect_sorted_rows(count_tokens(awkward_docs, tokenizer, 100), *columns)
    assert len(actual) == len(make_edge_case_records())
    for text, n_tokens, over_limit, fit_chars, fit_tokens in actual:
        assert (n_tokens, over_limit) == (encoded_length(text), n_tokens > 100)
        assert encoded_length((text or "")[:fit_chars]) == fit_tokens <= 100
        assert not over_limit or encoded_length(text[: fit_chars + 1]) > 100


def test_handles_empty_input(no_docs, tokenizer):
    assert collect_sorted_rows(count_tokens(no_docs, tokenizer, 5)) == []


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        BytePairs.from_file(tokenizer_file("word_bpe_49k.json"))


def test_sample_corpus_matches_reference(spark, sample, encoded_length):
    assert [row[:4] for row in collect_sorted_rows(token_counts(spark, sample))] == [
        (
            row["doc_id"],
            len(row["text"].encode()),
            n := encoded_length(row["text"]),
            n > 512,
        )
        for row in read_records(sample, "documents")
    ]
