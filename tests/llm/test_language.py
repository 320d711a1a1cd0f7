"""Test code lengths against a reference PPM coder, and predictions on held-out documents."""

import math
import zlib
from collections import Counter, defaultdict

import pyarrow as pa
import pytest

from matchlake.llm import language
from matchlake.llm.language import (
    identify_language,
    filter_by_language_confidence,
    train_language_models,
)
from matchlake.llm.queries import document_languages
from matchlake.llm.recipe import fit_language_models
from tests.builders import read_records, collect_sorted_rows
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    make_edge_case_records,
    documents,
    generate_text,
)

ORDER = 3


def iter_ngram_contexts(text):
    padded = b"\xff" * ORDER + text.encode()
    for pos in range(ORDER, len(padded)):
        yield [padded[pos - depth : pos] for depth in range(ORDER, -1, -1)], padded[pos]


def reference_bits(counts_by_context, text):
    bits = 0
    for contexts, byte in iter_ngram_contexts(text):
        excluded = set()
        for counts in filter(None, map(counts_by_context.get, contexts)):
            total = sum(
                n for symbol, n in counts.items() if symbol not in excluded
            ) + len(counts)
            bits += math.log2(total / (counts[byte] or len(counts)))
            if counts[byte]:
                break
            excluded |= counts.keys()
        else:
            bits += math.log2(256 - len(excluded))
    return bits


def code_lengths(models, texts):
    return models.code_lengths(pa.array(texts, pa.binary()))


@pytest.fixture(scope="module")
def models(awkward_docs):
    return train_language_models(awkward_docs, ORDER)


def test_code_lengths_match_reference_regardless_of_block_size(models, monkeypatch):
    texts = [generate_text(12, "new", lang) for lang in SYLLABLES] + [
        text[:50] for text in EDGE_CASE_TEXTS[1:]
    ]
    baseline_lengths = code_lengths(models, texts)
    monkeypatch.setattr(language, "_BLOCK_BYTES", 7)
    assert code_lengths(models, texts) == pytest.approx(baseline_lengths)
    for lang, actual in zip(models.trees, baseline_lengths.T):
        counts_by_context = defaultdict(Counter)
        for _, text, label, _ in make_edge_case_records():
            for contexts, byte in iter_ngram_contexts(text if label == lang else ""):
                for context in contexts:
                    counts_by_context[context][byte] += 1
        assert actual == pytest.approx(
            [reference_bits(counts_by_context, text) for text in texts]
        )


def test_pruned_trees_respect_max_grams_and_stay_normalized(awkward_docs):
    pruned = train_language_models(awkward_docs, order=5, max_grams=1500)
    assert (
        sum(
            len(level.grams) for tree in pruned.trees.values() for level in tree._levels
        )
        <= 1500
    )
    for prefix in (b"", b"theron", b"zzz"):
        extended_lengths = code_lengths(
            pruned, [prefix + bytes([byte]) for byte in range(256)]
        )
        assert (2 ** (code_lengths(pruned, [prefix]) - extended_lengths)).sum(
            axis=0
        ) == pytest.approx(1)


def test_unused_ngram_budget_is_reallocated_to_large_language(spark):
    def get_model_sizes(**kwargs):
        trees = train_language_models(docs_df, **kwargs).trees.values()
        return [sum(len(level.grams) for level in tree._levels) for tree in trees]

    docs_df = documents(
        spark, [(0, generate_text(2000, 0), "a"), (1, "tiny", "b"), (2, "small", "c")]
    )
    unpruned_sizes = get_model_sizes()
    assert get_model_sizes(max_grams=sum(unpruned_sizes)) == unpruned_sizes
    with pytest.warns(UserWarning, match="pruned"):
        large_size, *small_sizes = get_model_sizes(max_grams=sum(unpruned_sizes) - 1)
    assert (
        sum(unpruned_sizes) / 3 < large_size < unpruned_sizes[0]
        and small_sizes == unpruned_sizes[1:]
    )


def test_handles_edge_case_rows(awkward_docs, models):
    predictions = collect_sorted_rows(
        identify_language(awkward_docs, models), "text", "lang", "lang_pred", "score"
    )
    assert len(predictions) == len(make_edge_case_records())
    for text, label, predicted, score in predictions:
        if any(map(str.isalpha, text or "")):
            assert (
                predicted in ([label] if label else SYLLABLES) and 1 / 3 <= score <= 1
            )
        else:
            assert (predicted, score) == ("und", 0)
    assert (
        filter_by_language_confidence(awkward_docs, models).dtypes
        == awkward_docs.dtypes
    )


def test_confidence_filter_keeps_only_trained_languages(spark, models):
    texts = [generate_text(15, "new", lang) for lang in SYLLABLES] + [
        None,
        "",
        "1 2 3",
        "漢字と仮名の文",
    ]
    assert collect_sorted_rows(
        filter_by_language_confidence(documents(spark, texts), models), "doc_id"
    ) == [(0,), (1,), (2,)]


def test_breaks_ties_alphabetically(spark):
    docs_df = documents(spark, [(1, "same", "b"), (2, "same", "a")])
    predictions_df = identify_language(docs_df, train_language_models(docs_df))
    assert collect_sorted_rows(predictions_df, "lang_pred", "score") == [("a", 0.5)] * 2


def test_handles_empty_tables(spark, no_docs, models):
    assert collect_sorted_rows(identify_language(no_docs, models)) == []
    predictions_df = identify_language(
        documents(spark, ["text"]), train_language_models(no_docs)
    )
    assert collect_sorted_rows(predictions_df, "lang_pred", "score") == [("und", 0)]


def test_training_excludes_held_out_labels(spark):
    docs_df = documents(
        spark, [(n, "text", str(zlib.crc32(b"%d" % n) % 4)) for n in range(40)]
    )
    assert list(fit_language_models(docs_df).trees) == ["0", "1", "3"]


def test_held_out_accuracy_on_sample_corpus(spark, sample):
    labels = {row["doc_id"]: row["lang"] for row in read_records(sample, "documents")}
    predictions = collect_sorted_rows(
        document_languages(spark, sample), "doc_id", "held_out", "lang_pred"
    )
    assert [row[:2] for row in predictions] == [
        (n, zlib.crc32(b"%d" % n) % 4 == 2) for n in labels
    ]
    is_correct = [
        labels[doc_id] == predicted
        for doc_id, held_out, predicted in predictions
        if held_out
    ]
    assert sum(is_correct) >= 0.99 * len(is_correct)
