"""Test the network against a token-by-token reference and the word baseline against word counts."""

import math
import zlib
from collections import Counter

import numpy as np
import pytest

from matchlake.llm.attention import Network, NetworkConfig, Vocabulary, Weights
from matchlake.llm.lm_scoring import (
    TrainingSchedule,
    score_texts,
    train_network,
    with_subwords,
)
from matchlake.llm.queries import attention_scores
from matchlake.llm.subwords import BOUNDARY, ID_COUNT, ID_TYPE, PADDING, read_ranks
from matchlake.llm.tokens import tokenizer_file
from matchlake.llm.word_baseline import frequent_word_reader, score_words, count_words
from matchlake.llm.words import read_words
from matchlake.scratch import materialize
from tests.builders import read_records, collect_sorted_rows
from tests.llm.texts import (
    ascii_words,
    make_edge_case_records,
    documents,
    sort_records,
    generate_text,
)

TINY_SHAPE = NetworkConfig(window=6, stride=4, inputs=8, width=4, hidden=5, classes=3)
IDS = [*range(12), BOUNDARY]


@pytest.fixture(scope="module")
def ranks():
    return read_ranks(tokenizer_file("byte_bpe_50k.tiktoken"))


@pytest.fixture(scope="module")
def network():
    counts = np.zeros((ID_COUNT, 4), int)
    valid_id_mask = np.isin(np.arange(ID_COUNT), IDS)
    counts[IDS[1:]] = np.random.default_rng(0).integers(0, 5, (len(IDS) - 1, 4)) ** 3
    vocabulary = Vocabulary.from_counts(counts, valid_id_mask, TINY_SHAPE)
    return Network(
        TINY_SHAPE, vocabulary, 8 * Network(TINY_SHAPE, vocabulary).parameters
    )


def reference_probabilities(parameters, vocabulary, context):
    """Return the next-token probability of each of ``IDS``, given a window prefix."""
    weights = Weights.within(parameters.astype(float), TINY_SHAPE)
    inputs = (
        weights.embedding[vocabulary.row[context]] + weights.position[: len(context)]
    )
    attention = np.exp(inputs @ (inputs[-1] @ weights.query))
    context_vector = attention @ inputs / attention.sum()
    hidden = np.tanh(
        weights.from_token @ inputs[-1] + weights.from_context @ context_vector
    )
    logits = (weights.output @ hidden)[
        vocabulary.output_class[IDS]
    ] + vocabulary.log_share[IDS]
    return dict(zip(IDS, np.exp(logits) / np.exp(logits).sum()))


def reference_log_likelihood(parameters, vocabulary, ids):
    prefix = [BOUNDARY] * (TINY_SHAPE.window - TINY_SHAPE.stride + 1)
    total = 0
    for i, target in enumerate([*ids, BOUNDARY]):
        context = (prefix + ids[:i])[i // TINY_SHAPE.stride * TINY_SHAPE.stride :]
        total += math.log(
            reference_probabilities(parameters, vocabulary, context)[target]
        )
    return total


def test_scores_each_subword_once_from_preceding_context(network):
    lengths = [0, 1, 3, 4, 5, 7, 8, 1000]
    sequences = [
        np.random.default_rng(length).integers(0, 12, length).tolist()
        for length in lengths
    ]
    actual = network.log10_probabilities(
        [np.array(ids, ID_TYPE).tobytes() for ids in sequences]
    )
    expected = [
        reference_log_likelihood(network.parameters, network.vocabulary, ids)
        for ids in sequences
    ]
    assert actual * math.log(10) == pytest.approx(expected, rel=1e-5)


def test_gradient_matches_finite_differences(network):
    ids, prefix = [3, 1, 3, 11, 0], [BOUNDARY] * 3
    windows = np.array([[*prefix, *ids[:4]], [*ids[1:], BOUNDARY, PADDING, PADDING]])
    gradient = np.zeros_like(network.parameters)
    weights, weight_grads = (
        Weights.within(vector, TINY_SHAPE) for vector in (network.parameters, gradient)
    )
    network.differentiate(weights, windows, weight_grads)
    unperturbed = reference_log_likelihood(network.parameters, network.vocabulary, ids)
    deltas = np.eye(len(gradient)) * 1e-6
    perturbed = [
        reference_log_likelihood(network.parameters + delta, network.vocabulary, ids)
        for delta in deltas
    ]
    assert gradient == pytest.approx(
        (unperturbed - np.array(perturbed)) / 1e-6, abs=1e-3
    )


def test_attention_learns_dependencies_beyond_previous_subword(spark, ranks):
    pairs = {"red": "cat", "blue": "dog"}
    positives = [f"{first} is the big {last}" for first, last in pairs.items()]
    negatives = [
        f"{first} is the big {last}"
        for first, last in zip(pairs, reversed(pairs.values()))
    ]
    encoded_df = materialize(with_subwords(documents(spark, positives * 3000), ranks))
    vocabulary = train_network(
        encoded_df, ranks, schedule=TrainingSchedule(first_passes=1)
    ).vocabulary
    # Both endings follow the same word, so clustering would assign them the same output class.
    classes = np.minimum(vocabulary.row, NetworkConfig().classes - 1)
    shares = np.bincount(
        classes, np.exp(vocabulary.log_share) * (vocabulary.log_share < 0)
    )
    unclustered_vocab = vocabulary._replace(
        output_class=classes, class_share=shares.astype(np.float32)
    )
    sequences = [subwords for subwords, in collect_sorted_rows(encoded_df, "subwords")]
    network = Network(NetworkConfig(), unclustered_vocab).trained(
        sequences, passes=10, rate=0.03
    )
    scored_df = score_texts(
        with_subwords(documents(spark, positives + negatives), ranks), network
    )
    scores = [score for _, score in collect_sorted_rows(scored_df, "doc_id", "score")]
    assert min(scores[:2]) > math.log10(0.4) and max(scores[2:]) < math.log10(0.05)


def test_parameter_averaging_beats_unigram_baseline_and_is_partition_independent(
    spark, ranks
):
    docs = documents(spark, [generate_text(400, n) for n in range(300)])
    encoded_df = materialize(with_subwords(docs, ranks))
    schedule = TrainingSchedule(portion_subwords=25_000, first_passes=20)
    network = train_network(encoded_df, ranks, schedule=schedule)
    retrained_network = train_network(
        encoded_df.repartition(3), ranks, schedule=schedule
    )
    assert retrained_network.parameters == pytest.approx(network.parameters, abs=1e-4)

    held_out_df = with_subwords(
        documents(spark, [generate_text(2000, "unseen")]), ranks
    )
    [(subwords, score)] = collect_sorted_rows(
        score_texts(held_out_df, network), "subwords", "score"
    )
    unigram_score = network.vocabulary.log_share[
        np.frombuffer(subwords, ID_TYPE)
    ].sum() / math.log(10)
    assert 0.9 * unigram_score < score < 0


def test_encodes_and_scores_edge_case_rows(awkward_docs, ranks):
    encoded_df = materialize(with_subwords(awkward_docs, ranks))
    scored_df = score_texts(encoded_df, train_network(encoded_df, ranks))
    subword_by_rank = {rank: subword for subword, rank in ranks.items()}
    actual = collect_sorted_rows(scored_df, "text", "subwords", "n_subwords", "score")
    assert len(actual) == len(make_edge_case_records())
    for text, subwords, count, score in actual:
        ids = np.frombuffer(subwords, ID_TYPE).tolist()
        assert b"".join(map(subword_by_rank.get, ids)).decode() == " ".join(
            ["", *ascii_words(text)]
        )
        assert count == len(ids) + 1 and -math.inf < score < 0


def reference_baseline(train_counts, text):
    counts = [train_counts[token] for token in [*ascii_words(text), None]]
    total = train_counts.total()
    log_prob = sum(
        math.log10((n + 1) / (total + len(train_counts) + 1)) for n in counts
    )
    return len(counts), sum(map(bool, counts)), total, pytest.approx(log_prob)


def baseline(docs, counts, limit=100):
    return score_words(
        read_words(docs, found=frequent_word_reader(counts, limit)), counts
    )


def count_tokens(texts):
    return Counter(token for text in texts for token in [*ascii_words(text), None])


@pytest.mark.parametrize("frequent_words", [0, 300, 10**6])
def test_baseline_is_exact_for_any_frequent_word_limit(awkward_docs, frequent_words):
    records = sort_records(make_edge_case_records())
    train_counts = count_tokens(text for _, text, _, source in records if source == "a")
    counts = count_words(awkward_docs.filter("source = 'a'"))
    scored_df = baseline(awkward_docs, counts, frequent_words)
    assert collect_sorted_rows(
        scored_df, "doc_id", "text", "n_tokens", "n_known", "train_tokens", "base_score"
    ) == [
        (doc_id, text, *reference_baseline(train_counts, text))
        for doc_id, text, *_ in records
    ]


def test_handles_empty_input(spark, no_docs, ranks):
    empty_df = with_subwords(no_docs, ranks)
    docs = documents(spark, ["a b"])
    network = train_network(empty_df, ranks)
    counts = count_words(no_docs)
    assert (
        collect_sorted_rows(score_texts(empty_df, network))
        == collect_sorted_rows(baseline(no_docs, counts))
        == []
    )
    assert collect_sorted_rows(baseline(docs, counts)) == [
        (0, "a b", None, None, 3, 0, 0, 0)
    ]
    uniform_score = pytest.approx(-3 * math.log10(len(ranks) + 1))
    assert collect_sorted_rows(
        score_texts(with_subwords(docs, ranks), network), "score"
    ) == [(uniform_score,)]


def test_sample_corpus_baseline_and_perplexity(spark, sample):
    texts = {row["doc_id"]: row["text"] for row in read_records(sample, "documents")}
    is_held_out = {n: zlib.crc32(b"%d" % n) % 7 == 2 for n in texts}
    train_counts = count_tokens(text for n, text in texts.items() if not is_held_out[n])
    actual = collect_sorted_rows(attention_scores(spark, sample))
    assert [row[:6] for row in actual] == [
        (n, is_held_out[n], *reference_baseline(train_counts, text))
        for n, text in texts.items()
    ]
    total_score, total_subwords = np.sum([row[6:] for row in actual if row[1]], axis=0)
    assert 10 ** (-total_score / total_subwords) < 100
