"""Test I-Match fingerprints against the term sets they represent."""

import math
import re
from collections import Counter

import pytest

from matchlake.llm import imatch
from matchlake.llm.imatch import Lexicon
from tests.builders import frame, collect_sorted_rows
from tests.llm.texts import (
    make_edge_case_records,
    documents,
    sort_records,
    generate_text,
)


def extract_terms(text):
    return set(re.findall(r"[^\W_]+", (text or "").lower()))


def compute_similarities(spark, lexicon, original, candidates):
    (_, original_fingerprint), *candidate_rows = collect_sorted_rows(
        lexicon.fingerprints(make_text_df(spark, [original, *candidates]))
    )
    pairs_df = frame(
        spark,
        "a STRING, n INT, b STRING",
        [(original_fingerprint, *row) for row in candidate_rows],
    )
    return [
        similarity
        for _, similarity in collect_sorted_rows(
            pairs_df.selectExpr("n", lexicon.likeness("a", "b"))
        )
    ]


def make_text_df(spark, texts):
    return documents(spark, texts).select("doc_id", "text")


def test_fingerprints_match_iff_terms_in_idf_band_match(spark):
    words = [f"w{n}" for n in range(6)]
    texts = [
        " ".join(
            [
                "filler",
                f"unique{n}",
                *(w for bit, w in enumerate(words) if n % 50 >> bit & 1),
            ]
        )
        for n in range(1, 100)
    ]
    doc_freq = Counter(term for text in texts for term in extract_terms(text))
    band_terms = {
        term for term, n in doc_freq.items() if 0.75 <= math.log(len(texts) / n) <= 2
    }
    assert set() < band_terms < set(words)

    lexicon = Lexicon(make_text_df(spark, texts), idf_band=(0.75, 2), subset_shares=[1])
    fingerprints = [
        fingerprint
        for _, fingerprint in collect_sorted_rows(
            lexicon.fingerprints(make_text_df(spark, texts))
        )
    ]
    dedup_keys = [frozenset(extract_terms(text) & band_terms) or text for text in texts]
    assert (
        len(set(fingerprints))
        == len(set(dedup_keys))
        == len(set(zip(fingerprints, dedup_keys)))
    )


def test_similarity_decreases_with_edit_size(spark):
    texts = [generate_text(300, n) for n in range(60)]
    words = texts[0].split()
    other_words = texts[1].split()
    edited_texts = [
        " ".join(words[:prefix_len] + other_words[prefix_len:])
        for prefix_len in (295, 225, 0)
    ]
    reformatted = ", ".join([*reversed(words), *words[:9], "unheard"]).upper()
    same, light_edit, heavy_edit, unrelated = compute_similarities(
        spark,
        Lexicon(make_text_df(spark, texts)),
        texts[0],
        [reformatted, *edited_texts],
    )
    assert same == 1 > light_edit > heavy_edit > unrelated == 0


@pytest.mark.parametrize("ending", ["", " copy{}"], ids=["exact", "near"])
def test_detects_near_duplicates_of_heavily_duplicated_text(spark, ending):
    text = generate_text(200, "popular")
    other_texts = [generate_text(200, n) for n in range(100)]
    lexicon = Lexicon(
        make_text_df(spark, other_texts + [text + ending.format(n) for n in range(50)])
    )
    words = text.split()
    other_words = other_texts[0].split()
    # The edits are synthetic.
    edited_texts = [
        " ".join(words[:prefix_len] + other_words[prefix_len:])
        for prefix_len in (197, 150, 0)
    ]
    same, light_edit, heavy_edit, unrelated = compute_similarities(
        spark, lexicon, text, [text.upper(), *edited_texts]
    )
    assert same == 1 > light_edit > heavy_edit > unrelated == 0


def test_exact_duplicates_do_not_change_lexicon(spark):
    texts = [generate_text(100, n) for n in range(40)]
    docs_df = make_text_df(spark, texts)
    duplicated_df = make_text_df(spark, texts + texts[:3] * 20)
    assert collect_sorted_rows(
        Lexicon(duplicated_df).fingerprints(docs_df)
    ) == collect_sorted_rows(Lexicon(docs_df).fingerprints(docs_df))


def test_texts_without_lexicon_terms_require_exact_match(spark, no_docs):
    assert compute_similarities(spark, Lexicon(no_docs), "", [None, "", "a", " "]) == [
        1,
        1,
        0,
        0,
    ]
    assert collect_sorted_rows(Lexicon(no_docs).fingerprints(no_docs)) == []


def test_handles_edge_case_rows_with_and_without_broadcast(
    awkward_docs, configure, monkeypatch
):
    columns = "doc_id", "source", "fingerprint"
    fingerprints_df = Lexicon(awkward_docs).fingerprints(awkward_docs)
    rows = collect_sorted_rows(fingerprints_df, *columns)
    assert set(fingerprints_df.columns) == set(awkward_docs.columns) - {"text"}
    assert [row[:2] for row in rows] == sort_records(
        row[::3] for row in set(make_edge_case_records())
    )
    assert len({row[2] for row in rows}) == len(
        {row[1] or "" for row in make_edge_case_records()}
    )

    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    monkeypatch.setattr(imatch, "_BROADCAST_TERMS", 0)
    assert (
        collect_sorted_rows(Lexicon(awkward_docs).fingerprints(awkward_docs), *columns)
        == rows
    )


def test_plan_has_no_python_udfs_or_extra_shuffle_for_partitioned_input(
    spark, sample, capsys
):
    docs_df = spark.read.parquet(f"{sample}/documents.parquet")
    Lexicon(docs_df).fingerprints(docs_df.repartition("doc_id")).explain()
    plan = capsys.readouterr().out
    assert not re.search("Python|Arrow|Pandas", plan)
    assert plan.count("Exchange hashpartitioning") == 1


@pytest.mark.parametrize("shares", [[], [1, 0], [1.5]])
def test_rejects_invalid_subset_shares(no_docs, shares):
    with pytest.raises(ValueError, match="subsets"):
        Lexicon(no_docs, subset_shares=shares)
