"""Test that each corpus pipeline stage transforms the output of the previous stage."""

from collections import Counter

import corpus_pipeline
from matchlake.scratch import materialize
from tests.builders import frame, collect_sorted_rows
from tests.llm.texts import (
    make_edge_case_records,
    documents,
    generate_text,
    with_conflicting_columns,
)

ITEM = generate_text(30, "item")


def write_corpus(spark, corpus_dir, docs):
    docs.write.parquet(str(corpus_dir / "documents.parquet"))
    benchmark_df = frame(spark, "item_id BIGINT, text STRING", [(1, ITEM)])
    benchmark_df.write.parquet(str(corpus_dir / "benchmark.parquet"))
    return str(corpus_dir)


def test_drops_injected_bad_documents_and_keeps_clean_ones(spark, tmp_path):
    text = generate_text(3000, "original")
    injected_texts = {
        500: text,
        501: f"{text} more",
        502: f"{generate_text(50, 'host')} {ITEM}",
    }
    records = [row for row in make_edge_case_records() if row[0] not in (103, 104, 106)]
    records += [(doc_id, text, "north", "a") for doc_id, text in injected_texts.items()]
    docs = with_conflicting_columns(documents(spark, records))
    corpus_dir = write_corpus(spark, tmp_path, docs)

    stage_dfs = [docs]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], corpus_dir)))
    assert all(df.dtypes == docs.dtypes for df in stage_dfs[:-1])
    raw, identified, deduplicated, decontaminated, mixed, sharded = (
        Counter(doc_id for doc_id, in collect_sorted_rows(df, "doc_id"))
        for df in stage_dfs
    )
    assert raw - identified == Counter([None, 100, 101, 102, 105, 107, 108])
    assert identified - deduplicated == Counter([5, 5, 6, 501])
    assert deduplicated - decontaminated == Counter([502])
    assert mixed != decontaminated and mixed <= decontaminated + decontaminated
    assert sharded == mixed

    columns = "doc_id", "shard", "slot"
    assert collect_sorted_rows(
        corpus_pipeline.run(spark, corpus_dir), *columns
    ) == collect_sorted_rows(stage_dfs[-1], *columns)


def test_handles_empty_input(spark, no_docs, tmp_path):
    result = corpus_pipeline.run(spark, write_corpus(spark, tmp_path, no_docs))
    assert result.columns == [*no_docs.columns, "size", "shard", "slot"]
    assert collect_sorted_rows(result) == []
