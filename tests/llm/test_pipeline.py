"""End-to-end and per-stage tests for the corpus pipeline. The edge-case rows are synthetic."""

import shutil
from pathlib import Path

import pytest

import corpus_pipeline
from shelfrank.sources.literals import create_literal_df
from shelfrank.sources.store import Store
from tests.llm.building import (
    EDGE_CASE_TEXTS,
    read_parquet_rows,
    with_colliding_columns,
)
from tests.llm.test_decontamination import reference_overlap
from tests.llm.test_packing import encode_text
from tests.llm.test_simhash import reference_simhash_groups

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
EDGE_CASE_ROWS = [
    *((i, text, None, None, None) for i, text in enumerate(EDGE_CASE_TEXTS)),
    *[(None, "This is a sentence that comes twice.", "en", "site", 1)] * 2,
    (
        9,
        " ".join(f"The word of day {i} is rare." for i in range(20_000)),
        "en",
        "site",
        1,
    ),
]


def test_each_stage_consumes_previous_stage_output(spark, medium_dir, tmp_path):
    chunks = corpus_pipeline.run(spark, medium_dir, str(tmp_path)).collect()
    stage_dfs = [
        Store(spark, str(tmp_path)).read(name)
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert {tuple(df.columns) for df in stage_dfs} == {corpus_pipeline.DOCUMENT_COLUMNS}
    filtered, line_deduped, near_deduped, decontaminated = (
        dict(df.select("doc_id", "text").collect()) for df in stage_dfs
    )

    labels = read_parquet_rows(medium_dir, "labels", "doc_id", "quality", "toxic")
    good_ids, junk_ids = (
        {i for i, *label in labels if label == target_label}
        for target_label in ([1, 0], [0, 0])
    )
    assert len(good_ids - set(filtered)) < 0.03 * len(good_ids) and len(
        junk_ids & set(filtered)
    ) < 0.1 * len(junk_ids)
    assert set(line_deduped) == set(filtered) and line_deduped != filtered
    assert stage_dfs[1].filter("n_chars <> length(text)").count() == 0
    assert near_deduped == {
        root: line_deduped[root]
        for _, _, root in reference_simhash_groups(list(line_deduped.items()))
    }
    items = read_parquet_rows(medium_dir, "benchmark", "item_id", "text")
    assert (
        near_deduped
        != decontaminated
        == {
            i: text
            for i, text in near_deduped.items()
            if not reference_overlap(text, items, 13)[-1]
        }
    )
    assert {chunk.doc_id: chunk.doc_tokens for chunk in chunks} == {
        i: len(encode_text(text)) for i, text in decontaminated.items()
    }

    output_files = sorted(tmp_path.rglob("*"))
    assert corpus_pipeline.run(spark, medium_dir, str(tmp_path)).count() == len(chunks)
    assert sorted(tmp_path.rglob("*")) == output_files


@pytest.mark.parametrize(
    ("stage", "n_without_words"),
    [
        ("quality_classifier", 0),
        ("line_dedup", 3),
        ("simhash_near_dedup", 1),
        ("decontamination", 3),
        ("packing", 3),
    ],
)
def test_each_stage_handles_edge_case_rows(spark, small_dir, stage, n_without_words):
    docs_df = with_colliding_columns(
        create_literal_df(spark, EDGE_CASE_ROWS, DOCUMENTS_SCHEMA),
        "keep",
        "contaminated",
    )
    output_ids = {
        row.doc_id
        for row in dict(corpus_pipeline.STAGES)[stage](
            spark, docs_df, small_dir
        ).collect()
    }
    assert len(output_ids & {0, 1, 2}) == n_without_words and None in output_ids


def test_empty_input_returns_no_rows(spark, small_dir, tmp_path):
    create_literal_df(spark, [], DOCUMENTS_SCHEMA).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    for name in ("labels.parquet", "benchmark.parquet"):
        shutil.copy(Path(small_dir) / name, tmp_path / name)
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
