from collections import Counter

import corpus_pipeline
from keelwatch.llm.mixing import Mixture
from keelwatch.llm.tables import materialize, read_corpus_table
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    make_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import records

BENCHMARK_ITEM = generate_text("item", 20)
CLEAN_TEXTS = [generate_text(seed, 80) for seed in range(150)]
REJECTED_TEXTS_BY_STAGE = {
    "quality_rules": [
        None,
        "too short",
        "spam and eggs " * 40,
        generate_text("symbols", 80).replace(" ", "### "),
    ],
    "near_dedup": [CLEAN_TEXTS[0], CLEAN_TEXTS[1].capitalize().replace(" ", "\n", 1)],
    "decontamination": [f"{generate_text('leak', 80)} {BENCHMARK_ITEM}"],
}


def write_corpus(spark, data_dir, texts):
    rows = [
        (i, text, "en", "small" if i % 10 == 0 else "large", len(text or ""))
        for i, text in enumerate(texts)
    ]
    with_conflicting_columns(
        make_df(spark, rows + rows[5:6], DOCUMENT_SCHEMA)
    ).write.parquet(f"{data_dir}/documents.parquet")
    make_df(
        spark, [(i, 1) for i in range(100)], "doc_id bigint, quality int"
    ).write.parquet(f"{data_dir}/labels.parquet")
    make_df(spark, [(1, BENCHMARK_ITEM)], "item_id bigint, text string").write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return str(data_dir)


def test_each_stage_removes_expected_documents(spark, tmp_path):
    data_dir = write_corpus(
        spark,
        tmp_path,
        CLEAN_TEXTS
        + [text for texts in REJECTED_TEXTS_BY_STAGE.values() for text in texts],
    )
    docs_df, stage_dfs, stage_rows = (
        read_corpus_table(spark, data_dir, "documents"),
        {},
        {},
    )
    input_dtypes = docs_df.dtypes
    counts_before = Counter(row["text"] for row in records(docs_df))
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_dtypes
        docs_df = stage_dfs[name] = materialize(stage(spark, docs_df, data_dir), name)
        stage_rows[name] = records(docs_df)

    for name, rejected_texts in REJECTED_TEXTS_BY_STAGE.items():
        counts_after = Counter(row["text"] for row in stage_rows[name])
        assert counts_before - counts_after == Counter(
            rejected_texts + [CLEAN_TEXTS[5]] * (name == "near_dedup")
        )
        counts_before = counts_after
    assert counts_before == Counter(CLEAN_TEXTS)
    source_counts = Counter(row["source"] for row in stage_rows["mixing"])
    assert 0.16 < source_counts["small"] / source_counts.total() < 0.35
    output_rows = sorted(stage_rows["token_output"], key=lambda row: row["start"])
    assert Counter(row["doc_id"] for row in output_rows) == Counter(
        row["doc_id"] for row in stage_rows["mixing"]
    )
    shuffled_rows = records(
        Mixture().mix(stage_dfs["decontamination"]).orderBy("shuffle_key")
    )
    assert [row["doc_id"] for row in output_rows] == [
        row["doc_id"] for row in shuffled_rows
    ]


def test_sample_corpus_token_stream_is_contiguous(spark, dirty):
    output_rows = sorted(
        records(corpus_pipeline.run(spark, dirty)), key=lambda row: row["start"]
    )
    assert [row["start"] for row in output_rows] == [
        0,
        *(row["start"] + row["n_tokens"] for row in output_rows[:-1]),
    ]


def test_handles_empty_corpus(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [])).count() == 0
