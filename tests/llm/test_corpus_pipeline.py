"""Test that each pipeline stage removes exactly the documents it targets."""

import corpus_pipeline
from eventlake.llm.corpus import read_corpus
from eventlake.sources.datasets import table_path
from eventlake.workspace import materialize
from tests.llm.corpora import make_documents_df, generate_text, replace_words, table

BENCHMARK_ITEM = generate_text("item", 30)
CLEAN_DOCS = [(n, generate_text(n, 120), "en", "web") for n in range(150)] + [
    (150, generate_text("long", 40_000))
]

# Synthetic bad documents: pipe-separated junk, too little text, duplicates and a benchmark leak.
LOW_QUALITY_DOCS = [
    (n, generate_text(n, 60).replace(" ", " | "), "en", "web") for n in range(200, 230)
]
SHORT_DOCS = [
    (300, generate_text("short", 9)),
    (301, f"{generate_text('loop', 50)} " * 3),
]
DUPLICATE_DOCS = [
    (400, CLEAN_DOCS[0][1]),
    (401, replace_words(CLEAN_DOCS[1][1], [60])),
    CLEAN_DOCS[2],
]
CONTAMINATED_DOCS = [
    (500, f"{generate_text('leak', 100)} {replace_words(BENCHMARK_ITEM, [10, 20])}")
]
BLANK_DOCS = [(600, None), (601, ""), (None, None)]


def write_corpus(spark, data_dir, rows, labels, items) -> str:
    tables = {
        "documents": make_documents_df(spark, rows),
        "labels": table(spark, "doc_id long, quality int", labels),
        "benchmark": table(spark, "item_id long, text string", items),
    }
    for name, df in tables.items():
        df.write.parquet(table_path(str(data_dir), name))
    return str(data_dir)


def test_each_stage_removes_only_targeted_documents(spark, tmp_path):
    labels = [(n, 1) for n in range(0, 150, 2)] + [(n, 0) for n in range(200, 230, 2)]
    remaining = [
        LOW_QUALITY_DOCS,
        SHORT_DOCS,
        DUPLICATE_DOCS,
        CONTAMINATED_DOCS,
        [],
        CLEAN_DOCS,
    ]
    data_dir = write_corpus(
        spark, tmp_path, sum(remaining, BLANK_DOCS), labels, [(1, BENCHMARK_ITEM)]
    )
    docs_df = input_df = read_corpus(spark, data_dir, "documents")
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_df.dtypes
        docs_df = materialize(stage(spark, docs_df, data_dir), data_dir)
        remaining.pop(0)
        actual_ids = sorted(
            row.doc_id
            for row in docs_df.filter("doc_id < 600").select("doc_id").collect()
        )
        assert actual_ids == sorted(row[0] for row in sum(remaining, [])), name
    assert (
        docs_df.filter("n_tokens = size(ids) AND n_tokens > 0").count()
        == docs_df.count()
        == len(CLEAN_DOCS)
    )


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(
        spark, write_corpus(spark, tmp_path, [], [], [])
    ).isEmpty()
