"""Tests for the corpus pipeline stages, from raw documents to packed sequences."""

import random
from collections import Counter

import corpus_pipeline
from audiencemill.sources.workspace import materialize
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
    split_words,
)
from tests.support import make_df


def make_corpus():
    """Return 60 clean documents followed by rows that the pipeline should filter out."""
    rng = random.Random(1)
    clean_rows = [
        (n, generate_text(rng, 150, lang), lang, ["a", "b", "c", None][n % 4], None)
        for n, lang in enumerate(["en", "de", "es"] * 20)
    ]
    mixed_language_text = " ".join(
        generate_text(rng, 60, lang) for lang in ("en", "de", "es")
    )
    bad_texts = [
        None,
        "",
        "12 34",
        mixed_language_text,
        clean_rows[0][1].replace(" ", "\n"),
        clean_rows[1][1] + " ung",
    ]
    bad_rows = [(100 + n, text, None, "a", None) for n, text in enumerate(bad_texts)]
    return [
        *clean_rows,
        *bad_rows,
        clean_rows[5],
        (None, generate_text(rng, 50), "en", "a", None),
    ]


def test_each_stage_drops_expected_rows_and_keeps_clean_documents(spark):
    docs = with_conflicting_columns(
        make_df(spark, DOCUMENTS_SCHEMA, make_corpus()), ["score", "size", "kept"]
    )
    ids_by_stage = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        columns, docs = docs.columns, materialize(stage(spark, docs, "unused"), name)
        assert docs.columns == columns
        ids_by_stage[name] = Counter(row.doc_id for row in docs.collect())

    assert ids_by_stage["language_id"] == Counter([*range(60), 104, 105, 5, None])
    assert ids_by_stage["exact_dedup"] == Counter([*range(60), 105])
    assert ids_by_stage["near_dedup"] == Counter(range(60))
    source_counts = Counter(doc_id % 4 for doc_id in ids_by_stage["mixing"].elements())
    assert (
        source_counts == {0: 30, 1: 20, 2: 10, 3: 30}
        and max(ids_by_stage["mixing"].values()) == 2
    )

    pieces = corpus_pipeline.STAGES[-1][1](spark, docs, "unused").collect()
    assert Counter(piece.doc_id for piece in pieces) == ids_by_stage["mixing"]
    assert sum(p.length for p in pieces) == sum(
        len(split_words(doc.text)) for doc in docs.collect()
    )


def test_language_filter_keeps_long_texts_and_later_stages_handle_edge_cases(spark):
    long_text = generate_text(random.Random(2), 30_000)
    rows = [*make_corpus()[:9], (20, long_text, None), (21, long_text + " end", None)]
    docs = corpus_pipeline.filter_languages(
        spark, make_df(spark, DOCUMENTS_SCHEMA, rows), "unused"
    )
    assert docs.count() == len(rows)

    docs, ids_by_stage = (
        docs.union(make_df(spark, DOCUMENTS_SCHEMA, enumerate(EDGE_CASE_TEXTS, 30))),
        {},
    )
    for name, stage in corpus_pipeline.STAGES[1:-1]:
        docs = materialize(stage(spark, docs, "unused"), name)
        ids_by_stage[name] = Counter(row.doc_id for row in docs.collect())
    assert ids_by_stage["exact_dedup"] == Counter(
        [*range(9), 20, 21, 30, *range(32, 38)]
    )
    assert ids_by_stage["near_dedup"] == ids_by_stage["exact_dedup"] - Counter([21])
    assert (
        ids_by_stage["mixing"]
        <= ids_by_stage["near_dedup"] + ids_by_stage["near_dedup"]
    )
    pieces = corpus_pipeline.pack(spark, docs, "unused").collect()
    assert sum(p.length for p in pieces) == sum(
        len(split_words(doc.text)) for doc in docs.collect()
    )


def test_language_filter_without_labels_only_drops_texts_with_no_letters(spark):
    docs = documents(spark, [*EDGE_CASE_TEXTS, "漢字", "😀"])
    filtered = corpus_pipeline.filter_languages(spark, docs, "unused")
    assert filtered.columns == docs.columns
    assert sorted(row.doc_id for row in filtered.collect()) == [5, 6, 7, 8]


def test_runs_end_to_end_on_data_directory(spark, tmp_path):
    make_df(spark, DOCUMENTS_SCHEMA, make_corpus()).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert len(pieces) == 90 and {piece.doc_id for piece in pieces} <= set(range(60))


def test_empty_input(spark, tmp_path):
    make_df(spark, DOCUMENTS_SCHEMA, []).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
