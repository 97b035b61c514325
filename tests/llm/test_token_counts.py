"""Tests for BPE token counts, using the `tokenizers` library as the reference."""

import json
import os
import subprocess
import sys
from functools import cache

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from audiencemill.llm import queries
from audiencemill.llm.token_counts import BytePairCounter, count_tokens
from tests.llm.support import EDGE_CASE_TEXTS, documents, with_conflicting_columns
from tests.support import as_multiset

TOKENIZER_FILES = ["word_bpe_49k.json", "byte_bpe_50k.json"]
FRAGMENTS = [
    *"ab  \n\t'.!1éΣİ\u0301\u00a0\u2003\x1c\x85😀漢",
    *["'s", "'LL", "the", "aaaa", "<|endoftext|>", "<|startoftext|>", "<|ENDOFTEXT|>"],
]


def get_tokenizer_path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@cache
def counters(name):
    return BytePairCounter(get_tokenizer_path(name)), Tokenizer.from_file(
        get_tokenizer_path(name)
    )


def encoded_lengths(name, texts):
    encode = counters(name)[1].encode
    return [len(encode(text or "", add_special_tokens=False)) for text in texts]


@pytest.mark.parametrize("name", TOKENIZER_FILES)
@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.text() | st.lists(st.sampled_from(FRAGMENTS)).map("".join), min_size=1)
)
def test_token_count_matches_encoded_length(name, texts):
    assert counters(name)[0].count_texts(pa.array(texts)).tolist() == encoded_lengths(
        name, texts
    )


def test_sample_counts_match_reference_tokenizer(spark, sample_dir):
    docs = spark.read.parquet(f"{sample_dir}/documents.parquet").collect()
    lengths = encoded_lengths(queries.TOKENIZER_FILE, [doc.text for doc in docs])
    assert as_multiset(queries.document_tokens(spark, sample_dir)) == as_multiset(
        (doc.doc_id, len(doc.text.encode()), n, n > 2048)
        for doc, n in zip(docs, lengths)
    )


def test_handles_edge_cases_duplicates_and_conflicting_columns(spark):
    docs = with_conflicting_columns(
        documents(spark, EDGE_CASE_TEXTS * 2), ["n_tokens", "_fields"]
    )
    counts_df = count_tokens(docs, get_tokenizer_path(TOKENIZER_FILES[0]))
    assert counts_df.columns == [*docs.columns, "n_bytes"]
    rows = counts_df.orderBy("doc_id").collect()
    assert [row.n_tokens for row in rows] == encoded_lengths(
        TOKENIZER_FILES[0], EDGE_CASE_TEXTS
    ) * 2
    assert [row.n_bytes for row in rows] == [
        len((t or "").encode()) for t in EDGE_CASE_TEXTS
    ] * 2


@pytest.mark.parametrize("texts", [[], [None]])
def test_empty_input_or_null_text(spark, texts):
    counts_df = count_tokens(
        documents(spark, texts), get_tokenizer_path(TOKENIZER_FILES[0])
    )
    assert [row.n_tokens for row in counts_df.collect()] == [0] * len(texts)


def test_rejects_tokenizer_with_bpe_dropout(tmp_path):
    spec = json.loads(counters(TOKENIZER_FILES[1])[1].to_str())
    spec["model"]["dropout"] = 0.1
    (tmp_path / "tokenizer.json").write_text(json.dumps(spec))
    with pytest.raises(ValueError, match="dropout"):
        BytePairCounter(str(tmp_path / "tokenizer.json"))


def test_queries_module_imports_without_tokenizers_installed(request):
    code = (
        "import sys; sys.modules['tokenizers'] = None; import audiencemill.llm.queries"
    )
    subprocess.run(
        [sys.executable, "-c", code], check=True, cwd=request.config.rootpath
    )
