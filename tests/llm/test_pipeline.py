"""End-to-end pipeline tests on a synthetic corpus that exercises every stage."""

import random
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from coachlake.llm.bpe import tokenizer_file
from coachlake.llm.queries import VOCABULARY_FILE
from coachlake.operators.staging import stage
from tests.llm.support import DOCUMENTS, LABELS, prose, table, words
from tests.support import sort_tuples, rows, sorted_rows


def write_corpus(corpus_dir, docs, labels):
    pq.write_table(table(DOCUMENTS, docs), corpus_dir / "documents.parquet")
    pq.write_table(table(LABELS, labels), corpus_dir / "labels.parquet")
    return str(corpus_dir)


def run_all_stages(spark, corpus_dir):
    """Return each stage's output, adding input columns that collide with those it computes."""
    docs = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    results = []
    extra_cols = dict.fromkeys(
        ["keep", "removed_lines", "key", "copies", "size", "row"], F.lit("?")
    )
    for _, stage_fn in corpus_pipeline.STAGES:
        docs = stage(stage_fn(spark, docs.withColumns(extra_cols), corpus_dir))
        results.append(docs.toArrow())
    assert all(result.schema.types == DOCUMENTS.types for result in results[:-1])
    assert all(result.column_names == DOCUMENTS.names for result in results[:-1])
    return results


def test_each_stage_produces_expected_output(spark, tmp_path):
    rng = random.Random(1)
    texts = {
        n: prose(rng, 40) if n % 4 else "### ".join(words(rng, 40)) for n in range(120)
    }
    passage = prose(rng, 60)
    long_text = prose(rng, 3000)
    texts |= {201: f"{passage}\nOne end.", 202: f"Two begins.\n{passage}", 203: passage}
    texts |= {205: long_text, 206: f"{long_text} More."}
    docs = [(n, text, "en", "abc"[n % 3], len(text)) for n, text in texts.items()]
    corpus_dir = write_corpus(tmp_path, docs, [(n, int(n % 4 > 0)) for n in range(80)])
    filtered, line_deduped, near_deduped, mixed, encoded = run_all_stages(
        spark, corpus_dir
    )

    ids = [
        set(result["doc_id"].to_pylist())
        for result in (filtered, line_deduped, near_deduped, mixed)
    ]
    assert ids[0] == {n for n in texts if n % 4}
    assert ids[0] - ids[1] == {203} and ids[1] - ids[2] == {206} and ids[3] < ids[2]
    assert (202, "Two begins.", 11) in rows(line_deduped, "doc_id", "text", "n_chars")
    assert max(Counter(mixed["doc_id"].to_pylist()).values()) == 3

    tokenizer = Tokenizer.from_file(str(tokenizer_file(VOCABULARY_FILE)))
    expected = [
        (
            doc_id,
            np.array(
                tokenizer.encode(text, add_special_tokens=False).ids, "<u4"
            ).tobytes(),
        )
        for doc_id, text in rows(mixed, "doc_id", "text")
    ]
    assert sorted_rows(encoded, "doc_id", "token_ids") == sorted(expected)


def test_all_stages_handle_edge_case_rows(spark, tmp_path):
    long_text = prose(random.Random(2), 50_000)
    docs = [
        (1, None),
        (2, ""),
        (3, "twice"),
        (3, "twice"),
        (None, "no id"),
        (4, long_text),
    ]
    corpus_dir = write_corpus(tmp_path, docs, [])
    filtered, line_deduped, near_deduped, mixed, encoded = run_all_stages(
        spark, corpus_dir
    )
    for result in (filtered, line_deduped):
        assert sorted_rows(result, "doc_id", "text") == sort_tuples(docs)
    for result in (near_deduped, mixed, encoded):
        assert sorted_rows(result, "doc_id") == [(1,), (3,), (4,), (None,)]


def test_handles_empty_corpus(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path, [], [])).isEmpty()
