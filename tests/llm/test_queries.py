"""Tests that run the LLM queries against the sample corpus."""

import hashlib
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from coachlake.llm import queries
from coachlake.llm.bpe import tokenizer_file
from coachlake.llm.embedding_dedup import VECTOR_GROUPS_SQL
from coachlake.llm.line_dedup import REPEATED_RUNS_SQL
from tests.llm.support import sql_rows
from tests.llm.test_simhash import reference_simhash
from tests.support import rows, sorted_rows


@pytest.fixture(scope="module")
def tables(business):
    names = "documents", "labels", "embeddings"
    return {name: pq.read_table(f"{business}/{name}.parquet") for name in names}


@pytest.fixture(scope="module")
def texts(tables):
    return dict(rows(tables["documents"], "doc_id", "text"))


@pytest.mark.parametrize(
    "query, sql",
    [
        (queries.line_dedup, REPEATED_RUNS_SQL),
        (queries.embedding_groups, VECTOR_GROUPS_SQL),
    ],
    ids=["lines", "embeddings"],
)
def test_results_match_reference_sql(spark, business, tables, query, sql):
    assert sorted_rows(query(spark, business)) == sorted(sql_rows(sql, **tables))


def test_replaces_pii_and_leaves_plain_text_unchanged(spark, business, texts):
    result = dict(rows(queries.pii_surrogates(spark, business), "doc_id", "text"))
    pii_pattern = (
        r"[\w.]+@[\w.]+\w|\+1 \(\d+\) [\d-]+|\b\d+\.\d+\.\d+\.\d+\b|\b[0-9a-f]{40}\b"
    )
    pii = set(re.findall(pii_pattern, "\n".join(texts.values())))
    assert len(pii) > 30 and not pii & set(
        re.findall(pii_pattern, "\n".join(result.values()))
    )
    assert all(
        result[n] == text for n, text in texts.items() if not re.search(r"\d\d|@", text)
    )


def test_shards_are_balanced_and_colocate_duplicates(spark, business, texts):
    loads, shard_by_content = Counter(), {}
    for doc_id, size, crc, size_model, shard, _, scaled_size in rows(
        queries.best_fit_shards(spark, business)
    ):
        data = texts[doc_id].encode()
        assert (size, crc, size_model, scaled_size) == (
            len(data) + 1,
            zlib.crc32(data),
            "bytes",
            None,
        )
        assert shard_by_content.setdefault(data, shard) == shard
        loads[shard] += size
    assert sorted(loads) == list(range(16)) and max(loads.values()) < 1.01 * min(
        loads.values()
    )


def test_simhashes_are_hex_encoded(spark, business, texts):
    result = dict(
        rows(queries.simhash_groups(spark, business), "doc_id", "fingerprint")
    )
    assert result == {
        doc_id: f"{reference_simhash(text):016x}" for doc_id, text in texts.items()
    }


def test_source_mix_preserves_total_word_count(spark, business, texts):
    result = queries.source_mix(spark, business).toArrow()
    sizes = {doc_id: len(text.encode().split()) for doc_id, text in texts.items()}
    assert dict(rows(result, "doc_id", "size")) == sizes
    targets = dict(rows(result, "source", "target"))
    assert sum(targets.values()) == pytest.approx(sum(sizes.values()))
    assert sum(result["taken"].to_pylist()) == pytest.approx(
        sum(sizes.values()), rel=0.03
    )


def test_token_digests_match_reference_tokenizer(spark, business, texts):
    tokenizer = Tokenizer.from_file(str(tokenizer_file(queries.VOCABULARY_FILE)))
    expected = []
    for doc_id, text in sorted(texts.items()):
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        data = np.array(ids, "<u4").tobytes(), tokenizer.decode(ids, False).encode()
        expected.append(
            (doc_id, len(ids), *(hashlib.sha256(part).hexdigest() for part in data))
        )
    assert sorted_rows(queries.bpe_round_trip(spark, business)) == expected


def test_toxicity_predictions_match_held_out_labels(spark, business, tables, texts):
    result = rows(queries.toxicity_scores(spark, business))
    assert {n: held_out for n, held_out, *_ in result} == {
        n: zlib.crc32(b"%d" % n) % 3 == 1 for n in texts
    }
    labels = dict(rows(tables["labels"], "doc_id", "toxic"))
    confusion = Counter(
        (labels[n], pred) for n, held_out, _, pred in result if held_out and n in labels
    )
    assert (
        confusion[1, 1] > 2 * confusion[1, 0] and confusion[0, 0] > 50 * confusion[0, 1]
    )


def test_quality_predictions_match_labels(spark, business, tables, texts):
    predictions = dict(rows(queries.quality_scores(spark, business), "doc_id", "keep"))
    labels = rows(tables["labels"], "doc_id", "quality")
    assert predictions.keys() == texts.keys()
    assert sum(predictions[doc_id] == label for doc_id, label in labels) > 0.97 * len(
        labels
    )
