import random

import pytest
from pyspark.sql import functions as F

from coachlake.llm.line_dedup import REPEATED_RUNS_SQL, remove_repeated_runs
from tests.llm.support import (
    DOCUMENTS,
    assert_extra_columns_unchanged,
    documents,
    prose,
    sql_rows,
    table,
)
from tests.support import sort_tuples, rows, sorted_rows


def brute_force_line_dedup(docs, min_lines, min_words):
    """Record where each qualifying run of lines first ends, and remove repeats that start later."""
    first_seen, result = {}, []
    for doc_id, text in sorted(docs):
        lines, removed = text.split("\n"), set()
        nonblank = [n for n, line in enumerate(lines) if line.strip()]
        ends = nonblank[1:] + [n + 1 for n in nonblank[-1:]]
        for start in range(len(nonblank)):
            for stop in range(start, len(nonblank)):
                run = tuple(lines[n].strip() for n in nonblank[start : stop + 1])
                if len(run) >= min_lines or len(" ".join(run).split()) >= min_words:
                    if first_seen.setdefault(run, (doc_id, nonblank[stop])) < (
                        doc_id,
                        nonblank[start],
                    ):
                        removed.update(range(nonblank[start], ends[stop]))
        remaining_lines = [line for n, line in enumerate(lines) if n not in removed]
        result.append((doc_id, "\n".join(remaining_lines), sorted(removed)))
    return result


def make_docs_with_repeated_lines(seed):
    rng = random.Random(seed)
    line_pool = [prose(rng, rng.choice([1, 2, 5, 9, 30, 55])) for _ in range(14)] + [
        "",
        " \t",
    ]
    line_pool += [f"  {line}\r" for line in line_pool[:3]]
    return [
        (n, "\n".join(rng.choices(line_pool, k=rng.randrange(16)))) for n in range(120)
    ]


@pytest.mark.parametrize("min_lines, min_words", [(3, 50), (5, 70), (1, 1), (2, 10**6)])
def test_line_dedup_matches_brute_force(spark, min_lines, min_words):
    docs = make_docs_with_repeated_lines(min_lines)
    result = remove_repeated_runs(documents(spark, docs), min_lines, min_words)
    expected = brute_force_line_dedup(docs, min_lines, min_words)
    assert sorted_rows(result, "doc_id", "text", "removed_lines") == expected


def test_reference_sql_matches_brute_force_with_default_thresholds():
    docs = make_docs_with_repeated_lines(0)
    expected = [
        (n, text, len(removed))
        for n, text, removed in brute_force_line_dedup(docs, 3, 50)
    ]
    assert (
        sorted(sql_rows(REPEATED_RUNS_SQL, documents=table(DOCUMENTS, docs)))
        == expected
    )


def test_handles_edge_case_rows(spark, as_if_large):
    run = "a\nb\nc"
    cases = [
        (1, run, run),
        (1, run, run),
        (2, f"x\n{run}\ny", "x\ny"),
        (None, run, ""),
        (3, None, None),
        (4, "", ""),
        (5, "\n\n\n\n", "\n\n\n\n"),
        (6, "a\nb", "a\nb"),
        (7, "z\n" * 7 + "z", "z\nz\nz"),
    ]
    docs = documents(spark, [case[:2] for case in cases]).withColumn(
        "removed_lines", F.lit("?")
    )
    result = remove_repeated_runs(docs).toArrow()
    assert sorted_rows(result, "doc_id", "text") == sort_tuples(
        (n, expected) for n, _, expected in cases
    )
    assert_extra_columns_unchanged(result)
    assert remove_repeated_runs(documents(spark, [])).isEmpty()


def test_deduplicates_very_long_document(spark):
    lines = [f"line {n}" for n in range(60_000)]
    text = "\n".join([*lines, "between", *lines[100:50_000], "end"])
    result = remove_repeated_runs(documents(spark, [(1, text)]))
    assert rows(result, "text") == [("\n".join([*lines, "between", "end"]),)]
