"""Deleting runs of lines that already occurred earlier in the corpus, with built-in functions only.

Candidates are found by winnowing (Schleimer, Wilkerson and Aiken, 2003) over the hashes of lines:

1. A *window* is the shortest stretch, from any line on, that is long enough to be deleted. The line
   with the smallest hash in each window is a *fingerprint*. Every run that counts holds a whole
   window, so all its occurrences are guaranteed to share a fingerprint.
2. The positions of fingerprints are joined by hash, and those without a partner are dropped.
3. Each match is extended backward and forward into the stretches around it that are long enough.
   Equal stretches are grouped rather than paired, so a passage in a million documents costs a
   million rows.
4. Every stretch but the earliest of its group is deleted. Overlapping stretches add up to the whole
   repeated run, however long it is.

Only hashes are shuffled until the last step, which joins the line numbers to delete to the texts.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coachlake.llm.frames import document_key, unpack_row, pack_row, word_count
from coachlake.operators.joins import lookup
from coachlake.operators.staging import stage

_WHITESPACE = " \t\r\v\f"

# The default rule stated directly for DuckDB, by comparing every stretch of one to three lines.
REPEATED_RUNS_SQL = r"""
WITH lines AS (
    SELECT doc_id, generate_subscripts(parts, 1) - 1 AS number, unnest(parts) AS line
    FROM (SELECT doc_id, string_split(text, chr(10)) AS parts FROM documents)
), filled AS (
    SELECT doc_id, number, len(regexp_extract_all(line, '[^\x20\x09-\x0D]+')) AS words,
           regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g') AS line,
           row_number() OVER down AS place, coalesce(lead(number) OVER down - 1, number) AS high
    FROM lines WHERE words > 0 WINDOW down AS (PARTITION BY doc_id ORDER BY number)
), stretches AS (
    SELECT a.doc_id, a.number AS low, max(b.high) AS high,
           string_agg(b.line, chr(10) ORDER BY b.number) AS content
    FROM filled a, range(1, 4) AS sizes(size), filled b
    WHERE b.doc_id = a.doc_id AND b.place - a.place BETWEEN 0 AND size - 1
    GROUP BY a.doc_id, a.number, size HAVING count(*) = 3 OR sum(b.words) >= 50
), removed AS (
    SELECT DISTINCT doc_id, unnest(range(low, high + 1)) AS number, true AS gone
    FROM stretches s
    WHERE EXISTS (
        FROM stretches e WHERE e.content = s.content
        AND (e.doc_id < s.doc_id OR e.doc_id = s.doc_id AND e.high < s.low))
), rewritten AS (
    SELECT doc_id, count(gone) AS n_removed_lines,
           coalesce(string_agg(line, chr(10) ORDER BY number) FILTER (gone IS NULL), '') AS text
    FROM lines LEFT JOIN removed USING (doc_id, number) GROUP BY doc_id
)
SELECT doc_id, rewritten.text, coalesce(n_removed_lines, 0) AS n_removed_lines
FROM documents LEFT JOIN rewritten USING (doc_id)
"""


def remove_repeated_runs(
    docs: DataFrame, min_lines: int = 3, min_words: int = 50
) -> DataFrame:
    """All rows, with later repeats cut from `text` and their line numbers in `removed_lines`.

    A run of consecutive lines counts once it has `min_lines` lines or `min_words` words. It is
    deleted wherever it starts after its earliest occurrence has ended, in the order of `doc_id`
    (nulls last) and line, so the first use of every line survives. Lines end at line feeds, are
    numbered from 0 and are compared by a 64-bit hash without their padding. Blank lines are
    skipped in comparing, and those between two lines go if the line before them does.

    Null and empty texts stay as they are, and a text that loses all its lines becomes empty. Rows
    with the same id and text are one document and get the same result; other ties in the id are
    broken by a hash of the text. Other columns pass through, except one named `removed_lines`. An
    empty table gives an empty result. The work on a text grows in proportion to its length.
    """
    if min_lines < 1 or min_words < 1:
        raise ValueError("min_lines and min_words must be positive")
    rule = _RunRule(min_lines, min_words)
    key = document_key().alias("key")
    hashed = stage(docs.select(key, _non_blank_lines().alias("lines"))).filter(
        F.size("lines") > 0
    )

    fingerprints = stage(hashed.select("key", F.inline(rule.fingerprints())))
    shared = fingerprints.groupBy("hash").count().filter("count > 1").select("hash")
    matches = lookup(fingerprints, shared, "hash", "semi")
    matched = matches.groupBy("key").agg(F.collect_set("place").alias("matched"))
    stretches = stage(
        lookup(hashed, matched, "key", "inner").select(
            "key", F.inline(rule.extended("matched"))
        )
    )

    numbers = F.array_distinct(F.flatten(F.collect_set(F.sequence("low", "high"))))
    removals = (
        _find_repeated_spans(stretches)
        .groupBy("key")
        .agg(F.sort_array(numbers).alias("removed"))
    )
    rows = lookup(docs.select(pack_row(), key), removals, "key")
    text = F.col("row.text")
    removed = F.col("removed")
    return unpack_row(
        rows,
        text=F.when(F.isnull(removed), text).otherwise(_remove_lines(text, removed)),
        removed_lines=F.coalesce(removed, F.array()),
    )


def _non_blank_lines() -> Column:
    def described(line: Column, number: Column) -> Column:
        content = F.xxhash64(F.btrim(line, F.lit(_WHITESPACE)))
        return F.struct(
            number.alias("number"),
            content.alias("hash"),
            word_count(line).alias("words"),
        )

    return F.filter(
        F.transform(F.split("text", "\n"), described), lambda line: line["words"] > 0
    )


def _line(place: Column) -> Column:
    return F.get("lines", place)


@dataclass(frozen=True)
class _RunRule:
    """Expressions over the array `lines` of one document. A `place` is an index into that array."""

    min_lines: int
    min_words: int

    def fingerprints(self) -> Column:
        """The `place` and `hash` of every line that is the minimum of some window."""

        def minimum(start: Column) -> Column:
            window = F.sequence(start, F.get(self._stops(start, start), 0))
            ranked = F.transform(
                window, lambda at: F.struct(_line(at)["hash"], at.alias("place"))
            )
            return F.array_min(ranked)["place"]

        minima = F.transform(F.sequence(F.lit(0), F.size("lines") - 1), minimum)
        return F.transform(
            F.array_compact(F.array_distinct(minima)),
            lambda at: F.struct(at.alias("place"), _line(at)["hash"].alias("hash")),
        )

    def extended(self, places: str) -> Column:
        """The `content` and line numbers, `low` to `high`, of each stretch around the places."""
        reach = self.min_lines

        # A stretch is numbered start * reach + (stop - start), as numbers are quick to deduplicate.
        def around(place: Column) -> Column:
            def onward(start: Column) -> Column:
                stops = self._stops(start, place)
                return F.transform(
                    stops, lambda stop: start.cast("long") * reach + stop - start
                )

            starts = F.sequence(F.greatest(place - reach + 1, F.lit(0)), place)
            return F.flatten(F.transform(starts, onward))

        def described(stretch: Column) -> Column:
            start = F.call_function("div", stretch, F.lit(reach)).cast("int")
            stop = start + (stretch % reach).cast("int")
            hashes = F.transform(F.sequence(start, stop), lambda at: _line(at)["hash"])
            low = _line(start)["number"]
            high = F.coalesce(_line(stop + 1)["number"] - 1, _line(stop)["number"])
            return F.struct(
                F.xxhash64(hashes).alias("content"),
                low.alias("low"),
                high.alias("high"),
            )

        return F.transform(
            F.array_distinct(F.flatten(F.transform(places, around))), described
        )

    def _stops(self, start: Column, nearest: Column) -> Column:
        """The places from `nearest` on, within `min_lines` lines, at which a run is long enough."""

        def long_enough(stop: Column) -> Column:
            zero = F.lit(0).cast("long")
            words = F.aggregate(
                F.sequence(start, stop), zero, lambda n, at: n + _line(at)["words"]
            )
            return (stop - start + 1 >= self.min_lines) | (words >= self.min_words)

        furthest = F.least(start + self.min_lines, F.size("lines")) - 1
        return F.filter(F.sequence(nearest, furthest), long_enough)


def _find_repeated_spans(stretches: DataFrame) -> DataFrame:
    """The stretches that start after the earliest one with the same content has ended."""

    def at(line: str) -> Column:
        return F.struct("key", F.col(line).alias("line"))

    earliest = stretches.groupBy("content").agg(F.min(at("high")).alias("earliest"))
    return lookup(stretches, earliest, "content", "inner").filter(
        at("low") > F.col("earliest")
    )


def _remove_lines(text: Column, numbers: Column) -> Column:
    """The text without the lines of these ascending numbers."""

    def marks_up_to(number: Column, index: Column) -> Column:
        kept = number - F.coalesce(F.get(numbers, index - 1), F.lit(-1)) - 1
        return F.concat(F.array_repeat(F.lit(False), kept), F.array(F.lit(True)))

    marks = F.flatten(F.transform(numbers, marks_up_to))
    lines = F.zip_with(
        F.split(text, "\n"),
        marks,
        lambda line, gone: F.when(gone, None).otherwise(line),
    )
    return F.array_join(lines, "\n")
