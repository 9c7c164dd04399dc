"""Replacing personal data by realistic surrogates, with built-in functions only."""

from __future__ import annotations

import hashlib
import hmac

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coachlake.llm.entities import dispatch_by_kind, detect_kind, mention_pattern
from coachlake.llm.frames import unpack_row, text_or_empty, pack_row
from coachlake.llm.names import GIVEN_NAMES
from coachlake.operators.joins import lookup
from coachlake.operators.staging import stage

_ENTITY = ["kind", "value"]
_SURROGATE = ["kind", "surrogate"]
_MAX_ATTEMPTS = 100


def replace_personal_data(docs: DataFrame, secret: str) -> DataFrame:
    """All rows, with surrogates in `text` and their `kind`, `start` (from 1), `length` as `spans`.

    Email, IPv4, IPv6 and MAC addresses, phone, card, account and social security numbers, access
    tokens and names of people are replaced. A surrogate keeps the format, case and script of its
    mention, has valid check digits, and for a name keeps its gender. Numbers with wrong check
    digits stay.

    All mentions of an entity get the same surrogate throughout the corpus, and different entities
    get different ones. No surrogate is an entity of the corpus itself, except that listed given
    names trade places. Surrogates are keyed by `secret`: without it they cannot be traced back.

    Null and empty texts and those without mentions stay as they are, and are never shuffled. Ids
    play no part, so they may be null or repeated, and repeated rows get the same result. Other
    columns pass through, except one named `spans`. An empty table gives an empty result.
    """
    rows = docs.select(pack_row(), mention_pattern(text_or_empty()).alias("pattern"))
    text = text_or_empty("row.text")
    pattern = F.col("pattern")
    mentions_any = F.regexp_like(text, pattern)
    # Staging fixes the numbers, which tell even equal rows apart, against the retry of a task.
    cut = stage(
        rows.filter(mentions_any).select(
            F.monotonically_increasing_id().alias("number"),
            F.col("row").withField("text", F.lit("")).alias("row"),
            F.split(text, pattern).alias("gaps"),
            F.regexp_extract_all(text, pattern, 0).alias("surfaces"),
        )
    )
    mentions = stage(_extract_mentions(cut))
    surrogates = assign_surrogates(mentions.select(_ENTITY).dropna().distinct(), secret)
    rewritten = cut.join(
        _build_replacements(lookup(mentions, surrogates, _ENTITY)), "number"
    )
    pieces = F.zip_with(
        "gaps", "written", lambda gap, mention: F.concat_ws("", gap, mention)
    )
    changed = unpack_row(rewritten, text=F.array_join(pieces, ""), spans="spans")
    return changed.union(unpack_row(rows.filter(~mentions_any), spans=F.array()))


def assign_surrogates(entities: DataFrame, secret: str) -> DataFrame:
    """Give each distinct `kind` and `value` a `surrogate` of its own.

    Every entity draws a candidate. One that is taken, by an entity of the corpus or an earlier
    surrogate, is refused, and of equal candidates only one wins. The others draw again. Rather than
    merge two entities or leave one in place, it fails if a format has no free value left.
    """
    value = F.col("value")
    attempt = F.col("attempt")
    traded = _build_name_mapping(secret)
    seed = _hmac_sha256(secret, F.concat_ws(" ", "kind", attempt, value))
    trade = F.when(F.col("kind") == "name", F.try_element_at(traded, value))
    drawn = dispatch_by_kind(lambda kind: kind.draw(value, F.col("seed"), attempt))
    candidate = F.coalesce(F.when(attempt == 0, trade), drawn)

    waiting = stage(entities)
    originals = waiting.filter(F.isnull(trade)).toDF(*_SURROGATE)
    assigned = waiting.withColumn("surrogate", value).limit(0)
    for number in range(_MAX_ATTEMPTS):
        seeded = waiting.withColumn("attempt", F.lit(number)).withColumn("seed", seed)
        candidates = stage(seeded.select(*_ENTITY, candidate.alias("surrogate")))
        free = candidates.join(
            originals.union(assigned.select(_SURROGATE)), _SURROGATE, "anti"
        )
        winners = free.filter("surrogate <> value").groupBy(_SURROGATE)
        winners = stage(winners.agg(F.min(value).alias("value")))
        assigned = assigned.unionByName(winners)
        waiting = candidates.select(_ENTITY).join(winners, _ENTITY, "anti")
        if waiting.isEmpty():
            return assigned
    raise RuntimeError(
        "the corpus holds so many entities of one format that no surrogate is free"
    )


def _extract_mentions(cut: DataFrame) -> DataFrame:
    """One row per mention, with its `place` in its document and the length of the `gap` before."""

    def described(surface: Column, place: Column) -> Column:
        gap = F.length(F.get("gaps", place))
        return F.struct(
            place.alias("place"), gap.alias("gap"), surface.alias("surface")
        )

    return (
        cut.select("number", F.inline(F.transform("surfaces", described)))
        .withColumn("kind", detect_kind(F.col("surface")))
        .withColumn(
            "value", dispatch_by_kind(lambda kind: kind.value(F.col("surface")))
        )
    )


def _build_replacements(mentions: DataFrame) -> DataFrame:
    """Per document, what is `written` for each mention, and the `spans` of the surrogates."""
    surface = F.col("surface")
    replaced = F.isnotnull("surrogate")
    rendered = dispatch_by_kind(lambda kind: kind.render(surface, F.col("surrogate")))
    length = F.length("written")
    so_far = F.sum(F.col("gap") + length).over(
        Window.partitionBy("number").orderBy("place")
    )
    start = (so_far - length + 1).cast("int")
    span = F.struct("kind", start.alias("start"), length.alias("length"))
    in_order = F.sort_array(F.collect_list(F.struct("place", "written", "span")))
    return (
        mentions.withColumn("written", F.when(replaced, rendered).otherwise(surface))
        .withColumn("span", F.when(replaced, span))
        .groupBy("number")
        .agg(
            in_order["written"].alias("written"),
            F.array_compact(in_order["span"]).alias("spans"),
        )
    )


def _build_name_mapping(secret: str) -> Column:
    """A map from each listed given name to the next one of its list in a keyed order."""
    trades = {}
    for listed in GIVEN_NAMES.values():
        names = [name.lower() for name in listed]
        names.sort(
            key=lambda name: hmac.digest(secret.encode(), name.encode(), "sha256")
        )
        trades.update(zip(names, names[1:] + names[:1]))
    return F.str_to_map(F.lit(",".join(f"{old}:{new}" for old, new in trades.items())))


def _hmac_sha256(secret: str, message: Column) -> Column:
    """HMAC (RFC 2104) under the SHA-256 of the secret, in hexadecimal."""
    key = hashlib.sha256(secret.encode()).digest().ljust(64, b"\0")
    inner, outer = (F.lit(bytes(byte ^ pad for byte in key)) for pad in (0x36, 0x5C))
    digest = F.unhex(F.sha2(F.concat(inner, message.cast("binary")), 256))
    return F.sha2(F.concat(outer, digest), 256)
