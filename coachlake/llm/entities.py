"""PII entity kinds and their detection, normalization, surrogate generation and formatting rules.

A *surface* form is a mention exactly as it appears in the text. Its *value* is the normalized form
shared by all variants, such as a card's digits. A *surrogate* is a format-preserving replacement.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

from coachlake.llm.names import ALPHABETS, GENDER_ENDINGS, GIVEN_NAMES, TITLES

# Cased letters and digits. Uncased scripts are excluded because they lack spaces to delimit mentions.
_ALPHANUMERIC = r"\p{Lu}\p{Ll}\p{M}\d"
_START = rf"(?<![{_ALPHANUMERIC}])"
_END = rf"(?![{_ALPHANUMERIC}])"
_NAME = r"(?:O'|Ma?c)?\p{Lu}[\p{Ll}\p{M}]{1,30}+"
_OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
_HEX = r"\p{XDigit}"
_HEXTET = rf"(?::{_HEX}{{1,4}}+)"
_SECRET_PREFIX = (
    r"(?:(?i:(?:api|access|secret)[_-]?key|password|secret|token)[\"']? ?[:=] ?[\"']?"
    r"|AKIA|gh[opsu]_|sk[_-]|xox[bp]-)"
)
# Number of trailing digits that identify a phone number, with or without a country code.
_PHONE_DIGITS = 9
# Relax the surrogate format each time this many attempts fail, to enlarge the candidate space.
_ATTEMPTS_PER_FORM = 4


@dataclass(frozen=True)
class EntityKind:
    """Detection and replacement rules for one kind of PII.

    `value` normalizes a surface form, returning null if it fails validation. `draw` generates a
    surrogate from a value, a seed and the attempt number. `render` formats a surrogate to match a
    surface form.
    """

    pattern: str
    value: Callable[[Column], Column]
    draw: Callable[[Column, Column, Column], Column]
    render: Callable[[Column, Column], Column]


def _number(pattern: str) -> str:
    """Wrap `pattern` so it does not match inside a longer decimal or dotted number."""
    return rf"(?=[\d+(])(?<!\d\.)(?:{pattern})(?!\.\d)"


def _split_characters(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit("(?s)."), 0)


def _strip_separators(surface: Column) -> Column:
    return F.regexp_replace(surface, "[^0-9A-Z]", "")


def _letter_class(letter: Column) -> Column:
    """Return the vowels of a lowercase letter's script if it is a vowel, otherwise the consonants."""
    cases = []
    for script, (vowels, consonants, other_vowels) in ALPHABETS.items():
        cases.append(F.when(F.contains(F.lit(vowels + other_vowels), letter), vowels))
        cases.append(F.when(letter.rlike(rf"\p{{Is{script}}}"), consonants))
    return F.coalesce(*cases, F.when(letter.rlike(r"\p{L}"), ALPHABETS["Latin"][1]))


def _scramble(
    template: Column,
    seed: Column,
    alphabet_fn: Callable[[Column], Column] = _letter_class,
) -> Column:
    """Randomize `template`, preserving script, case, punctuation and digit and vowel positions."""

    def scramble_char(char: Column, index: Column) -> Column:
        lowercase = F.lower(char)
        digits = F.when(lowercase.between("0", "9"), "0123456789")
        alphabet = F.coalesce(digits, alphabet_fn(lowercase), char)
        replacement = F.substr(
            alphabet, F.pmod(F.xxhash64(seed, index), F.length(alphabet)) + 1, F.lit(1)
        )
        return F.when(lowercase == char, replacement).otherwise(F.upper(replacement))

    return F.array_join(F.transform(_split_characters(template), scramble_char), "")


def _make_prefix_scrambler(
    suffix_pattern: str,
) -> Callable[[Column, Column, Column], Column]:
    """Build a scrambler that preserves a matching suffix and lengthens the prefix as attempts fail."""

    def scramble_prefix(value: Column, seed: Column, attempt: Column) -> Column:
        stem, suffix = (
            F.regexp_extract(value, f"^(.+?)({suffix_pattern}|)$", group)
            for group in (1, 2)
        )
        padding = F.repeat(
            F.left(stem, F.lit(2)), F.floor(attempt / _ATTEMPTS_PER_FORM).cast("int")
        )
        return F.concat(_scramble(F.concat(padding, stem), seed), suffix)

    return scramble_prefix


def _luhn_remainder(digits: Column) -> Column:
    def luhn_term(digit: Column, index: Column) -> Column:
        doubled = F.translate(digit, "0123456789", "0246813579")
        return F.when(index % 2 == 1, doubled).otherwise(digit).try_cast("int")

    terms = F.transform(_split_characters(F.reverse(digits)), luhn_term)
    return F.aggregate(terms, F.lit(0), lambda acc, digit: (acc + digit) % 10)


def _iban_remainder(iban: Column) -> Column:
    def update_remainder(remainder: Column, char: Column) -> Column:
        return F.concat(remainder.cast("string"), F.conv(char, 36, 10)).cast("int") % 97

    rotated = F.concat(F.substr(iban, F.lit(5)), F.left(iban, F.lit(4)))
    return F.aggregate(_split_characters(rotated), F.lit(0), update_remainder)


def _generate_card(value: Column, seed: Column, _attempt: Column) -> Column:
    account = _scramble(F.substr(value, F.lit(3), F.length(value) - 3), seed)
    payload = F.concat(F.left(value, F.lit(2)), account)
    check_digit = (10 - _luhn_remainder(F.concat(payload, F.lit("0")))) % 10
    return F.concat(payload, check_digit.cast("string"))


def _generate_iban(value: Column, seed: Column, _attempt: Column) -> Column:
    country = F.left(value, F.lit(2))
    account = _scramble(F.substr(value, F.lit(5)), seed)
    check_digits = 98 - _iban_remainder(F.concat(country, F.lit("00"), account))
    return F.format_string("%s%02d%s", country, check_digits, account)


def _generate_ssn(_value: Column, seed: Column, _attempt: Column) -> Column:
    parts = (
        F.pmod(F.xxhash64(seed, F.lit(max_value)), F.lit(max_value)) + 1
        for max_value in (665, 99, 9999)
    )
    return F.format_string("%03d%02d%04d", *parts)


def _generate_ipv4(value: Column, seed: Column, attempt: Column) -> Column:
    def generate_octet(original: Column, index: Column) -> Column:
        width = F.when(attempt < _ATTEMPTS_PER_FORM, F.length(original)).otherwise(0)
        low = F.get(F.lit([1, 1, 10, 100]), width)
        high = F.get(F.lit([223, 9, 99, 223]), width)
        return (low + F.pmod(F.xxhash64(seed, index), high - low + 1)).cast("string")

    return F.array_join(F.transform(F.split(value, r"\."), generate_octet), ".")


def _ipv6_groups(surface: Column) -> Column:
    """Expand to eight groups without leading zeros. Null if there are more, or only the first is non-zero."""
    num_omitted = 8 - F.regexp_count(surface, F.lit(f"{_HEX}+"))
    expanded = F.replace(
        F.lower(surface), F.lit("::"), F.repeat(F.lit(":"), num_omitted + 1)
    )
    groups = F.regexp_replace(expanded, ":0+", ":")
    return F.when((num_omitted >= 0) & groups.rlike(_HEXTET), groups)


def _generate_ipv6(value: Column, seed: Column, attempt: Column) -> Column:
    """Generate an IPv6 surrogate, preserving zero groups so it can be compressed like the original."""

    def generate_group(original: Column, index: Column) -> Column:
        width = F.when(attempt < _ATTEMPTS_PER_FORM, F.length(original)).otherwise(4)
        replacement = F.format_string(
            "%x", 0x1000 + F.pmod(F.xxhash64(seed, index), F.lit(0xF000))
        )
        return F.when((index == 0) | (original == ""), original).otherwise(
            F.left(replacement, width)
        )

    return F.array_join(F.transform(F.split(value, ":"), generate_group), ":")


def _generate_token(value: Column, seed: Column, attempt: Column) -> Column:
    """Generate a surrogate token.

    Tokens that are mostly punctuation have few variants, so later attempts replace punctuation too.
    """
    relaxed_template = F.regexp_replace(value, r"\p{Punct}", "0")
    template = F.when(attempt < _ATTEMPTS_PER_FORM, value).otherwise(relaxed_template)
    hex_token = _scramble(value, seed, lambda _: F.lit("abcdef"))
    return F.when(value.rlike(f"^{_HEX}++$"), hex_token).otherwise(
        _scramble(template, seed)
    )


def _match_format(surface: Column, surrogate: Column) -> Column:
    """Replace the trailing letters and digits of `surface` with `surrogate`, keeping separators."""

    def replace_char(char: Column, index: Column) -> Column:
        offset_from_end = F.length(_strip_separators(F.substr(surface, index + 1)))
        should_replace = char.rlike("[0-9A-Z]") & (
            offset_from_end <= F.length(surrogate)
        )
        return F.when(
            should_replace, F.substr(surrogate, -offset_from_end, F.lit(1))
        ).otherwise(char)

    return F.array_join(F.transform(_split_characters(surface), replace_char), "")


def _match_case(surface: Column, surrogate: Column) -> Column:
    when_uppercase = F.when(surface == F.upper(surface), F.upper(surrogate))
    return when_uppercase.when(
        surface.rlike(r"^\p{Lu}"), F.initcap(surrogate)
    ).otherwise(surrogate)


def _match_hex_case(surface: Column, surrogate: Column) -> Column:
    return F.when(surface.rlike("[A-F]"), F.upper(surrogate)).otherwise(
        F.lower(surrogate)
    )


def _match_ipv6_format(surface: Column, surrogate: Column) -> Column:
    """Format an IPv6 surrogate with the same zero padding and `::` compression as `surface`."""
    surface_groups = F.split(surface, ":")
    surrogate_groups = F.split(surrogate, ":")

    def format_group(original: Column, index: Column) -> Column:
        is_after_gap = F.array_position(surface_groups, "").between(1, index)
        replacement = F.get(
            surrogate_groups,
            F.when(is_after_gap, index + 8 - F.size(surface_groups)).otherwise(index),
        )
        padded = F.lpad(
            replacement, F.greatest(F.length(original), F.length(replacement)), "0"
        )
        return F.when(original == "", original).otherwise(padded)

    return _match_hex_case(
        surface, F.array_join(F.transform(surface_groups, format_group), ":")
    )


def _preserve_prefix(surface: Column, surrogate: Column) -> Column:
    return F.concat(F.left(surface, F.length(surface) - F.length(surrogate)), surrogate)


# Entity kinds detectable by pattern alone, in match priority order.
_PATTERN_KINDS = {
    "email": EntityKind(
        rf"[{_ALPHANUMERIC}][{_ALPHANUMERIC}._%+-]{{0,63}}+@(?:[{_ALPHANUMERIC}-]{{1,63}}+\.){{1,8}}\p{{LC}}{{2,24}}",
        F.lower,
        _make_prefix_scrambler(r"\.[^.]+"),
        _match_case,
    ),
    "secret": EntityKind(
        rf"{_SECRET_PREFIX}(?=[A-Za-z_+/-]{{0,64}}+\d)[\w+/-]{{16,}}+",
        lambda surface: F.regexp_replace(surface, f"^{_SECRET_PREFIX}{{1,2}}", ""),
        _generate_token,
        _preserve_prefix,
    ),
    "iban": EntityKind(
        r"[A-Z]{2}\d\d(?: ?[A-Z\d]{4}){2,7}(?: ?[A-Z\d]{1,3})?",
        lambda surface: F.when(
            _iban_remainder(_strip_separators(surface)) == 1, _strip_separators(surface)
        ),
        _generate_iban,
        _match_format,
    ),
    "card": EntityKind(
        _number(r"\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{4,5}"),
        lambda surface: F.when(
            _luhn_remainder(_strip_separators(surface)) == 0, _strip_separators(surface)
        ),
        _generate_card,
        _match_format,
    ),
    "ssn": EntityKind(
        _number(r"\d{3}-\d\d-\d{4}"), _strip_separators, _generate_ssn, _match_format
    ),
    "ip": EntityKind(
        _number(rf"{_OCTET}(?:\.{_OCTET}){{3}}"),
        lambda surface: surface,
        _generate_ipv4,
        lambda _, surrogate: surrogate,
    ),
    # Global, unique local and link-local addresses, whose first group distinguishes them from code.
    "ipv6": EntityKind(
        rf"(?:[23]{_HEX}|[fF][c-eC-E]){_HEX}{{2}}"
        rf"(?:{_HEXTET}{{7}}|{_HEXTET}{{0,5}}+:{_HEXTET}{{1,6}}+)(?!\.\d)",
        _ipv6_groups,
        _generate_ipv6,
        _match_ipv6_format,
    ),
    # Exactly six hex pairs. The hyphenated form must contain a letter to avoid matching number lists.
    "mac": EntityKind(
        rf"(?={_HEX}{{2}}[:-])(?<!\b{_HEX}{{2}}[:-])(?![\d-]{{17}})"
        rf"{_HEX}{{2}}(?:(?::{_HEX}{{2}}){{5}}|(?:-{_HEX}{{2}}){{5}})(?![:-]{_HEX}{{2}}\b)",
        lambda surface: _strip_separators(F.upper(surface)),
        lambda value, seed, _attempt: F.overlay(
            value, F.upper(F.left(seed, F.lit(10))), 3
        ),
        lambda surface, surrogate: _match_hex_case(
            surface, _match_format(F.upper(surface), surrogate)
        ),
    ),
    "phone": EntityKind(
        _number(
            r"(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}"
            r"|\+\d(?:\)?[ .-]?\(?\d){9,13}"
        ),
        lambda surface: F.right(_strip_separators(surface), F.lit(_PHONE_DIGITS)),
        lambda value, seed, _attempt: _scramble(value, seed),
        _match_format,
    ),
}
ENTITY_KINDS = _PATTERN_KINDS | {
    "name": EntityKind(
        r"[\p{L}\p{M}']+",
        F.lower,
        _make_prefix_scrambler("|".join(GENDER_ENDINGS)),
        _match_case,
    )
}


def mention_pattern(text: Column) -> Column:
    """Build a regex matching all pattern-based entities and the person names detected in `text`.

    A name is detected by a preceding title, or by a known given name followed by a surname. Each of
    its words then matches anywhere in the text, including on its own or in uppercase.
    """
    name_pattern = rf"(?=\p{{Lu}}){_START}(?=((?:(?:{'|'.join(TITLES)})\.?|{_NAME})(?:[ -]{_NAME}){{1,3}}))"
    trigger_words = [*TITLES, *chain(*GIVEN_NAMES.values())]
    detected_names = F.filter(
        F.regexp_extract_all(text, F.lit(name_pattern), 1),
        lambda candidate: F.regexp_extract(candidate, "^[^. -]+", 0).isin(
            trigger_words
        ),
    )
    name_words = F.flatten(
        F.transform(detected_names, lambda name: F.split(name, "[. -]+"))
    )
    name_variants = F.transform(
        F.array_except(name_words, F.lit(TITLES)),
        lambda word: F.concat(F.lit("|"), word, F.lit("|"), F.upper(word)),
    )
    entity_patterns = "|".join(kind.pattern for kind in _PATTERN_KINDS.values())
    return F.concat(
        F.lit(f"{_START}(?:{entity_patterns}"),
        F.array_join(name_variants, ""),
        F.lit(f"){_END}"),
    )


def detect_kind(surface: Column) -> Column:
    matches = (
        F.when(surface.rlike(f"^(?:{k.pattern})$"), name)
        for name, k in ENTITY_KINDS.items()
    )
    return F.coalesce(*matches)


def dispatch_by_kind(build_expr: Callable[[EntityKind], Column]) -> Column:
    """Select the `build_expr` result for the entity kind named in each row's `kind` column."""
    return F.coalesce(
        *(
            F.when(F.col("kind") == name, build_expr(kind))
            for name, kind in ENTITY_KINDS.items()
        )
    )
