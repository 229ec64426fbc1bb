"""Generate candidate PII spans and extract their format and context features.

The generators favor recall, and their spans can overlap. All patterns run in linear time and
constant stack space on any input: quantifiers are possessive or bounded, and only start matching
at the beginning of a run.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    expr,
    flatten,
    forall,
    length,
    lit,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    reverse,
    size,
    split,
    struct,
    substring,
    transform,
    translate,
    when,
)

from tallyhouse.llm.spans import let, exclusive_scan

KINDS = ("email", "ip", "card", "phone")

# Number of characters on each side of a span used for context features.
CONTEXT_CHARS = 32


@dataclass(frozen=True)
class CandidateGenerator:
    """Generates candidates from the leftmost non-overlapping matches of ``pattern``.

    ``clue`` is a prefilter regex that is found in every match. Well-formed matches of a ``base``
    generator are always treated as PII, regardless of the model score.
    """

    kind: str
    clue: str
    pattern: str
    base: bool = False


_LOCAL_PART_CHAR = "[A-Za-z0-9._%+-]"
_DOMAIN_LABEL = "[A-Za-z0-9-]++"
_OBFUSCATED_AT_PATTERN = r"[\[({](?i:at)[\])}]"
_DOT_PATTERN = r"(?: ?[\[({](?i:dot)[\])}] ?| dot |\.)"
_DATE_PATTERN = r"^(?:(?:19|20)\d\d([./-])\d\d\1|\d\d?([./-])\d\d?\2(?:19|20))"

GENERATORS = (
    CandidateGenerator(
        "email",
        "@",
        rf"(?:\G|(?<!{_LOCAL_PART_CHAR})){_LOCAL_PART_CHAR}++@{_DOMAIN_LABEL}(?:\.{_DOMAIN_LABEL})++",
        base=True,
    ),
    CandidateGenerator("ip", "[0-9]", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", base=True),
    CandidateGenerator("card", "[0-9]", r"[0-9](?:[ -]?[0-9]){11,}+", base=True),
    CandidateGenerator("phone", "[0-9]", r"\+[0-9][ ().0-9-]+[0-9]", base=True),
    # An email address obfuscated to hide it from crawlers.
    CandidateGenerator(
        "email",
        _OBFUSCATED_AT_PATTERN,
        rf"(?<!{_LOCAL_PART_CHAR}){_LOCAL_PART_CHAR}++ ?{_OBFUSCATED_AT_PATTERN} ?{_DOMAIN_LABEL}(?:{_DOT_PATTERN}{_DOMAIN_LABEL})++",
    ),
    # An IPv6 address, or anything else with several colons.
    CandidateGenerator(
        "ip",
        "[0-9]",
        r"(?<![\w:])[0-9A-Fa-f]{1,4}+(?:::?[0-9A-Fa-f]{1,4}+){2,7}+(?!\w)",
    ),
    # A card number next to other numbers, which the base pattern would merge into one match.
    CandidateGenerator(
        "card",
        "[0-9]",
        r"(?<![0-9])[0-9]{4}([ -]?)[0-9]{4}\1[0-9]{4}\1[0-9]{3,4}(?![0-9])",
    ),
    # A phone number in North American format, even when next to other numbers.
    CandidateGenerator(
        "phone",
        "[0-9]",
        r"(?<![0-9])(?:\+[0-9]{1,3} ?)?(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])"
        r"[0-9]{3}[ .-][0-9]{4}(?![0-9])",
    ),
    # Any other digits that could be a phone number without a country code.
    CandidateGenerator("phone", "[0-9]", r"\(?[0-9](?:[ ()./-]{0,2}+[0-9]){6,}+"),
)

# Keywords that typically precede each kind of PII, in English, German, French and Spanish.
CONTEXT_KEYWORDS = {
    "email": ("email", "mail", "contact", "write", "courriel", "correo"),
    "ip": ("ip", "address", "host", "client", "server", "login", "adresse"),
    "card": (
        "card",
        "visa",
        "mastercard",
        "amex",
        "credit",
        "karte",
        "carte",
        "tarjeta",
    ),
    "phone": (
        "phone",
        "call",
        "tel",
        "mobile",
        "cell",
        "fax",
        "telefon",
        "téléphone",
        "teléfono",
    ),
}

# Preceding keywords and trailing units that suggest a number is not PII.
NON_PII_KEYWORDS = (
    "order",
    "invoice",
    "isbn",
    "version",
    "build",
    "serial",
    "ticket",
    "tracking",
    "ref",
    "total",
    "sku",
    "date",
    "rechnung",
    "commande",
    "pedido",
)
UNITS = ("eur", "usd", "km", "kg", "bytes", "items", "ms", "people", "views")

FEATURES = (
    "generator",
    "well_formed",
    "length",
    "digits",
    "letters",
    "groups",
    "first_group",
    "last_group",
    "first_digit",
    "dots",
    "dashes",
    "spaces",
    "colons",
    "brackets",
    "plus",
    "date_like",
    "thousands",
    "glued",
    "cue",
    "impersonal_cue",
    "unit",
)


def find_candidates(text: Column) -> Column:
    """Return all candidate spans in a non-null text.

    Each has a ``kind``, ``start`` and ``end`` offsets in code points, a ``base`` flag, and the
    integer ``features`` listed in ``FEATURES``.
    """
    prefilters = list(dict.fromkeys(generator.clue for generator in GENERATORS))
    generators_sql = ", ".join(
        f"named_struct('number', {index}, 'kind', '{generator.kind}', 'base', {generator.base}, "
        f"'clue', {prefilters.index(generator.clue)}, 'pattern', r'{generator.pattern}')"
        for index, generator in enumerate(GENERATORS)
    )

    def find_all_matches(full_text: Column) -> Column:
        def filter_generators(prefilter_hits: Column) -> Column:
            return F.filter(
                expr(f"array({generators_sql})"), lambda g: prefilter_hits[g["clue"]]
            )

        applicable = let(
            array(*(full_text.rlike(pattern) for pattern in prefilters)),
            filter_generators,
        )
        return flatten(
            transform(applicable, lambda generator: _find_matches(full_text, generator))
        )

    return transform(let(text, find_all_matches), _describe)


def luhn_sum(digits: Column) -> Column:
    """Compute the Luhn sum of a digit string. A valid card number gives a multiple of 10."""

    def luhn_value(digit: Column, index: Column) -> Column:
        doubled = translate(digit, "0123456789", "0246813579")
        return F.ascii(when(index % 2 == 1, doubled).otherwise(digit)) - ord("0")

    values = transform(split(reverse(digits), ""), luhn_value)
    return aggregate(values, lit(0), lambda total, value: total + value)


def _find_matches(text: Column, generator: Column) -> Column:
    """Find one generator's matches, deriving their offsets from the match and gap lengths."""

    def locate_matches(values: Column, gaps: Column) -> Column:
        def build_match(gap_start: Column, index: Column) -> Column:
            return struct(
                generator.alias("generator"),
                values[index].alias("value"),
                regexp_replace(values[index], "[^0-9]+", "").alias("digits"),
                (gap_start + length(gaps[index])).alias("start"),
                substring(gaps[index], -CONTEXT_CHARS, CONTEXT_CHARS).alias("before"),
                substring(gaps[index + 1], 1, CONTEXT_CHARS).alias("after"),
            )

        strides = transform(values, lambda value, i: length(gaps[i]) + length(value))
        return transform(
            exclusive_scan(strides, lambda total, stride: total + stride), build_match
        )

    def build_match_array(values: Column) -> Column:
        matches = let(
            split(text, generator["pattern"]), lambda gaps: locate_matches(values, gaps)
        )
        return when(size(values) > 0, matches).otherwise(array())

    return let(regexp_extract_all(text, generator["pattern"], 0), build_match_array)


def _describe(match: Column) -> Column:
    generator = match["generator"]
    value = match["value"]
    digits = match["digits"]
    kind = generator["kind"]
    before = match["before"]
    after = match["after"]

    def count(pattern: str) -> Column:
        return regexp_count(value, lit(pattern))

    def is_preceded_by(keywords: tuple[str, ...]) -> Column:
        return before.rlike(rf"(?iuU)\b(?:{'|'.join(keywords)})\b(?:\W+\w+){{0,2}}\W*$")

    def build_candidate(well_formed: Column) -> Column:
        features = {
            "generator": generator["number"],
            "well_formed": well_formed,
            "length": length(value),
            "digits": length(digits),
            "letters": count("[A-Za-z]"),
            "groups": count("[0-9A-Za-z]+"),
            "first_group": length(regexp_extract(value, "[0-9A-Za-z]+", 0)),
            "last_group": length(regexp_extract(reverse(value), "[0-9A-Za-z]+", 0)),
            "first_digit": F.ascii(digits),
            "dots": count(r"\."),
            "dashes": count("-"),
            "spaces": count(" "),
            "colons": count(":"),
            "brackets": count("[()]"),
            "plus": value.startswith("+"),
            "date_like": value.rlike(_DATE_PATTERN),
            "thousands": value.rlike(r"^[1-9]\d{0,2}(?:[ .]\d{3}){1,6}$"),
            "glued": before.rlike(r"[\w#$€/.+-]\z") | after.rlike(r"^(?:\w|[.,]\d)"),
            "cue": coalesce(
                *(
                    when(kind == name, is_preceded_by(CONTEXT_KEYWORDS[name]))
                    for name in KINDS
                )
            ),
            "impersonal_cue": is_preceded_by(NON_PII_KEYWORDS),
            "unit": after.rlike(rf"(?i)^ ?(?:{'|'.join(UNITS)})\b"),
        }
        return struct(
            kind.alias("kind"),
            match["start"].alias("start"),
            (match["start"] + length(value)).alias("end"),
            (generator["base"] & well_formed).alias("base"),
            array(*(features[name].cast("int") for name in FEATURES)).alias("features"),
        )

    return let(_is_well_formed(kind, value, digits), build_candidate)


def _is_well_formed(kind: Column, value: Column, digits: Column) -> Column:
    def is_octet(part: Column) -> Column:
        return coalesce(part.try_cast("int") <= 255, lit(False))

    return (
        when(kind == "ip", forall(split(value, r"\."), is_octet))
        .when(
            kind == "card",
            length(digits).between(14, 19) & (luhn_sum(digits) % 10 == 0),
        )
        .when(kind == "phone", length(digits).between(10, 15))
        .otherwise(True)
    )
