"""Synthetic training examples for corpora without PII labels.

Each example is a generated value in one of many formats, optionally preceded by a context keyword.
Half of the formats are hard negatives, such as dates and order numbers. A model trained on these
examples only learns these formats, so prefer your own labeled data when available.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    coalesce,
    col,
    concat,
    create_map,
    from_json,
    inline,
    length,
    lit,
    pmod,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    struct,
    substring,
    transform,
    translate,
    try_element_at,
    when,
    xxhash64,
)

from tallyhouse.llm.pii.candidates import (
    CONTEXT_KEYWORDS,
    NON_PII_KEYWORDS,
    UNITS,
    luhn_sum,
)
from tallyhouse.llm.spans import let

# Placeholders: # is a digit, % a digit 2-9, ~ a hex digit, ? a letter and ! a Luhn check digit.
PII_TEMPLATES = {
    "email": (
        "?????.????@??????.com",
        "????##@mail.?????.org",
        "?????[at]??????[dot]com",
        "????.?????? (at) ????? (dot) org",
        "?????? [AT] ???????.net",
        "???#{at}????? dot de",
    ),
    "ip": (
        "1##.%#.#.1##",
        "%#.1##.1##.%#",
        "2~~~:~~~~:~~~~:~~~~:~~~~:~~~~:~~~~:~~~~",
        "2~~~:~~~:~~::~~~~",
        "2~~~:~~~::~",
        "fe80::~~~~:~~~:~~~~:~~~~",
    ),
    "card": (
        "4##############!",
        "5### #### #### ###!",
        "4###-####-####-###!",
        "37############!",
        "6011###########!",
        "4### #### #### ###!",
    ),
    "phone": (
        "+1 (###) ###-####",
        "+1 %##-###-####",
        "+44 %# #### ####",
        "+49 %## #######",
        "+33 % ## ## ## ##",
        "(%##) ###-####",
        "%##-###-####",
        "%##.###.####",
        "0% ## ## ## ##",
        "0%# #### ####",
        "(0%#) #### ####",
        "0%##/#######",
    ),
}

# Formats that count as PII only when preceded by a context keyword.
AMBIGUOUS_TEMPLATES = {
    "card": ("%###############", "%### #### #### ####", "%###-####-####-####"),
    "phone": (
        "%#########",
        "%##-####",
        "%## ### ###",
        "%## ### ####",
        "0##########",
        "%#######",
    ),
}

HARD_NEGATIVE_TEMPLATES = (
    "20##-0%-1#",
    "1#.0%.19##",
    "0%/2#/20##",
    "20##-0%-2# 1#:3#:4#",
    "1#:2#:5#",
    "19##-20##",
    "978-#-###-#####-#",
    "978##########",
    "% ### ###",
    "%#.###.###",
    "%# ### ### ###",
    "#.#######",
    "%#.######",
    "%##.%##.3##.9##",
    "1#.#.1####.%##",
    "17########",
    "17###########",
    "%####-####",
    "%# %# %# %# %# %#",
    "% % % % % % % %",
    "19## 19## 20## 20##",
    "??-%#######",
    "?%#########?",
    "~~:~~:~~:~~:~~:~~",
    "%###################",
    "(19##) %##-%##",
)

_PLACEHOLDERS = {
    "#": "0123456789",
    "%": "23456789",
    "~": "0123456789abcdef",
    "?": "abcdefghijklmnopqrstuvwxyz",
}
_CONNECTORS = (" ", ": ", " is ", " number ", " no. ", " me at ")
_SUFFIX_TEMPLATES = (
    " ???? ??",
    ". ???",
    ", ????? ?",
    "\n???",
    "",
    "!! ????",
    "*** ???",
)


def planted_examples(
    spark: SparkSession, count: int = 6_000, seed: int = 0
) -> DataFrame:
    """Generate ``count`` short texts, each labeled with at most one PII span in ``spans``."""
    filler_words = ("?????", "??? ??", "????.", "??????,")
    specs = [
        (None, template, filler_words + NON_PII_KEYWORDS[:4])
        for template in HARD_NEGATIVE_TEMPLATES
    ]
    for kind, templates in PII_TEMPLATES.items():
        specs += [
            (kind, template, 2 * filler_words + CONTEXT_KEYWORDS[kind])
            for template in templates
        ]
    for kind, templates in AMBIGUOUS_TEMPLATES.items():
        for label, words in (
            (kind, CONTEXT_KEYWORDS[kind]),
            (None, filler_words),
            (None, NON_PII_KEYWORDS),
        ):
            specs += [(label, template, words) for template in templates]

    def random_index(
        salt: str, num_choices: Column | int, *extra_cols: Column
    ) -> Column:
        return pmod(
            xxhash64(lit(f"{seed} {salt}"), "id", *extra_cols), num_choices
        ).cast("int")

    def random_choice(salt: str, options: Column) -> Column:
        return options[random_index(salt, size(options))]

    def fill_template(salt: str, template: Column) -> Column:
        alphabets = create_map(
            *(lit(text) for pair in _PLACEHOLDERS.items() for text in pair)
        )

        def fill_placeholder(char: Column, index: Column) -> Column:
            alphabet = coalesce(try_element_at(alphabets, char), char)
            return substring(
                alphabet, random_index(salt, length(alphabet), index) + 1, 1
            )

        chars = regexp_extract_all(template, lit("(?s)."), 0)
        return array_join(transform(chars, fill_placeholder), "")

    def fill_check_digit(value: Column) -> Column:
        digits = regexp_replace(translate(value, "!", "0"), "[^0-9]", "")
        return replace(value, lit("!"), pmod(-luhn_sum(digits), 10).cast("string"))

    specs_json = json.dumps(
        [dict(zip(("kind", "form", "words"), spec)) for spec in specs]
    )
    specs_schema = "array<struct<kind: string, form: string, words: array<string>>>"
    spec = random_choice("recipe", from_json(lit(specs_json), specs_schema))
    kind = col("kind")
    prefix = concat(
        lit("??? "),
        random_choice("word", col("words")),
        random_choice("link", lit([*_CONNECTORS])),
    )
    unit = concat(lit(" "), random_choice("unit", lit([*UNITS])))
    suffix = when(kind.isNull() & (random_index("has unit", 6) == 0), unit)
    parts = (
        spark.range(count)
        .select("id", inline(array(spec)))
        .select(
            kind,
            fill_template("before", prefix).alias("before"),
            let(fill_template("value", col("form")), fill_check_digit).alias("value"),
            fill_template(
                "after",
                suffix.otherwise(random_choice("ending", lit([*_SUFFIX_TEMPLATES]))),
            ).alias("after"),
        )
    )
    start = length("before")
    span = struct(kind, start.alias("start"), (start + length("value")).alias("end"))
    spans = array_compact(array(when(kind.isNotNull(), span)))
    return parts.select(
        concat("before", "value", "after").alias("text"), spans.alias("spans")
    )
