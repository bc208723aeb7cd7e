"""Normalize text into templates with typed slots for names, numbers and units, using only Spark SQL functions."""

import json

from pyspark.sql import Column
from pyspark.sql import functions as F

NUMBER = "<number>"
NAME = "<name>"
UNIT = "<unit>"

# Scripts written without spaces between words: Thai and Lao, Myanmar, Khmer, kana and Han.
UNSPACED_SCRIPTS = (
    r"[\x{0E00}-\x{0EFF}\x{1000}-\x{109F}\x{1780}-\x{17FF}\x{3040}-\x{30FF}"
    r"\x{3400}-\x{9FFF}\x{F900}-\x{FAFF}\x{20000}-\x{3FFFF}]"
)
_SPACED_LETTER = rf"[\p{{L}}\p{{M}}&&[^{UNSPACED_SCRIPTS}]]"

# Matches a word, one letter of an unspaced script, a number with separators, or a unit symbol next to a number.
WORD_PATTERN = "|".join(
    [
        f"[a-z]++{_SPACED_LETTER}*+|{_SPACED_LETTER}++",
        r"\p{L}\p{M}*+",
        r"\p{N}++(?:[.,:/]\p{N}++){0,8}+",
        r"[\p{Sc}%°](?:(?=\p{N})|(?<=\p{N} ?.))",
    ]
)
_SENTENCE_END_PATTERN = r"[\n\r!?。！？]|[.:](?!(?<=\p{N}.)\p{N})"

_SMALL_NUMBERS = (
    "zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen seventeen "
    "eighteen nineteen"
).split()
_TENS = "twenty thirty forty fifty sixty seventy eighty ninety".split()
NUMBER_WORDS = {
    **{word: value for value, word in enumerate(_SMALL_NUMBERS)},
    **{word: 10 * tens for tens, word in enumerate(_TENS, 2)},
    **{
        f"{word}{separator}{_SMALL_NUMBERS[ones]}": 10 * tens + ones
        for tens, word in enumerate(_TENS, 2)
        for separator in " -"
        for ones in range(1, 10)
    },
    **{
        "dozen": 12,
        "hundred": 100,
        "thousand": 10**3,
        "million": 10**6,
        "billion": 10**9,
    },
}

# Units of length, mass, volume, time, currency and more, each followed by its aliases. Plurals in "s" are added below.
_UNITS = (
    "millimeter=millimetre=mm centimeter=centimetre=cm meter=metre=m kilometer=kilometre=km inch=inches foot=feet=ft "
    "yard mile milligram=mg gram=g kilogram=kg ton tonne ounce=oz pound=lb=lbs milliliter=millilitre=ml liter=litre=l "
    "cup pint quart gallon second=sec minute=min hour=hr day week month year cent dollar=$ euro=€ £ ¥ mph kph "
    "percent=% degree=° watt volt joule"
).split()
UNITS = {
    form: aliases[0]
    for aliases in (unit.split("=") for unit in _UNITS)
    for alias in aliases
    for form in ([alias, f"{alias}s"] if len(alias) > 2 else [alias])
}

_CAPITALISED_WORD_PATTERN = r"\p{Lu}\p{Ll}[\p{Ll}\p{Lu}\p{M}]*+"
_MULTIWORD_SLOT_PATTERN = rf"{_CAPITALISED_WORD_PATTERN}(?:[ -]{_CAPITALISED_WORD_PATTERN})++|(?i:(?:{'|'.join(_TENS)})[ -](?:{'|'.join(_SMALL_NUMBERS[1:10])}))\b"


def words(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(WORD_PATTERN), 0)


def tokens(text: Column) -> Column:
    """Tokenize text, preserving case. A multiword name or compound number is a single token."""
    return F.regexp_extract_all(
        text, F.lit(f"{_MULTIWORD_SLOT_PATTERN}|{WORD_PATTERN}"), 0
    )


def sentences(text: Column) -> Column:
    """Split text into sentences or lines, returning the :func:`words` of each joined by spaces."""
    return F.array_remove(
        F.transform(
            F.split(text, _SENTENCE_END_PATTERN),
            lambda part: F.array_join(words(part), " "),
        ),
        "",
    )


def placeholder(token: Column) -> Column:
    """Return the token's slot placeholder, or the lowercased token if it is not a slot.

    An uppercase letter followed by a lowercase one marks a name, even at the start of a sentence.
    """
    word = F.lower(token)
    number_or_unit = F.when(word.isin(*NUMBER_WORDS), NUMBER).otherwise(UNIT)
    # Fast path: most tokens start with a lowercase ASCII letter and can skip the regex checks.
    fast_path = F.when(word.isin(*NUMBER_WORDS, *UNITS), number_or_unit).when(
        (token >= "a") & (token < "{"), word
    )
    return (
        fast_path.when(token.rlike(r"^\p{N}"), NUMBER)
        .when(token.rlike(r"^\p{Lu}\p{Ll}"), NAME)
        .otherwise(word)
    )


def is_slot(template_token: Column) -> Column:
    return template_token.isin(NUMBER, NAME, UNIT)


def canonical(word: Column) -> Column:
    """Normalize a slot value to its canonical form: ``three`` to ``3``, and ``hours`` or ``hr`` to ``hour``."""
    lookup_json = json.dumps(
        {alias: str(value) for alias, value in (NUMBER_WORDS | UNITS).items()}
    )
    mapped_value = F.try_element_at(
        F.from_json(F.lit(lookup_json), "map<string, string>"), word
    )
    return F.coalesce(mapped_value, F.regexp_replace(word, r",(?=[0-9]{3})|\.0+$", ""))
