"""Normalise obfuscated spellings, such as leetspeak (``1d10t``) and homoglyphs (Cyrillic ``о``)."""

import re
import unicodedata

# Map Cyrillic and Greek homoglyphs to Latin letters. Capitals that resemble a different letter than their lowercase
# form have a separate table. All other capitals use the lowercase table after case folding.
_CAPITAL_HOMOGLYPHS = str.maketrans(
    "ΗΝΥ",
    "HNY",
)
_HOMOGLYPHS = str.maketrans(
    "авекмнорстухѕіјһԁԛԝαβεζηικμνορτυχ",
    "abekmhopctyxsijhdqwabeznikmvoptux",
)
# Map leetspeak digits and symbols to the letters they represent.
_LEETSPEAK_TABLE = bytes.maketrans(
    b"01345789!$@",
    b"oieastbgisa",
)

_SEPARATORS = bytes(
    code if code > 127 or chr(code).isalnum() or code in b"!$@" else 32
    for code in range(256)
)
# Non-ASCII characters, excluding accented Latin letters.
_UNUSUAL_CHAR_PATTERN = re.compile(r"[^\x00-\x7fÀ-ÖØ-öø-ž]")
_CAPITAL_HOMOGLYPH_PATTERN = re.compile(f"[{''.join(map(chr, _CAPITAL_HOMOGLYPHS))}]")
_SYMBOL_RUN_PATTERN = re.compile(r"[!$@]+")
_NON_ALPHA_TOKEN_PATTERN = re.compile(rb"( [0-9!$@]++)(?= )")


def fold_text(text: str) -> str:
    """Apply :func:`deobfuscate` and replace ``l`` with ``i``, since ``1`` can represent either."""
    return deobfuscate(text).replace("l", "i")


def deobfuscate(text: str) -> str:
    """Normalise text to lowercase words, separated and surrounded by single spaces.

    Compatibility forms and homoglyphs are mapped to Latin letters, as is leetspeak in words that contain a letter.
    Standalone numbers are unchanged. Invisible characters and leftover nonspacing marks are removed, and all other
    symbols act as word separators. Accents are preserved because they distinguish words.
    """
    text = unicodedata.normalize("NFKC", text)
    if not text.isascii():
        text = _CAPITAL_HOMOGLYPH_PATTERN.sub(
            lambda match: match[0].translate(_CAPITAL_HOMOGLYPHS), text
        )
        text = _UNUSUAL_CHAR_PATTERN.sub(_fold_character, text.casefold())
    separated = (
        f" {_SYMBOL_RUN_PATTERN.sub(_keep_if_in_word, text)} ".encode()
        .lower()
        .translate(_SEPARATORS)
    )
    parts = _NON_ALPHA_TOKEN_PATTERN.split(separated)
    parts[::2] = [part.translate(_LEETSPEAK_TABLE) for part in parts[::2]]
    return " ".join(["", *b"".join(parts).decode().split(), ""])


def _fold_character(match: re.Match) -> str:
    category = unicodedata.category(match[0])
    if category in ("Mn", "Cf"):
        return ""
    return match[0].translate(_HOMOGLYPHS) if category[0] in "LMN" else " "


def _keep_if_in_word(match: re.Match) -> str:
    """Keep symbols inside a word, or a single leading ``$`` or ``@``, as leetspeak. Replace others with a space."""
    prev_char = match.string[max(match.start() - 1, 0)]
    next_char = match.string[match.end() : match.end() + 1]
    return (
        match[0]
        if next_char.isalnum() and (prev_char.isalnum() or match[0] in ("$", "@"))
        else " "
    )
