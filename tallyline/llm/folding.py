"""Normalization of obfuscated spellings, so that `1d10t`, `ＩＤＩＯＴ` and a Cyrillic `іdіоt` all match."""

import re
import unicodedata

# Cyrillic, Greek and other homoglyphs of Latin letters. "l" is folded to "i" because "1" can represent either.
HOMOGLYPHS = {
    "a": "аαɑ",
    "b": "вьβ",
    "c": "сϲ",
    "d": "ԁ",
    "e": "еεє",
    "g": "ɡ",
    "h": "нһ",
    "i": "lіιıӏ",
    "j": "ј",
    "k": "кκ",
    "m": "м",
    "n": "пη",
    "o": "оοσ",
    "p": "рρ",
    "q": "ԛ",
    "r": "г",
    "s": "ѕ",
    "t": "тτ",
    "u": "υ",
    "v": "ν",
    "w": "ԝω",
    "x": "хχ",
    "y": "уγ",
}
# Digits and symbols used in place of letters.
LEETSPEAK_SUBSTITUTIONS = {
    "0": "o",
    "1": "i",
    "3": "e",
    "4": "a",
    "5": "s",
    "7": "t",
    "8": "b",
    "@": "a",
    "$": "s",
    "!": "i",
}

_HOMOGLYPH_TO_LATIN = {
    glyph: letter for letter, glyphs in HOMOGLYPHS.items() for glyph in glyphs
}
_LEETSPEAK_TO_LETTERS = str.maketrans(LEETSPEAK_SUBSTITUTIONS)
_LEETSPEAK_SYMBOLS = "@$!"
_SYMBOLS_TO_SPACES = str.maketrans(_LEETSPEAK_SYMBOLS, " " * len(_LEETSPEAK_SYMBOLS))
_LEETSPEAK_PATTERN = re.compile(f"[0-9{_LEETSPEAK_SYMBOLS}]+")


class _LazyFoldingTable(dict):
    """A translation table that computes and caches each character's folded form on first lookup."""

    def __missing__(self, code_point: int) -> str | None:
        character = chr(code_point)
        category = unicodedata.category(character)
        if category == "Cf" or 0x300 <= code_point < 0x370:
            self[code_point] = None
        elif category[0] in "LMN" or character in _LEETSPEAK_SYMBOLS:
            self[code_point] = _HOMOGLYPH_TO_LATIN.get(character, character)
        else:
            self[code_point] = " "
        return self[code_point]


_FOLDING_TABLE = _LazyFoldingTable()


def _decode_leetspeak(run: re.Match) -> str:
    """Decode a leetspeak run: digits next to a letter, symbols only before a letter, and `!` only between letters."""
    follows_letter = run.string[run.start() - 1 : run.start()].isalpha()
    if run.string[run.end() : run.end() + 1].isalpha():
        return (run[0] if follows_letter else run[0].lstrip("!")).translate(
            _LEETSPEAK_TO_LETTERS
        )
    digits = run[0].translate(_SYMBOLS_TO_SPACES)
    return digits.translate(_LEETSPEAK_TO_LETTERS) if follows_letter else digits


def normalize_and_tokenize(text: str) -> list[str]:
    """Split text into lowercase tokens, removing invisible characters and normalizing homoglyphs and leetspeak.

    Accented letters are preserved because they distinguish words in many languages.
    """
    normalized = unicodedata.normalize("NFKC", text).lower().translate(_FOLDING_TABLE)
    return _LEETSPEAK_PATTERN.sub(_decode_leetspeak, normalized).split()
