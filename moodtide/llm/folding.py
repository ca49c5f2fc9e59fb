"""Normalize obfuscated spellings, such as homoglyphs and leetspeak, that are used to evade word filters."""

import re
import unicodedata

# Lowercase Cyrillic, Greek and phonetic letters whose lowercase or uppercase form resembles a Latin letter.
HOMOGLYPHS = {
    "a": "аαɑ",
    "b": "вβь",
    "c": "сϲ",
    "d": "ԁ",
    "e": "еεє",
    "g": "ɡ",
    "h": "нһ",
    "i": "іιıɩ",
    "j": "јϳ",
    "k": "кκ",
    "l": "ӏ",
    "m": "мμ",
    "n": "ηп",
    "o": "оοσ",
    "p": "рρ",
    "q": "ԛ",
    "r": "г",
    "s": "ѕ",
    "t": "тτ",
    "u": "υ",
    "v": "νѵ",
    "w": "ԝω",
    "x": "хχ",
    "y": "уγ",
    "z": "ζ",
}
# Leetspeak digits and symbols, mapped to the letters they represent.
LEET_DIGITS = {
    "0": "o",
    "1": "i",
    "3": "e",
    "4": "a",
    "5": "s",
    "7": "t",
    "8": "b",
    "9": "g",
}
LEET_SYMBOLS = {"$": "s", "@": "a", "!": "i"}

# Replace a symbol only before a word character. "@" and "!" must also follow one, to avoid altering mentions.
_SYMBOL_IN_WORD_PATTERN = re.compile(r"[$@!](?=\w)(?:(?<=\w.)|(?<=\$)(?<!\$.))")
_GLYPH_TO_LETTER = LEET_DIGITS | {
    glyph: letter for letter, glyphs in HOMOGLYPHS.items() for glyph in glyphs
}


class TextNormalizer(dict):
    """Normalizes text to lowercase words separated by single spaces, caching each character's translation."""

    def fold(self, text: str) -> str:
        """Map homoglyphs and leetspeak to letters and remove invisible characters. Accented letters are preserved."""
        if any(symbol in text for symbol in LEET_SYMBOLS):
            text = _SYMBOL_IN_WORD_PATTERN.sub(
                lambda match: LEET_SYMBOLS[match[0]], text
            )
        return " ".join(unicodedata.normalize("NFKC", text).translate(self).split())

    def __missing__(self, code_point: int) -> str:
        self[code_point] = "".join(map(_normalize_character, chr(code_point).lower()))
        return self[code_point]


def _normalize_character(character: str) -> str:
    category = unicodedata.category(character)
    if category in ("Cf", "Mn", "Me"):
        return ""
    return _GLYPH_TO_LETTER.get(character, character) if category[0] in "LMN" else " "
