"""Tokenisers and text cleaning. No Unicode normalisation is applied."""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    coalesce,
    concat,
    conv,
    create_map,
    decode,
    length,
    lit,
    lower,
    lpad,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    substr,
    transform,
    trim,
    unhex,
    when,
)


@dataclass(frozen=True)
class Analyzer:
    """Tokeniser that extracts matches of ``pattern``, lowercasing each if ``lowercase`` is set."""

    pattern: str
    lowercase: bool

    def split(self, text: Column | str) -> Column:
        """Return the raw tokens; null for null text."""
        return regexp_extract_all(text, lit(self.pattern), 0)

    def normalize(self, token: Column) -> Column:
        return lower(token) if self.lowercase else token

    def terms(self, text: Column | str) -> Column:
        """Return the normalised tokens."""
        return transform(self.split(text), lambda token: self.normalize(token))


STANDARD = Analyzer(r"[\p{L}\p{N}]+", lowercase=True)
ANALYZERS = {
    "standard": STANDARD,
    "simple": Analyzer(r"\p{L}+", lowercase=True),
    "whitespace": Analyzer(r"\S+", lowercase=False),
    "keyword": Analyzer(r"(?s).+", lowercase=False),
}

# Named HTML entities and their replacement text.
HTML_ENTITIES = {
    "amp": "&",
    "lt": "<",
    "gt": ">",
    "quot": '"',
    "apos": "'",
    "copy": "©",
    "middot": "·",
    "nbsp": " ",
}

_TAG_TAIL_PATTERN = r"[^>]*+>?"
_TAG_NAME_END_PATTERN = r"(?![^\s/>])"
_MARKUP_PATTERN = (
    r"(?is)<(?:!--.*?(?:-->|\z)"
    rf"|(script|style){_TAG_NAME_END_PATTERN}.*?(?:</\1{_TAG_NAME_END_PATTERN}{_TAG_TAIL_PATTERN}|\z)"
    rf"|[a-z/!]{_TAG_TAIL_PATTERN})"
)


def normalize_whitespace(text: Column) -> Column:
    """Collapse each run of ASCII whitespace into one space and trim both ends."""
    return trim(regexp_replace(text, r"\s{2,}|[^\S ]", " "))


def trigrams(text: Column | str) -> Column:
    """Return the distinct character trigrams of the space-padded words in ``text``."""
    padded = transform(
        STANDARD.terms(text), lambda word: concat(lit("  "), word, lit(" "))
    )
    joined_words = array_join(padded, "\n")
    return array_distinct(regexp_extract_all(joined_words, lit(r"(?=([^\n]{3}))"), 1))


def matches_glob(text: Column, glob: str) -> Column:
    """Check whether ``text`` fully matches ``glob``, where ``*`` is the only wildcard."""
    literal_parts = [re.sub(r"([%_\\])", r"\\\1", part) for part in glob.split("*")]
    return text.startswith(glob.split("*")[0]) & text.like("%".join(literal_parts))


def strip_html(html: Column | str) -> Column:
    """Remove HTML comments, scripts, styles and tags, then decode entities in a single pass."""
    pieces = F.split(regexp_replace(html, _MARKUP_PATTERN, " "), r"(?=&#?\w+;)")
    return normalize_whitespace(
        array_join(transform(pieces, _decode_leading_entity), "")
    )


def _decode_leading_entity(piece: Column) -> Column:
    name = regexp_extract(piece, r"\A&(#?\w+);", 1)
    lookup = create_map(
        *(lit(text) for entity in HTML_ENTITIES.items() for text in entity)
    )
    character = when(name.startswith("#"), _decode_numeric_entity(name)).otherwise(
        lookup[name]
    )
    return coalesce(concat(character, substr(piece, length(name) + 3)), piece)


def _decode_numeric_entity(name: Column) -> Column:
    """Decode a numeric entity such as ``#233`` or ``#xE9``; null if invalid."""
    decimal = regexp_extract(name, r"\A#0*([0-9]{1,7})\z", 1)
    hexadecimal = regexp_extract(name, r"\A#[xX]0*([0-9a-fA-F]{1,6})\z", 1)
    code_point = coalesce(
        decimal.try_cast("int"), conv(hexadecimal, 16, 10).try_cast("int")
    )
    is_valid = code_point.between(1, 0x10FFFF) & ~code_point.between(0xD800, 0xDFFF)
    big_endian_bom = lit("0000FEFF")
    encoded = unhex(
        concat(big_endian_bom, lpad(F.hex(when(is_valid, code_point)), 8, "0"))
    )
    return decode(encoded, "UTF-32")


def statement_digest(sql_text: Column | str) -> Column:
    """Normalise an SQL statement: lowercase it and replace literals and literal lists with ``?``."""
    without_strings = regexp_replace(sql_text, r"(?:'[^']*+')++", "?")
    without_numbers = regexp_replace(
        without_strings, r"(?<!\w)[0-9]+(?:\.[0-9]+)?", "?"
    )
    return lower(
        regexp_replace(normalize_whitespace(without_numbers), r"\?(?: ?, ?\?)++", "?")
    )
