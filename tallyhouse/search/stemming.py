"""The Porter2 (Snowball English) stemmer, implemented as column expressions."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    left,
    length,
    lit,
    regexp_extract,
    regexp_replace,
    str_to_map,
    translate,
    when,
)

# Words with a fixed stem.
IRREGULAR_STEMS = {
    "skis": "ski",
    "skies": "sky",
    "dying": "die",
    "lying": "lie",
    "tying": "tie",
    "idly": "idl",
    "gently": "gentl",
    "ugly": "ugli",
    "early": "earli",
    "only": "onli",
    "singly": "singl",
}
# Words that are left unchanged, and words that only have a plural suffix removed.
INVARIANT_WORDS = "sky news howe atlas cosmos bias andes".split()
INVARIANT_SINGULAR_WORDS = (
    "inning outing canning herring earring proceed exceed succeed".split()
)
# Special-case prefixes: region R1 starts immediately after them.
REGION_PREFIXES = "gener commun arsen".split()

# Suffix replacements for steps 2 to 4, in the order they are applied.
STEP_2_SUFFIXES = {
    "tional": "tion",
    "enci": "ence",
    "anci": "ance",
    "abli": "able",
    "entli": "ent",
    "izer": "ize",
    "ization": "ize",
    "ational": "ate",
    "ation": "ate",
    "ator": "ate",
    "alism": "al",
    "aliti": "al",
    "alli": "al",
    "fulness": "ful",
    "ousli": "ous",
    "ousness": "ous",
    "iveness": "ive",
    "iviti": "ive",
    "biliti": "ble",
    "bli": "ble",
    "ogi": "og",
    "fulli": "ful",
    "lessli": "less",
    "li": "",
}
STEP_3_SUFFIXES = {
    "tional": "tion",
    "ational": "ate",
    "alize": "al",
    "icate": "ic",
    "iciti": "ic",
    "ical": "ic",
    "ful": "",
    "ness": "",
    "ative": "",
}
STEP_4_SUFFIXES = dict.fromkeys(
    "al ance ence er ic able ible ant ement ment ent ism ate iti ous ive ize ion".split(),
    "",
)
# Suffixes that match only when preceded by one of these letters.
REQUIRED_PRECEDING_LETTERS = {"ogi": "l", "li": "cdeghkmnrt", "ion": "st"}

# A y that acts as a consonant is marked as Y during stemming.
_VOWEL = "[aeiouy]"
_NON_VOWEL = "[^aeiouy]"
_BEFORE_REGION = f"{_NON_VOWEL}*+{_VOWEL}++{_NON_VOWEL}|.*"
_SHORT_SYLLABLE = rf"(?:{_NON_VOWEL}{_VOWEL}[^aeiouywxY]|\A{_VOWEL}{_NON_VOWEL})"


def with_stems(words: DataFrame, column: str) -> DataFrame:
    """Add the ``stem`` of each word in ``column``. Words must be lowercase, without apostrophes."""
    original, word = col(column), col("_word")
    r1_start = col("_region_1")
    r2_start = col("_region_2")
    r1_prefix_pattern = rf"\A(?>{'|'.join(REGION_PREFIXES)}|{_BEFORE_REGION})"
    r2_prefix_pattern = f"{r1_prefix_pattern}(?:{_BEFORE_REGION})"
    stemmed = (
        words.withColumn("_word", regexp_replace(original, rf"(\A|{_VOWEL})y", "$1Y"))
        .withColumn("_region_1", length(regexp_extract(word, r1_prefix_pattern, 0)))
        .withColumn("_region_2", length(regexp_extract(word, r2_prefix_pattern, 0)))
        .withColumn("_singular", _strip_plural_suffix(word))
    )
    for step in (
        _strip_tense_suffix(col("_singular"), r1_start),
        regexp_replace(word, rf"(.{_NON_VOWEL})[yY]\z", "$1i"),
        _replace_suffix(word, STEP_2_SUFFIXES, r1_start),
        _replace_suffix(
            word,
            STEP_3_SUFFIXES,
            when(word.endswith("ative"), r2_start).otherwise(r1_start),
        ),
        _replace_suffix(word, STEP_4_SUFFIXES, r2_start),
        _strip_silent_ending(word, r1_start, r2_start),
    ):
        stemmed = stemmed.withColumn("_word", step)
    stem = (
        when((length(original) <= 2) | original.isin(INVARIANT_WORDS), original)
        .when(col("_singular").isin(INVARIANT_SINGULAR_WORDS), col("_singular"))
        .otherwise(
            coalesce(
                _to_map_column(IRREGULAR_STEMS)[original], translate(word, "Y", "y")
            )
        )
    )
    return stemmed.select(*words.columns, stem.alias("stem"))


def _strip_plural_suffix(word: Column) -> Column:
    return (
        when(word.rlike(r"(sses|..ie[ds])\z"), _drop_last_chars(word, 2))
        .when(word.rlike(rf"(ie[ds]|{_VOWEL}.*[^su]s)\z"), _drop_last_chars(word, 1))
        .otherwise(word)
    )


def _strip_tense_suffix(word: Column, r1_start: Column) -> Column:
    stripped = regexp_replace(word, r"(ed|ing)(ly)?\z", "")
    is_short = (length(stripped) <= r1_start) & stripped.rlike(rf"{_SHORT_SYLLABLE}\z")
    adjusted_stem = (
        when(stripped.rlike(r"([bdfgmnprt])\1\z"), _drop_last_chars(stripped, 1))
        .when(stripped.rlike(r"(at|bl|iz)\z") | is_short, concat(stripped, lit("e")))
        .otherwise(stripped)
    )
    eed_replaced = _replace_suffix(word, {"eed": "ee", "eedly": "ee"}, r1_start)
    return (
        when(word.rlike(r"eed(ly)?\z"), eed_replaced)
        .when(word.rlike(rf"{_VOWEL}.*(ed|ing)(ly)?\z"), adjusted_stem)
        .otherwise(word)
    )


def _strip_silent_ending(word: Column, r1_start: Column, r2_start: Column) -> Column:
    has_e_after_long_syllable = word.endswith("e") & ~word.rlike(
        rf"{_SHORT_SYLLABLE}e\z"
    )
    is_silent = ((length(word) > r2_start) & word.rlike(r"(e|ll)\z")) | (
        (length(word) > r1_start) & has_e_after_long_syllable
    )
    return when(is_silent, _drop_last_chars(word, 1)).otherwise(word)


def _replace_suffix(
    word: Column, replacements: Mapping[str, str], region_start: Column
) -> Column:
    """Replace the longest matching suffix if it starts at or after ``region_start``."""
    suffix = regexp_extract(word, _build_suffix_pattern(replacements), 0)
    stem_length = length(word) - length(suffix)
    replaced = concat(left(word, stem_length), _to_map_column(replacements)[suffix])
    return when((suffix != "") & (stem_length >= region_start), replaced).otherwise(
        word
    )


def _build_suffix_pattern(suffixes: Iterable[str]) -> str:
    patterns = (
        (
            f"(?<=[{REQUIRED_PRECEDING_LETTERS[s]}]){s}"
            if s in REQUIRED_PRECEDING_LETTERS
            else s
        )
        for s in suffixes
    )
    return rf"(?:{'|'.join(patterns)})\z"


def _to_map_column(entries: Mapping[str, str]) -> Column:
    return str_to_map(lit(",".join(f"{key}:{value}" for key, value in entries.items())))


def _drop_last_chars(word: Column, count: int) -> Column:
    return left(word, length(word) - count)
