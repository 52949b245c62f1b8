"""Test tokenising, stemming and HTML stripping against pure-Python reference implementations."""

from __future__ import annotations

import itertools
import random
import re
import string
import unicodedata

import pytest
from pyspark.sql.functions import col

from tallyhouse.functions import text
from tallyhouse.jobs.search.indexing import english_stem_tokens, strip_html_pages
from tallyhouse.search import stemming
from tallyhouse.search.analysis import ENGLISH_STOP_WORDS
from tests.support import assert_same_rows, read_rows, collect_rows

VOWELS = set("aeiouy")
KNOWN_STEMS = """
    running:run databases:databas efficiently:effici quickly:quick generously:generous
    communication:communic consistency:consist conspirator:conspir consolatory:consolatori
    knackeries:knackeri kneeling:kneel knitting:knit knives:knive hopping:hop hoping:hope
    agreed:agre feed:feed ties:tie cries:cri gas:gas gaps:gap kiwis:kiwi caresses:caress
    skies:sky dying:die news:news innings:inning say:say cry:cri by:by luxuriated:luxuri
    relational:relat hopefulness:hope formalize:formal electrical:electr adoption:adopt
    replacement:replac controlling:control analogies:analog rate:rate cease:ceas youth:youth
"""


def tokenize_words(value):
    runs = itertools.groupby(
        value or "", lambda char: unicodedata.category(char)[0] in "LN"
    )
    return ["".join(chars).lower() for is_word, chars in runs if is_word]


def find_region_start(word, start):
    indices = range(start + 1, len(word))
    region_starts = (
        i + 1 for i in indices if word[i - 1] in VOWELS and word[i] not in VOWELS
    )
    return next(region_starts, len(word))


def ends_with_short_syllable(word):
    cv_pattern = "".join("v" if letter in VOWELS else "c" for letter in word)
    return cv_pattern == "vc" or (cv_pattern.endswith("cvc") and word[-1] not in "wxY")


def split_suffix(word, suffixes):
    suffix = max((s for s in suffixes if word.endswith(s)), key=len, default="")
    return word.removesuffix(suffix), suffix


def strip_plural_suffix(word):
    base, suffix = split_suffix(word, ["sses", "ied", "ies", "us", "ss", "s"])
    if suffix in ("ied", "ies"):
        return base + ("i" if len(base) > 1 else "ie")
    if suffix == "s" and VOWELS & set(base[:-1]):
        return base
    return base + "ss" if suffix == "sses" else word


def strip_tense_suffix(word, r1_start):
    base, suffix = split_suffix(word, ["eed", "eedly", "ed", "edly", "ing", "ingly"])
    if suffix.startswith("eed"):
        return base + "ee" if len(base) >= r1_start else word
    if not suffix or not VOWELS & set(base):
        return word
    if base[-2:] in ("at", "bl", "iz") or (
        len(base) == r1_start and ends_with_short_syllable(base)
    ):
        return base + "e"
    return base[:-1] if base[-2:] in [letter * 2 for letter in "bdfgmnprt"] else base


def stem_word(word):
    if (
        len(word) <= 2
        or word in stemming.INVARIANT_WORDS
        or word in stemming.IRREGULAR_STEMS
    ):
        return stemming.IRREGULAR_STEMS.get(word, word)
    marked = ""
    for letter in word:
        marked += (
            "Y" if letter == "y" and (not marked or marked[-1] in VOWELS) else letter
        )
    prefix_lengths = (
        len(prefix) for prefix in stemming.REGION_PREFIXES if word.startswith(prefix)
    )
    r1_start = next(prefix_lengths, find_region_start(marked, 0))
    r2_start = find_region_start(marked, r1_start)
    if (word := strip_plural_suffix(marked)) in stemming.INVARIANT_SINGULAR_WORDS:
        return word
    word = strip_tense_suffix(word, r1_start)
    if len(word) > 2 and word[-1] in "yY" and word[-2] not in VOWELS:
        word = word[:-1] + "i"
    suffix_maps = (
        stemming.STEP_2_SUFFIXES,
        stemming.STEP_3_SUFFIXES,
        stemming.STEP_4_SUFFIXES,
    )
    for suffix_map, region_start in zip(suffix_maps, (r1_start, r1_start, r2_start)):
        base, suffix = split_suffix(word, suffix_map)
        in_region = suffix and len(base) >= (
            r2_start if suffix == "ative" else region_start
        )
        if in_region and base[-1] in stemming.REQUIRED_PRECEDING_LETTERS.get(
            suffix, base
        ):
            word = base + suffix_map[suffix]
    has_removable_e = (
        word[-1] == "e"
        and len(word) > r1_start
        and not ends_with_short_syllable(word[:-1])
    )
    if has_removable_e or (word.endswith(("e", "ll")) and len(word) > r2_start):
        word = word[:-1]
    return word.replace("Y", "y")


def create_stems_df(spark, words):
    return stemming.with_stems(
        spark.createDataFrame([(word,) for word in words], ["word"]), "word"
    )


def test_known_stems(spark):
    expected = dict(pair.split(":") for pair in KNOWN_STEMS.split())
    assert_same_rows(create_stems_df(spark, expected), expected.items())


def test_stems_match_reference_for_random_suffix_combinations(spark):
    rng = random.Random(5)
    fragments = [*"aeiouyybcdlllnrsstwxé", *stemming.REGION_PREFIXES]
    suffixes = [
        *stemming.STEP_2_SUFFIXES,
        *stemming.STEP_3_SUFFIXES,
        *stemming.STEP_4_SUFFIXES,
    ]
    suffixes += "s s ies ied sses ed eed ing ing ly y e".split()
    words = {
        "".join(rng.choices(fragments, k=rng.randint(1, 5)))
        + "".join(rng.choices(suffixes, k=rng.randint(0, 2)))
        for _ in range(30_000)
    }
    assert_same_rows(
        create_stems_df(spark, words), [(word, stem_word(word)) for word in words]
    )


def test_english_stem_tokens_matches_reference(spark, data_dir):
    expected = [
        (product["product_id"], pos, word, stem_word(word))
        for product in read_rows(data_dir, "products")
        for pos, word in enumerate(tokenize_words(product["description"]))
        if word not in ENGLISH_STOP_WORDS
    ]
    assert_same_rows(english_stem_tokens(spark, data_dir), expected)


def skip_leading_markup(html):
    """Return ``html`` without its leading comment, raw-text element or tag."""
    if html.startswith("<!--"):
        return html[4:].partition("-->")[2]
    tag_name = re.match(r"<([^\s/>]*)", html, re.ASCII)[1].lower()
    if tag_name in ("script", "style"):
        closing_tag = re.search(
            rf"</{tag_name}([\s/>]|\Z)", html, re.IGNORECASE | re.ASCII
        )
        html = html[closing_tag.start() :] if closing_tag else ""
    return html.partition(">")[2]


def decode_entity(entity):
    if entity[2] or entity[3]:
        code = int(entity[2]) if entity[2] else int(entity[3], 16)
        return (
            chr(code)
            if 0 < code <= 0x10FFFF and not 0xD800 <= code <= 0xDFFF
            else entity[0]
        )
    return text.HTML_ENTITIES.get(entity[1], entity[0])


def extract_plain_text(html):
    chars = []
    while html:
        is_markup = (
            html[0] == "<" and len(html) > 1 and html[1] in string.ascii_letters + "/!"
        )
        chars.append(" " if is_markup else html[0])
        html = skip_leading_markup(html) if is_markup else html[1:]
    decoded = re.sub(
        r"&(?:([a-z]+)|#([0-9]+)|#[xX]([0-9a-fA-F]+));", decode_entity, "".join(chars)
    )
    return re.sub(r"\s+", " ", decoded, flags=re.ASCII).strip(" ")


def test_strip_html_pages_matches_reference(spark, data_dir):
    pages = read_rows(data_dir, "pages")
    texts = {
        page["page_id"]: page["html"] and extract_plain_text(page["html"])
        for page in pages
    }
    expected = [
        (page_id, value, len(tokenize_words(value))) for page_id, value in texts.items()
    ]
    assert_same_rows(strip_html_pages(spark, data_dir), expected)


def evaluate(spark, column_fn, value):
    df = spark.createDataFrame([(value,)], "value string")
    return collect_rows(df.select(column_fn(col("value"))))[0][0]


def test_long_inputs_are_not_truncated(spark):
    values = ", ".join(["'it''s'", "12.5"] * 50_000)
    statement = f"SELECT '{"''" * 50_000}' FROM t1 WHERE a IN ({values}) ORDER BY b"
    digest = evaluate(spark, text.statement_digest, statement)
    assert digest == "select ? from t1 where a in (?) order by b"
    assert (
        evaluate(spark, text.strip_html, f"<script>{'a<b ' * 200_000}</script>end")
        == "end"
    )


@pytest.mark.parametrize(
    ("glob", "key", "matches"),
    [
        ("a_*%", "a_\n%", True),
        ("a_*", "ab", False),
        ("*\\", "x\\", True),
        ("a", "A", False),
    ],
)
def test_glob_treats_only_asterisk_as_wildcard(spark, glob, key, matches):
    assert (
        evaluate(spark, lambda column: text.matches_glob(column, glob), key) is matches
    )


def test_trigrams_pad_each_word(spark):
    trigrams = evaluate(spark, text.trigrams, "Ab_𝒳")
    assert sorted(trigrams) == ["  a", "  𝒳", " ab", " 𝒳 ", "ab "]
