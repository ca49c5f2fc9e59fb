"""Example-based and property-based tests for column functions."""

import datetime
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.ml.feature import HashingTF
from pyspark.ml.linalg import Vectors
from pyspark.sql.functions import col, concat_ws, get, lit, transform, unix_seconds

from moodtide.functions import arrays, csv_fields, dates, keywords, labels, text
from moodtide.functions.hashing import hash_words_to_buckets
from moodtide.functions.lexicon import CONTENT_TYPE_RULES, SENTIMENT_RULES, KeywordRules
from tests.helpers import evaluate

HYPOTHESIS_SETTINGS = settings(
    max_examples=20, deadline=None, derandomize=True, database=None
)
TRICKY_TEXT = st.text("abAB é𝐚😀_'.*+?^$[](){}|\\-&#\n", max_size=8)
POST_FRAGMENTS = [*"aZ9éΣİ½𝐚😀_'@#. \n\u00a0", " ", "http://", "WWW."]


def assert_function_outputs(spark, function, cases):
    assert dict(zip(cases, evaluate(spark, function, list(cases)))) == cases


def test_default_lexicons_are_complete():
    keywords_by_label = {**SENTIMENT_RULES.keywords, **CONTENT_TYPE_RULES.keywords}
    sizes = {label: len(set(words)) for label, words in keywords_by_label.items()}
    assert list(sizes.items()) == [
        ("Positive", 26),
        ("Negative", 21),
        ("Informational", 19),
        ("Promotional", 19),
        ("Personal", 16),
        ("Humor", 17),
    ]


LABEL_CASES = {
    None: ("Neutral General", "Neutral General"),
    "": ("Neutral General", "Neutral General"),
    "LOVE and hate": ("Positive General", "Positive General"),
    "dislike": ("Positive Personal", "Negative General"),
    "quality": ("Positive Personal", "Neutral General"),
    "storage": ("Negative General", "Neutral General"),
    "not bad": ("Negative General", "Negative General"),
    "whatever": ("Negative Informational", "Neutral General"),
    "meme": ("Neutral Personal", "Neutral Humor"),
    "free news": ("Neutral Informational", "Neutral Informational"),
    "so_sad's": ("Negative General", "Negative General"),
    "ésad 𝐚sad sad9": ("Negative General", "Neutral General"),
    "😀lol😀": ("Neutral Humor", "Neutral Humor"),
}


@pytest.mark.parametrize("whole_words", [False, True])
def test_classifiers_return_first_matching_label(spark, whole_words):
    def concat_labels(value):
        return concat_ws(
            " ",
            keywords.classify_sentiment(value, whole_words),
            keywords.classify_content_type(value, whole_words),
        )

    assert_function_outputs(
        spark,
        concat_labels,
        {value: expected[whole_words] for value, expected in LABEL_CASES.items()},
    )


def test_custom_rules_support_phrases_and_empty_keyword_lists(spark):
    rules = KeywordRules(
        {"Unused": [], "Fine": ["Not Bad"], "Poor": ["bad"]}, default="Other"
    )
    assert_function_outputs(
        spark,
        lambda value: keywords.apply_keyword_rules(value, rules),
        {"not bad": "Fine", "bad": "Poor", "": "Other"},
    )


@HYPOTHESIS_SETTINGS
@given(
    texts=st.lists(TRICKY_TEXT, min_size=1),
    words=st.lists(TRICKY_TEXT, max_size=4),
    whole_words=st.booleans(),
)
def test_contains_any_matches_python_reference(spark, texts, words, whole_words):
    def contains_word(value, word):
        starts = [
            start
            for start in range(len(value))
            if word and value.startswith(word, start)
        ]
        adjacent_chars = [
            (value[:start][-1:], value[start + len(word) :][:1]) for start in starts
        ]
        return any(
            not (whole_words and (before.isalnum() or after.isalnum()))
            for before, after in adjacent_chars
        )

    texts = texts + [value + word + value for value in texts for word in words]
    expected = [
        any(contains_word(value.lower(), word.lower()) for word in words)
        for value in texts
    ]
    assert (
        evaluate(
            spark, lambda value: keywords.contains_any(value, words, whole_words), texts
        )
        == expected
    )


def test_matching_keywords_preserves_spelling_and_order(spark):
    cases = {
        "$5 for C++ and c++": ["c++", "$5"],
        "cafe": [],
        "CAFÉ": ["Café"],
        None: [],
    }
    assert_function_outputs(
        spark,
        lambda value: keywords.matching_keywords(
            value, ["Café", "c++", "$5", "c++", ""]
        ),
        cases,
    )


def test_clean_text_removes_urls_before_mentions_and_is_idempotent(spark):
    cases = {
        None: None,
        "?!": "",
        " It's  Café-TIME &amp; ": "it's café time amp",
        "seeHTTP://x.example/a\u00a0next www.y.example": "see next",
        "@ann_1é @bobhttps://x.example/z @ 5": "é 5",
        "!" * 50_000 + "end": "end",
    }
    assert_function_outputs(spark, text.clean_text, cases)
    assert_function_outputs(
        spark, lambda value: text.clean_text(text.clean_text(value)), cases
    )


@HYPOTHESIS_SETTINGS
@given(
    texts=st.lists(
        st.lists(st.sampled_from(POST_FRAGMENTS), max_size=10).map("".join), min_size=30
    )
)
def test_cleaning_and_tokenization_match_python_reference(spark, texts):
    def reference_clean_text(value):
        value = re.sub(
            r"@[a-z0-9_]*", " ", re.sub(r"(https?://|www\.)\S*", " ", value.lower())
        )
        return " ".join(
            "".join(
                char if char.isalnum() or char == "'" else " " for char in value
            ).split()
        )

    def reference_tokenize(value):
        return "".join(
            char if char.isalnum() or char == "'" else f" {char} "
            for char in value.lower()
        ).split()

    assert evaluate(spark, text.clean_text, texts) == [
        reference_clean_text(value) for value in texts
    ]
    assert evaluate(spark, text.tokens, texts) == [
        reference_tokenize(value) for value in texts
    ]


def test_extracts_tokens_words_terms_hashtags_and_mentions(spark):
    value = "Don't\u00a0STOP_2…😀!"
    assert_function_outputs(
        spark,
        text.tokens,
        {value: ["don't", "stop", "_", "2", "…", "😀", "!"], " \u3000": [], None: None},
    )
    assert_function_outputs(spark, text.words, {value: ["don't", "stop", "2"]})
    assert_function_outputs(spark, text.terms, {value: ["don", "t", "stop", "2"]})
    assert_function_outputs(
        spark, text.hashtags, {"#Ab #ab x#no 𝐚#no ##é_1#no #": ["ab", "é_1"]}
    )
    assert_function_outputs(
        spark, text.mentions, {"@Ann @ann a@b_1.c @é @": ["ann", "b_1"]}
    )


def test_blank_checks_handle_unicode_whitespace(spark):
    assert_function_outputs(
        spark,
        text.is_blank,
        {None: False, "": True, "\t\u00a0\u3000\u0085": True, " . ": False},
    )
    assert_function_outputs(
        spark, text.has_text, {None: False, "\u00a0": False, "x": True}
    )


def test_strip_suffix_requires_three_character_stem(spark):
    cases = {
        "ponies": "pony",
        "ties": "tie",
        "glasses": "glass",
        "glass": None,
        "its": None,
        "sing": None,
    }
    assert_function_outputs(
        spark,
        text.strip_suffix,
        cases | {"passes": "passe", "walkings": "walking", "hated": "hat"},
    )


def test_parses_dates_to_utc_timestamps(spark):
    def to_epoch_seconds(*parts):
        return datetime.datetime(*parts, tzinfo=datetime.UTC).timestamp()

    cases = {
        "Sat Apr 08 22:05:09 PDT 2023": to_epoch_seconds(2023, 4, 9, 5, 5, 9),
        "SAT apr 8 22:05:09 gmt 2023": to_epoch_seconds(2023, 4, 8, 22, 5, 9),
        "Thu Feb 29 19:00:00 EST 2024": to_epoch_seconds(2024, 3, 1),
        "Sun Nov 05 01:30:00 PST 2023": to_epoch_seconds(2023, 11, 5, 9, 30),
    }
    assert_function_outputs(
        spark, lambda value: unix_seconds(dates.parse_post_timestamp(value)), cases
    )
    assert_function_outputs(
        spark,
        dates.post_day,
        {"Wed Dec 31 23:59:59 UTC 1969": datetime.date(1969, 12, 31)},
    )


@HYPOTHESIS_SETTINGS
@given(
    times=st.lists(
        st.datetimes(datetime.datetime(1000, 1, 1), datetime.datetime(9000, 1, 1)),
        min_size=20,
    ),
    zone=st.sampled_from(
        [("GMT", 0), ("EDT", -4), ("EST", -5), ("PDT", -7), ("PST", -8)]
    ),
)
def test_post_day_matches_python_datetime(spark, times, zone):
    zone_name, offset_hours = zone
    date_strings = [
        time.strftime(f"%a %b %d %H:%M:%S {zone_name} %Y") for time in times
    ]
    expected_days = [
        (time - datetime.timedelta(hours=offset_hours)).date() for time in times
    ]
    assert evaluate(spark, dates.post_day, date_strings) == expected_days


def test_invalid_dates_return_null(spark):
    # Synthetic, deliberately malformed dates.
    invalid_dates = [
        None,
        "",
        "Wed Feb 29 10:00:00 UTC 2023",
        "Sat Apr 00 10:00:00 UTC 2023",
        "Sat Apr 08 24:00:00 UTC 2023",
        "Sat Apr 08 10:00:60 UTC 2023",
        "Sat Apr 08 10:00:00 XYZ 2023",
        "Sat Apr  8 10:00:00 UTC 2023",
        "Sat Apr 08 10:00:00 UTC 2023\n",
        "Sat Apr ٠٨ 10:00:00 UTC 2023",
        "Xyz Apr 08 10:00:00 UTC 2023",
        "04/08/2023 00:06",
    ]
    assert_function_outputs(spark, dates.post_day, dict.fromkeys(invalid_dates))


def test_encodes_and_decodes_labels(spark):
    assert_function_outputs(
        spark,
        labels.encode_label,
        {"Negative": 0, "Neutral": 1, "Positive": 2, "positive": 3, None: 3},
    )
    assert_function_outputs(
        spark,
        labels.encode_binary_label,
        {"Negative": 0, "Positive": 1, "positive": 0, None: 0},
    )
    decoded = evaluate(spark, labels.decode_label, [0.0, 1.0, 2.0, 3.0, None], "double")
    assert decoded == ["Negative", "Neutral", "Positive", "Unknown", "Unknown"]


def test_pad_sequence_keeps_last_elements_and_rounds_toward_zero(spark):
    values = [[1.9, -1.9], [1, 2, 3, 4, 5], [], None]
    padded = evaluate(
        spark, lambda value: arrays.pad_sequence(value, 3), values, "array<double>"
    )
    assert padded == [[1, -1, 0], [3, 4, 5], [0, 0, 0], None]


def test_converts_sparse_and_dense_vectors_to_arrays(spark):
    vectors = spark.createDataFrame(
        [(Vectors.sparse(3, {2: 5.0}),), (Vectors.dense(1.0, 0.0, 2.0),)], ["vector"]
    )
    rows = vectors.select(
        arrays.to_dense_array(col("vector")), arrays.vector_entries(col("vector"))
    ).collect()
    assert [tuple(row) for row in rows] == [
        ([0, 0, 5], [(2, 5)]),
        ([1, 0, 2], [(0, 1), (1, 0), (2, 2)]),
    ]


def test_word_buckets_match_mllib_hashing_tf(spark):
    words = ["love", "bad", "great", "", "a", "ab", "naïve", "天気", "😀", "x" * 101]
    expected = [HashingTF(numFeatures=10_000).indexOf(word) for word in words]
    assert expected[:3] == [6240, 7956, 750]
    buckets = evaluate(
        spark,
        lambda value: hash_words_to_buckets(value, 10_000),
        [words, [], None],
        "array<string>",
    )
    assert buckets == [expected, [], None]


def test_splits_only_well_formed_csv_lines(spark):
    def parse_fields(line):
        return transform(csv_fields.split_fields(line, 3), csv_fields.unquote)

    escaped_quotes = '""' * 20_000
    cases = {
        'a\\, b ,"c,""d"""': ["a\\", " b ", 'c,"d"'],
        ',"",': [None, None, None],
        f'"{escaped_quotes}",b,c': ['"' * 20_000, "b", "c"],
    }
    assert_function_outputs(
        spark,
        parse_fields,
        cases | dict.fromkeys(["", "a,b", "a,b,c,", 'a,"b,c', 'a,b"b,c', 'a,"b"b,c']),
    )


def test_infers_narrowest_field_type(spark):
    def infer_type_name(value):
        return get(
            lit(list(csv_fields.FIELD_TYPES)), csv_fields.infer_type_index(value)
        )

    cases = {
        "-2147483648": "int",
        "007": "int",
        "2147483648": "bigint",
        "9" * 19: "double",
        "5.12E+09": "double",
    }
    assert_function_outputs(
        spark,
        infer_type_name,
        cases
        | dict.fromkeys(["+1", " 1", "1.", ".5", "NaN", "１"], "string")
        | {None: None},
    )


def test_parses_timezone_abbreviations_and_numeric_offsets(spark):
    offset_minutes = {
        "CEST": 120,
        "jst": 540,
        "ACDT": 630,
        "GMT+05:30": 330,
        "utc-00:45": -45,
        "-0330": -210,
        "+1400": 840,
    }
    unsupported_zones = ["XYZ", "IST", "GMT+", "+530", "+0560", "+2400", "EST+01:00"]
    date_strings = [
        f"Thu Jan {day} 00:00:00 {zone} 1970"
        for day in ("1", "01")
        for zone in (*offset_minutes, *unsupported_zones)
    ]
    expected = [-60 * minutes for minutes in offset_minutes.values()] + [None] * len(
        unsupported_zones
    )
    assert (
        evaluate(
            spark,
            lambda value: unix_seconds(dates.parse_post_timestamp(value)),
            date_strings,
        )
        == expected * 2
    )
