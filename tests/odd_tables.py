"""Small test tables of edge-case rows. All posts, names and malformed lines are synthetic."""

import datetime
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

TEXTS = [
    None,
    "",
    "   ",
    "\u00a0\u3000",
    "null",
    "007",
    "\\N",
    "text",
    "I LOVE the new Café!!! #Food #food @Ann_1 @ann_1",
    'she said "awful", twice\\',
    "not bad\r\nat all\n",
    "\tstorage  quality report ",
    "dislike c++ for $5 at http://shop.example/a?b=1 www.x.example",
    "lol_meme x#no ##yes #a#b mail@host",
    "cats were running; glasses, ponies, hated",
    "ПОГОДА sad 😡 天気 élove",
    "zorvatel OUTAGE again, can't stand it",
    "a joke",
    "long sad story " * 150 + "with a happy ending",
]
BAD_DATES = [
    None,
    "",
    "unknown",
    "Thu Feb 30 10:00:00 UTC 2023",
    "Sat Apr 08 25:00:00 PDT 2023",
    "Sat Apr 08 14:05",
]
AUTHORS = ["bot", "bot", "bot", "ann", "Ann", " ann", "", None]
HEADER = "target,id,date,flag,user,text,filtered_text"
VALID_CSV_LINE = (
    '4,5000000001,Sat Apr 08 22:05:09 PDT 2023,none,ann,"so ""great"", really",so great'
)
FILES = {
    "plain.csv": [
        HEADER,
        VALID_CSV_LINE,
        VALID_CSV_LINE,
        "",
        HEADER,
        '0,2,,,,"open quote,x',
        "0,3,,,,too few",
        "0,4,,,,,,,",
    ],
    "windows.csv": [
        "\ufeff" + HEADER + "\r",
        '"0","-7","","","","sad \\",""\r',
        "n/a,8,,,,x,y\r",
        "0,9,,,,a,b\r\r",
    ],
    "numbers + more.csv": [
        HEADER.upper(),
        ",5.12E+09,,,,a,b",
        "3000000000,1,,,,a,b",
        "0, 1,,,,a,b",
        '0,1,,,,a"b,c',
    ],
    "headless.csv": [
        VALID_CSV_LINE,
        ",9223372036854775807,,,,,",
        ",9223372036854775808,,,,,",
    ],
    "only header.csv": [HEADER],
}
SENTENCES = [
    None,
    [],
    [None, (None, "X", "x"), ("", "X", "")],
    [
        ("The", "DET", "the"),
        ("", None, None),
        ("CATS", "NOUN", "Cat"),
        ("left", "VERB", "leave"),
    ],
    [("the", "DET", None), ("left", None, "left"), ("😡", "", "")],
    [("very", "ADV", "very")] * 2000,
]

_TEXT = pa.string()
_LONG = pa.int64()
_TIME = pa.timestamp("us", "UTC")
_POST_FIELDS = {"post_id": _LONG, "target": pa.int32()} | dict.fromkeys(
    ["date_text", "flag", "user_name", "text", "filtered_text"], _TEXT
)
_TOKEN_FIELDS = dict.fromkeys(["form", "pos", "lemma"], _TEXT)
SCHEMAS = {
    "posts": _POST_FIELDS,
    "post_feed": {"delivery_id": _LONG, "received_at": _TIME} | _POST_FIELDS,
    "post_lines": {
        "line_id": _LONG,
        "file_name": _TEXT,
        "line_no": pa.int32(),
        "line": _TEXT,
    },
    "labelled_posts": {"sample_id": _LONG}
    | dict.fromkeys(
        ["date_text", "lemmatized_text", "sentiment", "content_type"], _TEXT
    ),
    "score_requests": {"request_id": _LONG, "submitted_at": _TIME, "text": _TEXT},
    "tagged_sentences": {
        "sentence_id": _LONG,
        "tokens": pa.list_(pa.struct(_TOKEN_FIELDS)),
    },
    "lemma_forms": {"form": _TEXT, "lemma": _TEXT},
    "stop_words": {"word": _TEXT},
    "topic_keywords": {"topic": _TEXT, "keyword": _TEXT},
    "label_rules": {
        "rule_id": _LONG,
        "rule_set": _TEXT,
        "label": _TEXT,
        "keywords": pa.list_(_TEXT),
    },
    "documents": {
        "doc_id": _LONG,
        "text": _TEXT,
        "lang": _TEXT,
        "source": _TEXT,
        "n_chars": _LONG,
    },
}
START_TIME = datetime.datetime(2023, 3, 25, tzinfo=datetime.UTC)


def date_text(day_offset: int, hour: int = 12, zone: str = "UTC") -> str:
    """Return a post date string for ``day_offset`` days after ``START_TIME``."""
    return (START_TIME + datetime.timedelta(days=day_offset, hours=hour)).strftime(
        f"%a %b %d %H:%M:%S {zone} %Y"
    )


def to_arrow_table(name: str, rows: list[tuple]) -> pa.Table:
    """Convert rows to an Arrow table using the named table's schema."""
    return pa.Table.from_pylist(
        [dict(zip(SCHEMAS[name], row)) for row in rows], pa.schema(SCHEMAS[name])
    )


def write(output_dir: Path, empty: bool = False) -> str:
    """Write every table to ``output_dir`` as Parquet, with no rows if ``empty`` is set."""
    for name, rows in _generate_rows().items():
        pq.write_table(
            to_arrow_table(name, [] if empty else rows), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def _generate_rows() -> dict[str, list[tuple]]:
    choice = random.Random(7).choice

    def random_date_text() -> str | None:
        valid_date = date_text(
            choice([0, 1, 2, 9, 9, 9, 10, 12, 13, 16, 30]),
            choice([0, 12, 23]),
            choice(["UTC", "PDT"]),
        )
        return choice(
            [
                valid_date,
                valid_date,
                valid_date.lower().replace(" 0", " ", 1),
                choice(BAD_DATES),
            ]
        )

    def random_timestamp() -> datetime.datetime:
        return START_TIME + datetime.timedelta(hours=choice(range(0, 400, 6)))

    def random_post(ids: range) -> tuple:
        target = choice([0, 0, 4, 4, 2, -1, None])
        flag = choice(["none", None])
        return (
            5_000_000_000 + choice(ids),
            target,
            random_date_text(),
            flag,
            choice(AUTHORS),
            choice(TEXTS),
            choice(TEXTS),
        )

    posts = [random_post(range(150)) for _ in range(200)]
    hot_key_post = (
        5_000_000_007,
        4,
        date_text(9),
        "none",
        "bot",
        "great deal #sale @ann",
        "great deal",
    )
    sentiments = [
        "Positive",
        "Negative",
        "Neutral",
        "Positive",
        "Negative",
        "positive",
        "Neutral ",
        None,
    ]
    content_types = ["Personal", "personal", "Humor", "General", None]
    lines = [
        (name, line_no, line)
        for name, content in FILES.items()
        for line_no, line in enumerate(content, 1)
    ]
    return {
        "posts": posts + posts[:10] + [hot_key_post] * 100,
        "post_feed": [
            (i, random_timestamp(), *random_post(range(130, 170))) for i in range(120)
        ],
        "post_lines": [(line_id, *line) for line_id, line in enumerate(lines)],
        "labelled_posts": [
            (
                i,
                random_date_text(),
                choice(TEXTS),
                choice(sentiments),
                choice(content_types),
            )
            for i in range(150)
        ],
        "score_requests": [
            (i, random_timestamp(), text) for i, text in enumerate(TEXTS * 2)
        ],
        "tagged_sentences": list(enumerate(SENTENCES * 4)),
        "lemma_forms": [
            ("cats", "cat"),
            ("were", "be"),
            ("be", "exist"),
            ("hated", "hate"),
            ("can't", "cannot"),
        ],
        "stop_words": [("the",), ("THE",), ("A",), (" at",), ("can't",), ("",)],
        "topic_keywords": [
            ("food", "CAFÉ"),
            ("food", "#food"),
            ("food", "#food"),
            ("Food", "café"),
            ("coding", "c++"),
            ("coding", "s.d"),
            ("weather", "погода"),
            ("weather", "😡"),
            ("shopping", " deal "),
            ("shopping", "$5"),
            ("stories", "long sad story with a happy ending"),
            ("draft", ""),
            ("draft", None),
        ],
        "label_rules": [
            (3, "mood", "Down", ["SAD", None, ""]),
            (2, "mood", "Up", ["happy", "love"]),
            (9, "mood", "Up", ["!"]),
            (1, "code", "Code", ["c++", "[a-z]+"]),
            (4, "unused", "Never", None),
            (5, "unused", "Never", []),
        ],
        "documents": [
            (i, text, choice(["en", "", None]), "#a", choice([1, None]))
            for i, text in enumerate(TEXTS)
        ],
    }
