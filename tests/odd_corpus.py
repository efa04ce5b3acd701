"""Generate a small corpus of edge-case rows. All data is synthetic and intentionally malformed."""

import random
from datetime import UTC, datetime, timedelta

import pyarrow.parquet as pq

from bindery.sources.tables import TABLE_SPECS, table_path
from tests.helpers import arrow_table

WORDS = (
    "the the the teh The cat cats cat caz car Cat good GOOD god bad bda not No never mice was ran "
    "hopping hoping ponies it's well-known a--b 3.14 1,000 . . . ! ? ?! ... , `` '' Émile straße "
    "e\u0301 月砂 Жук 🌙 \xa0 \x85 \u2028 \ufeff \x1a \x00 \x1a. x_y"
).split(" ")
BOILERPLATE_WORDS = (
    "isbn isbn-13 isbn-13isbn-13 ISBN eisbn isbn13 _isbn éisbn isbn\u0301 a\u0301isbn 𝐀isbn ²isbn "
    "copyright Copyright copyrighted (copyright) all rights reserved printed in the u.s.a u.s.a."
).split()
PHRASES = (
    "all rights reserved",
    "(all rights reserved)",
    "all rights reservedly",
    "printed in the u.s.a",
    "x.printed in the u.s.a.all rights reserved.",
)
WORD_SEPARATORS = [" "] * 8 + ["  ", "\t", " \x0b", "\x0c", ""]
HELD_OUT = [False, False, None, True]
LINE_PADDING = [""] * 6 + [" ", "\t", "\x1a"]


def generate_line(rng):
    """Generate a line of up to eight words with random separators; it is often empty or blank."""
    words = (
        rng.choice(BOILERPLATE_WORDS if rng.random() < 0.07 else WORDS)
        for _ in range(rng.randrange(9))
    )
    text = "".join(word + rng.choice(WORD_SEPARATORS) for word in words).strip(" ")
    return rng.choice(LINE_PADDING) + text + rng.choice(LINE_PADDING)


def generate_lines(rng, min_lines):
    """Generate at least ``min_lines`` lines, including multi-line boilerplate and blank lines."""
    lines = []
    while len(lines) < min_lines:
        if rng.random() < 0.2:
            separators = [" ", "\n", "\n", " \n\t", "\n\n", "\n \n\n\n\n\n\n"]
            boilerplate = "".join(
                rng.choice(separators) + word for word in rng.choice(PHRASES).split()
            )
            lines += boilerplate.lstrip("\n").split("\n")
        else:
            lines.append(generate_line(rng))
    return lines


def assign_line_keys(rng, lines):
    """Return shuffled ``(file_id, line_no, line)`` rows with random file sizes and gaps in both keys."""
    file_id, line_no, rows = -2, -4, []
    for line in lines:
        if rng.random() < 0.04:
            file_id = file_id + rng.choice([1, 2**33])
            line_no = rng.choice([-4, 0, 2**40])
        line_no += rng.choice([1, 1, 1, 1, 2, 50])
        rows.append((file_id, line_no, line))
    return rng.sample(rows, len(rows))


def _generate_texts(rng, count):
    texts = [
        rng.choice(["\n", "\r\n", "\r"]).join(generate_lines(rng, rng.randrange(30)))
        for _ in range(count)
    ]
    return [
        *texts,
        texts[0],
        None,
        "",
        " ",
        "\n",
        "\x1a",
        "isbn",
        "\ufeff",
        "\ufeff\ufeffa\r\n\r",
        "a.\n",
    ]


def _generate_feed(rng):
    start = datetime(2025, 3, 1, tzinfo=UTC)
    messages = []
    for delivery_id in range(2**32, 2**32 + 250):
        sent_at = start + timedelta(minutes=30 * rng.randrange(12))
        delay = timedelta(
            hours=rng.choice([-1, 0, 1, 70]), microseconds=rng.choice([0, 1])
        )
        values = (
            rng.choice([1, 2, 2**35]),
            rng.randrange(40),
            generate_line(rng),
            sent_at,
        )
        values = (None if rng.random() < 0.07 else value for value in values)
        messages.append((delivery_id, *values, sent_at + delay))
    blank_files = [(1, 7, 1, "", None, start), (2, 8, 1, " ", None, start)]
    return messages + rng.choices(messages, k=40) + blank_files


def _generate_tagged_sentences(rng):
    tags = {
        "the": "DT",
        "cat": "NN",
        "cats": "NNS",
        "ran": "VBD",
        "good": "JJ",
        ".": ".",
        "''": "''",
    }
    tagged_tokens = [
        *tags.items(),
        ("Cat", "NNP"),
        (None, "NN"),
        ("was", None),
        ("", "NN"),
        None,
    ]
    sentences = [rng.choices(tagged_tokens, k=rng.randrange(8)) for _ in range(150)] + [
        None
    ]
    return [
        (sentence_id, tokens, rng.choice(HELD_OUT))
        for sentence_id, tokens in enumerate(sentences)
    ]


def generate_tables():
    """Generate deterministic rows for every table, keyed by table name."""
    rng = random.Random(7)
    long_book = [
        (2**50, line_no, "isbn" if line_no == 0 else "word " * 12)
        for line_no in range(450)
    ]
    long_texts = ["a " * 4998 + "a\n", "a " * 4999 + "a", " a" * 4999]
    labels = ["positive"] * 4 + ["negative"] * 4 + ["mixed", "", "Positive", None]
    rated_passages = [
        (passage_id, text, rng.choice(labels), rng.choice(HELD_OUT))
        for passage_id, text in enumerate(_generate_texts(rng, 50))
    ]
    documents = [
        (*row, rng.choice(["en", "EN", None]))
        for row in enumerate(_generate_texts(rng, 10))
    ]
    books = _generate_texts(rng, 30) + long_texts
    return {
        "corpus_lines": assign_line_keys(rng, generate_lines(rng, 700)) + long_book,
        "added_lines": assign_line_keys(
            rng, ["\ufeffgoes on", *generate_lines(rng, 150)]
        ),
        "text_files": list(enumerate(_generate_texts(rng, 12), -3)),
        "book_texts": [(2**31 * index, text) for index, text in enumerate(books, -2)],
        "documents": [*documents, (99, None, "only null texts")],
        "line_feed": _generate_feed(rng),
        "rated_passages": rated_passages + rated_passages[:9],
        "tagged_sentences": _generate_tagged_sentences(rng),
        "spelling_words": [
            ("the", 100),
            ("The", 3),
            ("cat", 10),
            ("car", 10),
            ("cat", None),
            ("good", 8),
            ("bad", None),
            ("hoping", 2),
            ("no", 5),
            ("it's", 90),
            ("ran", 1),
            ("ran", 1),
            (None, 7),
        ],
        "lemma_forms": [
            ("was", "be"),
            ("Mice", "mouse"),
            ("mice", "Mouse"),
            ("cats", "cat"),
            ("cat", "feline"),
            ("car", "feline"),
            ("feline", "cats"),
            ("ran", None),
            (None, "run"),
            ("was", "be"),
        ],
        "polarity_words": [
            ("good", 2),
            ("Good", 3),
            ("bad", -3),
            ("not", -1),
            ("cat", 0),
            ("!", 1),
            ("émile", -2),
            ("mice", None),
            (None, 4),
            ("bad", -3),
        ],
        "stop_words": [("the",), ("THE",), ("Not",), (None,)],
    }


def write_folder(output_dir, rows_by_table):
    """Write every corpus table as Parquet; tables missing from ``rows_by_table`` are written empty."""
    for name, spec in TABLE_SPECS.items():
        pq.write_table(
            arrow_table(spec.schema, rows_by_table.get(name, [])),
            table_path(output_dir, name),
        )
    return str(output_dir)
