"""Synthetic test documents."""

import random

from tests.helpers import create_df

SCHEMA = "doc_id long, text string"
# Syllables for three synthetic languages.
SYLLABLES = {
    "aa": "ka ki ku na ni mo to ra shi tsu".split(),
    "bb": "sch ein ung ber lich keit ver pf tz ü".split(),
    "cc": "ло ми ра ст ков на пре ть же ы".split(),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "ONE",
    " two\twords\n",
    "É é İ ß ǅ ΟΔΟΣ K",
    "é É İ ß ǅ ΟΔΟΣ k",
    "no\xa0break and\x85other\x1cseparators \x00 nul",
    "é combining 🌙🌙 日本語のテキスト ٣٤ ½",
    "It's <|endoftext|>don't<|ENDOFTEXT|> 'll 'S '' 12.5% a-b #*$%&|<>",
    "again " * 70,
    "same line\nsame line\n \n \nsame line\r\nsame line",
    "Released UNDER the MIT-License; cc_by_nc, CC BY-NC. apache license, version 2.0 under the mit",
    "license",
]


def generate_text(rng, num_words, lang="aa"):
    """Generate random text in a synthetic language, with a few sentences per line."""
    words = [
        "".join(rng.choices(SYLLABLES[lang], k=rng.choice([1, 1, 2, 3, 4])))
        for _ in range(num_words)
    ]
    return "".join(
        word + rng.choice([" "] * 20 + [". ", ".\n"]) for word in words
    ).strip()


def mutate_text(rng, text, num_edits):
    """Return the text with random word substitutions, insertions or deletions."""
    words = text.split(" ")
    for _ in range(num_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randrange(2)] = [
            f"new{rng.randrange(10**6)}"
        ] * rng.randrange(2)
    return " ".join(words)


def edge_case_corpus():
    """Return ``{doc_id: text}`` with edge-case texts and IDs, exact and near duplicates, and shared passages."""
    rng = random.Random(0)
    originals = [generate_text(rng, rng.randrange(20, 200)) for _ in range(12)]
    texts = [
        *EDGE_CASE_TEXTS,
        *originals,
        *originals[:3],
        originals[3].upper(),
        generate_text(rng, 3000),
    ]
    texts += [
        mutate_text(rng, text, num_edits)
        for text in originals[2:8]
        for num_edits in (1, 3, 9)
    ]
    texts += [
        f"{generate_text(rng, 30)} {originals[9]}  {generate_text(rng, 5)}\n{originals[9]}"
        for _ in range(3)
    ]
    ids = [-(2**63), 2**63 - 1, 0, *rng.sample(range(1, 2**40), len(texts) - 3)]
    rng.shuffle(ids)
    return dict(zip(ids, texts))


def create_documents_df(spark, texts):
    """Create a documents DataFrame, assigning sequential IDs unless ``texts`` is a ``{doc_id: text}`` dict."""
    return create_df(
        spark, SCHEMA, texts.items() if isinstance(texts, dict) else enumerate(texts)
    )
