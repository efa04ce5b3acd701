"""Pure-Python reference implementations, written for clarity and used to verify the Spark jobs."""

import re
import string
import unicodedata
from functools import cache
from statistics import mean, median_low

import regex

from tests.helpers import read_stored_rows

CONTROLS = "".join(map(chr, range(33)))
SPACES = r"[\t-\r ]+"


def _is_word_char(text, index):
    if not 0 <= index < len(text):
        return False
    if text[index] == "_":
        return True
    while index > 0 and unicodedata.category(text[index]) == "Mn":
        index -= 1
    return text[index].isalpha() or text[index].isdecimal()


def clean(text):
    text = re.sub(SPACES, " ", text.strip(" "))

    def remove_if_whole_word(match):
        is_partial_word = _is_word_char(text, match.start() - 1) or _is_word_char(
            text, match.end()
        )
        return match[0] if is_partial_word else ""

    return re.sub(
        r"isbn|copyright|all rights reserved|printed in the u\.s\.a",
        remove_if_whole_word,
        text,
    )


def word_count(text):
    parts = re.split(SPACES, text)
    while text and parts and not parts[-1]:
        parts.pop()
    return len(parts)


def books(lines):
    """Return each book's raw text, keyed by book id."""
    groups = [[]]
    for line in lines:
        if "isbn" in line:
            groups.append([])
        groups[-1].append(line)
    return {
        book_id: text
        for book_id, group in enumerate(groups)
        if (text := "\n".join(group))
    }


def statistics(texts):
    sentences = [
        re.split(SPACES, sentence) for text in texts for sentence in text.split(".")
    ]
    lengths = [len(words) for words in sentences]
    vocabulary = {word for words in sentences for word in words}
    mean_and_median = (
        (float(mean(lengths)), float(median_low(lengths))) if lengths else (None, None)
    )
    return len(texts), len(lengths), sum(lengths), len(vocabulary), *mean_and_median


def fragments(line):
    parts = line.split("isbn-13")
    while line and parts and not parts[-1]:
        parts.pop()
    return [part.strip(CONTROLS) for part in parts]


def sentences(text):
    matches = re.findall(r"(?s)[^\t-\r ].*?(?:[.!?](?=[\t-\r ])|\Z)", text or "")
    return [
        sentence.strip(CONTROLS) for sentence in matches if sentence.strip(CONTROLS)
    ]


def tokens(sentence):
    return regex.findall(r"[\pL\pN]+(?:['-][\pL\pN]+)*|[^\t-\r ]", sentence)


def one_edit_away(word):
    splits = [(word[:index], word[index:]) for index in range(len(word) + 1)]
    edits = {head + tail[1:] for head, tail in splits}
    edits |= {head + tail[:2][::-1] + tail[2:] for head, tail in splits}
    for letter in string.ascii_lowercase:
        edits |= {
            head + letter + tail[skip:] for head, tail in splits for skip in (0, 1)
        }
    return edits - {word}


class WordForms:
    """Maps a token to its spelling correction and the corrected token's lemma and stem."""

    def __init__(self, spelling_words, lemma_forms):
        freq_pairs = sorted(
            (freq or 0, word.lower())
            for word, freq in spelling_words
            if word is not None
        )
        self.frequencies = {word: freq for freq, word in freq_pairs}
        lemma_pairs = sorted(
            (lemma, form) for form, lemma in lemma_forms if None not in (form, lemma)
        )
        self.lemmas = {form.lower(): lemma for lemma, form in reversed(lemma_pairs)}

    def __call__(self, token):
        word = token.lower()
        if re.fullmatch("[a-z]{3,30}", word) and word not in self.frequencies:
            candidates = sorted(
                edit for edit in one_edit_away(word) if edit in self.frequencies
            )
            token = max(candidates, key=self.frequencies.get, default=token)
        return token, self.lemmas.get(token.lower(), token), stem(token)


def load_word_forms(data_dir):
    """Build a memoized ``WordForms`` from the lexicons in a corpus directory."""
    lexicons = (
        read_stored_rows(data_dir, name) for name in ("spelling_words", "lemma_forms")
    )
    return cache(WordForms(*lexicons))


def _consonant_vowel_pattern(word):
    """Encode each letter of the word as ``c`` (consonant) or ``v`` (vowel)."""
    pattern = ""
    for letter in word:
        pattern += (
            "v"
            if letter in "aeiou" or (letter == "y" and pattern.endswith("c"))
            else "c"
        )
    return pattern


def _measure(word):
    return _consonant_vowel_pattern(word).count("vc")


def _ends_with_cvc(word):
    return _consonant_vowel_pattern(word).endswith("cvc") and word[-1] not in "wxy"


def _apply_suffix_rules(word, rules, min_measure):
    """Apply the longest matching ``suffix:replacement`` rule if the stem meets its conditions."""
    matching_rules = [
        rule.split(":") for rule in rules.split() if word.endswith(rule.split(":")[0])
    ]
    suffix, replacement = max(
        matching_rules, key=lambda rule: len(rule[0]), default=("", "")
    )
    base = word.removesuffix(suffix)
    if _measure(base) < min_measure or (
        suffix == "ion" and not base.endswith(("s", "t"))
    ):
        return word
    return base + replacement


# The rules of steps 2, 3 and 4 in Porter's paper.
PORTER_RULES = (
    "ational:ate tional:tion enci:ence anci:ance izer:ize abli:able alli:al entli:ent eli:e "
    "ousli:ous ization:ize ation:ate ator:ate alism:al iveness:ive fulness:ful ousness:ous "
    "aliti:al iviti:ive biliti:ble",
    "icate:ic ative: alize:al iciti:ic ical:ic ful: ness:",
    "al: ance: ence: er: ic: able: ible: ant: ement: ment: ent: ion: ou: ism: ate: iti: ous: ive: ize:",
)


def stem(token):
    word = token.lower()
    if not re.fullmatch("[a-z]{3,}", word):
        return word
    word = _apply_suffix_rules(word, "sses:ss ies:i ss:ss s:", 0)
    base = re.sub("(ed|ing)$", "", word)
    if word.endswith("eed"):
        word = _apply_suffix_rules(word, "eed:ee", 1)
    elif base != word and "v" in _consonant_vowel_pattern(base):
        word = base
        if word.endswith(("at", "bl", "iz")):
            word += "e"
        elif (
            word[-2:] == word[-1] * 2
            and _consonant_vowel_pattern(word)[-1] == "c"
            and word[-1] not in "lsz"
        ):
            word = word[:-1]
        elif _measure(word) == 1 and _ends_with_cvc(word):
            word += "e"
    if word.endswith("y") and "v" in _consonant_vowel_pattern(word[:-1]):
        word = word[:-1] + "i"
    for rules, min_measure in zip(PORTER_RULES, (1, 1, 2)):
        word = _apply_suffix_rules(word, rules, min_measure)
    base = word.removesuffix("e")
    if _measure(base) > 1 or (_measure(base) == 1 and not _ends_with_cvc(base)):
        word = base
    return word[:-1] if word.endswith("ll") and _measure(word) > 1 else word
