"""Synthetic text generators and helpers for tests."""

import hashlib
import re
import string

DOCUMENTS_SCHEMA = "doc_id bigint, text string, lang string, source string"
LOWER_ASCII = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def make_random_text(rng, n_words):
    return " ".join(
        "".join(rng.choices(string.ascii_lowercase, k=rng.randint(2, 8)))
        for _ in range(n_words)
    )


def replace_random_words(rng, text, n_edits):
    """Return the text with ``n_edits`` randomly chosen words replaced."""
    words = text.split(" ")
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = make_random_text(rng, 1)
    return " ".join(words)


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def digest(content):
    return hashlib.sha256(
        content.encode() if isinstance(content, str) else content
    ).hexdigest()
