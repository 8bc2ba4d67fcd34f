"""Helpers for building small test corpora. All text is synthetic."""

import hashlib
import random
import re

SYLLABLES = "ta re on in ble sh ou ment é ñ lo ki zu".split()
DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string"
# Names that the operators use for their intermediate columns.
CONFLICTING_COLUMNS = "key doc row size rank position count score hash words weight copies _salt _pieces _id".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two WORDS",
    "\x00\x1c no\N{NO-BREAK SPACE}break \x85 \N{LINE SEPARATOR} İ \N{KELVIN SIGN} ÀÉ 😀 日本語",
    "echo " * 300,
    "x" * 70_000,
]


def generate_text(seed: int, num_words: int) -> str:
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    ]
    return "".join(word + rng.choice([*" " * 12, ", ", ".\n"]) for word in words)


def split(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def make_document_rows(*texts: str | None) -> list[tuple]:
    return [(doc_id, text, "en", "web") for doc_id, text in enumerate(texts)]


def make_edge_case_rows() -> list[tuple]:
    """Return edge-case and regular rows, including a very long text, a duplicate row, a duplicate ID and nulls in every column."""
    rows = make_document_rows(
        *EDGE_CASE_TEXTS,
        generate_text(1, 20_000),
        *[generate_text(seed, 25 * seed) for seed in range(2, 16)],
    )
    return [
        *rows,
        rows[-1],
        (rows[-2][0], generate_text(50, 60), None, "book"),
        (None, generate_text(51, 70), "fr", None),
    ]


def sort_nulls_first(rows) -> list[tuple]:
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )
