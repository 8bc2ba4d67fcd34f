import random
import re

import pytest

from kinfold.llm.licenses import (
    KEY_PHRASES,
    NOTICE_WORD_PATTERN,
    NOTICES,
    LicenseTemplate,
    find_licenses,
)
from tests.compare import rows
from tests.llm.texts import (
    sort_nulls_first,
    make_document_rows,
    make_edge_case_rows,
    generate_text,
)


def tokenize_notice(text: str | None) -> list[str]:
    return re.findall(NOTICE_WORD_PATTERN, (text or "").encode().lower().decode())


def test_finds_all_key_phrase_occurrences(documents):
    rng = random.Random(0)
    fragments = [
        "Under the",
        "the MIT",
        "MIT",
        "license",
        "CC-BY",
        "nc",
        "by",
        "apache\nLICENSE,",
        "version 2",
        "é",
        "20",
    ]
    random_texts = [" ".join(rng.choices(fragments, k=400)) for _ in range(30)]
    corpus = make_edge_case_rows() + make_document_rows(
        *random_texts, "cc by nc " * 500, "under the mit the mit license", "cc by ncé"
    )

    def find_matches(words: list[str]) -> list[tuple]:
        phrases = [(phrase.label, phrase.text.split()) for phrase in KEY_PHRASES]
        candidates = [
            (i, label, tokens) for i in range(len(words)) for label, tokens in phrases
        ]
        return [
            (i, i + len(tokens), label, 1.0, True)
            for i, label, tokens in candidates
            if words[i : i + len(tokens)] == tokens
        ]

    expected = [
        (doc_id, len(tokenize_notice(text)), find_matches(tokenize_notice(text)))
        for doc_id, text, *_ in corpus
    ]
    assert {match[2] for *_, matches in expected for match in matches} == {
        "mit",
        "apache-2",
        "cc-by-nc",
    }
    assert rows(find_licenses(documents(*corpus))) == sort_nulls_first(expected)


def test_distinguishes_similar_license_notices(documents):
    result = find_licenses(
        documents(
            *make_document_rows(
                *[generate_text(1, 7) + notice.text for notice in NOTICES]
            )
        ),
        NOTICES,
    )
    expected = [
        [(7, 7 + len(tokenize_notice(notice.text)), notice.label, 1.0, False)]
        for notice in NOTICES
    ]
    assert rows(result, "doc_id", "notices") == list(enumerate(expected))


def test_merges_adjacent_diagonals_and_verifies_word_order(documents):
    words = [f"w{i}" for i in range(30)]
    texts = {
        "inserted": words[:10] + ["x", "y"] + words[10:],
        "dropped": words[:10] + words[11:20] + words[21:],
        "twice": words + words,
        "half": words[:15],
        "torn apart": words[:15] + ["x"] * 40 + words[15:],
        "shuffled": [
            word
            for i in range(0, 30, 6)
            for word in words[i + 3 : i + 6] + words[i : i + 3]
        ],
    }
    result = find_licenses(
        documents(*make_document_rows(*map(" ".join, texts.values()))),
        [LicenseTemplate("w", " ".join(words))],
    )
    spans = [
        [(notice.start, notice.end, notice.score) for notice in notices]
        for _, notices in rows(result, "doc_id", "notices")
    ]
    assert spans == [
        [(0, 32, 30 / 32)],
        [(0, 28, 28 / 30)],
        [(0, 30, 1), (30, 60, 1)],
        [],
        [],
        [],
    ]


def test_rejects_template_shorter_than_ngram_size(documents):
    with pytest.raises(ValueError, match="at least 3 words"):
        find_licenses(documents(), [LicenseTemplate("mit", "MIT license")])
