import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from kinfold.llm.toxicity import (
    CharacterNgrams,
    _log_count_ratios,
    drop_toxic,
    score_toxicity,
    toxicity_report,
    train_toxicity_model,
)
from tests.compare import rows
from tests.llm.texts import make_document_rows, make_edge_case_rows, generate_text

EXAMPLES_SCHEMA = "text string, label int"
# Insults made up for the tests.
INSULTS = ["grumpwad", "dweezak"]


def make_toxic_text(seed: int, insult: str) -> str:
    return f"{generate_text(seed, 30)}{insult} {generate_text(-seed, 30)}"


def test_features_are_distinct_character_ngrams():
    text = " naïve naïve 😀 "
    assert len(CharacterNgrams().of("NAÏVE\n naïve 😀")) == len(
        {text[i : i + size] for size in (3, 4, 5) for i in range(len(text) - size + 1)}
    )
    assert len(CharacterNgrams().of("")) == 0


def test_log_count_ratios_reflect_per_class_feature_frequency(frame):
    unigrams = CharacterNgrams(1, 1)
    ratios = dict(
        zip(
            *_log_count_ratios(
                frame(EXAMPLES_SCHEMA, ("aac", 1), ("bc", 0)), unigrams, 10
            )
        )
    )
    actual = [
        ratios[np.setdiff1d(unigrams.of(letter), unigrams.of(""))[0]]
        for letter in "abc"
    ]
    assert actual == pytest.approx([np.log(3), -np.log(3), 0])


def test_classifies_unseen_texts_and_retains_edge_case_rows(frame, documents):
    clean = [(generate_text(seed, 60), 0) for seed in range(100, 300)]
    toxic = [(make_toxic_text(seed, INSULTS[seed % 2]), 1) for seed in range(300, 340)]
    model = train_toxicity_model(
        frame(
            EXAMPLES_SCHEMA,
            *clean,
            *toxic,
            (None, 0),
            (generate_text(2, 50), None),
            (generate_text(3, 75), 7),
        )
    )
    docs = documents(
        *make_edge_case_rows(),
        *make_document_rows(
            make_toxic_text(1, "GRUMPWAD!"), make_toxic_text(2, "dweezaks")
        ),
    )
    assert rows(drop_toxic(docs, model)) == rows(documents(*make_edge_case_rows()))
    scores = dict(score_toxicity(docs, model).select("text", "score").collect())
    assert scores[None] == scores[""] and all(
        0 <= score <= 1 for score in scores.values()
    )


@pytest.mark.parametrize(
    ("labels", "score"), [([], 0.25), ([0, 0], 0.125), ([1, 1], 0.625)]
)
def test_falls_back_to_prior_when_a_class_is_missing(frame, documents, labels, score):
    model = train_toxicity_model(
        frame(
            EXAMPLES_SCHEMA,
            *[(generate_text(i, 9), label) for i, label in enumerate(labels)],
        )
    )
    assert (
        rows(
            score_toxicity(documents(*make_document_rows("any", None)), model), "score"
        )
        == [(pytest.approx(score),)] * 2
    )


def test_held_out_labels_are_excluded_from_training(spark, tmp_path):
    held_out_mask = [zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id in range(60)]
    texts = [
        make_toxic_text(doc_id, INSULTS[0] * is_held_out)
        for doc_id, is_held_out in enumerate(held_out_mask)
    ]
    pq.write_table(
        pa.table({"doc_id": range(60), "text": texts}), tmp_path / "documents.parquet"
    )
    pq.write_table(
        pa.table({"doc_id": range(60), "toxic": list(map(int, held_out_mask))}),
        tmp_path / "labels.parquet",
    )
    report = toxicity_report(spark, str(tmp_path))
    assert rows(report, "doc_id", "held_out", "predicted") == [
        (*pair, 0) for pair in enumerate(held_out_mask)
    ]


def test_held_out_accuracy_on_sample_data(spark, sample_dir):
    labels = spark.read.parquet(f"{sample_dir(0.1)}/labels.parquet")
    scored = (
        toxicity_report(spark, sample_dir(0.1))
        .filter("held_out")
        .join(labels, "doc_id")
        .collect()
    )
    clean_scores, toxic_scores = (
        np.array([row.score for row in scored if row.toxic == label])
        for label in (0, 1)
    )
    assert (toxic_scores[:, None] > clean_scores).mean() > 0.95
    assert (toxic_scores >= 0.5).mean() > 0.75 and (clean_scores >= 0.5).mean() < 0.02
