"""Invariants shared by all corpus operators."""

import re

import pytest

from kinfold.llm.chat import conversation_digests, format_conversations
from kinfold.llm.corpus import read_table
from kinfold.llm.licenses import find_licenses, license_report
from kinfold.llm.mixing import mix_report, mix_sources
from kinfold.llm.packing import pack_documents
from kinfold.llm.quality import assess_quality, quality_report
from kinfold.llm.simhash import near_duplicate_groups, near_duplicate_report
from kinfold.llm.substrings import remove_repeated_passages, repeated_passage_report
from kinfold.llm.syncmers import fingerprint_documents
from kinfold.llm.toxicity import drop_toxic, train_toxicity_model
from tests.compare import recorded_plans, rows

ALL_PAIRS = "CartesianProduct|NestedLoopJoin"
PYTHON = "Python|Pandas|Arrow"


def classify(docs):
    return drop_toxic(docs, train_toxicity_model(docs.selectExpr("text", "1 AS label")))


def fingerprint_report(spark, data_dir):
    return fingerprint_documents(read_table(spark, data_dir, "documents"))


@pytest.mark.parametrize(
    "operator",
    [
        assess_quality,
        classify,
        find_licenses,
        fingerprint_documents,
        mix_sources,
        near_duplicate_groups,
        pack_documents,
        remove_repeated_passages,
    ],
)
def test_empty_input_returns_empty_result(documents, operator):
    assert operator(documents()).collect() == []


@pytest.mark.parametrize(
    ("report", "native"),
    [
        (fingerprint_report, True),
        (license_report, True),
        (mix_report, True),
        (near_duplicate_report, False),
        (quality_report, False),
        (repeated_passage_report, False),
    ],
)
def test_report_covers_all_documents_without_cross_join(
    spark, sample_dir, report, native
):
    with recorded_plans() as plans:
        result = report(spark, sample_dir(0.001))
        result.write.format("noop").mode("append").save()
    assert not re.search(
        f"{ALL_PAIRS}|{PYTHON}" if native else ALL_PAIRS, "".join(plans)
    )
    assert rows(result, "doc_id") == rows(
        read_table(spark, sample_dir(0.001), "documents"), "doc_id"
    )


def test_chat_formatting_uses_no_python_udfs(spark, sample_dir):
    with recorded_plans() as plans:
        segments = format_conversations(
            read_table(spark, sample_dir(0.001), "conversations")
        )
        conversation_digests(segments).write.format("noop").mode("append").save()
    assert plans and not re.search(PYTHON, "".join(plans))
