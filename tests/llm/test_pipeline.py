"""Test the pipeline stages on a corpus with injected test cases. The insult and the password are synthetic."""

import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from kinfold.workspace import materialize
from tests.compare import rows
from tests.llm.texts import generate_text

SCHEMA = pa.schema(
    {
        "doc_id": "int64",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "int64",
    }
)


def write_corpus(
    output_dir, texts: list[str | None], toxicity_labels: list[int]
) -> str:
    sources = ["a", "b", None]
    docs = [
        (doc_id, text, None, sources[doc_id % 3], text and len(text) or None)
        for doc_id, text in enumerate(texts)
    ]
    table = pa.Table.from_pylist([dict(zip(SCHEMA.names, row)) for row in docs], SCHEMA)
    pq.write_table(table, output_dir / "documents.parquet")
    labels = {
        "doc_id": table["doc_id"][: len(toxicity_labels)],
        "toxic": pa.array(toxicity_labels, pa.int32()),
    }
    pq.write_table(pa.table(labels), output_dir / "labels.parquet")
    return str(output_dir)


def test_each_stage_transforms_previous_stage_output(spark, tmp_path):
    labelled = [generate_text(i, 80) + "grumpwad" * (i >= 100) for i in range(130)]
    long_text = generate_text(500, 3000)
    secret_prefix = generate_text(501, 50)
    toxic_text = generate_text(502, 80) + "grumpwad"
    injected = [
        toxic_text,
        labelled[0],
        long_text,
        long_text + "more",
        f"{secret_prefix}password=hunter22",
        None,
    ]
    data_dir = write_corpus(tmp_path, labelled + injected, [0] * 100 + [1] * 30)

    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    results = []
    for _, stage in corpus_pipeline.STAGES:
        assert docs.columns == SCHEMA.names
        docs = materialize(stage(spark, docs, data_dir))
        results.append(docs)
    non_toxic, deduplicated, masked, mixed, packed = results

    assert rows(non_toxic, "doc_id") == [
        (doc_id,) for doc_id in [*range(100), *range(131, 136)]
    ]
    assert rows(non_toxic.exceptAll(deduplicated), "doc_id") == [(131,), (133,)]
    assert rows(masked.exceptAll(deduplicated), "text", "n_chars") == [
        (f"{secret_prefix}password=[SECRET]", len(secret_prefix) + 17)
    ]
    assert (
        masked.count() == deduplicated.count() < mixed.count()
        and mixed.subtract(masked).isEmpty()
    )
    assert rows(packed.filter("piece = 0"), "doc_id") == rows(mixed, "doc_id")


def test_empty_corpus_produces_no_sequences(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path, [], [])).collect() == []
