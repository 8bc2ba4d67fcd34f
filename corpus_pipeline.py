"""Pipeline that turns raw documents into packed training sequences: filter, deduplicate, redact, mix and pack.

Each stage takes (spark, docs, sf_dir), where `sf_dir` is the corpus directory. All stages but the last preserve the
document schema. Each stage's output is materialized in the cluster's shared directory.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from kinfold.llm.corpus import read_documents
from kinfold.llm.mixing import mix_sources
from kinfold.llm.packing import packing_layout
from kinfold.llm.secret_scan import redact_secrets
from kinfold.llm.simhash import drop_near_duplicates
from kinfold.llm.toxicity import corpus_toxicity_model, drop_toxic
from kinfold.workspace import materialize


def filter_toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a classifier trained on the corpus labels."""
    return drop_toxic(docs, corpus_toxicity_model(spark, sf_dir))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each near-duplicate cluster (SimHash of 3-word shingles, Hamming distance <= 3)."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and recompute `n_chars`, which is null when the text is null."""
    return redact_secrets(docs).withColumn("n_chars", length("text").cast("long"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target share of words. Repeated documents keep their ID."""
    return mix_sources(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each chunk of each document copy a position in a 1024-token sequence."""
    return packing_layout(docs)


STAGES = [
    ("toxicity", filter_toxicity),
    ("simhash_near_dedup", deduplicate),
    ("secret_scan", mask_secrets),
    ("source_mixing", mix),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus and return the layout of the packed sequences."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
