"""Packing tokenized documents into as few training sequences as possible, without splitting any that fit in one.

Spark computes a histogram of piece lengths, and `configurations` turns it into a plan whose size is independent
of the corpus size. Each piece is then assigned a slot in the plan from its position when sorted by length.
"""

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    crc32,
    expr,
    sort_array,
    struct,
    when,
    xxhash64,
)

from kinfold.llm.configurations import Configuration, choose_configurations
from kinfold.llm.corpus import read_documents
from kinfold.llm.tokens import tokenize_into_pieces
from kinfold.operators.ordering import with_position
from kinfold.workspace import materialize

SLOT_COLUMNS = ("length", "first_sequence", "first_offset", "per_sequence", "pieces")


def _build_slot_table(plan: Counter[Configuration]) -> pa.Table:
    """Map each (configuration, length) pair to a range of positions among the pieces sorted by length."""
    rows, first_sequence = [], 0
    for config, sequence_count in sorted(plan.items(), reverse=True):
        offset = 0
        for length, per_sequence in Counter(config).items():
            rows.append(
                (
                    length,
                    first_sequence,
                    offset,
                    per_sequence,
                    per_sequence * sequence_count,
                )
            )
            offset += length * per_sequence
        first_sequence += sequence_count
    columns = dict(
        zip(
            SLOT_COLUMNS,
            np.array(sorted(rows), np.int64).reshape(-1, len(SLOT_COLUMNS)).T,
        )
    )
    return pa.table(
        {
            **columns,
            "first_position": np.cumsum(columns["pieces"]) - columns["pieces"] + 1,
        }
    )


def pack_pieces(pieces: DataFrame, capacity: int = 1024) -> DataFrame:
    """Assign a `sequence_id` and `offset` to rows with `doc_id`, `piece` and a `length` between 1 and `capacity`.

    Sequences are numbered from 0, hold at most `capacity` tokens and have no gaps. Duplicate rows each get a slot.
    """
    materialized = materialize(pieces)
    counts = np.zeros(capacity + 1, np.int64)
    length_or_zero = when(col("length").between(1, capacity), col("length")).otherwise(
        0
    )
    for length, count in materialized.groupBy(length_or_zero).count().collect():
        counts[length] = count
    if counts[0]:
        raise ValueError(f"{counts[0]} pieces have no length from 1 to {capacity}")

    # Safe to broadcast: the number of configurations per length is bounded regardless of the piece count.
    slots = broadcast(
        pieces.sparkSession.createDataFrame(
            _build_slot_table(choose_configurations(counts))
        )
    )
    sort_keys = ["length", col("row.doc_id"), col("row.piece"), xxhash64("row")]
    ranked = with_position(
        materialized.select("length", struct("*").alias("row")), sort_keys
    )
    joined = ranked.join(slots, "length").withColumn(
        "rank", expr("position - first_position")
    )
    row = col("row").withField(
        "sequence_id", expr("first_sequence + rank DIV per_sequence")
    )
    row = row.withField("offset", expr("first_offset + rank % per_sequence * length"))
    return (
        joined.filter("rank >= 0 AND rank < pieces")
        .select(row.alias("row"))
        .select("row.*")
    )


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Return one row per `sequence_id` with its `ids`, plus its pieces' `offsets` and `doc_ids` for attention masks."""
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    return (
        packed_pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .selectExpr(
            "sequence_id",
            "aggregate(pieces.ids, X'', (joined, ids) -> joined || ids) AS ids",
            "pieces.offset AS offsets",
            "pieces.doc_id AS doc_ids",
        )
    )


def pack_documents(
    docs: DataFrame, capacity: int = 1024, tokenizer_path: str | None = None
) -> DataFrame:
    """Tokenize and pack documents into training sequences. See `assemble_sequences` for the output schema."""
    return assemble_sequences(
        pack_pieces(tokenize_into_pieces(docs, capacity, tokenizer_path), capacity)
    )


def packing_layout(
    docs: DataFrame, capacity: int = 1024, tokenizer_path: str | None = None
) -> DataFrame:
    """Return the `pack_documents` layout, replacing token ids with a CRC-32 to avoid storing or shuffling them.

    A null or empty text yields one piece of length 1. Duplicate rows are each packed.
    """
    pieces = tokenize_into_pieces(docs, capacity, tokenizer_path)
    return pack_pieces(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"), capacity
    )


def packing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into 1024-token sequences and report each piece's sequence id and offset."""
    return packing_layout(read_documents(spark, data_dir))
