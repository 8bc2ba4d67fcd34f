"""Quality filtering with word-level heuristics, followed by per-language perplexity bounds."""

from collections import Counter
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    exp,
    expr,
    greatest,
    lit,
    log,
    octet_length,
    sqrt,
    struct,
)

from kinfold.llm.batches import map_texts, to_utf8
from kinfold.llm.corpus import read_documents, text_or_empty
from kinfold.llm.language_model import LanguageModel, train_language_model
from kinfold.operators.columns import derive_columns
from kinfold.operators.skew import join_small_side
from kinfold.workspace import materialize

SYMBOL_CHARS = b"#*$%&|<>"
TEXT_METRICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
# Per-byte perplexity is sensitive to unusual characters, and per-word perplexity to unusual words.
PERPLEXITY_UNITS = ("byte", "word")
# Relative width of the log-perplexity histogram bins. Binning makes quartiles deterministic and accurate to
# one bin, with at most a few thousand bins per language.
BIN_WIDTH = 0.001


@dataclass(frozen=True)
class QualityRules:
    """Thresholds that a document must meet to pass the quality filter.

    A document needs at least `min_words` words, with at most `max_repeat_percent` of them in windows of
    `repeat_window` words that repeat within it. Both of its perplexities must also be within the bounds for its
    language: boilerplate and filler fall below the lower bound, and gibberish exceeds the upper bound.

    The bounds are `below` and `above` interquartile ranges (IQRs) from the language's median log-perplexity, on a
    log scale, with the IQR floored at `least_range`. They widen for texts shorter than `steady_words` to allow for
    sampling variance. Languages with fewer than `min_documents` get no bounds, as their quartiles are unreliable.
    """

    min_words: int = 20
    repeat_window: int = 8
    max_repeat_percent: int = 30
    below: float = 2.5
    above: float = 2.5
    least_range: float = 0.015
    steady_words: int = 250
    min_documents: int = 8


def _count_repeated_words(words: list[bytes], width: int) -> int:
    windows = list(zip(*(words[offset:] for offset in range(width))))
    counts = Counter(windows)
    if len(counts) == len(windows):
        return 0
    starts = [start for start, window in enumerate(windows) if counts[window] > 1]
    return width + sum(
        min(next_start - start, width) for start, next_start in zip(starts, starts[1:])
    )


def _compute_metrics(text: bytes, repeat_window: int) -> tuple[int, ...]:
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    return (
        len(words),
        len(b"".join(words).decode(errors="replace")),
        len(text) - len(text.translate(None, SYMBOL_CHARS)),
        len(lines) - len(set(lines)),
        _count_repeated_words(words, repeat_window),
    )


def compute_text_metrics(text: Column, repeat_window: int = 8) -> Column:
    """Return a struct of `TEXT_METRICS`.

    The fields count words, code points in words, symbols, duplicate lines and words in repeated windows.
    """
    schema = f"struct<{', '.join(f'{name}: long' for name in TEXT_METRICS)}>"
    return map_texts(
        lambda texts: [_compute_metrics(doc, repeat_window) for doc in to_utf8(texts)],
        schema,
        text,
    )


def _perplexity_quartiles(scored: DataFrame, min_documents: int) -> DataFrame:
    """Compute the quartiles of log(log-perplexity) per `language` and unit, counting duplicates once."""
    distinct = scored.selectExpr(
        "language", *[f"{unit}_log_perplexity AS {unit}" for unit in PERPLEXITY_UNITS]
    ).distinct()
    bins = distinct.unpivot(
        "language", list(PERPLEXITY_UNITS), "unit", "value"
    ).groupBy(
        "language", "unit", (F.round(log("value") / BIN_WIDTH) * BIN_WIDTH).alias("bin")
    )
    window_spec = Window.partitionBy("language", "unit")
    histogram = bins.count().withColumns(
        {
            "documents": F.sum("count").over(window_spec),
            "so_far": F.sum("count").over(window_spec.orderBy("bin")),
        }
    )

    def aggregate_unit(unit: str) -> Column:
        exprs = [
            f"min(bin) FILTER (WHERE unit = '{unit}' AND 4 * so_far >= {n} * documents)"
            for n in (1, 2, 3)
        ]
        return array(*map(expr, exprs)).alias(f"{unit}_quartiles")

    return (
        histogram.filter(col("documents") >= min_documents)
        .groupBy("language")
        .agg(*map(aggregate_unit, PERPLEXITY_UNITS))
    )


def _perplexity_bounds(unit: str, rules: QualityRules) -> dict[str, Column]:
    q1, median, q3 = (col(f"{unit}_quartiles")[index] for index in range(3))
    variance_factor = greatest(rules.steady_words / (col("n_words") + 1), lit(1.0))
    scale = greatest(q3 - q1, lit(rules.least_range)) * sqrt(variance_factor)
    return {
        f"{unit}_lower": exp(median - rules.below * scale),
        f"{unit}_upper": exp(median + rules.above * scale),
    }


def assess_quality(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    model: LanguageModel | None = None,
) -> DataFrame:
    """Return each row's `doc_id`, text metrics, `base_failed` and `kept` flags, and log-perplexities with bounds.

    If no `model` is given, one is trained on all of `docs`. Bounds are inclusive and are computed from all documents
    that pass the heuristic rules. Null or empty texts fail the minimum word count, a null `lang` is treated as a
    separate language, and duplicate rows are each assessed.
    """
    model = model or train_language_model(docs)
    metrics = model.score(
        docs,
        "doc_id",
        struct("lang").alias("language"),
        octet_length(text_or_empty()).alias("n_bytes"),
        compute_text_metrics(text_or_empty(), rules.repeat_window).alias("measures"),
    )
    # The model also predicts the end of the text, which counts as one extra byte and one extra word.
    derived_exprs = {
        "base_failed": f"n_words < {rules.min_words} OR 100 * n_repeat_words > {rules.max_repeat_percent} * n_words",
        "byte_log_perplexity": "greatest(ln(perplexity), 1e-9)",
        "word_log_perplexity": "byte_log_perplexity * (n_bytes + 1) / (n_words + 1)",
    }
    scored = materialize(
        derive_columns(
            metrics.select("*", "measures.*").drop("measures"), **derived_exprs
        )
    )

    quartiles = materialize(
        _perplexity_quartiles(scored.filter("NOT base_failed"), rules.min_documents)
    )
    bounds = {
        name: bound
        for unit in PERPLEXITY_UNITS
        for name, bound in _perplexity_bounds(unit, rules).items()
    }
    in_bounds = " AND ".join(
        f"{unit}_log_perplexity BETWEEN {unit}_lower AND {unit}_upper"
        for unit in PERPLEXITY_UNITS
    )
    return (
        join_small_side(scored, quartiles, ["language"], "left")
        .withColumns(bounds)
        .select(
            "doc_id",
            *TEXT_METRICS,
            "base_failed",
            expr(f"NOT base_failed AND coalesce({in_bounds}, true) AS kept"),
            *[
                f"{unit}_{suffix}"
                for unit in PERPLEXITY_UNITS
                for suffix in ("log_perplexity", "lower", "upper")
            ],
        )
    )


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's metrics and whether it meets the heuristic rules and its language's perplexity bounds."""
    return assess_quality(read_documents(spark, data_dir))
