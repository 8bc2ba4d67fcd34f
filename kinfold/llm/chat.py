"""Format conversations as training text with a loss mask, and parse them back, using only native Spark expressions."""

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_remove,
    call_function,
    coalesce,
    col,
    concat,
    expr,
    flatten,
    length,
    lit,
    regexp_replace,
    replace,
    size,
    split,
    struct,
    substring,
    substring_index,
    transform,
    try_element_at,
    when,
)

from kinfold.llm.corpus import text_or_empty

# Sentinel for null turn numbers, so that those rows sort last.
MAX_TURN = 2**63 - 1


@dataclass(frozen=True)
class ChatTemplate:
    """Template for a block of turns by one role: `start`, role, `body`, the texts separated by `joiner`, `end`.

    Roles and texts are escaped by doubling backslashes and inserting a backslash after the first character of each
    marker or `reserved` string. This prevents text from injecting a turn, and `unescape` restores the original.
    """

    start: str = "<|im_start|>"
    body: str = "<|im_sep|>"
    joiner: str = "<|im_more|>"
    end: str = "<|im_end|>"
    reserved: tuple[str, ...] = ("<s>", "</s>", "[INST]", "[/INST]", "<|endoftext|>")
    trained_roles: tuple[str, ...] = ("assistant",)

    def __post_init__(self):
        leading_chars = {token[:1] for token in self.controls} | {"\\"}
        for token in self.controls:
            prefix_matches = sum(other.startswith(token) for other in self.controls)
            if (
                len(token) < 2
                or token[0] == "\\"
                or leading_chars & set(token[1:])
                or prefix_matches > 1
            ):
                raise ValueError(
                    f"The control string {token!r} could not be told from another or from an escape"
                )

    @property
    def controls(self) -> tuple[str, ...]:
        """The control tokens, none of which can appear in escaped text."""
        return (self.start, self.body, self.joiner, self.end, *self.reserved)

    def escape(self, text: Column) -> Column:
        """The text with every control string broken up."""
        for token in ("\\", *self.controls):
            text = replace(text, lit(token), lit(f"{token[0]}\\{token[1:]}"))
        return text

    def unescape(self, text: Column) -> Column:
        """Reverse `escape`, restoring the original text."""
        return regexp_replace(text, r"(?s)\\(.)", "$1")


def _merge_adjacent_turns(turns: Column) -> Column:
    """Merge consecutive turns with the same role into blocks of `role` and `texts`. The turns must be sorted."""

    def add_turn(blocks: Column, turn: Column) -> Column:
        last_block = try_element_at(blocks, lit(-1))
        merged_block = last_block.withField(
            "texts", array_append(last_block.texts, turn.text)
        )
        with_merged_block = array_append(
            F.slice(blocks, 1, size(blocks) - 1), merged_block
        )
        with_new_block = array_append(
            blocks, struct(turn.role.alias("role"), array(turn.text).alias("texts"))
        )
        return when(last_block.role == turn.role, with_merged_block).otherwise(
            with_new_block
        )

    return aggregate(
        turns,
        array().cast("array<struct<role: string, texts: array<string>>>"),
        add_turn,
    )


def _render_parts(blocks: Column, template: ChatTemplate) -> Column:
    """Return one struct per turn with its `text`, the markup `before` and `after` it, and a `trained` flag."""

    def render_block(block: Column) -> Column:
        header = concat(lit(template.start), block.role, lit(template.body))
        return transform(
            block.texts,
            lambda text, index: struct(
                when(index == 0, header).otherwise(template.joiner).alias("before"),
                text.alias("text"),
                when(index == size(block.texts) - 1, template.end)
                .otherwise("")
                .alias("after"),
                block.role.isin(*template.trained_roles).alias("trained"),
            ),
        )

    return flatten(transform(blocks, render_block))


def _loss_spans(parts: Column) -> Column:
    def add_part(acc: Column, part: Column) -> Column:
        start = acc.position + length(part.before)
        end = start + length(part.text)
        with_new_span = array_append(
            acc.spans, struct(start.alias("start"), end.alias("end"))
        )
        spans = when(part.trained, with_new_span).otherwise(acc.spans)
        return struct(
            (end + length(part.after)).alias("position"), spans.alias("spans")
        )

    empty_spans = array().cast("array<struct<start: int, end: int>>")
    return aggregate(
        parts, struct(lit(0).alias("position"), empty_spans.alias("spans")), add_part
    ).spans


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_segment: int = 1024,
) -> DataFrame:
    """Convert rows of `conv_id`, `turn`, `role` and `text` into `formatted` text with the `loss_spans` to train on.

    Returns one row per `conv_id` and `segment`. A segment covers `turns_per_segment` turn numbers, so very long
    conversations are distributed across tasks. Concatenating the segments in order gives the full text, and segment 0
    is `complete` if it is the only one. Within a segment, consecutive turns with the same role share a block. Spans
    are end-exclusive code point offsets and cover only the escaped texts.

    A null role or text is treated as empty. Null turn numbers sort last, ties are broken by role and then text,
    and duplicate rows are kept as repeated turns. Rows with a null `conv_id` form a single conversation.
    """
    turn_num = coalesce(col("turn").cast("long"), lit(MAX_TURN))
    turn = struct(
        turn_num.alias("turn"),
        coalesce("role", lit("")).alias("role"),
        text_or_empty().alias("text"),
    )
    segment_id = call_function("div", turn_num, lit(turns_per_segment))
    segmented_turns = turns.select(
        "conv_id", turn.alias("turn"), segment_id.alias("own")
    )
    # Also emit turns from other segments to segment 0, so the same aggregation can compute its `complete` flag.
    exploded = segmented_turns.withColumn(
        "segment", expr("explode(array_distinct(array(own, 0L)))")
    )
    segments = exploded.groupBy("conv_id", "segment").agg(
        expr("sort_array(collect_list(if(own = segment, turn, NULL))) AS turns"),
        expr("bool_and(own = 0) AS complete"),
    )
    escaped = transform(
        "turns",
        lambda t: struct(
            template.escape(t.role).alias("role"), template.escape(t.text).alias("text")
        ),
    )
    return (
        segments.filter("size(turns) > 0")
        .withColumn("parts", _render_parts(_merge_adjacent_turns(escaped), template))
        .select(
            "conv_id",
            "segment",
            "complete",
            expr(
                "array_join(transform(parts, part -> concat(part.before, part.text, part.after)), '') AS formatted"
            ),
            _loss_spans(col("parts")).alias("loss_spans"),
        )
    )


def parse_turns(formatted: Column, template: ChatTemplate = ChatTemplate()) -> Column:
    """Parse formatted text into `role` and `text` structs, splitting merged blocks back into individual turns."""

    def parse_block(block: Column) -> Column:
        role = template.unescape(substring_index(block, template.body, 1))
        body = substring_index(
            substring_index(block, template.end, 1), template.body, -1
        )
        texts = split(body, re.escape(template.joiner))
        return transform(
            texts,
            lambda text: struct(
                role.alias("role"), template.unescape(text).alias("text")
            ),
        )

    blocks = array_remove(split(formatted, re.escape(template.start)), "")
    return flatten(transform(blocks, parse_block))


def extract_trained_text(
    formatted: Column, spans: Column, template: ChatTemplate = ChatTemplate()
) -> Column:
    """Concatenate and unescape the text covered by the loss spans."""
    span_texts = transform(
        spans, lambda span: substring(formatted, span.start + 1, span.end - span.start)
    )
    return template.unescape(array_join(span_texts, ""))


def conversation_digests(
    segments: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Parse formatted segments and compute audit counts and hashes of each conversation's turns and trained text.

    Complete segments are hashed before the shuffle. Partial SHA-256 hashes cannot be merged, so unlike formatting,
    this step collects the full text of a multi-segment conversation into one row.
    """
    parsed = segments.withColumn("turns", parse_turns(col("formatted"), template))
    transcripts = parsed.withColumns(
        {
            "transcript": expr(
                r"array_join(transform(turns, one -> concat(one.role, '\n', one.text, '\n')), '')"
            ),
            "trained": extract_trained_text(
                col("formatted"), col("loss_spans"), template
            ),
        }
    )

    def aggregate_sha256(column: str) -> Column:
        parts = f"sort_array(collect_list(if(complete, NULL, struct(segment, {column})))).{column}"
        return expr(
            f"coalesce(max(if(complete, sha2({column}, 256), NULL)), sha2(array_join({parts}, ''), 256))"
        )

    return transcripts.groupBy("conv_id").agg(
        F.sum(size("turns")).alias("n_turns"),
        aggregate_sha256("transcript").alias("turns_sha256"),
        F.sum(length("trained")).alias("loss_chars"),
        aggregate_sha256("trained").alias("loss_sha256"),
        F.sum(length("formatted")).alias("formatted_chars"),
    )
