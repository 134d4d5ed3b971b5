"""Chat formatting by prefix-target expansion: one training example per assistant turn.

Each example contains all turns up to that reply, and only the reply contributes to the loss:

    <s>[SYSTEM]Be brief.[/SYSTEM][INST]Hello[/INST][REPLY]Hi</s>

Other roles are rendered as `[ROLE]tool[TEXT]42[/TEXT]`. Control strings inside a text or role are
escaped by inserting a backslash after their first character, even if backslashes are already
there. This prevents turn injection and keeps escaping reversible. The implementation uses only
built-in Spark expressions and a single shuffle.
"""

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.llm.batches import quoted_column, sanitized_text

ASSISTANT = "assistant"
BEGIN = "<s>"
# Opening and closing delimiters for each known role, then the three delimiters for other roles.
ROLE_DELIMITERS = {
    "system": ("[SYSTEM]", "[/SYSTEM]"),
    "user": ("[INST]", "[/INST]"),
    ASSISTANT: ("[REPLY]", "</s>"),
}
ROLE = "[ROLE]"
TEXT = "[TEXT]"
END_TEXT = "[/TEXT]"
CONTROL_STRINGS = (
    BEGIN,
    *(token for pair in ROLE_DELIMITERS.values() for token in pair),
    ROLE,
    TEXT,
    END_TEXT,
)

_CONTROL_SUFFIX_PATTERN = r"(\\*+(?:{}))".format(
    "|".join(re.escape(token[1:]) for token in CONTROL_STRINGS)
)
_OPENING_DELIMITER_PATTERN = "|".join(
    map(re.escape, [ROLE, *(prefix for prefix, _ in ROLE_DELIMITERS.values())])
)


def expand_replies(
    turns: DataFrame,
    train_end_mark: bool = True,
    keep_unanswered: bool = False,
    conv_id: str = "conv_id",
    turn: str = "turn",
    role: str = "role",
    text: str = "text",
) -> DataFrame:
    """Expand conversations into one training example per assistant reply.

    Returns `conv_id`, `n_turns`, `is_whole`, `text`, `loss_start` and `loss_end`. The loss mask is
    the zero-based code point range [`loss_start`, `loss_end`). It covers the reply, plus its
    closing delimiter if `train_end_mark` is set. `is_whole` flags examples that contain all turns.
    With `keep_unanswered`, a conversation that does not end in a reply also produces such an
    example, with an empty mask, so that no turn is dropped.

    Null texts and roles are treated as empty. Turns are sorted by number with nulls last, then by
    role and text; duplicates are kept. Rows with a null `conv_id` are dropped. Nothing is
    truncated, so a conversation must fit in a single value, as its last example must anyway.
    Other columns are ignored. Empty input produces empty output.
    """
    turn_struct = F.struct(
        quoted_column(turns, turn).isNull().alias("unnumbered"),
        quoted_column(turns, turn).alias("turn"),
        sanitized_text(turns, role).alias("role"),
        sanitized_text(turns, text).alias("text"),
    )
    conversations = (
        turns.select(
            quoted_column(turns, conv_id).alias("conv_id"), turn_struct.alias("spoken")
        )
        .filter(F.col("conv_id").isNotNull())
        .groupBy("conv_id")
        .agg(F.sort_array(F.collect_list("spoken")).alias("turns"))
        .select(
            "conv_id",
            "turns.role",
            F.transform("turns", _render_turn).alias("rendered"),
        )
    )
    is_reply = F.col("speaker") == ASSISTANT
    n_turns = F.col("place") + 1
    examples = (
        conversations.select("*", F.posexplode("role").alias("place", "speaker"))
        .withColumn("is_whole", n_turns == F.size("rendered"))
        .filter(is_reply | (F.col("is_whole") & keep_unanswered))
        .withColumn(
            "text", F.concat_ws("", F.lit(BEGIN), F.slice("rendered", 1, n_turns))
        )
        .withColumn("end", F.length("text"))
    )
    prefix, suffix = ROLE_DELIMITERS[ASSISTANT]
    reply_length = F.when(
        is_reply, F.length(F.get("rendered", "place")) - len(prefix)
    ).otherwise(0)
    excluded_suffix_length = F.when(
        is_reply, 0 if train_end_mark else len(suffix)
    ).otherwise(0)
    return examples.select(
        "conv_id",
        n_turns.alias("n_turns"),
        "is_whole",
        "text",
        (F.col("end") - reply_length).alias("loss_start"),
        (F.col("end") - excluded_suffix_length).alias("loss_end"),
    )


def escape(text: Column) -> Column:
    """Escape all control strings in `text`."""
    return F.regexp_replace(text, rf"([<\[]){_CONTROL_SUFFIX_PATTERN}", r"$1\\$2")


def unescape(text: Column) -> Column:
    """Reverse `escape` to restore the original text."""
    return F.regexp_replace(text, rf"([<\[])\\{_CONTROL_SUFFIX_PATTERN}", "$1$2")


def loss_mask_text() -> Column:
    """Return the unescaped text covered by the loss mask of an `expand_replies` row."""
    start = F.col("loss_start")
    end = F.col("loss_end")
    return unescape(F.substring("text", start + 1, end - start))


def parse_turns(formatted: Column) -> Column:
    """Parse a formatted example into an array of structs with `role` and `text` fields."""
    parts = F.split(formatted, f"(?={_OPENING_DELIMITER_PATTERN})")
    return F.transform(F.filter(parts, lambda part: part != BEGIN), _parse_turn)


def _render_turn(turn: Column) -> Column:
    prefix = F.concat(F.lit(ROLE), escape(turn["role"]), F.lit(TEXT))
    suffix = F.lit(END_TEXT)
    for role, delimiters in ROLE_DELIMITERS.items():
        prefix = F.when(turn["role"] == role, delimiters[0]).otherwise(prefix)
        suffix = F.when(turn["role"] == role, delimiters[1]).otherwise(suffix)
    return F.concat(prefix, escape(turn["text"]), suffix)


def _parse_turn(part: Column) -> Column:
    def extract(prefix: str, suffix: str) -> Column:
        return unescape(
            F.substring_index(F.substring_index(part, prefix, -1), suffix, 1)
        )

    turn = F.struct(
        extract(ROLE, TEXT).alias("role"), extract(TEXT, END_TEXT).alias("text")
    )
    for role, delimiters in ROLE_DELIMITERS.items():
        known_role_turn = F.struct(
            F.lit(role).alias("role"), extract(*delimiters).alias("text")
        )
        turn = F.when(part.startswith(delimiters[0]), known_role_turn).otherwise(turn)
    return turn
