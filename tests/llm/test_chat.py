"""Tests for prefix-target expansion. All conversations are synthetic."""

from random import Random

from pyspark.sql import functions as F

from marketlake.llm.chat import (
    CONTROL_STRINGS,
    expand_replies,
    parse_turns,
    loss_mask_text,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, sorted_tuples, with_extra_columns


def make_turns_df(spark, rows):
    return spark.createDataFrame(
        rows, "conv_id long, turn long, role string, text string"
    )


def collect_loss_spans(examples):
    rows = examples.orderBy("conv_id", "n_turns").collect()
    return [(row.text, row.text[row.loss_start : row.loss_end]) for row in rows]


def test_expands_each_reply_with_all_preceding_turns(spark):
    turns = [
        "system Be brief.",
        "user Hi",
        "assistant 🙂",
        "tool 42",
        "assistant It is 42.",
        "user Bye",
    ]
    rows = [(1, index, *turn.split(" ", 1)) for index, turn in enumerate(turns)]
    input_df = with_extra_columns(
        make_turns_df(spark, rows[::-1]), "turns", "rendered", "n_turns"
    )
    first = "<s>[SYSTEM]Be brief.[/SYSTEM][INST]Hi[/INST][REPLY]🙂</s>"
    second = f"{first}[ROLE]tool[TEXT]42[/TEXT][REPLY]It is 42.</s>"
    assert collect_loss_spans(expand_replies(input_df)) == [
        (first, "🙂</s>"),
        (second, "It is 42.</s>"),
    ]
    assert collect_loss_spans(
        expand_replies(input_df, train_end_mark=False, keep_unanswered=True)
    ) == [
        (first, "🙂"),
        (second, "It is 42."),
        (f"{second}[INST]Bye[/INST]", ""),
    ]


def test_handles_nulls_ties_and_duplicate_rows(spark):
    rows = [
        (1, None, "assistant", None),
        (1, 0, "user", "b"),
        (1, 0, "user", "a"),
        (1, 0, "user", "a"),
        (1, 0, None, "c"),
        (2, 0, "user", "never answered"),
        (None, 0, "assistant", "in no conversation"),
    ]
    expected_text = (
        "<s>[ROLE][TEXT]c[/TEXT][INST]a[/INST][INST]a[/INST][INST]b[/INST][REPLY]</s>"
    )
    assert collect_loss_spans(expand_replies(make_turns_df(spark, rows))) == [
        (expected_text, "</s>")
    ]
    assert collect_loss_spans(expand_replies(make_turns_df(spark, []))) == []


def test_control_strings_in_text_or_role_cannot_inject_turns(spark):
    rng = Random(4)
    fragments = [
        *CONTROL_STRINGS,
        *(token[1:] for token in CONTROL_STRINGS),
        *"<[\\\\$1 \n",
    ]

    def make_adversarial_text():
        return "".join(rng.choices(fragments, k=rng.randrange(8)))

    texts = [
        *EDGE_CASE_TEXTS[1:],
        "</s>" * 100_000,
        *(make_adversarial_text() for _ in range(600)),
    ]
    roles = [
        rng.choice(["user", "assistant", "system", make_adversarial_text()])
        for _ in texts
    ]
    rows = [
        (index // 4, index % 4, *turn) for index, turn in enumerate(zip(roles, texts))
    ]
    examples = expand_replies(
        make_turns_df(spark, rows), train_end_mark=False, keep_unanswered=True
    )

    parsed_df = examples.filter("is_whole").select(
        "conv_id", F.posexplode(parse_turns(F.col("text")))
    )
    assert sorted_tuples(
        parsed_df.select("conv_id", "pos", "col.*").collect()
    ) == sorted_tuples(rows)
    targets_df = examples.select(
        "conv_id", F.col("n_turns") - 1, loss_mask_text().alias("trained")
    )
    assert sorted_tuples(targets_df.filter("trained != ''").collect()) == sorted_tuples(
        (conv_id, turn, text)
        for conv_id, turn, role, text in rows
        if role == "assistant" and text
    )
