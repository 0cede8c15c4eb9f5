"""Tests for chat normalization and templating. All chat turns are synthetic."""

import json
import re
from random import Random

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import with_conflicting_columns
from tests.support import assert_same_rows, executed_plan, create_df
from tillroll.llm.chat_layouts import TURNS_TYPE, Fields, canonical_turns
from tillroll.llm.chat_template import ChatTemplate

EXCHANGE = [("user", "q"), ("assistant", "a")]
RECORDS = [
    ({"completion": "a", "prompt": "q", "meta": {"tags": [1]}}, "prompt", EXCHANGE),
    ({"prompt": "q", "response": "a", "messages": None}, "prompt", EXCHANGE),
    ({"instruction": "q", "input": "", "output": "a"}, "instruction", EXCHANGE),
    ({"instruction": "q", "input": "x"}, "instruction", [("user", "q\n\nx")]),
    (
        {"system": "s", "question": "q", "answer": "a"},
        "question",
        [("system", "s"), *EXCHANGE],
    ),
    (
        {
            "conversations": [
                {"from": "human", "value": "q"},
                {"from": "gpt", "value": "a"},
            ]
        },
        "speakers",
        EXCHANGE,
    ),
    (
        {
            "messages": [
                {"role": "tool", "content": [{"text": "x"}, {"text": "y"}]},
                {"content": 7},
            ]
        },
        "messages",
        [("tool", "x\ny"), ("", "7")],
    ),
    ({"messages": [{"role": "user", "content": None}]}, "messages", [("user", "")]),
    (
        {"contents": [{"role": "model", "parts": [{"text": "a"}]}]},
        "parts",
        EXCHANGE[1:],
    ),
    ({"prompt": "long " * 200_000}, "prompt", [("user", "long " * 200_000)]),
    ({"prompt": "q", "answer": "a"}, None, None),
    ({"dialog": [{"says": "q"}]}, None, None),
]


def turns_to_tuples(turns):
    return turns and [tuple(turn) for turn in turns]


def test_detects_layout_from_schema_fingerprint(spark):
    texts = [
        *(json.dumps(record) for record, _, _ in RECORDS),
        None,
        "",
        "{broken",
        "[]",
    ]
    records_df = create_df(
        spark, "conv_id long, record string", [(None, text) for text in texts]
    )
    normalized_df = canonical_turns(
        with_conflicting_columns(records_df).withColumn("layout", F.lit(0))
    )
    rows = normalized_df.collect()
    expected = [(layout, turns) for _, layout, turns in RECORDS] + [(None, None)] * 4
    assert [(row.layout, turns_to_tuples(row.turns)) for row in rows] == expected
    assert rows[0].field_paths == ["completion", "meta.tags[]", "prompt"]
    assert rows[len(RECORDS) - 1].field_paths == ["dialog[].says"]
    assert canonical_turns(records_df.limit(0)).isEmpty()


def test_oversized_record_is_not_treated_as_malformed(spark):
    def build_oversized_record(suffix):
        text = F.concat(
            F.lit('{"prompt": "'), F.expr("repeat('q', int(id))"), F.lit(suffix)
        )
        return spark.range(2**27, 2**27 + 1).select(
            F.lit(1).alias("conv_id"), text.alias("record")
        )

    with pytest.raises(Exception, match="too large to read"):
        canonical_turns(build_oversized_record('"}')).collect()
    assert canonical_turns(build_oversized_record("")).first().turns is None


def test_nested_columns_and_custom_layouts_need_no_python_udf_or_shuffle(spark):
    nested_expr = "struct(struct(id AS ask) AS qa) AS record"
    records_df = spark.range(2).selectExpr("id AS conv_id", nested_expr)
    chats_df = canonical_turns(records_df, {"own": [Fields("user", ["qa.ask"])]})
    texts_df = chats_df.select(ChatTemplate().render(chats_df.turns).text)
    assert [text for (text,) in texts_df.collect()] == [
        "<|user|>\n0</s>\n",
        "<|user|>\n1</s>\n",
    ]
    assert not re.search("Python|Arrow|Pandas|Exchange", executed_plan(texts_df))


@pytest.mark.parametrize(
    "template", [ChatTemplate(), ChatTemplate("[TURN]", "[SAYS]", "[DONE]")]
)
def test_turns_round_trip_and_loss_mask_covers_only_assistant_text(spark, template):
    rng = Random(6)
    fragments = [
        *template.controls,
        template.turn_end,
        *"\\<>|/s$\n🙂é\ufeff\0",
        "$1",
        "assistant",
    ]

    def generate_adversarial_text():
        return "".join(rng.choices(fragments, k=rng.randrange(6)))

    roles = ["user", "assistant", "assistant", None]
    chats = [
        [
            (
                rng.choice([*roles, generate_adversarial_text()]),
                generate_adversarial_text() or None,
            )
            for _ in range(i % 6)
        ]
        for i in range(300)
    ]
    chats.append([("assistant", "many")] * 3000)
    chats_df = create_df(
        spark, f"turns {TURNS_TYPE}", [(turns,) for turns in [*chats, None]]
    )
    rendered_df = chats_df.select(template.render(chats_df.turns).alias("chat")).select(
        "chat.*"
    )
    masked_col = template.masked_text(rendered_df.text, rendered_df.loss_mask)
    *rows, null_row = rendered_df.select(
        "*", template.parse(rendered_df.text), masked_col
    ).collect()

    assert tuple(null_row) == (None,) * 4
    for turns, (text, mask, parsed, masked_text) in zip(chats, rows, strict=True):
        answers = [content or "" for role, content in turns if role == "assistant"]
        assert turns_to_tuples(parsed) == [
            (role or "", content or "") for role, content in turns
        ]
        assert [
            re.sub(r"(?s)\\(.)", r"\1", text[start : start + length])
            for start, length in mask
        ] == answers
        assert masked_text == "".join(answers)
        assert text.count(template.turn_end) == len(turns) and "[INST]" not in text


def test_loss_mask_is_correct_for_any_turn_count(spark):
    # Synthetic turns: each contains its turn number, and odd turns have the assistant role.
    sizes = [1, 2, 3, 4, 7, 8, 9, 50_000]
    template = ChatTemplate()
    turn_expr = "struct(if(n % 2 = 1, 'assistant', 'user') AS role, string(n) AS text)"
    chats_df = create_df(spark, "size int", [(size,) for size in sizes]).select(
        "size",
        template.render(
            F.expr(f"transform(sequence(1, size), n -> {turn_expr})")
        ).alias("chat"),
    )
    masked_df = chats_df.select(
        "size", template.masked_text(chats_df.chat.text, chats_df.chat.loss_mask)
    )
    assert_same_rows(
        masked_df, [(size, "".join(map(str, range(1, size + 1, 2)))) for size in sizes]
    )
