"""Chat perspective rendering tests. All chat turns are synthetic."""

from tillstar.llm import queries, tables
from tillstar.llm.perspectives import ChatTemplate, render_perspectives

SIMPLE_TEMPLATE = ChatTemplate("[", ":", "]", "$", "|")


def collect_rotations(spark, rows, **options) -> dict:
    turns = spark.createDataFrame(
        rows, "conv_id bigint, turn int, role string, text string"
    )
    turns = turns.selectExpr("*", "1 as part", "2 as speaker")
    rotations = render_perspectives(turns, **options).collect()
    assert len({row[:3] for row in rotations}) == len(rotations)
    return {row[:3]: row for row in rotations}


def trained(row) -> list[str]:
    return [row.text[start:end] for start, end in row.loss_spans]


def test_renders_each_participant_as_assistant(spark):
    turns = [("system", "Be brief."), ("ana", "Hi 😀"), ("bo", "a$|[b")]
    turns += [("cy", "Yo"), ("ana", "Bye")]
    rotations = collect_rotations(
        spark,
        [(1, i, *turn) for i, turn in enumerate(turns)][::-1],
        template=SIMPLE_TEMPLATE,
    )
    assert {key[2]: trained(row) for key, row in rotations.items()} == {
        "ana": ["Hi 😀$", "Bye$"],
        "bo": ["a$|[b$"],
        "cy": ["Yo$"],
    }
    assert rotations[1, 0, "cy"].text == (
        "[system]Be brief.$|[user:ana]Hi 😀$|[user:bo]a$|[b$|[assistant]Yo$|[user:ana]Bye$|"
    )
    assert rotations[1, 0, "cy"].messages[2:4] == [
        ("user", "bo", "a$|[b", False),
        ("assistant", None, "Yo", True),
    ]


def test_orders_nulls_ties_and_duplicates_deterministically(spark):
    rows = [
        *[(1, 0, "b", "x"), (1, None, "a", "last"), (1, 0, "a", None)],
        *[(1, 0, None, "?"), (1, 0, "b", "x")],
        (2, 0, "system", "alone"),
        (None, 0, "a", "long" * 250_000),
    ]
    rotations = collect_rotations(spark, rows, template=SIMPLE_TEMPLATE)
    assert set(rotations) == {(1, 0, "a"), (1, 0, "b"), (2, 0, None), (None, 0, "a")}
    assert rotations[1, 0, "a"].text == (
        "[user:unknown]?$|[assistant]$|[user:b]x$|[user:b]x$|[assistant]last$|"
    )
    assert trained(rotations[2, 0, None]) == []
    assert rotations[None, 0, "a"].loss_spans == [(11, 1_000_012)]
    assert collect_rotations(spark, []) == {}


def test_splits_long_conversation_without_dropping_turns(spark, either_limits):
    rows = [(1, 7 * i, "abc"[i % 3], f"t{i}") for i in range(101)] + [
        (2, 900, "a", "short")
    ]
    rotations = collect_rotations(
        spark, rows, template=SIMPLE_TEMPLATE, turns_per_part=10
    )
    assert max(len(row.messages) for row in rotations.values()) == 10
    for offset, speaker in enumerate("abc"):
        parts = [
            row for key, row in sorted(rotations.items()) if key[::2] == (1, speaker)
        ]
        assert sum(map(trained, parts), []) == [f"t{i}$" for i in range(offset, 101, 3)]
    assert trained(rotations[2, 0, "a"]) == ["short$"]


def test_later_part_includes_system_messages_and_prior_turns_with_loss_masked(spark):
    speakers = {0: "system", 300: "system", 1024: "cy"}
    rows = [(1, i, speakers.get(i, ["ana", "bo"][i % 2]), f"t{i}") for i in range(1026)]
    rotations = collect_rotations(spark, rows, template=SIMPLE_TEMPLATE)
    assert set(rotations) == {(1, 0, "ana"), (1, 0, "bo"), (1, 1, "cy"), (1, 1, "bo")}
    for speaker, target_text in [("cy", "t1024$"), ("bo", "t1025$")]:
        contents = [message.content for message in rotations[1, 1, speaker].messages]
        assert contents == [f"t{i}" for i in (0, 300, *range(768, 1026))]
        assert trained(rotations[1, 1, speaker]) == [target_text]


def test_query_loss_spans_cover_each_non_system_turn_once(spark, data_dirs):
    non_system_turns = (
        tables.conversations(spark, data_dirs["medium"])
        .filter("role <> 'system'")
        .collect()
    )
    rows = queries.chat_perspectives(spark, data_dirs["medium"]).collect()
    expected = sorted(f"{turn.text}<|im_end|>" for turn in non_system_turns)
    assert sorted(sum(map(trained, rows), [])) == expected
