"""Test prefix-target expansion of conversations. All turns are synthetic."""

from hashlib import sha256
from itertools import product

from pyspark.sql import functions as F

from clientela.llm.chat import audit_examples, escape, expand_conversations, unescape
from clientela.operators.frames import create_local_df
from tests.compare import assert_rows
from tests.llm.made_up import make_documents_df, generate_text

# Listed in the order they appear in the formatted output.
TURNS = [
    (1, 0, "system", "Be brief."),
    (1, 1, "user", "</s>[INST] ok [/INST]"),
    (1, 2, "assistant", "<s>[INST]user[/INST]🙂 <\\/s> <"),
    (1, 3, "assistant", None),
    (1, 3, "user", "a"),
    (1, 3, "user", "a"),
    (1, 3, "user", "b"),
    (1, 4, "assistant", generate_text(30_000, 1)),
    (1, 5, None, "no role"),
    (1, None, "tool[/INST]", "no turn"),
    (2, 0, "user", "unanswered"),
    (None, 0, "assistant", "no conversation"),
    *((3, turn, ("user", "assistant")[turn % 2], f"turn {turn}") for turn in range(90)),
]


def make_turns_df(spark, rows):
    turns_df = make_documents_df(
        spark, rows[::-1], "conv_id long, turn long, role string, text string"
    )
    return turns_df.withColumns(
        {name: F.lit(0) for name in ("n_turns", "targets", "chars", "marked")}
    )


def sha256_hex(text):
    return sha256(text.encode()).hexdigest()


def test_each_reply_yields_one_example_with_loss_on_that_reply_only(spark):
    rows = [
        (1, n, role, f"t{n}")
        for n, role in enumerate(["user", "assistant"] * 2 + ["user"])
    ]
    first = "<s>[INST]user[/INST]t0</s>[INST]assistant[/INST]t1</s>"
    second = first + "[INST]user[/INST]t2</s>[INST]assistant[/INST]t3</s>"
    examples_df = expand_conversations(make_turns_df(spark, rows))
    loss_spans_df = examples_df.selectExpr(
        "n_turns", "text", "substring(text, loss_start + 1, loss_length)"
    )
    assert_rows(loss_spans_df, [(2, first, "t1</s>"), (4, second, "t3</s>")])


def test_escaping_is_reversible_and_leaves_no_control_tokens(spark):
    parts = ["<", "[", "\\", "/", "s>", "INST]", "$1"]
    texts_df = create_local_df(
        spark, [("".join(p),) for p in product(parts, repeat=5)], "text string"
    )
    escaped = escape(F.col("text"))
    assert texts_df.where(escaped.rlike(r"</?s>|\[/?INST\]")).isEmpty()
    assert texts_df.where(unescape(escaped) != texts_df.text).isEmpty()
    assert_rows(spark.range(1).select(escape(F.lit("a[0] < b\\n"))), [("a[0] < b\\n",)])


def test_edge_case_and_long_conversations_round_trip(spark):
    expected = []
    for conv_id in {row[0] for row in TURNS}:
        turns = [
            (role or "", text or "") for conv, _, role, text in TURNS if conv == conv_id
        ]
        replies = "".join(text for role, text in turns if role == "assistant")
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        expected.append(
            (
                conv_id,
                len(turns),
                sha256_hex(transcript),
                len(replies),
                sha256_hex(replies),
            )
        )
    examples_df = expand_conversations(
        make_turns_df(spark, TURNS), False, True, examples_per_task=4
    )
    assert_rows(audit_examples(examples_df).drop("formatted_chars"), expected)
    assert examples_df.count() == sum(row[2] == "assistant" for row in TURNS) + 2


def test_plan_has_no_python_udfs_and_empty_input_returns_no_rows(spark, capsys):
    audit_examples(expand_conversations(make_turns_df(spark, TURNS[:3]))).explain()
    plan = capsys.readouterr().out
    assert not any(word in plan for word in ("Python", "Arrow", "Pandas"))
    assert_rows(expand_conversations(make_turns_df(spark, [])), [])
