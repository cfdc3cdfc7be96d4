"""Training examples from conversations by prefix-target expansion, with built-in functions only.

A turn is written ``[INST]role[/INST]text</s>``, and an example begins with ``<s>``. Where a role or
text contains one of these control strings, a backslash is put after its first character. One that
already has backslashes there gets one more, so escaping is reversible and leaves other text alone.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ASSISTANT = "assistant"
BEGIN = "<s>"
OPEN_ROLE = "[INST]"
CLOSE_ROLE = "[/INST]"
END_TURN = "</s>"

_CONTROL_START_PATTERN = r"(<(?=\\*+/?s>)|\[(?=\\*+/?INST\]))"


def escape(text: Column) -> Column:
    """The text in a form that holds no control string."""
    return F.regexp_replace(text, _CONTROL_START_PATTERN, r"$1\\")


def unescape(text: Column) -> Column:
    """The text that ``escape`` was given."""
    return F.regexp_replace(text, _CONTROL_START_PATTERN + r"\\", "$1")


def parse_turns(example: Column) -> Column:
    """The ``role`` and ``text`` of each turn of a formatted example."""

    def parse(turn: Column) -> Column:
        role = F.substring_index(F.substring_index(turn, CLOSE_ROLE, 1), OPEN_ROLE, -1)
        text = F.substring_index(turn, CLOSE_ROLE, -1)
        return F.struct(unescape(role).alias("role"), unescape(text).alias("text"))

    return F.transform(F.array_remove(F.split(example, END_TURN), ""), parse)


def _format_conversations(turns: DataFrame, keep_unanswered: bool) -> DataFrame:
    """Per conversation, its whole ``text`` and the ``targets`` at which an example ends."""
    role, text = (
        F.coalesce(F.col(name).cast("string"), F.lit("")) for name in ("role", "text")
    )
    order = Window.partitionBy("conv_id").orderBy(
        F.asc_nulls_last("turn"), "role", "text"
    )
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    marked = F.concat(
        F.lit(OPEN_ROLE),
        escape(F.col("role")),
        F.lit(CLOSE_ROLE),
        "escaped",
        F.lit(END_TURN),
    )
    is_reply = F.col("role") == ASSISTANT
    reply_chars = F.when(is_reply, F.length("escaped")).alias("reply_chars")
    target = F.when(
        is_reply | F.col("closes"), F.struct("n_turns", "chars", reply_chars)
    )
    in_order = F.sort_array(F.collect_list(F.struct("n_turns", "marked")))["marked"]
    return (
        turns.select("conv_id", "turn", role.alias("role"), text.alias("text"))
        .withColumn("n_turns", F.row_number().over(order))
        .withColumn(
            "closes", F.lit(keep_unanswered) & F.lead("role").over(order).isNull()
        )
        .withColumn("escaped", escape(F.col("text")))
        .withColumn("marked", marked)
        .withColumn("chars", F.sum(F.length("marked")).over(so_far) + len(BEGIN))
        .groupBy("conv_id")
        .agg(
            F.concat(F.lit(BEGIN), F.array_join(in_order, "")).alias("text"),
            F.sort_array(F.collect_list(target)).alias("targets"),
        )
    )


def _text_prefix(chars: Column) -> Column:
    return F.left("text", chars.cast("int")).alias("text")


def _distribute_targets(conversations: DataFrame, per_task: int) -> DataFrame:
    """Deal a long conversation's targets out, each share with just the prefix that it needs."""
    first = F.explode(F.sequence(F.lit(1), F.size("targets"), F.lit(per_task)))
    return (
        conversations.withColumn("first", first)
        .withColumn("targets", F.slice("targets", F.col("first"), per_task))
        .select(
            "conv_id",
            _text_prefix(F.element_at("targets", -1)["chars"]),
            "targets",
            "first",
        )
        .repartition("conv_id", "first")
        .drop("first")
    )


def expand_conversations(
    turns: DataFrame,
    train_end_marker: bool = True,
    keep_unanswered: bool = False,
    examples_per_task: int = 32,
) -> DataFrame:
    """From rows of ``conv_id``, ``turn``, ``role`` and ``text``, one example per assistant turn.

    An example has ``conv_id``, its ``n_turns``, and the ``text`` of all turns up to the reply. The
    loss mask is the ``loss_length`` characters from ``loss_start`` on, counted from 0: that reply
    only, and its end marker if ``train_end_marker``. With ``keep_unanswered``, a conversation that
    does not end in a reply also gives one example of all its turns, with an empty mask.

    A conversation's last example holds all of it, so it must fit into a row. Its expansion, which
    grows with the square of its length, is spread over tasks in shares of ``examples_per_task``.

    A null role or text is empty. Turns are ordered by number with nulls last, then by role and
    text, and repeated rows are all kept. Rows without a ``conv_id`` form one conversation. Other
    columns are ignored, and an empty table gives an empty one.
    """
    conversations = _format_conversations(turns, keep_unanswered)
    is_long = F.size("targets") > examples_per_task
    long_shares = _distribute_targets(conversations.where(is_long), examples_per_task)
    trained = F.col("reply_chars") + len(END_TURN) * train_end_marker
    before_reply = F.col("chars") - F.col("reply_chars") - len(END_TURN)
    return (
        conversations.where(~is_long)
        .unionByName(long_shares)
        .select("conv_id", "text", F.inline("targets"))
        .select(
            "conv_id",
            "n_turns",
            _text_prefix(F.col("chars")),
            F.coalesce(before_reply, "chars").cast("int").alias("loss_start"),
            F.zeroifnull(trained).alias("loss_length"),
        )
    )


def audit_examples(examples: DataFrame) -> DataFrame:
    """Per conversation, digests of what its examples say, read back from their text alone.

    ``n_turns`` and ``turns_sha256`` cover the role and text, each on a line, of every turn in the
    longest example. ``loss_chars`` and ``loss_sha256`` cover the unescaped text under all masks, in
    order. ``formatted_chars`` is the length of all examples.
    """
    masked = F.substring("text", F.col("loss_start") + 1, F.col("loss_length"))
    mask = F.struct("n_turns", unescape(masked).alias("text"))
    gathered = examples.groupBy("conv_id").agg(
        parse_turns(F.max_by("text", "n_turns")).alias("turns"),
        F.sort_array(F.collect_list(mask)).alias("masks"),
        F.sum(F.length("text")).alias("formatted_chars"),
    )
    lines = F.transform(
        "turns", lambda turn: F.concat_ws("\n", turn.role, turn.text, F.lit(""))
    )
    trained = F.array_join("masks.text", "")
    return gathered.select(
        "conv_id",
        F.size("turns").cast("bigint").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length(trained).cast("bigint").alias("loss_chars"),
        F.sha2(trained, 256).alias("loss_sha256"),
        "formatted_chars",
    )
