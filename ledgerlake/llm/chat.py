"""Conversations as marked-up training text with a loss mask, in Spark expressions only.

The turns of a conversation are collected, sorted by turn (then role and text) and joined.  Turns
of the same role in a row share one block, with a mark between them:

    <|im_start|>role
    first text<|im_part|>second text<|im_end|>

Marks inside a text are escaped: every ``<`` that only backslashes part from a ``|`` gets one
backslash more, and reading takes it away, so any text comes back unchanged and none can open or
close a turn.  The loss mask lists the assistant's texts as spans of UTF-8 bytes, without marks.

Null roles and texts count as empty, null turns come first, and repeated rows are turns of their
own.  One conversation is one output value, so its turns have to fit in one task.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, PART, END, NEW_LINE = "<|im_start|>", "<|im_part|>", "<|im_end|>\n", "<|im_line|>"
TRAINED_ROLE = "assistant"
_STRETCH = 256


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def _totals_before(sizes: Column) -> Column:
    """The sum of the numbers before each, and of all, for an array of numbers."""
    start = F.struct(F.lit(0).cast("long").alias("total"), F.array().cast("array<bigint>").alias("before"))
    return F.aggregate(
        sizes,
        start,
        lambda done, size: F.struct((done["total"] + size).alias("total"), F.concat(done["before"], F.array(done["total"])).alias("before")),
    )


def format_conversations(turns: DataFrame) -> DataFrame:
    """``conv_id``, the ``formatted`` text and its ``loss_spans`` (start and length in bytes) of every
    conversation in (conv_id, turn, role, text)."""
    role = F.regexp_replace(escape(F.coalesce("role", F.lit(""))), "\n", NEW_LINE)
    collected = turns.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(F.struct("turn", role.alias("role"), escape(F.coalesce("text", F.lit(""))).alias("text")))).alias("turns")
    )

    def parts(turn: Column, i: Column) -> Column:
        follows = (i > 0) & (F.get("turns", i - 1)["role"] == turn["role"])
        goes_on = F.coalesce(F.get("turns", i + 1)["role"] == turn["role"], F.lit(False))
        return F.struct(
            F.when(follows, F.lit(PART)).otherwise(F.concat(F.lit(START), turn["role"], F.lit("\n"))).alias("lead"),
            turn["text"].alias("text"),
            F.when(goes_on, F.lit("")).otherwise(F.lit(END)).alias("close"),
            (turn["role"] == TRAINED_ROLE).alias("trained"),
        )

    def size(part: Column) -> Column:
        return (F.octet_length(part["lead"]) + F.octet_length(part["text"]) + F.octet_length(part["close"])).cast("long")

    # Offsets are summed in stretches, then over the stretches, so that long conversations stay cheap.
    stretches = F.transform(
        F.sequence(F.lit(0), F.floor((F.size("parts") - 1) / _STRETCH).cast("int")),
        lambda k: _totals_before(F.transform(F.slice("parts", k * _STRETCH + 1, _STRETCH), size)),
    )
    placed = (
        collected.withColumn("parts", F.transform("turns", parts))
        .withColumn("stretches", stretches)
        .withColumn("offsets", _totals_before(F.transform("stretches", lambda s: s["total"]))["before"])
        .withColumn("starts", F.flatten(F.transform("stretches", lambda s, k: F.transform(s["before"], lambda b: b + F.get("offsets", k)))))
    )
    spans = F.transform(
        F.arrays_zip("parts", "starts"),
        lambda p: F.struct(
            (p["starts"] + F.octet_length(p["parts"]["lead"])).alias("start"), F.octet_length(p["parts"]["text"]).alias("length"), p["parts"]["trained"].alias("trained")
        ),
    )
    return placed.select(
        "conv_id",
        F.array_join(F.transform("parts", lambda p: F.concat(p["lead"], p["text"], p["close"])), "").alias("formatted"),
        F.transform(F.filter(spans, lambda s: s["trained"]), lambda s: F.struct(s["start"], s["length"])).alias("loss_spans"),
    )


def read_turns(formatted: Column) -> Column:
    """The (role, text) turns of a formatted conversation."""
    blocks = F.filter(F.split(formatted, rf"\Q{END}\E", -1), lambda b: b != "")

    def turns(block: Column) -> Column:
        head = F.substring_index(block, "\n", 1)
        role = unescape(F.regexp_replace(F.substring(head, F.lit(len(START) + 1), F.length(head)), rf"\Q{NEW_LINE}\E", "\n"))
        texts = F.split(F.substring(block, F.length(head) + 2, F.length(block)), rf"\Q{PART}\E", -1)
        return F.transform(texts, lambda text: F.struct(role.alias("role"), unescape(text).alias("text")))

    return F.flatten(F.transform(blocks, turns))


def read_loss_text(formatted: Column, loss_spans: Column) -> Column:
    """All text under the loss mask, in order."""
    raw = formatted.cast("binary")
    texts = F.transform(loss_spans, lambda s: unescape(F.substring(raw, (s["start"] + 1).cast("int"), s["length"]).cast("string")))
    return F.array_join(texts, "")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format every conversation, read it back, and digest its turns and the text under its mask."""
    read = format_conversations(turns).select(
        "conv_id", F.char_length("formatted").cast("long").alias("formatted_chars"),
        read_turns(F.col("formatted")).alias("turns"), read_loss_text(F.col("formatted"), F.col("loss_spans")).alias("loss"),
    )
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(said.cast("binary"), 256).alias("turns_sha256"),
        F.char_length("loss").cast("long").alias("loss_chars"), F.sha2(F.col("loss").cast("binary"), 256).alias("loss_sha256"), "formatted_chars",
    )
