"""Chat formatting in budgeted windows.

A long conversation is cut into windows that fit a model's context.  Prefix sums of the turns'
token counts choose spans of whole turns; each window starts with the conversation's system
turn and repeats a little of the window before it.  Repeated turns are masked, so each answer
is learnt from exactly once.

A turn is written ``<s>role``, a new line, its text, ``</s>``.  Control strings inside a text
lose their first character to an escape, which :func:`unescape` takes back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carelake.llm.common import stored

#: Tokens of a window, and how many of them may repeat the window before it.
WINDOW_TOKENS, HISTORY_TOKENS = 1024, 128
#: Starts of the strings that mean something to chat models: <s> </s> [INST] [/INST] <<SYS>> <</SYS>>
_ANGLE, _SQUARE = r"<(?=/?s>|</?SYS>>)", r"\[(?=/?INST\])"


def escape(text: Column) -> Column:
    text = F.replace(text, F.lit("\\"), F.lit("\\e"))
    return F.regexp_replace(F.regexp_replace(text, _ANGLE, r"\\l"), _SQUARE, r"\\b")


def unescape(text: Column) -> Column:
    for mark, character in (("\\l", "<"), ("\\b", "["), ("\\n", "\n"), ("\\e", "\\")):
        text = F.replace(text, F.lit(mark), F.lit(character))
    return text


def written_turn(role: Column, text: Column) -> Column:
    return F.concat(F.lit("<s>"), F.replace(escape(role), F.lit("\n"), F.lit("\\n")), F.lit("\n"),
                    escape(text), F.lit("</s>"))


def format_conversations(conversations: DataFrame, window_tokens: int = WINDOW_TOKENS,
                         history_tokens: int = HISTORY_TOKENS, tokens: str | None = None) -> DataFrame:
    """One row per window: ``conv_id``, ``window``, ``formatted``, ``places`` and ``loss_spans``.

    ``places`` has the number of each turn in its conversation, negative where the turn repeats
    an earlier window; ``loss_spans`` has ``first`` (from 1) and ``length`` in characters of the
    answers to learn from.  Windows stay within ``window_tokens`` unless a single turn,
    with the system turn, is longer.

    ``tokens`` names a column with the number of tokens of each :func:`written_turn`.  Without it,
    or where it is null, a turn counts as many tokens as it has UTF-8 bytes: a tokenizer that works on
    the bytes of a text as it stands never gives more, so no answer is cut off by the model's context.

    Turns are ordered by ``turn``, equal ones by role and text; repeated rows are turns of their
    own.  A null text or role is empty, null turns come first, rows with a null ``conv_id`` make
    one conversation.  Other columns are ignored; an empty table gives no rows.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    turns = (conversations
             .select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"),
                     F.coalesce("text", F.lit("")).alias("text"),
                     (F.col(tokens) if tokens else F.lit(None)).cast("long").alias("tokens"))
             .withColumn("place", F.row_number().over(order))
             .withColumn("is_head", (F.col("place") == 1) & (F.col("role") == "system"))
             .withColumn("tokens", F.coalesce(
                 "tokens", F.octet_length(written_turn(F.col("role"), F.col("text")))))
             .withColumn("head", F.first(F.when(F.col("is_head"), F.struct("role", "text", "tokens"))).over(so_far))
             .withColumn("end", F.sum(F.when(F.col("is_head"), 0).otherwise(F.col("tokens"))).over(so_far)))
    # Turns that end in the same stretch of `room` tokens share a window; a turn that began before
    # the stretch gets a window of its own if they do not fit together.
    room = F.greatest(window_tokens - history_tokens - F.coalesce("head.tokens", F.lit(0)), F.lit(1))
    turns = (turns.withColumn("room", room)
             .withColumn("start", F.when(F.col("is_head"), 0).otherwise(F.col("end") - F.col("tokens")))
             .withColumn("stretch", F.floor(F.greatest(F.col("end") - 1, F.lit(0)) / F.col("room"))))
    together = Window.partitionBy("conv_id", "stretch")
    turns = turns.withColumn("alone", (F.col("start") < F.col("stretch") * F.col("room")) & (
        F.max("end").over(together) - F.min("start").over(together) > F.col("room")))
    changed = ((F.col("stretch") != F.lag("stretch").over(order)) | (F.col("alone") != F.lag("alone").over(order)))
    turns = turns.withColumn("changed", F.coalesce(changed, F.lit(False)).cast("int"))
    turns = turns.withColumn("window", F.sum("changed").over(so_far))
    window_end = F.max("end").over(Window.partitionBy("conv_id", "window"))
    turns = turns.withColumn("as_history", ~F.col("is_head") & (window_end - F.col("start") <= history_tokens))

    turn = lambda place, role, text, learn, tokens, again: F.struct(
        place.alias("place"), role.alias("role"), text.alias("text"), learn.alias("learn"),
        tokens.alias("tokens"), again.alias("again"))
    no, yes = F.lit(False), F.lit(True)
    own = F.struct("window", turn(F.col("place"), F.col("role"), F.col("text"), F.col("role") == "assistant",
                                  F.col("tokens"), no).alias("t"))
    again = F.struct((F.col("window") + 1).alias("window"),
                     turn(-F.col("place"), F.col("role"), F.col("text"), no, F.col("tokens"), yes).alias("t"))
    head = F.struct("window", turn(
        F.lit(-1), F.col("head.role"), F.col("head.text"), no, F.col("head.tokens"), no).alias("t"))
    rows = turns.select("conv_id", F.inline(F.filter(F.array(
        own, F.when(F.col("as_history"), again), F.when(
            (F.col("changed") == 1) & F.col("head").isNotNull(), head)), lambda x: x.isNotNull())))
    windows = (rows.toDF("conv_id", "window", "t").groupBy("conv_id", "window")
               .agg(F.array_sort(F.collect_list(F.struct(F.abs("t.place").alias("at"), "t"))).alias("turns"))
               .where(F.exists("turns", lambda x: x.t.place > 0)))  # no window follows the last one
    # A long turn may leave no place for the turns before it.
    total = F.aggregate("turns", F.lit(0).cast("long"), lambda n, x: n + x.t.tokens)
    windows = windows.withColumn("turns", F.when(
        total > window_tokens, F.filter("turns", lambda x: ~x.t.again)).otherwise(F.col("turns")))
    written = windows.withColumn("turns", F.transform("turns", lambda x: F.struct(
        x.t.place.alias("place"), x.t.learn.alias("learn"), F.length(escape(x.t.text)).alias("length"),
        written_turn(x.t.role, x.t.text).alias("written"))))
    spans = F.aggregate(
        "turns", F.struct(F.lit(0).alias("end"), F.expr("cast(array() as array<struct<first:int,length:int>>)").alias("spans")),
        lambda done, x: F.struct(
            (done.end + F.length(x.written)).alias("end"),
            F.when(x.learn, F.concat(done.spans, F.array(F.struct(
                (done.end + F.length(x.written) - x.length - 3).alias("first"), x.length.alias("length")))))
            .otherwise(done.spans).alias("spans")),
        lambda done: done.spans)
    return written.select("conv_id", "window", F.array_join("turns.written", "").alias("formatted"),
                          F.col("turns.place").alias("places"), spans.alias("loss_spans"))


def conversation_digests(windows: DataFrame) -> DataFrame:
    """What the formatted windows hold of each conversation, read from their text and masks.

    ``turns_sha256`` covers role, new line, text, new line of each turn; ``loss_sha256`` the
    texts to learn from, with nothing between them.
    """
    parts = F.split("formatted", "</s>")
    spans = F.transform("loss_spans", lambda s: unescape(F.substring(F.col("formatted"), s.first, s.length)))
    read = windows.select(
        "conv_id", "window", F.length("formatted").alias("chars"), F.array_join(spans, "").alias("learnt"),
        F.filter(F.zip_with("places", F.slice(parts, F.lit(1), F.size("places")), lambda place, part: F.struct(
            place.alias("place"), unescape(F.substr(part, F.lit(4))).alias("turn"))), lambda x: x.place > 0).alias("turns"))
    text = lambda column: F.array_join(F.transform(F.array_sort(column), lambda x: x.text), "")
    whole = read.groupBy("conv_id").agg(
        F.sum(F.size("turns")).alias("n_turns"), F.sum("chars").alias("formatted_chars"),
        F.collect_list(F.struct("window", F.array_join(F.transform(
            "turns", lambda x: F.concat(x.turn, F.lit("\n"))), "").alias("text"))).alias("turns"),
        F.collect_list(F.struct("window", F.col("learnt").alias("text"))).alias("learnt"))
    return whole.select(
        "conv_id", "n_turns", F.sha2(text("turns"), 256).alias("turns_sha256"),
        F.length(text("learnt")).cast("long").alias("loss_chars"), F.sha2(text("learnt"), 256).alias("loss_sha256"),
        "formatted_chars")


def formatted_digests(conversations: DataFrame) -> DataFrame:
    """Write the formatted windows and read back what they hold of each conversation."""
    return conversation_digests(stored(format_conversations(conversations)))
