"""Format conversations as training windows of a limited size, with a loss mask.

Prefix sums of the turns' token counts cut a conversation into spans of whole
turns.  Each window holds the system turn, a few turns before the span as
context, and the span itself.  Only assistant turns of the span are trained
on: turns that are repeated as context are masked, so every assistant text
is a target exactly once.

Turns are written as ``<|turn|>role<|text|>text<|end|>``.  A backslash breaks
up control strings inside roles and texts; :func:`unescape` takes it out
again.  Everything here is a DataFrame operation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Places inside ``<|``, ``<s>``, ``</s>``, ``[INST]``, ``[/INST]``, ``<<SYS>>`` and ``<</SYS>>``, and before a backslash.
_CONTROL = r"(?<=<)(?=\||/?s>|</?SYS>>)|(?<=\[)(?=/?INST\])|(?=\\)"
#: Turns of a conversation that are summed in one task.
_TURNS = 1024


def escape(text: Column) -> Column:
    return F.regexp_replace(text, _CONTROL, r"\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def approximate_tokens(text: Column) -> Column:
    """Three letters, a digit or a sign count as a token, as do the marks around the turn together."""
    return F.regexp_count(text, F.lit(r"\p{L}{1,3}|\p{N}|[^\s\p{L}\p{N}]")) + 4


def _numbered(turns: DataFrame) -> DataFrame:
    """Add each turn's ``pos`` in its conversation and the tokens before it, without sorting a conversation in one task."""
    part = F.floor(F.coalesce("turn", F.lit(-1)) / _TURNS)
    order = Window.partitionBy("conv_id", "part").orderBy("turn", "role", "text")
    rows = turns.withColumn("part", part).select(
        "*",
        (F.row_number().over(order) - 1).alias("own_pos"),
        (F.sum("tokens").over(order.rowsBetween(Window.unboundedPreceding, 0)) - F.col("tokens")).alias("own_before"),
    )
    parts = rows.groupBy("conv_id", "part").agg(F.count("*").alias("n"), F.sum("tokens").alias("sum"))
    earlier = Window.partitionBy("conv_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select(
        F.col("conv_id").alias("c"), F.col("part").alias("p"),
        F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("pos_at"),
        F.coalesce(F.sum("sum").over(earlier), F.lit(0)).alias("before_at"),
    )
    return rows.join(parts, F.col("conv_id").eqNullSafe(F.col("c")) & (F.col("part") == F.col("p"))).select(
        "conv_id", "role", "text", "tokens",
        (F.col("pos_at") + F.col("own_pos")).alias("pos"), (F.col("before_at") + F.col("own_before")).alias("before"),
    )


def chat_windows(conversations: DataFrame, budget: int = 1024, history_turns: int = 2) -> DataFrame:
    """Training windows: ``conv_id, window, n_repeated, text, loss``.

    ``conversations`` has ``conv_id, turn, role, text`` and may have
    ``tokens``, the token count of each turn (:func:`approximate_tokens`
    otherwise).  A leading system turn opens every window.  Up to
    ``history_turns`` earlier turns are repeated, if each is short enough
    for an eighth of the budget.  A turn is never cut: one that is longer
    than the budget gets a window of its own.  ``n_repeated`` turns at the
    start of a window are not its own.  ``loss`` holds the start and length,
    in characters of ``text``, of each assistant text to train on.  Null
    roles and texts count as empty, and rows with equal turn numbers are
    ordered by role and text.
    """
    tokens = F.col("tokens") if "tokens" in conversations.columns else approximate_tokens(F.coalesce("text", F.lit("")))
    turns = conversations.select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"),
        tokens.cast("long").alias("tokens"),
    )
    turns = _numbered(turns)
    systems = turns.where((F.col("pos") == 0) & (F.col("role") == "system")).select(
        F.col("conv_id").alias("s"), F.struct(F.lit(-1).cast("long").alias("pos"), "role", "text", F.lit(True).alias("repeated")).alias("system"),
        F.col("tokens").alias("system_tokens"),
    )
    turns = turns.join(systems, F.col("conv_id").eqNullSafe(F.col("s")), "left").drop("s")
    room = F.greatest(F.lit(1), F.lit(budget - history_turns * budget // 8) - F.coalesce("system_tokens", F.lit(0)))
    first, last = F.floor(F.col("before") / room), F.floor((F.col("before") + F.greatest("tokens", F.lit(1)) - 1) / room)
    # Turns that lie within one stretch of the budget share a window; a turn across two stretches has its own.
    turns = turns.withColumn("window", first * 2 + (first != last).cast("int"))
    item = F.struct("pos", "role", "text", F.lit(False).alias("repeated"))
    own = turns.groupBy("conv_id", "window").agg(
        F.collect_list(item).alias("own"), F.min("pos").alias("start"), F.first("system").alias("system")
    )
    wanted = own.select(
        F.col("conv_id").alias("c"), "window", F.explode(F.sequence(F.col("start") - history_turns, F.col("start") - 1)).alias("at")
    ).where(F.col("at") >= 0)
    context = (
        turns.drop("window").where((F.col("tokens") <= budget // 8) & (F.col("system").isNull() | (F.col("pos") > 0)))
        .join(wanted, F.col("conv_id").eqNullSafe(F.col("c")) & (F.col("pos") == F.col("at")))
        .groupBy(F.col("conv_id").alias("c"), F.col("window").alias("w"))
        .agg(F.collect_list(F.struct("pos", "role", "text", F.lit(True).alias("repeated"))).alias("context"))
    )
    none = F.array().cast("array<struct<pos:bigint,role:string,text:string,repeated:boolean>>")
    retained = F.when(F.col("system").isNotNull() & (F.col("start") > 0), F.array("system")).otherwise(none)
    rows = own.join(context, F.col("conv_id").eqNullSafe(F.col("c")) & (F.col("window") == F.col("w")), "left").select(
        "conv_id", "window", F.sort_array(F.concat(retained, F.coalesce("context", none), "own")).alias("turns")
    )
    written = F.transform(
        "turns",
        lambda t: F.struct(
            F.concat(F.lit("<|turn|>"), escape(t["role"]), F.lit("<|text|>")).alias("head"),
            escape(t["text"]).alias("body"),
            ((t["role"] == "assistant") & ~t["repeated"]).alias("target"),
        ),
    )
    rows = rows.withColumn("written", written)
    spans = F.aggregate(
        "written",
        F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,length:int>>").alias("loss")),
        lambda done, t: F.struct(
            (done["at"] + F.length(t["head"]) + F.length(t["body"]) + len("<|end|>")).alias("at"),
            F.when(t["target"], F.concat(done["loss"], F.array(F.struct((done["at"] + F.length(t["head"])).alias("start"), F.length(t["body"]).alias("length")))))
            .otherwise(done["loss"]).alias("loss"),
        ),
    )
    return rows.select(
        "conv_id",
        "window",
        F.size(F.filter("turns", lambda t: t["repeated"])).alias("n_repeated"),
        F.array_join(F.transform("written", lambda t: F.concat(t["head"], t["body"], F.lit("<|end|>"))), "").alias("text"),
        spans["loss"].alias("loss"),
    )


def window_turns(text: Column) -> Column:
    """Read the turns of a formatted window: an array of ``role, text``."""
    parts = F.transform(F.filter(F.split(text, r"<\|end\|>"), lambda t: t != ""), lambda t: F.split(F.substring(t, len("<|turn|>") + 1, 1 << 30), r"<\|text\|>"))
    return F.transform(parts, lambda t: F.struct(unescape(t[0]).alias("role"), unescape(t[1]).alias("text")))


def window_targets(text: Column, loss: Column) -> Column:
    """The texts under a window's loss mask, in order and without escapes."""
    return F.transform(loss, lambda x: unescape(F.substring(text, x["start"] + 1, x["length"])))


def conversation_digests(windows: DataFrame) -> DataFrame:
    """What the windows of each conversation hold, read back from their texts.

    Returns ``conv_id, n_turns, turns_sha256, loss_chars, loss_sha256,
    formatted_chars``: hashes of all turns (role, line break, text, line
    break) and of all texts under the loss mask.
    """
    turns = window_turns(F.col("text"))
    own = F.slice(turns, F.col("n_repeated") + 1, F.greatest(F.size(turns), F.lit(1)))
    read = windows.select(
        "conv_id", "window", F.size(own).cast("long").alias("n"),
        F.array_join(F.transform(own, lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "").alias("turns"),
        F.array_join(window_targets(F.col("text"), F.col("loss")), "").alias("targets"),
        F.length("text").cast("long").alias("chars"),
    )
    whole = read.groupBy("conv_id").agg(
        F.sum("n").alias("n_turns"),
        F.sort_array(F.collect_list(F.struct("window", "turns", "targets"))).alias("all"),
        F.sum("chars").alias("formatted_chars"),
    )
    targets = F.array_join("all.targets", "")
    return whole.select(
        "conv_id", "n_turns", F.sha2(F.array_join("all.turns", ""), 256).alias("turns_sha256"),
        F.length(targets).cast("long").alias("loss_chars"), F.sha2(targets, 256).alias("loss_sha256"), "formatted_chars",
    )
