"""Chat formatting: conversations as training windows of a token budget.

Prefix sums of the turns' tokens place whole turns in spans. Each span becomes a
window that starts with the conversation's system turn and the turns just
before the span, as far as the history budget goes. The loss mask covers what
the assistant says in the span itself, so a turn repeated as history is learnt
once only.

Everything is DataFrame functions; nothing runs in Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>\n"
WINDOW_TOKENS = 1024
HISTORY_TOKENS = 256


def escape(text: Column) -> Column:
    """``text`` without ``<|``, which begins every control string: a backslash goes in between."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    """What ``escape`` was given."""
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def _escape_role(role: Column) -> Column:
    """A role ends at the first line end, so it can't hold one."""
    return F.replace(F.replace(F.replace(role, F.lit("%"), F.lit("%25")), F.lit("\n"), F.lit("%0A")), F.lit("<"), F.lit("%3C"))


def _unescape_role(role: Column) -> Column:
    return F.replace(F.replace(F.replace(role, F.lit("%3C"), F.lit("<")), F.lit("%0A"), F.lit("\n")), F.lit("%25"), F.lit("%"))


def count_tokens(text: Column) -> Column:
    """Estimated tokens: words and single other signs."""
    return F.regexp_count(text, F.lit(r"\w+|[^\w\s]"))


def format_conversations(turns: DataFrame, budget: int = WINDOW_TOKENS, history: int = HISTORY_TOKENS) -> DataFrame:
    """Windows of at most ``budget`` tokens, unless the system turn leaves too little of it for the next turn,
    or less than a sixteenth. History takes what the system turn and a window's own turns leave, ``history`` tokens at most.

    ``turns`` has conv_id, turn, role and text; a null role or text is empty, and
    rows with equal ``turn`` are all kept. Returns conv_id, window (ascending in
    the order of the turns), text, n_repeated (turns at the start that another
    window holds as its own) and loss (start and length, in characters of ``text``,
    of what the assistant says for the first time).
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    rows = turns.select("conv_id", "turn", role.alias("role"), text.alias("text"))
    head = F.concat(F.lit(START), _escape_role(F.col("role")), F.lit("\n"))
    rows = rows.select("conv_id", "turn", "role", "text", F.concat(head, escape(F.col("text")), F.lit(END)).alias("piece"),
                       F.char_length(head).alias("from"))
    in_order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    rows = rows.select("conv_id", F.row_number().over(in_order).alias("n"), "role", "piece", "from", count_tokens(F.col("piece")).alias("tokens"))
    # The first turn whose role is system, wherever it stands; every window has it.
    whole = Window.partitionBy("conv_id").orderBy("n").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    rows = rows.withColumn("first", F.min(F.when(F.col("role") == "system", F.struct("n", "piece", "tokens"))).over(whole))
    rows = rows.withColumn("system", F.col("n").eqNullSafe(F.col("first.n")))

    so_far = Window.partitionBy("conv_id").orderBy("n").rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.withColumn("end", F.sum(F.when(F.col("system"), 0).otherwise(F.col("tokens"))).over(so_far))
    begin = F.col("end") - F.when(F.col("system"), 0).otherwise(F.col("tokens"))
    # What the system turn and history leave. A long system turn first takes the place of history.
    spare = F.lit(budget) - F.coalesce("first.tokens", F.lit(0))
    room = F.greatest(spare - history, F.least(spare, F.lit(budget // 4)), F.lit(max(1, budget // 16)))
    # A turn that begins in one stretch of `room` tokens and ends in another has a window of its own.
    crosses = ~F.col("system") & (F.floor((F.col("end") - 1) / room) > F.floor(begin / room))
    rows = rows.withColumn("begin", begin).withColumn("window", 2 * F.floor(F.col("begin") / room) + crosses.cast("long"))

    before = Window.partitionBy("conv_id").orderBy("begin").rangeBetween(-history, -1)
    rows = rows.withColumn("history", F.collect_list(F.when(~F.col("system"), F.struct("n", "piece", "begin"))).over(before))
    turn = F.struct("n", "piece", "role", "from")
    windows = rows.groupBy("conv_id", "window").agg(
        F.sort_array(F.collect_list(turn)).alias("turns"), F.min_by("history", "n").alias("history"),
        F.min_by("first", "n").alias("first"), F.max("system").alias("own_system"),
        F.min("begin").alias("begin"), F.sum(F.when(F.col("system"), 0).otherwise(F.col("tokens"))).alias("own"))
    left = F.lit(budget) - F.coalesce("first.tokens", F.lit(0)) - F.col("own")
    windows = windows.withColumn("history", F.filter("history", lambda t: t["begin"] >= F.col("begin") - left))
    # One window has the system turn among its own.
    windows = (windows.withColumn("system", F.when(~F.col("own_system"), F.col("first.piece")))
               .withColumn("history", F.transform(F.sort_array("history"), lambda t: t["piece"])))
    prefix = F.concat(F.array_compact(F.array("system")), F.col("history"))
    windows = windows.withColumn("prefix", prefix).withColumn("lead", F.array_join("prefix", ""))
    placed = F.aggregate(
        "turns", F.struct(F.char_length("lead").cast("long").alias("at"), F.array().cast("array<struct<start:long,length:long>>").alias("loss")),
        lambda a, t: F.struct(
            (a["at"] + F.char_length(t["piece"])).alias("at"),
            F.when(t["role"] == "assistant", F.concat(a["loss"], F.array(F.struct(
                (a["at"] + t["from"]).alias("start"),
                (F.char_length(t["piece"]) - t["from"] - len(END)).cast("long").alias("length"))))).otherwise(a["loss"]).alias("loss")))
    body = F.array_join(F.transform("turns", lambda t: t["piece"]), "")
    return windows.select("conv_id", "window", F.concat("lead", body).alias("text"), F.size("prefix").alias("n_repeated"), placed["loss"].alias("loss"))


def read_windows(windows: DataFrame) -> DataFrame:
    """Conversations read back from their formatted windows.

    Returns conv_id, n_turns, turns_sha256 (role, line end, text, line end of each
    turn), loss_chars and loss_sha256 (all text under the loss mask), and
    formatted_chars.
    """
    parts = F.split("text", r"<\|im_start\|>", -1)
    parts = F.slice(parts, F.col("n_repeated") + 2, F.size(parts))
    role = lambda part: F.substring_index(part, "\n", 1)
    said = lambda part: F.substring(part, F.char_length(role(part)) + 2, F.char_length(part) - F.char_length(role(part)) - 1 - len(END))
    turns = F.transform(parts, lambda part: F.concat(_unescape_role(role(part)), F.lit("\n"), unescape(said(part)), F.lit("\n")))
    learnt = F.transform("loss", lambda s: unescape(F.substring(F.col("text"), (s["start"] + 1).cast("int"), s["length"].cast("int"))))
    read = windows.select("conv_id", F.struct("window", F.size(turns).alias("n"), F.array_join(turns, "").alias("turns"),
                                              F.array_join(learnt, "").alias("loss"), F.char_length("text").alias("chars")).alias("w"))
    whole = read.groupBy("conv_id").agg(F.sort_array(F.collect_list("w")).alias("w"))
    joined = lambda name: F.array_join(F.transform("w", lambda w: w[name]), "")
    total = lambda name: F.aggregate("w", F.lit(0).cast("long"), lambda a, w: a + w[name])
    return whole.select("conv_id", total("n").alias("n_turns"), F.sha2(joined("turns"), 256).alias("turns_sha256"),
                        F.char_length(joined("loss")).cast("long").alias("loss_chars"), F.sha2(joined("loss"), 256).alias("loss_sha256"),
                        total("chars").alias("formatted_chars"))


def format_all_conversations(conversations: DataFrame) -> DataFrame:
    """Format every conversation and sum up what the windows hold."""
    return read_windows(format_conversations(conversations))
