"""Chat formatting: one training example for every assistant turn.

Each example has all earlier turns as context and only the reply as trainable text.  A turn is written as its role's
marker, its text and an end mark: `[INST]question</s>[/INST]answer</s>`.  Control strings inside texts get a backslash
after their first character (one more if there are some already), which `unescape` takes away again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

END = "</s>"
MARKERS = {"user": "INST", "assistant": "/INST", "system": "SYS"}
_CONTROL = r"(/?(?:s>|INST\]|SYS\]|ROLE:))"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])(\\*)" + _CONTROL, r"$1$2\\$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + _CONTROL, "$1$2$3")


def _marker(role: Column) -> Column:
    marker = F.concat(F.lit("ROLE:"), F.url_encode(role))
    for name, text in MARKERS.items():
        marker = F.when(role == name, F.lit(text)).otherwise(marker)
    return F.concat(F.lit("["), marker, F.lit("]"))


def read_turns(formatted: Column) -> Column:
    """The turns (role, text) of a formatted chat."""
    def turn(piece: Column) -> Column:
        marker = F.regexp_extract(piece, r"^\[([^\]]*)\]", 1)
        role = F.url_decode(F.regexp_replace(marker, "^ROLE:", ""))
        for name, text in MARKERS.items():
            role = F.when(marker == text, F.lit(name)).otherwise(role)
        return F.struct(role.alias("role"), unescape(F.substring(piece, F.length(marker) + 3, F.length(piece))).alias("text"))

    pieces = F.split(formatted, END)
    return F.transform(F.slice(pieces, F.lit(1), F.size(pieces) - 1), turn)


def expand_replies(turns: DataFrame) -> DataFrame:
    """Examples from turns (conv_id, turn, role, text): conv_id, example, prompt, reply, last.

    `prompt` ends with the marker of the reply; a trainer learns `reply` alone and adds the end mark.  A conversation that
    doesn't end with an assistant turn has one more example, without reply, so that its last turns are kept.  Turns go by number, those
    with equal numbers by role and text, repeated rows stay, and a NULL number comes first.  A NULL role or text is
    empty.  Turns whose conv_id is NULL are one conversation.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    number = F.struct(F.col("turn").isNotNull().alias("known"), F.coalesce("turn", F.lit(0)).alias("turn"))
    chats = turns.select("conv_id", F.struct(number.alias("number"), role.alias("role"), text.alias("text")).alias("t")).groupBy("conv_id").agg(
        F.array_sort(F.collect_list("t")).alias("turns"))
    chats = chats.select("conv_id", F.transform("turns", lambda t: t["role"] == "assistant").alias("replies"),
                         F.transform("turns", lambda t: _marker(t["role"])).alias("markers"),
                         F.transform("turns", lambda t: escape(t["text"])).alias("texts"))
    chats = chats.withColumn("pieces", F.zip_with("markers", "texts", lambda m, t: F.concat(m, t, F.lit(END))))
    size = F.size("replies")
    places = F.filter(F.sequence(F.lit(1), size + 1), lambda i: F.when(i > size, ~F.element_at("replies", -1)).otherwise(F.get("replies", i - 1)))
    rows = chats.select("conv_id", "markers", "texts", "pieces", F.size(places).alias("examples"), F.posexplode(places).alias("example", "place"))
    marker = F.coalesce(F.get("markers", F.col("place") - 1), F.lit(""))
    return rows.select("conv_id", "example", F.concat(F.array_join(F.slice("pieces", F.lit(1), F.col("place") - 1), ""), marker).alias("prompt"),
                       F.get("texts", F.col("place") - 1).alias("reply"), (F.col("example") == F.col("examples") - 1).alias("last"))


def chat_digests(examples: DataFrame) -> DataFrame:
    """What formatted examples hold, read back from them: turns, trainable text and length for each conversation."""
    whole = F.concat("prompt", F.coalesce(F.concat("reply", F.lit(END)), F.lit("")))
    found = examples.select("conv_id", "example", unescape(F.col("reply")).alias("reply"), F.length(whole).alias("chars"),
                            F.when(F.col("last"), whole).alias("whole"))
    chats = found.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("example", "reply"))).alias("replies"),
                                         F.element_at(F.collect_list("whole"), 1).alias("whole"), F.sum("chars").alias("formatted_chars"))
    turns, loss = read_turns(F.col("whole")), F.array_join(F.transform("replies", lambda r: r["reply"]), "")
    written = F.array_join(F.transform(turns, lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return chats.select("conv_id", F.size(turns).cast("long").alias("n_turns"), F.sha2(written, 256).alias("turns_sha256"),
                        F.length(loss).cast("long").alias("loss_chars"), F.sha2(loss, 256).alias("loss_sha256"), "formatted_chars")
