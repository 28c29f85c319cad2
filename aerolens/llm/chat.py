"""Chat formatting proved by a round trip through the template's grammar.

A conversation is rendered as ``<|im_start|>role<|im_sep|>text<|im_end|>``
for every turn. Each rendered turn is parsed again; where the parser does not
give back the turn, its control strings are escaped. The finished text is
parsed once more, so no conversation leaves with turns that read differently.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, SEP, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
#: Strings that chat tokenizers read as control tokens; none may stand in a text.
CONTROL = (START, SEP, END, "<|endoftext|>", "<|system|>", "<|user|>", "<|assistant|>", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")

_TAILS = "|".join("\\Q" + c[1:] + "\\E" for c in CONTROL)
#: The look ahead skips characters that start no control string, which are nearly all.
_ANY = "(?=[<\\[])(?:" + "|".join("\\Q" + c + "\\E" for c in CONTROL) + ")"
#: A control string, or one already escaped: backslashes after its first character.
_ESCAPABLE = rf"([<\[])(?=\\*+(?:{_TAILS}))"
_ESCAPED = rf"([<\[])\\(?=\\*+(?:{_TAILS}))"


def escape(text: Column) -> Column:
    """Put a backslash after the first character of every control string, escaped ones included."""
    return F.regexp_replace(text, _ESCAPABLE, r"$1\\")


def unescape(text: Column) -> Column:
    """Undo :func:`escape`."""
    return F.regexp_replace(text, _ESCAPED, "$1")


def parse_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation as structs of role and text.

    Deterministic: every control string ends the piece before it, wherever it stands.
    """
    turns = F.slice(F.split(formatted, "\\Q" + START + "\\E", -1), F.lit(2), F.lit(2**30))

    def turn(rendered: Column) -> Column:
        pieces = F.split(rendered, _ANY, 3)
        return F.struct(unescape(F.get(pieces, F.lit(0))).alias("role"), unescape(F.coalesce(F.get(pieces, F.lit(1)), F.lit(""))).alias("text"))

    return F.transform(turns, turn)


def _render(role: Column, text: Column) -> Column:
    return F.concat(F.lit(START), role, F.lit(SEP), text, F.lit(END))


def format_chats(turns: DataFrame, learn_from: str = "assistant") -> DataFrame:
    """One row per conversation: ``conv_id``, ``formatted``, ``segments`` and ``n_escaped``.

    ``turns`` has conv_id, turn, role and text. Turns are ordered by turn
    number, null first, then role and text; repeated rows stay repeated, null
    roles and texts count as empty, extra columns are ignored. ``segments``
    are the pieces of ``formatted`` in order, each with ``loss``, true for the
    texts of role ``learn_from``. The query fails if a formatted conversation
    does not parse back to its turns.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    rows = turns.select("conv_id", "turn", role.alias("role"), text.alias("text"))
    back = parse_turns(_render(F.col("role"), F.col("text")))
    same = (F.size(back) == 1) & (F.get(back, F.lit(0)) == F.struct("role", "text"))
    rows = rows.withColumn("same", same & ~F.col("text").rlike(_ANY) & ~F.col("role").rlike(_ANY))
    safe = lambda c: F.when(F.col("same"), F.col(c)).otherwise(escape(F.col(c)))
    place = F.row_number().over(Window.partitionBy("conv_id").orderBy("turn", "role", "text"))
    one = F.struct(place.alias("place"), "role", "text", safe("role").alias("safe_role"), safe("text").alias("safe_text"), "same")
    chats = rows.select("conv_id", one.alias("t")).groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("turns"))

    def pieces(t: Column) -> Column:
        return F.array(
            F.struct(F.concat(F.lit(START), t["safe_role"], F.lit(SEP)).alias("text"), F.lit(False).alias("loss")),
            F.struct(t["safe_text"].alias("text"), (t["role"] == learn_from).alias("loss")),
            F.struct(F.lit(END).alias("text"), F.lit(False).alias("loss")),
        )

    chats = chats.withColumn("segments", F.flatten(F.transform("turns", pieces)))
    chats = chats.withColumn("formatted", F.array_join(F.transform("segments", lambda s: s["text"]), ""))
    source = F.transform("turns", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text")))
    broken = F.raise_error(F.concat(F.lit("conversation does not parse back: "), F.coalesce(F.col("conv_id").cast("string"), F.lit("null"))))
    proved = F.when(parse_turns(F.col("formatted")) == source, F.col("formatted")).otherwise(broken.cast("string"))
    return chats.select("conv_id", proved.alias("formatted"), "segments", F.size(F.filter("turns", lambda t: ~t["same"])).alias("n_escaped"))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Digests of all conversations, read back from their formatted text and loss segments."""
    chats = format_chats(turns)
    parsed = F.transform(parse_turns(F.col("formatted")), lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    learned = F.array_join(F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescape(s["text"])), "")
    read = chats.select("conv_id", "formatted", "n_escaped", parsed.alias("turns"), learned.alias("learned"))
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(F.array_join("turns", ""), 256).alias("turns_sha256"),
        F.char_length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"), "n_escaped",
    )
