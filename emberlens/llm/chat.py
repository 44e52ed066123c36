"""Chat formatting: typed content parts to one training text per conversation.

A turn is a role and a list of parts: text, image, audio or document.  A
visitor walks over the parts in order.  Text is escaped, so that it cannot
imitate a control string; every other part becomes a placeholder, and its
reference, place and token count are recorded.  Only column expressions are
used; reading a formatted text back gives the roles and parts again.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PART_TYPE = ("struct<kind:string,text:string,ref:string,width:int,height:int,seconds:double,pages:int>")
ATTACHED = ("image", "audio", "document")
TURN_START, TURN_END = "<|im_start|>", "<|im_end|>"


@dataclass(frozen=True)
class TokenCosts:
    """How many tokens an attachment takes once its placeholder is expanded."""

    image_patch: int = 28
    audio_per_second: float = 25.0
    document_per_page: int = 512

    def of(self, part: Column) -> Column:
        """At least one token; unknown sizes count as one patch, second or page."""
        patches = [F.ceil(F.greatest(F.coalesce(part[side], F.lit(1)), F.lit(1)) / self.image_patch)
                   for side in ("width", "height")]
        seconds = F.greatest(F.coalesce(part["seconds"], F.lit(1.0)), F.lit(0.0))
        pages = F.greatest(F.coalesce(part["pages"], F.lit(1)), F.lit(1)).cast("long")
        return (F.when(part["kind"] == "image", patches[0] * patches[1])
                .when(part["kind"] == "audio", F.greatest(F.lit(1), F.ceil(seconds * self.audio_per_second)))
                .otherwise(pages * self.document_per_page).cast("long"))


def escape(text: Column) -> Column:
    """Put one more backslash between every ``<`` and ``|``, so that no control string is left."""
    return F.regexp_replace(text, r"<(\\*+)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\\\|", "<$1|")


def _escape_role(role: Column) -> Column:
    plain = F.replace(F.coalesce(role, F.lit("")), F.lit("%"), F.lit("%25"))
    return escape(F.replace(plain, F.lit("\n"), F.lit("%0A")))


def _unescape_role(role: Column) -> Column:
    return F.replace(F.replace(unescape(role), F.lit("%0A"), F.lit("\n")), F.lit("%25"), F.lit("%"))


def text_part(text: Column) -> Column:
    """A list with one text part."""
    missing = [F.lit(None).alias(name) for name in ("ref", "width", "height", "seconds", "pages")]
    return F.array(F.struct(F.lit("text").alias("kind"), text.cast("string").alias("text"), *missing).cast(PART_TYPE))


def _flatten(parts: Column, costs: TokenCosts) -> Column:
    """Visit the parts of a turn: its content, and attachments with their place in it."""
    attachments = "array<struct<at:bigint,kind:string,ref:string,tokens:bigint>>"

    def visit(state: Column, part: Column) -> Column:
        attached = F.coalesce(part["kind"].isin(*ATTACHED), F.lit(False))
        # Neighbouring texts are escaped together: a control string may be spread over them.
        written = F.concat(state["content"], escape(state["text"]))
        record = F.struct(F.length(written).cast("long").alias("at"), part["kind"].alias("kind"),
                          part["ref"].alias("ref"), costs.of(part).alias("tokens"))
        return F.struct(
            F.when(attached, F.concat(written, F.lit("<|"), part["kind"], F.lit("|>"))).otherwise(state["content"]).alias("content"),
            F.when(attached, F.lit("")).otherwise(F.concat(state["text"], F.coalesce(part["text"], F.lit("")))).alias("text"),
            F.when(attached, F.array_append(state["attachments"], record)).otherwise(state["attachments"]).alias("attachments"))

    start = F.struct(F.lit("").alias("content"), F.lit("").alias("text"), F.array().cast(attachments).alias("attachments"))
    return F.aggregate(F.coalesce(parts, F.array().cast(f"array<{PART_TYPE}>")), start, visit, lambda state: F.struct(
        F.concat(state["content"], escape(state["text"])).alias("content"), state["attachments"].alias("attachments")))


def format_conversations(turns: DataFrame, conversation: str = "conv_id", order: str = "turn", role: str = "role",
                         parts: str = "parts", learn: tuple[str, ...] = ("assistant",),
                         costs: TokenCosts = TokenCosts()) -> DataFrame:
    """One row per conversation: ``formatted``, ``loss_spans`` and ``attachments``.

    ``loss_spans`` (start, end) cover the content of the roles in ``learn``;
    ``attachments`` (at, kind, ref, tokens) are in reading order.  Positions
    count characters of ``formatted``.  Turns are ordered by ``order``, then
    by role and content, nulls first; repeated turns stay.  Null roles, texts
    and part lists are empty, parts of an unknown kind are text, and rows with a null
    conversation form one.  Other columns are ignored.  A conversation is one
    output text, so it has to fit into one row.
    """
    flat = turns.select(F.col(conversation).alias("conv_id"), F.struct(
        F.col(order).alias("order"), F.coalesce(F.col(role), F.lit("")).alias("role"),
        _flatten(F.col(parts), costs).alias("body")).alias("turn"))
    rows = flat.groupBy("conv_id").agg(F.array_sort(F.collect_list("turn")).alias("turns"))
    head = F.transform("turns", lambda t: F.concat(F.lit(TURN_START), _escape_role(t["role"]), F.lit("\n")))
    rows = rows.withColumn("heads", head)
    formatted = F.array_join(F.zip_with("turns", "heads", lambda t, h: F.concat(
        h, t["body"]["content"], F.lit(TURN_END + "\n"))), "")

    def place(spans: Column, i: Column) -> Column:
        turn = F.get("turns", i)
        start = F.coalesce(F.get(spans, i - 1)["next"], F.lit(0).cast("long")) + F.length(F.get("heads", i))
        end = start + F.length(turn["body"]["content"])
        return F.array_append(spans, F.struct(start.alias("start"), end.alias("end"),
                                              (end + len(TURN_END) + 1).alias("next")))

    empty = F.array().cast("array<struct<start:bigint,end:bigint,next:bigint>>")
    rows = rows.withColumn("spans", F.aggregate(F.sequence(F.lit(0), F.size("turns") - 1), empty, place))
    both = F.arrays_zip("turns", "spans")
    learned = F.transform(F.filter(both, lambda x: x["turns"]["role"].isin(*learn)),
                          lambda x: F.struct(x["spans"]["start"].alias("start"), x["spans"]["end"].alias("end")))
    attached = F.flatten(F.transform(both, lambda x: F.transform(x["turns"]["body"]["attachments"], lambda a: F.struct(
        (a["at"] + x["spans"]["start"]).alias("at"), a["kind"].alias("kind"), a["ref"].alias("ref"),
        a["tokens"].alias("tokens")))))
    return rows.select(F.col("conv_id").alias(conversation), formatted.alias("formatted"),
                       learned.alias("loss_spans"), attached.alias("attachments"))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted text: ``role`` and ``parts`` (``kind`` and ``text``), unescaped."""
    turns = F.split(formatted, r"<\|im_end\|>\n", -1)
    placeholder = r"<\|(?:image|audio|document)\|>"

    def part(piece: Column) -> Column:
        attached = piece.rlike(f"^{placeholder}$")
        return F.struct(F.when(attached, F.regexp_replace(piece, r"[<|>]", "")).otherwise(F.lit("text")).alias("kind"),
                        F.when(~attached, unescape(piece)).alias("text"))

    def turn(text: Column) -> Column:
        line = F.instr(text, "\n")
        role = F.substr(text, F.lit(len(TURN_START) + 1), line - len(TURN_START) - 1)
        pieces = F.split(F.substr(text, line + 1), rf"(?={placeholder})|(?<=<\|(?:image|audio|document)\|>)", -1)
        return F.struct(_unescape_role(role).alias("role"), F.transform(pieces, part).alias("parts"))

    return F.transform(F.slice(turns, F.lit(1), F.size(turns) - 1), turn)


def read_loss_text(formatted: Column, loss_spans: Column) -> Column:
    """All text under the loss spans, unescaped and joined without anything between."""
    return F.array_join(F.transform(loss_spans, lambda s: unescape(
        F.substr(formatted, (s["start"] + 1).cast("int"), (s["end"] - s["start"]).cast("int")))), "")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format text turns (``conv_id``, ``turn``, ``role``, ``text``) and digest what is read back."""
    made = format_conversations(turns.select("conv_id", "turn", "role", text_part(F.col("text")).alias("parts")))
    made = made.select("conv_id", "formatted", read_turns(F.col("formatted")).alias("turns"),
                       read_loss_text(F.col("formatted"), F.col("loss_spans")).alias("loss"))
    spoken = F.array_join(F.transform("turns", lambda t: F.concat(
        t["role"], F.lit("\n"), F.array_join(F.transform(t["parts"], lambda p: p["text"]), ""), F.lit("\n"))), "")
    return made.select("conv_id", F.size("turns").cast("long").alias("n_turns"),
                       F.sha2(spoken, 256).alias("turns_sha256"), F.length("loss").cast("long").alias("loss_chars"),
                       F.sha2("loss", 256).alias("loss_sha256"), F.length("formatted").cast("long").alias("formatted_chars"))
