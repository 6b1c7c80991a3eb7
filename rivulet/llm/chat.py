"""Format chat turns for training and read them back.

A turn is a role and a list of typed content parts. Each part becomes text: its
own words, or a placeholder for an attachment whose reference and token count
are recorded. Control strings inside texts are escaped, so the markers of the
template occur only where the template put them.

Every turn becomes one segment; a conversation is its segments in turn order.
Nothing is gathered per conversation, however long one gets.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Schema of a content part. ``uri`` refers to an attachment; ``width`` and
#: ``height`` are pixels, ``seconds`` the length of audio, ``pages`` of a document.
PARTS = "array<struct<type string, text string, uri string, width int, height int, seconds double, pages int>>"

OPEN, BODY, CLOSE = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
PLACEHOLDERS = {"image": "<|image|>", "audio": "<|audio|>", "document": "<|document|>"}

#: Strings that this or another common template reads as control marks.
CONTROL = (OPEN, BODY, CLOSE, *PLACEHOLDERS.values(), "<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]")

# A backslash after the first character breaks a control string. One that is
# already broken gets another, so that taking one away restores any text.
_RESTS = {first: "|".join(re.escape(x[1:]) for x in CONTROL if x[0] == first) for first in "<["}
_ESCAPE = "|".join(rf"(?<={re.escape(first)})(?=\\*(?:{rests}))" for first, rests in _RESTS.items())
_UNESCAPE = "|".join(rf"(?<={re.escape(first)})\\(?=\\*(?:{rests}))" for first, rests in _RESTS.items())


def escape(text: Column) -> Column:
    """The text with every control string broken; ``unescape`` restores it."""
    return F.regexp_replace(text, _ESCAPE, r"\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, _UNESCAPE, "")


@dataclass(frozen=True)
class PartVisitor:
    """Turns one content part into formatted text and a count of the tokens its attachment expands to.

    The defaults are those of common encoders: one token per image patch, a
    fixed rate for audio and a fixed budget per document page.
    """

    patch_pixels: int = 28
    audio_tokens_per_second: float = 25.0
    tokens_per_page: int = 1024

    def tokens(self, part: Column) -> Column:
        patches = F.ceil(part["width"] / self.patch_pixels) * F.ceil(part["height"] / self.patch_pixels)
        return (
            F.when(part["type"] == "image", patches)
            .when(part["type"] == "audio", F.ceil(part["seconds"] * self.audio_tokens_per_second))
            .when(part["type"] == "document", part["pages"].cast("bigint") * self.tokens_per_page)
        )

    def placeholder(self, part: Column) -> Column:
        """What stands for an attachment; null for other parts."""
        found = F.lit(None).cast("string")
        for kind, placeholder in PLACEHOLDERS.items():
            found = F.when(part["type"] == kind, F.lit(placeholder)).otherwise(found)
        return found

    def content(self, parts: Column) -> Column:
        """All parts as one text. Texts that follow each other are escaped together,
        so that no control string arises where they meet."""
        known = F.filter(parts, lambda part: part["type"].isin("text", *PLACEHOLDERS))
        marks = F.transform(known, lambda part, i: F.when(part["type"] != "text", i + 1))
        ends = F.concat(F.array(F.lit(0)), F.filter(marks, F.isnotnull), F.array(F.size(known) + 1))

        def stretch(own: Column, i: Column) -> Column:
            """An attachment, none for the first stretch, and the texts up to the next one."""
            start, end = F.get(own["ends"], i), F.get(own["ends"], i + 1)
            texts = F.transform(F.slice(own["parts"], start + 1, end - start - 1), lambda part: F.coalesce(part["text"], F.lit("")))
            attachment = F.coalesce(self.placeholder(F.get(own["parts"], start - 1)), F.lit(""))
            return F.concat(attachment, escape(F.array_join(texts, "")))

        # An array of one element names the two lists, which are then built once and not for each stretch.
        own = F.array(F.struct(known.alias("parts"), ends.alias("ends")))
        joined = F.transform(own, lambda x: F.array_join(
            F.transform(F.sequence(F.lit(0), F.size(x["ends"]) - 2), lambda i: stretch(x, i)), ""))
        return F.when(parts.isNotNull(), F.get(joined, F.lit(0)))


def format_turn(
    role: Column | str, parts: Column | str, *, trained_role: str = "assistant", visitor: PartVisitor = PartVisitor()
) -> Column:
    """One turn as a struct.

    * ``segment``: the formatted text, markers included.
    * ``loss_start``, ``loss_length``: code points of the segment to train on;
      the whole content for ``trained_role``, nothing (length 0) otherwise.
    * ``attachments``: type, reference and expanded tokens of each placeholder,
      in order. Unknown sizes give null tokens.

    A null role is an empty one; a null list of parts and null texts are empty.
    Parts of other types are left out.
    """
    role, parts = (F.col(x) if isinstance(x, str) else x for x in (role, parts))
    head = F.concat(F.lit(OPEN), escape(F.coalesce(role, F.lit(""))), F.lit(BODY))
    content = F.coalesce(visitor.content(parts), F.lit(""))
    attached = F.transform(
        F.filter(parts, lambda part: part["type"].isin(*PLACEHOLDERS)),
        lambda part: F.struct(part["type"].alias("type"), part["uri"].alias("uri"), visitor.tokens(part).alias("tokens")),
    )
    trained = F.coalesce(role == trained_role, F.lit(False))
    return F.struct(
        F.concat(head, content, F.lit(CLOSE)).alias("segment"),
        F.length(head).alias("loss_start"),
        F.when(trained, F.length(content)).otherwise(0).alias("loss_length"),
        F.coalesce(attached, F.array().cast("array<struct<type string, uri string, tokens bigint>>")).alias("attachments"),
    )


def read_turn(turn: Column | str) -> Column:
    """Role, text and trained text of a formatted turn, read from its segment.

    Escaped strings come back as they were; attachments stay as placeholders.
    """
    turn = F.col(turn) if isinstance(turn, str) else turn
    segment = turn["segment"]
    role = F.substring_index(F.substr(segment, F.lit(len(OPEN) + 1)), BODY, 1)
    start = F.length(role) + len(OPEN) + len(BODY)
    content = F.substr(segment, start + 1, F.length(segment) - start - len(CLOSE))
    trained = F.substr(segment, turn["loss_start"] + 1, turn["loss_length"])
    return F.struct(unescape(role).alias("role"), unescape(content).alias("text"), unescape(trained).alias("trained"))
