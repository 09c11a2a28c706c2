"""Conversations as training text with a loss mask.

A :class:`Template` declares how each role's turn is marked, which roles are
learned, and which role may follow which. Control strings that occur inside a
text are escaped, so the formatted text can always be read back. Everything is
built-in column expressions.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START = "start"


@dataclass(frozen=True)
class Template:
    """``turns`` holds the strings before and after a text, by role. Roles not
    named there are written as ``other[0] role other[1] text other[2]``.
    ``follows`` lists, for :data:`START` and each role, the roles allowed next.

    No marker may hold a backslash or begin with its own ending."""

    turns: dict[str, tuple[str, str]] = field(default_factory=lambda: {
        "system": ("<<SYS>>", "<</SYS>>"), "user": ("[INST]", "[/INST]"), "assistant": ("<s>", "</s>")})
    other: tuple[str, str, str] = ("[ROLE]", "[TEXT]", "[/TEXT]")
    learned: tuple[str, ...] = ("assistant",)
    follows: dict[str, tuple[str, ...]] = field(default_factory=lambda: {
        START: ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)})

    def markers(self) -> list[str]:
        return [*[m for pair in self.turns.values() for m in pair], *self.other]

    def __post_init__(self):
        for m in self.markers():
            if len(m) < 2 or "\\" in m or any(m.startswith(m[k:]) for k in range(1, len(m))):
                raise ValueError(f"marker {m!r} cannot be told apart from text")


LLAMA_STYLE = Template()


def _quoted(text: str) -> str:
    return re.sub(r"([^\w\s])", r"\\\1", text)


def escape(text: Column, template: Template) -> Column:
    """Double every backslash, and put one after the first character of every
    control string, which thereby stops being one."""
    heads = "|".join(f"{_quoted(m[0])}(?={_quoted(m[1:])})" for m in template.markers())
    return F.regexp_replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), F.lit(f"({heads})"), F.lit("$1\\\\"))


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, F.lit(r"\\(\\?)"), F.lit("$1"))


def _segment(text: Column, loss: Column | bool) -> Column:
    return F.struct(text.alias("text"), (F.lit(loss) if isinstance(loss, bool) else loss).alias("loss"))


def _turn_segments(turn: Column, template: Template) -> Column:
    role, text = turn["role"], escape(turn["text"], template)
    before = F.concat(F.lit(template.other[0]), escape(role, template), F.lit(template.other[1]))
    after = F.lit(template.other[2])
    for name, (start, end) in template.turns.items():
        before = F.when(role == name, F.lit(start)).otherwise(before)
        after = F.when(role == name, F.lit(end)).otherwise(after)
    return F.array(_segment(before, False), _segment(text, role.isin(*template.learned)), _segment(after, False))


def _order_is_valid(roles: Column, template: Template) -> Column:
    """Run the roles through the machine: a step not listed leads to a state
    that nothing leaves."""
    steps = F.create_map(*[F.lit(x) for state, then in template.follows.items() for role in then
                           for x in (f"{state}>{role}", role)])
    last = F.aggregate(roles, F.lit(START), lambda state, role: F.coalesce(
        F.try_element_at(steps, F.concat(state, F.lit(">"), role)), F.lit("")))
    return ~last.isin("", START)


def format_conversations(turns: DataFrame, template: Template = LLAMA_STYLE) -> DataFrame:
    """``conv_id, segments, valid`` per conversation of ``turns`` (``conv_id,
    turn, role, text``).

    ``segments`` are texts with a loss flag; joined, they are the formatted
    conversation. Only the texts of learned roles carry loss. ``valid`` tells
    whether the roles came in an allowed order; all conversations are returned.
    Null roles and texts count as empty, rows with a null turn come first, rows
    of the same turn are ordered by role and text, and repeated rows stay."""
    row = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    ordered = turns.select("conv_id", row.alias("_row")).groupBy("conv_id").agg(F.sort_array(F.collect_list("_row")).alias("_rows"))
    return ordered.select(
        "conv_id",
        F.flatten(F.transform("_rows", lambda t: _turn_segments(t, template))).alias("segments"),
        _order_is_valid(F.col("_rows.role"), template).alias("valid"),
    )


def _joined(texts: Column) -> Column:
    return F.array_join(texts, "")


def formatted_text(segments: Column) -> Column:
    return _joined(F.transform(segments, lambda s: s["text"]))


def read_turns(formatted: Column, template: Template = LLAMA_STYLE) -> Column:
    """The turns (``role, text``) that a formatted text was made from."""
    forms = [f"{_quoted(a)}.*?{_quoted(b)}" for a, b in template.turns.values()]
    forms.append(".*?".join(_quoted(m) for m in template.other))
    found = F.regexp_extract_all(formatted, F.lit(f"(?s)({'|'.join(forms)})"), F.lit(1))

    def turn(part: Column) -> Column:
        start, middle, end = template.other
        at = F.instr(part, middle)
        role = unescape(F.substring(part, F.lit(len(start) + 1), at - len(start) - 1))
        text = F.substring(part, at + len(middle), F.length(part) - at - len(middle) - len(end) + 1)
        for name, (before, after) in template.turns.items():
            here = F.startswith(part, F.lit(before))
            role = F.when(here, F.lit(name)).otherwise(role)
            text = F.when(here, F.substring(part, F.lit(len(before) + 1), F.length(part) - len(before) - len(after))).otherwise(text)
        return F.struct(role.alias("role"), unescape(text).alias("text"))

    return F.transform(found, turn)


def digests(conversations: DataFrame, template: Template = LLAMA_STYLE) -> DataFrame:
    """What can be read back from each formatted conversation, as counts and
    SHA-256 digests: its turns, and the text under the loss mask."""
    read = conversations.select(
        "conv_id", "valid", formatted_text(F.col("segments")).alias("_formatted"),
        unescape(_joined(F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: s["text"]))).alias("_learned"),
    ).withColumn("_turns", read_turns(F.col("_formatted"), template))
    whole = _joined(F.transform("_turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))))
    return read.select(
        "conv_id",
        F.size("_turns").cast("bigint").alias("n_turns"),
        F.sha2(whole, 256).alias("turns_sha256"),
        F.length("_learned").cast("bigint").alias("loss_chars"),
        F.sha2("_learned", 256).alias("loss_sha256"),
        F.length("_formatted").cast("bigint").alias("formatted_chars"),
        "valid",
    )
