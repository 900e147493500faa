"""Chat records of several layouts as marked-up training text.

Chat collections come as a prompt and a response, as an instruction with an
input, or as lists of messages under different names. Read together (for
instance by ``spark.read.json``), they form one table whose columns are null
where a record's own layout has no such field. A record's layout is recognised
by the fingerprint of the field paths that it fills; each known fingerprint
selects a declared mapping to turns of (role, text).

Turns are then written between the marks of a template. Control strings inside
texts are escaped, so a text cannot open or close a turn, and `read_turns` gives
back the very turns. Segments say which parts of the text the loss counts.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

TURNS = "array<struct<role:string,text:string>>"


@dataclass(frozen=True)
class Layout:
    """A mapping of field paths to turns.

    ``fields``: (path, role) of each turn in order, for flat records; or
    ``messages``: the list's column with its fields for role and text. Paths in
    ``optional`` may be missing from a record. ``roles``: other names that the
    layout has for roles; any further role is kept as it is.
    """

    name: str
    fields: tuple[tuple[str, str], ...] = ()
    messages: tuple[str, str, str] | None = None
    optional: tuple[str, ...] = ()
    roles: tuple[tuple[str, str], ...] = ()

    def paths(self) -> list[str]:
        if self.messages:
            column, role, text = self.messages
            return [column, f"{column}[].{role}", f"{column}[].{text}"]
        return [path for path, _ in self.fields]

    def path_sets(self) -> list[list[str]]:
        """Every set of paths that a record of this layout may fill."""
        needed = [p for p in self.paths() if p not in self.optional]
        return [
            sorted([*needed, *more]) for n in range(len(self.optional) + 1) for more in combinations(self.optional, n)
        ]


LAYOUTS = (
    Layout("messages", messages=("messages", "role", "content"), optional=("messages[].role", "messages[].content")),
    Layout("conversations", messages=("conversations", "from", "value"),
           optional=("conversations[].from", "conversations[].value"), roles=(("human", "user"), ("gpt", "assistant"))),
    Layout("instruction", (("system", "system"), ("instruction", "user"), ("input", "user"), ("output", "assistant")),
           optional=("system", "input")),
    Layout("prompt and response", (("system", "system"), ("prompt", "user"), ("response", "assistant")), optional=("system",)),
    Layout("prompt and completion", (("prompt", "user"), ("completion", "assistant"))),
    Layout("question and answer", (("question", "user"), ("answer", "assistant"))),
)


def _filled_paths(schema: T.StructType, layouts: tuple[Layout, ...]) -> Column:
    """The paths, among those that some layout uses, which a record fills."""
    known = {path for layout in layouts for path in layout.paths()}
    found = []
    for field in schema:
        if field.name not in known:
            continue
        column, kind = F.col(field.name), field.dataType
        found.append(F.when(column.isNotNull(), F.lit(field.name)))
        if isinstance(kind, T.ArrayType) and isinstance(kind.elementType, T.StructType):
            for name in kind.elementType.names:
                if (path := f"{field.name}[].{name}") in known:
                    found.append(F.when(F.exists(column[name], lambda x: x.isNotNull()), F.lit(path)))
    return F.array_sort(F.array_compact(F.array(*found))) if found else F.array().cast("array<string>")


def _fingerprint(paths: Column) -> Column:
    return F.xxhash64(F.array_join(paths, "\n"))


def _turns(layout: Layout, schema: T.StructType) -> Column:
    turn = lambda role, text: F.struct(role.cast("string").alias("role"), F.coalesce(text.cast("string"), F.lit("")).alias("text"))
    if layout.messages:
        column, role, text = layout.messages
        names = schema[column].dataType.elementType.names
        value = lambda x, name: x[name].cast("string") if name in names else F.lit(None).cast("string")

        def spoken(x: Column) -> Column:
            given = F.coalesce(value(x, role), F.lit(""))
            return F.coalesce(*(F.when(given == own, F.lit(usual)) for own, usual in layout.roles), given)

        return F.transform(column, lambda x: turn(spoken(x), value(x, text)))
    given = [(path, role) for path, role in layout.fields if path in schema.names]
    return F.array_compact(F.array(*(F.when(F.col(p).isNotNull(), turn(F.lit(r), F.col(p))) for p, r in given)))


def _applies(layout: Layout, schema: T.StructType) -> bool:
    """Whether the table has the columns that the layout needs, in the right form."""
    if layout.messages:
        kind = schema[layout.messages[0]].dataType if layout.messages[0] in schema.names else None
        return isinstance(kind, T.ArrayType) and isinstance(kind.elementType, T.StructType)
    return all(path in schema.names for path, _ in layout.fields if path not in layout.optional)


def canonical_turns(records: DataFrame, layouts: tuple[Layout, ...] = LAYOUTS) -> DataFrame:
    """The given columns with ``layout`` (its name) and ``turns``.

    Columns that no layout uses do not change the fingerprint. A record that
    fits no layout, or mixes two, has a null layout and no turns; null texts and
    roles in a list of messages are empty. Repeated records stay. Columns named
    ``layout`` or ``turns`` in the input are replaced.
    """
    records = records.drop("layout", "turns")
    mark = _fingerprint(_filled_paths(records.schema, layouts))
    name, turns = F.lit(None).cast("string"), F.array().cast(TURNS)
    for layout in layouts:
        if _applies(layout, records.schema):
            known = [_fingerprint(F.array(*map(F.lit, paths))) for paths in layout.path_sets()]
            fits = F.col("_paths").isin(*known)
            name = F.when(fits, F.lit(layout.name)).otherwise(name)
            turns = F.when(fits, _turns(layout, records.schema).cast(TURNS)).otherwise(turns)
    return records.select("*", mark.alias("_paths")).select(*records.columns, name.alias("layout"), turns.alias("turns"))


@dataclass(frozen=True)
class Template:
    """Marks around each turn: ``start`` role ``middle`` text ``end``.

    No mark may begin with a character that it also ends with, so that no text
    before it can hide where it starts.
    """

    start: str = "<|im_start|>"
    middle: str = "<|im_sep|>"
    end: str = "<|im_end|>"


#: Strings that usual tokenizers read as control tokens; escaped besides a template's own marks.
CONTROL = ("<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>", "<|endoftext|>", "<|startoftext|>")


def _pattern(template: Template, slashes: str) -> str:
    """A control string with ``slashes`` behind its first character."""
    marks = sorted({template.start, template.middle, template.end, *CONTROL}, key=lambda m: (-len(m), m))
    return "|".join(rf"(?<=\Q{m[0]}\E){slashes}(?=\\*\Q{m[1:]}\E)" for m in marks)


def escape(text: Column, template: Template = Template()) -> Column:
    """Put a backslash behind the first character of every control string; one
    that has backslashes there already gets one more, so `unescape` is exact."""
    return F.regexp_replace(text, _pattern(template, ""), r"\\")


def unescape(text: Column, template: Template = Template()) -> Column:
    return F.regexp_replace(text, _pattern(template, r"\\"), "")


def format_turns(chats: DataFrame, template: Template = Template()) -> DataFrame:
    """The given columns with ``segments`` (text, loss) and ``formatted``, their
    texts put together.

    The loss counts the texts of the assistant's turns, not the marks. Without
    turns both are empty. Columns of these names in the input are replaced.
    """
    chats = chats.drop("segments", "formatted")
    piece = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))
    no = F.lit(False)
    parts = F.transform(
        "turns",
        lambda t: F.array(
            piece(F.concat(F.lit(template.start), escape(t["role"], template), F.lit(template.middle)), no),
            piece(escape(t["text"], template), t["role"] == "assistant"),
            piece(F.lit(template.end), no),
        ),
    )
    return chats.select("*", F.flatten(parts).alias("segments")).select(
        "*", F.array_join(F.transform("segments", lambda s: s["text"]), "").alias("formatted")
    )


def read_turns(formatted: Column, template: Template = Template()) -> Column:
    """The turns of a formatted text, as they were before formatting."""
    whole = F.split(formatted, rf"\Q{template.end}\E")
    halves = F.transform(
        F.slice(whole, 1, F.size(whole) - 1), lambda x: F.split(F.substr(x, F.lit(len(template.start) + 1)), rf"\Q{template.middle}\E")
    )
    return F.transform(
        halves, lambda x: F.struct(unescape(x[0], template).alias("role"), unescape(x[1], template).alias("text"))
    )


def trained_text(segments: Column, template: Template = Template()) -> Column:
    """All text that the loss counts, as it was before formatting."""
    counted = F.filter(segments, lambda s: s["loss"])
    return F.array_join(F.transform(counted, lambda s: unescape(s["text"], template)), "")


def as_records(rows: DataFrame) -> DataFrame:
    """One record with a list of messages for each ``conv_id``, from a row per turn.

    Messages are ordered by turn, null last, then role and text; repeated rows
    stay, and rows without a conv_id form one conversation.
    """
    order = [F.isnull("turn").alias("late"), "turn", *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text"))]
    said = F.array_sort(F.collect_list(F.struct(*order)))
    message = lambda x: F.struct(x["role"].alias("role"), x["text"].alias("content"))
    return rows.groupBy("conv_id").agg(F.transform(said, message).alias("messages"))


def format_digests(rows: DataFrame) -> DataFrame:
    """Format conversations given as a row per turn, and read them back: digests of
    the turns and of the text that the loss counts, for comparison with the input."""
    done = format_turns(canonical_turns(as_records(rows)))
    line = lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))
    return done.select(
        "conv_id", "formatted", read_turns(F.col("formatted")).alias("turns"), trained_text(F.col("segments")).alias("trained")
    ).select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(F.transform("turns", line), ""), 256).alias("turns_sha256"),
        F.length("trained").cast("long").alias("loss_chars"),
        F.sha2("trained", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
