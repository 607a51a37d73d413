"""Chat records of any layout as training text with a loss mask.

A record's layout is known by its fingerprint: a hash of those nested field
paths that any layout uses, whatever the values and whatever other fields stand
beside them. It selects a declarative mapping to canonical turns of role and text. Turns are written with control strings around role and text;
texts are escaped so that no control string, of this template or another, can
arise inside them, and unescaping gives back every character.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import combinations
from operator import or_

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, MIDDLE, END = "<|start|>", "<|text|>", "<|end|>"
_TURN = re.compile(re.escape(START) + "(.*?)" + re.escape(MIDDLE) + "(.*?)" + re.escape(END), re.DOTALL)


@dataclass(frozen=True)
class Layout:
    """Where a layout keeps its turns: fields of the elements of a list, or
    one field per turn with its role, of which some may be missing; and the
    canonical names of its roles."""

    name: str
    turns: tuple[str, str, str] | None = None
    fields: tuple[tuple[str, str], ...] = ()
    roles: tuple[tuple[str, str], ...] = ()
    optional: tuple[str, ...] = ()

    def paths(self) -> list[str]:
        """The nested field paths that a record of this layout may have."""
        if self.turns:
            items, role, text = self.turns
            return [f"{items}[]", f"{items}[].{role}", f"{items}[].{text}"]
        return [f for f, _ in self.fields]

    def fingerprints(self) -> list[Column]:
        """Those of all records of this layout: an empty list has no fields, and optional ones may be missing."""
        if self.turns:
            held = [self.paths()[:1], self.paths()]
        else:
            held = [[p for p in self.paths() if p not in missing]
                    for n in range(len(self.optional) + 1) for missing in combinations(self.optional, n)]
        return [fingerprint(F.array(*map(F.lit, sorted(paths)))) for paths in held]

    def canonical(self, record: Column) -> Column:
        turn = lambda role, text: F.struct(F.coalesce(role, F.lit("")).alias("role"), F.coalesce(text, F.lit("")).alias("text"))
        if self.turns:
            items, role, text = self.turns
            parsed = F.from_json(record, f"`{items}` array<struct<`{role}`:string,`{text}`:string>>")
            return F.transform(parsed[items], lambda t: turn(self._role(t[role]), t[text]))
        parsed = F.from_json(record, ", ".join(f"`{f}` string" for f, _ in self.fields))
        turns = F.array(*[F.when(parsed[f].isNotNull(), turn(F.lit(role), parsed[f])) for f, role in self.fields])
        return F.array_compact(turns)

    def _role(self, role: Column) -> Column:
        for given, canonical in self.roles:
            role = F.when(role == given, canonical).otherwise(role)
        return role


LAYOUTS = (
    Layout("messages", turns=("messages", "role", "content")),
    Layout("conversations", turns=("conversations", "from", "value"), roles=(("human", "user"), ("gpt", "assistant"))),
    Layout("turns", turns=("turns", "role", "text")),
    Layout("instruction", fields=(("system", "system"), ("instruction", "user"), ("input", "user"), ("output", "assistant")),
           optional=("system", "input")),
    Layout("prompt", fields=(("system", "system"), ("prompt", "user"), ("completion", "assistant")), optional=("system",)),
    Layout("prompt with response", fields=(("system", "system"), ("prompt", "user"), ("response", "assistant")), optional=("system",)),
)


def fingerprint(paths: Column) -> Column:
    """The hash of a sorted array of field paths."""
    return F.xxhash64(F.array_join(paths, "\n"))


def field_paths(record: Column, layouts: tuple[Layout, ...]) -> Column:
    """The sorted nested field paths of a JSON record that the layouts use; NULL where it is no JSON object.

    Where a known list of turns is present, fields beside it do not count. A field
    that holds a list or an object is marked, for it is no text.
    """
    nested = lambda value: F.coalesce(F.regexp_extract(F.schema_of_variant(value), "^(ARRAY|OBJECT)", 1), F.lit(""))
    names = lambda fields, prefix: F.transform(F.map_entries(fields), lambda e: F.concat(F.lit(prefix), e["key"], nested(e["value"])))
    known = lambda paths, of: F.array_sort(F.array_intersect(paths, F.array(*map(F.lit, of))))
    value = F.try_parse_json(record)
    top = F.try_variant_get(value, "$", "map<string,variant>")
    lists = F.array().cast("array<string>")
    for items in sorted({layout.turns[0] for layout in layouts if layout.turns}):
        turns = F.try_variant_get(value, f"$.{items}", "array<map<string,variant>>")
        inside = F.flatten(F.transform(turns, lambda t: names(F.coalesce(t, F.create_map().cast("map<string,variant>")), f"{items}[].")))
        lists = F.concat(lists, F.coalesce(F.concat(F.array(F.lit(f"{items}[]")), inside), F.array().cast("array<string>")))
    lists = known(lists, sorted({p for layout in layouts if layout.turns for p in layout.paths()}))
    fields = known(names(top, ""), sorted({p for layout in layouts if not layout.turns for p in layout.paths()}))
    return F.when(top.isNotNull(), F.when(F.size(lists) > 0, lists).otherwise(fields))


def canonical_turns(records: DataFrame, record_col: str, layouts: tuple[Layout, ...] = LAYOUTS) -> DataFrame:
    """`records` with `fingerprint`, `layout` and `turns`, an array of (role, text).

    NULL roles and texts are empty, and an empty list gives no turns. Fields that
    no layout uses are ignored. A record that is NULL, no valid JSON or of an
    unknown layout has NULL turns and a NULL layout; so has one whose texts are
    lists or objects.
    """
    with_print = records.withColumn("fingerprint", fingerprint(field_paths(F.col(record_col), layouts)))
    name, turns = F.lit(None).cast("string"), F.lit(None).cast("array<struct<role:string,text:string>>")
    for layout in layouts:
        same = reduce(or_, [F.col("fingerprint") == known for known in layout.fingerprints()])
        name, turns = F.when(same, layout.name).otherwise(name), F.when(same, layout.canonical(F.col(record_col))).otherwise(turns)
    return with_print.withColumn("layout", name).withColumn("turns", turns)


def turns_as_records(rows: DataFrame, id_col: str, turn_col: str, role_col: str, text_col: str) -> DataFrame:
    """One JSON record per conversation from a table of one row per turn.

    Turns stand in the order of `turn_col`, those of equal number by role and
    text; repeated rows stay. NULLs come first and NULL texts are empty. Rows without
    an id make up one conversation without an id. An empty table gives none.
    """
    turn = F.struct(F.col(turn_col).alias("at"), F.coalesce(F.col(role_col), F.lit("")).alias("role"),
                    F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    grouped = rows.groupBy(id_col).agg(F.sort_array(F.collect_list(turn)).alias("all"))
    turns = F.transform("all", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text")))
    return grouped.select(id_col, F.to_json(F.struct(turns.alias("turns"))).alias("record"))


def escaped(text: str) -> str:
    """`text` with every `<` and `[` parted from what follows, so that no control string is left."""
    return text.replace("\\", "\\\\").replace("<", "<\\").replace("[", "[\\")


def unescaped(text: str) -> str:
    return text.replace("<\\", "<").replace("[\\", "[").replace("\\\\", "\\")


def render(turns: list[dict[str, str]], trained: str = "assistant") -> tuple[str, list[dict[str, int]]]:
    """The formatted conversation and the (start, end) places of the texts to learn."""
    out, spans, length = [], [], 0
    for turn in turns:
        head, text = START + escaped(turn["role"]) + MIDDLE, escaped(turn["text"])
        if turn["role"] == trained:
            spans.append({"start": length + len(head), "end": length + len(head) + len(text)})
        out.append(head + text + END)
        length += len(out[-1])
    return "".join(out), spans


def read_back(formatted: str) -> list[dict[str, str]]:
    """The turns of a formatted conversation."""
    return [{"role": unescaped(m[1]), "text": unescaped(m[2])} for m in _TURN.finditer(formatted)]


_SPANS = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
_TURNS = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))


def _rendered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [(None, None) if t is None else render(t) for t in batch["turns"].to_pylist()]
        yield pa.RecordBatch.from_arrays([batch["id"], batch["layout"], pa.array([r[0] for r in rows], pa.string()),
                                          pa.array([r[1] for r in rows], _SPANS)], ["id", "layout", "formatted", "loss_spans"])


def format_chats(records: DataFrame, id_col: str, record_col: str = "record", layouts: tuple[Layout, ...] = LAYOUTS) -> DataFrame:
    """One row per record: id, layout, formatted text and loss_spans, the places
    (in code points) of the assistant's texts. Other columns are ignored."""
    rows = records.select(F.col(id_col).cast("long").alias("id"), F.col(record_col).alias("record"))
    turns = canonical_turns(rows, "record", layouts).select("id", "layout", "turns")
    return turns.mapInArrow(_rendered, "id long, layout string, formatted string, loss_spans array<struct<start:bigint,end:bigint>>"
                            ).withColumnRenamed("id", id_col)


def _parsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        turns, learnt = [], []
        for text, spans in zip(batch["formatted"].to_pylist(), batch["loss_spans"].to_pylist()):
            turns.append(None if text is None else read_back(text))
            learnt.append(None if text is None else [unescaped(text[s["start"]:s["end"]]) for s in spans])
        yield pa.RecordBatch.from_arrays([batch["id"], batch["formatted"], pa.array(turns, _TURNS), pa.array(learnt, pa.list_(pa.string()))],
                                         ["id", "formatted", "turns", "learnt"])


def parse_chats(formatted: DataFrame, id_col: str) -> DataFrame:
    """Formatted chats read back: id, formatted, turns, and `learnt`, the texts under the loss mask."""
    rows = formatted.select(F.col(id_col).alias("id"), "formatted", "loss_spans")
    return rows.mapInArrow(_parsed, "id long, formatted string, turns array<struct<role:string,text:string>>, learnt array<string>"
                           ).withColumnRenamed("id", id_col)
