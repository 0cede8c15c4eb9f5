"""Normalise chat records in mixed layouts to canonical turns using schema fingerprints.

A record's fingerprint is the hash of its nested field paths, such as ``messages[].role``. Only
paths read by at least one layout are hashed, so extra fields and field order do not matter.
Layouts are declarative and are compiled here into native Spark expressions.
"""

from __future__ import annotations

import hashlib
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURNS_TYPE = "array<struct<role: string, text: string>>"
_MAX_DEPTH = 6
# JSON up to this size is within Spark's limits for a variant and for one string inside it.
_SAFE_BYTES = 16 * 2**20


def _get_path(value: Column, path: str, data_type: str) -> Column:
    return F.try_variant_get(value, f"$.{path}" if path else "$", data_type)


def _get_text(value: Column, path: str) -> Column:
    """Extract the text at a path, joining array elements (``[]``) with newlines."""
    array_path, is_array, element_path = path.partition("[].")
    if not is_array:
        return _get_path(value, path, "string")
    elements = _get_path(value, array_path, "array<variant>")
    return F.array_join(
        F.transform(elements, lambda element: _get_text(element, element_path)), "\n"
    )


def _build_turn(role: Column, text: Column) -> Column:
    return F.struct(role.alias("role"), text.alias("text"))


def _lookup(mapping: Mapping[str, str], key: Column) -> Column:
    entries = F.create_map(
        *(F.lit(part) for entry in mapping.items() for part in entry)
    )
    return F.try_element_at(entries.cast("map<string, string>"), key)


@dataclass(frozen=True)
class Fields:
    """Builds one turn with a fixed role by joining the non-empty fields with blank lines."""

    role: str
    paths: Sequence[str]

    def turns(self, record: Column) -> Column:
        """Return a single-turn array, or an empty array if the record has none of the fields."""
        texts = F.array_compact(
            F.array(*(_get_text(record, path) for path in self.paths))
        )
        turn = _build_turn(
            F.lit(self.role), F.array_join(F.array_remove(texts, ""), "\n\n")
        )
        return F.slice(F.array(turn), 1, F.size(texts))


@dataclass(frozen=True)
class Messages:
    """Builds one turn per array element, using the first non-null field listed in `texts`."""

    path: str
    role: str
    texts: Sequence[str]
    role_names: Mapping[str, str] = field(default_factory=dict)

    @property
    def paths(self) -> list[str]:
        """The full paths of the role and text fields."""
        return [f"{self.path}[].{name}" for name in (self.role, *self.texts)]

    def turns(self, record: Column) -> Column:
        """Return the turns in array order. A missing role or text becomes an empty string."""

        def to_turn(message: Column) -> Column:
            role = _get_text(message, self.role)
            text = F.coalesce(
                *(_get_text(message, path) for path in self.texts), F.lit("")
            )
            return _build_turn(
                F.coalesce(_lookup(self.role_names, role), role, F.lit("")), text
            )

        turns = F.transform(_get_path(record, self.path, "array<variant>"), to_turn)
        return F.coalesce(turns, F.array().cast(TURNS_TYPE))


Layout = Sequence[Fields | Messages]

_SYSTEM = Fields("system", ["system"])
LAYOUTS: Mapping[str, Layout] = {
    "messages": [_SYSTEM, Messages("messages", "role", ["content[].text", "content"])],
    "speakers": [
        _SYSTEM,
        Messages(
            "conversations", "from", ["value"], {"human": "user", "gpt": "assistant"}
        ),
    ],
    "parts": [Messages("contents", "role", ["parts[].text"], {"model": "assistant"})],
    "instruction": [
        _SYSTEM,
        Fields("user", ["instruction", "input", "context"]),
        Fields("assistant", ["output", "response"]),
    ],
    "prompt": [
        _SYSTEM,
        Fields("user", ["prompt"]),
        Fields("assistant", ["completion", "response"]),
    ],
    "question": [
        _SYSTEM,
        Fields("user", ["context", "question"]),
        Fields("assistant", ["answer"]),
    ],
}


def field_paths(record: Column, max_depth: int = _MAX_DEPTH) -> Column:
    """Return the sorted, distinct paths to a variant's non-null values, down to `max_depth`."""

    def build_node(path: Column, value: Column) -> Column:
        return F.struct(path.alias("path"), value.alias("value"))

    def expand_node(parent: Column) -> Column:
        fields = F.map_entries(_get_path(parent.value, "", "map<string, variant>"))
        elements = _get_path(parent.value, "", "array<variant>")
        return F.coalesce(
            F.transform(
                fields,
                lambda entry: build_node(
                    F.concat_ws(".", parent.path, entry.key), entry.value
                ),
            ),
            F.transform(
                elements,
                lambda element: build_node(F.concat(parent.path, F.lit("[]")), element),
            ),
            F.array(parent),
        )

    nodes = F.array(build_node(F.lit(None).cast("string"), record))
    for _ in range(max_depth):
        nodes = F.flatten(F.transform(nodes, expand_node))
    non_null_nodes = F.filter(
        nodes, lambda node: node.path.isNotNull() & ~F.is_variant_null(node.value)
    )
    return F.array_sort(F.array_distinct(non_null_nodes["path"]))


def _index_layouts_by_fingerprint(layouts: Mapping[str, Layout]) -> dict[str, str]:
    """Map each path subset's fingerprint to the first layout that reads all of those paths."""
    index = {}
    for name, layout in layouts.items():
        paths = sorted({path for part in layout for path in part.paths})
        for size in range(1, len(paths) + 1):
            for subset in combinations(paths, size):
                index.setdefault(
                    hashlib.sha256("\n".join(subset).encode()).hexdigest(), name
                )
    return index


def _parse_json(text: Column) -> Column:
    """Parse JSON into a variant, returning null if malformed and raising if too large."""
    size = F.octet_length(text)
    is_oversized = (size > _SAFE_BYTES) & F.json_object_keys(text).isNotNull()
    message = F.format_string(
        "a chat record of %d bytes is too large to read; split it", size
    )
    return F.coalesce(
        F.try_parse_json(text), F.when(is_oversized, F.raise_error(message))
    )


def _known_paths(layouts: Mapping[str, Layout]) -> list[str]:
    return sorted(
        {path for layout in layouts.values() for part in layout for path in part.paths}
    )


def _max_path_depth(layouts: Mapping[str, Layout]) -> int:
    paths = _known_paths(layouts)
    return max(_MAX_DEPTH, *(1 + path.count(".") + path.count("[]") for path in paths))


def _fingerprint(paths: Column, layouts: Mapping[str, Layout]) -> Column:
    return F.sha2(
        F.array_join(F.array_intersect(paths, F.lit(_known_paths(layouts))), "\n"), 256
    )


def _extract_turns(
    layout_name: Column, record: Column, layouts: Mapping[str, Layout]
) -> Column:
    branches = (
        F.when(layout_name == name, F.concat(*(part.turns(record) for part in layout)))
        for name, layout in layouts.items()
    )
    return F.coalesce(*branches)


def concat_turns(records: Column, layouts: Mapping[str, Layout] = LAYOUTS) -> Column:
    """Concatenate the turns from an array of JSON records, for chats too long for one record.

    Each record is parsed as in `canonical_turns`. The result is null if any record has null turns.
    """

    def get_turns(record: Column) -> Column:
        fingerprint = _fingerprint(
            field_paths(record, _max_path_depth(layouts)), layouts
        )
        # Wrap the lookup in a single-element array so it is evaluated once for all comparisons.
        layout = F.array(_lookup(_index_layouts_by_fingerprint(layouts), fingerprint))
        return F.transform(layout, lambda name: _extract_turns(name, record, layouts))[
            0
        ]

    return F.flatten(F.transform(F.transform(records, _parse_json), get_turns))


def canonical_turns(
    records: DataFrame,
    layouts: Mapping[str, Layout] = LAYOUTS,
    *,
    id_column: str = "conv_id",
    record_column: str = "record",
) -> DataFrame:
    """Parse each record (JSON text or a nested column) with the layout matching its fingerprint.

    Null, malformed and unmatched records are kept with a null layout and null turns; their paths
    show what a new layout would need to read. Rows are processed independently, so duplicates and
    null ids are preserved and empty input gives an empty result. Other columns are ignored.
    A record too large for a Spark variant raises an error; split it and use `concat_turns` instead.

    Returns:
        The id, ``field_paths``, ``fingerprint``, ``layout`` and ``turns`` (`TURNS_TYPE`) columns.
    """
    text = records[record_column]
    if records.schema[record_column].dataType.typeName() in (
        "struct",
        "map",
        "variant",
    ):
        text = F.to_json(text)
    parsed_df = records.select(
        records[id_column].alias("id"), _parse_json(text).alias("record")
    )
    return (
        parsed_df.withColumn(
            "field_paths", field_paths(parsed_df.record, _max_path_depth(layouts))
        )
        .withColumn("fingerprint", _fingerprint(F.col("field_paths"), layouts))
        .withColumn(
            "layout",
            _lookup(_index_layouts_by_fingerprint(layouts), F.col("fingerprint")),
        )
        .withColumn("turns", _extract_turns(F.col("layout"), parsed_df.record, layouts))
        .drop("record")
        .withColumnRenamed("id", id_column)
    )
