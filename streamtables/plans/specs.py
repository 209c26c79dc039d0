"""Declarative table, view and statement-set specifications.

A table spec names a topic, its message format and an ordered list of fields. A field is
physical (carried in the message), computed (``AS expr``, Spark SQL over earlier fields)
or metadata (read from the envelope, such as ``partition`` and ``offset``). One watermark
clause declares the event-time column and its tolerated disorder.

``TableSpec.from_resource`` accepts the resource shape of the platform's table objects:
``fields`` as an ordered list of one-entry maps, or as a plain map, whose fields count in name
order, with the reserved key ``watermark``.
"""

from __future__ import annotations

import json
import re
from dataclasses import dataclass, field
from typing import Any, Mapping

from streamtables.sources.formats import FORMATS

CONNECTORS = ("kafka", "upsert-kafka")
STARTUP_MODES = ("earliest-offset", "latest-offset", "group-offsets", "timestamp", "specific-offsets")
_POSITIONS = {"timestamp": "scan.startup.timestamp-millis", "specific-offsets": "scan.startup.specific-offsets"}
METADATA_KEYS = ("key", "topic", "partition", "offset", "timestamp")

_WATERMARK = re.compile(
    r"^\s*FOR\s+`?(?P<col>[^`\s]+)`?\s+AS\s+`?(?P=col)`?\s*-\s*INTERVAL\s+'(?P<n>[0-9.]+)'\s+(?P<unit>[A-Za-z]+)\s*$",
    re.IGNORECASE,
)
_QUOTED = re.compile(r"('(?:[^']|'')*')")
_METADATA = re.compile(r"^\s*(?P<type>.+?)\s+METADATA(\s+FROM\s+'(?P<key>\w+)')?(\s+VIRTUAL)?\s*$", re.IGNORECASE)


def lenient_casts(expr: str) -> str:
    """The expression with casts that give NULL for text they can't convert.

    One bad reading must not stop a stream. A column cast to DOUBLE is read as readings are.
    """
    parts = _QUOTED.split(expr)
    for i in range(0, len(parts), 2):
        parts[i] = re.sub(r"\bCAST\s*\(\s*(`[^`]+`|\w+)\s+AS\s+DOUBLE\s*\)", r"parse_double(\1)", parts[i], flags=re.IGNORECASE)
        parts[i] = re.sub(r"\bCAST\s*\(", "TRY_CAST(", parts[i], flags=re.IGNORECASE)
    return "".join(parts)


@dataclass(frozen=True)
class Field:
    """One column of a table: physical, computed or envelope metadata."""

    name: str
    type: str | None = None
    expr: str | None = None
    metadata: str | None = None

    @property
    def kind(self) -> str:
        if self.expr is not None:
            return "computed"
        if self.metadata is not None:
            return "metadata"
        return "physical"

    @staticmethod
    def parse(name: str, text: str) -> "Field":
        """A field from its declaration text: ``TYPE``, ``AS expr`` or ``TYPE METADATA``."""
        text = str(text).strip()
        if text[:3].upper() == "AS ":
            return Field(name, expr=lenient_casts(text[3:].strip()))
        m = _METADATA.match(text)
        if m:
            key = m.group("key") or name
            if key not in METADATA_KEYS:
                raise ValueError(f"unknown metadata key {key!r} for field {name!r}")
            return Field(name, type=m.group("type").strip(), metadata=key)
        if not text:
            raise ValueError(f"field {name!r} has no type")
        return Field(name, type=text)


def parse_watermark(text: str) -> tuple[str, str]:
    """``FOR ts AS ts - INTERVAL '5' SECOND`` to ``("ts", "5 seconds")``."""
    m = _WATERMARK.match(text)
    if not m:
        raise ValueError(f"unsupported watermark clause: {text!r}")
    unit = m.group("unit").lower().rstrip("s") + "s"
    return m.group("col"), f"{m.group('n')} {unit}"


@dataclass(frozen=True)
class TableSpec:
    """A topic read or written as a table."""

    name: str
    fields: tuple[Field, ...]
    topic: str
    connector: str = "kafka"
    value_format: str = "json"
    key_format: str | None = None
    primary_key: tuple[str, ...] = ()
    watermark: tuple[str, str] | None = None
    ignore_parse_errors: bool = True
    fail_on_missing_field: bool = False
    startup_mode: str = "latest-offset"
    startup_position: str | int | None = None
    properties: Mapping[str, str] = field(default_factory=dict)

    def __post_init__(self):
        if self.connector not in CONNECTORS:
            raise ValueError(f"table {self.name!r}: connector {self.connector!r} is not one of {CONNECTORS}")
        if not self.fields:
            raise ValueError(f"table {self.name!r}: no fields")
        if not self.topic:
            raise ValueError(f"table {self.name!r}: no topic")
        for kind, chosen in (("value", self.value_format), ("key", self.key_format or "json")):
            if chosen not in FORMATS:
                raise ValueError(f"table {self.name!r}: {kind} format {chosen!r} is not one of {FORMATS}")
        if self.value_format == "raw" and len(self.physical) != 1:
            raise ValueError(f"table {self.name!r}: a raw message holds exactly one physical column")
        names = [f.name for f in self.fields]
        if len(set(names)) != len(names):
            raise ValueError(f"table {self.name!r}: repeated field names")
        if self.connector == "upsert-kafka":
            if not self.primary_key:
                raise ValueError(f"upsert table {self.name!r} needs a primary key")
            if not self.key_format:
                raise ValueError(f"upsert table {self.name!r} needs a key format")
        missing = [k for k in self.primary_key if k not in names]
        if missing:
            raise ValueError(f"table {self.name!r}: primary key columns {missing} are not fields")
        if self.watermark and self.watermark[0] not in names:
            raise ValueError(f"table {self.name!r}: watermark column {self.watermark[0]!r} is not a field")

    @property
    def physical(self) -> tuple[Field, ...]:
        return tuple(f for f in self.fields if f.kind == "physical")

    @property
    def column_names(self) -> list[str]:
        return [f.name for f in self.fields]

    @property
    def physical_names(self) -> list[str]:
        return [f.name for f in self.physical]

    @property
    def is_upsert(self) -> bool:
        return self.connector == "upsert-kafka"

    def kafka_options(self) -> dict[str, str]:
        """Options for Spark's Kafka source or sink, ``properties.*`` forwarded."""
        opts = {f"kafka.{k}": str(v) for k, v in self.properties.items()}
        opts["subscribe"] = self.topic
        return opts | self.start_options()

    def start_options(self) -> dict[str, str]:
        """Where Spark's Kafka source begins, for every startup mode.

        ``group-offsets`` has no counterpart, as Spark keeps positions in its checkpoints; such
        a table starts at the latest offset.
        """
        if self.startup_mode == "timestamp":
            return {"startingTimestamp": str(int(self.startup_position))}
        if self.startup_mode == "specific-offsets":
            # partition:0,offset:42;partition:1,offset:300
            pairs = [dict(f.split(":") for f in p.split(",")) for p in str(self.startup_position).split(";") if p]
            return {"startingOffsets": json.dumps({self.topic: {p["partition"]: int(p["offset"]) for p in pairs}})}
        return {"startingOffsets": "earliest" if self.startup_mode == "earliest-offset" else "latest"}

    @classmethod
    def from_resource(cls, resource: Mapping[str, Any]) -> "TableSpec":
        """Build a spec from a table resource (``metadata`` and ``spec`` maps)."""
        meta = resource.get("metadata") or {}
        spec = resource.get("spec") or {}
        name = spec.get("name") or meta.get("name")
        if not name:
            raise ValueError("table resource has no name")
        raw = spec.get("fields")
        if not raw:
            raise ValueError(f"table {name!r}: fields are required")
        entries: dict[str, str] = {}
        items = sorted(raw.items()) if isinstance(raw, Mapping) else [kv for e in raw for kv in dict(e).items()]
        for k, v in items:
            entries[str(k)] = str(v)  # a repeated name keeps its first position, last text
        wm = entries.pop("watermark", None)
        fields = tuple(Field.parse(k, v) for k, v in entries.items())
        kafka = dict(spec.get("kafka") or {})
        value = dict(spec.get("value") or {})
        if not value:
            raise ValueError(f"table {name!r}: a value block is required")
        if not value.get("format"):
            raise ValueError(f"table {name!r}: value.format is required")
        if not kafka.get("topic"):
            raise ValueError(f"table {name!r}: kafka.topic is required")
        props = dict(kafka.get("properties") or {})
        if "bootstrap.servers" not in props:
            raise ValueError(f"table {name!r}: kafka.properties.bootstrap.servers is required")
        fmt, mode = value["format"], kafka.get("scan.startup.mode", "group-offsets")
        if mode not in STARTUP_MODES:
            raise ValueError(f"table {name!r}: scan.startup.mode {mode!r} is not one of {STARTUP_MODES}")
        if mode in _POSITIONS and _POSITIONS[mode] not in kafka:
            raise ValueError(f"table {name!r}: scan.startup.mode {mode} needs {_POSITIONS[mode]}")
        key = dict(spec.get("key") or {})
        return cls(
            name=name,
            fields=fields,
            topic=kafka["topic"],
            connector=spec.get("connector", "kafka"),
            value_format=fmt,
            key_format=key.get("format"),
            primary_key=tuple(spec.get("primaryKey") or ()),
            watermark=parse_watermark(wm) if wm else None,
            ignore_parse_errors=_flag(value.get(f"{fmt}.ignore-parse-errors"), False),
            fail_on_missing_field=_flag(value.get(f"{fmt}.fail-on-missing-field"), False),
            startup_mode=mode,
            startup_position=kafka.get(_POSITIONS.get(mode, "")),
            properties=props,
        )


def _flag(v, default: bool) -> bool:
    if v is None:
        return default
    if isinstance(v, bool):
        return v
    return str(v).strip().lower() == "true"


@dataclass(frozen=True)
class ViewSpec:
    """A named query over tables and earlier views."""

    name: str
    sql: str

    def __post_init__(self):
        if not self.name:
            raise ValueError("view has no name")
        if not self.sql or not self.sql.strip():
            raise ValueError(f"view {self.name!r} has no SQL")

    @classmethod
    def from_resource(cls, resource: Mapping[str, Any]) -> "ViewSpec":
        meta = resource.get("metadata") or {}
        spec = resource.get("spec") or {}
        return cls(name=spec.get("name") or meta.get("name"), sql=spec.get("sqlstatement"))
