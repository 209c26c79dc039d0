"""Statement sets declared as resource documents, as a platform keeps them.

A document is a map with ``kind``, ``metadata`` and ``spec`` (for example a parsed YAML file). The
kind ends in ``Table``, ``View`` or ``StatementSet``; what it begins with is left to the platform.
A statement set names its tables and views by resource name and holds its inserts as SQL text.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from typing import Any

from streamtables.plans.specs import TableSpec, ViewSpec
from streamtables.plans.statements import Insert, StatementSet

Document = Mapping[str, Any]


def _place(document: Document) -> tuple[str, str]:
    meta = document.get("metadata") or {}
    if not meta.get("name"):
        raise ValueError(f"a resource of kind {document.get('kind')!r} has no name")
    return meta.get("namespace", "default"), meta["name"]


def _named(known: Mapping[tuple[str, str], Document], namespace: str, names: Iterable[str], kind: str, owner: str) -> list[Document]:
    missing = [n for n in names if (namespace, n) not in known]
    if missing:
        raise ValueError(f"statement set {owner!r} refers to missing {kind}: {', '.join(missing)}")
    return [known[namespace, n] for n in names]


def statement_set(documents: Iterable[Document], name: str | None = None) -> StatementSet:
    """The statement set that the documents declare, with everything it refers to.

    With several sets among the documents, ``name`` says which. Incomplete resources, unknown
    connectors and formats, and references to tables or views that are not there raise
    ``ValueError``; nothing has been read or written by then. Tables and views must lie in the
    namespace of the set. Every entry of ``sqlsettings`` counts.
    """
    found: dict[str, dict[tuple[str, str], Document]] = {"StatementSet": {}, "Table": {}, "View": {}}
    for document in documents:
        kind = next((k for k in found if str(document.get("kind", "")).endswith(k)), None)
        if kind is None:
            raise ValueError(f"unknown kind of resource: {document.get('kind')!r}")
        found[kind][_place(document)] = document
    chosen = {at: d for at, d in found["StatementSet"].items() if name in (None, at[1])}
    if len(chosen) != 1:
        raise ValueError(f"expected one statement set, found {sorted(n for _, n in chosen)}")
    ((namespace, own), document), = chosen.items()
    spec = document.get("spec") or {}
    for required in ("sqlstatements", "tables"):
        if not spec.get(required):
            raise ValueError(f"statement set {own!r} has no {required}")
    return StatementSet(
        name=own,
        namespace=namespace,
        tables=[TableSpec.from_resource(d) for d in _named(found["Table"], namespace, spec["tables"], "tables", own)],
        views=[ViewSpec.from_resource(d) for d in _named(found["View"], namespace, spec.get("views") or (), "views", own)],
        inserts=[Insert.parse(text) for text in spec["sqlstatements"]],
        settings={key: str(value) for entry in spec.get("sqlsettings") or () for key, value in entry.items()},
        update_strategy=spec.get("updateStrategy") or "none",
    )
