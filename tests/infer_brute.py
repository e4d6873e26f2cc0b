"""Brute-force statement of the feed-schema rules, for tests: walk every JSON value in Python."""

from __future__ import annotations

import json

BOM = "\ufeff"
WHITE = " \t\n\r\f\x0b"


def _kind(value) -> str:
    if value is None:
        return "null"
    if isinstance(value, bool):
        return "boolean"
    if isinstance(value, int):
        return "integer"
    if isinstance(value, float):
        return "fraction"
    if isinstance(value, dict):
        return "object"
    if isinstance(value, list):
        return "array"
    return "text"


def _type(kinds: set[str]) -> str:
    kinds = kinds - {"null"}
    if not kinds:
        return "string"
    if kinds == {"integer"}:
        return "bigint"
    if kinds <= {"integer", "fraction"}:
        return "double"
    if kinds == {"boolean"}:
        return "boolean"
    if kinds == {"object"}:
        return "struct"
    if kinds == {"array"}:
        return "array"
    return "string"


def one_object(body: str):
    text = body.strip(WHITE)
    if text.startswith(BOM):
        text = text[1:]
    text = text.strip(WHITE)
    try:
        value = json.loads(text)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def infer(bodies) -> dict[str, str]:
    kinds: dict[str, set[str]] = {}
    parents: dict[str, str | None] = {}

    def walk(path: str, parent: str | None, value) -> None:
        kinds.setdefault(path, set()).add(_kind(value))
        parents.setdefault(path, parent)
        if isinstance(value, dict):
            for key, child in value.items():
                walk(f"{path}.{key}", path, child)
        elif isinstance(value, list):
            for child in value:
                walk(f"{path}[]", path, child)

    for body in bodies:
        record = one_object(body)
        if record is None:
            continue
        for key, value in record.items():
            walk(key, None, value)
    types = {path: _type(k) for path, k in kinds.items()}

    def under_string(path: str) -> bool:
        parent = parents[path]
        while parent is not None:
            if types[parent] == "string":
                return True
            parent = parents[parent]
        return False

    return {path: t for path, t in types.items() if not under_string(path)}
