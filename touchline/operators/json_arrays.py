"""Split JSON arrays into the raw text of their elements.

Spark's built-in readers either hold a whole document in one variant, which has a size limit, or
reformat numbers and strip the quotes from strings. Documents are therefore validated and split by
Python's JSON scanner, at any size and depth, and Spark parses each element separately.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from touchline.operators.documents import map_documents

_WHITESPACE = re.compile(r"[ \t\n\r]*")
_CLOSING_BRACKETS = {"[": "]", "{": "}"}


class Number(str):
    """A JSON number preserved as its source text."""


def with_elements(documents: DataFrame, array_key: str | None = None) -> DataFrame:
    """Add `elements`: the array in `body`, at the top level or under `array_key`, as JSON strings.

    `elements` is null unless the body is valid JSON with such an array. `body` is retained only
    where `elements` is null.
    """

    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bodies = batch["body"].to_pylist()
            arrays = [_parse_elements(body or "", array_key) for body in bodies]
            elements = pa.array(arrays, pa.list_(pa.string()))
            # Rebuild the column, since a body that is only masked as null still holds its bytes.
            unparsed_bodies = [
                body if array is None else None for body, array in zip(bodies, arrays)
            ]
            body_column = pa.array(unparsed_bodies, pa.string())
            batch = batch.set_column(
                batch.schema.get_field_index("body"), "body", body_column
            )
            yield batch.append_column("elements", elements)

    added_fields = StructType.fromDDL("elements array<string>")
    return map_documents(
        documents,
        split_batches,
        StructType([*documents.schema.toNullable(), *added_fields]),
    )


def decode(text: str) -> object:
    """Parse a whole document, returning numbers as `Number`. Raise ValueError on invalid JSON."""
    reader = _Reader(text)
    value = reader.value()
    reader.end()
    return value


def _parse_elements(text: str, array_key: str | None) -> list[str] | None:
    reader, elements = _Reader(text), None
    try:
        if array_key is None:
            elements = reader.elements()
        else:
            for _ in reader.items("{"):
                if reader.name() == array_key:
                    elements = reader.elements()
                else:
                    reader.value()
        reader.end()
    except ValueError:
        return None
    return elements


class _ObjectPairsHook:
    """Decoder hook that builds JSON objects and flags duplicate keys.

    As a method of `_Reader` it would create a reference cycle between reader and decoder, keeping
    hundreds of parsed documents in memory until the next garbage collection.
    """

    saw_repeated_name = False

    def build(self, pairs: list[tuple[str, object]]) -> dict:
        if len(obj := dict(pairs)) < len(pairs):
            self.saw_repeated_name = True
        return obj


class _Reader:
    """A cursor over JSON text. Every method advances it or raises ValueError."""

    def __init__(self, text: str):
        self._text = text
        self._at = 0
        self._objects = _ObjectPairsHook()
        self._decoder = json.JSONDecoder(
            parse_int=Number,
            parse_float=Number,
            parse_constant=_raise_invalid_json,
            object_pairs_hook=self._objects.build,
        )

    def value(self) -> object:
        self._peek()
        try:
            value, self._at = self._decoder.raw_decode(self._text, self._at)
        except RecursionError:
            value = self._deep_value()
        return value

    def elements(self) -> list[str] | None:
        """Read a value and return the text of each element, or None if it is not an array."""
        if self._peek() == "[":
            return [self._element() for _ in self.items("[")]
        self.value()
        return None

    def items(self, open_bracket: str) -> Iterator[bool]:
        """Yield before each item of an array or object so the caller can consume it."""
        self._expect(open_bracket)
        if not self._take(_CLOSING_BRACKETS[open_bracket]):
            yield True
            while self._take(","):
                yield True
            self._expect(_CLOSING_BRACKETS[open_bracket])

    def name(self) -> str:
        key = (
            self.value()
            if self._peek() == '"'
            else _raise_invalid_json("A name without quotes")
        )
        self._expect(":")
        return key

    def end(self) -> None:
        self._expect("")

    def _element(self) -> str:
        """Read an element's text. Spark rejects duplicate keys, so keep only the last of each."""
        self._peek()
        start, self._objects.saw_repeated_name = self._at, False
        value = self.value()
        raw_text = self._text[start : self._at]
        try:
            return _encode(value) if self._objects.saw_repeated_name else raw_text
        except RecursionError:
            return raw_text

    def _deep_value(self) -> object:
        """Parse a value with an explicit stack, for nesting beyond Python's recursion limit."""
        root: list = []
        stack = [(root, iter([True]))]
        while stack:
            parent, items = stack[-1]
            if not next(items, False):
                stack.pop()
                continue
            key = self.name() if isinstance(parent, dict) else None
            if (token := self._peek()) in _CLOSING_BRACKETS:
                stack.append((child := [] if token == "[" else {}, self.items(token)))
            else:
                child = self.value()
            if key is None:
                parent.append(child)
            else:
                parent[key] = child
        return root[0]

    def _peek(self) -> str:
        self._at = _WHITESPACE.match(self._text, self._at).end()
        return self._text[self._at : self._at + 1]

    def _take(self, token: str) -> bool:
        is_next = self._peek() == token
        self._at += is_next
        return is_next

    def _expect(self, token: str) -> None:
        if not self._take(token):
            _raise_invalid_json(f"The text at {self._at}")


def _raise_invalid_json(what: str) -> None:
    raise ValueError(f"{what} is not JSON")


def _encode(value: object) -> str:
    if isinstance(value, dict):
        members = (
            f"{json.dumps(key)}:{_encode(member)}" for key, member in value.items()
        )
        return "{" + ",".join(members) + "}"
    if isinstance(value, list):
        return "[" + ",".join(map(_encode, value)) + "]"
    return value if isinstance(value, Number) else json.dumps(value)
