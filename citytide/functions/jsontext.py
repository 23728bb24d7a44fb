"""Compact JSON serialization with explicit nulls and unescaped non-ASCII text."""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import array_join, concat, lit, regexp_extract, to_json

# By default, Spark drops null fields and truncates timestamps to milliseconds.
JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def to_json_string(value: Column) -> Column:
    """Serialize a struct, array or map to JSON."""
    return to_json(value, JSON_OPTIONS)


def to_json_members(value: Column) -> Column:
    """Serialize a struct or map to JSON without the outer braces, for embedding in a larger object."""
    return regexp_extract(to_json_string(value), r"(?s)\{(.*)\}", 1)


@dataclass(frozen=True)
class JsonEnvelope:
    """The prefix and suffix around the comma-separated items of a JSON document."""

    opening: str
    closing: str

    @classmethod
    def around(cls, **fields: object) -> JsonEnvelope:
        """Build an envelope from ``fields``. The last field must be an empty list or dict, which receives the items."""
        text = json.dumps(
            fields, ensure_ascii=False, separators=(",", ":"), default=str
        )
        if not text.endswith(("[]}", "{}}")):
            raise ValueError(
                "the last field of an envelope must be an empty list or dict"
            )
        return cls(text[:-2], text[-2:])

    def assigned_to(self, name: str) -> JsonEnvelope:
        """Return an envelope that assigns the document to a browser global, so a page can load it without a server."""
        if not name.isidentifier():
            raise ValueError(f"{name!r} cannot name a script variable")
        return JsonEnvelope(f"window.{name} = {self.opening}", f"{self.closing};")

    def wrap(self, items: Column) -> Column:
        """Build the full document from an array column of JSON items."""
        return concat(lit(self.opening), array_join(items, ","), lit(self.closing))
