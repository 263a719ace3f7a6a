"""Fields that occur in JSON messages, whatever their shape."""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

JSON_TYPES = {dict: "object", list: "array", str: "string", float: "number", bool: "boolean", type(None): "null"}


def _fields(text: bytes) -> set[tuple[str, str]]:
    """Path and JSON type of every field in a text that is one JSON object; none for any other text."""
    try:
        whole = json.loads(text.decode("utf-8", "replace"), parse_int=float)
    except (ValueError, RecursionError):
        return set()
    found = set()
    todo = list(whole.items()) if isinstance(whole, dict) else []
    while todo:
        path, value = todo.pop()
        found.add((path, JSON_TYPES[type(value)]))
        if isinstance(value, dict):
            todo += [(f"{path}.{name}", inner) for name, inner in value.items()]
        elif isinstance(value, list):
            todo += [(f"{path}[]", inner) for inner in value]
    return found


def field_profile(messages: DataFrame) -> DataFrame:
    """Number of messages per field path and JSON type found in their values.

    Names are joined by dots and list elements have the path of their list and `[]`. Fields may be
    nested to any depth that Python's JSON reader takes, which is why this step is not a built-in function. Each batch
    of messages sends only its counts on.
    """
    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            counts = Counter(field for text in batch["value"] for field in _fields(text))
            # Half of a surrogate pair, which JSON can name, has no place in UTF-8.
            yield pd.DataFrame([(path.encode("utf-8", "replace").decode(), kind, n) for (path, kind), n in counts.items()],
                               columns=["field_path", "json_type", "n"])

    found = messages.where("value is not null").select("value").mapInPandas(counted, "field_path string, json_type string, n bigint")
    return found.groupBy("field_path", "json_type").agg(F.sum("n").alias("messages_count"))
