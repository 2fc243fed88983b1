"""Recursive removal of empty values from normalized records."""

from __future__ import annotations

import json
import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

# Ship this module's code with the UDF so Python workers need no installed copy.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Fields that must stay exactly as given, contents included.
REQUIRED_FIELDS = ("title", "contributors", "uris", "providerUpdatedDateTime")


def _is_empty(value) -> bool:
    # null, '', [], {} and also 0 and false count as empty, as in the record cleaner.
    return value is None or value == "" or value == [] or value == {} or value is False or (
        isinstance(value, (int, float)) and not isinstance(value, bool) and value == 0
    )


def strip_value(value):
    """Drop empty members of dicts and lists, recursively, and whatever becomes empty."""
    if isinstance(value, dict):
        out = {}
        for k, v in value.items():
            v = strip_value(v)
            if not _is_empty(v):
                out[k] = v
        return out
    if isinstance(value, list):
        kept = [strip_value(v) for v in value]
        return [v for v in kept if not _is_empty(v)]
    return value


def strip_record(record: dict) -> dict:
    """A record with empty values removed everywhere except in the required fields."""
    out = {}
    for k, v in record.items():
        if k in REQUIRED_FIELDS:
            out[k] = v
            continue
        v = strip_value(v)
        if not _is_empty(v):
            out[k] = v
    return out


def _strip_text(text: str | None) -> str | None:
    if text is None:
        return None
    try:
        record = json.loads(text)
    except ValueError:
        return None
    if not isinstance(record, dict):
        return None
    return json.dumps(strip_record(record), sort_keys=True, ensure_ascii=False)


@pandas_udf(StringType())
def _strip_json_udf(texts: pd.Series) -> pd.Series:
    return texts.map(_strip_text)


def strip_empty_json(record_json: Column) -> Column:
    """Cleaned record as JSON text with sorted keys (NULL when the text is not a JSON object).

    Records have open, nested shapes, so cleaning runs as an Arrow-batched
    pandas UDF over the JSON text of each row.
    """
    return _strip_json_udf(record_json)
