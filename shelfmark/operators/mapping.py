"""User-defined mappings: fields from paths, constants, whole rows and composed functions.

A mapping is a (possibly nested) dict from output field to a field spec.
Specs are built from Column expressions, so a mapping compiles to one
``select`` that Catalyst optimizes like any other; only functions wrapped
with :func:`python_function` run in Python, Arrow-batched.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from typing import Any

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf


@dataclass(frozen=True)
class Paths:
    """Positional and named input paths handed to a function: ``fn(*args, **kwargs)``."""

    args: tuple[str, ...]
    kwargs: tuple[tuple[str, str], ...]
    fn: Callable[..., Column]


@dataclass(frozen=True)
class Constant:
    value: Any


@dataclass(frozen=True)
class WholeRow:
    fn: Callable[[Column], Column]


def path(name: str) -> Column:
    """A field of the input row by dotted path."""
    return F.col(name)


def with_paths(*args: str, fn: Callable[..., Column], **kwargs: str) -> Paths:
    """Call ``fn`` with the columns at the positional paths and the named paths."""
    return Paths(tuple(args), tuple(sorted(kwargs.items())), fn)


def constant(value: Any) -> Constant:
    """The same value on every row."""
    return Constant(value)


def whole_row(fn: Callable[[Column], Column]) -> WholeRow:
    """``fn`` applied to the whole input row as one struct."""
    return WholeRow(fn)


def compose(*fns: Callable[[Column], Column]) -> Callable[[Column], Column]:
    """Function composition applied right to left: ``compose(f, g)(x) == f(g(x))``."""

    def run(col: Column) -> Column:
        for fn in reversed(fns):
            col = fn(col)
        return col

    return run


def python_function(fn: Callable[[Any], Any], return_type: str) -> Callable[[Column], Column]:
    """Wrap an opaque per-value Python function as an Arrow-batched pandas UDF."""

    @pandas_udf(return_type)
    def run(values: pd.Series) -> pd.Series:
        return values.map(fn)

    return run


def compile_spec(spec: Any, row: Column) -> Column:
    """One field spec as a Column."""
    if isinstance(spec, Mapping):
        return F.struct(*[compile_spec(v, row).alias(k) for k, v in spec.items()])
    if isinstance(spec, Column):
        return spec
    if isinstance(spec, str):
        return path(spec)
    if isinstance(spec, Constant):
        return F.lit(spec.value)
    if isinstance(spec, WholeRow):
        return spec.fn(row)
    if isinstance(spec, Paths):
        return spec.fn(*[path(a) for a in spec.args], **{k: path(v) for k, v in spec.kwargs})
    if isinstance(spec, (list, tuple)):
        return F.array(*[compile_spec(v, row) for v in spec])
    raise TypeError(f"unsupported field spec: {spec!r}")


def apply_mapping(df: DataFrame, mapping: Mapping[str, Any], keep: list[str] | None = None) -> DataFrame:
    """Select ``keep`` columns plus one column per top-level field of ``mapping``."""
    row = F.struct(*[F.col(c) for c in df.columns])
    return df.select(*(keep or []), *[compile_spec(v, row).alias(k) for k, v in mapping.items()])


def updated_mapping(base: Mapping[str, Any], override: Mapping[str, Any]) -> dict[str, Any]:
    """Merge ``override`` into ``base``: nested dicts merge recursively, anything else replaces."""
    out = dict(base)
    for k, v in override.items():
        if isinstance(v, Mapping) and isinstance(out.get(k), Mapping):
            out[k] = updated_mapping(out[k], v)
        else:
            out[k] = v
    return out
