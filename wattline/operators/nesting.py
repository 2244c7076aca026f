"""Nesting and un-nesting of flat names and records.

``nest_columns`` turns flat column names into structs (a schema change made
on the driver, the data is untouched). ``nest_leaves`` rebuilds nested JSON
from (path, value) leaves of one record, and ``explode_nested`` flattens
nested objects into columns while exploding lists into rows.
"""

from __future__ import annotations

import json
import math
import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import ArrayType, DataType, MapType, StringType, StructField, StructType

from .records import escape_surrogates

# Ship this module's helpers with the UDFs that call them, so executors need
# no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def nest_plan(names, sep: str = "_") -> dict:
    """Tree of name parts -> column name, after dropping direct-parent names.

    Names are sorted; a name whose path is the direct parent of the next
    sorted name's path is dropped, so a leaf never collides with a branch.
    """
    ordered = sorted(names)
    kept = []
    for i, name in enumerate(ordered):
        nxt = ordered[i + 1] if i + 1 < len(ordered) else None
        if nxt is not None and nxt.startswith(name + sep):
            continue
        kept.append(name)
    tree: dict = {}
    for name in kept:
        parts = name.split(sep)
        node = tree
        for p in parts[:-1]:
            child = node.setdefault(p, {})
            if not isinstance(child, dict):
                child = node[p] = {}
            node = child
        if parts[-1] not in node:
            node[parts[-1]] = name
    return tree


def _struct(tree: dict) -> Column:
    fields = []
    for key in sorted(tree):
        sub = tree[key]
        fields.append((_struct(sub) if isinstance(sub, dict) else F.col(sub)).alias(key))
    return F.struct(*fields)


def nest_columns(df: DataFrame, names, sep: str = "_") -> DataFrame:
    """One struct column per top-level name part, fields in sorted order."""
    tree = nest_plan(names, sep)
    cols = []
    for key in sorted(tree):
        sub = tree[key]
        cols.append((_struct(sub) if isinstance(sub, dict) else F.col(sub)).alias(key))
    return df.select(*cols)


# ---------------------------------------------------------------------------
# Rebuilding nested JSON from the flat leaves of one record
# ---------------------------------------------------------------------------

def _is_index_object(node: dict) -> bool:
    """True when the member names are exactly '0' .. 'n-1' (no leading zeros)."""
    return bool(node) and all(k == str(i) for i, k in enumerate(sorted(node, key=_index_order)))


def _index_order(name: str):
    return (len(name), name)


def _listify(node):
    if not isinstance(node, dict):
        return node
    children = {k: _listify(v) for k, v in node.items()}
    if _is_index_object(children):
        return [children[str(i)] for i in range(len(children))]
    return children


def nest_record(keys, values, sep: str = "_") -> str:
    """Nested JSON text of one record from its flat keys and JSON leaf texts.

    A key whose path is a proper prefix of another key's path is dropped;
    objects whose members are exactly '0' to 'n-1' become lists.
    """
    paths = [tuple(k.split(sep)) for k in keys]
    prefixes = set()
    for p in paths:
        for i in range(1, len(p)):
            prefixes.add(p[:i])
    tree: dict = {}
    for p, v in zip(paths, values):
        if p in prefixes:
            continue
        node = tree
        for part in p[:-1]:
            node = node.setdefault(part, {})
        node[p[-1]] = json.loads(v) if v is not None else None
    return escape_surrogates(json.dumps(_listify(tree), ensure_ascii=False, separators=(",", ":")))


def nest_leaves(leaves: Column, sep: str = "_") -> Column:
    """Nested JSON text rebuilt from ARRAY<STRUCT<key, value JSON text>> leaves.

    Each record is rebuilt inside its own row by an Arrow-batched pandas UDF;
    the keys and JSON texts of the leaves are prepared by built-in functions.
    """
    @pandas_udf("string")
    def _nest(keys: pd.Series, values: pd.Series) -> pd.Series:
        return pd.Series([None if k is None else nest_record(list(k), list(v), sep)
                          for k, v in zip(keys, values)])

    keys = F.transform(leaves, lambda e: e["key"])
    values = F.transform(leaves, lambda e: e["value"])
    return _nest.asNondeterministic()(keys, values)


# ---------------------------------------------------------------------------
# Exploding typed nested columns: structs to columns, list items to rows
# ---------------------------------------------------------------------------

def _expand_struct(name: str, col: Column, dtype, depth: int, max_depth: int, sep: str, out: list):
    if isinstance(dtype, StructType) and depth < max_depth:
        fields = dtype.fields
        if len(fields) == 1 and not isinstance(fields[0].dataType, (StructType, ArrayType, MapType)):
            # An object with a single scalar takes its parent's name.
            out.append((name, col[fields[0].name], fields[0].dataType))
            return
        for f in fields:
            child = f"{name}{sep}{f.name}" if name else f.name
            _expand_struct(child, col[f.name], f.dataType, depth + 1, max_depth, sep, out)
    elif isinstance(dtype, (StructType, MapType)) or (isinstance(dtype, ArrayType) and depth >= max_depth):
        out.append((name, F.to_json(col), None))
    else:
        out.append((name, col, dtype))


def text_leaves(found: str) -> DataType:
    """The type that ``schema_of_variant_agg`` found, with text for every value that is no object or list.

    Members that are of different kinds in different records are kept as JSON text.
    """
    def texts(dtype: DataType) -> DataType:
        if isinstance(dtype, StructType) and dtype.fields:
            return StructType([StructField(f.name, texts(f.dataType)) for f in dtype.fields])
        return ArrayType(texts(dtype.elementType)) if isinstance(dtype, ArrayType) else StringType()

    root = texts(DataType.fromDDL(found.replace("OBJECT<", "STRUCT<")))
    return root if isinstance(root, StructType) else StructType()


def _distinct_names(columns: list) -> list:
    """Number the later ones of columns with the same name."""
    seen: set = set()
    out = []
    for name, *rest in columns:
        free = next(n for n in (name, *(f"{name}_{k}" for k in range(2, len(columns) + 2))) if n.lower() not in seen)
        seen.add(free.lower())
        out.append((free, *rest))
    return out


def explode_nested(df: DataFrame, column: str, max_depth: float = math.inf, max_items: int | None = None,
                   sep: str = "_", keep: tuple[str, ...] = ("seq",)) -> DataFrame:
    """Struct fields become columns and list items become rows.

    Structs are expanded at all levels, or up to ``max_depth``; deeper values
    are then kept as JSON text. All list items, or up to ``max_items``, become rows;
    sibling lists are exploded together (item i of each list on row i, never
    all pairs). Items past ``max_items`` are kept, as JSON text in a
    ``<list>_rest`` column, so no value is lost. A record whose lists are all
    empty or null gives one row.
    """
    level = 0
    current = df.select(*keep, F.col(column).alias("_root"))
    expanded: list = []
    _expand_struct("", F.col("_root"), df.schema[column].dataType, 0, max_depth, sep, expanded)
    while True:
        expanded = _distinct_names(expanded)
        lists = [(n, c, t) for n, c, t in expanded if isinstance(t, ArrayType)]
        if not lists:
            break
        scalars = [(n, c) for n, c, t in expanded if not isinstance(t, ArrayType)]
        sizes = [F.coalesce(F.size(c), F.lit(0)) for _, c, _ in lists]
        if max_items is not None:
            sizes = [F.least(size, F.lit(max_items)) for size in sizes]
        n_rows = F.greatest(*sizes, F.lit(0)) if len(sizes) > 1 else F.greatest(sizes[0], F.lit(0))
        idx = f"_item{level}"
        cols = [F.col(k) for k in keep]
        cols += [c.alias(n) for n, c in scalars]
        for n, c, _ in lists:
            cols.append(c.alias(n))
            if max_items is not None:
                cols.append(F.when(F.size(c) > max_items,
                                   F.to_json(F.slice(c, max_items + 1, 1 << 30))).alias(f"{n}{sep}rest"))
        cols.append(F.explode_outer(F.when(n_rows > 0, F.sequence(F.lit(0), n_rows - 1))).alias(idx))
        current = current.select(*cols)
        new: list = []
        done = set(keep)
        for n, _, t in expanded:
            if isinstance(t, ArrayType):
                item = F.try_element_at(F.col(n), F.col(idx) + 1)
                _expand_struct(n, item, t.elementType, 1, max_depth, sep, new)
                if max_items is not None:
                    new.append((f"{n}{sep}rest", F.col(f"{n}{sep}rest"), None))
            else:
                new.append((n, F.col(n), t))
        expanded = [(n, c, t) for n, c, t in new if n not in done]
        level += 1
    return current.select(*keep, *(c.alias(n) for n, c, _ in expanded))
