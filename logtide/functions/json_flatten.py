"""Flattening log-shipper JSON into a map from leaf name to text.

Rules:

* every leaf of the object tree gives an entry keyed by its own name; parent
  names are dropped, so ``{"a":{"b":"x"}}`` gives ``b -> x``;
* strings give their text, numbers the text of a DOUBLE (``5`` -> ``5.0``),
  an empty object ``""``; arrays (with everything inside), booleans and nulls
  give nothing;
* when names collide the shallowest leaf wins, then the one with the smallest
  path of names, compared name by name;
* text that is not a JSON object or array, or an object that repeats a key,
  gives the single entry ``"" -> text`` (NULL counts as empty text); a
  top-level array gives an empty map;
* objects nested deeper than ``max_depth`` levels give NULL.

The tree is walked level by level with ``VARIANT`` values and higher-order
array functions, unrolled to ``max_depth`` levels, so it runs inside the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_DEPTH = 8

_NUMBER_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT")


def _as_object(v: Column) -> Column:
    return F.try_variant_get(v, "$", "map<string,variant>")


def _leaf_text(v: Column) -> Column:
    """Text of a leaf, or NULL for anything that is not a leaf."""
    kind = F.schema_of_variant(v)
    number = kind.isin(*_NUMBER_TYPES) | kind.startswith("DECIMAL")
    return (
        F.when(kind == F.lit("STRING"), F.try_variant_get(v, "$", "string"))
        .when(number, F.try_variant_get(v, "$", "double").cast("string"))
    )


def _is_object(v: Column) -> Column:
    return _as_object(v).isNotNull()


def _is_array(v: Column) -> Column:
    return F.try_variant_get(v, "$", "array<variant>").isNotNull()


def _entries(obj: Column, path: Column | None = None) -> Column:
    """Children of an object as ARRAY<STRUCT<path, v>>."""
    if path is None:
        return F.transform(F.map_entries(obj), lambda kv: F.struct(F.array(kv["key"]).alias("path"), kv["value"].alias("v")))
    return F.transform(
        F.map_entries(obj), lambda kv: F.struct(F.concat(path, F.array(kv["key"])).alias("path"), kv["value"].alias("v"))
    )


def _level_leaves(items: Column, depth: int) -> Column:
    """Leaves among one level's values: scalars with text, and empty objects."""
    scalars = F.filter(items, lambda e: ~_is_object(e["v"]) & ~_is_array(e["v"]))
    texts = F.transform(
        scalars, lambda e: F.struct(F.lit(depth).alias("depth"), e["path"].alias("path"), _leaf_text(e["v"]).alias("text"))
    )
    empties = F.transform(
        F.filter(items, lambda e: F.size(_as_object(e["v"])) == 0),
        lambda e: F.struct(F.lit(depth).alias("depth"), e["path"].alias("path"), F.lit("").alias("text")),
    )
    return F.concat(F.filter(texts, lambda x: x["text"].isNotNull()), empties)


def _next_level(items: Column) -> Column:
    """Values one level down, under the non-empty objects of this level."""
    nested = F.filter(items, lambda e: F.size(_as_object(e["v"])) > 0)
    return F.flatten(F.transform(nested, lambda e: _entries(_as_object(e["v"]), e["path"])))


def _whole_value(text: Column) -> Column:
    """The one JSON value that makes up the text, else NULL.

    The parser stops after the first value, so the text is parsed as the only
    element of an array and as the only member of an object: text after the
    value breaks at least one of them.
    """
    listed = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    member = F.try_parse_json(F.concat(F.lit('{"v":'), text, F.lit("}")))
    alone = (F.size(F.try_variant_get(listed, "$", "array<variant>")) == 1) & (F.size(_as_object(member)) == 1)
    return F.when(alone, F.try_variant_get(listed, "$[0]", "variant"))


def with_flattened_json(df: DataFrame, value_col: str, out_col: str = "fields", max_depth: int = MAX_DEPTH) -> DataFrame:
    """Add ``out_col``: MAP<STRING,STRING> of leaf name -> text of ``value_col``.

    One projection per nesting level keeps each level's values a column of its
    own, so the plan grows linearly with ``max_depth``.
    """
    keep = [F.col(c) for c in df.columns]
    text = F.coalesce(F.col(value_col), F.lit(""))
    step = df.select(*keep, text.alias("_jt"), _whole_value(text).alias("_jp"))
    step = step.select(*keep, "_jt", "_jp", _entries(_as_object(F.col("_jp"))).alias("_items"))
    step = step.select(*keep, "_jt", "_jp", "_items", F.array().cast(_LEAVES_TYPE).alias("_leaves"))
    for depth in range(1, max_depth + 1):
        leaves = F.concat(F.col("_leaves"), _level_leaves(F.col("_items"), depth))
        step = step.select(*keep, "_jt", "_jp", _next_level(F.col("_items")).alias("_items"), leaves.alias("_leaves"))
    too_deep = F.size(F.col("_items")) > 0
    ordered = F.array_sort(F.col("_leaves"))
    names = F.transform(ordered, lambda x: F.element_at(x["path"], -1))
    winners = F.filter(ordered, lambda x, i: F.array_position(names, F.element_at(x["path"], -1)) == i + 1)
    as_map = F.map_from_entries(F.transform(winners, lambda x: F.struct(F.element_at(x["path"], -1), x["text"])))
    parsed, top = F.col("_jp"), _as_object(F.col("_jp"))
    empty = F.create_map().cast("map<string,string>")
    not_json = F.create_map(F.lit(""), F.col("_jt"))
    fields = (
        F.when(parsed.isNull(), not_json)
        .when(top.isNull() & _is_array(parsed), empty)
        .when(top.isNull(), not_json)
        .when(too_deep, F.lit(None).cast("map<string,string>"))
        .otherwise(as_map)
    )
    # A generator keeps later filters from repeating the whole expression at every level.
    return step.select(*keep, F.inline(F.array(F.struct(fields.alias(out_col)))))


_LEAVES_TYPE = "array<struct<depth:int,path:array<string>,text:string>>"
