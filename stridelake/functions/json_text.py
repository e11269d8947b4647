"""Strict reading of JSON texts."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def computed_once(value: Column, use: Callable[[Column], Column]) -> Column:
    """`use(value)`, with `value` computed a single time however often `use` refers to it.

    Spark may otherwise copy a costly expression, such as a parse, to every place that names it.
    """
    return F.transform(F.array(value), use)[0]


def computed_in_place(value: Column) -> Column:
    """`value`, computed in the step that adds it.

    Spark may otherwise copy a costly expression into later filters and move these ahead of it. It
    leaves an expression that names the task's partition where it is; the condition always holds.
    """
    return F.when(F.spark_partition_id() >= 0, value)


def lone_json(text: Column, options: dict[str, str] | None = None) -> Column:
    """The VARIANT of a text that is exactly one JSON value; null for anything else.

    Spark's parser stops after the first value and ignores the rest. The text is therefore read as
    the only element of an array and as the only field of an object: what follows a value could
    close one of the two early, but not both.
    """
    listed = F.from_json(F.concat(F.lit("["), text, F.lit("]")), "variant", options)
    keyed = F.from_json(F.concat(F.lit('{"v":'), text, F.lit("}")), "variant", options)

    def first(found: Column) -> Column:
        alone = F.try_variant_get(found, "$[1]", "variant").isNull() & keyed.isNotNull()
        return F.when(alone, F.try_variant_get(found, "$[0]", "variant"))

    return computed_once(listed, first)
