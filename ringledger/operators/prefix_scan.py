"""Compute the CSV parser state at any position in a file with a parallel prefix scan.

Whether a chunk of text starts a record depends on all preceding text. Each chunk is therefore
mapped to a *step*: a transition table covering every quoting state the parser could start in. Steps
compose, so groups of chunks are reduced in parallel, level by level, until one group spans the
file. The actual state is then propagated back down. Groups are limited to a few thousand members,
regardless of file size.

Scan *items* have a ``file_name``, a ``position`` that increases within the file, and a ``step``. A
*cursor* is a single integer: the completed record count times ``CURSOR_STRIDE``, plus the parser
state. A step is an array of the cursors after the item, indexed by starting state. An entry is null
if that starting state leads to malformed quoting.
"""

from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    arrays_zip,
    call_function,
    col,
    collect_list,
    element_at,
    get,
    inline,
    lit,
    shiftright,
    size,
    sort_array,
    struct,
)

BETWEEN_RECORDS, IN_QUOTES, AFTER_BACKSLASH = _STATES = (0, 1, 2)
CURSOR_STRIDE = 4

_RUN_BITS = 12


def cursor_state(cursor: Column) -> Column:
    return (cursor % CURSOR_STRIDE).cast("int")


def cursor_record_count(cursor: Column) -> Column:
    return call_function("div", cursor, lit(CURSOR_STRIDE))


def advance(cursor: Column, step: Column) -> Column:
    return cursor - cursor_state(cursor) + get(step, cursor_state(cursor))


def with_cursors(items: DataFrame) -> DataFrame:
    """Add the cursor preceding each item (``before``) and its file's final cursor (``at_end``).

    ``items`` is read several times, so pass a materialized DataFrame.
    """
    span = (F.max("position") - F.min("position")).alias("span")
    max_span = items.groupBy("file_name").agg(span).agg(F.max("span")).first()[0] or 0
    return _scan(items, levels=ceil(max_span.bit_length() / _RUN_BITS))


def group_items(items: DataFrame, bits: int | None) -> DataFrame:
    """Collect items whose positions differ only in the low ``bits`` into sorted ``members`` arrays.

    Without ``bits``, each file forms a single group.
    """
    group_key = shiftright("position", bits) if bits else lit(0)
    member = struct("position", *items.drop("file_name", "position").columns)
    return items.groupBy("file_name", group_key.alias("position")).agg(
        sort_array(collect_list(member)).alias("members")
    )


def reduce_groups(groups: DataFrame) -> DataFrame:
    """Reduce each group to one item by composing its members' steps in order."""
    step = array(*map(_cursor_after_group, _STATES))
    return groups.select("file_name", "position", step.alias("step"))


def propagate_cursors(cursors: DataFrame, groups: DataFrame) -> DataFrame:
    """Explode groups into members, deriving their cursors from those of the reduced groups."""
    return _explode_members(
        groups.join(cursors.drop("step"), ["file_name", "position"])
    )


def _scan(items: DataFrame, levels: int) -> DataFrame:
    if levels > 1:
        groups = group_items(items, _RUN_BITS)
        return propagate_cursors(_scan(reduce_groups(groups), levels - 1), groups)
    boundary_cursors = {
        "before": _initial_cursor(BETWEEN_RECORDS),
        "at_end": _cursor_after_group(BETWEEN_RECORDS),
    }
    return _explode_members(group_items(items, bits=None).withColumns(boundary_cursors))


def _explode_members(groups: DataFrame) -> DataFrame:
    start_cursors = aggregate(
        F.slice("members.step", 1, size("members") - 1),
        array("before"),
        lambda acc, step: array_append(acc, advance(element_at(acc, -1), step)),
    )
    pairs = arrays_zip(col("members").alias("member"), start_cursors.alias("before"))
    return groups.select("file_name", "at_end", inline(pairs)).select(
        "file_name", "member.*", "before", "at_end"
    )


def _initial_cursor(state: int) -> Column:
    return lit(state).cast("bigint")


def _cursor_after_group(state: int) -> Column:
    return aggregate("members.step", _initial_cursor(state), advance)
