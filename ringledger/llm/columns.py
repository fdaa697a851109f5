"""Column functions shared by the corpus operators."""

import json
from collections.abc import Callable
from itertools import count
from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    from_json,
    lit,
    make_valid_utf8,
    regexp_extract_all,
    size,
    transform,
    translate,
)

# Words are split on ASCII whitespace. Terms are also split on ASCII punctuation, and lowercased.
SPACE = r"[\x20\x09-\x0D]"
WORD = r"[^\x20\x09-\x0D]+"
# Java regexes use a lookup table for enumerated characters, which is faster than testing ranges.
_TERM_DELIMITERS = [
    code for code in range(128) if chr(code) not in ascii_lowercase + digits
]
TERM = "[^" + "".join(rf"\x{code:02X}" for code in _TERM_DELIMITERS) + "]+"


def sanitize_text(column: str | Column = "text") -> Column:
    """Prepare text for the operators: null becomes empty, and invalid UTF-8 becomes U+FFFD."""
    text = col(column) if isinstance(column, str) else column
    return make_valid_utf8(coalesce(text.cast("string"), lit("")))


def lower_ascii(text: Column) -> Column:
    """Lowercase ASCII letters only, so that results don't depend on the Unicode version."""
    return translate(text, ascii_uppercase, ascii_lowercase)


def extract_words(text: Column) -> Column:
    return regexp_extract_all(text, lit(WORD), 0)


def extract_terms(text: Column) -> Column:
    return regexp_extract_all(lower_ascii(text), lit(TERM), 0)


def long_size(array: str | Column) -> Column:
    return size(array).cast("bigint")


def nested_literal(value: list | dict, data_type: str) -> Column:
    """Build a column from nested lists and dicts, which the optimiser folds into a literal."""
    return from_json(lit(json.dumps(value)), data_type)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once for ``body``; inside a lambda Spark would evaluate it per element."""
    return transform(F.array(value), lambda bound: body(bound))[0]


def unique_column_name(df: DataFrame, prefix: str) -> str:
    """Return a temporary column name that doesn't collide with any column of ``df``."""
    existing = {name.lower() for name in df.columns}
    return next(
        name for suffix in count() if (name := f"_{prefix}{suffix}") not in existing
    )


def evaluate_once(value: Column) -> Column:
    """Wrap a value in a generator so that the optimiser doesn't inline it into later filters."""
    return explode(F.array(value))


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of a struct as columns, replacing existing columns with the same names."""
    temp_col = unique_column_name(df, "fields")
    df = df.withColumn(temp_col, evaluate_once(struct))
    fields = df.schema[temp_col].dataType.names
    return df.drop(*fields).select("*", f"{temp_col}.*").drop(temp_col)


def unpack_row(packed: DataFrame, added: Column) -> DataFrame:
    """Flatten the ``row`` struct, then append the fields of ``added``, replacing same-named ones.

    Operators pack their input into ``row`` to avoid name collisions with their own columns.
    """
    structs = packed.select("row", added.alias("added"))
    row_fields, added_fields = (field.dataType.names for field in structs.schema)
    passthrough = (
        col("row")[name].alias(name)
        for name in row_fields
        if name.lower() not in added_fields
    )
    return structs.select(*passthrough, "added.*")
