"""Column expressions for text and the arrays derived from it."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    array_remove,
    call_function,
    ceil,
    coalesce,
    col,
    get,
    lit,
    log2,
    make_valid_utf8,
    replace,
    sequence,
    size,
    split,
    transform,
    when,
)

# A word is a run of characters other than ASCII whitespace, as in Python's bytes.split().
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def column(name: str) -> Column:
    """Reference a column by its literal name, even if the name contains dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def sanitized_text(name: str = "text") -> Column:
    """Return a text column, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(coalesce(column(name).cast("string"), lit("")))


def words(text: Column) -> Column:
    """Return the matches of ``WORD_PATTERN``, splitting on one character to avoid a regex."""
    for separator in "\t\n\x0b\f\r":
        text = replace(text, lit(separator), lit(" "))
    return array_remove(split(text, " "), "")


def word_count(text: Column) -> Column:
    return size(words(text)).cast("long")


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if it is referenced inside lambdas."""
    return transform(array(value), lambda x: func(x))[0]


def count_at_most(sorted_array: Column, value: Column) -> Column:
    """Count the elements of an ascending array that are at most ``value``, using binary search."""

    def search_step(acc: Column, bit: Column) -> Column:
        candidate = acc + call_function("shiftleft", lit(1), bit)
        return when(get(sorted_array, candidate - 1) <= value, candidate).otherwise(acc)

    highest_bit = ceil(log2(size(sorted_array) + 1)).cast("int")
    return aggregate(sequence(highest_bit, lit(0)), lit(0), search_step)
