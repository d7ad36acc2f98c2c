"""Column expressions over texts that several operators share."""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ASCII_SPACE = " \t\n\x0b\x0c\r"
SPANS = "array<struct<start:int,end:int,value:string>>"
_BLOCK = 64
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def lower_ascii(text: Column) -> Column:
    """A-Z in lower case; every other character as it is."""
    return F.translate(text, UPPER, LOWER)


def without(text: Column, characters: str) -> Column:
    """`text` without the given characters. Byte-wise replacing is faster than translating."""
    for c in characters:
        text = F.replace(text, F.lit(c), F.lit(""))
    return text


def spaced(text: Column) -> Column:
    """`text` with every ASCII white-space character turned into a space; empty for NULL."""
    text = F.coalesce(text, F.lit(""))
    for c in ASCII_SPACE[1:]:
        text = F.replace(text, F.lit(c), F.lit(" "))
    return text


def split_words(text: Column) -> Column:
    """The runs of characters other than ASCII white space; none for NULL."""
    return F.array_remove(F.split(spaced(text), " "), "")


def running(values: Column, kind: str, combine: Callable[[Column, Column], Column], zero: Column) -> Column:
    """What `combine` makes of the elements up to each place, for a filled array with elements of type `kind`.

    Elements are combined in blocks, then the blocks, then each block's own
    elements with what came before it. A single pass would have to copy its
    results for every element, which takes minutes on texts with many matches.
    """
    def cut(xs: Column) -> Column:
        each = F.sequence(F.lit(0), F.floor((F.size(xs) - 1) / _BLOCK).cast("int"))
        return F.transform(each, lambda b: F.slice(xs, b * _BLOCK + 1, F.lit(_BLOCK)))

    def combined(held: Column) -> Column:
        totals = F.transform(held, lambda block: F.aggregate(block, zero, combine))
        return let(totals, f"array<{kind}>", lambda sums: F.flatten(F.transform(held, lambda block, k: let(
            F.aggregate(F.slice(sums, F.lit(1), k), zero, combine), f"array<{kind}>", lambda before: F.transform(
                block, lambda _, i: F.aggregate(F.slice(block, F.lit(1), i + 1), before, combine))))))

    return let(let(values, f"array<array<{kind}>>", cut), f"array<{kind}>", combined)


def spans(text: Column, pattern: str | Column, keep_group: int | Column = 0,
          measure: Callable[[Column], Column] = F.length) -> Column:
    """Leftmost non-overlapping matches as an array of (start, end, value), in order.

    Offsets count code points from 0, or whatever `measure` counts in a piece of
    text; the end is exclusive, and `value` is the text of group `keep_group`.
    Splitting a text at a pattern gives the pieces between the matches, so their
    lengths place the matches without a Python function. The pattern must not
    match the empty string.
    """
    pattern = F.lit(pattern)
    found = F.regexp_extract_all(text, pattern, F.lit(0))
    values = found if isinstance(keep_group, int) and keep_group == 0 else F.regexp_extract_all(
        text, pattern, F.lit(keep_group))
    zipped = F.filter(F.arrays_zip(F.split(text, pattern, -1).alias("gap"), found.alias("hit"), values.alias("value")),
                      lambda x: x["hit"].isNotNull())
    sized = F.transform(zipped, lambda x: F.struct(measure(x["gap"]).cast("int").alias("gap"), measure(x["hit"]).cast("int").alias("hit"),
                                                   x["value"].alias("value")))

    def placed(matches: Column) -> Column:
        ends = running(F.transform(matches, lambda m: m["gap"] + m["hit"]), "int", lambda a, b: a + b, F.lit(0))
        return let(ends, SPANS, lambda at: F.transform(matches, lambda m, i: F.struct(
            (F.get(at, i) - m["hit"]).alias("start"), F.get(at, i).alias("end"), m["value"].alias("value"))))

    return F.when(F.regexp_like(text, pattern), let(sized, SPANS, placed)).otherwise(F.array().cast(SPANS)).cast(SPANS)


def add_columns(docs: DataFrame, row: str, *added: str) -> list[Column]:
    """The columns of the struct column `row` whose names are not among `added`, then `added`.

    Operators carry the caller's columns packed in one struct, so no name of
    theirs can clash with a working column; a result column replaces one of
    the caller's that has its name.
    """
    names = [f.name for f in docs.schema[row].dataType.fields if f.name.lower() not in {a.lower() for a in added}]
    return [F.col(row).getField(n).alias(n) for n in names] + [F.col(a) for a in added]


def literal_table(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """A small table from values in the program, made without Python workers."""
    names = [column.split(":")[0] for column in schema.split(",")]
    records = [dict(zip(names, row, strict=True)) for row in rows]
    text = F.from_json(F.lit(json.dumps(records)), f"array<struct<{schema}>>")
    return spark.range(1).select(F.inline(text))


def literal_array(names: str, rows: list[tuple]) -> Column:
    """Rows of strings, integers and booleans as a constant array of structs; `names` are comma-separated."""
    def literal(value) -> str:
        if isinstance(value, str):
            return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
        return str(value).lower()

    structs = [", ".join(f"'{n}', {literal(v)}" for n, v in zip(names.split(","), row, strict=True)) for row in rows]
    return F.expr(f"array({', '.join(f'named_struct({s})' for s in structs)})")


def let(value: Column, kind: str, body) -> Column:
    """`body(value)`, of type `kind`, with `value` computed once per row.

    Filters that Spark moves below a projection take the projected expressions
    with them. An expression that reads an array by position inside a lambda
    would then rebuild the array for every element; bound like this, it cannot.
    """
    return F.get(F.transform(F.array(value), lambda x: body(x).cast(kind)), F.lit(0))


def runs(words: Column, length: int) -> Column:
    """Hashes of all runs of `length` neighbouring elements, in order."""
    return let(words, "array<bigint>", lambda ws: F.slice(
        F.transform(ws, lambda w, i: F.xxhash64(w, *[F.get(ws, i + k) for k in range(1, length)])),
        F.lit(1), F.greatest(F.size(ws) - (length - 1), F.lit(0))))
