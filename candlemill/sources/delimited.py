"""Semicolon-delimited staging files with per-column number and timestamp formats.

The writer and readers share one layout definition to keep them consistent.
"""

from __future__ import annotations

import codecs
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from candlemill.functions.dates import ISO_DATE_PATTERN
from candlemill.functions.text import (
    format_decimal_comma,
    full_match,
    format_decimal_point,
    format_timestamp,
)
from candlemill.tables import (
    DERIVED_PRICE_FIELDS,
    INDICATOR_COLUMNS,
    OHLC,
    PRICE_TYPE,
    TIMESTAMP_TYPE,
    to_ddl,
)

SEPARATOR = ";"
LINE_END = "\r\n"

# Escape embedded quotes by doubling them, and preserve whitespace.
LOSSLESS_CSV_OPTIONS = {
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
_CSV_OPTIONS = {**LOSSLESS_CSV_OPTIONS, "sep": SEPARATOR}

# Spark does not support windows-1252, which differs from ISO-8859-1 only in this byte range.
_CP1252_CHARS = bytes(range(0x80, 0xA0)).decode("windows-1252", "ignore")
_LATIN1_CHARS = _CP1252_CHARS.encode("windows-1252").decode("iso-8859-1")


def _cast_to_string(value: Column) -> Column:
    return value.cast("string")


@dataclass(frozen=True)
class FieldFormat:
    """Formatting and parsing rules for one column.

    Attributes:
        pattern: Regex for a valid field with thousands separators removed; None accepts any text.
        grouping: Thousands separator, stripped on read and never written.
        swap: A character in the file and its replacement, applied before casting.
        show: Formats a value as a string.
    """

    sql_type: str
    pattern: str | None = None
    grouping: str | None = None
    swap: tuple[str, str] | None = None
    show: Callable[[Column], Column] = _cast_to_string

    def field(self, value: Column) -> Column:
        """Format a value as a text field."""
        return self.show(value)

    def parse(self, field: Column) -> Column:
        """Parse a field that is known to be well formed."""
        return self._swapped(self._ungrouped(field)).cast(self.sql_type)

    def try_parse(self, field: Column) -> Column:
        """Parse a field, returning null if it is malformed or overflows the target type."""
        if self.pattern is None:
            return field
        stripped = self._ungrouped(field)
        return F.when(
            full_match(stripped, self.pattern),
            self._swapped(stripped).try_cast(self.sql_type),
        )

    def _ungrouped(self, field: Column) -> Column:
        return F.replace(field, F.lit(self.grouping)) if self.grouping else field

    def _swapped(self, field: Column) -> Column:
        return F.replace(field, *map(F.lit, self.swap)) if self.swap else field


_NUMBER_PATTERN = r"-?(?:[0-9]+\.?[0-9]*|\.[0-9]+)"
_TIMESTAMP_PATTERN = r"[0-9]{4}/[0-9]{2}/[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}"

TEXT_FORMAT = FieldFormat("string")
INTEGER_FORMAT = FieldFormat("bigint", "-?[0-9]+", grouping=".")
PRICE_FORMAT = FieldFormat(PRICE_TYPE, _NUMBER_PATTERN, grouping=",")
DECIMAL_POINT_FORMAT = FieldFormat("double", _NUMBER_PATTERN, show=format_decimal_point)
DECIMAL_COMMA_FORMAT = FieldFormat(
    "double", "-?[0-9]+(?:,[0-9]+)?", swap=(",", "."), show=format_decimal_comma
)
DATE_FORMAT = FieldFormat("date", ISO_DATE_PATTERN)
TIMESTAMP_MILLIS_FORMAT = FieldFormat(
    TIMESTAMP_TYPE, _TIMESTAMP_PATTERN, swap=("/", "-"), show=format_timestamp
)
TIMESTAMP_MICROS_FORMAT = FieldFormat(
    TIMESTAMP_TYPE,
    _TIMESTAMP_PATTERN + "(?:[0-9]{3})?",
    swap=("/", "-"),
    show=partial(format_timestamp, keep_micros=True),
)

Layout = Mapping[str, FieldFormat]

RAW_LAYOUT: Layout = {
    "stock_id": INTEGER_FORMAT,
    "symbol": TEXT_FORMAT,
    "price_date": TEXT_FORMAT,
    **dict.fromkeys(OHLC, PRICE_FORMAT),
    "volume": INTEGER_FORMAT,
    "extraction_timestamp": TIMESTAMP_MILLIS_FORMAT,
}

CLEAN_LAYOUT: Layout = {
    "stock_id": INTEGER_FORMAT,
    "symbol": TEXT_FORMAT,
    "price_date": DATE_FORMAT,
    **dict.fromkeys(OHLC, DECIMAL_POINT_FORMAT),
    "volume": INTEGER_FORMAT,
    **dict.fromkeys(DERIVED_PRICE_FIELDS, DECIMAL_COMMA_FORMAT),
    "extraction_timestamp": TIMESTAMP_MILLIS_FORMAT,
}

WIDE_LAYOUT: Layout = {
    **CLEAN_LAYOUT,
    "extraction_timestamp": TIMESTAMP_MICROS_FORMAT,
    **{
        name: DECIMAL_COMMA_FORMAT if sql_type == "double" else TEXT_FORMAT
        for name, sql_type in INDICATOR_COLUMNS.items()
    },
}


def build_header_line(layout: Layout) -> str:
    """Return the header line for a layout."""
    return SEPARATOR.join(layout)


def write_delimited(
    df: DataFrame, path: str, layout: Layout, encoding: str = "utf-8"
) -> None:
    """Write one file per partition to a new directory, each with a header and CRLF line endings.

    ``encoding`` may also be ``windows-1252``, where unsupported characters become question marks.
    """
    # Columns with the same format share one expression. With a wide layout, one expression per
    # column would make the generated method too large for the JVM to compile.
    formats = list(dict.fromkeys(layout.values()))
    cols_by_format = {
        fmt: [name for name in layout if layout[name] == fmt] for fmt in formats
    }
    formatted = F.array(
        [F.transform(F.array(cols_by_format[fmt]), fmt.field) for fmt in formats]
    )
    fields_df = df.select(formatted.alias("texts")).selectExpr(
        [
            f"texts[{formats.index(fmt)}][{cols_by_format[fmt].index(name)}] AS {name}"
            for name, fmt in layout.items()
        ]
    )
    if _is_cp1252(encoding):
        encoding = "iso-8859-1"
        fields_df = _translate_string_columns(
            fields_df, layout, _CP1252_CHARS, _LATIN1_CHARS
        )
    fields_df.write.options(**_CSV_OPTIONS).csv(
        path, header=True, lineSep=LINE_END, encoding=encoding, emptyValue=""
    )


def read_delimited(
    spark: SparkSession,
    paths: str | Sequence[str],
    layout: Layout,
    encoding: str = "utf-8",
) -> DataFrame:
    """Read ``write_delimited`` output, failing fast on a header mismatch or malformed field.

    For external files, use ``read_lines`` and ``parse_lines``, which flag malformed lines instead.
    """
    is_cp1252 = _is_cp1252(encoding)
    fields_df = spark.read.options(**_CSV_OPTIONS).csv(
        paths,
        schema=to_ddl(dict.fromkeys(layout, "string")),
        header=True,
        enforceSchema=False,
        mode="FAILFAST",
        encoding="iso-8859-1" if is_cp1252 else encoding,
    )
    if is_cp1252:
        fields_df = _translate_string_columns(
            fields_df, layout, _LATIN1_CHARS, _CP1252_CHARS
        )
    return fields_df.select(
        [fmt.parse(F.col(name)).alias(name) for name, fmt in layout.items()]
    )


def read_lines(
    spark: SparkSession,
    paths: str | Sequence[str],
    encoding: str = "utf-8",
    line_sep: str | None = None,
) -> DataFrame:
    """Read text files into ``file_path`` and ``line_text``; accepts any line ending by default."""
    text = F.col("value")
    if _is_cp1252(encoding):
        latin1_text = F.decode(text.cast("binary"), "iso-8859-1")
        text = F.translate(latin1_text, _LATIN1_CHARS, _CP1252_CHARS)
    elif codecs.lookup(encoding).name != "utf-8":
        raise ValueError(f"Staging files are utf-8 or windows-1252, not {encoding}.")
    return spark.read.text(paths, lineSep=line_sep).select(
        F.col("_metadata.file_path").alias("file_path"), text.alias("line_text")
    )


def filter_data_lines(lines: DataFrame, layout: Layout) -> DataFrame:
    """Drop blank lines and header lines at any position in a file."""
    text = F.col("line_text")
    return lines.filter(
        text.rlike(r"\S") & (F.replace(text, F.lit('"')) != build_header_line(layout))
    )


def parse_lines(lines: DataFrame, layout: Layout) -> DataFrame:
    """Parse data lines into the layout's typed columns, adding a ``reason`` for malformed lines."""
    schema = to_ddl(dict.fromkeys([*layout, "_corrupt_record"], "string"))
    options = {
        **_CSV_OPTIONS,
        "mode": "PERMISSIVE",
        "columnNameOfCorruptRecord": "_corrupt_record",
    }
    record = F.from_csv("line_text", F.lit(schema), options)
    # Wrap in explode to parse each line once; a pushed-down filter would reparse it per field.
    parsed_df = filter_data_lines(lines, layout).select(
        "*", F.explode(F.array(record)).alias("fields")
    )

    fields = {name: F.nullif(F.col(f"fields.{name}"), F.lit("")) for name in layout}
    typed_df = parsed_df.withColumns(
        {name: fmt.try_parse(fields[name]) for name, fmt in layout.items()}
    )
    reason = F.when(F.col("fields._corrupt_record").isNotNull(), "WRONG_FIELD_COUNT")
    for name, fmt in layout.items():
        if fmt.pattern:
            is_malformed = F.col(name).isNull() & fields[name].isNotNull()
            reason = reason.when(is_malformed, f"UNREADABLE {name}")
    return typed_df.withColumn("reason", reason).drop("fields")


def _is_cp1252(encoding: str) -> bool:
    return codecs.lookup(encoding).name == "cp1252"


def _translate_string_columns(
    df: DataFrame, layout: Layout, from_chars: str, to_chars: str
) -> DataFrame:
    string_cols = [name for name, fmt in layout.items() if fmt is TEXT_FORMAT]
    return df.withColumns(
        {name: F.translate(name, from_chars, to_chars) for name in string_cols}
    )
