"""Parse CSV files stored as DataFrame rows, with each file's text in ``content``.

``from_csv`` can neither apply per-file headers nor distinguish short records from malformed ones,
so the text is parsed with regular expressions inside the JVM.

A file has an optional byte-order mark, a header and records that end in LF or CRLF. Blank lines
are skipped. Double-quoted fields may contain commas, line breaks and doubled quotes.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tollbook.functions.conversion import quote_identifier
from tollbook.operators.conform import conform
from tollbook.schema import build_schema

# Null markers commonly written by spreadsheets and statistics packages.
MISSING_VALUES = (
    "",
    "NA",
    "N/A",
    "n/a",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "NULL",
    "null",
    "NaN",
    "-NaN",
    "nan",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# All quantifiers are possessive, so matching takes linear time and constant stack space for any field length.
_QUOTED_CONTENT_PATTERN = r'(?:[^"]++|"")*+'
_QUOTED_PATTERN = rf'"{_QUOTED_CONTENT_PATTERN}"?+'
_RECORD_PATTERN = rf'(?:[^"\r\n]++|(?<![^,\n]){_QUOTED_PATTERN}|"|\r(?!\n))++'
_FIELD_AFTER_COMMA_PATTERN = rf",((?:{_QUOTED_PATTERN})?+[^,]*+)"
_QUOTED_AND_REST_PATTERN = rf'(?s)\A"({_QUOTED_CONTENT_PATTERN})"?+(.*+)'
_UNCLOSED_QUOTE_PATTERN = (
    rf'\A(?:(?:{_QUOTED_PATTERN})?+[^,]*+,)*+"{_QUOTED_CONTENT_PATTERN}\z'
)
_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"


def _strip_bom(content: Column) -> Column:
    return F.when(
        content.startswith(_BYTE_ORDER_MARK), F.substr(content, F.lit(2))
    ).otherwise(content)


def _unquote(field: Column) -> Column:
    unescaped = F.replace(
        F.regexp_extract(field, _QUOTED_AND_REST_PATTERN, 1), F.lit('""'), F.lit('"')
    )
    suffix = F.regexp_extract(field, _QUOTED_AND_REST_PATTERN, 2)
    return F.when(field.startswith('"'), F.concat(unescaped, suffix)).otherwise(field)


def split_fields(record: Column) -> Column:
    raw_fields = F.regexp_extract_all(
        F.concat(F.lit(","), record), F.lit(_FIELD_AFTER_COMMA_PATTERN)
    )
    return F.when(record.contains('"'), F.transform(raw_fields, _unquote)).otherwise(
        F.split(record, ",")
    )


def parse_header(content: Column) -> Column:
    """Return the column names as written in a file's header, or an empty array for an empty file."""
    line = F.regexp_substr(_strip_bom(content), F.lit(_RECORD_PATTERN))
    return F.flatten(F.transform(F.array_compact(F.array(line)), split_fields))


def is_malformed(record: Column, header: Column) -> Column:
    """Return whether a raw record has more fields than the header or an unclosed quote."""
    return (F.size(split_fields(record)) > F.size(header)) | record.rlike(
        _UNCLOSED_QUOTE_PATTERN
    )


def field_value(index: Column) -> Column:
    """Return the element of ``fields`` at zero-based ``index``, or null if it is absent or a null marker."""
    field = F.get("fields", index)
    return F.when(~field.isin(*MISSING_VALUES), field)


def split_records(files: DataFrame, **per_file_columns: Column) -> DataFrame:
    """Explode files into one row per record, keeping all input columns except ``content``.

    Adds the file's ``header`` and each record's one-based ``record_number``, raw ``record`` text,
    unquoted ``fields`` and ``malformed`` flag (more fields than the header, or an unclosed quote).
    ``per_file_columns`` defines additional columns computed from ``header`` once per file.
    """
    passthrough_columns = [name for name in files.columns if name != "content"]
    lines = F.regexp_extract_all(
        _strip_bom(F.col("content")), F.lit(_RECORD_PATTERN), 0
    )
    # Generators (explode) prevent the optimizer from inlining the regular expressions into downstream filters.
    records = (
        files.select(*passthrough_columns, F.explode(F.array(lines)).alias("_lines"))
        .withColumns(
            {"header": split_fields(F.get("_lines", 0)), "_last": F.size("_lines") - 1}
        )
        .withColumns(per_file_columns)
        .select("*", F.posexplode("_lines").alias("record_number", "record"))
        .filter(F.col("record_number") > 0)
        .select("*", F.explode(F.array(split_fields(F.col("record")))).alias("fields"))
    )
    # An unclosed quote consumes the rest of the file, so only the last record can have one.
    has_unclosed_quote = (F.col("record_number") == F.col("_last")) & F.col(
        "record"
    ).rlike(_UNCLOSED_QUOTE_PATTERN)
    malformed = (F.size("fields") > F.size("header")) | has_unclosed_quote
    return records.withColumn("malformed", malformed).drop("_lines", "_last")


def _get_header_positions(column_names: Sequence[str]) -> Column:
    """Return the zero-based index of each name's first case-insensitive match in ``header``, or -1 if absent."""
    lowercase_names = [name.lower() for name in column_names]
    # Case-fold only the required letters, since ``lower`` takes seconds to initialize on each executor.
    letters = "".join(
        sorted(
            {
                letter
                for name in lowercase_names
                for letter in name
                if len(letter.upper()) == 1
            }
        )
    )
    normalized_header = F.array(
        F.transform("header", lambda name: F.translate(name, letters.upper(), letters))
    )

    def find_positions(header: Column) -> Column:
        return F.transform(
            F.lit(lowercase_names),
            lambda name: F.array_position(header, name).cast("int") - 1,
        )

    return F.get(F.transform(normalized_header, find_positions), 0)


def parse_records(files: DataFrame, schema: StructType) -> DataFrame:
    """Parse files into typed rows with the other input columns, ``record_number``, ``rejected`` and ``schema`` fields.

    Header names are matched case-insensitively, and the first match is used. ``rejected`` contains
    the raw text of a malformed record and is null otherwise.
    """
    # A single transform over the columns keeps the generated code small enough for the JVM to compile.
    projected_df = split_records(
        files, _positions=_get_header_positions(schema.names)
    ).select(
        *files.drop("content").columns,
        "record_number",
        F.when(F.col("malformed"), F.col("record")).alias("rejected"),
        F.transform("_positions", field_value).alias("_values"),
    )
    return _cast_to_schema(projected_df, schema)


def cast_fields(records: DataFrame, schema: StructType) -> DataFrame:
    """Cast rows of ``header`` and unquoted ``fields`` to ``schema``, using the same rules as :func:`parse_records`."""
    fields_df = records.select("header", F.explode(F.array("fields")).alias("fields"))
    return _cast_to_schema(
        fields_df.select(
            F.transform(_get_header_positions(schema.names), field_value).alias(
                "_values"
            )
        ),
        schema,
    )


def _cast_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    select_exprs = [
        f"_values[{index}] AS {quote_identifier(name)}"
        for index, name in enumerate(schema.names)
    ]
    string_df = df.selectExpr("*", *select_exprs).drop("_values")
    return conform(string_df, build_schema(string_df.schema, schema))


def filter_valid_records(records: DataFrame) -> DataFrame:
    """Return the rows from :func:`parse_records` that were not rejected."""
    return records.filter(F.col("rejected").isNull()).drop("record_number", "rejected")
