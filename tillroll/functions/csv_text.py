"""Column expressions for parsing CSV text stored in a string column.

Spark's CSV reader applies one header to all files and does not expose a record's field count.
Files from multiple providers need per-file headers and field counts, so these expressions parse
them within a regular query. Quotes must be balanced; backslashes are not escape characters.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, IntegralType

from tillroll.functions.columns import ColumnOrName, as_column, quoted

BYTE_ORDER_MARK = "\ufeff"

# Null markers commonly written by spreadsheets and data tools.
MISSING_TOKENS = (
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
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# Possessive quantifiers keep matching linear and prevent stack overflows on long fields.
_RECORD_PATTERN = r'(?:"[^"]*+"?+|[^"\r\n]++|\r(?!\n))++'
_FIELD_PATTERN = r',((?:"[^"]*+"?+|[^",]++)*+)'
_INTEGER_PATTERN = r"^-?[0-9]+\z"
_DECIMAL_PATTERN = r"^-?[0-9]+(\.[0-9]+)?\z"


def split_records(text: ColumnOrName) -> Column:
    """Split CSV text into an array of raw records, dropping the byte-order mark and empty lines."""
    body = F.regexp_replace(text, f"^{BYTE_ORDER_MARK}", "")
    return F.regexp_extract_all(body, F.lit(_RECORD_PATTERN), 0)


def split_fields(record: ColumnOrName) -> Column:
    """Split a CSV record into an array of unquoted fields."""
    fields = F.regexp_extract_all(
        F.concat(F.lit(","), record), F.lit(_FIELD_PATTERN), 1
    )
    return F.transform(fields, _unquote)


def _unquote(field: Column) -> Column:
    inner = field.substr(F.lit(2), F.length(field) - 2)
    return F.when(
        field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(field)


def null_if_missing(col_name: str) -> Column:
    """Replace missing-value tokens in the given string column with null."""
    tokens = ", ".join(f"'{token}'" for token in MISSING_TOKENS)
    return F.expr(
        f"CASE WHEN {quoted(col_name)} NOT IN ({tokens}) THEN {quoted(col_name)} END"
    )


def parse_number(text: ColumnOrName, data_type: DataType) -> Column:
    """Parse a plain number with an optional minus sign; other formats and overflow return null."""
    text = as_column(text)
    pattern = (
        _INTEGER_PATTERN if isinstance(data_type, IntegralType) else _DECIMAL_PATTERN
    )
    return F.when(text.rlike(pattern), text.try_cast(data_type.simpleString()))
