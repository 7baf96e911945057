"""Column expressions that parse one line of an inbound CSV file.

Fields are comma-separated. A field that starts with a double quote is quoted: its closing quote must be followed by a
comma or the end of the line, and embedded quotes are escaped by doubling. Everything else is literal text.

Spark's CSV reader silently repairs malformed quoting and cannot distinguish too few fields from too many. The loader
needs both checks to validate a file.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    octet_length,
    regexp_extract_all,
    replace,
    size,
    split,
    trim,
    when,
)

# Field values treated as null; these are the defaults of pandas.read_csv.
NULL_MARKERS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Possessive quantifiers prevent backtracking, so matching stays linear and long fields cannot overflow the stack.
_FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|(?!")[^,]*+)'
_WELL_QUOTED_LINE_PATTERN = rf"^{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"


def is_blank(line: Column) -> Column:
    """Return whether a line is null, empty or only spaces."""
    return line.isNull() | (trim(line) == "")


def field_count(line: Column) -> Column:
    """Return the number of fields in a line, or null if its quoting is malformed."""
    n_commas = octet_length(line) - octet_length(replace(line, lit(",")))
    return when(~line.contains('"'), n_commas + 1).when(
        line.rlike(_WELL_QUOTED_LINE_PATTERN), size(split_fields(line))
    )


def split_fields(line: Column) -> Column:
    """Split a correctly quoted line into an array of fields, preserving their quotes."""
    matched = regexp_extract_all(concat(line, lit(",")), lit(f"({_FIELD_PATTERN}),"), 1)
    return when(line.contains('"'), matched).otherwise(split(line, ",", -1))


def unquote(field: Column) -> Column:
    """Strip a quoted field's enclosing quotes and unescape its doubled quotes."""
    content = field.substr(lit(2), length(field) - 2)
    return when(field.startswith('"'), replace(content, lit('""'), lit('"'))).otherwise(
        field
    )


def field_value(field: Column) -> Column:
    """Return the unquoted field value, or null if it is a quoted or unquoted null marker."""
    return when(
        ~field.isin(*NULL_MARKERS, *(f'"{marker}"' for marker in NULL_MARKERS)),
        unquote(field),
    )
