"""Validate, parse and profile CSV files from the ``lines`` returned by ``read_lines``.

Every operation is an aggregation over lines or a join to a per-file summary, so files can be of any size.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    bit_xor,
    bool_or,
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    first,
    get,
    left,
    length,
    lit,
    min_by,
    posexplode,
    struct,
    substring,
    transform,
    translate,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import LongType

from basketry.functions.casts import (
    DECIMAL_PATTERN,
    INTEGER_PATTERN,
    parse_strict_integer,
)
from basketry.functions.csv_text import (
    field_count,
    field_value,
    is_blank,
    split_fields,
    unquote,
)
from basketry.schemas import LINEAGE_COLUMNS, LOADED_AT, SOURCE_FILE
from basketry.sources.drops import CSV_EXTENSION, FILE_KEY

# Inferred column types, ordered from narrowest to widest, mapped to their Spark types.
INFERRED_TYPES = {
    "empty": "string",
    "integer": "bigint",
    "float": "double",
    "text": "string",
}


def inspect_files(lines: DataFrame) -> DataFrame:
    """Validate every line and return one summary row per file, skipping files that are entirely blank.

    ``header_text`` is the first non-blank line, ``header`` its fields, and ``record_count`` counts the non-blank lines
    after it. A line is malformed if its quoting is broken or it has more fields than the header; fewer are allowed.
    ``fault`` is 'broken_quoting', 'too_many_fields', or null for a valid file. ``fingerprint`` is the same for files
    with the same non-blank lines.
    """
    header_width = first("width").over(Window.partitionBy(*FILE_KEY).orderBy("line_no"))
    has_broken_quoting = col("width").isNull()
    line_stats = _summarize_field_counts(lines).withColumn(
        "bad", has_broken_quoting | (col("width") > header_width)
    )
    header_text = min_by("text", "line_no")
    is_malformed = col("bad")
    return line_stats.groupBy(*FILE_KEY).agg(
        header_text.alias("header_text"),
        transform(split_fields(header_text), unquote).alias("header"),
        (F.sum("lines") - 1).alias("record_count"),
        when(bool_or(has_broken_quoting), "broken_quoting")
        .when(bool_or(is_malformed), "too_many_fields")
        .alias("fault"),
        F.sum(when(is_malformed, col("lines")).otherwise(0)).alias("bad_lines"),
        F.min(when(is_malformed, col("line_no"))).alias("first_bad_line"),
        concat_ws(
            "-", F.hash(header_text), F.hex(bit_xor("parity")), F.sum("checksum")
        ).alias("fingerprint"),
    )


def read_records(
    lines: DataFrame, files: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Parse the records of ``files`` (rows of :func:`inspect_files`) into string columns, followed by lineage columns.

    Fields are matched to ``columns`` by each file's header names. Null markers and missing fields become null.
    """
    regular_records, repeated_headers = read_record_parts(lines, files, columns)
    return regular_records.union(repeated_headers)


def read_record_parts(
    lines: DataFrame,
    files: DataFrame,
    columns: Sequence[str],
    version: Column | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Return :func:`read_records` split into regular records and records identical to their header, one scan each.

    Repeated headers are rare, so a caller can skip the second scan if the first part accounts for every record.
    """
    positions = array(
        *(array_position("header", name).cast("int") - 1 for name in columns)
    )
    file_metadata = add_audit_columns(files, version).select(
        *FILE_KEY, *LINEAGE_COLUMNS, "header_text", positions.alias("positions")
    )
    value_cols = [
        field_value(get("fields", col("positions")[idx])).alias(name)
        for idx, name in enumerate(disambiguate_column_names(columns))
    ]
    regular_records, repeated_headers = (
        part.select(*value_cols, *LINEAGE_COLUMNS)
        for part in _parse_records(lines, file_metadata)
    )
    return regular_records, repeated_headers


def add_audit_columns(df: DataFrame, version: Column | None = None) -> DataFrame:
    """Add the lineage columns, archive file name and load time, to rows that have a file key."""
    # Format via a string cast, because date_format would apply the session time zone.
    timestamp = translate(
        substring(col("dropped_at").cast("string"), 1, 19), " -:", "_"
    )
    table_name = left("file_name", length("file_name") - len(CSV_EXTENSION))
    suffix = [] if version is None else [when(version > 1, version)]
    archive_name = concat(
        concat_ws("_", table_name, timestamp, *suffix), lit(CSV_EXTENSION)
    )
    return df.withColumns({SOURCE_FILE: archive_name, LOADED_AT: col("dropped_at")})


def disambiguate_column_names(columns: Sequence[str]) -> list[str]:
    """Map distinct header names to column names. Spark is case-insensitive, so colliding names get underscores appended."""
    used_names = {"", *LINEAGE_COLUMNS}
    name_mapping = {}
    for column in sorted(columns, key=lambda name: name != name.lower()):
        name = column
        while name.lower() in used_names:
            name += "_"
        used_names.add(name.lower())
        name_mapping[column] = name
    return [name_mapping[column] for column in columns]


def profile_columns(
    lines: DataFrame, files: DataFrame, long_integers: str = "float"
) -> DataFrame:
    """Return the narrowest type that fits every value, the row count and the non-null count per file and column.

    ``long_integers`` is the type inferred for integers that overflow 64 bits.
    """
    regular_records, repeated_headers = _parse_records(
        lines, files.select(*FILE_KEY, "header_text")
    )
    fields = regular_records.union(repeated_headers).select(
        *FILE_KEY, posexplode("fields")
    )
    value = col("value")
    rank_of = list(INFERRED_TYPES).index
    type_rank = (
        when(parse_strict_integer(value, LongType()).isNotNull(), rank_of("integer"))
        .when(value.rlike(INTEGER_PATTERN), rank_of(long_integers))
        .when(value.rlike(DECIMAL_PATTERN), rank_of("float"))
        .otherwise(rank_of("text"))
    )
    column_stats = (
        fields.withColumn("value", field_value(col("col")))
        .groupBy(*FILE_KEY, "pos")
        .agg(
            F.max(when(value.isNotNull(), type_rank)).alias("kind"),
            count(value).alias("values"),
        )
    )
    header_fields = files.select(
        *FILE_KEY, "record_count", posexplode("header").alias("pos", "column_name")
    )
    return header_fields.join(column_stats, [*FILE_KEY, "pos"], "left").select(
        *FILE_KEY,
        (col("pos") + 1).alias("column_no"),
        "column_name",
        get(lit(list(INFERRED_TYPES)), zeroifnull("kind")).alias("inferred_type"),
        col("record_count").alias("row_count"),
        zeroifnull("values").alias("non_null_count"),
    )


def read_with_inferred_schema(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Read ``files`` into one DataFrame, casting each column to the narrowest type that fits all its values.

    For duplicate header names, the first field is used. Integers that overflow 64 bits stay strings, because casting
    to double would lose precision and merge distinct values.
    """
    columns = (
        profile_columns(lines, files, long_integers="text")
        .groupBy(*FILE_KEY, "column_name")
        .agg(
            F.min("column_no").alias("column_no"),
            min_by("inferred_type", "column_no").alias("inferred_type"),
        )
        .groupBy("column_name")
        .agg(
            collect_set("inferred_type").alias("kinds"),
            F.min(struct("dropped_at", "column_no")).alias("first"),
        )
        .collect()
    )
    columns.sort(key=lambda column: (column.first, column.column_name))
    types = [
        INFERRED_TYPES[max(column.kinds, key=list(INFERRED_TYPES).index)]
        for column in columns
    ]
    raw = read_records(lines, files, [column.column_name for column in columns])
    typed_cols = (
        _quoted_col(name).cast(data_type).alias(name)
        for name, data_type in zip(raw.columns, types, strict=False)
    )
    return raw.select(*typed_cols, *LINEAGE_COLUMNS)


def _summarize_field_counts(lines: DataFrame) -> DataFrame:
    """Count non-blank ``lines`` per file split and field count, keeping the text and line number of the first."""
    text = col("line_text")
    num_fields = when(is_blank(text), 0).otherwise(field_count(text))
    line_stats = lines.groupBy(*FILE_KEY, "split", num_fields.alias("width")).agg(
        count("*").alias("lines"),
        F.min("position").alias("position"),
        min_by(text, "position").alias("text"),
        bit_xor(xxhash64(text)).alias("parity"),
        F.sum(F.hash(text)).alias("checksum"),
    )
    cumulative_lines = F.sum("lines").over(
        Window.partitionBy(*FILE_KEY).orderBy("split")
    )
    split_window = Window.partitionBy(*FILE_KEY, "split")
    line_no_in_split = col("position") - F.min("position").over(split_window) + 1
    numbered = line_stats.withColumn(
        "line_no",
        cumulative_lines - F.sum("lines").over(split_window) + line_no_in_split,
    )
    return numbered.filter(~col("width").eqNullSafe(0))


def _parse_records(lines: DataFrame, files: DataFrame) -> list[DataFrame]:
    """Return each record's ``fields`` and its ``files`` columns, in the two parts of :func:`read_record_parts`.

    Line numbers are not available here, so the header is identified by its text. Exactly one matching line per file
    is dropped.
    """
    text = col("line_text")
    non_blank = (
        lines.select(*FILE_KEY, text).filter(~is_blank(text)).join(files, FILE_KEY)
    )
    headers = files.withColumn("line_text", col("header_text")).select(
        *non_blank.columns
    )
    repeated_headers = non_blank.filter(text == col("header_text")).exceptAll(headers)
    parts = non_blank.filter(text != col("header_text")), repeated_headers
    return [part.withColumn("fields", split_fields(text)) for part in parts]


def _quoted_col(name: str) -> Column:
    return col("`" + name.replace("`", "``") + "`")
