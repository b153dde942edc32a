"""Readers for UTF-8 CSV with a header, from files or from a DataFrame with one row per line.

Both sources follow the same parsing rules. Fields map to columns by position unless a function
states that it matches by name. Empty or missing fields are null and extra fields are ignored.
Inside double quotes, a comma is literal and a doubled quote is an escaped quote. Whitespace is not
trimmed. A value that cannot be cast to its column's type becomes null without affecting the rest
of the row.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from atalaya.functions import evaluate_once
from atalaya.functions.temporal import from_instant, is_clock_time, iso_date
from atalaya.functions.text import INTEGER_PATTERN, is_full_match, whole_number
from atalaya.operators.joins import lookup_join
from atalaya.sources.scratch import materialize

DIALECT = {"sep": ",", "quote": '"', "escape": '"'}
_FILE_OPTIONS = DIALECT | {"header": "true", "encoding": "UTF-8"}
_FILE_ID_SQL = "xxhash64(_metadata.file_path, _metadata.file_modification_time)"
_DECIMAL_NUMBER = rf"{INTEGER_PATTERN}(?:\.[0-9]+)?"

# String parsers by type, narrowest type first. A time is stored as an interval since midnight,
# because a timestamp would add an arbitrary date.
_PARSERS: dict[str, Callable[[Column], Column]] = {
    "int": whole_number,
    "bigint": lambda text: whole_number(text, "bigint"),
    "double": lambda text: F.when(
        is_full_match(text, _DECIMAL_NUMBER), text.try_cast("double")
    ),
    "date": iso_date,
    "time": lambda text: F.when(
        is_clock_time(text), text.try_cast("interval hour to minute")
    ),
    "string": lambda text: text,
}
_TYPE_BITS = {name: 1 << position for position, name in enumerate(_PARSERS)}


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read CSV files with an explicit schema, ignoring the column names in their headers."""
    raw_df = (
        spark.read.schema(_string_schema(schema.names))
        .options(**_FILE_OPTIONS)
        .csv(path)
    )
    return cast_to_schema(raw_df, schema)


def stream_csv(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Stream records from CSV files as they arrive in a folder."""
    raw_df = (
        spark.readStream.schema(_string_schema(schema.names))
        .options(**_FILE_OPTIONS)
        .csv(folder)
    )
    return cast_to_schema(raw_df, schema)


def read_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV files, taking column names from the header and inferring the narrowest types.

    Fails if the files' headers differ other than by case.
    """
    return _with_inferred_types(
        spark.read.options(**_FILE_OPTIONS).csv(path, enforceSchema=False)
    )


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """List files recursively as ``schemas.CSV_FILE_SCHEMA`` rows, without opening them.

    ``received_at`` is the modification time, and ``file_id`` is a hash of that time and the path.
    """
    files_df = (
        spark.read.option("recursiveFileLookup", True).format("binaryFile").load(folder)
    )
    received_at = from_instant("_metadata.file_modification_time").alias("received_at")
    return files_df.select(
        F.expr(f"{_FILE_ID_SQL} AS file_id"), "_metadata.file_name", received_at
    )


def read_lines(
    spark: SparkSession, folder: str, files: DataFrame | None = None
) -> DataFrame:
    """Read the lines of all files under a folder as ``schemas.CSV_LINE_SCHEMA`` rows.

    If ``files`` (a subset of the ``list_files`` rows) is given, only those files are opened. Large
    files are read in splits. A line number is the line's position in its split plus the line count
    of the preceding splits, so only counts are shuffled. The text is checkpointed to keep the
    splits stable.
    """
    text_df = spark.read.option("recursiveFileLookup", True).text(folder)
    if files is not None:
        # Safe to collect: the IDs are no larger than the file listing the driver already holds.
        file_id_literals = [
            f"{file_id}L" for (file_id,) in files.select("file_id").collect()
        ]
        text_df = text_df.filter(
            f"{_FILE_ID_SQL} IN ({', '.join(file_id_literals) or 'NULL'})"
        )
    split_keys = ["file_id", "file_block_start"]
    split_exprs = f"{_FILE_ID_SQL} AS file_id", "_metadata.file_block_start"
    lines_df = materialize(
        text_df.selectExpr(
            *split_exprs, "monotonically_increasing_id() AS row", "value"
        )
    )
    splits_df = lines_df.groupBy(split_keys).agg(
        F.count("*").alias("lines"), F.max("row").alias("last_row")
    )
    last_line_no = F.sum("lines").over(
        Window.partitionBy("file_id").orderBy("file_block_start")
    )
    offsets_df = splits_df.select(
        *split_keys, (last_line_no - F.col("last_row")).alias("shift")
    )
    joined_df = lookup_join(lines_df, offsets_df, split_keys)
    return joined_df.selectExpr(
        "file_id", "row + shift AS line_no", "value AS line_text"
    )


def extract_headers(lines_df: DataFrame) -> DataFrame:
    """Return each file's first line as ``(file_id, header)``, stripping any byte-order mark."""
    header = F.regexp_replace("line_text", "^\N{BYTE ORDER MARK}", "").alias("header")
    return lines_df.filter("line_no = 1").select("file_id", header)


def split_lines(lines_df: DataFrame, column_names: Sequence[str]) -> DataFrame:
    """Split the non-blank data lines into string columns named ``column_names``.

    ``right_width`` flags whether a line has exactly the expected number of fields.
    """
    options = DIALECT | {"columnNameOfCorruptRecord": "_misfit"}
    fields = F.from_csv(
        "line_text", _string_schema([*column_names, "_misfit"]).toDDL(), options
    )
    return (
        _records(lines_df)
        .withColumn("_fields", evaluate_once(fields))
        .select(*lines_df.columns, "_fields.*")
        .withColumn("right_width", F.isnull("_misfit"))
        .drop("_misfit")
    )


def parse_lines(
    lines_df: DataFrame, schema: StructType, keep_columns: Sequence[str] = ()
) -> DataFrame:
    """Parse a batch or stream of lines, returning ``keep_columns`` and then the schema's columns."""
    return cast_to_schema(split_lines(lines_df, schema.names), schema).select(
        *keep_columns, *schema.names
    )


def resolve_header_positions(
    lines_df: DataFrame, column_names: Sequence[str], optional_columns: Sequence[str]
) -> DataFrame:
    """Return the column ``positions`` in each file's header, and a rejection ``reason`` if any.

    Header case is ignored. Positions are 1-based, with 0 for a missing optional column.
    """
    header = F.transform(_fields("header"), lambda field: F.lower(_unquote(field)))
    headers_df = extract_headers(lines_df).withColumn("header", header)

    def build_error_message(
        prefix: str, names: Sequence[str], is_invalid_count: Callable[[Column], Column]
    ) -> Column:
        invalid_names = F.filter(
            F.lit(list(names)),
            lambda name: is_invalid_count(
                F.size(F.filter("header", lambda field: field == name))
            ),
        )
        return F.when(
            F.size(invalid_names) > 0,
            F.concat_ws(" ", F.lit(prefix), F.array_join(invalid_names, ", ")),
        )

    reason = F.coalesce(
        F.when(F.isnull("header"), "has no header"),
        build_error_message("repeats", column_names, lambda count: count > 1),
        build_error_message(
            "lacks",
            [name for name in column_names if name not in optional_columns],
            lambda count: count == 0,
        ),
    )
    positions = F.array(
        *(F.array_position("header", name).cast("int") for name in column_names)
    )
    files_df = lines_df.select("file_id").distinct().join(headers_df, "file_id", "left")
    return files_df.select(
        "file_id", positions.alias("positions"), reason.alias("reason")
    )


def parse_lines_by_name(
    lines_df: DataFrame, positions_df: DataFrame, schema: StructType
) -> DataFrame:
    """Parse lines by header name, returning ``file_id``, ``line_no`` and the schema's columns.

    Files rejected by ``resolve_header_positions`` are skipped.
    """
    valid_files_df = positions_df.filter("reason IS NULL").select(
        "file_id", "positions"
    )
    records_df = lookup_join(_records(lines_df), valid_files_df, ["file_id"])
    raw_df = records_df.withColumn(
        "fields", evaluate_once(_fields("line_text"))
    ).selectExpr(
        "file_id",
        "line_no",
        *(
            f"get(fields, positions[{i}] - 1) AS {name}"
            for i, name in enumerate(schema.names)
        ),
    )
    unquoted_columns = {
        name: F.nullif(_unquote(F.col(name)), F.lit("")) for name in schema.names
    }
    return cast_to_schema(raw_df.withColumns(unquoted_columns), schema)


def select_by_name(
    df: DataFrame, schema: StructType, optional_columns: Sequence[str]
) -> DataFrame:
    """Select the schema's columns by name, in any source case or order, keeping their source types."""
    source_names = [name.lower() for name in df.columns]
    positional_names = _positional_names(len(source_names))

    def resolve_column(field: StructField) -> Column:
        if source_names.count(field.name) == 1:
            return F.col(positional_names[source_names.index(field.name)])
        if field.name in optional_columns and field.name not in source_names:
            return F.lit(None).cast(field.dataType)
        raise ValueError(f"expected one column named {field.name} among {df.columns}")

    return (
        df.toDF(*positional_names)
        .select(*map(resolve_column, schema))
        .toDF(*schema.names)
    )


def parse_lines_inferred(lines_df: DataFrame, file_id: int) -> DataFrame:
    """Parse one file's lines, inferring column names and types as ``infer_types`` does."""
    lines_df = lines_df.filter(F.col("file_id") == file_id)
    column_names = [
        row.column_name
        for row in _parse_header_fields(lines_df).orderBy("ordinal").collect()
    ]
    if not column_names:
        raise ValueError(f"file {file_id} has no header line")
    positional_names = _positional_names(len(column_names))
    return _with_inferred_types(
        split_lines(lines_df, positional_names)
        .select(positional_names)
        .toDF(*column_names)
    )


def cast_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Cast the string columns named in ``schema`` to their declared types."""
    return df.withColumns({field.name: _cast_field(field) for field in schema})


def infer_types(lines_df: DataFrame) -> DataFrame:
    """Profile each file's columns in one pass: name, narrowest type, record and non-null counts.

    Each value is reduced to a bitmask of its compatible types, so inference shuffles one number
    per column and task regardless of file size.
    """
    values_df = _records(lines_df).select("file_id", _explode_fields("line_text"))
    values_df = values_df.withColumn(
        "value", F.nullif(_unquote(F.col("field")), F.lit(""))
    )
    stats_df = values_df.groupBy(
        "file_id", (F.col("position") + 1).alias("ordinal")
    ).agg(
        _infer_narrowest_type(F.col("value")).alias("inferred_type"),
        F.count("*").alias("present"),
        F.count("value").alias("non_null"),
    )
    columns_df = _parse_header_fields(lines_df).join(
        stats_df, ["file_id", "ordinal"], "left"
    )
    columns_df = columns_df.fillna(
        {"inferred_type": "string", "present": 0, "non_null": 0}
    )
    record_count = F.max("present").over(Window.partitionBy("file_id")).alias("records")
    return columns_df.select(
        "file_id", "ordinal", "column_name", "inferred_type", record_count, "non_null"
    )


def _records(lines_df: DataFrame) -> DataFrame:
    return lines_df.filter((F.col("line_no") > 1) & F.col("line_text").rlike(r"\S"))


def _string_schema(column_names: Sequence[str]) -> StructType:
    return StructType([StructField(name, StringType()) for name in column_names])


def _positional_names(count: int) -> list[str]:
    return [f"_{position}" for position in range(count)]


def _cast_field(field: StructField) -> Column:
    text = F.col(field.name)
    parse = _PARSERS.get(field.dataType.simpleString())
    return parse(text) if parse else text.try_cast(field.dataType)


def _parse_header_fields(lines_df: DataFrame) -> DataFrame:
    fields_df = extract_headers(lines_df).select("file_id", _explode_fields("header"))
    column_name = _unquote(F.col("field")).alias("column_name")
    return fields_df.select(
        "file_id", (F.col("position") + 1).alias("ordinal"), column_name
    )


def _explode_fields(column: str) -> Column:
    return F.posexplode(_fields(column)).alias("position", "field")


def _fields(column: str) -> Column:
    """Split a line with an unknown number of fields into an array, preserving quotes."""
    line = F.col(column)
    field_pattern = F.lit(r'("(?:[^"]++|"")*+"|[^,]*),')
    quote_aware_split = F.regexp_extract_all(F.concat(line, F.lit(",")), field_pattern)
    return F.when(line.contains('"'), quote_aware_split).otherwise(F.split(line, ","))


def _unquote(field: Column) -> Column:
    unquoted = F.replace(
        field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.like('"%"'), unquoted).otherwise(field)


def _infer_narrowest_type(text: Column) -> Column:
    """Aggregate to the narrowest type that fits all non-null values, or ``string`` if there are none."""
    compatible_mask = sum(
        F.when(parse(text).isNotNull(), _TYPE_BITS[name]).otherwise(0)
        for name, parse in _PARSERS.items()
    )
    # Fast path for the common case: text that sorts after the digits can only be a string.
    type_mask = F.when(text >= ":", _TYPE_BITS["string"]).when(
        text.isNotNull(), compatible_mask
    )
    common_mask = F.bit_and(type_mask)
    candidate_types = (
        F.when(common_mask.bitwiseAND(bit) > 0, name)
        for name, bit in _TYPE_BITS.items()
    )
    return F.coalesce(*candidate_types, F.lit("string"))


def _with_inferred_types(df: DataFrame) -> DataFrame:
    positional_names = _positional_names(len(df.columns))
    string_columns = [F.col(name) for name in positional_names]
    positional_df = df.toDF(*positional_names)
    inferred_types = positional_df.agg(
        *map(_infer_narrowest_type, string_columns)
    ).first()
    typed_columns = (
        _PARSERS[name](text)
        for name, text in zip(inferred_types, string_columns, strict=True)
    )
    return positional_df.select(*typed_columns).toDF(*df.columns)
