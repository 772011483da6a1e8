"""Line-by-line parsers for text files uploaded by time clock terminals, using a declared schema.

The parsers take lines in the `RAW_UPLOADS` schema and add `accepted` and the eight record fields,
which are all null on a malformed line. Strings are kept as is; only the two minute fields are
validated.
"""

import json
import re
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    arrow_udf,
    char_length,
    coalesce,
    col,
    concat,
    explode,
    format_string,
    from_json,
    get,
    isnotnull,
    isnull,
    lit,
    monotonically_increasing_id,
    octet_length,
    regexp_extract_all,
    replace,
    struct,
    transform,
    when,
    xxhash64,
)

from rollcall.schemas import RAW_UPLOADS, RECORD_COLUMNS, RECORD_FIELDS, Table
from rollcall.sources.files import Folder
from rollcall.sources.scratch import staged
from rollcall.sources.store import TableStore
from rollcall.sources.tables import read_table

ACCEPTED = "records"
QUARANTINED = "rejected_lines"

_RECORD = Table("record", RECORD_FIELDS)
_CSV_HEADER = ",".join(RECORD_COLUMNS)
_CSV_FIELD = {
    "string": r'(?:"[^"]*+(?:""[^"]*+)*+"|[^,"]*+)',
    "int": r'(?:"(?:[+-]?[0-9]++)?"|(?:[+-]?[0-9]++)?)',
}
_CSV_LINE = r"\A" + ",".join(_CSV_FIELD[field.type] for field in RECORD_FIELDS) + r"\z"
_JSON_SENTINEL_TEMPLATE = '{"list": [{"nip": "%1$s"}, %2$s, {"nip": "%1$s"}]}'
_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "malformed",
}
# Spark's JSON parser limits number length, name length and nesting depth. Lines of up to this many
# bytes cannot hit those limits.
_JSON_LIMITS_THRESHOLD = 990
_JSON_TOKEN = re.compile(r'"(?:[^"\\]++|\\.)*+"?|[^"\[\]{}]++|.', re.DOTALL)


def read_uploads(spark: SparkSession, folder: str) -> DataFrame:
    """Read lines from the files in `<folder>/raw_uploads`, falling back to the table of that name.

    Lines read from files get a `line_id` that is unique but does not reflect their order.
    """
    if not Folder(spark, folder).exists(RAW_UPLOADS.name):
        return read_table(spark, folder, RAW_UPLOADS)
    return spark.read.text(f"{folder}/{RAW_UPLOADS.name}").select(
        monotonically_increasing_id().alias("line_id"),
        col("_metadata.file_name"),
        col("value").alias("line_text"),
    )


def parse_csv_lines(uploads: DataFrame) -> DataFrame:
    """Parse the lines of `.csv` files, skipping headers and empty lines.

    A line needs exactly eight fields, with quotes only around whole fields. Empty fields are null.
    """
    # Avoid `from_csv`: it treats U+FFFF as a line break and then misparses the next line as well.
    line = col("line_text")
    cells = regexp_extract_all(
        concat(line, lit(",")), lit(f"({_CSV_FIELD['string']}),")
    )
    texts = when(line.rlike(_CSV_LINE), transform(cells, _unquote_csv_field))

    values, is_valid = [], isnotnull("texts")
    for position, field in enumerate(RECORD_FIELDS):
        text = get("texts", position)
        values.append(text.try_cast(field.type).alias(field.name))
        is_valid &= text.isNull() | isnotnull(f"record.{field.name}")
    lines = (
        _filter_lines_by_extension(uploads, ".csv")
        .filter(line != _CSV_HEADER)
        .withColumn("texts", texts)
    )
    return _flatten_parsed_record(lines.withColumn("record", struct(*values)), is_valid)


def parse_json_lines(uploads: DataFrame) -> DataFrame:
    """Parse the lines of `.jsonl` files, skipping empty lines.

    A line must be exactly one JSON object. Missing fields are null and extra fields are ignored.
    """
    line = col("line_text")
    first_pass = _with_json_record(
        _filter_lines_by_extension(uploads, ".jsonl"), line, "record"
    )
    may_exceed_limits = isnull("record") & (octet_length(line) > _JSON_LIMITS_THRESHOLD)
    projected = first_pass.withColumn(
        "slim", _project_json_fields(when(may_exceed_limits, line))
    )
    parsed = _with_json_record(projected, col("slim"), "late_record")
    record = coalesce("record", "late_record")
    return _flatten_parsed_record(
        parsed.withColumn("record", record), isnotnull("record")
    )


def ingest(
    uploads: DataFrame, parse: Callable[[DataFrame], DataFrame], store: TableStore
) -> DataFrame:
    """Publish accepted lines as typed records and rejected lines as text, then read both back."""
    with staged(parse(uploads), partition_by="accepted") as lines:
        snapshot = store.publish(
            {
                ACCEPTED: lines.filter("accepted").select(
                    "line_id", "file_name", *RECORD_COLUMNS
                ),
                QUARANTINED: lines.filter("not accepted").select(*RAW_UPLOADS.columns),
            }
        )
    accepted = snapshot.read(ACCEPTED).withColumn("accepted", lit(True))
    rejected = snapshot.read(QUARANTINED).withColumn("accepted", lit(False))
    return accepted.unionByName(rejected, allowMissingColumns=True).select(
        "line_id", "file_name", "accepted", *RECORD_COLUMNS
    )


def _filter_lines_by_extension(uploads: DataFrame, extension: str) -> DataFrame:
    return uploads.filter(
        col("file_name").endswith(extension) & (col("line_text") != "")
    )


def _with_json_record(lines: DataFrame, text: Column, output_col: str) -> DataFrame:
    """Parse `text` into `output_col`; null unless it is one JSON object matching the schema."""
    # Spark stops parsing at the end of the first object and ignores trailing content. To detect it,
    # wrap the line in an array between two hash sentinels that the line itself cannot forge.
    sentinel = xxhash64(text).cast("string")
    wrapped = when(
        text.isNotNull(), format_string(_JSON_SENTINEL_TEMPLATE, sentinel, text)
    )
    schema = f"list array<struct<{_RECORD.ddl}>>, malformed string"
    items = col("parsed.list")
    sentinels_match = (get(items, 0)["nip"] == sentinel) & (
        get(items, 2)["nip"] == sentinel
    )
    # Without the explode, Spark would inline the expression and reparse the line at every use.
    parsed_once = explode(array(from_json(wrapped, schema, _JSON_OPTIONS)))
    record = when(sentinels_match & isnull("parsed.malformed"), get(items, 1))
    return (
        lines.withColumn("parsed", parsed_once)
        .withColumn(output_col, record)
        .drop("parsed")
    )


def _project_json_fields(line: Column) -> Column:
    """Keep only the record fields of a JSON object, regardless of other fields' size or depth."""

    def parse_json(text: str) -> object:
        # Only short integers are valid in record fields, so use a placeholder for other numbers.
        return json.loads(
            text,
            parse_int=lambda digits: int(digits) if len(digits) < 20 else 0.5,
            parse_float=lambda _: 0.5,
            parse_constant=int,
        )

    def project(text: str) -> str | None:
        # Validate each nested value separately, then replace it with `[]` to avoid recursion.
        stack: list[list[str]] = [[]]
        try:
            for token in _JSON_TOKEN.findall(text):
                if token in ("[", "{"):
                    stack.append([])
                stack[-1].append(token)
                if token in ("]", "}") and len(stack) > 2:
                    parse_json("".join(stack.pop()))
                    stack[-1].append("[]")
            parsed = (
                parse_json("".join(map("".join, stack))) if len(stack) == 2 else None
            )
        except ValueError:
            return None
        if isinstance(parsed, dict):
            return json.dumps({name: parsed.get(name) for name in RECORD_COLUMNS})
        return None

    @arrow_udf("string")
    def project_batch(lines: pa.Array) -> pa.Array:
        if lines.null_count == len(lines):
            return lines
        return pa.array(
            [text and project(text) for text in lines.to_pylist()], pa.string()
        )

    return project_batch(line)


def _unquote_csv_field(cell: Column) -> Column:
    inner = cell.substr(lit(2), char_length(cell) - 2)
    text = when(cell.startswith('"'), replace(inner, lit('""'), lit('"'))).otherwise(
        cell
    )
    return when(~cell.isin("", '""'), text)


def _flatten_parsed_record(parsed: DataFrame, is_valid: Column) -> DataFrame:
    return (
        parsed.withColumn("accepted", coalesce(is_valid, lit(False)))
        .withColumn("record", when(col("accepted"), col("record")))
        .select(
            *RAW_UPLOADS.columns,
            "accepted",
            *(f"record.{name}" for name in RECORD_COLUMNS),
        )
    )


def run_ingest_csv_uploads(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest CSV terminal uploads and quarantine malformed lines."""
    return ingest(
        read_uploads(spark, data_dir), parse_csv_lines, TableStore(spark, output_dir)
    )


def run_ingest_json_uploads(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest JSON Lines terminal uploads and quarantine malformed lines."""
    return ingest(
        read_uploads(spark, data_dir), parse_json_lines, TableStore(spark, output_dir)
    )
