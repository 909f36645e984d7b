"""Read and write CSV files with a header, in a dialect that round-trips any string.

Quotes are escaped by doubling, per RFC 4180. Null is an empty field and an empty string is ``""``.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

MALFORMED = "malformed_record"

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'
_RECORD_PATTERN = rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"


def write_csv(df: DataFrame, output_dir: str) -> None:
    """Write ``df`` to a new directory as CSV, one file per partition."""
    df.write.options(**_CSV_OPTIONS).csv(output_dir)


def read_csv(
    spark: SparkSession, path: str, schema: StructType, keep_malformed: bool = False
) -> DataFrame:
    """Read a CSV file or directory whose header must match ``schema``.

    A record that doesn't match the schema fails the read, unless ``keep_malformed`` is set, which
    keeps its raw text in the extra ``MALFORMED`` column. Multiline CSV is not splittable, so for
    schemas with string columns a splittable pre-scan checks whether ``multiLine`` is needed.
    """
    has_string_columns = any(isinstance(field.dataType, StringType) for field in schema)
    if keep_malformed:
        schema = StructType([*schema, StructField(MALFORMED, StringType())])
    return spark.read.options(**_CSV_OPTIONS).csv(
        path,
        schema,
        multiLine=has_string_columns and _has_malformed_line(spark, path),
        enforceSchema=False,
        mode="PERMISSIVE" if keep_malformed else "FAILFAST",
        columnNameOfCorruptRecord=MALFORMED,
        # Empty fields are always null; a unique sentinel prevents "" from being read as null too.
        nullValue=uuid4().hex,
    )


def _has_malformed_line(spark: SparkSession, path: str) -> bool:
    is_malformed = F.col("value").contains('"') & ~F.col("value").rlike(_RECORD_PATTERN)
    return not spark.read.text(path).filter(is_malformed).isEmpty()
