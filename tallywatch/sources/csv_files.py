"""Read and write CSV files with headers, preserving values across a round trip.

Quotes are escaped by doubling, whitespace and line breaks within a field are preserved, and
timestamps keep microsecond precision. CSV has only one representation for an empty field, so empty
strings and NaN are read back as null.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, isnan, when
from pyspark.sql.types import DoubleType, FloatType, StringType, StructField, StructType

from tallywatch.sources.locations import Location

_DIALECT = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
READ_OPTIONS = _DIALECT | {
    "multiLine": "true",
    "mode": "FAILFAST",
    "enforceSchema": "false",
}
_WRITE_OPTIONS = _DIALECT | {
    "lineSep": "\n",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
}


def blanks_to_null(df: DataFrame) -> DataFrame:
    """Replace empty strings and NaN with null, matching a CSV round trip."""

    def nullify_blank(field: StructField) -> Column:
        column = col(field.name)
        if isinstance(field.dataType, StringType):
            column = when(column != "", column)
        elif isinstance(field.dataType, DoubleType | FloatType):
            column = when(~isnan(column), column)
        return column.alias(field.name)

    return df.select(*map(nullify_blank, df.schema))


def read_csv(
    spark: SparkSession, path: str, schema: StructType | str | None, **options: str
) -> DataFrame:
    """Read CSV files, failing if a header or value does not match the schema.

    Pass ``schema=None`` to infer the schema, at the cost of a second pass. In multiline mode each
    file is read by a single task; pass ``multiLine="false"`` to make large files splittable if
    they have no embedded line breaks.
    """
    options = READ_OPTIONS | {"inferSchema": schema is None} | options
    return spark.read.options(**options).csv(path, schema=schema)


def write_csv(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to a CSV directory, overwriting previous output, and read it back.

    Raises:
        FileExistsError: if ``path`` contains anything other than previous CSV output.
        ValueError: if ``df`` reads from ``path``.
    """
    _check_replaceable(df, Location(df.sparkSession, path))
    blanks_to_null(df).write.mode("overwrite").options(**_WRITE_OPTIONS).csv(path)
    return read_csv(df.sparkSession, path, df.schema, lineSep="\n")


def _check_replaceable(df: DataFrame, target: Location) -> None:
    file_names = target.names()
    if not file_names:
        return
    if not all(map(_is_csv_output, file_names)):
        raise FileExistsError(
            f"{target.path} holds files that are not earlier CSV output"
        )
    prefix = target.uri().split(":", 1)[1].lstrip("/") + "/"
    if any(
        file.split(":", 1)[1].lstrip("/").startswith(prefix) for file in df.inputFiles()
    ):
        raise ValueError(
            f"cannot replace {target.path} with rows that are read from it"
        )


def _is_csv_output(name: str) -> bool:
    is_data_file = name.startswith("part-") and name.endswith(".csv")
    return is_data_file or name in ("_SUCCESS", "_temporary") or name.endswith(".crc")
