"""Read and write RFC 4180 CSV files with a header row."""

import re
import uuid
from collections.abc import Collection
from functools import reduce
from urllib.parse import unquote, urlparse

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_and, lit, regexp_count, trim, when
from pyspark.sql.types import StructType

from tillcast.errors import InputError
from tillcast.sources import filesystem
from tillcast.sources.scratch import create_scratch_folder

ISO_DATE_PATTERN = r"\d{4}-\d{2}-\d{2}"
ISO_TIME_PATTERN = r"[ T]([01]\d|2[0-3])(:[0-5]\d){1,2}(\.\d+)?"

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Candidate types for inference, narrowest first, each with the pattern that a value must match.
_TYPE_PATTERNS = {
    "int": r"[+-]?\d+",
    "bigint": r"[+-]?\d+",
    "double": r"(?i)[+-]?([\d.]+(e[+-]?\d+)?|inf|infinity|nan)",
    "date": ISO_DATE_PATTERN,
    "timestamp": f"{ISO_DATE_PATTERN}({ISO_TIME_PATTERN}(Z|[+-][0-9:]+)?)?",
    "boolean": "(?i)true|false",
}
_TYPE_BITS = {dtype: 1 << index for index, dtype in enumerate(_TYPE_PATTERNS)}


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    multiline: bool | None = None,
) -> DataFrame:
    """Read a CSV file or folder, failing on malformed records or mismatched headers.

    Without a schema, all columns are strings; see ``infer_types``. Quoted line breaks force Spark
    to read a file in a single task. Unless ``multiline`` is specified, a parallel scan detects
    those files so that the rest remain splittable.
    """

    def read_files(paths: list[str], is_multiline: bool) -> DataFrame:
        reader = spark.read.options(
            **_CSV_OPTIONS, multiLine=is_multiline, mode="FAILFAST", enforceSchema=False
        )
        # An unquoted empty field is always read as null. A nullValue that never occurs in the data
        # prevents Spark from also reading quoted empty strings as null.
        return (
            reader.csv(paths)
            if schema is None
            else reader.csv(paths, schema=schema, nullValue=uuid.uuid4().hex)
        )

    file_groups = (
        _group_files_by_multiline(spark, path)
        if multiline is None
        else {multiline: [path]}
    )
    dfs = [
        read_files(paths, is_multiline) for is_multiline, paths in file_groups.items()
    ]
    if dfs[0].columns != dfs[-1].columns:
        raise InputError(f"the files in {path} have different headers")
    return reduce(DataFrame.union, dfs)


def infer_types(df: DataFrame, keep: Collection[str] = ()) -> DataFrame:
    """Cast each string column not in ``keep`` to the narrowest type that fits all its values, inferred in one pass."""
    columns = enumerate(df.dtypes)
    string_cols = {
        name: trim(df[index])
        for index, (name, dtype) in columns
        if dtype == "string" and name not in keep
    }
    masks = (
        df.agg(
            *[bit_and(_compatible_type_mask(col)) for col in string_cols.values()]
        ).first()
        if string_cols
        else []
    )
    dtypes = [
        next((dtype for dtype, bit in _TYPE_BITS.items() if bit & (mask or 0)), None)
        for mask in masks
    ]
    return df.withColumns(
        {
            name: col.try_cast(dtype)
            for (name, col), dtype in zip(string_cols.items(), dtypes)
            if dtype
        }
    )


def _compatible_type_mask(text: Column) -> Column:
    """Return a bitmask of the types compatible with a value, or null if the value is blank.

    Integers take a fast path with a single regex match, which also avoids the exception overhead of failed casts.
    """
    fits_int = text.try_cast("bigint").between(-(2**31), 2**31 - 1)
    integer_mask = (
        when(fits_int, _TYPE_BITS["int"]).otherwise(0)
        + _TYPE_BITS["bigint"]
        + _TYPE_BITS["double"]
    )
    fallback_mask = sum(
        when(
            text.rlike(f"^(?:{pattern})$") & text.try_cast(dtype).isNotNull(),
            _TYPE_BITS[dtype],
        ).otherwise(0)
        for dtype, pattern in _TYPE_PATTERNS.items()
    )
    return when(text.rlike(r"\A[+-]?\d{1,18}\z"), integer_mask).when(
        text != "", fallback_mask
    )


def _group_files_by_multiline(spark: SparkSession, path: str) -> dict[bool, list[str]]:
    """Group file paths by whether the file contains multiline records."""
    lines = spark.read.text(path)
    open_quote_lines = lines.filter(
        F.col("value").contains('"') & (regexp_count("value", lit('"')) % 2 == 1)
    )
    multiline_paths = {
        urlparse(row[0]).path
        for row in open_quote_lines.select("_metadata.file_path").distinct().collect()
    }
    if not multiline_paths:
        return {False: [path]}
    file_groups: dict[bool, list[str]] = {}
    for uri in lines.inputFiles():
        escaped_path = re.sub(r"[*?\[\]{}\\]", r"\\\g<0>", unquote(uri))
        file_groups.setdefault(urlparse(uri).path in multiline_paths, []).append(
            escaped_path
        )
    return file_groups


def write_csv(df: DataFrame, path: str) -> DataFrame:
    """Write a DataFrame of any size to a new folder of CSV files with headers, and read it back."""
    df.write.options(**_CSV_OPTIONS).csv(path)
    return read_csv(df.sparkSession, path, df.schema, multiline=True)


def write_report(df: DataFrame, path: str, *order: str) -> DataFrame:
    """Overwrite a single CSV file with a header and the rows sorted by ``order``, and read it back.

    One task writes the file, so use this only for small summaries, such as one row per date, week or model.
    """
    spark = df.sparkSession
    single_partition_df = df.repartition(1)
    staging_dir = f"{create_scratch_folder(spark)}/report"
    (
        single_partition_df.sortWithinPartitions(*order)
        if order
        else single_partition_df
    ).write.options(**_CSV_OPTIONS).csv(staging_dir)
    (part_file,) = [
        name
        for name in filesystem.list_names(spark, staging_dir)
        if name.endswith(".csv")
    ]
    filesystem.copy_file(spark, f"{staging_dir}/{part_file}", path)
    return read_csv(spark, path, df.schema, multiline=True)
