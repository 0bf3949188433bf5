"""Readers: files and tables in, DataFrames out.

All readers are thin, declarative uses of ``spark.read`` so that Spark lists
and splits the files, prunes columns and pushes filters into the scan.  Paths
may be a single path, a glob or a list; a list is read as one table (an
implicit UNION ALL that keeps duplicates).  Files whose names start with ``.`` or
``_`` (markers such as ``_SUCCESS``, hidden and temporary files) are never read.

Line semantics are exact: lines are split at ``\\n`` and a ``\\r`` right before
it is removed, so both LF and CRLF files give the same rows, a final line
break ends the last line, blank lines in between stay as empty strings, and an
empty file has no lines.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

PathArg = str | Sequence[str]
RECURSIVE = "mapreduce.input.fileinputformat.input.dir.recursive"
FILE_TASKS = 4  # tasks per core that whole files are spread over


def _paths(paths: PathArg) -> list[str]:
    return [paths] if isinstance(paths, str) else list(paths)


def _exists(spark: SparkSession, path: str) -> bool:
    """Whether a path, or any file or folder of a pattern, exists."""
    context = spark.sparkContext
    place = context._jvm.org.apache.hadoop.fs.Path(path)
    found = place.getFileSystem(context._jsc.hadoopConfiguration()).globStatus(place)
    return found is not None and len(found) > 0


def _present(spark: SparkSession, paths: PathArg, allow_missing: bool) -> list[str]:
    """The paths to read.  With ``allow_missing``, patterns without a match are
    left out, each by itself; a path named literally must exist."""
    return [p for p in _paths(paths) if not (allow_missing and re.search(r"[*?\[{]", p)) or _exists(spark, p)]


def shown_files(files: DataFrame) -> DataFrame:
    """Rows of files that are no markers, hidden or temporary ones.  Spark skips
    most of these by itself, but not such names as ``_day=1.txt``."""
    return files.where(~F.col("_metadata.file_name").rlike("^[._]"))


def _empty(spark: SparkSession, schema: T.StructType) -> DataFrame:
    return spark.createDataFrame([], schema)


def read_lines(spark: SparkSession, paths: PathArg, column: str = "value", allow_missing: bool = True,
               recursive: bool = False, names: str = "*", with_path: str | None = None) -> DataFrame:
    """One row per line of every file under ``paths`` (files, directories or
    globs; a directory is read one level deep, or wholly with ``recursive``)
    whose name matches the pattern ``names``.  The single nullable string column
    is named ``column``; ``with_path`` names an extra one with the file's path."""
    fields = [T.StructField(name, T.StringType(), True) for name in (with_path, column) if name]
    present = _present(spark, paths, allow_missing)
    if not present:
        return _empty(spark, T.StructType(fields))
    reader = spark.read.option("recursiveFileLookup", recursive).option("pathGlobFilter", names)
    line = F.regexp_replace("value", r"\r\z", "").alias(column)
    path = [plain_path(F.col("_metadata.file_path")).alias(with_path)] if with_path else []
    return shown_files(reader.text(present, lineSep="\n")).select(*path, line)


def plain_path(c: Column) -> Column:
    """A file's path as it is written, from its URI."""
    return F.url_decode(F.replace(c, F.lit("+"), F.lit("%2B")))  # a plus sign stands for itself


def read_files(spark: SparkSession, paths: PathArg, column: str = "contenido",
               recursive: bool = False, with_path: str | None = None,
               allow_missing: bool = True) -> DataFrame:
    """One row per file with its whole text (line breaks kept exactly); an
    empty file gives one row with empty text.  With ``recursive`` every file at
    any depth below the given directories is read.  ``with_path`` names an
    extra column holding each file's full path.

    Each file is a single row, so one file must fit in an executor's memory.
    Tasks read many files each.  Spark's table sources leave out empty files, so
    this uses its whole-file source, which also skips all names (of folders too)
    that start with ``.`` or ``_``.  A comma in a path separates two paths."""
    fields = [T.StructField(name, T.StringType(), True) for name in (with_path, column) if name]
    present = _present(spark, paths, allow_missing)
    if not present:
        return _empty(spark, T.StructType(fields))
    context = spark.sparkContext
    settings, encoders = context._jsc.hadoopConfiguration(), context._jvm.org.apache.spark.sql.Encoders
    before = settings.get(RECURSIVE, "false")
    settings.set(RECURSIVE, str(recursive).lower())  # copied when the source is made
    try:
        source = context._jsc.wholeTextFiles(",".join(present), FILE_TASKS * context.defaultParallelism)
    finally:
        settings.set(RECURSIVE, before)
    pairs = spark._jsparkSession.createDataset(source.rdd(), encoders.tuple(encoders.STRING(), encoders.STRING()))
    files = DataFrame(pairs.toDF(), spark).toDF("path", "text")
    return files.select(*([F.col("path").alias(with_path)] if with_path else []), F.col("text").alias(column))


def read_csv(spark: SparkSession, paths: PathArg, header: bool = True, sep: str = ",",
             schema: T.StructType | None = None, quoted: bool = True,
             allow_missing: bool = False, multi_line: bool = False) -> DataFrame:
    """CSV with every column as text.  With ``header`` the first line of each
    file names the columns; without, columns are ``_c0`` ... or come from
    ``schema``.  Empty fields read as NULL.  ``quoted=False`` treats ``"`` as an
    ordinary character.  ``multi_line`` lets quoted fields hold line breaks; such
    a file is read by one task, so large exports should come as many files."""
    reader = spark.read.option("header", header).option("sep", sep).option("escape", '"')
    reader = reader.option("mode", "PERMISSIVE").option("inferSchema", False).option("multiLine", multi_line)
    if not quoted:
        reader = reader.option("quote", "")
    if schema is not None:
        reader = reader.schema(schema)
    present = _paths(paths)
    if allow_missing and schema is not None:
        present = [p for p in present if _exists(spark, p)]
    return shown_files(reader.csv(present)) if present else _empty(spark, schema)


def positional_schema(width: int, prefix: str = "_c") -> T.StructType:
    """``width`` nullable string columns named ``_c0``, ``_c1``, ..."""
    return T.StructType([T.StructField(f"{prefix}{i}", T.StringType(), True) for i in range(width)])


def read_delimited(spark: SparkSession, paths: PathArg, pattern: str, names: Sequence[str],
                   header_pattern: str | None = None) -> DataFrame:
    """Table from text lines split by a regular-expression separator.

    There is no quoting.  Fields map by position to ``names`` (missing
    trailing fields are NULL, extra ones are dropped) and empty fields are
    NULL.  Lines matching ``header_pattern`` are skipped."""
    lines = read_lines(spark, paths, "line", allow_missing=False)
    if header_pattern is not None:
        lines = lines.where(~F.col("line").rlike(header_pattern))
    parts = F.split(F.col("line"), pattern, -1)
    return lines.select(*[F.nullif(F.get(parts, i), F.lit("")).alias(n) for i, n in enumerate(names)])


def read_parquet(spark: SparkSession, paths: PathArg) -> DataFrame:
    """A Parquet dataset with its stored schema (partition columns included)."""
    return spark.read.parquet(*_paths(paths))


def read_table(spark: SparkSession, name: str) -> DataFrame:
    """Scan of a catalog table."""
    return spark.table(name)


def apply_schema(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Give raw columns a declared schema by position: each column is renamed
    and converted with ``try_cast`` (bad values become NULL)."""
    if len(df.columns) != len(schema.fields):
        raise ValueError(f"expected {len(schema.fields)} columns, got {len(df.columns)}")
    cols: list[Column] = []
    for src, field in zip(df.columns, schema.fields):
        c = F.col(src)
        if df.schema[src].dataType != field.dataType:
            c = c.try_cast(field.dataType)
        cols.append(c.alias(field.name))
    return df.select(*cols)


def rename_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Rename every column by position; the counts must agree."""
    if len(df.columns) != len(names):
        raise ValueError(f"cannot rename {len(df.columns)} columns to {len(names)} names")
    return df.toDF(*names)
