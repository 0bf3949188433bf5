"""Landing-folder ingestion: text and CSV files by path, list, glob,
directory, several directories and nested trees.

The landing folder holds one folder per delivery batch::

    landing/<batch>/matches/   match results, ``::``-separated lines, and header-less CSV
    landing/<batch>/accounts/  CSV exports with a header line
    landing/<batch>/exports/   ``;``-separated records, nested 0 to 3 folders deep
    landing/<batch>/notes/     free text

Every function takes the folder that holds ``landing`` and lets Spark list,
split and read the files; markers, hidden and temporary files (names starting
with ``_`` or ``.``) are never read.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fennec.sources.readers import read_files, read_lines


def _under(root: str, *parts: str) -> str:
    return "/".join([root.rstrip("/"), *parts])


def read_text_file(spark: SparkSession, path: str) -> DataFrame:
    """One row per line of one file."""
    return read_lines(spark, path)


def read_text_files(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Lines of an explicit list of files of any kind, as one table with the
    single nullable string column ``contenido``."""
    return read_lines(spark, list(paths), column="contenido")


def read_match_text_files(spark: SparkSession, root: str) -> DataFrame:
    """Lines of every ``*.txt`` file directly in a batch's ``matches`` folder."""
    return read_lines(spark, _under(root, "landing", "*", "matches", "*.txt"))


def read_directory(spark: SparkSession, directory: str) -> DataFrame:
    """Lines of every file directly in ``directory``, any extension."""
    return read_lines(spark, directory)


def read_directories(spark: SparkSession, directories: Sequence[str]) -> DataFrame:
    """Lines of every file directly in any of ``directories`` (globs allowed)."""
    return read_lines(spark, list(directories))


def read_notes_and_exports(spark: SparkSession, root: str) -> DataFrame:
    return read_directories(spark, [_under(root, "landing", "*", "notes"), _under(root, "landing", "*", "exports")])


def read_exports_one_level(spark: SparkSession, root: str) -> DataFrame:
    """Whole files directly in each batch's ``exports`` folder or directly in
    one of its immediate subfolders; one row per file, content only."""
    return read_files(spark, _under(root, "landing", "*", "exports", "*"))


def read_exports_recursive(spark: SparkSession, root: str, with_path: str | None = None) -> DataFrame:
    """Whole files at any depth below each batch's ``exports`` folder."""
    return read_files(spark, _under(root, "landing", "*", "exports"), recursive=True, with_path=with_path)


def relative_path(file_path: str, root: str) -> Column:
    """Path of a file relative to ``root`` (scheme and root prefix removed)."""
    root_path = re.sub(r"^[a-zA-Z][a-zA-Z0-9+.-]*:", "", root).rstrip("/")
    root_path = re.sub(r"^/+", "/", root_path)
    return F.regexp_extract(file_path, "(?s)^.*?" + re.escape(root_path) + "/(.*)$", 1)


def split_content(files: DataFrame, sep: str = ";") -> DataFrame:
    """One row per file and token: content split at every ``sep`` (a literal,
    empty tokens kept, a last one after a final separator too); ``pos`` is the
    0-based token position."""
    tokens = F.split(F.col("contenido"), re.escape(sep), -1)
    return files.select("path", F.posexplode(tokens).alias("pos", "token")).select(
        "path", F.col("pos").cast("int").alias("pos"), "token"
    )


def split_export_content(spark: SparkSession, root: str) -> DataFrame:
    files = read_exports_recursive(spark, root, with_path="file_path")
    return split_content(files.select(relative_path("file_path", root).alias("path"), "contenido"))


def read_match_csv(spark: SparkSession, root: str, width: int = 6) -> DataFrame:
    """Header-less, unquoted CSV files directly in a batch's ``matches``
    folder, by position as ``_c0`` ... ``_c{width-1}`` strings, kept verbatim.
    Empty fields are NULL, as are the missing trailing ones of short lines.  Only empty lines are
    skipped; one of blanks is a row."""
    lines = read_lines(spark, _under(root, "landing", "*", "matches", "*.csv")).where("value != ''")
    fields = F.split("value", ",", -1)
    return lines.select(*[F.nullif(F.get(fields, i), F.lit("")).alias(f"_c{i}") for i in range(width)])
