"""Account exports: one table with the current row of every account."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fennec.functions.numbers import all_digits
from fennec.plans import workspace
from fennec.plans.charging import local_date
from fennec.plans.files import relative_path
from fennec.sources.readers import read_files

ACCOUNT_SCHEMA = (
    "acct_num bigint, opened date, closed date, first_name string, last_name string, city string, postcode string, phone string"
)
TEXTS = ["first_name", "last_name", "city", "postcode", "phone"]
FIELD = r'"[^"]*+(?:""[^"]*+)*+"|[^",]*+'  # in quotes, or without any
LINE = rf"^(?:,(?:{FIELD})){{8}}\z"  # with a comma before the first field, too
PLACED = f"{ACCOUNT_SCHEMA}, path string, line_no int, load int"
REJECTED = "path string, line_no int, value string, load int"


def export_lines(spark: SparkSession, root: str, batch: str = "*") -> DataFrame:
    """``path``, ``line_no`` and ``value`` of every line of the exports in the
    ``accounts`` folders, without empty lines and each file's header.  ``batch`` is
    the name of one landing batch, or a pattern.  One file must fit in memory."""
    files = read_files(spark, f"{root.rstrip('/')}/landing/{batch}/accounts/*.csv", "content", with_path="file_path")
    texts = F.transform(F.split("content", "\n", -1), lambda line: F.regexp_replace(line, r"\r\z", ""))
    lines = F.filter(texts, lambda line: line != "")
    numbered = files.select(relative_path("file_path", root).alias("path"), F.posexplode(lines).alias("line_no", "value"))
    return numbered.where("line_no > 0")


def _field(fields: Column, number: int) -> Column:
    field = F.get(fields, F.lit(number))
    inner = F.replace(F.substring(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"'))
    return F.nullif(F.when(field.startswith('"'), inner).otherwise(field), F.lit(""))


def typed_accounts(lines: DataFrame) -> DataFrame:
    """The columns of an account for each line; ``acct_num`` is NULL where the
    line is malformed."""
    led = F.concat(F.lit(","), F.col("value"))
    fields = F.when(led.rlike(LINE), F.regexp_extract_all(led, F.lit(f",({FIELD})"), 1))
    split = lines.withColumn("fields", fields)
    f = F.col("fields")
    return split.select(
        all_digits(_field(f, 0), "bigint").alias("acct_num"), local_date(_field(f, 1)).alias("opened"), local_date(_field(f, 2)).alias("closed"),
        *[_field(f, i).alias(name) for i, name in enumerate(TEXTS, 3)], "path", "line_no", "value",
    )


def load_accounts(spark: SparkSession, root: str, dst: str, batch: str = "*") -> DataFrame:
    """Add the exports of one or all landing batches to the table of accounts
    below ``dst`` and return the table.

    Of several lines for an account the one in the largest path counts, in that
    file the last, in whatever order batches are loaded.  Each load writes the
    merged table anew beside the earlier ones, and readers take the last complete
    one.  Malformed lines go to a quarantine, see :func:`rejected_lines`."""
    lines = typed_accounts(export_lines(spark, root, batch))
    before = _last_load(spark, dst)
    rows = lines.where("acct_num is not null").drop("value")
    if before is not None:
        rows = rows.unionByName(_placed(spark, dst, before))
    place = F.struct("path", "line_no")
    current = rows.groupBy("acct_num").agg(F.max_by(F.struct(*[c for c in rows.columns if c != "acct_num"]), place).alias("row"))
    number = 0 if before is None else before + 1
    rejected = lines.where("acct_num is null").select("path", "line_no", "value")
    rejected.write.mode("overwrite").parquet(f"{dst.rstrip('/')}/rejected/load={number}")
    current.select("acct_num", "row.*").write.mode("overwrite").parquet(f"{dst.rstrip('/')}/accounts/load={number}")
    return _placed(spark, dst, number).drop("path", "line_no")


def _last_load(spark: SparkSession, dst: str) -> int | None:
    if not workspace.path_exists(spark, f"{dst.rstrip('/')}/accounts"):
        return None
    return spark.read.schema(PLACED).parquet(f"{dst.rstrip('/')}/accounts").agg(F.max("load")).first()[0]


def _placed(spark: SparkSession, dst: str, load: int) -> DataFrame:
    return spark.read.schema(PLACED).parquet(f"{dst.rstrip('/')}/accounts").where(F.col("load") == load).drop("load")


def rejected_lines(spark: SparkSession, dst: str) -> DataFrame:
    """``path``, ``line_no`` and ``value`` of all malformed lines.  A file that was
    loaded again has them once."""
    return spark.read.schema(REJECTED).parquet(f"{dst.rstrip('/')}/rejected").drop("load").distinct()
