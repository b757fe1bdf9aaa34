"""The raw monthly archive: JSON-lines files named ``YYYY/RC_YYYY-MM``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadweave.functions.columns import ARCHIVE_FILE_PATTERN, epoch_seconds, month_from_path, normalize_month
from threadweave.schemas import COMMENTS, RAW_COMMENT_FIELDS
from threadweave.sources.json_text import parse_object, string_or_null

ARCHIVE_COLUMNS = ["path", "year_month", "id", "author", "created_utc", "subreddit",
                   "link_id", "body"]
LOADED_SCHEMA = ", ".join(f"{c} {'bigint' if c == 'created_utc' else 'string'}" for c in ARCHIVE_COLUMNS)


def read_archive_lines(spark: SparkSession, root: str) -> DataFrame:
    """Scan every monthly file under ``root`` recursively as ``(path, line)``.

    Only files named RC_*-* are listed, so folder keys, ``_SUCCESS`` markers
    and stray notes are never opened. Each line keeps the file it came from.
    """
    return (spark.read.option("recursiveFileLookup", "true")
            .option("pathGlobFilter", "RC_*-*")
            .text(root)
            .select(F.col("_metadata.file_path").alias("path"), F.col("value").alias("line")))


def scan_comment_lines(lines: DataFrame) -> DataFrame:
    """Parse JSON-lines comments with their 21 fields.

    Blank lines give no row. A line that is not a JSON object gives a row with
    ``corrupt`` true, null fields and its raw text kept in ``raw``.
    ``created_text`` is the time as written: quoted text as given, a bare
    number as its digits.
    """
    nonblank = lines.where(F.trim(F.col("line")) != "")
    parsed = nonblank.withColumn("_j", parse_object(F.col("line"), RAW_COMMENT_FIELDS))
    corrupt = F.col("_j").isNull()
    return parsed.select(
        "path", corrupt.alias("corrupt"), "_j.id", "_j.author", F.col("_j.created_utc").alias("created_text"),
        "_j.subreddit", "_j.link_id", "_j.body", F.when(corrupt, F.col("line")).alias("raw"))


def archive_files_only(lines: DataFrame) -> DataFrame:
    """Keep lines of files whose last path segment is RC_YYYY-MM."""
    return lines.where(F.col("path").rlike(ARCHIVE_FILE_PATTERN))


def load_archive(lines: DataFrame) -> DataFrame:
    """Typed comments of the monthly files, labelled with the file's month.

    Unparsable lines and objects without an id are not returned here; see
    :func:`archive_rejections`.
    """
    scanned = scan_comment_lines(archive_files_only(lines))
    return (scanned.where(~F.col("corrupt") & F.col("id").isNotNull())
            .withColumn("year_month", month_from_path("path"))
            .withColumn("created_utc", epoch_seconds("created_text"))
            .select(*ARCHIVE_COLUMNS))


def archive_rejections(lines: DataFrame) -> DataFrame:
    """Lines of the monthly files that cannot be loaded, with their path."""
    files = archive_files_only(lines)
    parsed = files.withColumn("_j", parse_object(F.col("line"), ["id"]))
    reason = F.when(F.col("_j").isNull(), "bad_json").when(F.col("_j.id").isNull(), "no_id")
    return (parsed.withColumn("reason", reason).where(F.col("reason").isNotNull())
            .select("path", "reason", "line"))


def write_archive(loaded: DataFrame, path: str) -> None:
    """Store loaded comments partitioned by month, so month filters prune."""
    loaded.write.mode("errorifexists").partitionBy("year_month").parquet(path)


def _with_reasons(lines: DataFrame) -> DataFrame:
    """Lines with their fields in ``_j``, the author if it is a string, and the
    first rule that a line fails."""
    parsed = lines.withColumn("_j", parse_object(F.col("line"), RAW_COMMENT_FIELDS, typed=("author",)))
    author = string_or_null(F.col("_j.author"))
    reason = (F.when(F.col("_j").isNull(), "bad_json")
              .when(author.isNull(), "no_author")
              .when(author == "[deleted]", "deleted")
              .when(epoch_seconds(F.col("_j.created_utc")).isNull(), "bad_time"))
    return parsed.withColumns({"author": author, "reason": reason})


def archive_line_reasons(lines: DataFrame) -> DataFrame:
    """Lines of the monthly files with the first rule they fail (null when
    the line is a usable comment): bad_json, no_author, deleted, bad_time."""
    return _with_reasons(archive_files_only(lines)).select("path", "line", "reason")


def archive_comments(lines: DataFrame, from_month: str) -> tuple[DataFrame, DataFrame]:
    """Comments of the monthly files from ``from_month`` ('YYYY_MM') on, with the
    columns of the comment table, and the lines set aside with path and reason.

    Values that do not fit a column's type become null and reject nothing; a line
    without an id is set aside as ``no_id``."""
    months = archive_files_only(lines).where(month_from_path("path") >= F.lit(normalize_month(from_month)))
    read = _with_reasons(months).withColumn(
        "reason", F.coalesce("reason", F.when(F.col("_j.id").isNull(), "no_id")))
    fields = [(F.col("author") if f.name == "author" else F.col("_j").getField(f.name).try_cast(f.dataType)).alias(f.name)
              for f in COMMENTS]
    return (read.where(F.col("reason").isNull()).select(*fields),
            read.where(F.col("reason").isNotNull()).select("path", "reason", "line"))
