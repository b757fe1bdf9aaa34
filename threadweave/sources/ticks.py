"""Tick files: one line per second holding a JSON array of comment messages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadweave.sources.json_text import parse_array, parse_object

TICK_FIELDS = ["id", "author", "created_utc", "subreddit", "url", "title"]
TICK_COLUMNS = ["line_no", "pos"] + TICK_FIELDS


def tick_elements(lines: DataFrame) -> DataFrame:
    """One row per array element of every line that is a JSON array: ``line_no,
    pos, is_object, element`` (element as JSON text). Lines that are not arrays
    give nothing here; see :func:`tick_rejections`."""
    arrays = lines.select("line_no", F.posexplode(parse_array(F.col("line"))).alias("pos", "_e"))
    return arrays.select("line_no", "pos", "_e.is_object", "_e.element")


def tick_comments(lines: DataFrame, max_per_line: int | None = None) -> DataFrame:
    """Flatten tick lines into comment rows; ``pos`` is the 0-based position
    among all elements. With ``max_per_line`` only positions below it are
    kept (the paced producer sends at most that many per second)."""
    elements = tick_elements(lines)
    if max_per_line is not None:
        elements = elements.where(F.col("pos") < F.lit(max_per_line))
    parsed = elements.where("is_object").withColumn("_j", parse_object(F.col("element"), TICK_FIELDS))
    return (parsed
            .select("line_no", F.col("pos").cast("bigint").alias("pos"),
                    *[F.col("_j").getField(f).alias(f) for f in TICK_FIELDS]))


def tick_rejections(lines: DataFrame) -> DataFrame:
    """Lines that do not parse as a JSON array, set aside with their number."""
    return (lines.where(parse_array(F.col("line")).isNull())
            .select("line_no", F.lit("bad_json").alias("reason"), "line"))
