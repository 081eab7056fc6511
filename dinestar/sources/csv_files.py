"""CSV export and read-back.

Exports are uncompressed, headerless CSV.  A field is enclosed in double
quotes when it holds a comma, quote, line break or edge space; inner quotes
are doubled; NULL is written ``\\N``; text is never trimmed.  Empty text and the
text ``\\N`` are quoted, to tell them from NULL.  Reading an export back
returns its rows exactly, so every export can be verified by a round trip.

Spark's CSV source neither quotes edge spaces nor tells a quoted ``\\N`` from
NULL.  Lines are therefore put together by column expressions, and read back by
the tokenizer for staged files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql import types as T

from dinestar.sources import csv_tokenizer

#: Text that needs quotes.  A byte-order mark at the start of a file would be dropped.
NEEDS_QUOTES = r'[",\r\n]|^[ \ufeff]| \z|^(\\N)?\z'
#: A file is read back by one task, so files are kept to so many records.
RECORDS_PER_FILE = 100_000
#: More bytes than any file has.
WHOLE_FILE = 1 << 60


def _as_text_columns(df: DataFrame) -> DataFrame:
    """Render every column as text so the file layout is fixed."""
    cols = []
    for field in df.schema.fields:
        c = F.col(f"`{field.name}`")
        if isinstance(field.dataType, (T.TimestampNTZType, T.TimestampType)):
            c = F.date_format(c, "yyyy-MM-dd HH:mm:ss.SSS")
        elif not isinstance(field.dataType, T.StringType):
            c = c.cast("string")
        cols.append(c.alias(field.name))
    return df.select(*cols)


def _field(text: Column) -> Column:
    quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(text.isNull(), "\\N").when(text.rlike(NEEDS_QUOTES), quoted).otherwise(text)


def export_csv(df: DataFrame, path: str, single: bool = False) -> str:
    """Write ``df`` as CSV at ``path`` (a folder of part files), overwriting.

    With ``single`` the finished rows are shuffled into one task (the plan
    above it stays parallel) and the folder holds exactly one part file.
    """
    out = _as_text_columns(df)
    lines = out.select(F.concat_ws(",", *[_field(F.col(f"`{c}`")) for c in out.columns]).alias("value"))
    if single:
        lines = lines.repartition(1)
    (lines.write.mode("overwrite").option("compression", "none").option("lineSep", "\n")
     .option("maxRecordsPerFile", 0 if single else RECORDS_PER_FILE).text(path))
    return path


def read_export(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Read an export back as text columns named ``columns``.  Each file is read by one
    task, line by line, so a large file needs memory for a record, not for all of it."""
    reading = spark.newSession()  # for settings that keep files in one piece, without changing the caller's
    for setting in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes"):
        reading.conf.set(setting, str(WHOLE_FILE))
    lines = reading.read.format("text").option("lineSep", "\n").load(path).select(
        F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("start"), "value")
    records = lines.mapInPandas(csv_tokenizer.parse_lines, "path string, fields array<string>")
    return records.select(*[F.col("fields")[i].alias(c) for i, c in enumerate(columns)])


def export_single_file(df: DataFrame, target: str) -> str:
    """Write ``df`` as exactly one CSV file inside the folder ``target``,
    overwriting earlier contents, and return the file's path.

    The finished rows are shuffled into one task (the plan above stays
    parallel); Spark's overwrite mode replaces the folder, so nothing else
    is deleted by hand.
    """
    spark = df.sparkSession
    export_csv(df, target, single=True)
    jvm = spark.sparkContext._jvm
    Path = jvm.org.apache.hadoop.fs.Path
    fs = Path(target).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    parts = [s.getPath() for s in fs.listStatus(Path(target)) if s.getPath().getName().startswith("part-")]
    if len(parts) != 1:
        raise RuntimeError(f"expected exactly one CSV file in {target}, found {len(parts)}")
    named = Path(parts[0].getParent(), parts[0].getName().removesuffix(".txt") + ".csv")
    if not fs.rename(parts[0], named):
        raise RuntimeError(f"could not rename {parts[0]} to {named}")
    return named.toString()
