"""Reading the viewing logs and the title catalog, and publishing results.

Inputs may be Parquet (a file or a folder of parts), or the catalog's own
tab-separated text export, optionally gzip-compressed. Columns are always bound
by header name, never by position, so extra or reordered columns are harmless.
Catalog text is read with quoting switched off: a double quote is an ordinary
character of a title, not the start of a quoted field.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Columns each input must carry. Catalog tables arrive as text and are typed by
# the cleaning operators; the logs carry the types they were kept in.
CATALOG_COLUMNS = {
    "titles": ["tconst", "titleType", "primaryTitle", "originalTitle", "isAdult",
               "startYear", "endYear", "runtimeMinutes", "genres"],
    "episodes": ["tconst", "parentTconst", "seasonNumber", "episodeNumber"],
    "ratings": ["tconst", "averageRating", "numVotes"],
    "crew": ["tconst", "directors", "writers"],
    "principals": ["tconst", "ordering", "nconst", "category", "job", "characters"],
    "people": ["nconst", "primaryName", "birthYear", "deathYear", "primaryProfession",
               "knownForTitles"],
}

FILM_LOG_SCHEMA = T.StructType([
    T.StructField("watch_date", T.TimestampType()),
    T.StructField("name", T.StringType()),
    T.StructField("rating", T.DoubleType()),
    T.StructField("cinema", T.StringType()),
    T.StructField("first_watch", T.StringType()),
    T.StructField("imdb", T.StringType()),
    T.StructField("watched_with", T.StringType()),
])

SERIES_LOG_SCHEMA = T.StructType([
    T.StructField("log_seq", T.LongType()),
    T.StructField("show_name", T.StringType()),
    T.StructField("season", T.DoubleType()),
    T.StructField("start_date", T.DateType()),
    T.StructField("end_date", T.DateType()),
    T.StructField("imdb", T.StringType()),
    T.StructField("watched_with", T.StringType()),
    T.StructField("latest_episode", T.DoubleType()),
])

LOG_SCHEMAS = {"film_log": FILM_LOG_SCHEMA, "series_log": SERIES_LOG_SCHEMA}

# Spreadsheet headers of the two logs and the column names used here.
LOG_HEADERS = {
    "Date": "watch_date", "Name": "name", "Rating": "rating", "Cinema": "cinema",
    "First Watch": "first_watch", "IMDb": "imdb", "With": "watched_with",
    "Show": "show_name", "Season": "season", "Start Date": "start_date",
    "End Date": "end_date", "Latest Episode": "latest_episode",
}

_NUMBER = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"
_FILE = "_file_of_row"

_SUFFIXES = (".parquet", ".tsv.gz", ".tsv", ".csv.gz", ".csv", "")


def file_status(spark: SparkSession, path: str):
    """What Spark's file system knows of ``path``, or None if there is no such file or folder."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = place.getFileSystem(spark._jsc.hadoopConfiguration())
    return files.getFileStatus(place) if files.exists(place) else None


def locate(spark: SparkSession, base_dir: str, name: str) -> str:
    """Path of table ``name`` under ``base_dir``, trying the known suffixes in any storage that Spark reads."""
    for suffix in _SUFFIXES:
        path = f"{base_dir.rstrip('/')}/{name}{suffix}"
        if file_status(spark, path) is not None:
            return path
    raise FileNotFoundError(f"no table {name!r} under {base_dir}")


def _is_text(path: str) -> bool:
    p = path.rstrip("/")
    return p.endswith((".tsv", ".tsv.gz", ".csv", ".csv.gz"))


def read_catalog_text(spark: SparkSession, path: str, sep: str = "\t") -> DataFrame:
    """Read a delimited catalog export as all-string columns.

    Tab-separated fields are read with quoting off, comma-separated ones may
    stand in double quotes.

    ``nullValue`` is set to a value that cannot occur, so every field arrives
    exactly as written and each table applies its own null tokens.
    """
    return (spark.read
            .option("header", True)
            .option("sep", sep)
            .option("quote", '"' if sep == "," else "")
            .option("escape", '"' if sep == "," else "")
            .option("inferSchema", False)
            .option("nullValue", "\u0000")
            .option("emptyValue", "")
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
            .option("mode", "PERMISSIVE")
            .csv(path))


def read_catalog(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """One raw catalog table, its named columns only, every field as text."""
    path = locate(spark, base_dir, name)
    df = read_catalog_text(spark, path, "," if ".csv" in path else "\t") if _is_text(path) else spark.read.parquet(path)
    return df.select(*[F.col(f"`{c}`").cast("string").alias(c) for c in CATALOG_COLUMNS[name]])


def read_log_text(spark: SparkSession, path: str) -> DataFrame:
    """A log kept as delimited text, every cell as it was written; empty cells are NULL.

    Cells may stand in double quotes, doubled inside them, and hold
    separators and line breaks. Each file is therefore read by one task, so a
    large log should come in several.
    """
    cells = (spark.read.option("header", True).option("sep", "," if ".csv" in path else "\t")
             .option("inferSchema", False).option("quote", '"').option("escape", '"')
             .option("multiLine", True).option("lineSep", "\n")
             .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
             .csv(path))
    return cells.select(*[F.when(F.col(f"`{c}`") != "", F.col(f"`{c}`")).alias(c) for c in cells.columns],
                        F.col("_metadata.file_path").alias(_FILE))


def _number_rows(df: DataFrame, column: str, parquet: bool) -> DataFrame:
    """``df`` with ``column`` rising through the files in the order of their names, and through the rows of each."""
    place = F.col("_metadata.row_index") if parquet else F.monotonically_increasing_id()
    file = F.col("_metadata.file_path") if parquet else F.col(_FILE)
    rows = df.select("*", file.alias("_of"), place.alias("_at"))
    files = (rows.groupBy("_of").agg(F.min("_at").alias("_first"))
             .withColumn("_no", F.row_number().over(Window.orderBy("_of")) - 1))
    number = F.shiftleft(F.col("_no").cast("long"), 40) + F.col("_at") - F.col("_first")
    return rows.join(files, "_of").withColumn(column, number).drop("_of", "_at", "_first", "_no")


def read_log(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """One viewing log with its declared column types.

    Spreadsheet headers such as ``First Watch`` are mapped to column names.
    A series log without ``log_seq`` gets one that follows the order of its rows.
    """
    return shape_log(_raw_log(spark, base_dir, name), name)


def read_checked_log(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """As :func:`read_log`, with the headers of the unreadable cells of each row, sorted, in ``bad_cells``."""
    return shape_log(_raw_log(spark, base_dir, name), name, report=True)


def _raw_log(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    path = locate(spark, base_dir, name)
    df = read_log_text(spark, path) if _is_text(path) else spark.read.parquet(path)
    if name == "series_log" and "log_seq" not in df.columns:
        df = _number_rows(df, "log_seq", parquet=not _is_text(path))
    return df.drop(_FILE)


def _typed_cell(cell: Column, text: bool, kind: T.DataType) -> Column:
    """The cell as ``kind``, NULL if it can't be read so. Days written as text are days in UTC."""
    if text and kind == T.TimestampType():
        day = F.regexp_extract(cell, r"^\s*(\d{4}-\d{1,2}-\d{1,2})\s*$", 1)
        cell = F.when(day != "", F.concat(day, F.lit(" 00:00:00Z"))).otherwise(cell)
    elif text and isinstance(kind, T.NumericType):
        cell = F.when(cell.rlike(_NUMBER), cell)
    return cell.try_cast(kind)


def shape_log(df: DataFrame, name: str, report: bool = False) -> DataFrame:
    """Map spreadsheet headers to column names and cast to the log's types.

    A cell that does not parse is NULL; with ``report``, ``bad_cells`` lists the
    headers of such cells. Dates written as text are days in UTC, whatever the
    session's time zone.
    """
    headers = {LOG_HEADERS.get(c, c): c for c in df.columns}
    cols, bad = [], []
    for field in LOG_SCHEMAS[name].fields:
        header = headers.get(field.name)
        if header is None:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
            continue
        cell = F.col(f"`{header}`")
        typed = _typed_cell(cell, df.schema[header].dataType == T.StringType(), field.dataType)
        cols.append(typed.alias(field.name))
        if field.dataType != T.StringType():
            bad.append(F.when(cell.isNotNull() & typed.isNull(), F.lit(header)))
    if report:
        cols.append(F.array_sort(F.array_compact(F.array(*bad))).alias("bad_cells"))
    return df.select(*cols)


def stream_log(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """A viewing log read as a stream of appended Parquet files.

    A folder is watched for new part files; a single file is read through a
    pattern so the stream source can track it like a folder of one part.
    """
    path = locate(spark, base_dir, name)
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if file_status(spark, path).isDirectory():
        return shape_log(reader.parquet(path), name)
    parent = os.path.dirname(path)
    return shape_log(reader.option("basePath", parent).parquet(path + "*"), name)


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Any input by name: a log or a catalog table."""
    if name in LOG_SCHEMAS:
        return read_log(spark, base_dir, name)
    return read_catalog(spark, base_dir, name)


def publish(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Write ``df`` to ``path``, replacing whatever was published there before.

    Spark's commit protocol writes into a temporary area of the target and
    moves the parts into place at commit, so a run stopped part-way leaves no
    partial table behind once the next run commits.
    """
    writer = df.write.mode("overwrite")
    if fmt == "csv":
        writer.option("header", True).csv(path)
    else:
        writer.format(fmt).save(path)


def published_rows(spark: SparkSession, path: str, fmt: str = "parquet") -> int:
    """Row count of a published table, read back from storage."""
    return spark.read.format(fmt).load(path).count()
