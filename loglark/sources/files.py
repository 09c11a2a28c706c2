"""Raw log directories and file exports.

- A *raw directory* holds one landed file per name (``<raw_dir>/<name>/``);
  landing a name again replaces that file. Lines are read back split on line
  feeds only, so a stray CR or other control byte inside a line stays part of
  it, and are decoded with the same lenient rules as the landing tables.
- Exports write a result as a UTF-8 CSV file with a header, or as plain text
  lines.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate
from urllib.parse import quote, unquote, urlsplit

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from loglark.functions import lenient_utf8

CSV_EXPORT_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
    "lineSep": "\n",
}


BYTE_ORDER_MARK = "\ufeff"

#: Bytes of a file that one task reads.
SPLIT_BYTES = 64 << 20
#: What opening a file costs a task, as bytes that it could read instead.
OPEN_BYTES = 1 << 20
#: Lines of a landed file that lie in one part, where many files are landed at once.
PART_LINES = 1_000_000


def landed_path(raw_dir: str, batch_name: str) -> str:
    """The folder of a landed file. Names are encoded, since Spark skips folders
    that begin with ``_`` or ``.`` and takes brackets for patterns."""
    return f"{raw_dir.rstrip('/')}/log-{quote(batch_name, safe='').replace('%', '=')}"


def is_missing_path(error: AnalysisException) -> bool:
    """Whether a read failed because nothing lies at the path, and not otherwise."""
    return error.getCondition() == "PATH_NOT_FOUND"


def with_kept_mark(line: Column, first_of_file: Column | None = None) -> Column:
    """A line as it is written. Readers drop a byte-order mark at the start of a
    file, so a line that begins one with it gets a second. Without
    ``first_of_file`` each task writes one file."""
    if first_of_file is None:
        first_of_file = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1)) == 0
    return F.when(first_of_file & line.startswith(BYTE_ORDER_MARK), F.concat(F.lit(BYTE_ORDER_MARK), line)).otherwise(line)


def land_file(raw_dir: str, batch_name: str, lines: DataFrame) -> str:
    """Write one landed file's lines (``line_no``, ``line`` BINARY) under its
    name, replacing a file of that name. Returns the file's folder.

    A large file is written as several ordered parts by parallel tasks."""
    target = landed_path(raw_dir, batch_name)
    (
        lines.orderBy("line_no")
        .select(with_kept_mark(F.col("line").cast("string")).alias("value"))
        .write.mode("overwrite")
        .option("lineSep", "\n")
        .text(target)
    )
    return target


def land_files(raw_dir: str, lines: DataFrame) -> None:
    """Write the files of many landings (``batch_id, batch_name, line_no, line``) in
    one job to a new raw directory. A name's folder holds a folder for each of its
    landings. The latest is the file of that name, and the replaced ones tell what
    the directory held before."""
    place = ["file", "landing", "part"]
    placed = lines.select(
        # Spark would sort the lines anew, by folder only, if the name could be NULL.
        F.coalesce("batch_name", F.lit("")).alias("file"), F.col("batch_id").alias("landing"),
        F.floor(F.col("line_no") / PART_LINES).alias("part"), "line_no", F.col("line").cast("string").alias("line"))
    first = F.row_number().over(Window.partitionBy(*place).orderBy("line_no")) == 1
    ordered = placed.withColumn("_first", first).sortWithinPartitions(*place, "line_no")
    ordered.select(*place, with_kept_mark(F.col("line"), F.col("_first")).alias("value")).write.partitionBy(
        *place).option("lineSep", "\n").text(raw_dir)


def read_landings(spark: SparkSession, raw_dir: str) -> DataFrame:
    """``batch_id, text``: every line that :func:`land_files` wrote, of replaced
    files too."""
    raw = spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true").text(raw_dir)
    landing = F.regexp_extract("_metadata.file_path", "/landing=([^/]+)/part=", 1)
    return raw.select(landing.cast("bigint").alias("batch_id"), lenient_utf8(F.col("value")).alias("text"))


def read_raw_directory(spark: SparkSession, raw_dir: str | list[str]) -> DataFrame:
    """Every line of every file in the raw directory, or in the landed files'
    folders that are listed, as ``text`` (decoded)."""
    raw = (
        spark.read.option("lineSep", "\n")
        .option("recursiveFileLookup", "true")
        .text(raw_dir)
    )
    return raw.select(lenient_utf8(F.col("value")).alias("text"))


def read_log_files(spark: SparkSession, path: str, split_bytes: int = SPLIT_BYTES) -> DataFrame:
    """The lines of a log file, or of all files in a directory and its
    subdirectories, as :func:`loglark.operators.parse.parse_records` takes them.

    Only LF ends a line, and one byte-order mark at the start of a file is
    dropped. ``batch_id`` tells files apart and ``line_id`` lines; both may differ
    between reads.

    Spark's readers skip files and folders whose names begin with ``_`` or ``.``.
    What they leave out is cut into ranges of ``split_bytes``, which workers read
    themselves; a line belongs to the range that it begins in, so one large file
    is read by several tasks."""
    found = _all_files(spark, path)
    try:
        visible = spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true").text(_literal(path))
        for file in visible.inputFiles():  # also lists files named _metadata, but doesn't read them
            if not re.search(r"/(\.|_[^=/]*$)[^/]*$", path_of := unquote(urlsplit(file).path)):
                found.pop(path_of, None)
        raw = visible.select(F.col("value").cast("binary").alias("line"), F.col("_metadata.file_path").alias("_file"))
    except AnalysisException as error:
        if not (found and is_missing_path(error)):
            raise
        raw = spark.createDataFrame([], "line BINARY, _file STRING")
    if found:
        raw = raw.union(_read_ranges(spark, [(file, file, size) for file, size in found.values()], split_bytes).select("line", "_file"))
    return raw.select(
        F.monotonically_increasing_id().alias("line_id"), F.xxhash64("_file").alias("batch_id"),
        F.lit(None).cast("int").alias("line_no"),
        lenient_utf8(F.col("line")).alias("text"))


def read_placed_lines(spark: SparkSession, path: str, keep_mark: bool = False, split_bytes: int = SPLIT_BYTES) -> DataFrame:
    """``file, place, text`` of every line of all files below a directory, hidden
    ones too: the file's path in the directory, and a number that ascends with the
    lines of a file. Only LF ends a line. A file's byte-order mark is dropped, or
    stays part of its first line (``keep_mark``)."""
    root = len(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path).toUri().getPath().rstrip("/")) + 1
    found = [(file, place[root:], size) for place, (file, size) in _all_files(spark, path).items()]
    return _read_ranges(spark, found, split_bytes, keep_mark).select(
        F.col("_file").alias("file"), "place", lenient_utf8(F.col("line")).alias("text"))


def _read_ranges(spark: SparkSession, found: list[tuple[str, str, int]], split_bytes: int, keep_mark: bool = False) -> DataFrame:
    """``line, _file, place`` of files given as address, name to return, and size.
    A task reads one range of a large file, or many small files."""
    files = spark.createDataFrame(found, "_address STRING, _file STRING, _size BIGINT").where("_size > 0")
    ranges = files.select("_address", "_file", F.explode(F.sequence(F.lit(0), F.col("_size") - 1, F.lit(split_bytes))).alias("_start"))
    count = sum(-(-size // split_bytes) for _, _, size in found)
    cost = sum(size + OPEN_BYTES for _, _, size in found if size)
    tasks = min(count, max(spark.sparkContext.defaultParallelism, -(-cost // split_bytes)))
    return ranges.repartition(max(1, tasks)).mapInArrow(
        _range_reader(split_bytes, keep_mark), "line BINARY, _file STRING, place BIGINT")


def _literal(path: str) -> str:
    """The path with characters of file patterns taken literally."""
    return re.sub(r"([\[\]{}*?\\])", r"\\\1", path)


def _all_files(spark: SparkSession, path: str) -> dict[str, tuple[str, int]]:
    """Address and size of every file at or below ``path``, by its path."""
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    root = hadoop.Path(path)
    files = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listFiles(root, True)
    found = {}
    while files.hasNext():
        file = files.next()
        found[file.getPath().toUri().getPath()] = (file.getPath().toString(), file.getLen())
    return found


def lines_in_range(file, start: int, end: int, block: int = 1 << 20) -> Iterator[list[bytes]]:
    """The lines of an open file that begin at ``start`` or later, but before
    ``end``, in lists. A line that began earlier is left to the range before."""
    at = max(start - 1, 0)
    file.seek(at)
    rest, cut = b"", start > 0
    while at < end and (read := file.read(block)):
        *lines, rest = (rest + read).split(b"\n")
        if cut and lines:
            at += len(lines.pop(0)) + 1
            cut = False
        if cut:  # still inside the line that began earlier
            at, rest = at + len(rest), b""
            continue
        begins = list(accumulate((len(line) + 1 for line in lines), initial=at))
        at = begins.pop()
        yield lines[: bisect_left(begins, end)]
    if rest and at < end:
        yield [rest]


def _range_reader(split_bytes: int, keep_mark: bool):
    """Reads the range of each row's file. As every line has a byte at least, the
    range's start plus the lines before give a place that ascends in the file."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyarrow import fs

        for batch in batches:
            for address, name, start in zip(*(batch[c].to_pylist() for c in ("_address", "_file", "_start"))):
                system, path = fs.FileSystem.from_uri(re.sub("^file:/+", "file:///", quote(address, safe=":/")))
                with system.open_input_file(path) as file:
                    place = start
                    for lines in lines_in_range(file, start, start + split_bytes):
                        if place == 0 and lines and not keep_mark:
                            lines[0] = lines[0].removeprefix(BYTE_ORDER_MARK.encode())
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(lines, pa.binary()), pa.array([name] * len(lines), pa.string()),
                             pa.array(range(place, place + len(lines)), pa.int64())], ["line", "_file", "place"])
                        place += len(lines)
    return run


def export_csv(df: DataFrame, path: str) -> None:
    """Write a (small) result as one UTF-8 CSV file with a header row.

    Fields holding a comma, quote or line break are quoted and quotes are
    doubled; white space is kept. The folder must not exist yet.
    """
    df.coalesce(1).write.mode("errorifexists").options(**CSV_EXPORT_OPTIONS).csv(path)


def read_csv_export(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """An export's rows. Nothing at all is NULL and two quotes are an empty text;
    Spark tells them apart only if its mark for NULL isn't empty as well."""
    return spark.read.options(**CSV_EXPORT_OPTIONS, nullValue="\ufdd0null", multiLine="true").schema(schema).csv(path)


def write_lines(lines: DataFrame, path: str) -> None:
    """Write a one-column DataFrame as plain text lines, no header or quoting;
    fails if the folder exists. Row order within and across files is kept."""
    lines.write.mode("errorifexists").option("lineSep", "\n").text(path)


def read_lines(spark: SparkSession, path: str, column: str = "line") -> DataFrame:
    return spark.read.option("lineSep", "\n").text(path).withColumnRenamed("value", column)
