"""Lines of the daily event-export files.

Each line is a headerless tab-separated record.  Only three fields are read
(positions are parameters).  A file whose lines all have fewer fields than
``min_fields`` is in an older format and is rejected whole; the widest line
of each file comes from a grouped aggregate (one row per file) joined back,
so no file is ever held in one task.  Counting events needs no line-level
join at all: ``line_groups`` reduces the lines to partial totals per (file,
country, code) in one scan, and files are accepted or rejected on those.

Export files themselves are zip archives (or gzip or plain text) of one
headerless TSV each.  ``read_export_archives`` turns a folder of them into the
same line table: archives do not split, so each one is unpacked by the task
that reads it, in one Arrow-batched Python step that yields bounded batches of
lines; everything after that is Spark expressions.
"""

from __future__ import annotations

import codecs
import datetime as dt
import gzip
import io
import lzma
import posixpath
import struct
import zipfile
import zlib
from collections.abc import Iterator
from functools import partial
from itertools import batched

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Plain decimal or exponent notation for tone values.
TONE_TEXT = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"
CODE_FIELD = 26
TONE_FIELD = 34
COUNTRY_FIELD = 53
MIN_FIELDS = 55


# Lines per Arrow batch handed back from an unpacked archive.
LINES_PER_BATCH = 65_536
UNPACKED_SCHEMA = pa.schema([("file_name", pa.string()), ("line_no", pa.int32()), ("line", pa.string())])


def _archive_text(name: str, content: bytes) -> str:
    """The text of one export file: the members of a zip in order, a gunzipped file, or the file as it is."""
    if name.lower().endswith(".zip"):
        with zipfile.ZipFile(io.BytesIO(content)) as archive:
            data = b"".join(archive.read(member) for member in archive.namelist())
    elif name.lower().endswith(".gz"):
        data = gzip.decompress(content)
    else:
        data = content
    return data.decode("utf-8", errors="replace")


def _unpack(batches: Iterator[pa.RecordBatch], lines_per_batch: int = LINES_PER_BATCH) -> Iterator[pa.RecordBatch]:
    """Archive rows (path, content) to line rows (file_name, line_no, line), 1-based line numbers."""
    for batch in batches:
        paths = batch.column("path").to_pylist()
        contents = batch.column("content").to_pylist()
        for path, content in zip(paths, contents):
            name = posixpath.basename(path)
            lines = _archive_text(name, content).split("\n")
            if lines and lines[-1] == "":
                lines.pop()
            for start in range(0, len(lines), lines_per_batch):
                chunk = [line[:-1] if line.endswith("\r") else line for line in lines[start:start + lines_per_batch]]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([name] * len(chunk), pa.string()),
                     pa.array(range(start + 1, start + 1 + len(chunk)), pa.int32()),
                     pa.array(chunk, pa.string())], schema=UNPACKED_SCHEMA)


def read_export_archives(spark: SparkSession, path: str, glob: str = "*.export.CSV*",
                         lines_per_batch: int = LINES_PER_BATCH) -> DataFrame:
    """Lines of the export files under ``path``: file_name, file_date (the name's YYYYMMDD), line_no, line.

    Reads zip, gzip or plain files whose names match ``glob``, in any
    sub-folder.  The result has the columns of the export-line table, so the
    readers below work on it unchanged.
    """
    files = (spark.read.format("binaryFile").option("pathGlobFilter", glob).option("recursiveFileLookup", "true")
             .load(path).select("path", "content"))
    lines = files.mapInArrow(partial(_unpack, lines_per_batch=lines_per_batch),
                             "file_name string, line_no int, line string")
    day = F.call_function("try_to_date", F.substring("file_name", 1, 8), F.lit("yyyyMMdd"))
    return lines.select("file_name", day.alias("file_date"), "line_no", "line")


ARCHIVE_LINES = pa.schema([("archive_id", pa.int64()), ("file_name", pa.string()), ("file_date", pa.date32()), ("line_no", pa.int32()), ("line", pa.string())])


def _single_file(content: bytes | None) -> tuple[zipfile.ZipFile, zipfile.ZipInfo]:
    """The only file of a zip archive; a ValueError tells what is wrong with the archive."""
    if content is None:
        raise ValueError("no content")
    archive = zipfile.ZipFile(io.BytesIO(content))
    files = [member for member in archive.infolist() if not member.is_dir()]
    if len(files) != 1:
        raise ValueError(f"holds {len(files)} files")
    return archive, files[0]


def archive_fault(content: bytes | None) -> str | None:
    """Why an archive can't be read as one UTF-8 text file, or None; it is unpacked piece by piece."""
    decoder = codecs.getincrementaldecoder("utf-8")()
    try:
        archive, member = _single_file(content)
        with archive.open(member) as file:
            while piece := file.read(1 << 20):
                decoder.decode(piece)
        decoder.decode(b"", final=True)
    except UnicodeDecodeError:
        return "not UTF-8 text"
    # Damaged bytes can surface as any of these.
    except (ValueError, zipfile.BadZipFile, zlib.error, lzma.LZMAError, EOFError, OSError, NotImplementedError, RuntimeError, struct.error) as fault:
        return str(fault) or type(fault).__name__
    return None


def _archive_lines(batches: Iterator[pa.RecordBatch], lines_per_batch: int) -> Iterator[pa.RecordBatch]:
    """Lines of the readable archives, in bounded batches."""
    for batch in batches:
        for archive_id, name, day, content in zip(*(batch[column] for column in ("archive_id", "file_name", "file_date", "content")), strict=True):
            if archive_fault(content.as_py()) is not None:
                continue
            archive, member = _single_file(content.as_py())
            with archive.open(member) as file:
                numbered = ((number, line.removesuffix(b"\n").removesuffix(b"\r")) for number, line in enumerate(file, start=1))
                for chunk in batched(((number, line.decode()) for number, line in numbered if line), lines_per_batch):
                    numbers, lines = zip(*chunk, strict=True)
                    n = len(lines)
                    yield pa.RecordBatch.from_arrays([pa.array([value.as_py()] * n, field.type) for value, field in zip((archive_id, name, day), ARCHIVE_LINES)]
                                                     + [pa.array(numbers, pa.int32()), pa.array(lines, pa.string())], schema=ARCHIVE_LINES)


def unpack_archives(archives: DataFrame, lines_per_batch: int = LINES_PER_BATCH) -> DataFrame:
    """Lines of landed zip archives: archive_id, file_name, file_date, line_no and line.

    An archive that holds other than one sound UTF-8 file gives no lines at all;
    ``unreadable_archives`` lists those.  Empty lines are counted but left out.
    """
    return archives.select("archive_id", "file_name", "file_date", "content").mapInArrow(
        partial(_archive_lines, lines_per_batch=lines_per_batch), "archive_id long, file_name string, file_date date, line_no int, line string")


def _archive_faults(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        reasons = pa.array([archive_fault(content.as_py()) for content in batch["content"]], pa.string())
        yield pa.RecordBatch.from_arrays([batch["archive_id"], batch["file_name"], reasons], ["archive_id", "file_name", "reason"])


def unreadable_archives(archives: DataFrame) -> DataFrame:
    """Each archive that can't be read, with the reason."""
    return archives.select("archive_id", "file_name", "content").mapInArrow(
        _archive_faults, "archive_id long, file_name string, reason string").where("reason IS NOT NULL")


def _in_range(lines: DataFrame, first: dt.date | None, last: dt.date | None) -> DataFrame:
    if first is not None:
        lines = lines.where(F.col("file_date") >= F.lit(first))
    if last is not None:
        lines = lines.where(F.col("file_date") <= F.lit(last))
    return lines


def _split(lines: DataFrame) -> DataFrame:
    return lines.withColumn("_fields", F.split(F.col("line"), "\t", -1))


def file_widths(lines: DataFrame, first: dt.date | None = None, last: dt.date | None = None) -> DataFrame:
    """Per file: its day and its widest line (number of fields)."""
    split = _split(_in_range(lines, first, last))
    return split.groupBy("file_name", "file_date").agg(F.max(F.size("_fields")).alias("widest_line"))


def rejected_files(lines: DataFrame, first: dt.date | None = None, last: dt.date | None = None,
                   min_fields: int = MIN_FIELDS) -> DataFrame:
    """Files of the range with no line of at least ``min_fields`` fields, with their widest line."""
    return file_widths(lines, first, last).where(F.col("widest_line") < min_fields)


def _fields_of(code_field: int, tone_field: int, country_field: int) -> tuple:
    """event_code, country_iso3 and avg_tone of a split line (``_fields``), as described in read_event_export."""
    def at(pos: int):
        return F.try_element_at(F.col("_fields"), F.lit(pos + 1))

    code, country, tone = at(code_field), at(country_field), at(tone_field)
    blank_code = code.isNull() | (F.trim(code) == "")
    return (
        F.when(blank_code, F.lit("")).when(F.length(code) == 1, F.concat(F.lit("0"), code)).otherwise(code)
        .alias("event_code"),
        F.when(country.isNull() | (F.trim(country) == ""), F.lit(None)).otherwise(country).alias("country_iso3"),
        F.when(tone.rlike(TONE_TEXT), F.trim(tone).try_cast("double")).alias("avg_tone"),
    )


def read_event_export(lines: DataFrame, first: dt.date | None = None, last: dt.date | None = None,
                      code_field: int = CODE_FIELD, tone_field: int = TONE_FIELD,
                      country_field: int = COUNTRY_FIELD, min_fields: int = MIN_FIELDS) -> DataFrame:
    """One row per line of accepted files: file_name, file_date, line_no, event_code, country_iso3, avg_tone.

    event_code is the code text left-padded to two characters only when it
    has one ('1' -> '01'; '190' stays), '' when blank or absent.
    country_iso3 is the text as given, NULL when blank or absent.  avg_tone is
    the decimal value, NULL when blank, absent, 'nan' or not a number.
    """
    fields = _split(_in_range(lines, first, last)).select(
        "file_name", "file_date", "line_no", *_fields_of(code_field, tone_field, country_field))
    accepted = file_widths(lines, first, last).where(F.col("widest_line") >= min_fields).select("file_name")
    return fields.join(accepted, "file_name", "left_semi")


def line_groups(lines: DataFrame, first: dt.date | None = None, last: dt.date | None = None,
                code_field: int = CODE_FIELD, tone_field: int = TONE_FIELD,
                country_field: int = COUNTRY_FIELD) -> DataFrame:
    """Partial event totals per (file, day, country, code) and the widest line of each group, in one scan.

    Lines are reduced map-side to one row per group before any shuffle, so a
    file holding a large share of all lines costs no more than its groups;
    whether a file is accepted is decided afterwards on these small rows.
    Columns: file_name, file_date, country_iso3, event_code, lines, tone_sum,
    tone_n, widest_line.
    """
    split = _split(_in_range(lines, first, last))
    code, country, tone = _fields_of(code_field, tone_field, country_field)
    return split.select("file_name", "file_date", code, country, tone, F.size("_fields").alias("_width")).groupBy(
        "file_name", "file_date", "country_iso3", "event_code").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("avg_tone").alias("tone_sum"), F.count("avg_tone").alias("tone_n"),
        F.max("_width").alias("widest_line"))


def group_file_widths(groups: DataFrame) -> DataFrame:
    """Per file of ``line_groups``: its day and its widest line."""
    return groups.groupBy("file_name", "file_date").agg(F.max("widest_line").alias("widest_line"))


def event_totals(groups: DataFrame, min_fields: int = MIN_FIELDS) -> DataFrame:
    """Per (day, country, code) of accepted files: lines, tone_sum and tone_n; NULL countries dropped."""
    accepted = group_file_widths(groups).where(F.col("widest_line") >= min_fields).select("file_name")
    kept = groups.where(F.col("country_iso3").isNotNull()).join(accepted, "file_name", "left_semi")
    return kept.groupBy(F.col("file_date").alias("date"), "country_iso3", "event_code").agg(
        F.sum("lines").alias("lines"), F.sum("tone_sum").alias("tone_sum"), F.sum("tone_n").alias("tone_n"))


def event_counts(groups: DataFrame, min_fields: int = MIN_FIELDS) -> DataFrame:
    """Per (day, country, code) of accepted files: line count and mean of the non-NULL tones."""
    totals = event_totals(groups, min_fields)
    return totals.select("date", "country_iso3", "event_code", F.col("lines").cast("int").alias("event_count"),
                         F.try_divide(F.col("tone_sum"), F.col("tone_n")).alias("avg_tone"))
