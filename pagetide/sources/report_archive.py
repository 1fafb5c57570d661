"""Archived report files, one per day and language, and the table that stores their lines."""

import re
from collections.abc import Collection, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pagetide import storage
from pagetide.arguments import parse_day
from pagetide.operators.skew import Slicing
from pagetide.sources.report_files import ReportKey, partition_value
from pagetide.sources.schemas import TABLE_SCHEMAS
from pagetide.sources.tables import table_path

FILE_KEY = ["report_date", "lang"]
# Maximum number of files per import, because the file listing is broadcast.
MAX_FILES = 1_000_000

_DATED_FILENAME_PATTERN = re.compile(r"([0-9]{4})_([0-9]{2})_([0-9]{2})\.tsv\Z")
_FILE_INDEX_SCHEMA = "report_date DATE, lang STRING, file_no BIGINT"
_STORED_LINES_SCHEMA = (
    f"{TABLE_SCHEMAS['report_lines']}, file_line BIGINT, status STRING, rank BIGINT"
)
_LINES_PER_FILE = 2**36


def list_archive_files(spark: SparkSession, archive_dir: str) -> dict[ReportKey, str]:
    """The path of each report in an archive, such as `en/report_2020_04_01.tsv`.

    A language's folder may also be named like a partition, `lang=en`. Only `.tsv` files count. One
    whose name does not end in a real date is refused, and so are two files for the same report.
    """
    if not storage.is_folder(spark, archive_dir):
        raise FileNotFoundError(f"archive folder {archive_dir!r} does not exist")
    files: dict[ReportKey, str] = {}
    for path in storage.glob(
        spark, f"{storage.escape_glob(archive_dir)}/[^._]*/[^.]*.tsv"
    ):
        *_, folder, filename = path.split("/")
        if not (date_match := _DATED_FILENAME_PATTERN.search(filename)):
            raise ValueError(f"the name of {path} does not end in YYYY_MM_DD.tsv")
        lang = partition_value(folder) if folder.startswith("lang=") else folder
        existing_path = files.setdefault(
            (parse_day("-".join(date_match.groups())), lang), _validate_path(path)
        )
        if existing_path != path:
            raise ValueError(
                f"{existing_path} and {path} are files of the same day and language"
            )
    return files


def resolve_report_path(spark: SparkSession, path: str) -> str:
    """Return the full path of a report file, or raise FileNotFoundError if it does not exist."""
    matches = storage.glob(spark, storage.escape_glob(path))
    if not matches or storage.is_folder(spark, path):
        raise FileNotFoundError(f"report file {path!r} does not exist")
    return _validate_path(matches[0])


class LineTable:
    """The `report_lines` table in `folder`, with one partition per imported file.

    Each day and language is assigned a file number on first import, recorded in `folder/files`.
    `line_no` combines that number with `file_line`, so it is unique in the table and stable across
    imports. Imports into the same folder must not run concurrently.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._lines = storage.make_folder(spark, table_path(folder, "report_lines"))
        self._files = storage.make_folder(spark, f"{folder}/files")

    def read(self) -> DataFrame:
        """Read the stored lines with their `file_line`, `status` and `rank`."""
        schema = StructType.fromDDL(_STORED_LINES_SCHEMA)
        lines_df = (
            self._spark.read.schema(schema).parquet(self._lines).select(schema.names)
        )
        # Empty partition values are read back as null. `lang` is never null, so restore them.
        return lines_df.fillna({"lang": ""})

    def numbered_lines(
        self, files: Mapping[ReportKey, str], materialize: storage.Materialize
    ) -> DataFrame:
        """Read the files and assign `line_no` and `file_line`, processing large files in parallel.

        Lines are read as plain text with no quote handling. A leading byte order mark is skipped.
        """
        if len(files) > MAX_FILES:
            raise ValueError(
                f"import at most {MAX_FILES} files at a time, not {len(files)}"
            )
        spark = self._spark
        file_numbers = self._file_numbers(files)
        file_rows = [
            (*key, file_numbers[key], storage.uri(spark, path))
            for key, path in files.items()
        ]
        file_index_df = self._frame(
            file_rows, f"{_FILE_INDEX_SCHEMA}, file_path STRING"
        )
        raw_df = spark.read.text([storage.escape_glob(path) for path in files.values()])
        lines_df = materialize(
            raw_df.selectExpr(
                "_metadata.file_path",
                "_metadata.file_block_start",
                "monotonically_increasing_id() AS place",
                "value AS line",
            )
            .join(F.broadcast(file_index_df), "file_path")
            .drop("file_path")
        )
        slicing = Slicing(lines_df, ["file_no"], ["file_block_start", "place"])
        line_no = (F.col("file_no") * _LINES_PER_FILE + F.col("file_line")).alias(
            "line_no"
        )
        numbered_df = slicing.row_numbers(lines_df, "file_line")
        return materialize(numbered_df.select(line_no, *FILE_KEY, "line", "file_line"))

    def replace(self, lines_df: DataFrame, report_keys: Collection[ReportKey]) -> None:
        """Overwrite only the given reports' partitions, clearing those with no incoming lines."""
        storage.replace_partitions(
            lines_df.hint("rebalance", *FILE_KEY), self._lines, FILE_KEY
        )
        written_keys = {
            tuple(row) for row in lines_df.select(FILE_KEY).distinct().collect()
        }
        for day, lang in set(report_keys) - written_keys:
            partition_glob = (
                f"{storage.escape_glob(self._lines)}/report_date={day}/lang=*"
            )
            for path in storage.glob(self._spark, partition_glob):
                if partition_value(path.rpartition("/")[2]) == lang:
                    lines_df.drop(*FILE_KEY).limit(0).write.parquet(
                        path, mode="overwrite"
                    )

    def _file_numbers(self, report_keys: Collection[ReportKey]) -> dict[ReportKey, int]:
        index_rows = (
            self._spark.read.schema(_FILE_INDEX_SCHEMA).parquet(self._files).collect()
        )
        file_numbers = {(day, lang): file_no for day, lang, file_no in index_rows}
        next_file_no = max(file_numbers.values(), default=-1) + 1
        new_numbers = {
            key: n
            for n, key in enumerate(
                sorted(set(report_keys) - set(file_numbers)), next_file_no
            )
        }
        if new_numbers:
            new_files_df = self._frame(
                [(*key, n) for key, n in new_numbers.items()], _FILE_INDEX_SCHEMA
            )
            new_files_df.coalesce(1).write.parquet(self._files, mode="append")
        return file_numbers | new_numbers

    def _frame(self, rows: list[tuple], schema_ddl: str) -> DataFrame:
        columns = [pa.array(values) for values in zip(*rows, strict=True)]
        schema = StructType.fromDDL(schema_ddl)
        return self._spark.createDataFrame(pa.table(columns, schema.names), schema)


def _validate_path(path: str) -> str:
    if path.rpartition("/")[2].startswith(("_", ".")):
        raise ValueError(
            f"Spark would take {path} for a hidden file and skip it; rename it"
        )
    return path
