"""Helpers for building small test inputs and collecting results."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime
from pathlib import Path
from unittest.mock import patch

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pagetide.operators.skew import BROADCAST_KEYS_CONF, SLICE_ROWS_CONF
from pagetide.sources.schemas import TABLE_SCHEMAS

TINY_LIMITS = {SLICE_ROWS_CONF: "12", BROADCAST_KEYS_CONF: "3"}


def utc(iso_timestamp: str) -> datetime:
    return datetime.fromisoformat(iso_timestamp).replace(tzinfo=UTC)


def create_df(spark: SparkSession, schema: str, rows: Sequence[tuple]) -> DataFrame:
    """Create a DataFrame from `rows`. `schema` is a DDL string or the name of an input table."""
    return spark.createDataFrame(
        _to_arrow_table(schema, rows), TABLE_SCHEMAS.get(schema, schema)
    )


def write_tables(folder: Path, **tables: Sequence[tuple]) -> str:
    """Write all input tables to `folder` as Parquet. Omitted tables are written empty."""
    folder.mkdir(exist_ok=True)
    for name in TABLE_SCHEMAS:
        pq.write_table(
            _to_arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, with nulls first."""
    table = df.select(*(columns or df.columns)).toArrow()
    rows = [tuple(row.values()) for row in table.to_pylist()]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def read_part_files(folder: Path) -> dict[str, str]:
    """Map each directory under `folder` to its part files' text, concatenated in filename order."""
    text_by_dir: dict[str, str] = {}
    for path in sorted(folder.rglob("part-*")):
        relative_dir = str(path.parent.relative_to(folder))
        text_by_dir[relative_dir] = (
            text_by_dir.get(relative_dir, "") + path.read_bytes().decode()
        )
    return text_by_dir


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def written_plans(inspect: Callable[[str], None]) -> Iterator[None]:
    """Call `inspect` with the physical plan of each DataFrame written within the context."""
    original_init = DataFrameWriter.__init__

    def patched_init(writer: DataFrameWriter, df: DataFrame) -> None:
        inspect(get_executed_plan(df))
        original_init(writer, df)

    with patch.object(DataFrameWriter, "__init__", patched_init):
        yield


def _to_arrow_table(schema: str, rows: Sequence[tuple]) -> pa.Table:
    arrow_schema = to_arrow_schema(
        StructType.fromDDL(TABLE_SCHEMAS.get(schema, schema))
    )
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )
