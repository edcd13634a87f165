"""Build DataFrames and Parquet files from rows given as tuples."""

import json
import uuid
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import raise_error, rand, when
from pyspark.sql.types import StructType

from tallyhouse.sources.tables import ALL_TABLES, RESPONSES

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def create_arrow_table(schema, rows):
    fields = [column.split() for column in schema.split(",")]
    return pa.table(
        {
            name: pa.array([row[index] for row in rows], _ARROW_TYPES[data_type])
            for index, (name, data_type) in enumerate(fields)
        }
    )


def create_df(spark, schema, rows):
    """Create a DataFrame from ``rows``; ``schema`` is a DDL string or an input table definition."""
    schema = getattr(schema, "schema", schema)
    return spark.createDataFrame(
        create_arrow_table(schema, rows), StructType.fromDDL(schema)
    )


def write_tables(data_dir, rows_by_table):
    """Write all input tables to ``data_dir`` and return its path; omitted tables are empty."""
    for table in ALL_TABLES:
        pq.write_table(
            create_arrow_table(table.schema, rows_by_table.get(table, [])),
            table.path(data_dir),
        )
    return str(data_dir)


def add_input_file(input_dir, table, rows):
    """Write ``rows`` to a new file in ``input_dir``, using the input table's file format."""
    Path(input_dir).mkdir(parents=True, exist_ok=True)
    file_path = Path(input_dir, uuid.uuid4().hex)
    if table == RESPONSES:
        records = (dict(zip(table.columns, row)) for row in rows)
        lines = (
            json.dumps(record, default=lambda ts: ts.isoformat()) for record in records
        )
        file_path.with_suffix(".json").write_text("\n".join(lines))
    else:
        pq.write_table(
            create_arrow_table(table.schema, rows), file_path.with_suffix(".parquet")
        )


def with_failing_rows(df):
    """Union ``df`` with a copy of itself that raises an error when evaluated."""
    failing_condition = when(rand() < 2, raise_error("made to fail")).cast("boolean")
    return df.union(df.repartition(1).filter(failing_condition))


def write_files(base_dir, contents_by_path):
    """Write text files at paths relative to ``base_dir`` and return the directory path."""
    for relative_path, content in contents_by_path.items():
        file_path = Path(base_dir, relative_path)
        file_path.parent.mkdir(parents=True, exist_ok=True)
        file_path.write_text(content, encoding="utf-8")
    return str(base_dir)
