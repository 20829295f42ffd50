"""Explicit schemas of the raw extracts and a lazy reader for a folder of them.

Raw input is read as nullable with the exact column types of the extract, so
that validation jobs can see and report every gap instead of failing on read.
Each table is one Parquet dataset ``<folder>/<name>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_L, _S, _TS = T.LongType(), T.StringType(), T.TimestampNTZType()
_MEASURE = T.DecimalType(12, 3)


def _schema(*cols) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in cols])


RAW_SCHEMAS: dict[str, T.StructType] = {
    "product": _schema(("product_id", _L), ("product_name", _S), ("weight", _MEASURE),
                       ("length", _MEASURE), ("height", _MEASURE), ("width", _MEASURE)),
    "warehouse": _schema(("warehouse_id", _L), ("address", _S)),
    "stock": _schema(("warehouse_id", _L), ("product_id", _L), ("quantity", T.IntegerType()),
                     ("op", _S), ("counted_at", _TS), ("batch_id", _L)),
    "job_position": _schema(("position_id", _L), ("position_name", _S),
                            ("salary", T.DecimalType(11, 2))),
    "employee": _schema(("employee_id", _L), ("last_name", _S), ("first_name", _S),
                        ("birth_date", _S), ("hire_date", _S), ("position_id", _L), ("op", _S),
                        ("changed_at", _TS), ("batch_id", _L)),
    "work_shift": _schema(("shift_id", _L), ("begin_ts", _TS), ("end_ts", _TS),
                          ("warehouse_id", _L), ("batch_id", _L)),
    "shift_assignment": _schema(("employee_id", _L), ("shift_id", _L), ("batch_id", _L)),
    "access_log": _schema(("request_id", _L), ("logged_at", _TS), ("user_name", _S),
                          ("action", _S), ("schema_name", _S), ("object_name", _S),
                          ("column_name", _S)),
    "role_member": _schema(("user_name", _S), ("role_name", _S)),
    "access_rule": _schema(("role_name", _S), ("effect", _S), ("action", _S),
                           ("schema_name", _S), ("object_name", _S), ("column_name", _S)),
    "db_object": _schema(("schema_name", _S), ("object_name", _S), ("kind", _S),
                         ("column_name", _S)),
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_raw(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one raw table with its declared schema (no inference)."""
    return spark.read.schema(RAW_SCHEMAS[name]).parquet(table_path(folder, name))


class RawTables:
    """Lazy access to the raw tables of one folder: ``RawTables(spark, f).stock``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in RAW_SCHEMAS:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_raw(self.spark, self.folder, name)
        return self._cache[name]

    def path(self, name: str) -> str:
        return table_path(self.folder, name)
