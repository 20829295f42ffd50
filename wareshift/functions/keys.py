"""Text row keys that identify a raw row in violation reports.

Each table has its identifying columns, joined with ``|``; timestamps are
written ``yyyy-MM-dd HH:mm:ss`` and NULL parts as empty text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wareshift.functions.timefns import fmt_ts

ROW_KEY_COLUMNS: dict[str, list[str]] = {
    "product": ["product_id"],
    "warehouse": ["warehouse_id"],
    "job_position": ["position_id"],
    "employee": ["employee_id", "changed_at"],
    "stock": ["warehouse_id", "product_id", "counted_at"],
    "work_shift": ["shift_id"],
    "shift_assignment": ["employee_id", "shift_id", "batch_id"],
}


def _part(df_schema: T.StructType, name: str) -> Column:
    dtype = df_schema[name].dataType
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        text = fmt_ts(F.col(name))
    else:
        text = F.col(name).cast("string")
    return F.coalesce(text, F.lit(""))


def row_key(table: str, schema: T.StructType) -> Column:
    parts = [_part(schema, c) for c in ROW_KEY_COLUMNS[table]]
    return parts[0] if len(parts) == 1 else F.concat_ws("|", *parts)
