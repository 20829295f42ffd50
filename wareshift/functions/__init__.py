"""Column expressions shared by the jobs. All are built-in Spark expressions."""

from wareshift.functions.timefns import (minute_of, ts_of_minute, rounded_minute_ts,
                                         fmt_ts, minutes_between, date_of_batch)
from wareshift.functions.text import trim_trailing, fold, is_blank, norm_user, norm_action, norm_name
from wareshift.functions.dates import parse_ymd, is_exact_ymd, age_years
from wareshift.functions.keys import row_key, ROW_KEY_COLUMNS

__all__ = ["minute_of", "ts_of_minute", "rounded_minute_ts", "fmt_ts", "minutes_between",
           "date_of_batch", "trim_trailing", "fold", "is_blank", "norm_user", "norm_action",
           "norm_name", "parse_ymd", "is_exact_ymd", "age_years", "row_key", "ROW_KEY_COLUMNS"]
