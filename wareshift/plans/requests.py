"""Request-log preparation: retries removed, text normalised, numbered."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wareshift.functions import norm_action
from wareshift.operators import dense_sequence
from wareshift.plans.access import first_copies

LOG_OUT = ["request_id", "logged_at", "log_date", "user_name", "action", "schema_name", "object_name",
           "column_name"]


def clean_access_log(access_log: DataFrame) -> DataFrame:
    """One row per request: the first copy, action trimmed and upper-cased,
    trailing spaces removed from the user name, ``log_date`` from ``logged_at``."""
    reqs = first_copies(access_log)
    return reqs.select("request_id", "logged_at", F.to_date("logged_at").alias("log_date"),
                       F.rtrim("user_name").alias("user_name"), norm_action("action").alias("action"),
                       "schema_name", "object_name", "column_name")


def assign_request_numbers(access_log: DataFrame) -> DataFrame:
    """Dense sequence numbers in (logged_at, request_id) order, one per request."""
    reqs = (access_log.where(F.col("request_id").isNotNull())
                      .groupBy("request_id").agg(F.min("logged_at").alias("logged_at")))
    return dense_sequence(reqs, ["logged_at", "request_id"]).select("request_id", "seq")
