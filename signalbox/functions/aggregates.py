"""Aggregate expressions shared across reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def arrival_delay_metrics() -> list[Column]:
    """Return the count, mean and maximum of the non-null arrival delays."""
    return [
        F.count("arr_delay").alias("measured"),
        F.avg("arr_delay").alias("mean_arr_delay"),
        F.max("arr_delay").alias("max_arr_delay"),
    ]


def error_metrics(label_col: str = "arr_delay") -> list[Column]:
    """Return the prediction ``bias`` and ``rmse`` over rows where ``label_col`` is not null."""
    error = F.col("prediction") - F.col(label_col)
    return [F.avg(error).alias("bias"), rmse(error).alias("rmse")]


def rmse(error: Column) -> Column:
    """Return the root mean squared error, ignoring nulls."""
    return F.sqrt(F.avg(F.pow(error, 2)))


def has_multiple_values(col_name: str) -> Column:
    """Check whether a column has more than one distinct value, counting null as a value."""
    return F.expr(
        f"count({col_name}) > 0 AND (count({col_name}) < count(*) OR min({col_name}) < max({col_name}))"
    )
