"""Storage layout for large extracts: fact tables partitioned by month.

Each fact table is written partitioned by the month of its main time column
(``<column>_month``) and range-sorted by that column inside the month, so
period filters skip whole month folders and, inside a month, row groups
whose min/max statistics fall outside the period.  The period filters in
``functions.expressions`` add the month bound automatically when the column
is present, and the loaders read the partitioned tables unchanged.
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from trencher.functions.expressions import month_column
from trencher.sources import schemas
from trencher.sources.tables import load_table, table_path

# Fact tables and the time column that dates them.
MONTH_PARTITIONED = {
    "bookings": "starts_at",
    "booking_history": "occurred_at",
    "sales_orders": "created_at",
    "invoices": "issued_at",
}


def write_month_partitioned(spark: SparkSession, source: str, target: str, partitions: int | None = None) -> list[str]:
    """Copy a data set to ``target`` with the fact tables partitioned by month.

    ``partitions`` sets how many time ranges each fact table is cut into
    before writing (default: the session's shuffle partitions); each range
    becomes one sorted file per month it covers.  Other tables are copied
    as they are.  Returns the tables written.
    """
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    written = []
    for name in schemas.TABLES:
        df = load_table(spark, source, name)
        path = table_path(target, name)
        column = MONTH_PARTITIONED.get(name)
        if column is None:
            df.write.mode("errorifexists").parquet(path)
        else:
            (
                df.withColumn(month_column(column), F.trunc(F.to_date(column), "month"))
                .repartitionByRange(n, F.col(column))
                .sortWithinPartitions(column)
                .write.mode("errorifexists")
                .partitionBy(month_column(column))
                .parquet(path)
            )
        written.append(name)
    return written
