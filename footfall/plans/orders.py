"""SQL UDFs for order enrichment."""

from pyspark.sql import DataFrame, SparkSession

from footfall.sources.snapshot import Snapshot

ORDER_STATUS_LABEL = """
SELECT o_orderkey, o_orderstatus,
       CASE WHEN o_orderstatus = 'O' THEN 'OPEN' ELSE 'FULFILLED' END AS status_label,
       true AS always_true
FROM orders
"""


def register_order_functions(spark: SparkSession) -> None:
    """Register `status_label(status)` and `always_true()` as temporary SQL functions.

    "O" maps to OPEN; any other status, including null, maps to FULFILLED. The functions are
    defined in SQL, so the optimizer inlines them and no Python worker is needed.
    """
    spark.sql(
        "CREATE OR REPLACE TEMPORARY FUNCTION status_label(status STRING) RETURNS STRING "
        "RETURN IF(status = 'O', 'OPEN', 'FULFILLED')"
    )
    spark.sql(
        "CREATE OR REPLACE TEMPORARY FUNCTION always_true() RETURNS BOOLEAN RETURN true"
    )


def order_status_label(spark: SparkSession, folder: str) -> DataFrame:
    """Label each order in a snapshot folder as open or fulfilled."""
    register_order_functions(spark)
    return spark.sql(
        """
        SELECT o_orderkey, o_orderstatus,
               status_label(o_orderstatus) AS status_label, always_true() AS always_true
        FROM {orders}
        """,
        orders=Snapshot(spark, folder).table("orders"),
    )
