"""Log enrichments exposed as SQL UDFs that can be used on any table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions.times import parse_log_time_sql
from footfall.functions.web import ipv4_to_long_sql
from footfall.operators.ranges import explode_grid_cells
from footfall.plans.weblog.lookups import Lookups

# IP ranges narrower than this are bucketed by /24 network and the rest by /16 network, which
# keeps both the bucket size and the number of buckets small.
NARROW_ADDRESSES = 2048

_RANGE_LIST = "ARRAY<STRUCT<ip_start: BIGINT, ip_end: BIGINT, cca2: STRING>>"


def register_log_functions(lookups: Lookups) -> None:
    """Register the temporary SQL UDFs `ip_country`, `browser_family`, `os_family` and `log_time`.

    Each takes one string and never raises. The bodies are SQL, so the optimizer inlines them and
    rewrites the `ip_country` subqueries as equi-joins on the network prefix. If a geolocation
    service is configured, `ip_country` uses its cached responses instead.
    """
    definitions = {
        "browser_family(agent STRING)": lookups.rules.family_sql("browser", "agent"),
        "os_family(agent STRING)": lookups.rules.family_sql("os", "agent"),
        "log_time(text STRING)": parse_log_time_sql("text"),
    }
    if lookups.service:
        lookups.service.register_function()
    else:
        definitions |= _range_functions(lookups.ipv4_ranges)
    spark = lookups.country_codes.sparkSession
    for signature, body in definitions.items():
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {signature} RETURN {body}")


def _range_functions(ranges: DataFrame) -> dict[str, str]:
    is_narrow = F.col("ip_start") > F.col("ip_end") - NARROW_ADDRESSES
    narrow_lookup = _innermost_range_sql(
        ranges.where(is_narrow), "narrow_ip_ranges", cell_bits=8
    )
    wide_lookup = _innermost_range_sql(
        ranges.where(~is_narrow), "wide_ip_ranges", cell_bits=16
    )
    return {
        f"innermost_range(ranges {_RANGE_LIST}, number BIGINT)": (
            "array_max(filter(ranges, r -> r.ip_start <= number AND number <= r.ip_end))"
        ),
        "ip_country(ip STRING)": f"greatest({narrow_lookup}, {wide_lookup}).cca2",
    }


def _innermost_range_sql(ranges: DataFrame, view_name: str, cell_bits: int) -> str:
    """Register a temp view of ranges bucketed by network, and return SQL to look up `ip` in it."""
    (
        ranges.withColumn("first", F.greatest("ip_start", F.lit(0)))
        .withColumn("network", explode_grid_cells("first", "ip_end", cell_bits))
        .groupBy("network")
        .agg(F.collect_list(F.struct("ip_start", "ip_end", "cca2")).alias("ranges"))
        .createOrReplaceTempView(view_name)
    )
    ip_long = ipv4_to_long_sql("ip")
    candidates_sql = f"SELECT first(ranges) FROM {view_name} WHERE network = shiftright({ip_long}, {cell_bits})"
    return f"innermost_range(({candidates_sql}), {ip_long})"
