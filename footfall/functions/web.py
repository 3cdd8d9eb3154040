"""Column expressions for web request fields."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MAX_IPV4 = 2**32 - 1

_OCTET = "(?:[01][0-9][0-9]|2[0-4][0-9]|25[0-5]|[0-9][0-9]?)"


def ipv4_to_long_sql(address: str) -> str:
    """Build SQL that converts the expression `address` to a long, or null if not valid IPv4."""
    octets = [
        f"try_cast(substring_index(substring_index({address}, '.', {position}), '.', -1) AS BIGINT)"
        f" * {256 ** (4 - position)}"
        for position in range(1, 5)
    ]
    is_valid = rf"{address} RLIKE r'\A{_OCTET}\.{_OCTET}\.{_OCTET}\.{_OCTET}\z'"
    return f"CASE WHEN {is_valid} THEN {' + '.join(octets)} END"


def ipv4_to_long(column: str) -> Column:
    """Convert a dotted-quad IPv4 address to a long. IPv6 addresses and other text yield null."""
    return F.expr(ipv4_to_long_sql(f"`{column}`"))


def visitor_id(address: Column, agent: Column) -> Column:
    """Hash a client IP address and user agent into a deterministic 128-bit hex key.

    A 32-bit hash would start colliding at a few tens of thousands of visitors. The length
    prefix distinguishes ("ab", "c") from ("a", "bc").
    """
    hash_input = F.concat(F.length(address).cast("string"), F.lit(":"), address, agent)
    return F.substring(F.sha2(hash_input, 256), 1, 32)


# Visitor key strategies. "hash" is Spark's built-in integer hash, for tables that already use it.
VISITOR_KEY_FUNCTIONS = {"digest": visitor_id, "hash": F.hash}


def extract_path(endpoint: Column) -> Column:
    """Strip the query string from an endpoint."""
    return F.substring_index(endpoint, "?", 1)


def extract_host(url: Column) -> Column:
    """Extract the lowercased host from an HTTP or HTTPS URL. Any other text yields null."""
    host = F.regexp_extract(url, r"\A(?i:https?)://([^/:?#]*)", 1)
    return F.lower(F.nullif(host, F.lit("")))


def parse_duration_seconds(duration: Column) -> Column:
    """Parse a logged duration as a double, or null if it is not a plain decimal (such as "-")."""
    return F.when(duration.rlike(r"\A[0-9]+(\.[0-9]+)?\z"), duration.try_cast("double"))
