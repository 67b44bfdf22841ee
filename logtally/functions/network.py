"""Expressions for IPv4 addresses and CIDR blocks."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    call_function,
    concat,
    lit,
    split,
    substring_index,
    when,
)

from logtally.functions.columns import column, matches_fully

ADDRESS_BITS = 32

_OCTET_PATTERN = "(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
_IPV4_PATTERN = rf"{_OCTET_PATTERN}(?:\.{_OCTET_PATTERN}){{3}}"
_CIDR_PATTERN = rf"{_IPV4_PATTERN}/(?:3[0-2]|[12]?[0-9])"


def ipv4_to_long(address: Column | str) -> Column:
    """Convert an IPv4 address to a long; null if invalid, including leading zeros or whitespace."""
    address_long = aggregate(
        split(address, r"\."),
        lit(0).cast("bigint"),
        lambda acc, octet: acc * 256 + octet.try_cast("smallint"),
    )
    return when(matches_fully(address, _IPV4_PATTERN), address_long)


def cidr_prefix_length(cidr: Column | str) -> Column:
    """Return the prefix length of a CIDR block, or null if the block is invalid."""
    return when(
        matches_fully(cidr, _CIDR_PATTERN),
        substring_index(cidr, "/", -1).try_cast("int"),
    )


def cidr_address_to_long(cidr: Column | str) -> Column:
    """Convert the address part of a CIDR block to a long."""
    return ipv4_to_long(substring_index(cidr, "/", 1))


def network_prefix(address_long: Column | str, prefix_length: Column | str) -> Column:
    """Return the first ``prefix_length`` bits, which all addresses in the CIDR block share."""
    return call_function(
        "shiftright", column(address_long), ADDRESS_BITS - column(prefix_length)
    )


def mask_address(address: Column | str) -> Column:
    """Zero the last octet of a dotted-quad address. Other values cannot be masked and are null."""
    masked = concat(substring_index(address, ".", 3), lit(".0"))
    return when(matches_fully(address, r"[0-9]{1,3}(?:\.[0-9]{1,3}){3}"), masked)
