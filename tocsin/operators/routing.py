"""Alert routing: resolve the recipients of each alert."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tocsin.functions.text import strip

# Fallback entry in the owner catalogue for services that have no entry of their own.
DEFAULT_SERVICE = "default"

# Addresses that receive every alert, unless overridden by the caller.
DEFAULT_ON_CALL = "oncall@ops.example, duty@ops.example"


def _parse_addresses(*address_lists: Column | str) -> Column:
    """Parse comma-separated strings, or arrays of them, into a sorted array of distinct addresses."""
    addresses = F.transform(F.split(F.concat_ws(",", *address_lists), ","), strip)
    return F.sort_array(F.array_distinct(F.array_remove(addresses, "")))


def with_recipients(
    alerts: DataFrame, owners: DataFrame, on_call: str = DEFAULT_ON_CALL
) -> DataFrame:
    """Add the service's owners and the on-call addresses as the array ``recipient_list`` and the string ``recipients``.

    A service with an empty owner list has opted out, and doesn't fall back to the default owners.
    """
    routes = owners.select(
        "service", _parse_addresses("owners", F.lit(on_call)).alias("route")
    )
    default_route = (
        routes.filter(F.col("service") == DEFAULT_SERVICE).select("route").scalar()
    )
    routed = alerts.join(routes, "service", "left").select(
        *alerts.columns,
        F.coalesce("route", default_route, _parse_addresses(F.lit(on_call))).alias(
            "recipient_list"
        ),
    )
    return routed.withColumn("recipients", F.concat_ws(", ", "recipient_list"))
