"""Recurring queries served by the vendor-partitioned dataset."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc_nulls_last, desc, lit

from farelake.operators.reports import stack_reports
from farelake.operators.schema import union_all
from farelake.sources.workspace import materialize
from farelake.trips.columns import (
    LARGEST_VENDOR,
    REPORTS,
    rename_to_trip_count,
    fare_total,
    filter_by_vendor,
    trip_count,
)
from farelake.trips.vendors import with_key_label, with_vendor_name

HOT_VENDORS = 10


def run_vendor_queries(
    trips_by_vendor: DataFrame, vendors: DataFrame, scan_vendor_id: int = 1
) -> DataFrame:
    """Return ``name``, ``trip_count`` and ``value`` for each ``request`` and ``item`` that has trips.

    For ``vendor_scan`` (one vendor), ``vendor_join`` (vendors in the lookup, with names) and ``label_join``
    (labelled vendors), the item is a vendor ID and the value is its fare total. ``hot_key`` counts trips for the
    most frequent vendors. In the two reports on the largest vendor, the item is a payment type or rate code.

    The scan and the reports each read a single vendor partition. The joins and the hot key profile share one pass
    that pre-aggregates fares by vendor, so individual trips are never joined or shuffled.
    """

    def aggregate_by_vendor(trips: DataFrame) -> DataFrame:
        return trips.groupBy("vendorid").agg(trip_count(), fare_total())

    def format_result(
        query_name: str, df: DataFrame, name_column: Column | str = lit(None)
    ) -> DataFrame:
        return df.select(
            lit(query_name), "vendorid", name_column, "trip_count", "fare_total"
        )

    vendor_totals = materialize(aggregate_by_vendor(trips_by_vendor))
    top_vendors = vendor_totals.orderBy(
        desc("trip_count"), asc_nulls_last("vendorid")
    ).limit(HOT_VENDORS)
    reports = rename_to_trip_count(
        stack_reports(filter_by_vendor(trips_by_vendor, LARGEST_VENDOR), REPORTS)
    )
    results = [
        format_result(
            "vendor_scan",
            aggregate_by_vendor(filter_by_vendor(trips_by_vendor, scan_vendor_id)),
        ),
        format_result(
            "vendor_join", with_vendor_name(vendor_totals, vendors), "vendorname"
        ),
        format_result("label_join", with_key_label(vendor_totals), "vendor_name"),
        format_result("hot_key", top_vendors.withColumn("fare_total", lit(None))),
        reports.select("report", "code", lit(None), "trip_count", "value"),
    ]
    return union_all(
        df.toDF("request", "item", "name", "trip_count", "value") for df in results
    )
