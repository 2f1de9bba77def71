"""Find name variants and linked bookings that the trip jobs' exact-match passenger key treats as unrelated."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from legwork.functions.names import name_key
from legwork.functions.text import is_blank
from legwork.operators.components import connected_components, links_within_groups
from legwork.operators.joins import lookup_join
from legwork.operators.rows import with_columns_evaluated_once, union_by_name
from legwork.sources.tables import read_input

_TICKET_NUMBER = r"\A[0-9]{13}\z"


def find_name_variants(bookings: DataFrame) -> DataFrame:
    """Return names with multiple spellings in one booking, with the most frequent spelling as ``preferred_name``."""
    valid_bookings = bookings.where(
        F.col("pax_name").isNotNull() & ~is_blank("booking_ref")
    )
    name_counts = with_columns_evaluated_once(
        valid_bookings.groupBy("booking_ref", "pax_name").count(),
        name_key=name_key(F.col("pax_name")),
    )
    name_groups = (
        name_counts.where(F.col("name_key") != "")
        .groupBy("booking_ref", "name_key")
        .agg(
            F.sort_array(F.collect_list("pax_name")).alias("spellings"),
            F.sum("count").alias("source_rows"),
            F.min(F.struct(-F.col("count"), "pax_name")).pax_name.alias(
                "preferred_name"
            ),
        )
    )
    return name_groups.where(F.size("spellings") > 1)


def find_booking_components(bookings: DataFrame) -> DataFrame:
    """Assign each booking reference to its connected component, using shared ticket numbers as edges."""
    booking_tickets = bookings.where(~is_blank("booking_ref")).select(
        "booking_ref", "eticket_no"
    )
    valid_tickets = booking_tickets.where(F.col("eticket_no").rlike(_TICKET_NUMBER))
    components = connected_components(
        links_within_groups(valid_tickets, ["eticket_no"], "booking_ref")
    )

    components = components.withColumnsRenamed(
        {"node": "booking_ref", "component": "family_ref"}
    )
    component_sizes = components.groupBy("family_ref").agg(
        (F.count("*") + 1).alias("family_size")
    )
    # Each reference defaults to a singleton component unless it is a member or the root of a larger one.
    candidates = union_by_name(
        [
            booking_tickets.select(
                "booking_ref", F.lit(1).cast("bigint").alias("family_size")
            ),
            component_sizes.withColumnRenamed("family_ref", "booking_ref"),
            lookup_join(components, component_sizes, ["family_ref"]),
        ]
    )
    return candidates.groupBy("booking_ref").agg(
        F.coalesce(F.min("family_ref"), "booking_ref").alias("family_ref"),
        F.max("family_size").alias("family_size"),
    )


def passenger_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return name variants within a booking that the trip jobs treat as different passengers."""
    return find_name_variants(read_input(spark, data_dir, "bookings"))


def linked_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group booking references that are linked by rebookings."""
    return find_booking_components(read_input(spark, data_dir, "bookings"))
