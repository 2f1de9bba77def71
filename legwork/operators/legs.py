"""From wide rows to one row per flight leg. Nothing here shuffles, and all of it runs on streams."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from legwork.functions.airports import known_airport
from legwork.functions.text import is_blank
from legwork.functions.times import coerce_timestamp, nullify_outside_years
from legwork.layout import Layout, conform_to_layout
from legwork.operators.rows import with_columns_evaluated_once
from legwork.rules import TripRules


def departure_type(rows: DataFrame, layout: Layout) -> str:
    """The type that all departure columns of conformed ``rows`` have."""
    return dict(rows.dtypes)[layout.departures[0]]


def slot_array(layout: Layout) -> Column:
    """A row's slots as an array of ``slot``, ``flight``, ``departure``, ``origin``, ``destination``, unchanged."""
    cells = enumerate(
        zip(layout.flights, layout.departures, layout.airports, layout.airports[1:]),
        start=1,
    )
    template = "named_struct('slot', {}, 'flight', `{}`, 'departure', `{}`, 'origin', `{}`, 'destination', `{}`)"
    return F.array(
        *[F.expr(template.format(slot, *columns)) for slot, columns in cells]
    )


def leg_array(rows: DataFrame, rules: TripRules) -> Column:
    """A conformed row's legs, cleaned as by :func:`read_legs`, as an array for work that stays within the row."""
    data_type = departure_type(rows, rules.source)

    def cleaned(leg: Column) -> Column:
        time = coerce_timestamp(leg.departure, data_type, rules.read_time)
        return leg.withField("flight", rules.clean_flight(leg.flight)).withField(
            "departure", time
        )

    legs = F.transform(
        F.filter(slot_array(rules.source), lambda slot: ~is_blank(slot.flight)), cleaned
    )
    return F.transform(
        legs,
        lambda leg: leg.withField(
            "departure", nullify_outside_years(leg.departure, rules.years)
        ),
    )


def value_at_slot(columns: Sequence[str], slot: str) -> Column:
    """The one of ``columns`` whose number, from 1, is in the column ``slot``."""
    cases = " ".join(
        f"WHEN {number} THEN `{name}`" for number, name in enumerate(columns, start=1)
    )
    return F.expr(f"CASE {slot} {cases} END")


def unpivot_slots(rows: DataFrame, layout: Layout) -> DataFrame:
    """One row per slot, used or not: ``slot``, ``raw_flight``, ``raw_departure``, ``origin``, ``destination``.

    Columns outside the slots are copied. Only the flights are exploded and the other cells picked
    by slot number, so that a job which ignores the airports does not read them.
    """
    cells = {
        "raw_departure": layout.departures,
        "origin": layout.airports[:-1],
        "destination": layout.airports[1:],
    }
    return (
        conform_to_layout(rows, layout)
        .select("*", F.posexplode(F.array(*layout.flights)).alias("slot", "raw_flight"))
        .withColumn("slot", F.col("slot") + 1)
        .withColumns(
            {name: value_at_slot(columns, "slot") for name, columns in cells.items()}
        )
        .drop(*layout.slot_columns)
    )


def unpivot_legs(rows: DataFrame, layout: Layout) -> DataFrame:
    """The slots whose flight is not blank, values unchanged."""
    return unpivot_slots(rows, layout).where(~is_blank("raw_flight"))


def read_legs(rows: DataFrame, rules: TripRules) -> DataFrame:
    """All legs with their raw values, their clean ``flight`` and their ``departure`` (null if unusable)."""
    legs = unpivot_legs(rows, rules.source)
    time = coerce_timestamp(
        F.col("raw_departure"), dict(legs.dtypes)["raw_departure"], rules.read_time
    )
    legs = with_columns_evaluated_once(
        legs, flight=rules.clean_flight(F.col("raw_flight")), departure=time
    )
    return legs.withColumn(
        "departure", nullify_outside_years(F.col("departure"), rules.years)
    )


def is_usable(rules: TripRules, leg: Column | None = None) -> Column:
    """Whether a row of :func:`read_legs`, or the entry ``leg`` of :func:`leg_array`, has a time and a real flight."""
    flight, departure = (
        F.col(name) if leg is None else leg[name] for name in ("flight", "departure")
    )
    return departure.isNotNull() & (flight != "") & ~rules.drops_flight(flight)


def clean_legs(rows: DataFrame, rules: TripRules) -> DataFrame:
    """The usable legs with clean ``flight`` and ``departure``; repeats stay."""
    return (
        read_legs(rows, rules)
        .where(is_usable(rules))
        .drop("raw_flight", "raw_departure")
    )


def with_known_airports(legs: DataFrame) -> DataFrame:
    """Legs with ``origin`` and ``destination`` as clean codes, null where unknown."""
    raw = legs.withColumnsRenamed({"origin": "_origin", "destination": "_destination"})
    known = with_columns_evaluated_once(
        raw, origin=known_airport("_origin"), destination=known_airport("_destination")
    )
    return known.drop("_origin", "_destination")


def filter_known_routes(legs: DataFrame) -> DataFrame:
    """The legs between two known, different airports, with clean codes."""
    return with_known_airports(legs).where(F.col("origin") != F.col("destination"))
