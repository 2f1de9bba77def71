"""Resolve each traveller to a single identity across all sources.

A name alone does not identify anyone, so records are linked only on a name plus another attribute:

* the same ticket number, or the same booking reference and first travel day, and names that are
  equal or one typo apart;
* equal names and the same reference, selling client or home airport, unless both the name and the
  attribute (a group booking, a hub) are so common that a chance match is likely.

A traveller is a connected component of these links. Every rule groups records by a blocking key and
links each to its group's minimum node, which avoids generating all pairs within a group.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from legwork.functions.airports import known_airport
from legwork.functions.names import plain_name_words
from legwork.functions.text import digits_only, trim_upper
from legwork.functions.times import coerce_timestamp
from legwork.layout import AGENT_TICKET, BOOKING, Layout, conform_to_layout
from legwork.operators.components import connected_components, links_within_groups
from legwork.operators.groups import SkewAwareGroups
from legwork.operators.joins import lookup_join, bloom_lookup_join
from legwork.operators.legs import departure_type
from legwork.operators.rows import with_columns_evaluated_once, union_by_name
from legwork.sources.tables import read_input
from legwork.workspace import stage

_RECORD = ("source_table", "booking_ref", "pax_name", "ticket_number")

# Shorter words differ by one letter too often: JAN and JON may well travel together.
_MIN_LETTERS_FOR_TYPO = 5
# Link on a shared attribute only if the expected number of same-name chance matches is below this.
_MAX_CHANCE_MATCHES = 0.15
# Assume at least one person per this many tickets, so a name's estimated frequency grows with its records.
_TICKETS_PER_BEARER = 10


def extract_booking_records(bookings: DataFrame) -> DataFrame:
    """Extract traveller identity columns from rows in the booking layout."""
    return _select_identity_columns(
        bookings, BOOKING, "eticket_no", F.col("client_code")
    )


def extract_agent_records(tickets: DataFrame) -> DataFrame:
    """Extract traveller identity columns from rows in the agent layout, which has no client code."""
    return _select_identity_columns(
        tickets, AGENT_TICKET, "ticket_number", F.lit(None).cast("string")
    )


def resolve_identities(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per source and raw reference, name and ticket, with its ``traveller_id``.

    ``source_rows`` is the input row count and ``plain_name`` is the normalised name used for matching.
    A record with a blank or placeholder name inherits its ticket's identity, or null if it has no ticket.
    """
    records = stage(_deduplicate_records(sources))
    named_df = records.where(F.size("words") > 0).withColumn(
        "name", F.array_join("words", " ")
    )
    links = union_by_name(
        [
            _same_booking_links(named_df),
            _shared_attribute_links(named_df),
            _nameless_links(records),
        ]
    )
    components = connected_components(links)
    return bloom_lookup_join(records, components, ["node"], "left").select(
        *_RECORD,
        "source_rows",
        F.nullif(F.array_join("words", " "), F.lit("")).alias("plain_name"),
        F.hex(F.coalesce("component", "node")).alias("traveller_id"),
    )


def resolve_passenger_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve traveller identities across the bookings, booking archive and agent tickets."""
    sources = {
        table: extract_booking_records(read_input(spark, data_dir, table))
        for table in ("bookings", "booking_archive")
    }
    return resolve_identities(
        {
            **sources,
            "agent_tickets": extract_agent_records(
                read_input(spark, data_dir, "agent_tickets")
            ),
        }
    )


def _select_identity_columns(
    rows: DataFrame, layout: Layout, ticket: str, client: Column
) -> DataFrame:
    rows = conform_to_layout(rows, layout)
    return rows.select(
        F.col(layout.passenger[0]).alias("booking_ref"),
        "pax_name",
        F.col(ticket).alias("ticket_number"),
        client.alias("client_code"),
        F.col(layout.airports[0]).alias("home"),
        coerce_timestamp(F.col(layout.departures[0]), departure_type(rows, layout))
        .cast("date")
        .alias("first_day"),
    )


def _nullify_invalid_code(text: Column, pattern: str) -> Column:
    """Return ``text`` if it matches ``pattern`` and is not a repeated-character placeholder like 000000, else null."""
    return F.when(text.rlike(rf"\A(?!(.)\1*+\z){pattern}\z"), text)


def _deduplicate_records(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Deduplicate records, clean their matching attributes and assign exact matches the same ``node`` ID."""
    rows = union_by_name(
        df.withColumn("source_table", F.lit(table)) for table, df in sources.items()
    )
    records = rows.groupBy(*_RECORD).agg(
        F.count("*").alias("source_rows"),
        F.min(_nullify_invalid_code(trim_upper("client_code"), "[A-Z0-9]+")).alias(
            "client"
        ),
        F.min(known_airport("home")).alias("home"),
        F.min("first_day").alias("first_day"),
    )
    cleaned_df = with_columns_evaluated_once(
        records,
        words=plain_name_words(F.col("pax_name")),
        ticket=_nullify_invalid_code(digits_only("ticket_number"), "[0-9]{13}"),
        reference=_nullify_invalid_code(trim_upper("booking_ref"), "[A-Z0-9]{5,}"),
    )
    # Use MD5 because 64-bit hashes would collide among billions of travellers.
    node = F.unhex(
        F.md5(
            F.to_json(
                F.struct("words", F.coalesce("ticket", "reference", "client", "home"))
            )
        )
    )
    return cleaned_df.withColumn(
        "node", F.when((F.size("words") > 0) | F.col("ticket").isNotNull(), node)
    )


def _same_booking_links(named_df: DataFrame) -> DataFrame:
    """Link nodes on the same ticket or in the same travel party whose names are equal or one typo apart.

    Two words match if deleting at most one letter from each makes them equal (symmetric delete). Each
    deletion variant becomes a key, so all matches are found without pairwise name comparisons.
    A name has many variants, so they are generated only after records are partitioned by blocking key.
    """
    party_key = F.concat(
        "reference",
        F.lit(" "),
        F.coalesce(F.col("first_day").cast("string"), F.lit("")),
    )
    blocking_key = F.explode(F.array_compact(F.array("ticket", party_key))).alias(
        "place"
    )
    groups = _drop_singletons(
        SkewAwareGroups.of(named_df.select(blocking_key, "name", "node"), ["place"])
    )
    words, word = F.split("name", " "), F.col("word")
    tokens = groups.select("node", words.alias("words"), F.explode(words).alias("word"))
    candidates = _drop_singletons(
        tokens.select(
            "node", word, F.xxhash64(F.array_remove("words", word)).alias("rest")
        ),
        "rest",
    )
    # Deletion position 0 leaves the word unchanged.
    positions = F.sequence(
        F.lit(0),
        F.when(F.length(word) >= _MIN_LETTERS_FOR_TYPO, F.length(word)).otherwise(0),
    )
    variant = F.when(F.col("gap") == 0, word).otherwise(
        F.overlay(word, F.lit(""), "gap", 1)
    )
    deletions = candidates.select(
        "node", word, "rest", F.explode(positions).alias("gap")
    )
    match_keys = deletions.select("node", F.xxhash64("rest", variant).alias("key"))
    return links_within_groups(match_keys, ["key", "place"], "node")


def _drop_singletons(groups: SkewAwareGroups, *extra_keys: str) -> SkewAwareGroups:
    """Drop single-node groups (by key and ``extra_keys``), which produce no links. Hot keys are not filtered."""
    window = Window.partitionBy(*extra_keys, *groups.keys)
    flagged_df = groups.ordinary.withColumn(
        "alone", F.min("node").over(window) == F.max("node").over(window)
    )
    return replace(groups, ordinary=flagged_df.where(~F.col("alone")).drop("alone"))


def _shared_attribute_links(named_df: DataFrame) -> DataFrame:
    """Link same-name nodes that share a reference, client or home airport, unless a chance match is likely."""
    profiles = named_df.select("name", "node", "reference", "client", "home")
    total = max(named_df.count(), 1)
    enriched_df = stage(
        _with_name_frequency(_drop_singletons(SkewAwareGroups.of(profiles, ["name"])))
    )
    for column in ("home", "client", "reference"):
        # Exclude the current record from the frequency, since it always has the value.
        counts = (
            profiles.select(column)
            .dropna()
            .groupBy(column)
            .count()
            .where(F.col("count") > 1)
        )
        frequencies = stage(
            counts.select(
                column, ((F.col("count") - 1) / total).alias(f"{column}_share")
            )
        )
        enriched_df = lookup_join(enriched_df, frequencies, [column], "left")

    key_frequencies = [
        (F.col("reference"), F.col("reference_share")),
        (F.expr("client || '@'"), F.col("client_share")),
        (F.expr("'@' || home"), F.col("home_share")),
        (F.expr("client || '@' || home"), F.col("client_share") * F.col("home_share")),
    ]
    namesake_count = F.col("bearers") - 1
    match_keys = F.array(
        *[
            F.when(freq * namesake_count < _MAX_CHANCE_MATCHES, key)
            for key, freq in key_frequencies
        ]
    )
    groups = SkewAwareGroups.of(
        stage(
            enriched_df.select(
                "name", "node", F.array_compact(match_keys).alias("traits")
            )
        ),
        ["name"],
    )
    return links_within_groups(
        groups.select("node", F.explode("traits").alias("trait")),
        ["name", "trait"],
        "node",
    )


def _with_name_frequency(profiles: SkewAwareGroups) -> DataFrame:
    """Add ``bearers``, the estimated number of people per name, using windows or, for hot names, a broadcast join."""
    count_exprs = {
        "nodes": "node",
        "clients": "client",
        "homes": "home",
        "pairs": "client || '@' || home",
    }
    values = {name: F.expr(expr) for name, expr in count_exprs.items()}
    window = Window.partitionBy("name")
    # The maximum dense rank equals the distinct count.
    ranks = {
        name: F.when(
            value.isNotNull(),
            F.dense_rank().over(window.orderBy(value.asc_nulls_last())),
        )
        for name, value in values.items()
    }
    parts = [
        profiles.ordinary.withColumns(ranks).withColumns(
            {name: F.max(name).over(window) for name in values}
        )
    ]
    if profiles.hot is not None:
        distinct_counts = [
            F.count_distinct(value).alias(name) for name, value in values.items()
        ]
        parts.append(
            profiles.hot.join(
                F.broadcast(profiles.hot.groupBy("name").agg(*distinct_counts)), "name"
            )
        )
    estimated_people = F.greatest(
        "clients", "homes", "pairs", F.col("nodes") / _TICKETS_PER_BEARER
    )
    return union_by_name(parts).withColumn("bearers", estimated_people).drop(*values)


def _nameless_links(records: DataFrame) -> DataFrame:
    """Link a ticket's nameless node to only one named node, so that it can never merge two travellers."""
    is_nameless = F.size("words") == 0
    node = F.col("node")
    endpoints = [
        F.min(F.when(is_nameless, node)).alias("node"),
        F.min(F.when(~is_nameless, node)).alias("other"),
    ]
    return (
        records.where(F.col("ticket").isNotNull())
        .groupBy("ticket")
        .agg(*endpoints)
        .dropna()
        .drop("ticket")
    )
