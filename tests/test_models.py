"""Tests for the ML jobs, evaluated on held-out rows and on synthetic data with known ground truth."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from legwork.models import (
    forecast,
    gap_mixture,
    identities,
    journey_types,
    plausibility,
)
from legwork.operators import trips_sql as sql
from legwork.operators.trips import extract_deduped_legs
from legwork.plans.trips_sql import BOOKING_TRIPS_SQL
from legwork.rules import BOOKING_RULES
from legwork.session import session_settings
from legwork.sources.tables import read_input, create_local_df
from tests.support import (
    assert_same_rows,
    at,
    compute_exact_gaps,
    records,
    run_sql,
    count_shuffled_rows,
    collect_sorted_tuples,
    wide_row,
    create_wide_df,
)


def fit(spark, gap_hours) -> dict:
    (result,) = records(
        gap_mixture.fit_gap_mixture(
            create_local_df(spark, [(float(h),) for h in gap_hours], "gap_hours double")
        )
    )
    return result


def compute_component_densities(
    log_gaps: np.ndarray, weight, short_mean, short_sd, long_mean, long_sd
) -> np.ndarray:
    components = (weight, short_mean, short_sd), (1 - weight, long_mean, long_sd)
    return np.array(
        [
            w / sd * np.exp(-(((log_gaps - mean) / sd) ** 2) / 2)
            for w, mean, sd in components
        ]
    ) / math.sqrt(math.tau)


def compute_best_em_likelihood(log_gaps: np.ndarray) -> float:
    """Return the best mean log-likelihood from unbinned expectation maximisation (EM) with random restarts."""
    rng, best = np.random.default_rng(3), -math.inf
    for _ in range(12):
        parameters = (
            0.5,
            rng.choice(log_gaps),
            rng.choice([0.1, 1]),
            log_gaps.mean(),
            log_gaps.std() + 0.1,
        )
        for _ in range(150):
            posteriors = compute_component_densities(log_gaps, *parameters) + 1e-300
            best = max(best, np.log(posteriors.sum(axis=0)).mean())
            posteriors /= posteriors.sum(axis=0)
            means = [
                np.average(log_gaps, weights=posterior) for posterior in posteriors
            ]
            sds = [
                max(np.average((log_gaps - mean) ** 2, weights=posterior) ** 0.5, 0.1)
                for mean, posterior in zip(means, posteriors)
            ]
            parameters = posteriors[0].mean(), means[0], sds[0], means[1], sds[1]
    return best


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir"])
def test_gap_mixture_likelihood_matches_unbinned_em(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    log_gaps = np.log(
        [
            hours
            for hours in compute_exact_gaps(data_dir, "bookings")
            if 1 <= hours <= 8760
        ]
    )
    ((count, *parameters, threshold),) = collect_sorted_tuples(
        gap_mixture.learn_trip_gap(spark, data_dir)
    )
    assert count == len(log_gaps)
    assert (
        np.log(compute_component_densities(log_gaps, *parameters).sum(axis=0)).mean()
        > compute_best_em_likelihood(log_gaps) - 0.001
    )
    short_density, long_density = compute_component_densities(
        np.log(threshold), *parameters
    )
    assert (
        short_density == pytest.approx(long_density)
        and parameters[1] < math.log(threshold) < parameters[3]
    )


def test_gap_mixture_handles_empty_and_small_samples(spark):
    assert set(fit(spark, []).values()) == {0, None}
    assert set(fit(spark, [5, 5, 0.5, 9000]).values()) == {2, None}
    assert fit(spark, [5, 5.0001])["short_sd"] == 0.1
    assert list(fit(spark, [1, 100]).values()) == pytest.approx(
        [2, 0.5, 0, 0.1, math.log(100), 0.1, 10]
    )


def test_threshold_is_none_when_one_component_dominates():
    assert (
        gap_mixture.GaussianMixture(0.01, 2.0, 1.0, 2.1, 1.0).threshold_hours() is None
    )


def test_journey_type_model_beats_majority_baseline_on_held_out_rows(spark, sample_dir):
    rows = records(journey_types.predict_journey_type(spark, sample_dir))
    split_sql = f"SELECT src_row, arg_min(departure, slot) >= '2025-07-01' FROM ({sql.CLEAN_LEGS}) GROUP BY src_row"
    assert sorted(
        (row["src_row"], row["held_out"]) for row in rows
    ) == collect_sorted_tuples(run_sql(sample_dir, split_sql))

    labelled = [row for row in rows if row["declared"]]
    ((majority_class, _),) = Counter(
        row["declared"] for row in labelled if not row["held_out"]
    ).most_common(1)
    held_out = [row for row in labelled if row["held_out"]]
    num_errors = sum(row["predicted"] != row["declared"] for row in held_out)
    assert num_errors < sum(row["declared"] != majority_class for row in held_out) / 2


def test_held_out_labels_do_not_leak_into_predictions(spark, data_root):
    bookings = read_input(spark, str(data_root / "sf0.001"), "bookings")
    predictions = journey_types.predict_types(bookings)
    is_held_out = F.col("src_row").isin(
        [row.src_row for row in predictions.where("held_out").collect()]
    )
    relabelled = bookings.withColumn(
        "journey_type",
        F.when(is_held_out, "MultiStop").otherwise(F.col("journey_type")),
    )
    assert_same_rows(
        journey_types.predict_types(relabelled).drop("declared"),
        predictions.drop("declared"),
    )


@pytest.mark.parametrize(
    ("written", "declared"),
    [(" oneway ", "OneWay"), ("MULTISTOP", "MultiStop"), ("N/A", None)],
)
def test_journey_type_model_handles_zero_or_one_training_example(
    spark, written, declared
):
    example = wide_row(("QX1", "2024-01-01"), journey_type=written)
    rows = example, wide_row(("QX1", "2025-07-01")), wide_row(("QX1", "soon"))
    assert collect_sorted_tuples(
        journey_types.predict_types(create_wide_df(spark, *rows))
    ) == [
        (1, declared, False, declared),
        (2, None, True, declared),
    ]


def test_forecast_beats_seasonal_naive_baseline(spark, sample_dir):
    weekly_counts_sql = f"""
        SELECT origin, date_trunc('week', departure)::DATE, count(*) FROM ({sql.normalize_airports(sql.DEDUPED_LEGS)})
        WHERE origin IS NOT NULL GROUP BY ALL"""
    leg_counts = Counter(
        {
            (origin, week): count
            for origin, week, count in collect_sorted_tuples(
                run_sql(sample_dir, weekly_counts_sql)
            )
        }
    )
    weeks = [
        forecast.FIRST_WEEK + timedelta(weeks=offset) for offset in range(-130, 13)
    ]
    origins = sorted({origin for origin, week in leg_counts if week in weeks[:130]})

    rows = collect_sorted_tuples(
        forecast.forecast_airport_departures(spark, sample_dir)
    )
    actuals = [
        (origin, week, leg_counts[origin, week])
        for origin in origins
        for week in weeks[130:]
    ]
    assert [row[:3] for row in rows] == actuals
    error = sum((actual - predicted) ** 2 for _, _, actual, predicted in rows)
    naive_error = sum(
        (actual - leg_counts[origin, week - timedelta(weeks=52)]) ** 2
        for origin, week, actual in actuals
    )
    assert error < 0.7 * naive_error


def test_forecast_uses_only_training_window(spark, sample_dir):
    legs = extract_deduped_legs(
        read_input(spark, sample_dir, "bookings"), BOOKING_RULES
    )
    history = legs.where("departure >= '2023-01-02' AND departure < '2025-06-30'")
    assert_same_rows(
        *(
            forecast.forecast_departures(df).drop("actual_legs")
            for df in (legs, history)
        )
    )


def test_short_history_gives_flat_forecast(spark):
    legs = [
        ("AAA", at("2025-06-29 23:59") - timedelta(weeks=week))
        for week in range(4)
        for _ in range(3)
    ]
    legs.append(("???", at("2025-06-29")))
    forecasts = forecast.forecast_departures(
        create_local_df(spark, legs, "origin string, departure timestamp_ntz")
    )
    assert (
        collect_sorted_tuples(forecasts, "origin", "actual_legs", "forecast_legs")
        == [("AAA", 0, 3.0)] * 13
    )


@pytest.mark.usefixtures("both_paths")
def test_resolved_identities_match_ground_truth(spark):
    """Each inner list holds one traveller's synthetic records: (reference, name, ticket, client, home)."""
    travellers = [
        [
            ("REF001", "ZHUKOV/ALEXEI MR", "0010000000001", "00042", "RAR"),
            ("REF001", "ЖУКОВ/ALEXEI", None, None, None),
            ("AGT001", "Mr Alexei Zhukvo", "001-0000000001", None, None),
            ("REF001", None, "0010000000001", None, None),
            ("REF002", "zhükov, alexei", "0010000000002", "00042", "HUB"),
            ("REF003", "ZHUKOV/ALEXEI", "0010000000003", None, " rar"),
        ],
        [("REF001", "ZHUKOV/MARINA MRS", "0010000000004", "00042", "RAR")],
        [("REF004", "ZHUKOV/ALEXEI MR", "0010000000005", "00077", "FAR")],
        [("REF005", "DOE/JAN", "0000000000000", None, None)],
        [("REF005", "DOE/JON", "0000000000000", None, None)],
        [("N/A", "DOE/JON", "0000000000000", None, None)],
        *(
            [("GRP001", "TBA/TBA", f"002{number:010}", "00001", "HUB")]
            for number in range(30)
        ),
        *(
            [
                (
                    f"COM{number:03}",
                    "COMMON/NAME",
                    f"003{number:010}",
                    f"9{number}",
                    "HUB",
                )
            ]
            for number in range(30)
        ),
    ]
    rows = [record for traveller in travellers for record in traveller] + [
        (None, " ", "N/A", None, None)
    ] * 2
    schema = "booking_ref string, pax_name string, ticket_number string, client_code string, home string"
    df = create_local_df(spark, rows, schema).withColumn(
        "first_day", F.expr("DATE '2024-03-09'")
    )

    clusters = defaultdict(set)
    for row in records(identities.resolve_identities({"made_up": df})):
        clusters[row["traveller_id"]].add(
            (row["booking_ref"], row["pax_name"], row["ticket_number"])
        )
    assert clusters.pop(None) == {(None, " ", "N/A")}
    assert set(map(frozenset, clusters.values())) == {
        frozenset(record[:3] for record in group) for group in travellers
    }


def test_group_booking_does_not_merge_similar_names_across_days(spark):
    rows = [
        wide_row(("QX1", day), booking_ref="GRP001", pax_name=name)
        for day, name in [
            ("2024-03-01", "MILLER/SAM"),
            ("2024-03-01", "MILER/SAM"),
            ("2024-07-01", "MULLER/SAM"),
        ]
    ]
    resolved = identities.resolve_identities(
        {"made_up": identities.extract_booking_records(create_wide_df(spark, *rows))}
    )
    ids = dict(collect_sorted_tuples(resolved, "pax_name", "traveller_id"))
    assert ids["MILLER/SAM"] == ids["MILER/SAM"] != ids["MULLER/SAM"]


def test_identities_resolve_with_masked_ticket_numbers(spark, sample_dir):
    """Ticket numbers are masked in the input, then used as ground truth for agent-to-booking matches."""
    masked_ticket = F.translate("ticket_number", "0123456789-", "abcdefghij")
    sources = {
        "bookings": identities.extract_booking_records(
            read_input(spark, sample_dir, "bookings")
        ),
        "agents": identities.extract_agent_records(
            read_input(spark, sample_dir, "agent_tickets")
        ),
    }
    sources = {
        name: df.withColumn("ticket_number", masked_ticket)
        for name, df in sources.items()
    }
    resolved = identities.resolve_identities(sources)
    assert resolved.agg(F.sum("source_rows")).first()[0] == sum(
        df.count() for df in sources.values()
    )

    ticketed = resolved.where("plain_name IS NOT NULL AND length(ticket_number) = 13")
    ticket_stats = ticketed.groupBy("ticket_number").agg(
        F.count_distinct("source_table"), F.count_distinct("traveller_id")
    )
    is_matched = [
        num_travellers == 1
        for _, num_tables, num_travellers in ticket_stats.collect()
        if num_tables == 2
    ]
    assert len(is_matched) > 100 and np.mean(is_matched) > 0.95
    name_counts = resolved.groupBy("traveller_id").agg(
        F.count_distinct("plain_name").alias("names")
    )
    assert name_counts.where("names > 3").count() == 0


@pytest.mark.usefixtures("both_paths")
def test_injected_anomalies_rank_first_with_expected_reasons(spark):
    """Most synthetic trips follow a fixed timetable; a few have injected anomalies."""
    rng = random.Random(5)

    def make_trip(reference, year=2024, second=("QX2", "12:00", "BBB", "CCC")):
        day = f"{year}-03-{rng.randint(1, 28)}"
        flight, departure_time, *airports = second
        legs = (
            ("QX1", f"{day} 08:00", "AAA", "BBB"),
            None,
            (flight, f"{day} {departure_time}", *airports),
        )
        return wide_row(*legs, booking_ref=reference)

    normal_trips = [make_trip(f"A{n}") for n in range(150)]
    normal_trips += [
        make_trip("GRP001", second=("QX3", "13:00", "BBB", "DDD")) for _ in range(9)
    ]
    normal_trips += [
        make_trip(f"B{n}", second=("QX3", "13:00", "BBB", "DDD")) for n in range(150)
    ]
    normal_trips += [
        wide_row(("QX4", "2024-03-01 12:00", "EEE", "CCC"), booking_ref=f"C{n}")
        for n in range(50)
    ]
    anomalies = {
        "route_unusual_for_flight": {"second": ("QX2", "12:00", "BBB", "XXX")},
        "flight_unusual_for_route": {"second": ("QX999", "12:00", "BBB", "CCC")},
        "hour_unusual_for_flight": {"second": ("QX2", "15:00", "BBB", "CCC")},
        "airport_change": {"second": ("QX4", "12:00", "EEE", "CCC")},
        "unusual_year": {"year": 2071},
    }
    ranked = plausibility.rank_trips(
        create_wide_df(
            spark,
            *normal_trips,
            *(
                make_trip(reason, **overrides)
                for reason, overrides in anomalies.items()
            ),
        )
    )
    top = collect_sorted_tuples(
        ranked.where(F.col("review_rank") <= len(anomalies)), "booking_ref", "reason"
    )
    assert [reference for reference, _ in top] == sorted(anomalies)
    assert sum(reference == reason for reference, reason in top) >= len(anomalies) - 1
    assert ranked.where("score > 0").count() == len(anomalies)


def test_each_edge_case_trip_is_ranked_once(spark, awkward_dir):
    ranks, scores = zip(
        *collect_sorted_tuples(
            plausibility.score_implausible_trips(spark, awkward_dir),
            "review_rank",
            "score",
        )
    )
    assert ranks == tuple(range(1, len(run_sql(awkward_dir, BOOKING_TRIPS_SQL)) + 1))
    assert (
        list(scores) == sorted(scores, reverse=True)
        and math.isfinite(scores[0])
        and scores[-1] == 0
    )


def test_journey_type_forecast_and_identity_models_handle_edge_cases(
    spark, awkward_dir
):
    assert all(
        row.predicted
        for row in journey_types.predict_journey_type(spark, awkward_dir).collect()
    )
    forecasts = forecast.forecast_airport_departures(spark, awkward_dir).collect()
    assert all(0 <= row.forecast_legs < math.inf for row in forecasts)
    resolved = identities.resolve_passenger_identities(spark, awkward_dir).collect()
    assert all(row.traveller_id for row in resolved if row.plain_name)


def test_travellers_with_same_name_are_not_merged(spark):
    passengers = spark.range(100_000).selectExpr(
        "'R' || (100000 + id) AS booking_ref",
        "'COMMON/NAME' AS pax_name",
        "string(1230000000000 + id) AS ticket_number",
        "'C' || pmod(xxhash64(id, 1), 1500) AS client_code",
        "char(65 + pmod(xxhash64(id, 2), 22)) || char(65 + pmod(xxhash64(id, 3), 10)) || 'X' AS home",
        "DATE '2024-03-09' AS first_day",
    )
    assert (
        identities.resolve_identities({"made_up": passengers})
        .select("traveller_id")
        .distinct()
        .count()
        >= 99_000
    )


def test_fuzzy_matching_does_not_shuffle_records_per_name_character(spark, monkeypatch):
    """Each synthetic pair of records shares a booking reference and has names that differ by a typo."""
    passengers = spark.range(1000).selectExpr(
        "'R' || (100000 + id div 2) AS booking_ref",
        "if(id % 2 = 0, 'WOLFESCHLEGEL', 'WOLFESCHLEGL') || '/MAXIMILIANE' AS pax_name",
        "string(1230000000000 + id) AS ticket_number",
        "'C1' AS client_code",
        "'HUB' AS home",
        "DATE '2024-03-09' AS first_day",
    )
    original_connected_components = identities.connected_components
    shuffle_counts = []

    def spy_connected_components(edges):
        shuffle_counts.append(count_shuffled_rows(edges, "place"))
        return original_connected_components(edges)

    monkeypatch.setattr(identities, "connected_components", spy_connected_components)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        resolved = collect_sorted_tuples(
            identities.resolve_identities({"made_up": passengers}),
            "booking_ref",
            "traveller_id",
        )
    assert (
        len(resolved),
        len(set(resolved)),
        len({traveller for _, traveller in resolved}),
    ) == (1000, 500, 500)
    assert 0 < sum(shuffle_counts) <= 2 * 1000


def test_score_ties_are_broken_by_total_surprise(spark, awkward_dir):
    ranked = plausibility.rank_trips(
        read_input(spark, awkward_dir, "bookings"), min_surprise=1000
    )
    _, scores, totals = zip(
        *collect_sorted_tuples(ranked, "review_rank", "score", "total_surprise")
    )
    assert (
        set(scores) == {0}
        and len(set(totals)) > 100
        and list(totals) == sorted(totals, reverse=True)
    )
