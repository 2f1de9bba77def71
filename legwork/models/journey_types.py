"""Predict the journey type from a row's legs to impute missing values."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from legwork.functions.airports import known_airport
from legwork.functions.text import trim_upper
from legwork.layout import BOOKING, ROW_ID, conform_to_layout
from legwork.operators.legs import is_usable, leg_array
from legwork.operators.rows import with_columns_evaluated_once
from legwork.rules import BOOKING_RULES
from legwork.sources.tables import read_input
from legwork.workspace import stage

JOURNEY_TYPES = ("OneWay", "Return", "MultiStop")
HELD_OUT_FROM = date(2025, 7, 1)

_FEATURES = ("legs", "dropped_legs", "stays", "long_stays", "ends_at_start", "revisits")
_TREE_DEPTH = 8
_MIN_ROWS_PER_LEAF = 5


def extract_journey_features(bookings: DataFrame) -> DataFrame:
    """Return the ``declared`` type, ``start`` time and itinerary features of each row with a usable leg."""
    df = conform_to_layout(bookings, BOOKING)
    legs = F.col("all_legs")
    times = F.col("times")
    stops = F.col("stops")
    df = with_columns_evaluated_once(df, all_legs=leg_array(df, BOOKING_RULES))
    df = with_columns_evaluated_once(
        df,
        times=F.filter(legs, lambda leg: is_usable(BOOKING_RULES, leg)).departure,
        stops=F.transform(
            F.array_prepend(legs.destination, F.get(legs, 0).origin), known_airport
        ),
    )

    def count_gaps_over(hours: int) -> Column:
        return F.size(
            F.filter(
                times,
                lambda time, index: time - F.get(times, index - 1)
                > timedelta(hours=hours),
            )
        )

    known_stops = F.array_compact(stops)
    declared_type = F.coalesce(
        *[
            F.when(trim_upper("journey_type") == name.upper(), name)
            for name in JOURNEY_TYPES
        ]
    )
    return df.where(F.size(times) > 0).select(
        ROW_ID,
        declared_type.alias("declared"),
        times[0].alias("start"),
        F.size(legs).alias("legs"),
        (F.size(legs) - F.size(times)).alias("dropped_legs"),
        count_gaps_over(36).alias("stays"),
        count_gaps_over(72).alias("long_stays"),
        F.coalesce(
            (stops[0] == F.element_at(stops, -1)).cast("double"), F.lit(0.5)
        ).alias("ends_at_start"),
        (F.size(known_stops) - F.size(F.array_distinct(known_stops))).alias("revisits"),
    )


def predict_types(
    bookings: DataFrame, holdout_start: date = HELD_OUT_FROM
) -> DataFrame:
    """Return the ``predicted`` type of each row with a usable leg, training on rows starting before ``holdout_start``.

    The features have low cardinality, so the decision tree is fitted to their distinct combinations,
    weighted by row count.
    """
    journeys = extract_journey_features(bookings)
    journeys = stage(
        journeys.withColumn(
            "held_out", F.col("start").cast("date") >= holdout_start
        ).drop("start")
    )
    types = F.lit(list(JOURNEY_TYPES))
    label = (F.array_position(types, F.col("declared")) - 1).alias("label")
    train_df = journeys.where(F.col("declared").isNotNull() & ~F.col("held_out"))
    weighted_df = stage(train_df.groupBy(label, *_FEATURES).count())

    output_cols = [ROW_ID, "declared", "held_out"]
    train_count = weighted_df.agg(F.sum("count")).first()[0]
    if not train_count:
        return journeys.select(
            *output_cols, F.lit(None).cast("string").alias("predicted")
        )
    assembler = VectorAssembler(inputCols=list(_FEATURES), outputCol="features")
    tree = DecisionTreeClassifier(
        weightCol="count",
        maxDepth=_TREE_DEPTH,
        minWeightFractionPerNode=min(_MIN_ROWS_PER_LEAF / train_count, 0.01),
        rawPredictionCol="",
        probabilityCol="",
        seed=0,
    )
    predictions = tree.fit(assembler.transform(weighted_df)).transform(
        assembler.transform(journeys)
    )
    return predictions.select(
        *output_cols, types[F.col("prediction").cast("int")].alias("predicted")
    )


def predict_journey_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ``bookings`` row's declared and predicted journey type; rows from July 2025 on are held out."""
    return predict_types(read_input(spark, data_dir, "bookings"))
