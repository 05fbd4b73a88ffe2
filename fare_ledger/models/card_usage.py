"""Card usage segmentation and anomaly detection."""

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_distinct,
    desc,
    expr,
    greatest,
    hour,
    lit,
    ln,
    median,
    percentile,
    sqrt,
    when,
)

from fare_ledger.functions.times import format_timestamp
from fare_ledger.models.banded import aggregate_example_weights
from fare_ledger.operators.joins import lookup_join
from fare_ledger.operators.rides import get_active_rides
from fare_ledger.workspace import materialize

# Maps each share column to the SQL condition for the rides it counts.
USAGE_SHARE_CONDITIONS = {
    "weekend_share": "weekday(date(date_of)) >= 5",
    "midday_share": "hour(date_of) BETWEEN 10 AND 15",
    "evening_share": "hour(date_of) >= 19",
}

_CARD_WEEK_KEYS = ["card_num", "week_start"]

# Number of ten-minute slots per week, assuming sixteen hours of service a day.
_SERVICE_SLOTS = 7 * 16 * 6


def cluster_cards_by_usage(
    ledger: DataFrame, num_segments: int = 4, min_rides: int = 5, seed: int = 0
) -> DataFrame:
    """Return the usage shares and k-means ``segment`` of each card with at least ``min_rides``.

    The shares are defined by :data:`USAGE_SHARE_CONDITIONS`. Centroids are fitted on the exact
    shares of all cards, with identical feature vectors collapsed into one weighted point.
    """
    cards = materialize(
        get_active_rides(ledger)
        .filter("card_num IS NOT NULL")
        .groupBy("card_num")
        .agg(
            F.count("*").alias("rides"),
            *(
                expr(f"count_if({condition}) / count(*) AS {name}")
                for name, condition in USAGE_SHARE_CONDITIONS.items()
            ),
        )
        .filter(col("rides") >= min_rides)
    )
    weighted_points = aggregate_example_weights(cards, *USAGE_SHARE_CONDITIONS)
    if weighted_points.isEmpty():
        return cards.withColumn("segment", lit(0))
    feature_vector = array_to_vector(array(*USAGE_SHARE_CONDITIONS))
    k_means = KMeans(
        k=num_segments, weightCol="weight", predictionCol="segment", tol=1e-3, seed=seed
    )
    model = k_means.fit(weighted_points.withColumn("features", feature_vector))
    return model.transform(cards.withColumn("features", feature_vector)).drop(
        "features"
    )


def score_card_misuse(
    rides: DataFrame, threshold: float = 6.0, pooled_cards: Sequence[str] = ()
) -> DataFrame:
    """Score each card and calendar week, returning draft deactivation requests, highest first.

    ``score`` is the sum of five signals, each roughly in standard deviations above expectation:

    - ``above_peers``: more rides than other cards took that week, by median and quartiles;
    - ``above_own_habit``: more rides than in the card's own median week;
    - ``crowding``: more rides in the same ten-minute slot than expected by chance for that ride
      count, as when a card is passed around;
    - ``odd_hours`` and ``odd_carriers``: hours and carriers that are unlikely given the card's
      other weeks, as when it is lent or sold.

    ``pooled_cards`` are meant to be shared, so they are compared only with their own baseline.
    Weeks that reach ``threshold`` are flagged as ``proposed``. ``date_from`` and ``date_to`` use
    the timestamp format of a deactivation request.
    """
    slot = expr(
        "unix_date(date(date_of)) * 144 + hour(date_of) * 6 + minute(date_of) div 10"
    )
    rides = materialize(
        rides.select("id", "card_num", "date_of", "credit_wallet_no")
        .distinct()
        .withColumn("week_start", expr("trunc(date(date_of), 'week')"))
    )
    weekly_stats = materialize(
        rides.groupBy(*_CARD_WEEK_KEYS)
        .agg(F.count("*").alias("rides"), count_distinct(slot).alias("slots"))
        .join(
            _compute_excess_surprisal(rides, hour("date_of"), "odd_hours"),
            _CARD_WEEK_KEYS,
        )
        .join(
            _compute_excess_surprisal(rides, col("credit_wallet_no"), "odd_carriers"),
            _CARD_WEEK_KEYS,
        )
    )
    peer_stats = weekly_stats.groupBy("week_start").agg(
        percentile("rides", [0.25, 0.5, 0.75]).alias("quartiles")
    )
    ride_count = col("rides")
    quartiles = col("quartiles")
    peer_spread = greatest(
        _anscombe_residual(quartiles[2], quartiles[0]) / 1.349, lit(1.0)
    )
    card_median = median("rides").over(Window.partitionBy("card_num"))
    expected_collisions = ride_count - _SERVICE_SLOTS * (
        1 - F.pow(1 - 1 / _SERVICE_SLOTS, ride_count)
    )
    is_personal = ~col("card_num").isin(*pooled_cards)
    signals = {
        "above_peers": when(
            is_personal, _anscombe_residual(ride_count, quartiles[1]) / peer_spread
        ),
        "above_own_habit": _anscombe_residual(ride_count, card_median),
        "crowding": when(
            is_personal,
            _anscombe_residual(ride_count - col("slots"), expected_collisions),
        ),
        "odd_hours": when(is_personal, col("odd_hours")),
        "odd_carriers": when(is_personal, col("odd_carriers")),
    }
    start = col("week_start").cast("timestamp_ntz")
    end = start + expr("INTERVAL '6 23:59:59' DAY TO SECOND")
    return (
        lookup_join(weekly_stats, peer_stats, ["week_start"])
        .withColumns(
            {name: greatest(signal, lit(0.0)) for name, signal in signals.items()}
        )
        .withColumn("score", expr(" + ".join(signals)))
        .select(
            "card_num",
            "week_start",
            "rides",
            *signals,
            "score",
            (col("score") >= threshold).alias("proposed"),
            format_timestamp(start).alias("date_from"),
            format_timestamp(end).alias("date_to"),
        )
        .orderBy(desc("score"), "card_num", "week_start")
    )


def _compute_excess_surprisal(
    rides: DataFrame, feature: Column, output_col: str
) -> DataFrame:
    """Score how far a feature's mean surprisal per card and week exceeds the card's median.

    A value's probability is its frequency in the card's other weeks, with additive smoothing of
    0.5 rides for each of 24 categories.
    """

    def count_rides_by(*columns: str) -> Column:
        return F.sum("count").over(Window.partitionBy("card_num", *columns))

    rides_in_other_weeks = count_rides_by() - count_rides_by("week_start")
    probability = (count_rides_by("trait") - col("count") + 0.5) / (
        rides_in_other_weeks + 12
    )
    excess = col("surprise") - median("surprise").over(Window.partitionBy("card_num"))
    return (
        rides.groupBy(*_CARD_WEEK_KEYS, feature.alias("trait"))
        .count()
        .withColumn("surprise", -ln(probability))
        .groupBy(*_CARD_WEEK_KEYS)
        .agg(
            expr("sum(count * surprise) / sum(count) AS surprise"),
            expr("sum(count) AS n"),
        )
        .select(*_CARD_WEEK_KEYS, (excess * sqrt("n")).alias(output_col))
    )


def _anscombe_residual(count: Column, expected: Column) -> Column:
    """Return a Poisson count's excess over ``expected`` in standard deviations (Anscombe, 1948)."""
    return 2 * (sqrt(count + 3 / 8) - sqrt(expected + 3 / 8))
