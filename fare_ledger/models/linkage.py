"""Link unmatched operations to their ledger rows when the id, the time and the card may be wrong.

There are no manually labelled links, so matched operations serve as ground truth. The model is
trained on a sample of these, with their keys corrupted in every combination, to learn how reliable
each agreement pattern is.

Ledger rows that agree with an operation in exactly the same way form a *class*, which is counted by
:mod:`~fare_ledger.models.agreement` and scored once. Every candidate belongs to a class, regardless
of time distance.
"""

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    greatest,
    lit,
    monotonically_increasing_id,
    struct,
    xxhash64,
    zeroifnull,
)

from fare_ledger.functions.wallets import card_side_wallet, counterparty_wallet
from fare_ledger.models import agreement
from fare_ledger.models.banded import (
    cross_features,
    fit_logistic_regression,
    positive_probability,
)
from fare_ledger.operators.joins import lookup_join, prefilter_by_keys
from fare_ledger.operators.matching import MATCH_KEYS, to_keyed_ledger
from fare_ledger.operators.records import RECORD_KEY
from fare_ledger.workspace import materialize

FEATURES = [
    "keys_agreeing",
    "by_time",
    "by_amount",
    "by_id",
    "by_card",
    "by_rival_operations",
]

_COMPARISON_COLUMNS = [
    *MATCH_KEYS,
    "credit_value",
    "tran_type",
    "wallet",
    "counterparty",
]
_HAS_KEYS = " AND ".join(f"{key} IS NOT NULL" for key in MATCH_KEYS)


def link_unmatched(
    keyed_operations: DataFrame,
    ledger: DataFrame,
    model_path: str,
    threshold: float = 0.5,
    labelled_operations: int = 10_000,
) -> DataFrame:
    """Return each unmatched operation with its most likely ledger row, if any.

    ``probability`` is normalized over all candidates, so it is below 0.5 when two are tied, and
    ``linked`` flags a single best candidate that reaches ``threshold``. ``differs_in`` lists the
    mismatched keys. The model is fitted on at most ``labelled_operations`` matched operations.
    ``candidates`` counts the rows in the best class; if it exceeds 1, the ledger columns are null.
    """
    ledger_rows = _add_wallet_and_counterparty(to_keyed_ledger(ledger)).select(
        *_COMPARISON_COLUMNS
    )
    operations = materialize(
        _add_wallet_and_counterparty(keyed_operations).select(
            *RECORD_KEY, "doc_no", *_COMPARISON_COLUMNS
        )
    )
    non_one_to_one_keys = materialize(
        _find_non_one_to_one_keys(operations, ledger_rows)
    )
    matched, unmatched = _split_by_match_status(operations, non_one_to_one_keys)
    training_sample = materialize(
        matched.orderBy(xxhash64(*RECORD_KEY)).limit(labelled_operations)
    )
    unmatched = materialize(unmatched)
    ledger_rows = _add_match_counts(ledger_rows, non_one_to_one_keys, training_sample)
    ledger_rows = materialize(
        ledger_rows.withColumn("mark", monotonically_increasing_id())
    )
    probes = _corrupt_keys(training_sample).unionByName(
        unmatched, allowMissingColumns=True
    )
    probes = materialize(probes.withColumn("probe", monotonically_increasing_id()))
    probe_attributes = probes.select(
        "probe", *RECORD_KEY, *MATCH_KEYS, "credit_value", "matched"
    )
    classes = lookup_join(
        agreement.count_candidates_by_class(probes, ledger_rows),
        probe_attributes,
        ["probe"],
    )
    classes = _with_features(materialize(classes))
    model = fit_logistic_regression(
        classes.filter("matched"), FEATURES, penalty=1e-6, path=model_path
    )
    best_links = _select_best_links(model, classes.filter("NOT matched"), ledger_rows)
    return lookup_join(
        unmatched.select(*RECORD_KEY, "doc_no"), best_links, RECORD_KEY
    ).withColumns(
        {
            "probability": zeroifnull("probability"),
            "candidates": zeroifnull("candidates"),
            "linked": col("candidates").eqNullSafe(1)
            & (col("probability") >= threshold),
        }
    )


def _add_wallet_and_counterparty(df: DataFrame) -> DataFrame:
    """Add both wallet columns, and cast ``base_id`` to bigint so equal ids have equal hashes."""
    wallet_columns = {
        "wallet": card_side_wallet(),
        "counterparty": counterparty_wallet(),
    }
    return df.withColumns(wallet_columns | {"base_id": col("base_id").cast("bigint")})


def _find_non_one_to_one_keys(
    operations: DataFrame, ledger_rows: DataFrame
) -> DataFrame:
    """Return keys without exactly one ledger row (``bookings``) and one operation (``matches``).

    Only records with these keys need a join. For all others, only the key columns are shuffled.
    """
    operation_keys = operations.dropna(subset=MATCH_KEYS).selectExpr(
        *MATCH_KEYS, "false AS is_row"
    )
    return (
        operation_keys.union(ledger_rows.selectExpr(*MATCH_KEYS, "true AS is_row"))
        .groupBy(*MATCH_KEYS)
        .agg(
            expr("count_if(is_row) AS bookings"),
            expr("count_if(NOT is_row) AS matches"),
        )
        .filter("bookings != 1 OR matches != 1")
    )


def _split_by_match_status(
    operations: DataFrame, non_one_to_one_keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    unmatched_keys = non_one_to_one_keys.filter("bookings = 0")
    fully_keyed = operations.filter(_HAS_KEYS)
    possibly_unmatched, known_matched = (
        prefilter_by_keys(fully_keyed, unmatched_keys, MATCH_KEYS, how)
        for how in ("semi", "anti")
    )
    matched = known_matched.union(
        lookup_join(possibly_unmatched, unmatched_keys, MATCH_KEYS, "anti")
    )
    unmatched = operations.filter(f"NOT ({_HAS_KEYS})")
    unmatched = unmatched.union(
        lookup_join(possibly_unmatched, unmatched_keys, MATCH_KEYS, "semi")
    )
    return matched.withColumn("matched", lit(True)), unmatched.withColumn(
        "matched", lit(False)
    )


def _add_match_counts(
    ledger_rows: DataFrame, non_one_to_one_keys: DataFrame, training_sample: DataFrame
) -> DataFrame:
    """Deduplicate ledger rows and add their number of matching operations as ``matches``.

    ``spoiled_matches`` counts the matching operations that are in the training sample.
    """
    ledger_keys = non_one_to_one_keys.filter("bookings > 0").select(
        *MATCH_KEYS, "matches"
    )
    lookup_keys = ledger_keys.unionByName(
        training_sample.selectExpr(*MATCH_KEYS, "1 AS spoiled"), True
    )
    match_counts = lookup_keys.groupBy(*MATCH_KEYS).agg(
        F.max("matches").alias("matches"), count("spoiled").alias("spoiled_matches")
    )
    rows_to_join, passthrough_rows = (
        prefilter_by_keys(ledger_rows, lookup_keys, MATCH_KEYS, how)
        for how in ("semi", "anti")
    )
    return (
        lookup_join(rows_to_join.distinct(), match_counts, MATCH_KEYS)
        .unionByName(passthrough_rows, allowMissingColumns=True)
        .withColumn("matches", expr(f"coalesce(matches, bigint({_HAS_KEYS}))"))
        .fillna(0, "spoiled_matches")
    )


def _corrupt_keys(matched: DataFrame) -> DataFrame:
    """Save each operation's original keys as ``truth``, then corrupt one, two or all three."""

    def random_int_sql(salt: str, upper_bound: int) -> str:
        return f"int(pmod(xxhash64('{salt}', file_name, position), {upper_bound}))"

    def random_offset_sql(salt: str, max_digits: int) -> str:
        magnitude = (
            f"bigint(pow(10, {random_int_sql(f'{salt} size', 100 * max_digits)} / 100))"
        )
        return f"({magnitude} * (2 * {random_int_sql(f'{salt} sign', 2)} - 1))"

    def maybe_corrupt(key: str, column: str, corrupted_value: str) -> Column:
        return expr(f"""
            CASE WHEN getbit({random_int_sql("keys", 7)} + 1, {MATCH_KEYS.index(key)}) = 0 THEN {column}
                 WHEN {random_int_sql(column, 6)} > 0 THEN {corrupted_value} END
        """)

    digit_position = f"greatest(length(card_num) - {random_int_sql('digit', 9)}, 1)"
    misread_digit = (
        f"translate(substr(card_num, {digit_position}, 1), '0123456789', '8798165130')"
    )
    corrupted_card = f"""
        CASE {random_int_sql("card fault", 3)} WHEN 0 THEN '0' || card_num
             WHEN 1 THEN overlay(card_num, {misread_digit}, {digit_position})
             ELSE string({random_int_sql("other card", 10**9)}) END
    """
    shifted_time = f"value_date + {random_offset_sql('time', 5)} * INTERVAL 1 SECOND"
    return matched.withColumn("truth", struct(*MATCH_KEYS)).withColumns(
        {
            "base_id": maybe_corrupt(
                "base_id", "base_id", f"try_add(base_id, {random_offset_sql('id', 9)})"
            ),
            "value_date": maybe_corrupt("value_date", "value_date", shifted_time),
            "card_num": maybe_corrupt("card_num", "card_num", corrupted_card),
            "wallet": maybe_corrupt(
                "card_num",
                "wallet",
                f"wallet || repeat('?', {random_int_sql('side', 2)})",
            ),
        }
    )


def _with_features(classes: DataFrame) -> DataFrame:
    cardholder_mask = agreement.CARD | agreement.WALLET
    key_conditions = [
        f"pattern & {agreement.ID} != 0",
        "time_band = 0",
        f"pattern & {cardholder_mask} != 0",
    ]

    def cross_with_keys(*bands: str) -> Column:
        return cross_features(*map(expr, [*key_conditions, *bands]))

    return classes.withColumns(
        {
            "keys_agreeing": cross_with_keys(f"pattern & {agreement.COUNTERPARTY}"),
            "by_time": cross_with_keys("time_band"),
            "by_amount": cross_with_keys(
                f"pattern & {agreement.TERMS}", "credit_value % 0.5 = 0"
            ),
            "by_id": cross_with_keys("id_band"),
            "by_card": cross_with_keys(
                f"pattern & {cardholder_mask | agreement.LOOKALIKE}"
            ),
            "by_rival_operations": cross_with_keys(f"pattern & {agreement.TAKEN}"),
        }
    )


def _select_best_links(
    model: PipelineModel, classes: DataFrame, ledger_rows: DataFrame
) -> DataFrame:
    """Select the most likely ledger row for each operation.

    At most one class contains the true row, so odds are normalized across an operation's classes.
    Each class's odds are split equally among its rows.
    """
    odds = positive_probability() / greatest(1 - positive_probability(), lit(1e-9))
    link = struct(
        expr("odds / count"), "pattern", "time_band", "id_band", "count", "mark"
    )
    probability = expr("max(odds / count) / (1 + sum(odds))")
    best_links = (
        model.transform(classes)
        .withColumn("odds", odds)
        .groupBy(*RECORD_KEY, *MATCH_KEYS)
        .agg(F.max(link).alias("link"), probability.alias("probability"))
        .withColumn("mark", expr("IF(link.count = 1, link.mark, NULL)"))
    )
    best_links = materialize(best_links)
    display_names = {"base_id": "id", "value_date": "time", "card_num": "card"}
    mismatches_sql = ", ".join(
        f"IF({key} = row.{key}, NULL, '{name}')" for key, name in display_names.items()
    )
    candidate_rows = prefilter_by_keys(ledger_rows, best_links, ["mark"]).select(
        "mark", struct(*MATCH_KEYS).alias("row")
    )
    return lookup_join(best_links, candidate_rows, ["mark"]).selectExpr(
        *RECORD_KEY,
        "probability",
        "link.count AS candidates",
        "row.base_id AS ledger_id",
        "row.value_date AS ledger_date_of",
        "row.card_num AS ledger_card_num",
        f"IF(row IS NULL, NULL, concat_ws(',', {mismatches_sql})) AS differs_in",
    )
