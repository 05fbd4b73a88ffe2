"""Evaluate the models on held-out data."""

import random
from datetime import timedelta
from decimal import Decimal

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from fare_ledger.functions.wallets import RIDE_TYPE
from fare_ledger.models.card_usage import USAGE_SHARE_CONDITIONS, score_card_misuse
from fare_ledger.models.deactivation_risk import add_risk_features, score_risk
from fare_ledger.models.linkage import link_unmatched
from fare_ledger.operators.deactivation import validate_requests
from fare_ledger.operators.joins import present_in
from fare_ledger.operators.matching import MATCH_KEYS, to_keyed_ledger, find_unmatched
from fare_ledger.operators.records import RECORD_KEY
from fare_ledger.plans.estimates import queries
from fare_ledger.plans.reconciliation.queries import load_keyed_operations
from fare_ledger.sources.tables import Tables
from tests.support import (
    at,
    to_multiset,
    connect_duckdb,
    make_input_df,
    ledger_row,
    collect_tuples,
)


def to_pandas(df):
    return df.toArrow().to_pandas()


def area_under_curve(scores, labels):
    positives = labels.sum()
    rank_sum = scores.rank()[labels == 1].sum()
    return (rank_sum - positives * (positives + 1) / 2) / (
        positives * (len(labels) - positives)
    )


def test_risk_model_predicts_deactivations_without_label_leakage(
    spark, sample_dir, tmp_path
):
    scored_df = queries.deactivation_risk(spark, sample_dir, out_dir=str(tmp_path))
    labelled = to_pandas(scored_df.where("d IN (0, 1)"))
    assert area_under_curve(labelled.risk, labelled.d) >= 0.75

    tables = Tables(spark, sample_dir)
    masked_df = tables.ledger.where("date_of >= '2017-08-01'").withColumn("d", lit(0))
    saved_model = PipelineModel.load(f"{tmp_path}/model")
    rescored_df = score_risk(saved_model, add_risk_features(masked_df, tables.wallets))
    assert to_multiset(collect_tuples(rescored_df.drop("d"))) == to_multiset(
        collect_tuples(scored_df.drop("d"))
    )


def test_risk_model_scores_every_holdout_row(spark, awkward_dir):
    scored = collect_tuples(queries.deactivation_risk(spark, awkward_dir))
    holdout_sql = (
        "SELECT id, date_of, card_num, d FROM card_ledger WHERE date_of >= '2017-08-01'"
    )
    assert to_multiset(row[:-1] for row in scored) == to_multiset(
        connect_duckdb(awkward_dir).sql(holdout_sql).fetchall()
    )
    assert all(0 < row[-1] < 1 for row in scored)


def test_type_prediction_is_accurate_including_rare_classes(spark, sample_dir):
    predictions_df = queries.missing_type_prediction(spark, sample_dir)
    holdout = to_pandas(
        present_in(predictions_df, Tables(spark, sample_dir).tran_types, ["tran_type"])
    )
    correct = holdout.predicted_type == holdout.tran_type
    assert len(holdout) >= 1000 and correct.mean() >= 0.98
    assert correct.groupby(holdout.tran_type).mean().min() >= 0.9


def test_type_prediction_assigns_known_type_to_every_non_training_row(
    spark, awkward_dir
):
    predictions = collect_tuples(queries.missing_type_prediction(spark, awkward_dir))
    non_training_rows = connect_duckdb(awkward_dir).sql("""
        SELECT id, date_of, tran_type FROM card_ledger
        WHERE (date_of < '2017-08-01' AND tran_type IN (SELECT tran_type FROM tran_types))
              IS NOT TRUE
    """)
    assert to_multiset(row[:3] for row in predictions) == to_multiset(
        non_training_rows.fetchall()
    )
    assert {row[3] for row in predictions} <= {RIDE_TYPE, "top_up", "transfer"}
    assert all(0 < row[4] <= 1 for row in predictions)


def get_carrier_actuals_and_baseline(data_dir):
    """Return each carrier's rides per forecast day and its 28-day pre-forecast daily mean."""
    return connect_duckdb(data_dir).sql(f"""
        WITH rides AS (
            SELECT credit_wallet_no, date_of::DATE AS ridden FROM card_ledger
            WHERE d = 0 AND tran_type = '{RIDE_TYPE}'
        )
        SELECT wallet_no, ride_day,
               (SELECT count(*) FROM rides
                WHERE credit_wallet_no = wallet_no AND ridden = ride_day),
               (SELECT count(*) / 28 FROM rides
                WHERE credit_wallet_no = wallet_no AND ridden BETWEEN '2017-07-17' AND '2017-08-13')
        FROM (SELECT wallet_no, DATE '2017-08-14' + unnest(range(14))::INT AS ride_day
              FROM merchants WHERE merchant_kind = 'carrier')
    """).fetchall()


def test_forecast_outperforms_trailing_mean_baseline(spark, large_sample_dir):
    def sum_absolute_errors(rows):
        return sum(abs(actual - forecast) for *_, actual, forecast in rows)

    forecast = collect_tuples(queries.ride_volume_forecast(spark, large_sample_dir))
    baseline = get_carrier_actuals_and_baseline(large_sample_dir)
    assert to_multiset(row[:3] for row in forecast) == to_multiset(
        row[:3] for row in baseline
    )
    assert sum_absolute_errors(forecast) <= 0.8 * sum_absolute_errors(baseline)


def test_forecast_covers_every_carrier_and_day(spark, awkward_dir):
    forecast = collect_tuples(queries.ride_volume_forecast(spark, awkward_dir))
    assert to_multiset(row[:3] for row in forecast) == to_multiset(
        row[:3] for row in get_carrier_actuals_and_baseline(awkward_dir)
    )
    assert all(0 <= row[3] < float("inf") for row in forecast)


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir"])
def test_segments_have_low_within_cluster_variance(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    segments_df = queries.card_usage_segments(spark, data_dir)
    expected_shares = connect_duckdb(data_dir).sql(f"""
        SELECT card_num, count(*), avg((isodow(date_of) > 5)::INT),
               avg((hour(date_of) BETWEEN 10 AND 15)::INT), avg((hour(date_of) >= 19)::INT)
        FROM card_ledger
        WHERE d = 0 AND tran_type = '{RIDE_TYPE}' AND card_num IS NOT NULL AND date_of IS NOT NULL
        GROUP BY card_num HAVING count(*) >= 5
    """)
    assert to_multiset(collect_tuples(segments_df.drop("segment"))) == to_multiset(
        expected_shares.fetchall()
    )
    cards = to_pandas(segments_df)
    points = cards[list(USAGE_SHARE_CONDITIONS)].to_numpy()
    centroids = cards.groupby("segment")[list(USAGE_SHARE_CONDITIONS)].mean()
    assigned_sq_dist = ((points - centroids.loc[cards.segment].to_numpy()) ** 2).sum(
        axis=1
    )
    min_sq_dist = (
        ((points[:, None] - centroids.to_numpy()) ** 2).sum(axis=2).min(axis=1)
    )
    assert (
        set(cards.segment) <= {0, 1, 2, 3}
        and np.mean(assigned_sq_dist <= min_sq_dist + 1e-12) >= 0.95
    )
    assert assigned_sq_dist.sum() <= 0.2 * ((points - points.mean(axis=0)) ** 2).sum()


def test_misused_card_ranks_first_and_yields_valid_deactivation_request(spark):
    rng = random.Random(0)
    monday = at("2017-06-05 06:00")
    rides = [
        (
            f"C{card}",
            monday + timedelta(days=rng.randrange(56), minutes=rng.randrange(960)),
        )
        for card in range(30)
        for _ in range(rng.randrange(20, 100))
    ]
    rides += [
        ("C7", monday + timedelta(days=21 + n // 8, minutes=n)) for n in range(40)
    ]
    rides += [
        ("pool", monday + timedelta(days=n // 30, minutes=n % 30))
        for n in range(56 * 30)
    ]
    rows = [
        ledger_row(n, str(ride_time), card_num=card)
        for n, (card, ride_time) in enumerate(rides)
    ]
    scores_df = score_card_misuse(
        make_input_df(spark, "card_ledger", rows + rows[:50]), pooled_cards=["pool"]
    )
    assert scores_df.agg(F.sum("rides")).first()[0] == len(rows)
    assert scores_df.first().proposed
    requests_df = validate_requests(scores_df.where("proposed"))
    assert collect_tuples(
        requests_df, "card_num", "starts_at", "ends_at", "reason"
    ) == [("C7", at("2017-06-26"), at("2017-07-02 23:59:59"), None)]


def test_misuse_scores_predict_held_out_inspection_labels(spark, large_sample_dir):
    inspections_df = spark.read.parquet(
        f"{large_sample_dir}/card_inspections.parquet"
    ).selectExpr("card_num", "trunc(inspected_on, 'week') AS week_start", "misuse")
    scores_df = queries.card_misuse_scores(spark, large_sample_dir, with_taps=True)
    labelled = to_pandas(
        scores_df.join(inspections_df.dropna(), ["card_num", "week_start"])
    )
    assert area_under_curve(labelled.score, labelled.misuse) >= 0.8


def test_misuse_scores_are_finite_and_sorted_descending(spark, awkward_dir):
    scores = [
        score
        for (score,) in collect_tuples(
            queries.card_misuse_scores(spark, awkward_dir), "score"
        )
    ]
    assert (
        scores and np.isfinite(scores).all() and scores == sorted(scores, reverse=True)
    )


def test_linkage_recovers_ledger_rows_with_corrupted_join_keys(
    spark, sample_dir, tmp_path
):
    tables = Tables(spark, sample_dir)
    keyed_df = present_in(
        load_keyed_operations(tables), to_keyed_ledger(tables.ledger), MATCH_KEYS
    )
    # Synthetic corruption: any mix of a new id, later timestamp and misread card, or a deleted row.
    bucket_expr = "pmod(xxhash64({}), 200)"
    corrupted_df = (
        tables.ledger.withColumn("damage", expr(bucket_expr.format("id")))
        .where("damage != 8")
        .withColumns(
            {
                "id": expr("IF(damage IN (1, 3, 5, 7), id + 500000, id)"),
                "date_of": expr(
                    "date_of + int(damage IN (2, 3, 6, 7)) * INTERVAL 20 SECONDS"
                ),
                "card_num": expr(
                    "IF(damage IN (4, 5, 6, 7), substr(card_num, 2), card_num)"
                ),
            }
        )
    )
    links = to_pandas(
        link_unmatched(keyed_df, corrupted_df, f"{tmp_path}/model")
        .join(keyed_df.select(*RECORD_KEY, "base_id"), RECORD_KEY)
        .selectExpr(
            f"{bucket_expr.format('base_id')} AS damage",
            "linked",
            "linked AND ledger_id IN (base_id, base_id + 500000) AS correct",
        )
    )
    recall = links[links.damage != 8].groupby("damage").correct.mean()
    assert list(recall.index) == list(range(1, 8)) and recall.min() >= 0.8
    assert links[links.linked].correct.mean() >= 0.95
    assert links[links.damage == 8].linked.mean() <= 0.1


def test_linkage_keeps_recall_on_high_volume_carriers_and_leaves_ties_unlinked(
    spark, tmp_path
):
    rng = random.Random(0)
    rows = []
    operations = []
    start = at("2017-08-30 08:00")
    for i in range(9000):
        rate = (1, 20, 100)[i % 3]
        card = f"07{rng.randrange(10**8):08}"
        ride_time = start + timedelta(seconds=i // 3 // rate)
        wallet_fields = {"debit_wallet_no": f"W{i}", "credit_wallet_no": f"K{rate}"}
        rows.append(ledger_row(i, str(ride_time), card_num=card, **wallet_fields))
        # Synthetic corruption: a wrong id and wallet, plus a misread or null card or a later time.
        wrong_keys = {"id": i + 500_000, "debit_wallet_no": "unknown"}
        corruptions = {
            0: wrong_keys | {"card_num": card[:-1] + str((int(card[-1]) + 1) % 10)},
            1: wrong_keys
            | {"card_num": card[1:], "date_of": ride_time + timedelta(seconds=7)},
            2: wrong_keys | {"card_num": None},
        }
        operations.append(rows[-1] | corruptions.get(i % 50, {}) | {"d": i})
    keyed_df = to_keyed_ledger(make_input_df(spark, "card_ledger", operations))
    keyed_df = keyed_df.selectExpr(
        "*", "'f' AS file_name", "d AS position", "'' AS doc_no"
    )
    links = link_unmatched(
        keyed_df,
        make_input_df(spark, "card_ledger", rows),
        f"{tmp_path}/model",
        labelled_operations=3000,
    )
    links = to_pandas(links)
    correct = links.linked & (links.ledger_id == links.position)
    carrier = links.position % 3
    corruptions = links.position % 50
    recall = correct[corruptions < 2].groupby([carrier, corruptions]).mean()
    assert len(recall) == 6 and recall.min() >= 0.95
    assert not links.linked[(corruptions == 2) & (carrier == 2)].any()


def compute_links(spark, operations, ledger_rows, tmp_path):
    """Link operations supplied as ledger rows, where ``d`` holds the id of the true match."""
    keyed_df = to_keyed_ledger(make_input_df(spark, "card_ledger", operations))
    keyed_df = keyed_df.selectExpr(
        "*", "'f' AS file_name", "d AS position", "'' AS doc_no"
    )
    return to_pandas(
        link_unmatched(
            keyed_df,
            make_input_df(spark, "card_ledger", ledger_rows),
            f"{tmp_path}/model",
        )
    )


def test_linkage_finds_pooled_card_match_despite_candidates_closer_in_time(
    spark, tmp_path
):
    rng = random.Random(0)
    rows = []
    operations = []
    start = at("2017-08-30 08:00")
    for i in range(3000):
        holder_id = 0 if i % 3 == 0 else rng.randrange(10**8)
        ride_time = start + timedelta(seconds=20 * i)
        card_fields = {
            "card_num": f"07{holder_id:08}",
            "debit_wallet_no": f"W{holder_id}",
        }
        rows.append(
            ledger_row(i, str(ride_time), credit_value=Decimal(i % 1000), **card_fields)
        )
        operations.append(rows[-1] | {"d": i})
        if i % 60 == 0:
            # Corrupt the id and timestamp, then add undelivered rides closer in time than the true
            # match: the same card with another amount, and another card with the same amount.
            operations[-1] |= {
                "id": i + 500_000,
                "date_of": ride_time + timedelta(hours=1),
            }
            closer_row = rows[-1] | {"date_of": ride_time + timedelta(minutes=59)}
            other_card = {
                "card_num": f"09{rng.randrange(10**8):08}",
                "debit_wallet_no": f"X{i}",
            }
            rows.append(closer_row | {"id": 10_000 + i, "credit_value": Decimal(5000)})
            rows.append(closer_row | {"id": 20_000 + i} | other_card)
    links = compute_links(spark, operations, rows, tmp_path)
    assert (
        len(links) == (links.linked & (links.ledger_id == links.position)).sum() == 50
    )


def test_linkage_scores_all_candidates_with_same_timestamp(spark, tmp_path):
    rng = random.Random(0)
    rows = []
    operations = []
    start = at("2017-08-30 08:00")
    for i in range(3000):
        card, ride_time = f"07{rng.randrange(10**8):08}", start + timedelta(
            seconds=20 * i
        )
        card_fields = {"card_num": card, "debit_wallet_no": f"W{i}"}
        rows.append(
            ledger_row(1000 * i, str(ride_time if i >= 300 else start), **card_fields)
        )
        operation = rows[-1] | {"d": 1000 * i}
        if i >= 300:
            operations.append(operation)
        elif i < 20:
            # Among 300 rides in the same second, offset the id by 70 and corrupt two card digits.
            misread_card = "".join(
                str((int(d) + (n in (3, 8))) % 10) for n, d in enumerate(card)
            )
            wrong_keys = {
                "id": 1000 * i + 70,
                "card_num": misread_card,
                "debit_wallet_no": "unknown",
            }
            operations.append(operation | wrong_keys)
    links = compute_links(spark, operations, rows, tmp_path)
    assert len(links) == (links.ledger_id == links.position).sum() == 20


def test_linkage_returns_one_row_per_unmatched_operation(spark, awkward_dir):
    tables = Tables(spark, awkward_dir)
    links_df = queries.learned_ledger_linkage(spark, awkward_dir)
    unmatched_df = find_unmatched(load_keyed_operations(tables), tables.ledger)
    assert to_multiset(collect_tuples(links_df, *RECORD_KEY)) == to_multiset(
        collect_tuples(unmatched_df, *RECORD_KEY)
    )
    assert all(
        0 <= probability <= 1
        for (probability,) in collect_tuples(links_df, "probability")
    )
