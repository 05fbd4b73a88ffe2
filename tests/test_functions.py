from datetime import datetime
from decimal import Decimal

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from fare_ledger.functions import amounts, documents, feed_names, times, wallets, xml
from fare_ledger.schemas import CLIENT_FEED, HISTORY_FEED
from tests.support import at, collect_tuples

# The first timestamp does not exist in the test session's time zone.
VALID_TIMESTAMPS = {
    "13.08.2017 00:30:00": at("2017-08-13 00:30"),
    "03.07.2017": at("2017-07-03"),
    "3.7.2017 1:2:3": at("2017-07-03 01:02:03"),
    "29.02.2016 23:59:59": at("2016-02-29 23:59:59"),
    "10.10.1582": at("1582-10-10"),
    "1.1.0001": datetime.min,
}
INVALID_TIMESTAMPS = [
    *[
        "",
        "29.02.2017",
        "31.06.2017",
        "0.1.2017",
        "1.13.2017",
        "1.1.0000",
        "1.1.17",
        "001.1.2017",
    ],
    *[
        "2017-07-03",
        " 03.07.2017",
        "03.07.2017 ",
        "03.07.2017\n",
        "٠٣.07.2017",
        "today",
    ],
    *[
        "03.07.2017 24:00:00",
        "03.07.2017 8:60:00",
        "03.07.2017 8:00:60",
        "03.07.2017 08:05",
    ],
    *["03.07.2017  08:05:00", "03.07.2017 08:05:00.5"],
]
VALID_AMOUNTS = ["19", ".5", "-19.00", "-.05", "007.1", "-0", "9" * 16 + ".99"]
INVALID_AMOUNTS = [
    "",
    "-",
    ".",
    "19.",
    "19,50",
    "19.555",
    "1e2",
    "+1",
    " 1",
    "1\n",
    "1 9",
    "0" * 17,
]


def evaluate(spark, func, values):
    df = spark.createDataFrame(pa.table({"value": pa.array(values, pa.string())}))
    return dict(
        collect_tuples(df.select("value", func(F.col("value")).alias("result")))
    )


def cast_to_timestamp(col):
    return col.cast("timestamp_ntz")


def test_parse_timestamp(spark):
    expected = VALID_TIMESTAMPS | dict.fromkeys([*INVALID_TIMESTAMPS, None])
    assert evaluate(spark, times.parse_timestamp, list(expected)) == expected


def test_parse_amount(spark):
    expected = {text: Decimal(text) for text in VALID_AMOUNTS} | dict.fromkeys(
        [*INVALID_AMOUNTS, None]
    )
    assert evaluate(spark, amounts.parse_amount, list(expected)) == expected


def test_argument_parsers_match_column_parsers_on_valid_input():
    assert {
        text: times.parse_time_argument(text) for text in VALID_TIMESTAMPS
    } == VALID_TIMESTAMPS
    assert [amounts.parse_amount_argument(text) for text in VALID_AMOUNTS] == list(
        map(Decimal, VALID_AMOUNTS)
    )


@pytest.mark.parametrize(
    ("parse", "texts"),
    [
        (times.parse_time_argument, INVALID_TIMESTAMPS),
        (amounts.parse_amount_argument, INVALID_AMOUNTS),
    ],
)
def test_argument_parsers_reject_invalid_input(parse, texts):
    for text in texts:
        with pytest.raises(ValueError):
            parse(text)


def test_format_timestamp_truncates_to_seconds_without_time_zone_shift(spark):
    expected = {
        "2017-08-13 00:30:00": "13.08.2017 00:30:00",
        "2017-07-03 08:05:00.999": "03.07.2017 08:05:00",
        None: None,
    }
    formatted = evaluate(
        spark,
        lambda col: times.format_timestamp(cast_to_timestamp(col)),
        list(expected),
    )
    assert formatted == expected


def test_epoch_micros_round_trip(spark):
    def round_trip(col):
        return times.from_epoch_micros(times.epoch_micros(cast_to_timestamp(col)))

    texts = [
        "0001-01-01 00:00:00.000001",
        "1969-12-31 23:59:59.5",
        "9999-12-31 23:59:59.999999",
    ]
    assert evaluate(spark, round_trip, texts) == {text: at(text) for text in texts}


def test_feed_name_is_same_for_column_and_scalar_input(spark):
    def build_feed_name(run_time):
        return feed_names.feed_name(
            CLIENT_FEED, times.business_cutoff(cast_to_timestamp(run_time))
        )

    expected = {
        "2017-09-01 00:00:00": "01_client_transport_31082017_235959.xml",
        "2017-08-13 23:59:59.9": "01_client_transport_12082017_235959.xml",
    }
    assert evaluate(spark, build_feed_name, list(expected)) == expected
    for run_time, feed_name in expected.items():
        assert (
            feed_names.feed_name_for_cutoff(
                CLIENT_FEED, times.business_cutoff_datetime(at(run_time))
            )
            == feed_name
        )


def test_named_cutoff_parses_timestamp_after_first_prefix(spark):
    prefix = f"{HISTORY_FEED.feed}_transport_"
    expected = {
        f"copy of {prefix}14082017_235959_2017-08-15 10-00-00 (2).xml": at(
            "2017-08-14 23:59:59"
        ),
        f"{prefix}31062017_235959.xml": None,
        f"{prefix}old {prefix}14082017_235959.xml": None,
        "01_client_transport_14082017_235959.xml": None,
    }
    assert evaluate(spark, feed_names.named_cutoff, list(expected)) == expected


def test_base_ids(spark):
    expected = {
        "12": 12,
        "12_1": 12,
        "0012": 12,
        "-3_x": -3,
        "12x_": 12,
        str(2**63 - 1): 2**63 - 1,
    }
    expected |= dict.fromkeys(["12_10", "1_2_3", "12 ", "+12", "1.0", str(2**63)])
    expected |= dict.fromkeys(["_1", "_", "", None])
    assert evaluate(spark, documents.base_id, list(expected)) == expected


def test_decode_card_requires_valid_wallet_number(spark):
    expected_errors = {
        "2055000001708": None,
        "2055000001701": "bad_check_digit",
        "2055000001708 ": "bad_format",
        "KT700101": "bad_format",
        None: "missing",
    }
    assert evaluate(spark, wallets.ean_fault, list(expected_errors)) == expected_errors
    expected_cards = dict.fromkeys(expected_errors) | {"2055000001708": "0550000017"}
    assert evaluate(spark, wallets.decode_card, list(expected_errors)) == expected_cards


def test_decode_card_selects_layout_by_prefix(spark):
    expected = {
        "2055000001708": "0550000017",
        "2107000006549": "0700000654",
        "2900000131330": None,
    }
    assert evaluate(spark, wallets.ean_fault, list(expected)) == dict.fromkeys(expected)
    assert evaluate(spark, wallets.decode_card, list(expected)) == expected


def test_xml_safe_removes_only_invalid_xml_characters(spark):
    expected = {
        "a\x00\x01\x0b\ufffe\uffff b": "a b",
        "\t\r\n\x7f😀\ufffd": "\t\r\n\x7f😀\ufffd",
    }
    expected |= dict.fromkeys(["\x01", "", None])
    assert evaluate(spark, xml.xml_safe, list(expected)) == expected
