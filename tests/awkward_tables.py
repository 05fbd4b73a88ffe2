"""Generate small, low-cardinality random tables with many nulls, ties and boundary cases.

All people, numbers and malformed documents here are synthetic test data.
"""

import random
from datetime import date, timedelta
from decimal import Decimal

from fare_ledger.functions.wallets import RIDE_TYPE
from fare_ledger.plans.defaults import BUSIEST_CARRIER, POOLED_CARD
from tests.support import at, document, record

# Boundaries of the queries' default date ranges, a daylight-saving gap, and extreme clock skew.
ANCHOR_TIMES = [
    at(text)
    for text in (
        "2017-05-01",
        "2017-06-01",
        "2017-07-04",
        "2017-08-13 00:30",
        "2017-08-21",
        "2017-08-28",
        "2017-08-30",
        "2017-08-30 10:00",
        "2017-09-01",
        "1969-12-31 23:59",
        "2036-02-07",
    )
]
OFFSET_SECONDS = [0, 0, 0, -1, 1, -0.5, 0.5, 60, 61, 120, 300, 301, -300, 7 * 86400]
CARDS = [POOLED_CARD, POOLED_CARD, "0700000001", "0700000002", "700000002", "", None]
CARD_WALLETS = [
    "2055000001708",
    "2900000131330",
    "2900000236875",
    "W4",
    "W5",
    "W6",
    " W6",
    "W&8",
]
OTHER_WALLETS = [
    BUSIEST_CARRIER,
    BUSIEST_CARRIER,
    "KT2",
    "AG1",
    "2900000131331",
    "2900000785359",
]
TRAN_TYPES = [RIDE_TYPE] * 6 + ["top_up", "transfer", RIDE_TYPE.upper(), None]
AMOUNTS = [
    *map(Decimal, ["19.00", "19.00", "0.50", "0.00", "-7.25", "9999999999999999.99"]),
    None,
]


def generate_edge_case_tables(seed, size=400):
    rng = random.Random(seed)
    wallets = _generate_wallets(rng)
    ledger = _generate_ledger(rng, wallets, size)
    journal = [_generate_message(rng, row) for row in rng.choices(ledger, k=size // 2)]
    journal += rng.choices(journal, k=size // 10)
    return {
        "card_ledger": ledger,
        "message_journal": journal,
        "feed_files": _files(
            rng, journal + [_generate_message(rng, row) for row in ledger[::8]]
        ),
        "wallets": wallets,
        "card_holders": _generate_holders(rng),
        "deactivation_requests": _generate_requests(rng),
        "export_runs": _generate_runs(rng),
        "merchants": [
            {
                "wallet_no": BUSIEST_CARRIER,
                "merchant_name": "A & B",
                "merchant_kind": "carrier",
            },
            {"wallet_no": "KT2", "merchant_name": None, "merchant_kind": "carrier"},
            {"wallet_no": "KT3", "merchant_name": "Idle", "merchant_kind": "carrier"},
            {"wallet_no": "AG1", "merchant_name": "A & B", "merchant_kind": None},
        ],
        "tran_types": [
            {"tran_type": name} for name in (RIDE_TYPE, "top_up", "transfer")
        ],
        "partner_files": _files(rng, journal),
    }


def _random_timestamp(rng, anchors=ANCHOR_TIMES):
    return rng.choice(anchors) + timedelta(seconds=rng.choice(OFFSET_SECONDS))


def _maybe_replace(rng, value, *replacements, chance=0.1):
    return rng.choice(replacements or [None]) if rng.random() < chance else value


def _random_timestamp_text(rng, ts):
    padded = f"{ts:%d.%m.%Y %H:%M:%S}"
    unpadded = f"{ts.day}.{ts.month}.{ts.year} {ts.hour}:{ts:%M}:{ts.second}"
    text = rng.choice([padded, padded.removesuffix(" 00:00:00"), unpadded])
    return _maybe_replace(
        rng, text, None, "31.06.2017", str(ts), f" {text}", chance=0.08
    )


def _generate_wallets(rng):
    return [
        {
            "wallet_no": wallet_no,
            "card_num": CARDS[index % len(CARDS)],
            "holder_id": rng.choice([1, 2, 3, 999, None]),
            "series": ["SL", "EP", "SL", "sl", None][index % 5],
            "opened_at": _maybe_replace(
                rng, at("2017-01-01"), None, _random_timestamp(rng), chance=0.4
            ),
            "closed_at": _maybe_replace(rng, _random_timestamp(rng), chance=0.3),
        }
        for index, wallet_no in enumerate(CARD_WALLETS)
    ]


def _generate_ledger(rng, wallets, size):
    rows = []
    for _ in range(size):
        wallet = rng.choice(wallets)
        tran_type = rng.choice(TRAN_TYPES)
        counterparty = rng.choice(
            CARD_WALLETS if tran_type == "transfer" else OTHER_WALLETS
        )
        sides = [
            _maybe_replace(rng, wallet["wallet_no"], chance=0.03),
            _maybe_replace(rng, counterparty),
        ]
        if (tran_type != RIDE_TYPE) != (rng.random() < 0.08):
            sides.reverse()
        row = {
            "id": rng.randrange(-5, 2 * size),
            "date_of": _maybe_replace(rng, _random_timestamp(rng), chance=0.04),
            "card_num": _maybe_replace(rng, wallet["card_num"], *CARDS),
            "d": _maybe_replace(rng, 0, 1, 1, 2, None, chance=0.15),
            "credit_value": rng.choice(AMOUNTS),
            "tran_type": tran_type,
            "debit_wallet_no": sides[0],
            "credit_wallet_no": sides[1],
            "loaded_at": _random_timestamp(rng, ANCHOR_TIMES[2:-2]),
        }
        rows.append(row)
        if rng.random() < 0.15:
            reloaded = {"loaded_at": _random_timestamp(rng, ANCHOR_TIMES[2:-2])}
            rows.append(row | rng.choice([{}, {"d": None}, reloaded]))
    return rows


def _generate_message(rng, row):
    doc_no = str(row["id"])
    value_date = _maybe_replace(
        rng, row["date_of"], _random_timestamp(rng), chance=0.15
    )
    variants = [
        *(doc_no + suffix for suffix in ("_1", "_2", "_10", "0")),
        f"00{doc_no}",
        "_",
        None,
    ]
    day = row["loaded_at"].date() + timedelta(days=rng.choice([-1, 0, 0, 1, 2, 3]))
    return {
        "doc_no": _maybe_replace(rng, doc_no, *variants, chance=0.4),
        "value_date": value_date,
        "credit_value": _maybe_replace(rng, row["credit_value"], *AMOUNTS),
        "tran_type": row["tran_type"],
        "debit_wallet_no": row["debit_wallet_no"],
        "credit_wallet_no": row["credit_wallet_no"],
        "batch_cutoff": at(str(day)) - timedelta(seconds=1),
    }


def _generate_xml_record(rng, message):
    value_date = message["value_date"]
    amount = message["credit_value"]
    amount_text = (
        None if amount is None else str(amount).removesuffix(rng.choice(["", ".00"]))
    )
    fields = message | {
        "value_date": value_date and _random_timestamp_text(rng, value_date),
        "credit_value": _maybe_replace(
            rng, amount_text, "19,50", "1e2", ".5", "", chance=0.05
        ),
    }
    xml = record(**fields)
    duplicate_tags_xml = xml.replace("</OPER>", "<TRANTYPE/><DOCNO>1</DOCNO></OPER>")
    return _maybe_replace(
        rng, xml, duplicate_tags_xml, "<OPER/>", f"<HELD>{xml}</HELD>", chance=0.05
    )


def _files(rng, messages):
    records = [_generate_xml_record(rng, message) for message in messages]
    chunks = [records[start : start + 12] for start in range(0, len(records), 12)]
    for chunk in rng.choices(chunks[:5], k=10):
        chunks.append(rng.choice([chunk, chunk[::-1], chunk[1:], chunk + chunk[:1]]))
    files = []
    for index, chunk in enumerate(chunks):
        text = f"<LIST>\n{''.join(chunk)}</LIST>"
        malformed = [None, "", text[:-3], text.replace("LIST", "BATCH"), "<LIST/>"]
        received_at = _random_timestamp(rng, ANCHOR_TIMES[2:-2])
        file_timestamp = f"{received_at - timedelta(days=1):%d%m%Y}_235959"
        name = f"03_ophist_transport_{_maybe_replace(rng, file_timestamp, '31062017_235959')} [{index}]+.xml"
        text = _maybe_replace(
            rng, rng.choice(["", "\ufeff"]) + text, *malformed, chance=0.15
        )
        files.append(document(name, text, str(received_at)))
    return files


def _generate_holders(rng):
    names = [
        "Ann Oak",
        " ann  OAK ",
        "Änn Oak",
        "ÄNN OAK",
        "Б\x01 <&> 😀",
        "\x01",
        " ",
        "",
        None,
    ]
    return [
        {
            "holder_id": holder_id,
            "full_name": rng.choice(names),
            "birth_date": rng.choice(
                [date(1990, 1, 1), date(1990, 1, 2), date(1500, 1, 1), None]
            ),
            "phone": _maybe_replace(
                rng, f"+0 {rng.randrange(60)}", "0-0", "", None, chance=0.4
            ),
            "category": rng.choice(["general", "", None]),
            "address": rng.choice(["1 Elm\r\nFlat;2\t", "]]>", "a\nb", None]),
            "registered_at": _maybe_replace(rng, _random_timestamp(rng)),
        }
        for holder_id in range(40)
    ]


def _generate_requests(rng):
    requests = []
    for request_id in range(25):
        start = _random_timestamp(rng)
        end = start + timedelta(
            seconds=rng.choice([0, 1, 60, 300, -1, 86400, 9 * 86400 + 3725])
        )
        requests.append(
            {
                "request_id": request_id,
                "card_num": rng.choice([*CARDS, "unknown"]),
                "date_from": _random_timestamp_text(rng, start),
                "date_to": _maybe_replace(
                    rng, _random_timestamp_text(rng, end), "31.12.9999", chance=0.05
                ),
                "requested_at": at("2017-08-08") + timedelta(hours=16 * request_id),
            }
        )
    invalid_date_fields = {
        "request_id": 25,
        "card_num": POOLED_CARD,
        "date_to": "31.06.2017",
    }
    return [*requests, requests[0] | invalid_date_fields, *rng.choices(requests, k=5)]


def _generate_runs(rng):
    return [
        {
            "run_id": run_id,
            "started_at": _random_timestamp(rng, ANCHOR_TIMES[3:-2]),
            "fare_arg": rng.choice(["19", "19", ".5", "19,00", None]),
            "exit_code": rng.choice([0, 0, 666, None]),
        }
        for run_id in range(30)
    ]
