"""Input table schemas and the layouts of the three XML feeds."""

from collections.abc import Mapping
from dataclasses import dataclass

AMOUNT_TYPE = "decimal(18,2)"
TOTAL_TYPE = "decimal(28,2)"

OPERATION_TYPES = {
    "doc_no": "string",
    "value_date": "timestamp_ntz",
    "credit_value": AMOUNT_TYPE,
    "tran_type": "string",
    "debit_wallet_no": "string",
    "credit_wallet_no": "string",
}

_ARCHIVE_TYPES = {
    "file_name": "string",
    "received_at": "timestamp_ntz",
    "xml_text": "string",
}

TABLE_SCHEMAS = {
    "card_ledger": {
        "id": "bigint",
        "date_of": "timestamp_ntz",
        "card_num": "string",
        "d": "int",
        "credit_value": AMOUNT_TYPE,
        "tran_type": "string",
        "debit_wallet_no": "string",
        "credit_wallet_no": "string",
        "loaded_at": "timestamp_ntz",
    },
    "message_journal": {**OPERATION_TYPES, "batch_cutoff": "timestamp_ntz"},
    "feed_files": _ARCHIVE_TYPES,
    "partner_files": _ARCHIVE_TYPES,
    "wallets": {
        "wallet_no": "string",
        "card_num": "string",
        "holder_id": "bigint",
        "series": "string",
        "opened_at": "timestamp_ntz",
        "closed_at": "timestamp_ntz",
    },
    "card_holders": {
        "holder_id": "bigint",
        "full_name": "string",
        "birth_date": "date",
        "phone": "string",
        "category": "string",
        "address": "string",
        "registered_at": "timestamp_ntz",
    },
    "deactivation_requests": {
        "request_id": "bigint",
        "card_num": "string",
        "date_from": "string",
        "date_to": "string",
        "requested_at": "timestamp_ntz",
    },
    "export_runs": {
        "run_id": "bigint",
        "started_at": "timestamp_ntz",
        "fare_arg": "string",
        "exit_code": "int",
    },
    "sl_taps": {
        "tap_id": "bigint",
        "date_of": "timestamp_ntz",
        "card_num": "string",
        "credit_wallet_no": "string",
    },
    "merchants": {
        "wallet_no": "string",
        "merchant_name": "string",
        "merchant_kind": "string",
    },
    "tran_types": {"tran_type": "string", "type_name": "string"},
}

OPERATION_COLUMNS = list(OPERATION_TYPES)
JOURNAL_COLUMNS = list(TABLE_SCHEMAS["message_journal"])


def to_ddl(column_types: Mapping[str, str]) -> str:
    """Convert a mapping of column names to types into a DDL schema string."""
    return ", ".join(
        f"{column} {data_type}" for column, data_type in column_types.items()
    )


ROOT_TAG = "LIST"


@dataclass(frozen=True)
class FeedLayout:
    """Layout of an XML feed: its name prefix, row tag and column-to-element mapping."""

    feed: str
    row_tag: str
    elements: Mapping[str, str]

    @property
    def columns(self) -> list[str]:
        return list(self.elements)


CLIENT_FEED = FeedLayout(
    "01_client", "CLIENT", {c: c.upper() for c in TABLE_SCHEMAS["card_holders"]}
)
WALLET_FEED = FeedLayout(
    "02_wallet", "WALLET", {c: c.upper() for c in TABLE_SCHEMAS["wallets"]}
)

# XML element names that the receiver expects in the operation history feed.
HISTORY_FEED = FeedLayout(
    "03_ophist",
    "OPER",
    {
        "doc_no": "DOCNO",
        "value_date": "VALUEDATE",
        "credit_value": "CREDITVALUE",
        "tran_type": "TRANTYPE",
        "debit_wallet_no": "DEBITWALLETNO",
        "credit_wallet_no": "CREDITWALLETNO",
    },
)
