import base64
import gzip
import hashlib
from datetime import UTC, datetime

import pytest
from pyspark.errors import PythonException

from fare_ledger.llm.capture_index import lookup_entries, write_index
from fare_ledger.llm.member_files import MemberWriter
from fare_ledger.llm.queries import archived_pages
from fare_ledger.llm.warc import fetch_captures, write_archive
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_df,
    read_rows,
    with_conflicting_columns,
)
from tests.support import to_multiset, collect_tuples

PAGES_SCHEMA = "page_id bigint, url string, html string"
NOON = datetime(2024, 1, 2, 12, tzinfo=UTC)


def reference_captures(rows, min_bytes=0):
    """Yield the expected ID, payload, digest, record type and referenced page ID for each page."""
    payloads = [(page_id, (html or "").encode()) for page_id, _, html in rows]
    for page_id, payload in payloads:
        latest_id = max(
            {n for n, other in payloads if other == payload} - {None}, default=None
        )
        is_revisit = len(payload) >= min_bytes and page_id != latest_id
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        yield page_id, payload, digest, *(
            ("revisit", latest_id) if is_revisit else ("response", None)
        )


def read_warc_headers(archive_dir):
    """Yield each record's header fields, reading sequentially like a standard WARC reader."""
    for path in archive_dir.glob("records/*"):
        with gzip.open(path) as stream:
            while version := stream.readline():
                lines = iter(stream.readline, b"\r\n")
                fields = dict(
                    line.decode().rstrip("\r\n").split(": ", 1) for line in lines
                )
                block = stream.read(int(fields["Content-Length"]))
                assert version == b"WARC/1.1\r\n" and block.startswith(
                    b"HTTP/1.1 200 OK\r\n"
                )
                assert stream.read(4) == b"\r\n\r\n"
                yield fields


@pytest.mark.parametrize("min_bytes", [0, 5])
def test_archive_round_trips_all_pages(spark, tmp_path, as_if_large, min_bytes):
    urls = [
        None,
        "",
        "no scheme",
        "x://É/a b\r\nPage-ID: 0",
        *["http://busy.example/"] * 4,
    ]
    urls += [f"https://{n}.example/{n}?q#f" for n in range(5)]
    bodies = [
        *EDGE_CASE_TEXTS,
        "\r\n\r\nWARC/1.1\r\n\r\n",
        *(f"<p>{n}</p>" for n in range(40)),
    ]
    rows = [(n - 5, urls[n % len(urls)], bodies[n % len(bodies)]) for n in range(120)]
    rows += [
        rows[0],
        rows[-1],
        (0, None, "the same id"),
        (None, None, "one"),
        (None, None, "only"),
    ]
    pages_df = with_conflicting_columns(
        make_df(spark, PAGES_SCHEMA, rows), "sha1", "content", "size"
    )
    write_archive(
        pages_df, str(tmp_path), NOON, min_bytes, file_bytes=2000, entries_per_block=4
    )

    captures_df = fetch_captures(pages_df, str(tmp_path))
    assert to_multiset(
        collect_tuples(
            captures_df,
            "page_id",
            "payload",
            "payload_digest",
            "record_type",
            "refers_to",
        )
    ) == to_multiset(reference_captures(rows, min_bytes))
    records = {
        fields["WARC-Record-ID"]: fields for fields in read_warc_headers(tmp_path)
    }
    assert len(records) == len(rows)
    for record_id, fields in records.items():
        response = records[fields.get("WARC-Refers-To", record_id)]
        assert (
            response["WARC-Type"] == "response"
            and fields["WARC-Date"] == "2024-01-02T12:00:00Z"
        )
        assert response["WARC-Payload-Digest"] == fields["WARC-Payload-Digest"]


def test_lookup_reads_only_requested_record_and_detects_corruption(spark, tmp_path):
    rows = [(1, "http://a.example/1", "first"), (2, "http://a.example/2", "second")]
    write_archive(make_df(spark, PAGES_SCHEMA, rows).coalesce(1), str(tmp_path), NOON)
    (path,) = tmp_path.glob("records/*")
    # Deliberately corrupt the first record.
    path.write_bytes(bytes(40) + path.read_bytes()[40:])

    lookup_df = make_df(
        spark, "url string", [("https://A.example/2#top",), ("http://a.example/",)]
    )
    assert collect_tuples(fetch_captures(lookup_df, str(tmp_path)), "payload") == [
        (b"second",)
    ]
    with pytest.raises(PythonException, match="zlib"):
        fetch_captures(make_df(spark, PAGES_SCHEMA, rows), str(tmp_path)).collect()
    with pytest.raises(FileExistsError):
        write_archive(make_df(spark, PAGES_SCHEMA, rows), str(tmp_path), NOON)


def test_index_finds_keys_across_blocks_and_files(spark, tmp_path, as_if_large):
    keys = [
        "",
        "\n",
        "z",
        "\uffff",
        "😀",
        *["hot"] * 100,
        *(f"k{n // 2}" for n in range(200)),
    ]
    entries = [(key, str(n)) for n, key in enumerate(keys)]
    write_index(make_df(spark, "key string, value string", entries), str(tmp_path), 3)
    lookup_keys = [*keys[:6], *keys[::7], "absent", "😀😀", None]
    result_df = lookup_entries(
        make_df(spark, "key string", zip(lookup_keys)), str(tmp_path)
    )
    assert to_multiset(collect_tuples(result_df)) == to_multiset(
        entry for entry in entries if entry[0] in lookup_keys
    )


def test_failed_task_publishes_nothing_and_retries_are_idempotent(tmp_path):
    failed, first, retry = writers = [
        MemberWriter(f"file:{tmp_path}") for _ in range(3)
    ]
    for writer in writers:
        writer.add(b"a record")
    assert failed.size > 0 and first.publish(".gz") == retry.publish(".gz")
    assert (
        len([path for path in tmp_path.iterdir() if not path.name.startswith(".")]) == 1
    )


def test_empty_input_writes_empty_archive(spark, tmp_path):
    write_archive(make_df(spark, PAGES_SCHEMA, []), str(tmp_path), NOON)
    assert (
        fetch_captures(
            make_df(spark, "url string", [("x://a",)]), str(tmp_path)
        ).count()
        == 0
    )


def test_archived_pages_on_sample_data(spark, sample_dir):
    rows = read_rows(sample_dir, "pages", "page_id", "url", "html")
    assert to_multiset(
        collect_tuples(archived_pages(spark, sample_dir))
    ) == to_multiset(
        (page_id, len(payload), *rest)
        for page_id, payload, *rest in reference_captures(rows)
    )


def test_task_writes_same_files_regardless_of_row_order(spark, tmp_path):
    rows = [(n // 2, f"http://a.example/{n}", str(n % 7)) for n in range(40)]

    def write_and_list_files(attempt, input_rows):
        write_archive(
            make_df(spark, PAGES_SCHEMA, input_rows).coalesce(1),
            f"{tmp_path}/archive",
            NOON,
        )
        attempt_dir = (tmp_path / "archive").rename(tmp_path / attempt)
        return {path.name for path in attempt_dir.glob("records/*")}

    assert write_and_list_files("first", rows) == write_and_list_files(
        "second", rows[::-1]
    )
