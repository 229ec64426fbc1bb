"""Tests for WARC parsing and revisit record resolution. All crawl data is synthetic."""

import gzip
import random

import pytest
from pyspark.errors import PythonException
from pyspark.sql.functions import col, lit

from tallyhouse.llm import warc
from tests.support import assert_rows, at

NOT_MODIFIED_HEADER = (
    "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/server-not-modified"
)
ETAG_HEADER = 'ETag: "1"'


def record(
    record_id,
    time,
    status=200,
    headers=(ETAG_HEADER,),
    url="http://a.test/",
    fields=(),
    body=None,
):
    is_revisit = status == 304
    body = body or (b"" if is_revisit else record_id.encode())
    block = (
        "\r\n".join([f"HTTP/1.1 {status} X", *headers, "", ""]).encode("latin-1") + body
    )
    warc_header = [
        "WARC/1.1",
        *fields,
        f"WARC-Type: {'revisit' if is_revisit else 'response'}",
    ]
    warc_header += [
        f"WARC-Record-ID: <{record_id}>",
        f"warc-target-uri: {url}",
        *[NOT_MODIFIED_HEADER] * is_revisit,
    ]
    warc_header += [
        f"WARC-Date: 2024-03-01T{time}:00Z",
        f"Content-Length: {len(block)}",
        "",
        "",
    ]
    return "\r\n".join(warc_header).encode() + block + b"\r\n\r\n"


@pytest.fixture
def resolve(frame, clashing):
    def parse_and_resolve(records):
        parsed_df = warc.parse_records(
            frame([(raw,) for raw in records], "record BINARY")
        )
        extra_columns = {
            name: lit("kept") for name in ("url", "time", "source", "original")
        }
        return warc.resolve_revisits(clashing(parsed_df).withColumns(extra_columns))

    return parse_and_resolve


def test_canonicalizes_urls(frame):
    cases = {
        "HTTP://A.Test:80": "http://a.test/",
        "https://a.test:443/Path?b=2&utm_source=x&a=1#top": "https://a.test/Path?a=1&b=2",
        "https://a.test:80/x/?gclid=1&": "https://a.test:80/x/",
        "http://Me@A.test:8080?q": "http://Me@a.test:8080/?q",
        "dns:a.test": None,
        None: None,
    }
    urls_df = frame([(url,) for url in cases], "url STRING")
    assert_rows(urls_df.select("url", warc.canonical_url(col("url"))), cases.items())


def test_revisit_resolves_to_latest_prior_full_response_if_validators_match(resolve):
    last_modified = "Last-Modified: Monday"
    large_body = b"\xff\r\n\r\n" * 1_000_000
    records = [
        record("too early", "08:00", 304),
        record("old", "09:00", body=large_body),
        *[
            record(
                "new",
                "10:00",
                headers=['etag: W/"2"', last_modified],
                url="HTTP://A.test:80#x",
            )
        ]
        * 2,
        record("a tie", "10:00"),
        record("error", "10:10", 503),
        record("truncated", "10:20", fields=["WARC-Truncated: length"]),
        record("cut off", "10:30")[:-8],
        record("elsewhere", "10:40", url="http://a.test/?page=2"),
        record("at once", "10:00", 304),
        *[record("weak tag", "11:00", 304, ['ETag: "2"', "Last-Modified: Friday"])] * 2,
        record("old tag", "11:00", 304, [ETAG_HEADER, last_modified]),
        record("by date", "11:00", 304, [last_modified]),
        record("bare", "11:00", 304, []),
        record("no time", "99:99", 304),
        record("no url", "11:00", 304, url=""),
        record(
            "other profile",
            "11:00",
            304,
            fields=["WARC-Profile: x/identical-payload-digest"],
        ),
        record("digested", "12:00", fields=["WARC-Payload-Digest: sha1:AA"]),
        record("other digest", "13:00", 304, fields=["WARC-Payload-Digest: sha1:BB"]),
        None,
        b"",
        b"\xfe garbled",
    ]
    assert_rows(
        resolve(records).select("record_id", "outcome", "original_id", "payload"),
        [
            ("too early", "no_original", None, None),
            ("at once", "resolved", "old", large_body),
            ("weak tag", "resolved", "new", b"new"),
            ("old tag", "validator_mismatch", "new", None),
            ("by date", "resolved", "new", b"new"),
            ("bare", "no_validator", "new", None),
            ("no time", "no_original", None, None),
            ("no url", "no_original", None, None),
            ("other digest", "validator_mismatch", "digested", None),
        ],
    )


def test_only_permitted_headers_are_updated(resolve):
    stored = [
        "Content-Length: 4",
        "Server: caf\xe9\r\n\t2",
        "Set-Cookie: a",
        "Set-Cookie: b",
        ETAG_HEADER,
    ]
    updates = [ETAG_HEADER, "content-length: 0", "set-cookie: c", "N:"]
    updates += ["Connection: close, X-Hop", "x-hop: 1"]
    row = resolve(
        [record("page", "09:00", 200, stored), record("r", "10:00", 304, updates)]
    ).first()
    expected = [
        "Content-Length: 4",
        "Server: café 2",
        ETAG_HEADER,
        "set-cookie: c",
        "N: ",
    ]
    assert [": ".join(header) for header in row.headers] == expected


def test_skewed_url_is_resolved_across_slices(resolve):
    rng = random.Random(4)
    records, expected, latest_payloads = [], [], {}
    for minute in range(900):
        url = f"http://{rng.choice('hhhhhhabcdef')}.test/"
        record_id = str(minute)
        status = 200 if rng.random() < 0.02 else 304
        records.append(
            record(record_id, f"{minute // 60:02}:{minute % 60:02}", status, url=url)
        )
        if status == 200:
            latest_payloads[url] = record_id.encode()
        else:
            expected.append((record_id, latest_payloads.get(url)))
    rng.shuffle(records)
    assert_rows(resolve(records).select("record_id", "payload"), expected)


def test_empty_input(resolve):
    assert resolve([]).isEmpty()


def test_files_are_split_into_records_by_content_length(spark, tmp_path):
    inner = record("inner", "08:00")
    (tmp_path / "a b.warc").write_bytes(record("outer", "09:00", body=inner))
    gzip_members = (
        gzip.compress(record(record_id, "10:00")) for record_id in ("one", "two")
    )
    (tmp_path / "b.warc.gz").write_bytes(b"".join(gzip_members))
    parsed_df = warc.parse_records(warc.read_records(spark, str(tmp_path)))
    assert_rows(
        parsed_df.select("record_id", "captured_at", "payload"),
        [
            ("outer", at("09:00"), inner),
            ("one", at("10:00"), b"one"),
            ("two", at("10:00"), b"two"),
        ],
    )
    (tmp_path / "c.warc").write_bytes(inner[:-9])
    with pytest.raises(PythonException, match="c.warc is not a whole"):
        warc.read_records(spark, str(tmp_path)).collect()
