"""Tests for text file import and export. All requests, addresses and dump lines are synthetic."""

import gzip
import io
import json
import urllib.request
from datetime import datetime
from http.client import HTTPException

import pytest

from shelfmeter.operators.dumps import parse_dump_records
from shelfmeter.operators.requests import batch_requests, decode_requests
from shelfmeter.plans.imports import (
    convert_dumps,
    deliver_requests,
    load_map_files,
    pack_requests,
)
from shelfmeter.session import configured
from shelfmeter.sources.endpoint import http_endpoint
from shelfmeter.sources.text_files import (
    read_lines,
    read_mapping,
    write_line_files,
    write_mapping,
)
from tests.made_up import lines, make_request_url
from tests.support import make_df, collect_sorted_rows


def test_lines_are_numbered_across_splits_and_in_gzip_files(spark, tmp_path):
    texts = [f"línea {number}" if number % 5 else "" for number in range(400)]
    (tmp_path / "a b+.log").write_bytes("\r\n".join(texts).encode())
    (tmp_path / "c.log.gz").write_bytes(gzip.compress("\n".join(texts).encode()))
    with configured(spark, {"spark.sql.files.maxPartitionBytes": "500"}):
        lines_df = read_lines(spark, [str(tmp_path)], base=str(tmp_path))
    assert collect_sorted_rows(lines_df) == [
        (name, n, text)
        for name in ("a b+.log", "c.log.gz")
        for n, text in enumerate(texts, 1)
    ]


def test_lines_round_trip_through_multiple_part_files(spark, tables, tmp_path):
    texts = [f" {number * 7919 % 1000}\t" for number in range(300)]
    rows = [
        row for name in ("x/ñ =%+*.log", "_y.gz", "") for row in lines(name, texts)
    ][:800]
    lines_df = tables(request_lines=rows[::-1]).read("request_lines")
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        write_line_files(lines_df, str(tmp_path))
    assert len(list(tmp_path.rglob("part-*.gz"))) > 1
    assert collect_sorted_rows(
        read_lines(spark, [str(tmp_path)])
    ) == collect_sorted_rows(lines_df)


def test_requests_are_batched_in_order_with_partial_last_batch(spark, tmp_path, caplog):
    (tmp_path / "in.log").write_text("g\n f\t\n\ne\nd\n \nc\nc\na\n")
    with caplog.at_level("INFO", "shelfmeter"):
        batches_df = pack_requests(
            spark, [str(tmp_path / "in.log")], str(tmp_path / "out"), batch_size=3
        )
    assert collect_sorted_rows(batches_df, "batch_no", "requests") == [
        (1, ["g", "f", "e"]),
        (2, ["d", "c", "c"]),
        (3, ["a"]),
    ]
    assert "Packed 7 lines into 3 batches" in caplog.text
    with pytest.raises(ValueError):
        batch_requests(batches_df, 0)


def test_request_is_decoded_into_typed_fields(spark):
    line = (
        make_request_url(
            "oai:x:ñ/1",
            action_name="Un título",
            link="l",
            download="d",
            cip="192.0.2.1",
        )
        + "&idsite=48"
    )
    decoded = decode_requests(make_df(spark, "line string", [[line]])).first()
    assert (decoded.idsite, decoded.request_time, decoded.valid) == (
        48,
        datetime(2024, 3, 5, 10),
        True,
    )
    assert (decoded.action_name, decoded.action_type, decoded.client_ip) == (
        "Un título",
        3,
        "192.0.2.1",
    )
    assert (decoded.identifier, decoded.repository_id, decoded.country) == (
        "oai:x:ñ/1",
        None,
        "AR",
    )


def test_custom_variables_must_be_json_object_of_string_pairs(spark):
    valid_cvar = '{"2": ["oaipmhID", "first"], "1": ["oaipmhID", "second"]}'
    invalid_cvars = [
        valid_cvar[:-1],
        valid_cvar + "x",
        valid_cvar.replace('"', "'"),
        valid_cvar.replace('"second"', "2"),
        f"[{valid_cvar}]",
        "{}",
        "null",
    ]
    decoded_df = decode_requests(
        make_df(
            spark,
            "line string",
            [[make_request_url(cvar=text)] for text in [valid_cvar, *invalid_cvars]],
        )
    )
    assert [row.identifier for row in decoded_df.collect()] == ["first"] + [None] * len(
        invalid_cvars
    )


def test_dump_parser_skips_incomplete_and_malformed_statements(awkward):
    assert collect_sorted_rows(
        parse_dump_records(awkward.read("dump_lines")), "identifier", "record"
    ) == [
        *(("oai:dnet:1", record) for record in ("", "c", "first", "last")),
        ("oai:dnet:2", ""),
        ("oai:dnet:3", ""),
        ("oai:dnet:5", "a'b\\"),
        ("oai:dnet:6", 'two\n(lines), "quoted"'),
        ("oai:dnet:7", " padded "),
    ]


def test_long_lines_and_values_are_not_truncated(spark, tmp_path):
    tuples = [f"({number},'{number}','r')" for number in range(20_000)] + [
        "(0,'long','" + r"ab\'" * 50_000 + "')"
    ]
    (tmp_path / "dump.sql").write_text(f"INSERT INTO `t` VALUES {','.join(tuples)};\n")
    mapping = dict(
        convert_dumps(
            spark, [str(tmp_path / "dump.sql")], str(tmp_path / "out")
        ).collect()
    )
    assert len(mapping) == len(tuples) and mapping["oai:dnet:long"] == "ab'" * 50_000


def test_mapping_csv_round_trips_special_values(spark, tmp_path):
    records = [
        "",
        " a ",
        'say "hi"',
        "a,b",
        "back\\",
        '\\"',
        "#c",
        "two\nlines",
        "cr\r\nlf\r",
        "NULL",
        '""',
    ]
    mapping_df = make_df(
        spark,
        "identifier string, record string",
        [(f"id{text}", text) for text in records],
    )
    write_mapping(mapping_df.coalesce(1), str(tmp_path / "out"))
    assert (
        next(tmp_path.glob("out/*.csv")).read_text().startswith("identifier,record\n")
    )
    assert collect_sorted_rows(
        read_mapping(spark, str(tmp_path / "out"))
    ) == collect_sorted_rows(mapping_df)


def test_malformed_map_file_is_reported(spark, tmp_path, caplog):
    (tmp_path / "good.csv").write_text("a,b\n a , c\n")
    (tmp_path / "bad.csv").write_text("a,b\n\nc\n")
    entries_df = load_map_files(spark, str(tmp_path))
    assert collect_sorted_rows(entries_df) == [
        ("bad.csv", "a", "b", 1, False),
        ("good.csv", "a", "c", 2, True),
    ]
    assert (
        "bad.csv has 2 malformed lines, the first at line 2" in caplog.text
        and "good.csv" not in caplog.text
    )


def test_delivery_stops_after_three_consecutive_failures_and_resumes(spark, tmp_path):
    endpoint_states = ["ok", "down", "down", "ok", "down", "down", "down", "ok", "ok"]
    rows = [
        ("f", batch_no, [state, str(batch_no)])
        for batch_no, state in enumerate(endpoint_states, 1)
    ]
    batches_df = make_df(
        spark, "file_name string, batch_no long, requests array<string>", rows
    )
    call_log = tmp_path / "calls"

    def deliver(recovered: bool) -> list[tuple]:
        def fake_endpoint(payload: str, key: str) -> dict:
            state, batch_no = json.loads(payload)["requests"]
            with open(call_log, "a") as log_file:
                log_file.write(batch_no)
            if state == "down" and not recovered:
                raise ConnectionError("refused")
            return {"tracked": 1, "invalid": 1}

        totals_df = deliver_requests(
            batches_df, fake_endpoint, str(tmp_path / "receipts"), connections=1
        )
        return collect_sorted_rows(
            totals_df,
            "batches",
            "delivered",
            "failed",
            "skipped",
            "requests",
            "tracked",
            "invalid",
        )

    assert (
        deliver(recovered=False) == [(9, 2, 5, 2, 18, 2, 2)]
        and call_log.read_text() == "1234567"
    )
    for _ in range(2):
        assert (
            deliver(recovered=True) == [(9, 9, 0, 0, 18, 9, 9)]
            and call_log.read_text() == "1234567" + "2356789"
        )


@pytest.mark.parametrize("connections", [1, 4, 8])
def test_failure_limit_applies_per_file_for_any_connection_count(
    spark, tmp_path, connections
):
    outages = {"stops": {5, 6, 7}, "ends badly": {23, 24}, "ends well": {1}}
    rows = [
        (name, batch_no, ["a request"], batch_no in failing_batches)
        for name, failing_batches in outages.items()
        for batch_no in range(1, 25)
    ]

    def fake_endpoint(payload: str, key: str, down: bool) -> dict:
        if down:
            raise ConnectionError("refused")
        return {"tracked": 1, "invalid": None}

    batches_df = make_df(
        spark,
        "file_name string, batch_no long, requests array<string>, down boolean",
        rows,
    )
    totals_df = deliver_requests(batches_df, fake_endpoint, str(tmp_path), connections)
    actual = collect_sorted_rows(
        totals_df, "file_name", "delivered", "failed", "skipped", "tracked"
    )
    assert actual == [
        ("ends badly", 22, 2, 0, 22),
        ("ends well", 23, 1, 0, 23),
        ("stops", 4, 3, 17, 4),
    ]


def test_http_endpoint_posts_json_and_accepts_only_status_200(monkeypatch):
    sent_requests, statuses = [], iter([200, 204])

    def fake_urlopen(request, timeout):
        sent_requests.append(request)
        response = io.BytesIO(b'{"tracked": 2, "invalid": 0}')
        response.status = next(statuses)
        return response

    monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
    post = http_endpoint("https://tracker.example/track")
    assert post('{"requests": []}', "key")["tracked"] == 2
    assert (sent_requests[0].method, sent_requests[0].data) == (
        "POST",
        b'{"requests": []}',
    )
    assert sent_requests[0].get_header("Content-type") == "application/json"
    with pytest.raises(HTTPException):
        post("{}", "key")
