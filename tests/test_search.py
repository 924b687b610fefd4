"""Tests for indexing documents in a search cluster."""

import io
import json
import urllib.request
from urllib.error import HTTPError

import pytest
from pyspark.sql import functions as F

from shelfmeter.operators.documents import build_documents, diff_documents
from shelfmeter.queries.inputs import identifier_rules
from shelfmeter.sources.search import SearchCluster, http_transport, index_definition
from shelfmeter.workspace import snapshot
from tests.made_up import make_event, make_site, make_visit
from tests.stand_ins import folder_transport, read_indexed_documents
from tests.support import collect_sorted_rows


@pytest.fixture
def documents(spark, tables):
    events = [
        *(make_event(1, item) for item in ("a", "b", "slow", "bad")),
        make_event(2, "a", idsite=2),
    ]
    data = tables(
        stored_visits=[make_visit(1), make_visit(2, idsite=2)],
        stored_events=events,
        site_sources=[make_site(1), make_site(2)],
    )
    return snapshot(
        build_documents(data.traffic(), identifier_rules(spark, data.folder))
    )


def test_upsert_is_idempotent(documents, tmp_path):
    cluster = SearchCluster(folder_transport(tmp_path), bulk_size=3, retry_pauses=(0,))
    for _ in range(2):
        report_df = cluster.upsert(documents)
        assert collect_sorted_rows(report_df, "index_name", "accepted", "rejected") == [
            ("usage-1", 3, 1),
            ("usage-2", 1, 0),
        ]
        assert read_indexed_documents(tmp_path) == [
            ("usage-1", "a", 1),
            ("usage-1", "b", 1),
            ("usage-1", "slow", 1),
            ("usage-2", "a", 1),
        ]
    assert "mapper_parsing_exception" in report_df.filter("rejected > 0").first().error
    assert (
        json.loads((tmp_path / "usage-2" / "definition").read_text())
        == index_definition()
    )


def test_applying_diff_updates_and_deletes_documents(documents, tmp_path):
    cluster = SearchCluster(folder_transport(tmp_path), bulk_size=3, retry_pauses=())
    assert collect_sorted_rows(cluster.upsert(documents), "rejected") == [(0,), (2,)]
    updated_df = documents.filter("identifier = 'a'").withColumn(
        "views", F.col("idsite")
    )
    cluster.apply(diff_documents(documents, updated_df))
    assert read_indexed_documents(tmp_path) == [
        ("usage-1", "a", 1),
        ("usage-2", "a", 2),
    ]


def test_upsert_raises_if_index_creation_fails(documents):
    with pytest.raises(ConnectionError, match="invalid_index_name"):
        SearchCluster(
            lambda method, path, body: {"error": "invalid_index_name"}
        ).upsert(documents)


def test_http_transport_authenticates_and_distinguishes_client_from_server_errors(
    monkeypatch,
):
    sent_requests = []
    statuses = iter([200, 429, 503])

    def fake_urlopen(request, timeout):
        sent_requests.append(request)
        if (status := next(statuses)) != 200:
            raise HTTPError(request.full_url, status, "", {}, io.BytesIO(b"too busy"))
        return io.BytesIO(b'{"items": []}')

    monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
    # Dummy credentials for testing only.
    transport = http_transport("https://search.example/", "a", "b")
    assert transport("POST", "_bulk", "") == {"items": []}
    assert (
        sent_requests[0].full_url,
        sent_requests[0].get_header("Authorization"),
    ) == ("https://search.example/_bulk", "Basic YTpi")
    assert transport("POST", "_bulk", "") == {"status": 429, "error": "too busy"}
    with pytest.raises(HTTPError):
        transport("POST", "_bulk", "")
