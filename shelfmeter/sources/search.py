"""Send documents to a search cluster's bulk API from the executors, or export them as bulk request files."""

from __future__ import annotations

import json
import time
import urllib.request
from base64 import b64encode
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from http import HTTPStatus
from itertools import islice
from urllib.error import HTTPError

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, DataType, StructType

from shelfmeter.operators.documents import changed_documents, document_schema
from shelfmeter.operators.ordering import with_running_aggregates
from shelfmeter.schemas import BIGINT, DATE, TEXT, schema
from shelfmeter.settings import DEFAULT_SETTINGS, Settings
from shelfmeter.sources.index import KEEP_NULLS, with_index_name
from shelfmeter.workspace import checkpoint, staged

# Search cluster defaults: documents per bulk request, index settings and field type mappings.
BULK_SIZE = 10_000
_INDEX_SETTINGS = {"index": {"number_of_shards": 1, "number_of_replicas": 1}}
_FIELD_TYPES = {TEXT: "keyword", BIGINT: "long", DATE: "date"}

_OUTCOMES = schema(index_name=TEXT, error=TEXT)

# Takes an HTTP method, a path and a body, and returns the cluster's response.
Transport = Callable[[str, str, str], Mapping]


def index_definition(settings: Settings = DEFAULT_SETTINGS) -> dict:
    """Build the request body that creates a site's index in the search cluster."""
    properties = {
        **_mapping_properties(document_schema(settings)),
        "identifier": {"type": "text"},
    }
    return {"settings": _INDEX_SETTINGS, "mappings": {"properties": properties}}


def _mapping_properties(fields: StructType) -> dict:
    def to_field_mapping(dtype: DataType) -> dict:
        if isinstance(dtype, ArrayType):
            return {
                "type": "nested",
                "properties": _mapping_properties(dtype.elementType),
            }
        return {"type": _FIELD_TYPES[dtype]}

    return {field.name: to_field_mapping(field.dataType) for field in fields}


def _action_line(operation: str) -> Column:
    metadata = F.struct(F.col("index_name").alias("_index"), F.col("id").alias("_id"))
    return F.to_json(F.struct(metadata.alias(operation)))


def _index_lines(settings: Settings) -> Column:
    """Build the bulk action and source lines that upsert a document by id."""
    source = F.to_json(F.struct(*document_schema(settings).names), KEEP_NULLS)
    return F.concat_ws("\n", _action_line("index"), source)


def export_bulk_requests(
    documents: DataFrame,
    folder: str,
    settings: Settings = DEFAULT_SETTINGS,
    bulk_size: int = BULK_SIZE,
) -> None:
    """Export index definitions and bulk requests as files that are ready to send to a search cluster.

    `definitions/index_name=*` holds the body that creates each index. `requests/index_name=*/request_no=*`
    holds one bulk request each, of up to `bulk_size` documents. Only an index's last request may be partial.
    """
    actions = with_index_name(documents, settings).select(
        "index_name", "id", _index_lines(settings).alias("lines")
    )
    with staged(documents.sparkSession, actions) as actions:
        body = F.lit(json.dumps(index_definition(settings)))
        definitions = actions.select("index_name").distinct().withColumn("body", body)
        definitions.write.partitionBy("index_name").text(f"{folder}/definitions")

        # Ids are hashes, so their prefixes split an index's documents into evenly sized buckets.
        bucket = F.substring("id", 1, 3)
        numbered = with_running_aggregates(
            actions,
            ["index_name"],
            bucket,
            ["id", "lines"],
            totals={"earlier": F.lit(1)},
        )
        request_no = F.call_function("div", F.col("earlier"), F.lit(bulk_size)) + 1
        request_keys = ["index_name", "request_no"]
        requests = numbered.select(
            "index_name", request_no.alias("request_no"), "lines"
        ).repartition(*request_keys)
        requests.write.partitionBy(*request_keys).text(f"{folder}/requests")


def read_bulk_requests(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Read the documents in exported bulk requests, each with its `index_name` and `request_no`."""
    read_schema = schema(document_schema(settings), index_name=TEXT, request_no=BIGINT)
    lines = (
        spark.read.schema(read_schema)
        .option("mode", "FAILFAST")
        .json(f"{folder}/requests")
    )
    return lines.where(F.col("id").isNotNull())


def http_transport(
    url: str,
    username: str | None = None,
    password: str | None = None,
    timeout_seconds: float = 120,
) -> Transport:
    """Create a transport to the cluster at `url`. It returns HTTP 400 and 429 errors and raises all others."""
    headers = {"Content-Type": "application/json"}
    if username:
        headers["Authorization"] = (
            "Basic " + b64encode(f"{username}:{password or ''}".encode()).decode()
        )

    def send_request(method: str, path: str, body: str) -> Mapping:
        request = urllib.request.Request(
            f"{url.rstrip('/')}/{path}", body.encode(), headers, method=method
        )
        try:
            with urllib.request.urlopen(request, timeout=timeout_seconds) as response:
                return json.load(response)
        except HTTPError as error:
            if error.code not in (HTTPStatus.BAD_REQUEST, HTTPStatus.TOO_MANY_REQUESTS):
                raise
            return {
                "status": error.code,
                "error": error.read().decode(errors="replace"),
            }

    return send_request


@dataclass(frozen=True)
class SearchCluster:
    """Writes each document to its site's index, using up to `connections` concurrent connections.

    Actions address documents by id, so Spark task retries are idempotent. Throttled actions (HTTP 429)
    are retried after each backoff delay in `retry_pauses`, in seconds.
    """

    transport: Transport
    settings: Settings = DEFAULT_SETTINGS
    connections: int = 4
    bulk_size: int = BULK_SIZE
    retry_pauses: tuple[float, ...] = (1, 5, 25)

    def upsert(self, documents: DataFrame) -> DataFrame:
        """Upsert `documents`. Return the `accepted` and `rejected` counts and a sample `error` per index."""
        return self._send(documents, _index_lines(self.settings))

    def apply(self, diff: DataFrame) -> DataFrame:
        """Apply the inserts, updates and deletes from `diff_documents`. Return the same report as `upsert`."""
        delete_line = F.when(F.col("operation") == "delete", _action_line("delete"))
        return self._send(
            changed_documents(diff), delete_line.otherwise(_index_lines(self.settings))
        )

    def _send(self, documents: DataFrame, lines: Column) -> DataFrame:
        actions = with_index_name(documents, self.settings).select(
            "index_name", lines.alias("lines")
        )
        with staged(documents.sparkSession, actions) as actions:
            for (name,) in actions.select("index_name").distinct().collect():
                self._create_index(name)
            sender = _make_bulk_sender(
                self.transport, self.bulk_size, self.retry_pauses
            )
            outcomes = actions.coalesce(self.connections).mapInArrow(sender, _OUTCOMES)
            counts = [
                F.count_if(F.col("error").isNull()).alias("accepted"),
                F.count("error").alias("rejected"),
            ]
            return checkpoint(
                outcomes.groupBy("index_name").agg(
                    *counts, F.min("error").alias("error")
                )
            )

    def _create_index(self, name: str) -> None:
        error = self.transport(
            "PUT", name, json.dumps(index_definition(self.settings))
        ).get("error")
        if error is not None and "resource_already_exists_exception" not in str(error):
            raise ConnectionError(
                f"the search cluster did not create the index {name}: {error}"
            )


def require_accepted(report: DataFrame) -> DataFrame:
    """Return a `SearchCluster` report unchanged, or raise ConnectionError if any documents were rejected."""
    if failure := report.where(F.col("rejected") > 0).first():
        raise ConnectionError(
            f"the index {failure.index_name} rejected {failure.rejected} documents: {failure.error}"
        )
    return report


def _make_bulk_sender(
    transport: Transport, bulk_size: int, retry_delays: tuple[float, ...]
) -> Callable:
    """Build a `mapInArrow` function that sends (index_name, lines) rows and yields the outcome of each."""

    def post_bulk(actions: list[dict]) -> list[Mapping]:
        response = transport(
            "POST", "_bulk", "".join(f"{action['lines']}\n" for action in actions)
        )
        if "items" not in response:
            return [{"error": "an answer without items", **response}] * len(actions)
        return [result for item in response["items"] for result in item.values()]

    def send_with_retries(
        actions: list[dict], delays: tuple[float, ...]
    ) -> Iterator[dict]:
        throttled = []
        for action, result in zip(actions, post_bulk(actions), strict=True):
            if delays and result.get("status") == HTTPStatus.TOO_MANY_REQUESTS:
                throttled.append(action)
            else:
                yield {
                    "index_name": action["index_name"],
                    "error": str(result["error"]) if "error" in result else None,
                }
        if throttled:
            time.sleep(delays[0])
            yield from send_with_retries(throttled, delays[1:])

    outcome_schema = to_arrow_schema(_OUTCOMES)

    def send_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending = (action for batch in batches for action in batch.to_pylist())
        while actions := list(islice(pending, bulk_size)):
            yield pa.RecordBatch.from_pylist(
                list(send_with_retries(actions, retry_delays)), outcome_schema
            )

    return send_partition
