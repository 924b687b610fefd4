"""Send request batches from the executors to the tracker's bulk endpoint."""

from __future__ import annotations

import json
import urllib.request
from collections.abc import Callable, Iterator, Mapping
from http.client import HTTPException

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from shelfmeter.schemas import BIGINT, TEXT, schema

# Takes a JSON payload and its idempotency key, and returns the tracker's response with `tracked` and
# `invalid` counts. Raises OSError, HTTPException or ValueError if delivery fails.
# Any extra batch columns, such as a per-batch destination, are passed as keyword arguments.
Endpoint = Callable[..., Mapping]

FAILURE_LIMIT = 3
RECEIPTS = schema(
    file_name=TEXT,
    batch_no=BIGINT,
    key=TEXT,
    requests=BIGINT,
    status=TEXT,
    tracked=BIGINT,
    invalid=BIGINT,
    error=TEXT,
)


def http_endpoint(url: str, timeout_seconds: float = 60) -> Endpoint:
    """Create an endpoint that POSTs to `url`, with an idempotency key so a proxy can deduplicate batches."""

    def post(payload: str, key: str) -> Mapping:
        headers = {"Content-Type": "application/json", "Idempotency-Key": key}
        request = urllib.request.Request(url, payload.encode(), headers, method="POST")
        with urllib.request.urlopen(request, timeout=timeout_seconds) as response:
            if response.status != 200:
                raise HTTPException(f"status {response.status}")
            return json.load(response)

    return post


def build_keyed_payloads(batches: DataFrame) -> DataFrame:
    """Build each batch's JSON `payload`, `requests` count and idempotency `key` (a hash of its source and content)."""
    payload_columns = {
        "key": F.sha2(F.to_json(F.struct("file_name", "batch_no", "requests")), 256),
        "payload": F.to_json(F.struct("requests")),
        "requests": F.size("requests").cast("bigint"),
    }
    return batches.withColumns(payload_columns)


def send_payloads(
    payloads: DataFrame,
    endpoint: Endpoint,
    connections: int,
    failure_limit: int = FAILURE_LIMIT,
) -> DataFrame:
    """Return one receipt per payload, with status 'delivered', 'failed' or 'skipped'.

    Payloads are sent when the result is evaluated. Each file's batches are sent in order, and the remaining ones
    are skipped after `failure_limit` consecutive failures. Up to `connections` files are sent concurrently, which
    does not affect the results. A Spark task retry resends that task's files.
    """
    receipt_schema = to_arrow_schema(RECEIPTS)
    extra_columns = payloads.drop("payload", *RECEIPTS.names).columns

    def try_send(row: dict) -> dict:
        try:
            response = dict(
                endpoint(
                    row["payload"],
                    row["key"],
                    **{name: row[name] for name in extra_columns},
                )
            )
            return {
                "status": "delivered",
                **{
                    field: int(response.get(field) or 0)
                    for field in ("tracked", "invalid")
                },
            }
        except (OSError, HTTPException, ValueError, TypeError) as error:
            return {"status": "failed", "error": str(error)}

    def send_partition(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        current_file, consecutive_failures = None, 0
        for record_batch in record_batches:
            receipts = []
            for index in range(record_batch.num_rows):
                row = record_batch.slice(index, 1).to_pylist()[0]
                if row["file_name"] != current_file:
                    current_file = row["file_name"]
                    consecutive_failures = 0
                result = (
                    try_send(row)
                    if consecutive_failures < failure_limit
                    else {"status": "skipped"}
                )
                consecutive_failures = (
                    0 if result["status"] == "delivered" else consecutive_failures + 1
                )
                del row["payload"]
                receipts.append({"tracked": 0, "invalid": 0, **row, **result})
            yield pa.RecordBatch.from_pylist(receipts, receipt_schema)

    partitioned_by_file = payloads.repartitionByRange(connections, "file_name")
    return partitioned_by_file.sortWithinPartitions("file_name", "batch_no").mapInArrow(
        send_partition, RECEIPTS
    )
