"""A file-backed fake search cluster, so that tests can run without a server."""

import json
from pathlib import Path


def folder_transport(folder: Path, bulk_limit: int = 3):
    """Return a transport that stores documents as files. Item 'slow' gets a 429 once; item 'bad' always gets a 400."""

    def index_document(path: Path, source: str) -> dict:
        identifier = json.loads(source)["identifier"]
        attempt_marker = path.with_suffix(".tried")
        if identifier == "bad":
            return {"status": 400, "error": {"type": "mapper_parsing_exception"}}
        if identifier == "slow" and not attempt_marker.exists():
            attempt_marker.touch()
            return {"status": 429, "error": {"type": "rejected_execution_exception"}}
        path.write_text(source)
        return {"status": 200}

    def handle_request(method: str, path: str, body: str) -> dict:
        if method == "PUT":
            if (folder / path).exists():
                return {
                    "status": 400,
                    "error": {"type": "resource_already_exists_exception"},
                }
            (folder / path).mkdir()
            (folder / path / "definition").write_text(body)
            return {"acknowledged": True}
        lines, items = iter(body.splitlines()), []
        for line in lines:
            ((action, metadata),) = json.loads(line).items()
            document_path = folder / metadata["_index"] / f"{metadata['_id']}.json"
            if action == "delete":
                document_path.unlink(missing_ok=True)
            items.append(
                {
                    action: (
                        {"status": 200}
                        if action == "delete"
                        else index_document(document_path, next(lines))
                    )
                }
            )
        assert body.endswith("\n") and len(items) <= bulk_limit
        return {"items": items}

    return handle_request


def read_indexed_documents(folder: Path) -> list[tuple]:
    documents = [
        (path.parent.name, json.loads(path.read_text()))
        for path in folder.glob("*/*.json")
    ]
    return sorted(
        (index, document["identifier"], document["views"])
        for index, document in documents
    )
