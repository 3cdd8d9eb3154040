"""Builders for small test inputs. All comments, log lines and messages are synthetic."""

import datetime as dt
import json
from pathlib import Path
from xml.sax.saxutils import quoteattr

import pyarrow as pa
import pyarrow.parquet as pq

from footfall.sources.comments import COMMENT_SCHEMA

TEXT = pa.string()
NUMBER = pa.int64()
CLOCK = pa.timestamp("us")
TABLES = {
    "forum_comments": {
        field.name: TEXT if field.dataType.typeName() == "string" else NUMBER
        for field in COMMENT_SCHEMA
    },
    "comment_lines": {"line_id": NUMBER, "src_file": TEXT, "line": TEXT},
    "manifests": {"manifest_id": NUMBER, "xml_text": TEXT},
    "archive_files": {"fname": TEXT, "file_bytes": pa.binary()},
    "access_lines": {"line_id": NUMBER, "log_file": TEXT, "line": TEXT},
    "portal_lines": {"line_id": NUMBER, "log_file": TEXT, "line": TEXT},
    "visitor_reviews": {
        "review_id": NUMBER,
        "ip1": TEXT,
        "agent": TEXT,
        "judged_as": TEXT,
    },
    "country_lines": {"line": TEXT},
    "ip_ranges": {"ip_start": NUMBER, "ip_end": NUMBER, "cca2": TEXT},
    "agent_rules": {
        "rule_id": NUMBER,
        "kind": TEXT,
        "regex": TEXT,
        "family_name": TEXT,
    },
    "feed_messages": {
        "message_id": NUMBER,
        "channel": TEXT,
        "published_at": CLOCK,
        "received_at": CLOCK,
        "payload": TEXT,
    },
    "feed_routes": {"channel": TEXT, "feed_number": NUMBER, "topic": TEXT},
    "orders": {"o_orderkey": NUMBER, "o_orderstatus": TEXT},
}


def write_table(path: Path, name: str, rows: list) -> None:
    """Write tuples or dicts to a Parquet file using the schema of the snapshot table `name`."""
    records = [
        row if isinstance(row, dict) else dict(zip(TABLES[name], row)) for row in rows
    ]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, pa.schema(TABLES[name])), path)


def write_snapshot(folder: Path, **tables: list) -> str:
    """Write a snapshot, leaving any unspecified tables empty."""
    for name in TABLES:
        write_table(folder / f"{name}.parquet", name, tables.get(name, []))
    return str(folder)


def write_files(folder: Path, files: dict[str, bytes | str]) -> str:
    folder.mkdir(parents=True, exist_ok=True)
    for name, content in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(
            content.encode() if isinstance(content, str) else content
        )
    return str(folder)


def epoch(utc_time: str) -> str:
    return str(
        int(dt.datetime.fromisoformat(utc_time).replace(tzinfo=dt.UTC).timestamp())
    )


def comment(id: str, **changes) -> dict:
    return {
        "id": id,
        "link_id": "t3_x",
        "parent_id": "t3_x",
        "author": "ann",
        "subreddit": "tea",
        "created_utc": epoch("2014-06-01 12:00"),
        "retrieved_on": 1_500_000_000,
        "score": 1,
        "controversiality": 0,
        "body": "some words",
    } | changes


def record(id: str, **changes) -> str:
    return json.dumps(comment(id, **changes))


def log_line(
    ip: str = "10.0.0.1",
    agent: str = "Firefox/1 Linux",
    time: str = "16/Nov/2015:10:00:00 +0000",
    endpoint: str = "/",
    code: int = 200,
    size: int | str = 10,
    referrer: str = "-",
    duration: str = "0.5",
) -> str:
    return (
        f'192.0.2.1 - - [{time}]  "GET {endpoint} HTTP/1.1" {code} {size} "{referrer}" "{agent}" '
        f'{duration} "{ip}, 192.0.2.2, 192.0.2.3, 192.0.2.4"'
    )


def entry(name: str, size: int | str | None = None, md5: str | None = None) -> str:
    children = {"size": size, "md5": md5}
    tags = (
        f"<{tag}>{text}</{tag}>" for tag, text in children.items() if text is not None
    )
    return f"<file name={quoteattr(name)}>{''.join(tags)}</file>"


def manifest(*entries: str) -> str:
    return f"<files>{''.join(entries)}</files>"


def message(
    id: int,
    payload: str | None,
    channel: str = "probes",
    published: str = "2017-02-27 10:00",
    delay: float = 1,
) -> tuple:
    published_at = dt.datetime.fromisoformat(published)
    return (
        id,
        channel,
        published_at,
        published_at + dt.timedelta(seconds=delay),
        payload,
    )
