"""An edge-case snapshot. All rows, including the corrupt ones, are synthetic test data."""

import bz2
import hashlib
from ipaddress import IPv4Address

from tests.builders import comment, entry, epoch, log_line, manifest, message, record

# Archives defined below that cannot be fully decompressed.
CORRUPT_ARCHIVES = {
    f"s/2014/{name}.bz2"
    for name in ("cut", "flipped", "later-stream", "padded", "not-compressed", "shrunk")
}


def _build_comments() -> list[dict]:
    timestamps = [
        "",
        None,
        "0",
        "-1",
        "soon",
        "1400000000.0",
        "1400000000000",
        " 1400000000",
        "١٢٣",
    ]
    timestamps += ["9999999999", "1400000000\n", "0000000001"]
    year_boundaries = [
        "2013-12-31 23:59:59",
        "2014-01-01 00:00",
        "2014-12-31 23:59:59",
        "2015-01-01 00:00",
    ]
    dst_transitions = ["2014-03-09 09:59:59", "2014-03-09 10:00"]
    dst_transitions += ["2014-11-02 08:30", "2014-11-02 09:30"]
    timestamps += [epoch(time) for time in year_boundaries + dst_transitions]
    rows = [
        comment(f"t{n}", created_utc=time, score=1000)
        for n, time in enumerate(timestamps)
    ]

    score_cases = [
        (-201, "a"),
        (-200, None),
        (2000, "🙂é"),
        (2001, "b"),
        (None, "c"),
        (999, ""),
    ]
    score_cases += [(5, "ab"), (5, "abcd"), (5, None), (-(2**63), "least")]
    rows += [
        comment(
            f"s{n}",
            link_id="t3_s",
            created_utc=epoch("2011-05-05"),
            score=score,
            body=body,
        )
        for n, (score, body) in enumerate(score_cases)
    ]
    rows += [comment("copy", score=999)] * 3
    rows += [
        comment(
            "edited", retrieved_on=1, body="first draft", subreddit="gone", score=7
        ),
        comment(
            "edited", retrieved_on=2, body="[deleted]", author="[deleted]", score=None
        ),
        comment("moved", created_utc=epoch("2008-01-01")),
        comment(
            "loud",
            subreddit="Tea",
            controversiality=1,
            body="ÉCLAIR éclair don't x1y abc_def",
        ),
        dict.fromkeys(comment("bare")) | {"id": "bare", "retrieved_on": 1},
        comment("", parent_id="t1_copy", subreddit="", author="", link_id=""),
        comment("under-empty", parent_id="t1_"),
        comment("orphan", parent_id="t1_nobody", author="bob"),
        comment("orphan-reply", parent_id="t1_orphan", link_id="t3_elsewhere"),
        comment("odd-parent", parent_id="t2_copy"),
        comment("self", parent_id="t1_self"),
        comment("ring1", parent_id="t1_ring2", author="bob"),
        comment("ring2", parent_id="t1_ring1", link_id=None),
        comment("off-ring", parent_id="t1_ring2", author="cy"),
    ]
    rows += [
        comment(
            f"deep{n}",
            parent_id=f"t1_deep{n - 1}" if n else "t3_x",
            author=f"talker{n % 3}",
        )
        for n in range(70)
    ]
    authors_by_subreddit = {
        "a": "1234",
        "b": "2345",
        "c": "3456",
        "d": "12",
        "e": "789",
        "f": "789",
    }
    rows += [
        comment(
            f"m{name}{author}",
            subreddit=name,
            author=author,
            created_utc=epoch("2013-02-02"),
        )
        for name, authors in authors_by_subreddit.items()
        for author in authors
    ]
    rows += [
        comment(
            f"y{year}{n}", subreddit=f"club{n:02}", created_utc=epoch(f"{year}-07-07")
        )
        for year, subreddit_numbers in ((2013, range(25)), (2014, range(3, 30)))
        for n in subreddit_numbers
    ]
    return rows


def _build_delivery_lines() -> list[str]:
    return [
        "",
        " \t",
        "null",
        "17",
        '"id"',
        "<html>busy</html>",
        f"[{record('in-array')}]",
        record("cut")[:-5],
        record("junk") + " junk",
        record("twice") + record("twice"),
        record("listed") + "," + record("listed"),
        "{'id': 'single-quoted'}",
        "{}",
        '{"id": null}',
        '{"id": 5}',
        '{"id": true}',
        '{"ID": "upper"}',
        '{"nested": {"id": "inner"}, "rare": [1], "ratio": 1, "never": null, "mixed": 1}',
        '{"id": "5", "body": "true", "author": "{}", "ratio": 1.5, "mixed": false}',
        '{"id": "first", "id": "last", "score": 1, "score": "x", "body": 1, "body": "kept"}',
        '{"id": "huge", "score": 9223372036854775808, "retrieved_on": 1e3, "created_utc": 1.5}',
        f"  {record('padded', body='')}\t",
        record(
            "types",
            body={"a": 1},
            author=["ann"],
            link_id=7,
            score="12",
            controversiality=True,
        ),
        record("number-time", created_utc=1400000000, body='q"\\\n\u0000🙂'),
        record("negative-time", created_utc=-5),
        record("copy", body="same fetch time, so the stored row stays"),
        record("edited", retrieved_on=1),
        record("loud", retrieved_on=None),
        record(
            "moved",
            retrieved_on=1_600_000_000,
            created_utc=epoch("2009-01-01"),
            score=None,
        ),
        record("bare", retrieved_on=2),
        record("new", retrieved_on=None, body="earlier line"),
        record("new", retrieved_on=None, body="later line"),
        record("again"),
        record("again"),
    ]


def _build_nested_records() -> list[str]:
    return [
        record(
            "n1",
            ID="upper",
            year="MMXIV",
            at={"x": 1, "X": [1, 2.5], "none": {}},
            gaps=[None],
        ),
        record("n2", at={"x": "one"}, mixed=[1, {"a": 2}], **{"a.b `c`": True, "": 1}),
    ]


def _build_archives() -> tuple[list[str], dict[str, bytes]]:
    bodies = [hashlib.sha256(bytes(n)).hexdigest() for n in range(60)]
    lines = "".join(f"{record(f'a{n}', body=body)}\n" for n, body in enumerate(bodies))
    archive = bz2.compress(lines.encode())
    files = {
        "s/2014/whole.bz2": archive,
        "s/2014/two streams & 100%+[x].bz2": bz2.compress(f"{record('x')}\n".encode())
        * 2,
        "s/2014/cut.bz2": archive[:-4],
        "s/2014/flipped.bz2": archive[:200] + bytes([archive[200] ^ 1]) + archive[201:],
        "s/2014/later-stream.bz2": archive + archive[:5] + b"?" + archive[6:] + archive,
        "s/2014/padded.bz2": archive + bytes(8),
        "s/2014/_underscore.bz2": archive,
        "s/2014/.old/varied.bz2": bz2.compress(
            "\n".join([*_build_delivery_lines(), *_build_nested_records()]).encode()
        ),
        "s/2014/not-compressed.bz2": record("plain").encode(),
        "s/2014/empty.bz2": b"",
        "s/2014/é.bz2.txt": f"{record('text', created_utc='never')}\r\nbroken\n".encode(),
        "s/2014/one-chunk.bz2.txt": b" " * 1024,
        "s/2014/two-chunks.bz2.txt": b" " * 1025,
        "s/2014/one-byte.bz2.txt": b" ",
        "s/2014/shrunk.bz2": archive[:50],
        "s/2013/clash.bz2": archive,
        "s/2015/unlisted.bz2": archive,
        "top.bz2": archive,
        "s/notes.txt": b"no archive",
    }
    digest = hashlib.md5(archive).hexdigest()
    entries_with_size = [
        entry(name, len(data)) for name, data in files.items() if "2014" in name
    ]
    manifests = [
        manifest(
            *entries_with_size,
            entry("s/2014/shrunk.bz2", 51),
            entry("s/notes.txt", "many"),
        ),
        manifest(
            entry("top.bz2", md5=f" {digest.upper()} "),
            entry("top.bz2", md5="stale"),
            entry("s/2014/whole.bz2", "\n 007 ", md5="stale"),
            entry("s/2014/cut.bz2", -1, md5=" "),
            entry("s/2013/clash.bz2"),
            entry("redo/2013/clash.bz2"),
            entry("../outside.bz2"),
            entry("s/UPPER.BZ2", 10**18),
            "<file><size>1</size></file>",
        ),
        manifest(
            *(
                entry(f"big/{n}.bz2", n)
                for n in (2_999_999_999, 3 * 10**9, 5_242_880_001)
            )
        ),
        manifest(entry("s/2015/unlisted.bz2"))[:-3],
        "",
    ]
    return manifests, files


def _build_log_lines() -> list[str]:
    addresses = "10.0.0.0 10.255.255.255 11.0.0.0 010.000.000.001 10.0.0.256 10.0.0 ::1 - 10.0.0.13"
    addresses += (
        " 10.1.0.0 10.1.0.9 10.1.0.16 10.1.1.0 10.2.0.1 10.3.0.1 10.4.0.1 10.5.0.1"
    )
    addresses += " 255.255.255.255 12.0.0.5 0.0.0.0"
    timestamps = [
        "31/Nov/2015:10:00:00 +0000",
        "16/nOV/2015:23:30:00 -0800",
        "16/Nov/2015:24:00:00 +0000",
        "16/Nov/2015:10:00:00 +1800",
        "16/Nov/2015:10:00:00 -1801",
        "16/Nov/2015:10:00:00 -0030",
        "16/Nov/2015:10:00:00 +0060",
        "6/Nov/2015:10:00:00 +0000",
        "16/Nov/0000:10:00:00 +0000",
        "29/Feb/2016:00:00:00 +0000",
        "31/Dec/1969:23:59:59 +0000",
        "16/Nov/2015:10:00:00\t+0000",
    ]
    agents = ["", "-", 'say "hi"', 'a" "b', "firefox/1", "it's ${x} \\d"]
    agents += ["Firefox/1 Edge/2", "a\u2028b"]
    referrers = ["HTTP://WWW.Example.org:80/x", "https://example.org?q"]
    referrers += ["", "http:///x", "ftp://a/b"]
    lines = [log_line(ip=address) for address in addresses.split()]
    lines += [log_line(time=time) for time in timestamps]
    lines += [log_line(agent=agent) for agent in agents]
    lines += [log_line(referrer=referrer) for referrer in referrers]
    lines += [
        log_line(size=2**63, endpoint="/huge?x=1?y", code=500, duration="-"),
        log_line(size="007", endpoint="?only", code=404, duration="1e3"),
        log_line(endpoint="/A", code=399, duration="2"),
        log_line(size="-"),
        log_line().replace("]  ", "] "),
        log_line().replace(", 192.0.2.4", ""),
        log_line() + " ",
        log_line()[:40],
        '10.0.0.1 - 7 [14/Aug/2015:00:05:15 -0800] "GET /a+b HTTP/1.1" 200 288',
        f'10.0.0.1 - - [32/Aug/2015:00:05:15 +0000] "GET / HTTP/1.1" 200 {2**64}',
        "",
        "  ",
    ]
    # One visitor across a week boundary. The last line arrives late and merges two sessions.
    visit_times = [
        "22/Nov/2015:23:15:00",
        "23/Nov/2015:00:15:00",
        "23/Nov/2015:00:15:00",
    ]
    visit_times += [
        "23/Nov/2015:00:45:01",
        "07/Dec/2015:08:00:00",
        "22/Nov/2015:23:45:00",
    ]
    visit_lines = [
        log_line("10.9.9.9", time=f"{time} +0000", endpoint=f"/{n}")
        for n, time in enumerate(visit_times)
    ]
    return visit_lines[:-1] + lines + visit_lines[-1:]


def _build_messages() -> list[tuple]:
    empty_payloads = [
        None,
        "",
        " \n",
        "null",
        "false",
        "0",
        "-0.0",
        "0e7",
        '""',
        "[ ]",
        "{\n}",
        " {} ",
    ]
    other_payloads = [
        "true",
        "0.1",
        '" "',
        '"0"',
        "[0]",
        "00",
        "{} {}",
        '{"a":',
        '{"a": null}',
        "é\n🙂",
    ]
    readings = [
        '{"sensor_id": "a", "temperature": 20}',
        '{"sensor_id": "a",\n"temperature": -1.5e1, "tags": [], "at": {"x": true}}',
        '{"sensor_id": "a", "temperature": "21"}',
        '{"sensor_id": "a", "temperature": "NaN"}',
        '{"sensor_id": 7, "temperature": 21}',
        '{"sensor_id": "7", "temperature": "hot", "temperature": 3, "Temperature": true}',
    ]
    rows = [
        message(n, payload)
        for n, payload in enumerate(empty_payloads + other_payloads + readings)
    ]
    duplicated_message = message(
        100, readings[0], published="2017-02-27 00:14:59.999999", delay=600
    )
    return rows + [
        duplicated_message,
        duplicated_message,
        message(
            100, readings[0], published="2017-02-27 00:14:59.999999", delay=900 * 86400
        ),
        message(
            100, readings[0], published="2017-02-27 00:14:59.999998", delay=600.000001
        ),
        message(101, readings[0], published="2017-02-27 00:15"),
        message(100, readings[0], channel="more-probes"),
        message(102, "[1]", channel="news"),
        message(103, "{}", channel="news"),
        message(104, '{"a": 1}', channel="Probes"),
    ]


def build_edge_case_tables() -> dict[str, list]:
    manifests, files = _build_archives()
    ip_ranges = [
        ("10.0.0.0", "10.255.255.255", "NA"),
        ("10.1.0.0", "10.1.0.255", "AA"),
        ("10.1.0.8", "10.1.0.15", None),
        ("10.2.0.0", "10.3.0.5", "aa"),
        ("10.3.0.0", "10.3.255.255", "BB"),
        ("10.4.0.0", "10.4.0.1", "ZZ"),
        ("10.5.0.1", "10.5.0.0", "AA"),
        ("128.0.0.0", "255.255.255.255", "CC"),
    ]
    countries = [
        '"Nor, ""Upper""",NA,NAM',
        "Late,AA,AAB",
        "Zed,AA,AAA",
        ",AA,AAA",
        "Bare,AA",
    ]
    countries += [
        "Short,BB",
        "Short,BB",
        " Île ,CC,CCC,extra",
        "",
        "  ",
        "Nowhere,,XXX",
    ]
    return {
        "forum_comments": _build_comments(),
        "comment_lines": [
            (-n, f"part{n % 3}.json", line)
            for n, line in enumerate(_build_delivery_lines()[::-1])
        ],
        "manifests": list(enumerate(manifests)),
        "archive_files": list(files.items()),
        "access_lines": [
            (n, f"web/{n // 12} a.log", line)
            for n, line in enumerate(_build_log_lines())
        ],
        "country_lines": [(line,) for line in countries],
        "ip_ranges": [
            (int(IPv4Address(start)), int(IPv4Address(end)), code)
            for start, end, code in ip_ranges
        ],
        "agent_rules": [
            (20, "browser", "Firefox/", "Firefox"),
            (10, "browser", r"Edge/\d", "Edge"),
            (30, "browser", "^$", "Silent"),
            (40, "os", "Linux$", ' Lin,ux "x" '),
            (50, "os", r"'s \$\{x\} \\d", "It's ${odd}"),
        ],
        "feed_messages": _build_messages(),
        "feed_routes": [
            ("probes", 4, "sensors"),
            ("more-probes", 4, "sensors"),
            ("news", 3, "007"),
        ],
        "orders": list(enumerate(["O", "o", "O ", "F", "P", "", None])),
    }
