"""Adversarial test data. All values, including the malformed ones, are synthetic.

Low-cardinality columns produce many ties. Time gaps fall on both sides of every threshold, one
duplicated request makes up a third of the rows, and each column contains occasional edge cases.
"""

import random
from datetime import datetime, timedelta
from pathlib import Path

from tests.builders import (
    LOGIN,
    to_csv_line,
    hourly_file_name,
    make_line_rows,
    record,
    write_data_dir,
)

_GAP_SECONDS = (
    0,
    0,
    0,
    0,
    1,
    1,
    1,
    2,
    2,
    59,
    60,
    299,
    600,
    601,
    1799,
    1800,
    1801,
    4096,
)
_ADDRESSES = (
    "10.6.20.42",
    "10.6.20.97",
    "203.0.113.66",
    *(f"198.51.100.{n}" for n in range(9)),
)
# The last two sort differently by code point than by UTF-16 code unit.
_HOSTS = (
    "www.example.org",
    "reports.example.org",
    LOGIN["host"],
    "ａ.org",
    "\U0001f600.org",
)
_PATHS = ("/", "/a", "/a/", "/a/b", "/a/b/c/d", "/b.css", "/ａ", "/\U0001f600")
_ACCOUNTS = (
    None,
    None,
    None,
    "ann@example.org",
    " ANN@example.org ",
    "Öz@example.org",
    "cy@x.org",
)
_VERDICTS = (True, False, None)
_EDGE_CASE_VALUES = {
    "file_name": (
        *(
            "",
            "readme",
            "../../up",
            "2024/02/",
            "größe.csv",
            "__HIVE_D",
            "20240230",
            "x3230",
        ),
        *(
            f"{key}.nginx.access.csv"
            for key in ("2024030124", "2024023010", "202403041")
        ),
        *(
            "2024030309.nginx.access.csv.tmp",
            "2024030309.NGINX.ACCESS.CSV",
            "a=b:c*{}%20",
        ),
        *("1999123123.nginx.access.csv", "2024030309xnginx.access.csv"),
    ),
    "timestamp": (
        *(
            None,
            "",
            "-",
            "2024",
            "2024-02",
            "2024-02-01",
            " 2024-2-1 1:2:3 ",
            "2024-02-01T07",
        ),
        *(
            "2024-02-30T00:00:00",
            "2024-02-01T24:00:00",
            "2024-02-01T23:59:60",
            "12:30:00",
        ),
        *(
            "01/02/2024:00:02:16",
            "1969-12-31T23:59:59Z",
            "1970-01-01T00:00:00",
            "1500-03-01",
        ),
        *(
            "2024-03-10T02:30:00-05:00",
            "2023-11-05T01:30:00",
            "9999-12-30T23:59:59",
            "0000-01-01",
        ),
    ),
    "remote_ip": (
        *(
            None,
            "",
            "-",
            " 10.6.20.42",
            "10.6.20.42, 192.0.2.1",
            "010.6.20.42",
            "256.1.1.1",
        ),
        *(
            "2001:db8::1",
            "0.0.0.0",
            "255.255.255.255",
            "1.2.3",
            "1.2.3.4.5",
            "ann@example.org",
        ),
    ),
    "host": (
        *(
            None,
            "",
            ".",
            "..",
            "localhost",
            "../up",
            "WWW.EXAMPLE.ORG",
            "www.example.org.",
        ),
        *(
            "www.example.org.:443",
            "www.example.org:80.",
            " www.example.org ",
            'a,"b".org',
        ),
        *("café.org", "café.org", "a" * 300 + ".org", "a=b/c:*.org", "_x.org"),
    ),
    "path": (
        None,
        "",
        "x",
        "//",
        "/a//b/",
        '/"q",\\',
        "/OA_HTML/AppsLogin/",
        "/p" * 900,
        "/\0\t",
    ),
    "params": (
        "",
        "&",
        "a",
        "a=",
        "=1",
        "a=1&a=2&b",
        "a=b=c&&a=",
        'q="x,y"\\',
        "é=￿",
        '"',
    ),
    "method": (None, "", "get", "\\x16\\x03"),
    "protocol": (None, "", " "),
    "status": (None, 0, -1, 199, 299, 499, 599, 600, 999),
    "request_time": (None, 0, -1, 4095, 4096, 2**31 - 1, -(2**31)),
    "bytes_sent": (None, 0, -5, 2**31 - 1),
    "user_agent": (
        None,
        "",
        "Monitor-Bot/1.0",
        "MOZILLA/5 Tablet",
        'x "SPIDER", y',
        "spİder",
        "#",
    ),
    "email": (
        "",
        " ",
        "\tann@example.org",
        "ÖZ@EXAMPLE.ORG",
        "203.0.113.66",
        "a,",
        '"',
    ),
}
_BAD_NUMBERS = (
    "abc",
    "0.25",
    "-7.50",
    "+7",
    "007",
    "2147483648",
    "9" * 20,
    "-",
    "٢٠٠",
    "1 2",
)


def write_adversarial_data_dir(data_dir: Path, seed: int = 7) -> str:
    rng = random.Random(seed)
    archive = _generate_requests(
        rng, datetime(2024, 1, 21), days=38, bursts=520
    ) + _generate_account_chain(rng)
    archive += [record(datetime(2024, 2, 20, 9), remote_ip="10.6.20.42")] * (
        len(archive) // 2
    )
    rng.shuffle(archive)
    heartbeat_times = (
        datetime(2024, 1, 31, 23, 50) + timedelta(minutes=n // 2) for n in range(40)
    )
    archive += [record(time, remote_ip="192.0.2.200") for time in heartbeat_times]
    recent = _generate_requests(rng, datetime(2024, 2, 25), days=16, bursts=70)
    recent += [
        record(datetime(2024, 3, 10, 2, 30), method="POST", status=401, **LOGIN)
    ] * 600
    recent = [row | {"line_text": _make_malformed_line(rng, row)} for row in recent]
    return write_data_dir(
        data_dir,
        access_records=archive,
        access_lines=rng.sample(make_line_rows(recent), len(recent)),
        log_uploads=_uploads(rng, sorted({row["file_name"] for row in recent})),
        report_runs=_generate_runs(rng),
        noise_rules=_add_row_ids(
            *[("remote_ip", "10.6.20.97", None)] * 2,
            *[("user_agent", "", None), ("remote_ip", None, None), (None, "-", None)],
            *[("Remote_IP", "10.6.20.42", None), ("user_agent", "198.51.100.1", None)],
        ),
        audit_targets=[
            *(
                (name, *LOGIN.values(), " a@x.org,a@x.org,,b@x.org")
                for name in ("f", "F", "")
            ),
            ("../größe", "www.example.org", "/a", None),
            ("no traffic", "gone.example.org", "/", "c@x.org"),
            ("no_path", "www.example.org", None, ""),
        ],
        address_blocks=_add_row_ids(
            *[
                ("128.0.0.0/1", "upper half"),
                ("10.0.0.0/8", "ten"),
                ("10.6.20.42/32", None),
            ],
            *[
                ("198.51.100.7/30", "host bits"),
                ("198.51.100.4/30", "twin"),
                ("0.0.0.0/32", ""),
            ],
            *[("10.6.0.0/016", "bad"), ("10.6.20.0/33", "bad"), ("10.6.20/24", "bad")],
            *[(None, "planned"), ("255.255.255.255/32", "(unmatched)")],
        ),
        address_labels=_add_row_ids(
            *(
                (rng.choice(_ADDRESSES), rng.choice(_VERDICTS), datetime(2024, 3, day))
                for day in rng.choices(range(1, 9), k=25)
            )
        ),
    )


def _add_row_ids(*rows: tuple) -> list[tuple]:
    return [(row_id, *row) for row_id, row in enumerate(rows)]


def _generate_requests(
    rng: random.Random, start: datetime, days: int, bursts: int
) -> list[dict]:
    """Generate single-client bursts of visits, login attempts, scans, probes and server errors."""
    choice = rng.choice
    scenarios = (
        lambda: {"path": choice(_PATHS), "status": choice((200, 200, 200, 404))},
        lambda: {"path": choice(_PATHS), "email": choice(_ACCOUNTS)},
        lambda: {
            **LOGIN,
            "method": "POST",
            "status": choice((401,) * 9 + (403, 302, 200)),
        },
        lambda: {
            **LOGIN,
            "path": choice((LOGIN["path"], "/")),
            "email": choice(_ACCOUNTS),
        },
        lambda: {
            "path": f"/old/{rng.randrange(40)}",
            "status": choice((404, 404, 404, 200)),
        },
        lambda: {"user_agent": "monitor-bot/1.0", "status": choice((200, 503, 503))},
        lambda: {"status": choice((200, 500))},
    )
    rows = []
    for _ in range(bursts):
        time = start + timedelta(
            rng.randrange(days), choice((0, 7170, 21590, 64790, 86390))
        )
        client_fields = {"remote_ip": choice(_ADDRESSES), "host": choice(_HOSTS)}
        scenario = choice(scenarios)
        gaps = _GAP_SECONDS[: choice((7, 13, 14, len(_GAP_SECONDS)))]
        for _ in range(choice((1, 5, 12, 40))):
            time += timedelta(seconds=choice(gaps))
            fields = (
                client_fields
                | {"request_time": choice((1, 999, 1000, 1001, 2000, 700_000))}
                | scenario()
            )
            if rng.random() < 0.03:
                fields["file_name"] = hourly_file_name(
                    time + timedelta(days=choice((-1, 1, 3)))
                )
            edge_cases = {
                name: choice(values) for name, values in _EDGE_CASE_VALUES.items()
            }
            edge_cases = {
                name: value for name, value in edge_cases.items() if rng.random() < 0.05
            }
            rows.append(record(time, **(fields | edge_cases)))
    return rows


def _generate_account_chain(rng: random.Random) -> list[dict]:
    """Generate a long chain of accounts linked by shared IPs, plus IPs with five and six accounts."""
    users = [f"user{user_id}@example.org" for user_id in rng.sample(range(100), 60)]
    edges = [(user, "203.0.113.66") for user in users[:1] + users[-6:]]
    edges += [(user, f"192.0.2.{n}") for n in range(40) for user in users[n : n + 2]]
    edges += [(user, "192.0.2.105") for user in users[42:47]]
    edges += [(user, "192.0.2.106") for user in users[46:52]]
    return [
        record(datetime(2024, 2, 1), email=user, remote_ip=address)
        for user, address in edges
    ]


def _make_malformed_line(rng: random.Random, row: dict) -> str:
    line = to_csv_line(row)
    if rng.random() > 0.15:
        return line
    numeric_column = rng.choice(("status", "request_time", "bytes_sent"))
    bad_number_line = to_csv_line(row | {numeric_column: rng.choice(_BAD_NUMBERS)})
    no_email_line = to_csv_line(row | {"email": None})
    return rng.choice(
        (
            *[bad_number_line] * 5,
            *[line[: rng.randrange(len(line))]] * 2,
            *(
                "",
                "   ",
                "\t",
                line + ",",
                line + "," * 30_000,
                no_email_line + no_email_line,
            ),
            *(
                no_email_line + '"',
                no_email_line + '"cut, ""off',
                no_email_line + '""',
                "," * 11,
            ),
            to_csv_line({name: name for name in row}),
        )
    )


def _uploads(rng: random.Random, file_names: list[str]) -> list[tuple]:
    first_audit = datetime(2024, 2, 26, 5)
    times = [
        first_audit + timedelta(day, delay) for day in range(16) for delay in (0, 1)
    ]
    names = [*file_names, "2024030713.nginx.access.csv"]
    return _add_row_ids(
        *((name, rng.choice(times)) for name in names for _ in range(rng.randrange(4)))
    )


def _generate_runs(rng: random.Random) -> list[tuple]:
    def sample_input(valid: tuple, invalid: tuple) -> str | None:
        return rng.choice(valid if rng.random() < 0.85 else (None, "", *invalid))

    report_types = ("daily_counts", "hourly_counts", "by_ip", "by_host", "login_audit")
    invalid_hours = (
        "2024030124",
        "202403011",
        " 2024030100",
        "2023022900",
        "٢٠٢٤٠٣٠١٠٠",
    )
    count_inputs = ("1", "3", "0007", "9999"), ("0", "0000", "-1", "10000", "1.0", " 1")
    return _add_row_ids(
        *(
            (
                rng.choice(
                    (datetime(2024, 3, 10, 3, 0), datetime(2024, 3, 1, 0, 59, 59))
                ),
                sample_input(report_types, ("By_Host",)),
                sample_input(
                    ("2024022600", "2024031002", "1999010100", "2024022923"),
                    invalid_hours,
                ),
                sample_input(
                    ("2024031023", "2024031002", "2100010100", "2024030100"),
                    invalid_hours,
                ),
                sample_input(
                    (None, "2024-03-01", "2024-03-11"),
                    ("2024-3-1", "2024-02-30", "2024-03"),
                ),
                sample_input(*count_inputs),
                sample_input(*count_inputs),
                sample_input(_ADDRESSES[:4], ("-",)),
                sample_input(_HOSTS, ("localhost",)),
                sample_input(("a.csv", "A.csv", "../../a.csv"), ("x" * 400,)),
            )
            for _ in range(70)
        )
    )
