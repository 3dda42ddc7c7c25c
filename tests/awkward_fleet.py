"""A small synthetic fleet dataset covering edge cases that are rare in real data.

It includes timestamps on and around every boundary, null or empty names, duplicate rows, and deliberately malformed
text. None of the data is real.
"""

import json
import math
import random

from tests.support import ts_at, make_log_line, nanos_at

SERVICES = ["api", "API", "db", "", "a.i", "nobody"]

LABEL_SETS = [
    None,
    {},
    {"service": "api", "job": "containers"},
    {"job": "db", "env": "stage"},
    {"job": "prod/api-main", "service": None},
    {"job": "prod/apiapi"},
    {"job": "", "container": "stack_db_1"},
    {"app": "API"},
    {"job": "containers-old", "env": ""},
]

MESSAGES = [
    "",
    " \t\u3000",
    "\xa0 ERROR: connection to 10.0.0.1:5432 refused, 10.0.0.2:80 timed out\r\n",
    "terror and errors are no error-free words",
    "éerror warné",
    'Traceback (most recent call last):\n  File "a.py", line 3\nKeyError RetryErrorException',
    "FATAL out of memory at 0x7fFe",
    "WARNING status_code=503 after ٤٢ tries",
    "[tcp @ 0x1f] tcp://999.1.1.1:554 failed",
    "connect\nfailed",
    "connect\rfailed",
    "permission denied: 'it`s \"odd\"' disk full, restarting",
    'a,b "quoted" 🎉 ' + "long " * 60,
    "segfault",
]


def _random_phrase(rng):
    """Return a short phrase from a small vocabulary, so that multiple templates can match it."""
    return " ".join(
        [
            rng.choice(["job", "<*>"]),
            *rng.choices(
                ["a", "b", "c", "d", "e", "7", "<*>"], k=rng.choice([1, 4, 6])
            ),
        ]
    )


def _generate_log_lines(rng):
    lines = []
    for _ in range(1500):
        second = rng.choice(
            [
                rng.randrange(0, 5400, 10),
                rng.randrange(0, 5400, 300),
                rng.uniform(0, 5400),
            ]
        )
        if 2390 < second < 3010:
            continue
        row = make_log_line(
            second,
            rng.choice([rng.choice(MESSAGES), _random_phrase(rng)]),
            container=rng.choices(["app", "db", "Äpp", "", None], [12, 4, 1, 1, 1])[0],
            host=rng.choices(["h1", "h2", "", None], [12, 2, 1, 1])[0],
            delay=rng.choices(
                [0, 5, 600, 600.000001, 2000, -1500], [5, 20, 1, 1, 1, 1]
            )[0],
            site=rng.choices(["s1", "s2"], [20, 1])[0],
            source=rng.choice(["stdout", "stderr", None]),
            labels=rng.choice(LABEL_SETS),
        )
        lines += [
            {**row, "ts_ns": row["ts_ns"] + rng.choice([-1, 0, 0, 1])}
        ] * rng.choice([1, 1, 1, 2])
    lines += [
        make_log_line(3600 + n / 10, "tick", labels={"service": "api"})
        for n in range(51)
    ]
    lines += [make_log_line(100 + n / 10, "tock", host="h3") for n in range(50)]
    for run, count in [(0, 2), (1, 10), (2, 11), (3, 40), (7, 90), (8, 90), (13, 200)]:
        lines += [
            make_log_line(
                run * 300 + 1, "queue is full", host="h4", container=f"c{n % 2}"
            )
            for n in range(count)
        ]
    # Overflow a bucket with dissimilar lines of the same shape, then add lines that generalize one of the templates.
    overflow_messages = [f"many w{n} x{n} y{n} z{n}" for n in range(104)]
    overflow_messages += [
        "many w3 p q r",
        "many w103 x103 y103 z103",
        "many w1 x1 y1 z1",
    ]
    return lines + [
        make_log_line(4000 + n, message, host="h3")
        for n, message in enumerate(overflow_messages)
    ]


def _generate_check_readings(rng):
    rows = []
    for site in ("s1", "s2"):
        for metric_id in ("cpu_high", "queue_backlog", "below_zero", "uncatalogued"):
            for minute in range(90):
                baseline = 7.0 if minute < 20 else round(rng.gauss(50, 3), 1)
                value = rng.choices(
                    [baseline, 85.0, 99.0, None, math.nan, math.inf],
                    [40, 1, 4 * (minute > 14), 1, 1, 1],
                )[0]
                row = {
                    "site": site,
                    "metric_id": metric_id,
                    "ts": ts_at(minute * 60),
                    "value": value,
                }
                rows += [
                    row,
                    *rng.choices([[], [row], [{**row, "value": 8.0}]], [10, 1, 1])[0],
                ]
    last_polls = [
        ("s1", "cpu_high", math.nan),
        ("s2", "cpu_high", math.inf),
        ("s1", "below_zero", 0.0),
        ("s3", "other", 1.0),
    ]
    return rows + [
        {"site": s, "metric_id": m, "ts": ts_at(6000), "value": value}
        for s, m, value in last_polls
    ]


def _generate_metric_samples(rng):
    series = [
        *(
            ("node_cpu_seconds_total", {"mode": mode})
            for mode in ("idle", "user", "", None)
        ),
        *(
            ("http_requests_total", {"status": status})
            for status in ("200", "503", "5000", "5xx")
        ),
        *(
            ("http_request_duration_seconds_bucket", {"le": le})
            for le in ("0.5", "1", "1.0", "10", "+Inf", "many")
        ),
        ("kube_pod_container_status_restarts_total", {"pod": "p"}),
        *((f"node_memory_{gauge}_bytes", {}) for gauge in ("MemAvailable", "MemTotal")),
        *(
            (f"node_filesystem_{gauge}_bytes", {"mountpoint": path})
            for gauge in ("free", "size")
            for path in ("/", "/d")
        ),
        ("pg_stat_database_numbackends", {"datname": "shop"}),
        *(
            ("queue_messages_ready", {"queue": queue})
            for queue in ("orders", "orders_retry")
        ),
    ]
    times = sorted(
        {
            *range(0, 1500, 60),
            *range(2100, 4200, 60),
            *(rng.uniform(0, 900) for _ in range(25)),
        }
    )
    rows = []
    for metric, series_labels in series:
        value = 0.0
        for second in times:
            value = (
                rng.choices([value + rng.randrange(60), value, 0.0], [12, 6, 1])[0]
                if second < 3600
                else value
            )
            labels = list({**series_labels, "a": "1", "a-b": "2"}.items())
            rng.shuffle(labels)
            row = {
                "site": "s1",
                "metric": metric,
                "labels": labels,
                "ts": ts_at(second),
                "value": value,
            }
            variants = [
                [row],
                [],
                [row, {**row, "value": value - 1}],
                [{**row, "value": math.nan}],
                [{**row, "labels": None}],
            ]
            rows += rng.choices(variants, [16, 2, 1, 1, 1])[0]
    return rows


def _maybe_corrupt_json(rng, body):
    text = json.dumps(body)
    return rng.choices(
        [text, text[: len(text) // 2], "<html>busy</html>", None], [12, 1, 1, 1]
    )[0]


def _generate_log_responses(rng):
    rows = []
    for i in range(40):
        streams = [
            {
                "stream": {
                    "host": "h9",
                    "source": "stdout",
                    **({"container_name": name} if name is not None else {}),
                },
                "values": [
                    rng.choices(
                        [
                            [
                                str(nanos_at(rng.randrange(0, 7200, 900))),
                                rng.choice(MESSAGES),
                            ],
                            ["n/a", "x"],
                            ["12"],
                        ],
                        [6, 1, 1],
                    )[0]
                    for _ in range(rng.randrange(4))
                ],
            }
            for name in rng.sample(["app", "db", "", None], rng.randrange(5))
        ]
        body = _maybe_corrupt_json(
            rng,
            {
                "status": rng.choices(["success", "error"], [9, 1])[0],
                "data": {"result": streams},
            },
        )
        metadata = {
            "host": rng.choice(["h8", "h9"]),
            "fetched_at": ts_at(i // 2 * 300),
            "lookback_s": rng.choices([300, 3600], [5, 1])[0],
        }
        rows.append({"response_id": 100 - i, "body": body, **metadata})
    return rows


def _generate_metric_responses(rng):
    def make_sample():
        value = rng.choice(["1.5", "2", "3e-2", "NaN", "+Inf", "-Inf", "", "n/a"])
        return [
            ts_at(rng.randrange(0, 7200, 1800)).timestamp()
            + rng.choice([0, 0.25, 0.0004]),
            value,
        ]

    rows = []
    for response_id in range(60):
        kind = rng.choice(["instant", "range"])
        result = [
            {"metric": rng.choice([{}, {"b": "2", "a": "1", "c": ""}])}
            | (
                {"value": make_sample()}
                if kind == "instant"
                else {"values": [make_sample() for _ in range(rng.randrange(5))]}
            )
            for _ in range(rng.randrange(3))
        ]
        body = _maybe_corrupt_json(
            rng,
            rng.choices([{"data": {"result": result}}, {"status": "error"}], [9, 1])[0],
        )
        metadata = {
            "site": "s1",
            "metric_id": "cpu_high",
            "kind": kind,
            "fetched_at": ts_at(rng.randrange(0, 900, 300)),
        }
        rows.append({"response_id": response_id, "body": body, **metadata})
    return rows


def _generate_alert_webhooks(rng):
    def make_alert():
        labels = {
            rng.choice(["service", "job"]): rng.choice(SERVICES),
            "alertname": rng.choice(["cpu_high", "CPU_HIGH", None]),
            "severity": rng.choice(["critical", "info", "Page", "", None]),
        }
        optional_fields = {"labels": labels, "annotations": {"summary": "100% {busy}"}}
        included_fields = {
            name: value for name, value in optional_fields.items() if rng.random() < 0.9
        }
        return {
            "status": rng.choices(["firing", "resolved", "Firing"], [8, 1, 1])[0],
            **included_fields,
        }

    rows = []
    for delivery_id in range(70):
        body = rng.choices(
            [{"alerts": [make_alert() for _ in range(rng.randrange(4))]}, make_alert()],
            [4, 1],
        )[0]
        row = {
            "delivery_id": delivery_id,
            "site": rng.choices(["s1", "s2", "s3"], [5, 4, 1])[0],
            "endpoint": rng.choices(["grafana", "alertmanager", "other"], [6, 5, 1])[0],
            "received_at": ts_at(
                rng.choice([rng.randrange(0, 6600, 300), rng.uniform(0, 6600), 3602.5])
            ),
            "body": _maybe_corrupt_json(rng, body),
        }
        rows += [row] * rng.choice([1, 1, 2])
    return rows


def _generate_model_replies(rng):
    # Synthetic LLM responses.
    texts = [
        'Sure!\n```json\n{"root_cause": " a {lock} ", "confidence": 0.8, "remediation": ["stop", "start"]}\n```',
        '{"remediation": "reboot", "layer": {"a": [1, true]}, "why_now": null, "extra": 1}',
        "{}",
        "{'root_cause': 'quotes'}",
        '{"root_cause": "x"} and {more}',
        "} no object {",
        None,
    ]
    return [
        {
            "reply_id": reply_id,
            "delivery_id": rng.randrange(75),
            "alert_index": rng.randrange(2),
            "http_status": rng.choices([200, 299, 300, None], [8, 1, 1, 1])[0],
            "reply_text": rng.choice(texts),
        }
        for reply_id in range(150)
    ]


def _generate_run_states():
    # Template ids for 'queue is full' and 'segfault'.
    queue_id, segfault_id = "609ddecc", "ee5e5205"
    bodies = {
        "h1": {
            "alerted_templates": {
                segfault_id: ts_at(-200).timestamp() + 0.5,
                "gone": None,
            },
            "known_containers": ["old", "old", None, "app"],
        },
        "h4": {
            "known_templates": {
                queue_id: {"avg_count": 3, "template": "as saved"},
                "half": {"template": "no average"},
            }
        },
        "retired": {
            "known_templates": {"x": {"avg_count": 1.5}},
            "known_containers": ["app"],
            "alerted_templates": None,
        },
    }
    texts = {host: json.dumps(body) for host, body in bodies.items()} | {
        "h2": '{"known_containers": ["a"',
        "h3": None,
    }
    return [
        {"host": host, "saved_at": ts_at(-900), "body": text}
        for host, text in texts.items()
    ]


def _generate_container_states(rng):
    return [
        {
            "host": rng.choice(["h1", "h2", "unknown"]),
            "container_name": rng.choice(["app", "db", "unknown"]),
            "observed_at": ts_at(
                rng.randrange(0, 5400, 300) + rng.choice([0, 0.000001])
            ),
            "status": rng.choice(
                ["running", "exited", "dead", "paused", "not_found", None]
            ),
        }
        for _ in range(90)
    ]


def generate_tables():
    """Return deterministic rows for the fleet, keyed by table name."""
    rng = random.Random(7)
    thresholds = {
        "cpu_high": 85.0,
        "queue_backlog": 60.25,
        "below_zero": -1.0,
        "memory_high": 10.0,
        "disk_usage": 10.0,
    }
    thresholds |= {
        "http_error_rate": 50.0,
        "http_latency_p99": 2.0,
        "pod_restarts": 5.0,
        "db_connections": 80.0,
    }
    return {
        "log_lines": _generate_log_lines(rng),
        "log_responses": _generate_log_responses(rng),
        "container_states": _generate_container_states(rng),
        "run_states": _generate_run_states(),
        "check_readings": _generate_check_readings(rng),
        "metric_samples": _generate_metric_samples(rng),
        "metric_responses": _generate_metric_responses(rng),
        "alert_webhooks": _generate_alert_webhooks(rng),
        "model_replies": _generate_model_replies(rng),
        "metric_checks": [
            {
                "metric_id": name,
                "expr": "",
                "threshold": threshold,
                "severity": "warning",
                "service": service,
                "description": name,
            }
            for (name, threshold), service in zip(
                thresholds.items(), ["api", "db", "nobody"] * 3
            )
        ],
        "rca_rules": [
            {"metric_id": "cpu_high", "root_cause": "A task spins", "fix": "Stop it"}
        ],
        "service_owners": [
            {
                "service": "api",
                "owners": [
                    " a@x.example,b@x.example, ",
                    None,
                    "A@x.example",
                    "oncall@ops.example",
                ],
            },
            {"service": "db", "owners": []},
            {"service": "default", "owners": ["\tall@x.example\xa0"]},
        ],
    }
