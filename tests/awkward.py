"""Generate edge-case input tables with key collisions, boundary timestamps and wrongly typed fields.

All data here, including the deliberately corrupted text, is synthetic test data.
"""

from __future__ import annotations

import json
from datetime import date, datetime, timedelta, timezone
from itertools import cycle
from random import Random

from bookyield.sources.webhooks import CANCELED, CREATED, NO_SHOW, TRACKING_TAGS
from tests.builders import CHANNEL_MAP

_MISSING = object()
_INVALID_VALUES = [
    None,
    None,
    _MISSING,
    _MISSING,
    "",
    "  ",
    17,
    True,
    {"b": 1, "a": [2, None]},
    ["x"],
]
_INVALID_TIMESTAMPS = [
    "soon",
    "2025-02-30T10:00:00Z",
    "2025-03-01",
    "2025-03-01 10:00:00",
    "2025-03-01T25:00:00Z",
    "2025-3-1",
]
_TEXTS = [
    "Ad One",
    " ad one ",
    "AD TWO",
    "é€ 🙂",
    'say "hi", ok',
    "two\nlines",
    "back\\slash",
    "cr\r\nlf",
    "#1",
]
_TIME_ZONES = [
    "UTC",
    "America/New_York",
    "Asia/Kathmandu",
    "Australia/Sydney",
    "Local time",
    "+05:00",
    "europe/berlin",
]
_PAGES = [row["event_type_uri"] for row in CHANNEL_MAP] + [
    "page/search/",
    "page/unknown",
]
_CHANNELS = (
    ["search"] * 4 + ["social"] * 3 + ["video", "Search", "search ", "print", ""]
)

# Month and week boundaries, and the US and European daylight saving time transitions.
_BASE_TIMESTAMPS = [
    datetime(2025, 2, 28, 23, 30),
    datetime(2025, 3, 2, 23, 30),
    datetime(2025, 3, 9, 2, 0),
    datetime(2025, 3, 9, 23, 30),
    datetime(2025, 3, 30, 0, 30),
    datetime(2025, 4, 11, 23, 30),
]


class _DataGenerator:
    def __init__(self, seed: int):
        self.random = Random(seed)
        self.pick = self.random.choice

    def chance(self, probability: float) -> bool:
        return self.random.random() < probability

    def record(self, **fields) -> dict:
        """Build a record, randomly omitting a few fields or replacing them with invalid values."""
        corrupted = {
            key: self.pick(_INVALID_VALUES) if self.chance(0.03) else value
            for key, value in fields.items()
        }
        return {key: value for key, value in corrupted.items() if value is not _MISSING}

    def records(self, items: list[dict]) -> list:
        """Return `items` with a few elements randomly replaced by non-object JSON values."""
        return [
            (
                self.pick([None, 3, [item], json.dumps(item)])
                if self.chance(0.04)
                else item
            )
            for item in items
        ]

    def text(self, value) -> str:
        """Serialize `value` to JSON, occasionally returning a malformed document."""
        valid = json.dumps(
            value, indent=self.pick([None, None, 2]), ensure_ascii=self.chance(0.5)
        )
        malformed = [
            valid[:-1],
            valid[: len(valid) // 2],
            valid + " x",
            valid + valid,
            f"[{valid}]",
            "",
            " ",
            "null",
            "7",
            "<p>",
        ]
        return (
            self.pick(malformed)
            if self.chance(0.07)
            else self.pick(["", "", " \n"]) + valid
        )

    def moment(self) -> datetime:
        jitter = timedelta(
            minutes=30 * self.random.randrange(5), microseconds=self.pick([0, 0, 0, 1])
        )
        return self.pick(_BASE_TIMESTAMPS) + jitter

    def time(self, timestamp: datetime) -> str:
        tz = timezone(timedelta(minutes=self.pick([-420, 330])))
        with_offset = timestamp.replace(tzinfo=timezone.utc).astimezone(tz).isoformat()
        iso_timestamp = self.pick(
            [timestamp.isoformat() + "Z", timestamp.isoformat(), with_offset]
        )
        return self.pick(_INVALID_TIMESTAMPS) if self.chance(0.05) else iso_timestamp

    def webhook(self) -> str:
        randrange = self.random.randrange
        start = self.moment()
        phone = self.pick(
            [
                f"+999 (555) 01{randrange(90):02d}",
                9995550100 + randrange(90),
                "12345",
                "1" * 16,
            ]
        )
        questions = [("Phone", phone), ("Budget", self.pick(_TEXTS)), ("Notes", " ")][
            : randrange(4)
        ]
        meeting = self.record(
            uri=f"meeting/{randrange(60)}",
            name=self.pick(_TEXTS),
            event_type=self.pick(_PAGES),
            start_time=self.time(start),
            end_time=self.time(
                start + timedelta(minutes=self.pick([-30, 0, 30, 30, 60, 4000]))
            ),
            status="active",
            location=self.pick(["phone", {"type": "video"}]),
        )
        payload = self.record(
            uri=f"invitee/{randrange(300)}",
            old_invitee=f"invitee/{randrange(320)}" if self.chance(0.5) else None,
            email=self.pick(
                [
                    f"p{randrange(70)}@mail.example",
                    f" P{randrange(70)}@Mail.example",
                    "none@mail.example",
                ]
            ),
            name=self.pick(_TEXTS),
            status=self.pick(["active", "active", "canceled"]),
            timezone=self.pick(_TIME_ZONES),
            scheduled_event=meeting,
            questions_and_answers=self.records(
                [self.record(question=q, answer=a) for q, a in questions]
            ),
            tracking=self.record(**{tag: self.pick(_TEXTS) for tag in TRACKING_TAGS}),
        )
        payload["rescheduled"] = self.pick([True, False, False, "true", 1, None])
        event = self.pick(
            [CREATED] * 8 + [CANCELED, CANCELED, NO_SHOW, CREATED.title()]
        )
        created_at = self.time(self.moment())
        return self.text(
            self.record(
                created_at=created_at,
                created_by=f"host/{randrange(4)}",
                event=event,
                payload=payload,
            )
        )

    def spend_document(self, day: date) -> str:
        def generate_line() -> dict:
            amount = self.pick(
                [10, 10.0, 12.5, 0.1, 0.2, 33.33, 33.33, 900.75, 0, -4.5, "12.5", "NaN"]
            )
            earlier_date = str(day - timedelta(days=9))
            edge_case_date = self.pick(
                [
                    earlier_date,
                    "2025-02-30",
                    f"{day:%d/%m/%Y}",
                    f"{day}T00:00",
                    f"{day} ",
                ]
            )
            date_str = edge_case_date if self.chance(0.1) else str(day)
            return self.record(
                date=date_str, channel=self.pick(_CHANNELS), spend=amount
            )

        lines = self.records([generate_line() for _ in range(self.random.randrange(7))])
        return self.text(generate_line() if self.chance(0.05) else lines)

    def with_copies(self, rows: list[dict]) -> list[dict]:
        rows = rows + self.random.sample(rows, len(rows) // 20)
        self.random.shuffle(rows)
        return rows


def _generate_webhook_tables(gen: _DataGenerator) -> dict[str, list[dict]]:
    bronze_rows = [
        {
            "source_file": f"{i:04d}.json",
            "raw_json": gen.webhook(),
            "file_size_bytes": gen.pick([None, 1400]),
            "s3_last_modified": gen.time(gen.moment()) if gen.chance(0.9) else None,
            "account_id": gen.pick([1, 1, 2, 3]),
        }
        for i in range(700)
    ]
    bronze_rows += [
        {**row, "source_file": f"again-{row['source_file']}"}
        for row in bronze_rows[:40]
    ]
    pending_files = [
        {
            "file_name": f"{i:04d}-new.json",
            "content": gen.webhook(),
            "last_modified": gen.moment(),
            "account_id": gen.pick([1, 2]),
        }
        for i in range(120)
    ]
    return {
        "raw_webhooks": gen.with_copies(bronze_rows),
        "webhook_files": pending_files,
    }


def _generate_spend_tables(gen: _DataGenerator) -> dict[str, list[dict]]:
    days = [date(2025, 2, 20) + timedelta(days=offset) for offset in range(48)]
    downloads, responses, runs = {}, [], []
    for account_id in (1, 2, 4):
        base_url = f"feed/{account_id}/"
        for day in filter(lambda _: gen.chance(0.85), days):
            name, text = f"spend_data_{day}.json", gen.spend_document(day)
            for days_later in range(1, gen.pick([1, 2, 3, 4])):
                text = gen.spend_document(day) if gen.chance(0.4) else text
                timestamp = f"{day + timedelta(days=days_later)}T06:00:00{gen.pick(['', '.000001'])}"
                downloads[base_url + name, timestamp] = {
                    "file_url": base_url + name,
                    "raw_json": text,
                    "source_file": name,
                    "file_size_bytes": len(text),
                    "download_timestamp": timestamp,
                    "is_fallback_generated": gen.chance(0.1),
                    "load_date": day
                    + timedelta(days=days_later + gen.pick([0, 0, 0, 1, 5])),
                    "account_id": account_id,
                }
            content = gen.pick(
                [text, text, text + " ", gen.spend_document(day), "é€ 🙂", None]
            )
            status = gen.pick([200] * 6 + [399, 400, None])
            responses.append(
                {"file_url": base_url + name, "http_status": status, "content": content}
            )
        for _ in range(14):
            names = [
                f"spend_data_{gen.pick(days[-9:])}.json"
                for _ in range(gen.pick([0, 1, 4, 6]))
            ]
            entries = [
                gen.record(
                    name=name,
                    url=gen.pick([None, f"feed/1/{name}"]),
                    last_modified=gen.pick(["a", "b", None]),
                )
                for name in names
            ]
            runs.append(
                {
                    "run_id": len(runs),
                    "account_id": account_id,
                    "base_url": base_url,
                    "run_at": gen.moment(),
                    "http_status": gen.pick([200] * 8 + [404, None]),
                    "manifest_json": (
                        gen.text(gen.record(files=gen.records(entries)))
                        if gen.chance(0.95)
                        else None
                    ),
                }
            )
    raw_spend = gen.with_copies(list(downloads.values()))
    later_responses = [
        {
            "file_url": f"feed/{account_id}/spend_data_{day}.json",
            "http_status": status,
            "content": f"[] {day}",
        }
        for account_id in (1, 2)
        for day, status in zip(days, cycle([200, 200, 500, None]))
    ]
    return {
        "raw_campaign_data": raw_spend,
        "spend_files": responses,
        "spend_files_later": later_responses,
        "spend_manifests": runs,
    }


def tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for every input table except the channel map."""
    gen = _DataGenerator(seed)
    return _generate_webhook_tables(gen) | _generate_spend_tables(gen)
