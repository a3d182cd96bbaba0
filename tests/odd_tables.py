"""Generate small tables of edge cases that still satisfy the input data contracts.

All data, including user names and malformed uploads, is synthetic.
"""

import json
import random
from datetime import date

from tests.builders import at, day, press, start, topic, upload, url

_WORDS = "coral reef fish graph neural quantum error gut study model the of a x 3d café Reefs".split()
_EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " ",
    'say "hi", \\ bye',
    "two\nlines\r\n",
    " pad\t",
    "😀" * 50,
    "￿",
    "İß",
]
_DOMAINS = [
    "Life Sciences",
    "Life-Sciences",
    "Health Sciences",
    "Physical_Sciences",
    "unknown",
    "",
    None,
]
_FIELDS = [
    "Thin Film",
    "Thin-Film",
    "Cell Biology",
    "Children's Health",
    "unknown",
    "",
    None,
]
_TYPES = [
    "article",
    "article",
    "book-chapter",
    "book chapter",
    "Article",
    "grant",
    "other",
    "poem",
    None,
]
_SCORES = [None, float("nan"), 0.0, -1.0, 1.0, 1.0, 2.5, 2.5, 9.0]
_MALFORMED_BODIES = [
    None,
    "",
    " \r\n\t",
    "[]",
    '[{"id": "x"}',
    '{"error": 1}',
    "<html>",
]
_MALFORMED_BODIES += ["[1]", "[{}] x", "[null]"]
_MIXED_TYPE_VALUES = [None, True, 0, 1, 7, 3.7, -3.7]
_MIXED_TYPE_VALUES += ["7", "+7", "3.7", "YES", "no", " true", "n/a", "NaN", "1e2", {}]
_NUM_WORKS = 240


class _RowGenerator(random.Random):
    def some(self, factory, max_items: int) -> list | None:
        if self.random() < 0.1:
            return None
        return [
            None if self.random() < 0.08 else factory()
            for _ in range(self.randint(0, max_items))
        ]

    def id(self) -> str:
        """Return a skewed work ID: a third of draws hit one hot key, and some IDs are not in the catalog."""
        return url(
            self.choice([1, self.randint(2, 12), self.randint(1, _NUM_WORKS + 20)])
        )

    def text(self, max_words: int = 7) -> str | None:
        if self.random() < 0.12:
            return self.choice(_EDGE_CASE_TEXTS)
        words = self.choice([" ", "-", ", "]).join(
            self.choices(_WORDS, k=self.randint(1, max_words))
        )
        return self.choice([words, words.upper(), "Coral reef fish"])

    def topic(self) -> dict | None:
        full_topic = topic(
            self.choice(_DOMAINS),
            self.choice(_FIELDS),
            self.choice(["A", "B", None]),
            self.choice(["domains/1", "1", "domains/", None]),
        )
        return self.choice([full_topic] * 8 + [None, full_topic | {"domain": None}, {}])

    def record(self) -> dict:
        dates = [day(self.randint(-4, 16))] * 8 + [
            None,
            date(2020, 2, 29),
            date(1969, 12, 31),
        ]
        return {
            "id": self.id(),
            "display_name": self.text(),
            "doi": self.choice(
                [
                    None,
                    "",
                    "x",
                    "10.1/É",
                    "https://doi.example/10.1/A ",
                    "10.1/a",
                    "10.1/é",
                ]
            ),
            "publication_date": self.choice(dates),
            "primary_topic": self.topic(),
            "referenced_works": self.some(self.id, 16),
            "fwci": self.choice(_SCORES),
        }

    def work(self, work_number: int) -> dict:
        def make_yearly_count() -> dict:
            years = [None, 2019, 2020, 2023, 2025, 2028, 2029]
            return {
                "year": self.choice(years),
                "cited_by_count": self.choice([None, -1, 0, 2, 2**31 - 1]),
            }

        def make_authorship() -> dict:
            author = {
                "id": self.choice([None, "", *"aabcdef"]),
                "display_name": self.choice([None, "", "N", "n"]),
            }
            return {"author": self.choice([author] * 9 + [None])}

        shared_references = [
            url(cited) for cited in self.sample(range(1, 9), self.randint(4, 8))
        ]
        return (
            self.record()
            | ({"referenced_works": shared_references} if work_number % 8 == 0 else {})
            | {
                "id": (
                    url(work_number)
                    if work_number > 0
                    else ["", "no-slash", "😀/", "￿"][-work_number]
                ),
                "type": self.choice(_TYPES),
                "is_oa": self.choice([True, False, None]),
                "cited_by_count": self.choice(
                    [None, -1, 0, 3, 3, 20, self.randint(0, 60)]
                ),
                "counts_by_year": self.some(make_yearly_count, 4),
                "keywords": self.some(lambda: {"display_name": self.text(4)}, 3),
                "authorships": self.some(make_authorship, 4),
                "lang": self.choice(["en"] * 6 + ["EN", "es", None]),
                "indexed_at": at(self.randint(-20, 17), self.choice([0, 0, 23.99])),
            }
        )

    def upload(self, upload_id: int, run: int, file_day: int, is_valid: bool) -> dict:
        bad_dates = [{"publication_date": "2025-02-30"}, {"publication_date": "2025"}]
        record_overrides = [{}] * 6 + [{"id": None}, *bad_dates, {"x": [1]}]
        records = [
            self.record()
            | {"fwci": self.choice([None, 0, 1.5, 4])}
            | self.choice(record_overrides)
            for _ in range(self.randint(0, 12))
        ]
        body = (
            records
            if is_valid or self.random() < 0.5
            else self.choice(_MALFORMED_BODIES)
        )
        row = upload(upload_id, run, file_day, body, part=self.randint(1, 2))
        file_overrides = [
            {"file_name": row["file_name"] + ".tmp"},
            {"file_name": "A.JSON"},
            {"file_date": None},
        ]
        return row if is_valid else row | self.choice([{}] * 9 + file_overrides)

    def reply(self, reply_id: int) -> dict:
        def pick_mixed_value():
            return self.choice(_MIXED_TYPE_VALUES)

        fields = {
            "display_name": self.choice([self.text(), 42, 1.5, {"a": [1]}]),
            "publication_date": self.choice(
                ["2024-02-29", "2025-02-29", "2021", " 2021-01-01", 5]
            ),
            "primary_topic": self.choice([self.topic(), "n/a"]),
            "counts_by_year": self.some(
                lambda: self.choice(
                    [
                        {
                            "year": pick_mixed_value(),
                            "cited_by_count": pick_mixed_value(),
                        },
                        1,
                    ]
                ),
                6,
            ),
            "keywords": self.some(
                lambda: self.choice([{"display_name": self.text(2)}, "bare"]), 4
            ),
            **{
                name: pick_mixed_value()
                for name in ("doi", "type", "is_oa", "fwci", "cited_by_count")
            },
        }
        body = json.dumps(
            {name: value for name, value in fields.items() if self.random() < 0.9}
        )
        return {
            "reply_id": reply_id,
            "work_url": self.id(),
            "fetched_at": at(18, self.randint(0, 2)),
            "http_status": self.choice([200] * 6 + [404, 500, None]),
            "body": self.choice(
                [body] * 8 + [body[:-1], body + "}", f"[{body}]", "", None]
            ),
        }

    def press(self, selection_id: int) -> dict:
        return press(
            selection_id,
            self.choice(
                ["shared", "shared", "ana", "Ana", "", "민", f"u{selection_id}", None]
            ),
            self.choice(
                ["type", "field", "recommend", "random"] * 3
                + ["Type", " type", "", None]
            ),
            at(
                self.choice([-10, -1, 0, 0, 1, 2, 20]),
                self.choice([0, 0.5, 1, 1.5001, 23, 23.5, 23.75]),
            ),
            late_hours=self.choice([0, 0, 0.5, 70]),
        )


def make_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    generator = _RowGenerator(seed)
    records = [generator.record() for _ in range(150)]
    selections = [generator.press(i) for i in range(300)]
    runs = [
        (11, True, range(5, 12)),
        (12, False, [*range(5, 14)] * 3),
        (13, True, range(8, 14)),
    ]
    files = [
        (run, file_day, is_valid) for run, is_valid, days in runs for file_day in days
    ]
    field_domains = [
        ("Thin Film", "A"),
        ("Thin-Film", "B"),
        ("Cell Biology", "A"),
        ("Cell Biology", None),
    ]
    field_domains += [
        (None, "A"),
        ("Unused", "A"),
        ("", "Life Sciences"),
        ("Thin Film", "Health Sciences"),
    ]
    return {
        "works": [generator.work(i) for i in range(-3, _NUM_WORKS + 1)],
        "landed_works": [
            generator.choice(records)
            | {
                "record_id": -i,
                "execution_date": day(generator.choice([1, 2, 4, 8, 9, 11])),
            }
            for i in range(500)
        ],
        "day_files": [generator.upload(i, *file) for i, file in enumerate(files)],
        "detail_replies": [generator.reply(i) for i in range(400)],
        "selections": selections + generator.choices(selections, k=30),
        "job_runs": [
            *map(start, (-40, 1, 3, 9, 14)),
            start(2, 100),
            start(9, 90),
            start(14, 48),
        ],
        "field_domains": [
            {"line_no": i, "field": field, "domain": domain}
            for i, (field, domain) in enumerate(field_domains)
        ],
        "stop_words": [
            *(
                {"word": word, "kind": "general"}
                for word in ("the", "of", "a", "it's", "\\", "${x}")
            ),
            *({"word": word, "kind": "academic"} for word in ("study", "model", "of")),
            {"word": "coral", "kind": "unused"},
        ],
        "search_keywords": [
            {
                "search_id": i,
                "keyword": generator.choice(
                    [generator.text(3), "fished reefs", "studies of guts"]
                ),
            }
            for i in range(60)
        ],
        "word_forms": [
            {"form": form, "base": base}
            for form, base in (
                ("gut", "fish"),
                ("gut", "graph"),
                ("reefs", "reefs"),
                ("x", "of"),
                ("it's", "${x}"),
            )
        ],
    }
