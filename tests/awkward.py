"""Small input tables covering edge cases and data skew, with one hot key holding a third of the rows.

All names and texts are synthetic test data. Invalid values and malformed replies are intentional.
"""

import json
import random
from datetime import date, datetime, timedelta

from grantmill.schemas import ALL_FIELDS, PATENT_FIELDS, TABLES
from tests.support import AUTUMN, SPRING, SUMMER, assignee, cpc, inventor

WATCH_TERMS = ["Acme", "acme", "Zed Labs", "A.C", "Énergie", "\\E(", "Unseen"]
NAMES = [
    "Acme Inc.",
    "ACME, Co. Ltd",
    "Acmeon",
    "𝒜Acme",
    "Zed Labs",
    "zed  labs GmbH",
    "A.C Acme",
    "AbC",
    "Énergie",
    "Énergie",
    "x \\E( y",
    "Inc.",
    "",
    None,
]
COUNT_STRINGS = [
    "0",
    "1",
    "2",
    "3",
    "7",
    "12",
    "40",
    "007",
    "999999999",
    "1000000000",
    " 7",
    "-1",
    "12.0",
    "7\n",
    "٣",
    "",
    None,
]
DENSE_PERIOD_STARTS = [
    date(2016, 5, 1),
    date(2020, 12, 25),
    date(2021, 3, 25),
    date(2021, 12, 25),
    date(2022, 9, 1),
]
INVALID_DATES = [
    "2021-02-30",
    "03/16/2021",
    "2021-2-2",
    "2021-02-02\n",
    "2021-02-02 ",
    "0000-01-01",
    "",
    None,
]
COORDINATES = [
    ("10.0", "20.0"),
    ("10.2", "20.0"),
    ("10.4", "20.05"),
    ("10.7", "20"),
    ("0", "179.95"),
    ("-0.0", "-179.95"),
    ("90", "0"),
    ("89.9", "170"),
    ("-33.5", "151"),
    ("91", "0"),
    ("NaN", "1"),
    ("1e1", "1"),
    ("5.", "5"),
    (None, "3"),
]
WORDS = "denuskiba Vragu revribrezoth Klütran nufemon gear x2 valve über 語 pump's a_b".split()


class _EdgeCaseGenerator:
    def __init__(self, seed):
        self.random = random.Random(seed)
        self.pick = self.random.choice

    def key(self, prefix, cardinality):
        """Return a random key: the hot key a third of the time, and occasionally null, empty or a sorting edge case."""
        random_value = self.random.random()
        if random_value < 0.33:
            return f"{prefix}0"
        if random_value < 0.42:
            return self.pick(
                [
                    None,
                    None,
                    "",
                    f"{prefix}0 ",
                    f"{prefix.upper()}0",
                    "Ａ",
                    "\U0001d49c",
                ]
            )
        return f"{prefix}{self.random.randrange(1, cardinality)}"

    def some(self, factory, max_items):
        if self.random.random() < 0.1:
            return self.pick([None, [], [None]])
        return [
            None if self.random.random() < 0.05 else factory()
            for _ in range(self.random.randint(1, max_items))
        ]

    def prose(self, max_words):
        if self.random.random() < 0.1:
            return self.pick([None, "", "  ", "?!"])
        separator = self.pick([" ", "\u00a0", '"\t', "\\\n", "\r"])
        return separator.join(
            self.random.choices(WORDS, k=self.random.randint(1, max_words))
        )

    def day(self):
        if self.random.random() < 0.1:
            return self.pick(INVALID_DATES)
        return str(
            self.pick(DENSE_PERIOD_STARTS) + timedelta(self.random.randrange(14))
        )

    def inventor(self):
        location_index = self.random.randrange(len(COORDINATES))
        latitude, longitude = (
            COORDINATES[location_index]
            if self.random.random() < 0.995
            else self.pick(COORDINATES)
        )
        return inventor(
            self.key("i", 150),
            first_name=self.pick(["Ana", "ANA", "Bo", None]),
            last_name=self.pick(["Ek", "Ék", "Li", None]),
            country=self.pick(["XA", " xa ", "XB", "\tXB", " ", None]),
            sequence=self.pick(COUNT_STRINGS),
            location_id=self.pick([f"l{location_index}"] * 9 + [None]),
            latitude=latitude,
            longitude=longitude,
        )

    def assignee(self):
        key = self.key("a", 25)
        default_name = random.Random(key or "").choice(NAMES)
        return assignee(
            key,
            organization=(
                default_name if self.random.random() < 0.97 else self.pick(NAMES)
            ),
            location_id=self.pick(["l1"] * 5 + ["l2", None]),
            type=self.pick("2223"),
            sequence=self.pick(COUNT_STRINGS),
        )

    def cpc(self):
        return cpc(
            self.key("g", 12),
            self.pick([*"AAGHYZa", "", None]),
            category=self.pick("xy"),
        )

    def ipc(self):
        return {
            "ipc_section": self.pick(["A", "A0", None]),
            "ipc_class": self.pick(["01", "1", None]),
        }

    def document(self):
        return {
            **{field: self.pick(COUNT_STRINGS) for field in PATENT_FIELDS},
            "patent_number": self.key("p", 400),
            "patent_date": self.day(),
            "patent_year": self.pick(["2021", "21", None]),
            "patent_title": self.prose(5),
            "patent_abstract": self.prose(30),
            "patent_type": self.pick(["utility", "Utility", "design", None]),
            "assignees": self.some(self.assignee, 3),
            "inventors": self.some(self.inventor, 3),
            "cpcs": self.some(self.cpc, 5),
            "ipcs": self.some(self.ipc, 2),
            "uspcs": self.some(
                lambda: {"uspc_mainclass_id": self.pick(["007", "7", None])}, 2
            ),
        }

    def moment(self):
        """Return a timestamp at midnight or one microsecond after it, to produce ties and range boundary cases."""
        days = self.pick([-900, -1, 0, 90, 100, 190, 365])
        return datetime(2021, 1, 1) + timedelta(days, microseconds=self.pick([0, 0, 1]))

    def sent(self):
        """Return a reply document that may be null or have schema drift (a numeric value, extra key or missing key)."""
        document = self.document()
        schema_drifts = [
            {"patent_year": 2021},
            {"patent_num_claims": 1.5},
            {"extra": {"a": [1]}},
            {"new": True},
        ]
        overrides = self.pick([{}] * 6 + schema_drifts)
        document.pop(self.pick([*document, *[None] * 60]), None)
        return None if self.random.random() < 0.03 else document | overrides

    def body(self):
        documents = [self.sent() for _ in range(self.random.randint(1, 4))]
        reply = {
            "patents": documents,
            "count": len(documents),
            "total_patent_count": self.pick([0, 3, 6, 40]),
        }
        if self.random.random() < 0.75:
            return json.dumps(
                reply,
                indent=self.pick([None, None, 2]),
                ensure_ascii=self.pick([True, False]),
            )
        reply_json = json.dumps(reply)
        edge_case_overrides = [
            {"patents": None},
            {"patents": []},
            {"patents": "none"},
            {"patents": {}},
            {"count": "2"},
            {"total_patent_count": 2.5},
        ]
        malformed_bodies = [
            None,
            "",
            "null",
            "{}",
            "<html>\n</html>",
            '{"error": "slow down"}',
            reply_json[:-1],
            reply_json[:-40],
            f"[{reply_json}]",
            reply_json + "x",
            reply_json * 2,
        ]
        return self.pick(
            [
                *malformed_bodies,
                *[json.dumps(reply | overrides) for overrides in edge_case_overrides],
            ]
        )

    def page(self, page_id):
        window_end = self.pick([SPRING, SPRING, SUMMER, AUTUMN])
        request_id = self.pick([0] * 6 + list(range(1, 13)))
        return {
            "page_id": page_id,
            "request_id": request_id,
            "page_no": self.random.randint(1, 4 if request_id else 25),
            "run_date": window_end + timedelta(self.pick([0, 1])),
            "window_end": window_end,
            "fetched_at": self.moment(),
            "http_status": self.pick([200] * 12 + [204, 429, None]),
            "body": self.body(),
        }

    def stored(self, table, row_id):
        row = {
            column: self.pick(["007", "007", "007", " é\n", "", None])
            for column in table.columns[:2]
        }
        key_specs = {
            "patent": ("p", 400),
            "inventor": ("i", 150),
            "assignee": ("a", 25),
            "cpc": ("g", 12),
        }
        foreign_keys = {
            other.pointer: self.key(*key_specs[other.name])
            for other in TABLES
            if other.pointer in table.columns
        }
        return {
            **row,
            **foreign_keys,
            "row_id": row_id,
            table.key: self.key(*key_specs[table.name]),
        }


def _make_spec_rows():
    date_filters = [
        {"_gte": {"patent_date": "{{ ds }}"}},
        {"_lt": {"patent_date": "{{ next_ds }}"}},
    ]
    watch_filter = {
        "_or": [{"_contains": {"assignee_organization": term}} for term in WATCH_TERMS]
    }
    slim_fields = [
        "patent_number",
        "patent_date",
        "patent_title",
        "assignee_id",
        "assignee_organization",
        "inventor_id",
    ]
    both_countries = {
        "_and": [
            {"_contains": {"inventor_country": country}} for country in ("XA", "XB")
        ]
    }
    specs = {
        "watchlist": {
            "q": {"_and": [*date_filters, watch_filter]},
            "o": {"per_page": 7},
            "f": ALL_FIELDS,
        },
        "slim": {"q": {"_and": date_filters}, "o": {"per_page": 10}, "f": slim_fields},
        "nested": {
            "q": {
                "_or": [
                    both_countries,
                    {"_and": [{"_lt": {"patent_date": "2021-01-01"}}, watch_filter]},
                ]
            }
        },
        "everything": {"q": {"_and": []}},
        "nothing": {"q": {"_or": []}},
        "any_title": {"q": {"_contains": {"patent_title": ""}}},
        "unknown_operator": {
            "q": {"_or": [{"_and": []}, {"_near": {"inventor_city": "x"}}]}
        },
        "ordered_year": {"q": {"_gte": {"patent_year": "2020-01-01"}}},
    }
    return [
        {"spec_name": name, "spec_json": json.dumps(spec)}
        for name, spec in specs.items()
    ]


def generate_edge_case_tables(seed=7):
    """Generate the rows of every input table, keyed by table name."""
    generator = _EdgeCaseGenerator(seed)
    releases = [
        {
            "doc_seq": 10**10 + 3 * i,
            "released_at": generator.moment(),
            **generator.document(),
        }
        for i in range(500)
    ]
    releases += generator.random.sample(releases, 30) + [releases[0]] * 60
    generator.random.shuffle(releases)
    return {
        "patent_docs": releases,
        "reply_pages": [
            generator.page(page_id)
            for page_id in generator.random.sample(range(1000), 150)
        ],
        "query_specs": _make_spec_rows(),
        "watch_terms": [{"term": term} for term in [*WATCH_TERMS, WATCH_TERMS[0]]],
        **{
            f"stored_{table.name}s": [
                generator.stored(table, row_id)
                for row_id in generator.random.sample(range(1000), 120)
            ]
            for table in TABLES
        },
    }
