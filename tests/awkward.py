"""Small random input tables full of edge cases. All names and broken texts are made up for the tests.

They have hot keys, look-alike names, huge gaps and negative values in ids, timestamps on window
borders, extreme amounts, repeated rows, nulls wherever the schema allows, and no useful row order.
"""

import json
import random

from tallyhall.sources.tables import SCHEMAS
from tests.support import (
    at,
    money,
    opening,
    outcome,
    position,
    quote,
    record,
    request,
    snapshot,
)

HOLDERS = ["desk"] * 5 + [
    "",
    "ann",
    "Ann",
    "ann ",
    "Zoë",
    "Zoë",
    'O"Hara, \\n',
    "￮",
    "\U0001d4b3",
    "bob",
]
SYMBOLS = ["HOT"] * 4 + ["", "aaa", "AAA", "AAA ", "B.B", "￮", "\U0001d4b3", "C,C"]
SIDES = ["BUY"] * 6 + ["SELL"] * 3 + ["buy", ""]
PRICES = ["10", "10", "10", "10.5", "10.5001", "9.5", "0.0001", "33.3333", "250"]
MALFORMED_PAYLOADS = [
    None,
    "",
    " ",
    "null",
    "7",
    '"text"',
    "[]",
    "{}",
    '{"price":',
    "<html>",
    '{"price":1} x',
    '{"price":1},2',
]
VALID_NUMBERS = [
    "12.50",
    ".50",
    "7.",
    "+3",
    "1e2",
    12.5,
    7,
    "0",
    "-4",
    "0.00005",
    "0.00015",
    "9999999999999.9999",
]
INVALID_NUMBERS = [
    None,
    True,
    "",
    "1,2",
    "NaN",
    "n/a",
    "12d",
    [1],
    {"price": 1},
    "1e13",
    "-1e13",
]
COMPANY_NAMES = ["Alpha, Inc.", 'The "B" Fund', "", "Ünïcode\t\n", None, 5, {"en": "x"}]
COMPACT_JSON_OPTIONS = {"separators": (",", ":"), "ensure_ascii": False}


class _EdgeCaseGenerator:
    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.pick = self.random.choice

    def chance(self, probability: float) -> bool:
        return self.random.random() < probability

    def ids(self, count: int) -> list[int]:
        ids = [-20]
        while len(ids) < count:
            ids.append(
                ids[-1] + (2**50 if self.chance(0.01) else self.pick([1, 1, 100]))
            )
        return ids

    def arrivals(self, count: int) -> list[tuple]:
        now, arrivals = 0, []
        for seq in self.ids(count):
            now += self.pick(
                [0] * 12 + [1] * 12 + [2, 2, 5, 5, 60, 1800, 3600, 3600, 34_200]
            )
            delay = self.pick([0] * 14 + [0.000001, -0.000001, 2, 5, 30, 86_400])
            arrivals.append((seq, at(now - delay)))
        return arrivals

    def with_copies(self, rows: list[dict]) -> list[dict]:
        return rows + self.random.choices(rows, k=len(rows) // 10)

    def document(self, **fields) -> dict:
        return {name: value for name, value in fields.items() if not self.chance(0.04)}

    def text(self, document) -> str:
        text = json.dumps(document, ensure_ascii=self.chance(0.5))
        return (
            self.pick([text[:-1], text + "]", *MALFORMED_PAYLOADS[1:]])
            if self.chance(0.08)
            else text
        )

    def number(self):
        return self.pick(INVALID_NUMBERS if self.chance(0.12) else VALID_NUMBERS)

    def entries(self, name_field: str, type_field: str, count: int) -> list:
        def make_entry():
            attributes = {
                name_field: self.pick(COMPANY_NAMES),
                type_field: self.pick(COMPANY_NAMES),
            }
            return self.document(
                symbol=self.pick([*SYMBOLS, None, 3]), price=self.number(), **attributes
            )

        return [
            self.pick([None, 1, "AAA", []]) if self.chance(0.1) else make_entry()
            for _ in range(count)
        ]

    def account_openings(self):
        deposits = ["100", "5000.1234", "900", "0", "-5", "99999999999999.9999"]
        holders = [*HOLDERS[:-1], "ann", "idle"]
        return [
            opening(opening_id, holder, self.pick(deposits))
            for opening_id, holder in zip(self.ids(99), holders)
        ]

    def request_log(self):
        rows = []
        for seq, ts in self.arrivals(700):
            order_fields = (self.pick(HOLDERS), self.pick(SYMBOLS), self.pick(SIDES))
            row = request(
                seq,
                *order_fields,
                self.pick([1, 1, 2, 3, 7]),
                self.pick(PRICES),
                ts=ts,
                type=self.pick(COMPANY_NAMES),
            )
            if self.chance(0.3):
                fields = json.loads(row["payload"]) | {
                    "price": self.number(),
                    "transactionValue": self.number(),
                }
                fields["shares"] = self.pick(
                    [1, "2", 3.0, "1e1", 2**31 - 1, 2**31, 0, -1, 1.5, None]
                )
                row["payload"] = self.text(
                    self.document(
                        **fields,
                        companyName=self.pick(COMPANY_NAMES),
                        route={"shares": 0},
                    )
                )
            elif self.chance(0.5):
                row["payload"] = json.dumps(
                    json.loads(row["payload"]) | {"price": 10.5, "companyName": "A"},
                    **COMPACT_JSON_OPTIONS,
                )
            if self.chance(0.04):
                row = record(seq, self.pick(MALFORMED_PAYLOADS), ts)
            rows.append(
                self.pick(rows) | {"seq": seq} if rows and self.chance(0.08) else row
            )
        return rows

    def trade_outcomes(self):
        rows = []
        for seq, ts in self.arrivals(900):
            order_fields = (self.pick(HOLDERS), self.pick(SYMBOLS), self.pick(SIDES))
            shares = self.pick([1] * 12 + [2, 5, 40, 0, -1, 2**31 - 1, -(2**31)])
            price = self.pick([*PRICES, *PRICES, None, "0", "-1"])
            value = (
                self.pick(["0", "-3", "99999999999999.9999"])
                if self.chance(0.03)
                else None
            )
            row = outcome(
                seq,
                *order_fields,
                shares,
                price,
                value=value,
                ts=ts,
                accepted=self.chance(0.7),
            )
            row |= {
                "company_name": self.pick(COMPANY_NAMES[:5]),
                "message": self.pick([None, "", "Insufficient funds"]),
            }
            rows.append(
                self.pick(rows[-9:]) | {"seq": seq}
                if rows and self.chance(0.1)
                else row
            )
        return rows

    def account_snapshots(self):
        def make_position():
            shares = self.pick([1, 1, 2, 9, 0, -1, None])
            entry = position(
                self.pick([*SYMBOLS, None]), shares, self.pick([10, 3, None])
            )
            return None if self.chance(0.05) else entry

        def make_snapshot(seq, ts):
            positions = [make_position() for _ in range(self.pick([0, 1, 5, 20, 30]))]
            cash = money(self.pick(["1000", "1001", "0", "-500"]))
            gain = self.pick(["0", "0", "1", "-1", "2000"])
            value = (
                cash
                + sum(entry["position_value"] or 0 for entry in positions if entry)
                + self.pick([0, 0, 1, 2])
            )
            return snapshot(seq, self.pick(HOLDERS), cash, value, gain, positions, ts)

        return self.with_copies(
            [make_snapshot(*arrival) for arrival in self.arrivals(300)]
        )

    def dump_lines(self):
        def make_line(kind):
            if kind == "accounts":
                symbols = SYMBOLS[: self.pick([0, 5])]
                positions_by_symbol = {
                    symbol: self.document(positionValue=self.number())
                    for symbol in symbols
                }
                balances = {
                    name: self.number()
                    for name in ("cash", "accountValue", "accountGain")
                }
                positions = self.pick(
                    [positions_by_symbol] * 6
                    + [positions_by_symbol | {"X": 1}, None, []]
                )
                return self.text(
                    self.document(
                        holder=self.pick([*HOLDERS, 1]), positions=positions, **balances
                    )
                )
            if kind == "volume":
                names = ("purchases", "sales", "shareVolume")
                counts = {
                    name: self.pick([0, 1, 1, "2", 3.0, 1.5, None]) for name in names
                }
                return self.text(
                    self.document(
                        stock=self.pick(SYMBOLS),
                        value=self.number(),
                        avgPrice=0.1,
                        **counts,
                    )
                )
            return self.pick(
                [
                    "3",
                    "+4",
                    "-1",
                    "007",
                    "9" * 18,
                    "9" * 19,
                    " 5",
                    "5\n",
                    "٣",
                    "1.0",
                    "",
                ]
            )

        kinds = [
            self.pick(["accounts", "volume", "counter", "other"]) for _ in range(400)
        ]
        run_ids = [self.pick([1, 1, 2, self.random.randrange(60)]) for _ in kinds]
        return [
            {
                "line_id": line_id,
                "run_id": run_id,
                "dump_kind": kind,
                "line_text": make_line(kind),
            }
            for line_id, run_id, kind in zip(self.ids(400), run_ids, kinds)
        ]

    def order_tickets(self):
        choices = {
            "holder": [*HOLDERS, None],
            "symbol": [*SYMBOLS, "NONE", None],
            "side": [*SIDES, None],
            "shares": [1, 1, 2, 3, 2**31 - 1, 0, -1, None],
            "price_factor": [
                None,
                money("1.0005"),
                money("0.99"),
                money("-1"),
                money("999.999999"),
            ],
        }
        rows = [
            {"ticket_id": seq, "ts": ts}
            | {name: self.pick(values) for name, values in choices.items()}
            for seq, ts in self.arrivals(200)
        ]
        return self.with_copies(rows)

    def quote_responses(self):
        def make_body():
            bodies = [{"price": "10"}] * 3 + [
                {"price": self.number(), "code": 400},
                {"price": self.number()},
            ]
            return self.pick(
                [
                    *bodies,
                    {"code": self.pick([400, "400", 400.0, 429])},
                    self.pick(MALFORMED_PAYLOADS),
                ]
            )

        statuses = [200, 200, 429, 400]
        rows = [
            quote(seq, self.pick(SYMBOLS[:-1]), make_body(), self.pick(statuses), ts)
            for seq, ts in self.arrivals(400)
        ]
        return self.with_copies(rows)

    def watchlist_lines(self):
        texts = [*SYMBOLS, "# remark", "NONE"]
        return [
            {
                "line_id": n,
                "list_id": self.pick([1, 1, 2, n]),
                "line_text": self.pick(texts),
            }
            for n in self.ids(60)
        ]

    def catalog_files(self):
        bodies = (
            self.text(self.entries("companyName", "type", self.pick([0, 1, 4, 15])))
            for _ in range(90)
        )
        return [
            {
                "file_id": file_id,
                "catalog_name": self.pick(["a", "a", "A", ""]),
                "written_at": at(),
                "body": body,
            }
            for file_id, body in zip(self.ids(90), bodies)
        ]

    def instruments(self):
        def make_instrument(entry_id):
            attributes = {
                "company_name": self.pick(COMPANY_NAMES[:5]),
                "instrument_type": self.pick(["Fund", "unknown", None]),
            }
            price = money(self.pick([None, "10.005", "10.015", "10", "99999999.5"]))
            return {
                "entry_id": entry_id,
                "symbol": self.pick(SYMBOLS),
                "price": price,
                **attributes,
            }

        return [make_instrument(entry_id) for entry_id in self.ids(20)]

    def lookup_responses(self):
        def make_response(seq):
            endpoint = self.pick(["listing", "search", "search", "other"])
            entry_args = (
                ("name", "type", 25)
                if endpoint == "listing"
                else ("instrument_name", "instrument_type", 2)
            )
            data = self.pick(
                [self.entries(*entry_args)] * 8 + [[], None, {"symbol": "AAA"}]
            )
            body = None if self.chance(0.05) else self.text({"data": data})
            return quote(
                seq, self.pick([*SYMBOLS, None]), body, self.pick([200, 429])
            ) | {"endpoint": endpoint}

        return [make_response(seq) for seq in self.ids(50)]

    def screen_lines(self):
        texts = ["Symbol,Name", "HOT,Hot,1", "HOT", '"AAA",x', " aaa", ",", "C,C", "￮,"]
        return [
            {"line_id": line_id, "line_text": text}
            for line_id, text in enumerate(texts)
        ]


def generate_edge_case_rows(seed: int) -> dict[str, list[dict]]:
    """Generate rows in random order for every input table, keyed by table name."""
    generator = _EdgeCaseGenerator(seed)
    tables = {name: getattr(generator, name)() for name in SCHEMAS}
    for rows in tables.values():
        generator.random.shuffle(rows)
    return tables
