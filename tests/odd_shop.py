"""Small input tables of edge cases, skewed so that about a third of each key column is one value.

All data is synthetic, and the malformed JSON and CSV are intentional.
"""

import json
import random

from tests.shop import at, money

IDS = [None, -1, 0, *range(2, 14), 2**40, 2**63 - 1]
CART_IDS = [*IDS, *range(100, 150)]
AMOUNTS = [
    None,
    "-5.55",
    0,
    "0.01",
    "10.05",
    50,
    "50.01",
    "64.13",
    250,
    "1000.01",
    "99999999.99",
]
QUANTITIES = [None, -1, 0, 1, 1, 2, 3, 2**31 - 1]
AGES = [None, -1, 0, 9, 16, 29, 30, 64, 100, 120, 121, 999]
TEXTS = [
    *(None, "", " ", "NA", "null", "007", "#hash"),
    *(
        "Elm",
        "elm",
        "ELM ",
        " Elm\t",
        "Peak",
        "Peak Pro",
        "peak pro tent",
        "Åsa",
        "木",
        "🙂",
    ),
    *('say "hi", twice', "back\\slash\\", "two\nlines", "ü" * 255, "x" * 256),
]
CATEGORIES = [None, "", "tents", "Tents", "tents ", "rugs", "木", "～", "🙂", "c" * 256]
THUMBNAILS = [
    None,
    "small.png",
    "https://img.example/a/b",
    *(
        f"https://img.example/a/b/{name}/1.png"
        for name in ("", "tents", " rugs\n", "Tents")
    ),
]
JSON_EDGE_CASES = [None, True, "7", "7.5", 7.5, 2**63, [], [1], {}, {"id": 1}]
JSON_AMOUNTS = [
    0,
    50,
    50.004,
    50.005,
    64.125,
    -1.005,
    124.94999999999999,
    99999999.995,
    1e21,
]
CSV_INTEGERS = ["", '""', "1", "1", "2", "-3", "28.0", '"7"', "007", str(2**31 - 1)]
CSV_AMOUNTS = ["", "5", "1.005", "-1.005", "50.004999", '"64.1"', "99999999.994"]
CSV_INVALID_VALUES = [
    "n/a",
    " 1",
    "1e3",
    "1.",
    "1.50",
    "99999999.995",
    str(2**63),
    'a"b',
    '"open',
    "1,2",
]


def generate_edge_case_tables(seed=1):
    """Return generated rows for each input table, keyed by table name."""
    generator = _EdgeCaseGenerator(seed)
    return {
        "api_responses": [
            generator.response(response_id) for response_id in range(120)
        ],
        "raw_users": [generator.raw_user(seq) for seq in range(-3, 150, 3)],
        "raw_products": [generator.raw_product(seq) for seq in range(140)],
        "raw_carts": [generator.raw_cart(seq) for seq in range(0, 300, 2)],
        "clean_csv_lines": [generator.csv_line(line_id) for line_id in range(240)],
        "users_table": [
            (key, *generator.details()) for key in [1, *IDS[:-4], 2**40, 77]
        ],
        "products_table": [
            (key, *generator.description()) for key in [1, *IDS[:-5], 2**40, 77]
        ],
        "carts_table": generator.lines(),
    }


class _EdgeCaseGenerator(random.Random):
    def key(self, other_keys=IDS):
        return 1 if self.random() < 1 / 3 else self.choice(other_keys)

    def seldom(self, edge_cases, default):
        return self.choice(edge_cases) if self.random() < 0.12 else default

    def instant(self, days):
        """Return a timestamp about `days` into the season or earlier, often on a day or hour boundary."""
        seconds = self.choice([0, 0, 4, 5, 60, 61, 3599, 3600, 86_399])
        day = int(days) - self.seldom([1, 2, 7, 8], 0)
        return at(day, seconds=seconds, microseconds=self.seldom([-1, 1], 0))

    def details(self):
        return (
            self.choice(TEXTS),
            self.seldom(TEXTS, self.choice(["Oak", " oak"])),
            self.seldom(TEXTS, self.choice(["female", "Male", "male", "unknown"])),
            self.choice(AGES),
            self.seldom(TEXTS, f"{self.randrange(6)} Way"),
            self.choice(TEXTS[:11]),
            self.seldom(TEXTS, self.choice(["0123", "0456"])),
        )

    def description(self):
        title, brand = self.choices(TEXTS, k=2)
        return (title, self.choice(CATEGORIES), brand, self.amount())

    def amount(self):
        return money(self.choice(AMOUNTS))

    def item(self):
        title = self.choice(TEXTS)
        thumbnail = self.choice(THUMBNAILS)
        return (self.key(), title, thumbnail, self.choice(QUANTITIES), self.amount())

    def raw_user(self, seq):
        *user_values, street, city, postal_code = self.details()
        address = self.seldom([None], (street, city, postal_code))
        return (
            seq,
            self.key([*IDS[:10], 88]),
            *user_values,
            address,
            self.instant(seq / 2),
        )

    def raw_product(self, seq):
        return (
            seq,
            self.key([*IDS[:9], 88]),
            *self.description(),
            self.instant(seq / 2),
        )

    def raw_cart(self, seq):
        items = [self.seldom([None], self.item()) for _ in range(self.randrange(6))]
        cart_id = self.key([*CART_IDS, *range(200, 280)])
        items = self.seldom([None], items)
        return (seq, cart_id, self.key(), self.amount(), items, self.instant(seq / 3.3))

    def lines(self):
        lines = []
        for _ in range(90):
            cart_id = self.key(CART_IDS)
            user_id = self.key()
            total = self.amount()
            for _ in range(self.randrange(1, 5)):
                product_id, _, _, quantity, price = self.item()
                line_user_id = self.seldom(IDS, user_id)
                lines.append(
                    (cart_id, line_user_id, product_id, quantity, price, total)
                )
        return (
            lines
            + self.choices(lines, k=20)
            + [(1, 1, 1, 2, money(60), money(120))] * 120
        )

    def response(self, response_id):
        collection = self.choice(["users", "products", "carts", "carts"])
        records = [
            self.loose(self.record(collection)) for _ in range(self.randrange(5))
        ]
        body = json.dumps(
            {collection: records, "skip": 0}, indent=self.choice([None, 2])
        )
        invalid_bodies = [
            None,
            "",
            body[:-3],
            f"{body} x",
            "<html>",
            "[]",
            "7",
            '{"other": []}',
        ]
        endpoint = self.seldom(["health", "Users", ""], collection)
        url = f"https://store{self.key([2])}.example/api/{endpoint}"
        status = self.seldom([None, 404, 500], self.seldom([503], 200))
        return (
            response_id,
            url,
            self.instant(response_id / 40),
            status,
            self.seldom(invalid_bodies, body),
        )

    def loose(self, value):
        """Simulate schema drift by randomly replacing JSON values and uppercasing object keys."""
        if isinstance(value, dict):
            value = {
                self.seldom([k.upper()], k): self.loose(v) for k, v in value.items()
            }
        return self.seldom(JSON_EDGE_CASES, value)

    def record(self, collection):
        amount = self.choice(JSON_AMOUNTS)
        if collection == "users":
            *user_values, street, city, postal_code = self.details()
            user_fields = dict(
                zip(
                    ("firstName", "lastName", "gender", "age"), user_values, strict=True
                )
            )
            address = {"address": street, "city": city, "postalCode": postal_code}
            return {"id": self.key(), **user_fields, "address": address}
        if collection == "products":
            product_fields = dict(
                zip(("title", "category", "brand"), self.description(), strict=False)
            )
            return {"id": self.key(), **product_fields, "price": amount}
        if collection == "carts":
            items = [self.loose(self.record("items")) for _ in range(self.randrange(4))]
            ids = {"id": self.key(CART_IDS), "userId": self.key()}
            return {**ids, "total": amount, "products": items}
        item_fields = zip(
            ("id", "title", "thumbnail", "quantity"), self.item(), strict=False
        )
        return {**dict(item_fields), "price": amount}

    def csv_line(self, line_id):
        texts = [_quote_csv_field(text or "") for text in TEXTS] + [
            "Elm",
            " padded ",
            "NA",
            "",
        ]
        integers, amounts = CSV_INTEGERS, CSV_AMOUNTS
        dataset, column_choices = [
            ("users", [integers, texts, texts, texts, integers, texts, texts, texts]),
            ("products", [integers, texts, texts, texts, amounts]),
            ("carts", [integers, integers, integers, integers, amounts, amounts]),
        ][line_id % 3]
        fields = [self.choice(values) for values in column_choices]
        if self.random() < 0.4:
            fields[self.randrange(len(fields))] = self.choice(CSV_INVALID_VALUES)
        return (
            line_id,
            f"clean_data/{dataset}/transformed-1.csv",
            line_id // 3 + 1,
            ",".join(fields),
        )


def _quote_csv_field(text):
    return '"' + text.replace('"', '""') + '"'
