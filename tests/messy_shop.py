"""Generate a small synthetic shop dataset with frequent data quality issues of every kind."""

import csv
import io
import random
from datetime import datetime, timedelta

from tillroll.sources.schemas import SCHEMAS

NAN = float("nan")

TRANSLATIONS = [
    ("beleza", "health_beauty"),
    ("pele", "health_beauty"),
    ("aromas", "perfumery"),
    ("aromas", "perfumery"),
    ("bolsas", "fashion_bags_accessories"),
    ("bolsas", "fashion_cosmetics"),
    ("importados", "Perfumery"),
    ("ervas", "health_beauty "),
    ("saldos", None),
    ("jogos", "games, toys"),
    (None, "perfumery"),
]
# Synthetic strings that are deliberately malformed or cover edge cases.
INVALID_TIMESTAMPS = [
    None,
    "",
    "pending",
    "2023-02-30 09:15:00",
    "0000-00-00 00:00:00",
    "2022-07-19 24:00:00",
    "2022-07-19",
    "2022-07-19T10:00:00",
    "2022-7-9 1:02:03",
    " 2022-07-19 10:00:00",
    "2022-07-19 10:00:00.5",
]
MESSAGES = [
    "",
    "N/A",
    "lovely, really",
    'they call it "deluxe"',
    "two\nlines",
    "two\r\nlines",
    " outer spaces ",
    "ends in \\",
    "ótimo 👍 良い",
]
# A DST gap and overlap in New York, and dates whose ISO year differs from the calendar year.
EDGE_CASE_TIMESTAMPS = [
    datetime(2022, 3, 13, 2, 30),
    datetime(2022, 11, 6, 1, 30),
    datetime(2022, 1, 1, 23, 59, 59),
    datetime(2023, 1, 1),
]


def generate_messy_tables(seed: int = 7, orders: int = 160) -> dict[str, list[tuple]]:
    """Generate rows for all nine tables, keyed by table name."""
    return _ShopDataGenerator(random.Random(seed), orders).tables()


class _ShopDataGenerator:
    def __init__(self, rng: random.Random, orders: int):
        self.rng = rng
        self.product_ids = [f"p{n:02d}" for n in range(30)]
        self.customer_ids = [f"c{n:02d}" for n in range(orders // 3)]
        self.purchases = {f"o{n:03d}": self._purchase_time() for n in range(orders)}

    def tables(self) -> dict[str, list[tuple]]:
        order_ids = [*self.purchases, None]
        self.purchases |= {None: self._purchase_time(), "lost": self._purchase_time()}
        customer_ids = [*self.customer_ids, None]
        tables = {
            "category_translation": TRANSLATIONS,
            "products": self._rows(
                self._product, [*self.product_ids, None], [1] * 7 + [2]
            ),
            "shop_customers": self._rows(self._customer, customer_ids, [0, 1, 1, 1, 2]),
            "shop_orders": self._rows(self._order, order_ids, [1] * 9 + [2]),
            "order_items": self._rows(self._item, self.purchases, [1, 1, 2, 3, 4, 6]),
            "reviews": self._rows(self._review, self.purchases, [0, 1, 1, 1, 2, 3]),
            "payments": self._rows(self._payment, self.purchases, [0, 1, 1, 1, 2, 4]),
        }
        updates = [
            self._update(n, self.rng.choice([*order_ids[-40:], "lost"]))
            for n in range(90)
        ]
        tables["order_updates"] = updates + self.rng.sample(updates, 12)
        tables["csv_files"] = [self._file(n, tables) for n in range(40)]
        return tables

    def _rows(self, make_row, keys, row_counts) -> list[tuple]:
        rows = [
            make_row(key) for key in keys for _ in range(self.rng.choice(row_counts))
        ]
        rows += self.rng.choices(rows, k=len(rows) // 10)
        self.rng.shuffle(rows)
        return rows

    def _mostly(self, default, *edge_cases):
        return self.rng.choice(edge_cases) if self.rng.random() < 0.12 else default

    def _amount(self, scale: float) -> float:
        amount = round(self.rng.uniform(0, 1) ** 3 * scale + 1, 2)
        return self._mostly(
            amount, None, NAN, 0.0, -12.5, 50.0, 150.0, 500.0, 10.005, 0.0625
        )

    def _purchase_time(self) -> datetime:
        day = self.rng.choice([*range(100), *range(150, 560)])
        timestamp = datetime(2021, 11, 15) + timedelta(
            days=day, seconds=self.rng.randrange(86_400)
        )
        return self._mostly(timestamp, *EDGE_CASE_TIMESTAMPS)

    def _time_after_purchase(self, order_id, *hour_offsets: int) -> str:
        timestamp = self.purchases[order_id] + timedelta(
            hours=self.rng.choice(hour_offsets)
        )
        return self._mostly(str(timestamp), *INVALID_TIMESTAMPS)

    def _product(self, product_id) -> tuple:
        categories = [name for name, _ in TRANSLATIONS] + [
            "diapers_and_hygiene",
            "Beleza",
            "beleza",
        ]
        weight = self.rng.choice([0.0, 99.0, 100.0, 499.0, 500.0, 2000.0, None, NAN])
        dimensions = (
            self._mostly(float(self.rng.randint(2, 40)), None, NAN) for _ in range(3)
        )
        return product_id, self.rng.choice(categories), weight, *dimensions

    def _customer(self, customer_id) -> tuple:
        city = self.rng.choice(["são joão", "São João ", "sao joao", *"abcdef"])
        state = self._mostly(self.rng.choice(["QM", "QM", "QN"]), None, "qm", " QN", "")
        return (
            customer_id,
            self._mostly(city, None, " "),
            state,
            f"{self.rng.randrange(2000):05d}",
        )

    def _order(self, order_id) -> tuple:
        return (
            order_id,
            self._mostly(self.rng.choice(self.customer_ids), None, "stranger"),
            self._mostly("delivered", "canceled", "Delivered", "delivered ", None),
            self._time_after_purchase(order_id, 0, 0, 0, 800),
            self._time_after_purchase(
                order_id, -1, 2, 24, 191, 192, 359, 360, 527, 528
            ),
        )

    def _item(self, order_id) -> tuple:
        product_id = self.rng.choice(self.product_ids[: self.rng.choice([2, 8, 30])])
        return (
            order_id,
            self._mostly(self.rng.randint(1, 4), None),
            self._mostly(product_id, None, "unlisted"),
            self._mostly(self.rng.choice("stuvwxyz"), None),
            self._time_after_purchase(order_id, 48),
            self._amount(900),
            self._amount(60),
        )

    def _review(self, order_id) -> tuple:
        return (
            order_id,
            self._mostly(float(self.rng.randint(1, 5)), None, NAN, 0.0, 10.0, 4.5),
            self.rng.choice([None] * 6 + MESSAGES),
            self._time_after_purchase(order_id, -1, 0, 200, 300, 1440, 1441),
        )

    def _payment(self, order_id) -> tuple:
        payment_type = self.rng.choice(
            ["voucher", "bank_slip", "credit_card", "Voucher", None]
        )
        return (
            order_id,
            payment_type,
            self.rng.choice([None, 0, 1, 1, 3, 4, 6, 7]),
            self._amount(900),
        )

    def _update(self, update_id: int, order_id) -> tuple:
        changed_at = datetime(2023, 3, 10) + timedelta(
            hours=12 * self.rng.randrange(10)
        )
        delay = timedelta(
            hours=self.rng.choice([0, 24, 24, 900]), microseconds=update_id % 2
        )
        return update_id, *self._order(order_id), changed_at, changed_at + delay

    def _file(self, file_index: int, tables) -> tuple:
        source = self.rng.choice(["reviews", "order_items"])
        columns = SCHEMAS[source].names
        header = self.rng.sample(columns, len(columns))
        malformed_headers = [header[1:], [*header, "Note", header[0], "", "Note"]]
        header = self.rng.choice([header] * 4 + malformed_headers)
        records = [header]
        for values in self.rng.sample(tables[source], self.rng.choice([0, 5, 12])):
            values_by_column = dict(zip(columns, values))
            fields = [values_by_column.pop(name, "x") for name in header]
            fields = [
                self._mostly(f, *[f] * 9, "NA", "4,5", "1e3", "9" * 20, " 4")
                for f in fields
            ]
            records.append(self._mostly(fields, fields[:2], [*fields, ""], []))
        text = io.StringIO()
        quoting = self.rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        line_end = self.rng.choice(["\n", "\r\n"])
        csv.writer(text, lineterminator=line_end, quoting=quoting).writerows(records)
        content = text.getvalue()
        variants = [content] * 6 + [
            "\ufeff" + content,
            line_end + content,
            content.removesuffix(line_end),
        ]
        text = self._mostly(self.rng.choice(variants), "", "\ufeff", "\r\n\n")
        return f"file {file_index}+.csv", self._mostly(source, source, "payments"), text
