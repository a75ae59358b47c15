"""Small input tables covering edge cases. All data, including the corrupt text, is synthetic."""

import random
from datetime import date, timedelta
from tests.helpers import month

NAN, INFINITY = float("nan"), float("inf")

PRODUCTS = [
    *(f"Product_{number}" for number in range(8)),
    "",
    "Product_1 ",
    "product_1",
    "Pr\u043educt_1",
    'Product "2", large',
    "Product_" + "9" * 3000,
]
WAREHOUSES = ["Whse_J", "Whse_A", " Whse_J", "all", "a/b=c"]
# The last two sort differently by code point and by UTF-16 code unit.
CATEGORIES = [
    *("Category_001", "Category_019", "misc"),
    *("caf\u00e9", "cafe\u0301", "\uffee", "\U0001f4e6"),
]
EDGE_CASE_QUANTITIES = [
    *(None, "", " ", "tbd", "1,500", "12.5", "1e3", "12)", "+", "--4", "1 2"),
    *("\t5", "5\n", "\u0665"),
    *(
        "9" * 19,
        "0" * 19,
        "(300)",
        "4(",
        "0",
        "-0",
        "+7",
        "  12 ",
        "007",
        "-40",
        "-90000",
    ),
]
EDGE_CASE_NUMBERS = [None, NAN, INFINITY, -INFINITY, 0.0, -3.5]
EDGE_CASE_TIMESTAMPS = [
    *(
        None,
        "",
        "NaT",
        "2016-02-30T00:00:00",
        "2016-07-01T24:00:00",
        "2016-07-01T00:00:60",
    ),
    *(
        "2016-07-01 00:00:00",
        "2016-07-01T00:00:00Z",
        "2016-07-01T00:00:00.1234567",
        "2016-07-01",
    ),
    *("2016-07-01T00:00:00\n", "2016-03-13T02:30:00", "2016-11-30T23:59:59.9"),
]
EDGE_CASE_CODES = [
    *(
        None,
        "",
        "NA",
        "na",
        "null",
        " padded ",
        "#first",
        "a,b",
        '"',
        '""',
        'say "a"',
        "back\\",
    ),
    *('\\"', "two\nlines", "two\r\nlines", "end\r", "caf\u00e9"),
]


def _generate_order_lines(rng: random.Random, series_keys: list[tuple]) -> list[tuple]:
    lines = []
    for key in series_keys:
        order_probability = rng.choice([0.1, 0.4, 1.0, 1.0])
        sigma = rng.choice([0.1, 0.2, 1.5])
        default_category = rng.choice(CATEGORIES[:3])
        base_quantity = rng.choice([3, 100, 20_000])
        for month_index in range(25):
            for _ in range(
                rng.choice([1, 1, 2]) if rng.random() < order_probability else 0
            ):
                category = (
                    rng.choice(CATEGORIES) if rng.random() < 0.2 else default_category
                )
                quantity = str(round(base_quantity * rng.lognormvariate(0, sigma)))
                order_date = month(month_index) + timedelta(days=rng.randrange(28))
                lines.append((*key, category, order_date, quantity))
    lines += [
        (*rng.choice(lines)[:4], quantity) for quantity in EDGE_CASE_QUANTITIES * 2
    ]
    for null_index in list(range(4)) * 5:
        line = rng.choice(lines)
        lines.append((*line[:null_index], None, *line[null_index + 1 :]))
    lines += rng.choices(lines, k=40)
    lines += [
        ("Product_once", "Whse_S", "Category_002", date(2015, 5, 5), "5"),
        ("Product_once", None, None, None, "-8"),
        ("Product_once", "Whse_S", "Category_002", date(2015, 6, 6), "(5)"),
        ("Product_undated", "Whse_S", "Category_003", None, "5"),
        ("Product_new", "Whse_C", "Category_003", date(2016, 12, 31), "5"),
    ]
    rng.shuffle(lines)
    return lines


def _generate_prediction_log(
    rng: random.Random, series_keys: list[tuple], generate_number
) -> list[tuple]:
    def generate_timestamp():
        if rng.random() < 0.15:
            return rng.choice(EDGE_CASE_TIMESTAMPS)
        log_date = month(rng.randrange(20, 26)) + timedelta(
            days=rng.choice([0, 0, 1, 29])
        )
        return f"{log_date}T{rng.choice(['00:00:00', '23:59:59.5', '08:15:00.000001'])}"

    demand_types = ["smooth", "lumpy", "all", None]
    rows = [
        (
            generate_timestamp(),
            *rng.choice(series_keys),
            rng.choice(demand_types),
            *(generate_number() for _ in range(6)),
        )
        for _ in range(400)
    ]
    rows += rng.choices(rows, k=80)
    return [
        (log_id, *row) for log_id, row in zip(rng.sample(range(1000), len(rows)), rows)
    ]
