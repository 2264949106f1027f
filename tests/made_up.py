"""Small tables for tests. Every card, purchase and damaged line here is made up."""

import math
from datetime import datetime, timedelta
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq

from cardsignal.schemas import PURCHASE_TABLES, TABLE_SCHEMAS, TRANSACTION_SCHEMA

ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
}

# Ids that differ only in case, spacing or Unicode form, or that are hard on CSV files.
EDGE_CASE_IDS = [
    "a",
    "A",
    "a ",
    " a",
    "",
    'q"uo,te',
    "é",
    "e\u0301",
    "～",
    "😀",
    "x\ny",
    "b\\",
]

VALID_LINE = "Y,C_1,7,N,1,B,30,M_1,-2,-0.7,2017-12-01 10:00:00,3.0,4,5"


def write_parquet_file(path: Path, name: str, rows: list[dict]) -> None:
    """Write rows as one Parquet file in the schema of the named table."""
    columns = TABLE_SCHEMAS[name.removeprefix("later_")]
    schema = pa.schema({column: ARROW_TYPES[kind] for column, kind in columns.items()})
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, schema), path)


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Write a data folder in which the tables that are not given are empty."""
    for name in [
        *TABLE_SCHEMAS,
        *(f"later_{name}" for name in (*PURCHASE_TABLES, "test_cards")),
    ]:
        write_parquet_file(folder / f"{name}.parquet", name, tables.get(name, []))
    return str(folder)


def make_purchase(
    card_id: str, when: str | datetime, lag: int = 0, amount: float = 10.0, **others
) -> dict:
    """An authorised purchase, with its amount encoded as the source does."""
    return {
        "authorized_flag": "Y",
        "card_id": card_id,
        "city_id": 1,
        "category_1": "N",
        "installments": 0,
        "category_3": "A",
        "merchant_category_id": 1,
        "merchant_id": "shop",
        "month_lag": lag,
        "purchase_amount": (amount - 497.06) * 0.00150265118,
        "purchase_date": (
            datetime.fromisoformat(when) if isinstance(when, str) else when
        ),
        "category_2": 1.0,
        "state_id": 1,
        "subsector_id": 1,
    } | others


def make_card(card_id: str, target: float = 0.0, **others) -> dict:
    """A card. Each table keeps those of its fields for which it has a column."""
    attributes = {"feature_1": 1, "feature_2": 1, "feature_3": 1}
    usual = {
        "card_id": card_id,
        "first_active_month": "2017-01",
        "target": target,
        **attributes,
    }
    return usual | others


def make_line(**fields: str) -> str:
    """``GOOD_LINE`` with some of its fields replaced."""
    return ",".join(
        (
            dict(zip(TRANSACTION_SCHEMA, VALID_LINE.split(","), strict=True)) | fields
        ).values()
    )


def make_delivery(
    file_name: str, raw_lines: list[str], first_id: int = 0, day: int = 1
) -> list[dict]:
    """The lines of one delivered file."""
    origin = {"file_name": file_name, "delivered_at": datetime(2018, 6, day)}
    return [
        {"line_id": n, "raw_line": line} | origin
        for n, line in enumerate(raw_lines, first_id)
    ]


EDGE_CASE_VALID_LINES = [
    make_line(merchant_id='"M,""x"" 店"', card_id='"C_1"', city_id='"-1"'),
    make_line(merchant_id="", category_2='""', category_3=""),
    make_line(merchant_id=" m ", card_id="hot", month_lag="-0"),
    make_line(merchant_id='"' + 'long""' * 5_000 + '"'),
    make_line(purchase_amount="-7.1E-1", category_2="3", installments="-2147483648"),
    make_line(purchase_amount=".5", category_2="3.", state_id="007"),
    make_line(purchase_date="2016-02-29 23:59:59", city_id="9223372036854775807"),
    make_line(purchase_date="2017-10-15 00:30:00", authorized_flag="N"),
]

# Deliberately damaged lines, with the reason for which each is rejected.
INVALID_LINES = {
    make_line(merchant_id='M"1'): "stray or unclosed quote",
    make_line(merchant_id='"M_1'): "stray or unclosed quote",
    make_line(merchant_id='"M"1'): "stray or unclosed quote",
    make_line(merchant_id=' "M"'): "stray or unclosed quote",
    " ": "too few fields",
    VALID_LINE.replace(",", ";"): "too few fields",
    VALID_LINE[:-2]: "too few fields",
    VALID_LINE + ",": "too many fields",
    ",".join([make_line(card_id='"C"')] * 300): "too many fields",
    make_line(card_id='""'): "missing card_id",
    make_line(subsector_id=""): "missing subsector_id",
    make_line(city_id=" 7"): "invalid city_id",
    make_line(city_id="+7"): "invalid city_id",
    make_line(city_id="٧"): "invalid city_id",
    make_line(city_id="9223372036854775808"): "invalid city_id",
    make_line(installments="1.0"): "invalid installments",
    make_line(installments="2147483648"): "invalid installments",
    make_line(purchase_amount="NaN"): "invalid purchase_amount",
    make_line(purchase_amount="1e999"): "invalid purchase_amount",
    make_line(purchase_amount="1d"): "invalid purchase_amount",
    make_line(purchase_amount='"-0,7"'): "invalid purchase_amount",
    make_line(category_2="x"): "invalid category_2",
    make_line(purchase_date="2017-02-29 10:00:00"): "invalid purchase_date",
    make_line(purchase_date="2017-12-01 24:00:00"): "invalid purchase_date",
    make_line(purchase_date="2017-12-01 10:00:60"): "invalid purchase_date",
    make_line(purchase_date="2017-12-01T10:00:00"): "invalid purchase_date",
    make_line(purchase_date="2017-12-1 10:00:00"): "invalid purchase_date",
    make_line(purchase_date="0000-01-01 00:00:00"): "invalid purchase_date",
    make_line(subsector_id="5\u2028"): "invalid subsector_id",
    ",".join(f'"{name}"' for name in TRANSACTION_SCHEMA): "invalid city_id",
}


def make_edge_case_tables(seed: int = 0) -> dict[str, list[dict]]:
    """All tables, full of ties, repeats, nulls, rare codes, stray lags and unmatched ids."""
    random = Random(seed)
    ids = ["hot", *EDGE_CASE_IDS, *(f"C_{number}" for number in range(140))]
    train, test = ids[:110], [*ids[:4], *ids[110:145]]
    lines = [
        ",".join(TRANSACTION_SCHEMA),
        "",
        VALID_LINE,
        VALID_LINE,
        *EDGE_CASE_VALID_LINES,
        *INVALID_LINES,
    ]
    runs = _random_runs(random)
    return {
        "historical_transactions": _random_purchases(
            random, ids[:60] + ids[120:], range(-15, 2), 2_400
        ),
        "new_merchant_transactions": _random_purchases(
            random, ids[8:70] + ids[125:], range(-1, 4), 300
        ),
        "transaction_lines": [
            *make_delivery("a.csv", lines),
            *make_delivery("A.csv", lines[:6], first_id=100, day=3),
            *make_delivery("only header", lines[:1], first_id=200),
            *make_delivery("", lines[3:9], first_id=300, day=2),
        ],
        "train_cards": [
            _random_card(random, card_id, [1, 2, 11, -3]) for card_id in train
        ],
        "test_cards": [
            _random_card(random, card_id, [1, 2, 11, 6]) for card_id in test
        ],
        "submission_template": [
            make_card(card_id) for card_id in ids[2:14] + ids[115:]
        ],
        "model_runs": runs,
        "oof_predictions": _random_predictions(random, runs, [*train[:-6], "stranger"]),
        "test_predictions": _random_predictions(random, runs, [*test, "stranger"]),
        "validation_curves": _random_curves(random),
        "fold_importances": [
            {
                "run_id": run_id,
                "fold": fold,
                "feature": name,
                "importance": random.randrange(4),
            }
            for run_id, names in ((1, ids[:45]), (2, ids[:7]))
            for name in names
            for fold in random.sample(range(5), random.randint(1, 5))
        ],
        "later_historical_transactions": _random_purchases(
            random, ids[:30], range(-18, 1), 300
        )
        + [
            make_purchase(
                "novel",
                "2019-01-01",
                0,
                category_1="?",
                category_2=77.0,
                category_3="Z",
            )
        ],
        "later_new_merchant_transactions": _random_purchases(
            random, ids[20:40], range(1, 6), 60
        ),
        "later_test_cards": [
            _random_card(random, card_id, [1, 2, 6]) for card_id in [*ids[:45], "novel"]
        ],
    }


def _random_purchases(
    random: Random, cards: list[str], lags: range, count: int
) -> list[dict]:
    # Clocks in the strained session's zone skip the hour after the first and repeat that before
    # the second of these times.
    bursts = [
        datetime(2017, 10, 15),
        datetime(2018, 2, 18),
        datetime(2017, 1, 1, 0, 30),
    ]
    rows = []
    for _ in range(count):
        near = random.choice(bursts) + timedelta(days=random.randrange(4))
        when = random.choice(
            [
                near,
                near + timedelta(microseconds=random.randint(-2, 2)),
                near + timedelta(minutes=random.randint(-100, 100)),
                near
                + timedelta(hours=random.randrange(5_000), seconds=random.random()),
            ]
        )
        row = make_purchase(
            (
                "hot"
                if random.random() < 0.3
                else cards[int(len(cards) * random.random() ** 3)]
            ),
            when,
            random.choice(lags),
            random.choice(
                [0.0, 9.99, 9.99, -9.99, 20.0, 1.005, 2e6, random.uniform(0, 90)]
            ),
            authorized_flag=random.choice("YYYYYYNy"),
            category_1=random.choice("YYNNNNn"),
            installments=random.choice([-1, 0, 1, 12, 999, 1000]),
            category_3=random.choice(["A", "B", "C", None, None, "D", "", "a"]),
            merchant_category_id=random.choice([-1, 2, 10, 2**40]),
            merchant_id=random.choice(
                [*EDGE_CASE_IDS, None, None, "UNKNOWN_MERCHANT", "m" * 400]
            ),
            category_2=random.choice([1.0, 2.0, 3.0, 4.0, 5.0, None, 6.0, -1.0, 2e7]),
            subsector_id=random.choice([-5, 9, 10]),
        )
        rows.extend([row] * random.choice([1, 1, 1, 2]))
    return rows + [make_purchase("hot", bursts[0], lags[-2], merchant_id="copied")] * (
        count // 3
    )


def _random_card(random: Random, card_id: str, values: list[int]) -> dict:
    months = [
        "2017-01",
        "2016-02-29",
        "2018-03",
        "2017-13",
        "2017-02-30",
        "2017-1",
        " 2017-01",
        "",
    ]
    edges = [-36.0, -33.0, -32.0, -18.0, -0.5, 0.5, 18.0, 18.1]
    return make_card(
        card_id,
        random.choice(
            [-33.2, random.choice(edges), random.gauss(0, 3), random.gauss(0, 3)]
        ),
        first_active_month=random.choice(months + [None] * (6 in values)),
        feature_1=random.choice(values),
        feature_2=random.choice(values),
        feature_3=random.randrange(2),
    )


def _random_runs(random: Random) -> list[dict]:
    kinds = [
        ("regression", "boost_a", "final", 0, True),
        ("regression", "boost_a", "final", 0, True),
        ("regression", "boost_b", "a/b=c é", -3, True),
        ("classification", "boost_b", "", 0, True),
        ("Regression", "boost_a", "final", 0, False),
        ("rank", "boost_a", "long" * 100, 0, False),
        ("rank", "boost_a", "final", 0, False),
        ("rank", "boost_a", "final", 0, False),
    ]
    names = ("task", "model", "dataset", "shift", "in_stack")
    return [
        {
            "run_id": run_id,
            "saved_at": datetime(2017, 10, 15, 0, random.randrange(2), 0, 5),
        }
        | dict(zip(names, kind, strict=True))
        for run_id, kind in enumerate(kinds, start=-1)
    ]


def _random_predictions(
    random: Random, runs: list[dict], cards: list[str]
) -> list[dict]:
    rows = []
    for run_id in [*(run["run_id"] for run in runs[:-1]), 99]:
        for number, card_id in enumerate(cards):
            usable = random.choice(
                [0.0, -0.0, 0.5, random.gauss(0, 9), random.gauss(0, 9)]
            )
            unusable = random.choice([None, math.nan, math.inf, -math.inf])
            row = {
                "run_id": run_id,
                "card_id": card_id,
                "fold": (
                    9 if random.random() < 0.02 else [-1, 0, 0, 0, 0, 0, 7][number % 7]
                ),
                "prediction": unusable if random.random() < 0.04 else usable,
            }
            rows.extend([row] * random.choices([0, 1, 3], [1, 30, 3])[0])
    return rows


def _random_curves(random: Random) -> list[dict]:
    rows = []
    for run_id, fold in (
        (run_id, fold) for run_id in (0, 2, 3, 99) for fold in range(6)
    ):
        boost_round, score = random.choice([0, 850]), 0.0
        for _ in range(random.randint(1, 40)):
            boost_round += random.choice([1, 1, 49, 50, 50, 100, 100, 101])
            score += random.choice([0, 1, 1, 1, 1, -1]) * (-1 if run_id == 0 else 1)
            row = {"run_id": run_id, "fold": fold, "boost_round": boost_round}
            row["valid_score"] = None if random.random() < 0.03 else score
            rows.extend([row] * random.choice([1, 1, 2]))
    return rows
