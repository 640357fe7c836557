"""A small synthetic dataset covering every edge case permitted in the source tables.

It includes negative and 64-bit IDs, null and dangling foreign keys, hot keys, ties, duplicate
names, strings that differ only in case, whitespace or Unicode normalisation, timestamps in a DST
gap and before 1970, a long chain and a cycle in the store hierarchy, and change events that are
duplicated, share a timestamp or arrive out of order.
"""

import random
from datetime import datetime, timedelta
from decimal import Decimal

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "Ann",
    "ann",
    "Ann ",
    "Zo\u00eb",
    "Zoe\u0308",
    "\U0001f3ac clapper",
    "\uff5e wave",
    "NULL",
    "\\N",
    "back\\slash\\\\n\\/ and \\",
    'a "quoted", {braced} one',
    "tab\tline\nreturn\r\n\b\f\v\x00\u2028",
    "long " * 12,
]
EDGE_CASE_TIMESTAMPS = [
    None,
    datetime(1969, 12, 31, 23, 59, 59, 999_999),
    datetime(2024, 3, 10, 2, 30, 0, 123_999),
    datetime(2024, 11, 3, 1, 30),
    datetime(2024, 9, 30, 23, 59, 59, 999_999),
    datetime(2024, 10, 1),
    datetime(2025, 1, 1),
]
EDGE_CASE_AMOUNTS = [
    None,
    *map(
        Decimal,
        ["0.00", "0.01", "-0.05", "2.99", "4.99", "-4.99", "99999.99", "1048576.13"],
    ),
    *map(Decimal, ["-1048576.38", "16777217.01", "9999999999.99"]),
]
EDGE_CASE_COUNTRIES = [
    None,
    "Orvanthia",
    "Orvanthia",
    "orvanthia",
    "Orvanthia ",
    "Elsewhere",
    "",
]


def make_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    choice = rng.choice
    sizes = {
        "film": 30,
        "inventory": 90,
        "actor": 25,
        "customer": 40,
        "address": 40,
        "city": 12,
    }
    sizes |= {"store": 24, "staff": 30, "rental": 900, "payment": 500}
    boundary_ids = [0, -1, -(2**63), 2**31, 2**40 + 5, 2**63 - 1]
    ids = {name: [*range(1, size + 1), *boundary_ids] for name, size in sizes.items()}

    def sample_foreign_key(table: str) -> int | None:
        draw = rng.random()
        if draw < 0.08:
            return choice([None, None, 5000, -5000, 999])
        return 1 if draw < 0.4 else choice(ids[table])

    def make_rows(table: str, *parent_tables: str, **column_values: list) -> list[dict]:
        return [
            {
                f"{table}_id": key,
                **{
                    f"{parent}_id": sample_foreign_key(parent)
                    for parent in parent_tables
                },
                **{column: choice(values) for column, values in column_values.items()},
            }
            for key in ids[table]
        ]

    names = {"first_name": EDGE_CASE_TEXTS[:6], "last_name": EDGE_CASE_TEXTS[:10]}
    categories = [
        None,
        *(
            {"category_id": n, "name": name}
            for n, name in enumerate(EDGE_CASE_TEXTS[:8] * 2)
        ),
    ]
    tables = {
        "film": make_rows(
            "film",
            title=EDGE_CASE_TEXTS,
            description=[*EDGE_CASE_TEXTS, 'many "words" \\ ' * 3000],
            release_year=[None, 1999],
            language_id=[None, 2**40],
            rental_duration=[None, -1, 0, 3, 92],
            rental_rate=EDGE_CASE_AMOUNTS,
            length=[None, -5, 0, 59, 60, 61, 90, 120],
            replacement_cost=EDGE_CASE_AMOUNTS,
            rating=EDGE_CASE_TEXTS,
            last_update=EDGE_CASE_TIMESTAMPS,
            special_features=[None, [], [None], [""], EDGE_CASE_TEXTS, ["b", "a", "b"]],
            fulltext=EDGE_CASE_TEXTS,
            categories=[None, [], *(rng.choices(categories, k=3) for _ in range(12))],
        ),
        "inventory": make_rows("inventory", "store", "film"),
        "rental": make_rows(
            "rental",
            "inventory",
            "customer",
            "staff",
            rental_date=EDGE_CASE_TIMESTAMPS,
            return_date=EDGE_CASE_TIMESTAMPS,
        ),
        "payment": make_rows(
            "payment",
            "customer",
            "staff",
            amount=EDGE_CASE_AMOUNTS,
            payment_date=EDGE_CASE_TIMESTAMPS,
        ),
        "actor": make_rows("actor", last_update=EDGE_CASE_TIMESTAMPS, **names),
        "film_actor": [
            {
                "actor_id": sample_foreign_key("actor") or 0,
                "film_id": sample_foreign_key("film") or 0,
            }
            for _ in range(300)
        ],
        "rental_customer": make_rows(
            "customer",
            "store",
            "address",
            activebool=[None, True, False],
            active=[None, 0, 1, 2],
            **names,
        ),
        "address": make_rows(
            "address",
            "city",
            address=EDGE_CASE_TEXTS,
            district=EDGE_CASE_TEXTS,
            postal_code=[None, "", "00123", "1234567"],
            phone=EDGE_CASE_TEXTS,
        ),
        "city": make_rows(
            "city",
            city=EDGE_CASE_TEXTS[:6],
            country_id=[None, 2, 3, 4],
            country=EDGE_CASE_COUNTRIES,
        ),
        "store": make_rows("store", "address"),
        "staff": make_rows(
            "staff",
            "store",
            username=EDGE_CASE_TEXTS,
            password=EDGE_CASE_TEXTS,
            **names,
        ),
    }
    tables["city"][0].update(city="Quellmoor", country_id=2, country="Orvanthia")

    # Stores 2 to 18 form a chain, each managed by staff of the next store; 19 to 21 form a cycle.
    for store in tables["store"]:
        store["manager_staff_id"] = sample_foreign_key("staff")
    for staff_id in range(2, 22):
        tables["store"][staff_id - 1].update(manager_staff_id=staff_id, address_id=None)
        tables["staff"][staff_id - 1]["store_id"] = (
            19 if staff_id == 21 else staff_id + 1
        )
    tables["store"][1]["address_id"] = 1
    tables["address"][0]["city_id"] = 1
    tables["store"][15]["address_id"] = 5000

    ops_by_table = {
        "rental": ["put", "put", "delete", "patch"],
        "payment": ["put", "put", "delete"],
        "inventory": ["put", "patch", "patch", "delete", "PUT"],
        "address": ["patch", "patch", "put"],
        "staff": ["patch", "patch", "delete"],
        "city": ["put"],
        "store": ["open"],
    }
    patch_columns = [
        "store_id",
        "film_id",
        "address",
        "district",
        "city_id",
        "postal_code",
        "password",
    ]

    def make_change(change_id: int) -> dict:
        table = choice(list(ops_by_table))
        return {
            "change_id": change_id,
            "changed_at": choice(EDGE_CASE_TIMESTAMPS[1:])
            + timedelta(hours=choice([0, 0, 1])),
            "table_name": table,
            "op": choice(ops_by_table[table]),
            "set_columns": choice(
                [None, [], *[rng.sample([*patch_columns, None, "Address"], 4)] * 4]
            ),
            **{
                f"{name}_id": sample_foreign_key(name)
                for name in sizes
                if name != "actor"
            },
            **{
                name: choice(EDGE_CASE_TEXTS)
                for name in ("password", "address", "district", "postal_code")
            },
            "amount": choice(EDGE_CASE_AMOUNTS),
            "city": choice(EDGE_CASE_TEXTS[:6]),
            "country": choice(EDGE_CASE_COUNTRIES),
        }

    change_log = [make_change(change_id) for change_id in range(600)]
    for change, film_id in zip(change_log, [1, 1, 4, -1, None, 5000]):
        change.update(table_name="film", op="delete", film_id=film_id)
    for change, store_id in zip(change_log[10:], [20, 23, None, 5000]):
        change.update(table_name="store", op="delete", store_id=store_id)
    change_log += rng.choices(change_log, k=60)
    rng.shuffle(change_log)
    return {**tables, "change_log": change_log}
