"""Synthetic rental chain data, small enough to compute every expected report by hand."""

from datetime import datetime
from decimal import Decimal

from tests.support import make_change_row, table

LARGE_AMOUNT = Decimal("16777217.01")


def day(day_of_month: int) -> datetime:
    return datetime(2024, 1, day_of_month)


def make_shop_tables() -> dict[str, list[dict]]:
    drama = {"category_id": 1, "name": "Drama"}
    action = {"category_id": 2, "name": "Action"}
    return {
        "city": table(
            "city_id city country_id country",
            (1, "Ulm", 7, "Orvanthia"),
            (2, "Rye", 8, "Elsewhere"),
            (3, "Lost", 9, None),
        ),
        "address": table(
            "address_id address city_id postal_code phone",
            (1, "1 Elm", 1, "001", "11"),
            (2, "2 Oak", 2, "002", "22"),
            (3, "3 Ash", 3, "003", "33"),
        ),
        # Store 2's manager works at store 1, and store 4's manager has no staff record.
        "store": table(
            "store_id manager_staff_id address_id", (1, 1, 1), (2, 2, 2), (4, 404, 3)
        ),
        "staff": table(
            "staff_id first_name last_name store_id",
            (1, "Al", "Ng", 1),
            (2, "Al", "Ng", 1),
            (3, None, "Roe", 4),
        ),
        "rental_customer": table(
            "customer_id store_id first_name last_name address_id activebool active",
            (1, 1, "Jo", "Li", 1, True, 1),
            (2, 1, "Jo", "Li", 2, True, 0),
            (3, 2, "Jo", None, 2, False, 1),
            (4, 4, "Max", "Ode", 3, None, 7),
        ),
        "film": table(
            "film_id title length rental_duration categories",
            (1, "Twin", 90, 3, [drama, action, drama, None]),
            (2, "Twin", 59, 5, [action]),
            (3, "Unseen", 60, 3, None),
        ),
        "actor": table(
            "actor_id first_name last_name",
            (1, "Ed", "Wu"),
            (2, "Ed", "Wu"),
            (3, "Idle", None),
        ),
        "film_actor": table(
            "actor_id film_id", (1, 1), (1, 1), (2, 1), (2, 2), (2, 404), (9, 3)
        ),
        "inventory": table(
            "inventory_id store_id film_id",
            (10, 1, 1),
            (11, 1, 1),
            (20, 2, 2),
            (30, 4, None),
        ),
        "rental": table(
            "rental_id inventory_id customer_id staff_id rental_date return_date",
            (1, 10, 1, 1, day(1), day(30)),
            (2, 10, 3, 1, day(2), day(3)),
            (3, 10, None, 1, day(5), day(6)),
            (4, 20, 2, 3, day(7), None),
            (5, 20, 2, 3, day(7), None),
            (6, 30, None, 3, None, day(9)),
            (2**40, 404, None, 3, day(9), day(9)),
        ),
        "payment": table(
            "payment_id customer_id staff_id amount payment_date",
            (1, 1, 1, LARGE_AMOUNT, day(1)),
            (2, 2, 2, Decimal("2.50"), day(2)),
            (3, 2, 2, Decimal("2.50"), day(2)),
            (4, 4, None, Decimal("-1.00"), day(3)),
            (5, 404, 404, None, day(4)),
        ),
        "change_log": [
            make_change_row(1, "store", "delete", store_id=1),
            make_change_row(1, "store", "delete", store_id=1),
            make_change_row(2, "rental", "delete", rental_id=2),
            make_change_row(3, "rental", "put", rental_id=8, inventory_id=11),
            make_change_row(
                4,
                "rental",
                "put",
                rental_id=1,
                inventory_id=10,
                customer_id=2,
                staff_id=1,
            ),
            make_change_row(
                5,
                "inventory",
                "patch",
                inventory_id=10,
                store_id=2,
                set_columns=["store_id"],
            ),
            make_change_row(
                6, "inventory", "put", inventory_id=10, store_id=2, film_id=1
            ),
            make_change_row(7, "inventory", "delete", inventory_id=10),
            make_change_row(
                8,
                "inventory",
                "patch",
                inventory_id=10,
                film_id=3,
                set_columns=["film_id"],
            ),
            make_change_row(9, "inventory", "delete", inventory_id=11),
            make_change_row(
                10, "inventory", "put", minute=9, inventory_id=11, store_id=1, film_id=1
            ),
            make_change_row(11, "inventory", "delete", inventory_id=30),
            make_change_row(12, "inventory", "patch", inventory_id=40, store_id=9),
        ],
    }
