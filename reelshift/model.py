"""Table schemas and foreign keys for the relational source and the keyed target."""

from collections.abc import Mapping
from dataclasses import dataclass, replace


@dataclass(frozen=True, eq=False)
class Layout:
    """A table's name, key and column types. Columns always resolve by name, never by position."""

    name: str
    key: tuple[str, ...]
    columns: Mapping[str, str]

    @property
    def values(self) -> list[str]:
        """The non-key columns."""
        return [column for column in self.columns if column not in self.key]

    @property
    def ddl(self) -> str:
        return ", ".join(
            f"`{column}` {data_type}" for column, data_type in self.columns.items()
        )

    def renamed(self, name: str) -> "Layout":
        return replace(self, name=name)

    def with_columns(self, **columns: str) -> "Layout":
        """Return a copy with new columns appended and the types of existing ones overridden."""
        return replace(self, columns={**self.columns, **columns})


@dataclass(frozen=True)
class ForeignKey:
    """An unenforced reference from `child.column` to `parent`. Values can be null or orphaned."""

    child: str
    column: str
    parent: str
    parent_key: str


def _table(table: str, /, *key: str, **columns: str) -> Layout:
    return Layout(table, key, columns)


def _index_by_name(*layouts: Layout) -> dict[str, Layout]:
    return {layout.name: layout for layout in layouts}


AMOUNT_TYPE = "decimal(12,2)"
TOTAL_TYPE = "decimal(22,2)"

FILM = _table(
    "film",
    "film_id",
    film_id="bigint",
    title="string",
    description="string",
    release_year="int",
    language_id="bigint",
    rental_duration="int",
    rental_rate="float",
    length="int",
    replacement_cost="float",
    rating="string",
    last_update="timestamp_ntz",
    special_features="array<string>",
    fulltext="string",
)
INVENTORY = _table(
    "inventory",
    "inventory_id",
    inventory_id="bigint",
    store_id="bigint",
    film_id="bigint",
)
RENTAL = _table(
    "rental",
    "rental_id",
    rental_id="bigint",
    inventory_id="bigint",
    customer_id="bigint",
    staff_id="bigint",
)
# The ids of the next two tables are UUIDs in their canonical text form.
FILM_ACTOR = _table(
    "film_actor", "actor_id", "film_id", actor_id="string", film_id="string"
)
ACTOR = _table(
    "actor",
    "actor_id",
    actor_id="string",
    first_name="string",
    last_name="string",
    last_update="timestamp_ntz",
)
STAFF = _table(
    "staff",
    "staff_id",
    staff_id="bigint",
    first_name="string",
    last_name="string",
    store_id="bigint",
    username="string",
    password="string",
)
PAYMENT = _table(
    "payment",
    "payment_id",
    payment_id="bigint",
    customer_id="bigint",
    staff_id="bigint",
    amount="float",
)
CUSTOMER = _table(
    "customer",
    "customer_id",
    customer_id="bigint",
    store_id="bigint",
    first_name="string",
    last_name="string",
    address_id="bigint",
    activebool="boolean",
)
CITY = _table("city", "city_id", city_id="bigint", city="string", country_id="bigint")
COUNTRY = _table("country", "country_id", country_id="bigint", country="string")
ADDRESS = _table(
    "address",
    "address_id",
    address_id="bigint",
    address="string",
    district="string",
    city_id="bigint",
    postal_code="string",
)
STORE = _table(
    "store",
    "store_id",
    store_id="bigint",
    manager_staff_id="bigint",
    address_id="bigint",
)
CUSTOMER_LIST = _table(
    "customer_list",
    "id",
    id="bigint",
    name="string",
    address="string",
    postal_code="string",
    phone="string",
    city="string",
    country="string",
    notes="string",
    sid="bigint",
)
TITLE_COUNTS = _table(
    "film_rental_count_by_title", "title", title="string", rental_count="bigint"
)
CATEGORY_COUNTS = _table(
    "category_rental_count",
    "category_name",
    category_name="string",
    rental_count="bigint",
)
FILM_CATALOGUE = _table(
    "film_catalogue",
    "film_id",
    film_id="bigint",
    title="string",
    category_names="array<string>",
    actors="array<struct<actor_id:bigint,first_name:string,last_name:string>>",
    copies="bigint",
    stores="bigint",
    rental_count="bigint",
)
LIVE_CATEGORY_COUNTS = CATEGORY_COUNTS.renamed("live_category_rental_count")

# A 32-bit float loses cents on large amounts, so monetary sums and corrections use this decimal copy.
PAYMENT_LEDGER = PAYMENT.renamed("payment_ledger").with_columns(amount=AMOUNT_TYPE)

COPIED_TABLES = (
    FILM,
    INVENTORY,
    RENTAL,
    FILM_ACTOR,
    ACTOR,
    STAFF,
    PAYMENT,
    CUSTOMER,
    CITY,
    COUNTRY,
    ADDRESS,
    STORE,
)
SUMMARY_TABLES = (TITLE_COUNTS, CATEGORY_COUNTS)
TARGET_TABLES = (*COPIED_TABLES, CUSTOMER_LIST, *SUMMARY_TABLES)
UUID_KEYED_TABLES = (FILM_ACTOR, ACTOR)

# Maps each source table to the target table that can be used in its place.
EXACT_COPY_TABLES = {
    **_index_by_name(
        FILM, INVENTORY, RENTAL, FILM_ACTOR, ACTOR, STAFF, CITY, ADDRESS, STORE
    ),
    "rental_customer": CUSTOMER,
    "payment": PAYMENT_LEDGER,
}

SOURCE_TABLES = _index_by_name(
    FILM.with_columns(
        rental_rate=AMOUNT_TYPE,
        replacement_cost=AMOUNT_TYPE,
        categories="array<struct<category_id:bigint,name:string>>",
    ),
    INVENTORY,
    RENTAL.with_columns(rental_date="timestamp_ntz", return_date="timestamp_ntz"),
    FILM_ACTOR.with_columns(actor_id="bigint", film_id="bigint"),
    ACTOR.with_columns(actor_id="bigint"),
    STAFF,
    PAYMENT.with_columns(amount=AMOUNT_TYPE, payment_date="timestamp_ntz"),
    CUSTOMER.renamed("rental_customer").with_columns(active="int"),
    CITY.with_columns(country="string"),
    ADDRESS.with_columns(phone="string"),
    STORE,
    _table(
        "change_log",
        "change_id",
        change_id="bigint",
        changed_at="timestamp_ntz",
        table_name="string",
        op="string",
        set_columns="array<string>",
        rental_id="bigint",
        payment_id="bigint",
        inventory_id="bigint",
        film_id="bigint",
        customer_id="bigint",
        staff_id="bigint",
        store_id="bigint",
        address_id="bigint",
        city_id="bigint",
        amount=AMOUNT_TYPE,
        password="string",
        address="string",
        district="string",
        postal_code="string",
        city="string",
        country="string",
    ),
)

FOREIGN_KEYS = (
    ForeignKey("rental", "inventory_id", "inventory", "inventory_id"),
    ForeignKey("rental", "customer_id", "rental_customer", "customer_id"),
    ForeignKey("rental", "staff_id", "staff", "staff_id"),
    ForeignKey("payment", "customer_id", "rental_customer", "customer_id"),
    ForeignKey("payment", "staff_id", "staff", "staff_id"),
    ForeignKey("inventory", "store_id", "store", "store_id"),
    ForeignKey("inventory", "film_id", "film", "film_id"),
    ForeignKey("film_actor", "actor_id", "actor", "actor_id"),
    ForeignKey("film_actor", "film_id", "film", "film_id"),
    ForeignKey("rental_customer", "store_id", "store", "store_id"),
    ForeignKey("rental_customer", "address_id", "address", "address_id"),
    ForeignKey("staff", "store_id", "store", "store_id"),
    ForeignKey("store", "manager_staff_id", "staff", "staff_id"),
    ForeignKey("store", "address_id", "address", "address_id"),
    ForeignKey("address", "city_id", "city", "city_id"),
    ForeignKey("city", "country_id", "country", "country_id"),
)


def get_foreign_key(child: str, parent: str) -> ForeignKey:
    """Return the foreign key from `child` to `parent`."""
    for foreign_key in FOREIGN_KEYS:
        if (foreign_key.child, foreign_key.parent) == (child, parent):
            return foreign_key
    raise KeyError(f"{child} does not refer to {parent}")
