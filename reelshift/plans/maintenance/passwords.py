"""Update staff passwords.

New passwords are the latest values set in the change log, even if null or empty. Alternatively,
jobs accept a `password_file`: a headerless CSV of staff id and password.

Passwords are handled only as column values. They are never collected, printed or embedded in an
expression, so they cannot leak into logs, query plans or error messages.
"""

from pyspark.sql import DataFrame, SparkSession

from reelshift.model import STAFF
from reelshift.operators.changes import as_patches, apply_patches
from reelshift.operators.keys import audit_key
from reelshift.plans.migration.loader import Migration
from reelshift.sources import SourceLike, TargetLike
from reelshift.sources.change_log import (
    compact_to_patches,
    read_change_log,
    sets_column,
)


def set_passwords(
    migration: Migration, passwords: DataFrame, *, create_missing: bool
) -> DataFrame:
    """Set the `password` for each `staff_id` in `passwords`, leaving other columns unchanged.

    Returns the staff table after the write, with the flags `written` and `known` (already existed).
    """
    staff_table = migration.loaded(STAFF)
    existing = staff_table.read()
    patches = as_patches(passwords.select("staff_id", "password"), STAFF.key)
    written = staff_table.upsert(
        apply_patches(existing, patches, STAFF.key, create_missing=create_missing)
    )
    return (
        staff_table.read()
        .join(written.selectExpr("staff_id", "true AS written"), "staff_id", "left")
        .join(existing.selectExpr("staff_id", "true AS known"), "staff_id", "left")
        .fillna(False, ["written", "known"])
    )


def rotate_staff_passwords(
    spark: SparkSession,
    source: SourceLike,
    target: TargetLike = None,
    *,
    password_file: str | None = None,
) -> DataFrame:
    """Set staff passwords with upsert semantics: an unknown id inserts a new row.

    Returns all staff with an `outcome` of `updated`, `inserted` or `unchanged`.
    """
    migration = Migration(spark, source, target)
    staff = set_passwords(
        migration,
        _load_requested_passwords(migration, password_file),
        create_missing=True,
    )
    outcome = "CASE WHEN NOT known THEN 'inserted' WHEN written THEN 'updated' ELSE 'unchanged' END"
    return staff.selectExpr(*STAFF.columns, f"{outcome} AS outcome")


def update_existing_passwords(
    spark: SparkSession,
    source: SourceLike,
    target: TargetLike = None,
    *,
    password_file: str | None = None,
) -> DataFrame:
    """Set staff passwords with SQL UPDATE semantics: unknown ids are ignored."""
    migration = Migration(spark, source, target)
    staff = set_passwords(
        migration,
        _load_requested_passwords(migration, password_file),
        create_missing=False,
    )
    return staff.selectExpr("staff_id", "username", "password", "written AS updated")


def _load_requested_passwords(
    migration: Migration, password_file: str | None
) -> DataFrame:
    if password_file is None:
        log = read_change_log(migration.source, ["staff_id", "password"]).filter(
            sets_column("password")
        )
        latest = compact_to_patches(log, STAFF, ["password"], "patch")
        return latest.selectExpr("staff_id", "password.value AS password")

    # Read both fields as strings, because a parse error would expose the line and its password.
    raw_df = migration.spark.read.csv(
        str(password_file), "id string, password string", escape='"'
    )
    passwords = raw_df.selectExpr("try_cast(id AS bigint) AS staff_id", "password")
    audit = audit_key(passwords, STAFF.key).first()
    if audit.null_keys or audit.repeated_keys:
        raise ValueError(
            "each line of the password file must start with a staff id of its own"
        )
    return passwords
