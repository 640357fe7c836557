"""Registry of the jobs that can be run by name, grouped by category."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from reelshift.plans import end_to_end
from reelshift.plans.analytics import (
    catalogue,
    customers,
    estimates,
    history,
    recommendations,
    segments,
    stores,
)
from reelshift.plans.audits import (
    bookings,
    closures,
    fidelity,
    integrity,
    pruning,
    waves,
)
from reelshift.plans.maintenance import (
    closings,
    keyed_writes,
    openings,
    passwords,
    purge,
    relocation,
    summaries,
)
from reelshift.plans.migration import (
    dumps,
    publish,
    pushdown,
    renumbering,
    runs,
    tables,
)
from reelshift.plans.reports import (
    accounts,
    ad_hoc,
    business,
    cross_checks,
    export,
    suite,
)
from reelshift.streaming import replication, totals

Job = Callable[..., DataFrame]

JOB_GROUPS: dict[str, tuple[Job, ...]] = {
    "Everything": (end_to_end.migrate_report_maintain,),
    "Migration": (
        runs.migrate_all,
        runs.copy_tables_in_turn,
        runs.reload_tables,
        runs.verify_migration,
        tables.migrate_film,
        tables.migrate_inventory,
        tables.migrate_rental,
        tables.migrate_film_actor,
        tables.migrate_actor,
        tables.migrate_staff,
        tables.migrate_payment,
        tables.migrate_payment_ledger,
        tables.migrate_customer,
        tables.migrate_city,
        tables.migrate_country,
        tables.migrate_address,
        tables.migrate_store,
        tables.materialize_customer_list,
        tables.materialize_title_counts,
        tables.materialize_category_counts,
        renumbering.renumber_keys,
        pushdown.extract_columns,
        pushdown.count_rentals_in_database,
        dumps.export_dump,
        dumps.load_dump,
        publish.load_wide_column_store,
    ),
    "Reports": (
        suite.report_suite,
        accounts.migrate_then_report_money,
        accounts.account_for_money,
        business.inventory_total,
        business.films_per_store,
        business.top_actors,
        business.revenue_per_staff,
        business.top_renters,
        business.top_spenders,
        business.top_films,
        business.top_categories,
        business.customer_preview,
        export.export_customer_list_text,
        ad_hoc.run_query,
    ),
    "Cross-checks": (
        cross_checks.inventory_film_count,
        cross_checks.top_actors_by_name,
        cross_checks.revenue_per_staff_name,
        cross_checks.top_renters_non_null,
        cross_checks.top_spenders_by_name,
        cross_checks.top_films_live,
        cross_checks.top_categories_live,
        cross_checks.customer_status_view,
        cross_checks.reconcile_reports,
    ),
    "Maintenance": (
        keyed_writes.apply_change_log,
        keyed_writes.upsert_payments,
        keyed_writes.patch_addresses,
        keyed_writes.merge_inventory_changes,
        keyed_writes.delete_rentals_by_key,
        keyed_writes.lookup_rentals_by_key,
        passwords.rotate_staff_passwords,
        passwords.update_existing_passwords,
        openings.insert_cities_by_country_name,
        openings.open_stores,
        closings.close_stores,
        relocation.move_stock_to_new_store,
        relocation.audit_inventory_stores,
        purge.purge_manifest,
        purge.purge_short_films,
        purge.finish_purge,
        purge.restore_purged_films,
        purge.delete_short_films,
        purge.cascade_film_deletes,
        summaries.refresh_summaries_after_purge,
        summaries.maintain_title_counts,
    ),
    "Audits": (
        integrity.check_references,
        integrity.check_orphan_rentals,
        integrity.check_dangling_cast,
        integrity.check_none_remaining,
        bookings.check_keys,
        bookings.find_double_bookings,
        bookings.find_double_charges,
        bookings.find_overlapping_loans,
        fidelity.profile_source_columns,
        fidelity.money_float_drift,
        fidelity.active_flag_conflicts,
        fidelity.reconcile_rentals,
        closures.cascade_store_closures,
        pruning.prune_orphans,
        waves.migration_wave,
    ),
    "Analytics": (
        stores.store_scorecard,
        stores.copies_on_shelf,
        stores.top_titles_per_store,
        catalogue.rank_all_titles,
        catalogue.films_by_actor,
        catalogue.materialize_film_catalogue,
        history.inventory_history,
        customers.rentals_by_customer,
        customers.overdue_rentals,
        customers.revenue_by_place,
        estimates.approx_films_per_store,
        estimates.approx_frequent_renters,
        estimates.approx_spend_quantiles,
        estimates.approx_viewers_per_category,
        recommendations.recommend_films,
        segments.segment_customers,
    ),
    "Streams": (
        replication.stream_replicate_rentals,
        replication.stream_replicate_payments,
        replication.stream_replicate_inventory,
        replication.stream_customer_list,
        totals.stream_revenue_per_staff,
        totals.stream_category_counts,
        totals.stream_change_volume,
    ),
}

JOBS: dict[str, Job] = {
    job.__name__: job for jobs in JOB_GROUPS.values() for job in jobs
}
