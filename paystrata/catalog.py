"""Registry of the jobs available from the CLI, grouped by topic."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from paystrata.plans.accounts import (
    holders,
    links,
    recurring,
    refunds,
    rent,
    spending,
    timelines,
)
from paystrata.plans.core import batch_layer, entities, export, tasks, views
from paystrata.plans.geography import countries, hotspots, travel
from paystrata.plans.layers import reach, reconciliation, replay
from paystrata.plans.loading import (
    archive_checks,
    archiving,
    ingest,
    line_checks,
    repairs,
    topic_checks,
    unloading,
)
from paystrata.plans.models import forecast, leisure, name_matching, segments, unusual
from paystrata.plans.reports import cards, cities
from paystrata.streaming import (
    alerts,
    balances,
    client_records,
    final_counts,
    first_sightings,
    frequent_names,
    landing,
    message_history,
    outings,
    parity,
    recovery,
    speed_layer,
    totals,
    windows,
)

Job = Callable[..., DataFrame]

JOBS_BY_TOPIC: dict[str, tuple[Job, ...]] = {
    "Batch layer": (
        batch_layer.batch_layer_job,
        entities.entity_tables,
        export.export_three_formats,
        tasks.payments_per_city,
        tasks.large_payment_clients,
        tasks.payments_per_client_city,
        tasks.leisure_payments,
        tasks.payments_since_cutoff,
        tasks.city_client_preview,
        views.sql_views_report,
    ),
    "Speed layer": (
        speed_layer.speed_layer_job,
        speed_layer.stream_city_counts,
        speed_layer.stream_large_payments,
        speed_layer.stream_client_city_counts,
        speed_layer.stream_leisure_payments,
        speed_layer.stream_recent_payments,
        speed_layer.stream_card_commission,
        speed_layer.stream_rent_payers,
        parity.batch_stream_parity,
    ),
    "Loading and checking": (
        archive_checks.field_quality_profile,
        archive_checks.drop_repeated_payments,
        archive_checks.city_spelling_variants,
        archiving.csv_archive_job,
        ingest.csv_typed_ingest,
        ingest.incremental_daily_totals,
        line_checks.csv_line_quarantine,
        repairs.csv_line_repairs,
        line_checks.file_load_audit,
        line_checks.dense_row_numbers,
        topic_checks.topic_delay_audit,
        unloading.archive_csv_exports,
    ),
    "Accounts": (
        holders.holder_city_counts,
        holders.unmatched_accounts,
        holders.holder_upsert,
        links.linked_accounts,
        refunds.refund_matches,
        rent.renting_clients,
        rent.missed_rent_months,
        rent.renter_leisure_share,
        recurring.recurring_payments,
        spending.client_profile,
        spending.rolling_ten_day_spend,
        spending.split_large_payments,
        timelines.account_running_balance,
        timelines.account_card_history,
        timelines.client_last_ten_days,
    ),
    "Reports": (
        cards.card_commission_statement,
        cards.spend_subtotals,
        cards.approx_amount_quantiles,
        cities.top_clients_per_city,
        cities.city_amount_percentiles,
    ),
    "Geography": (
        countries.country_by_box,
        countries.country_by_outline,
        countries.country_from_replies,
        countries.nearest_known_place,
        countries.cross_border_commission,
        hotspots.payment_hotspots,
        travel.impossible_travel,
        travel.city_travel_flows,
        travel.city_travel_rank,
    ),
    "Archive and topic": (
        reach.approx_clients_per_city,
        reconciliation.layer_reconciliation,
        reconciliation.archive_catch_up_merge,
        replay.archive_replay_lines,
    ),
    "Models": (
        forecast.commission_forecast,
        leisure.leisure_category_model,
        name_matching.client_name_matching,
        segments.client_segments,
        unusual.unusual_payment_scores,
    ),
    "Other streaming jobs": (
        alerts.stream_large_payment_elsewhere,
        first_sightings.stream_drop_resends,
        first_sightings.stream_new_renters,
        frequent_names.stream_frequent_clients,
        landing.stream_typed_landing,
        recovery.stream_message_repairs,
        landing.stream_enrich_holders,
        balances.stream_account_balances,
        outings.stream_account_outings,
        totals.stream_running_commission,
        totals.serving_city_totals,
        totals.stream_country_totals,
        windows.stream_hourly_city_windows,
        windows.stream_sliding_ten_days,
        final_counts.stream_final_city_counts,
        client_records.stream_client_records,
        message_history.topic_history_compaction,
    ),
}

JOBS: dict[str, Job] = {
    job.__name__: job for jobs in JOBS_BY_TOPIC.values() for job in jobs
}


def summary(job: Job) -> str:
    """Return the first line of the job's docstring."""
    return job.__doc__.splitlines()[0]
