"""Named queries: each takes a session and the folder holding the raw extracts and returns a
DataFrame. Queries whose job is to store a model write it (replacing it in full) under the
session's shared folder and return the stored rows; view queries publish their views first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gtmflow.operators import accounts, attribution, changefeed, deal_features, funnel, patterns, quality, reach, references, reps, revenue, shifts, staging, survival
from gtmflow.plans.models import Models
from gtmflow.plans.refresh import refresh
from gtmflow.plans.views import period_readout, publish_views
from gtmflow.sources.raw import RAW_COLUMNS, input_version, raw_schema_check as _raw_schema_check, read_source
from gtmflow.sources.store import ModelStore


def _stored(spark: SparkSession, location: str, query: str, model: str, df: DataFrame, **kw) -> DataFrame:
    store = ModelStore.for_input(spark, location, query)
    store.write(model, df, **kw)
    return store.read(model, verified=True)


def _publish(m: Models, *names: str) -> None:
    publish_views(m.spark, m, m.start, m.end, list(names) or None)


# First and typed staging.
def stg_leads(spark: SparkSession, location: str) -> DataFrame:
    return _stored(spark, location, "stg_leads", "stg_leads", Models(spark, location).stg_leads)


def stg_opportunities(spark: SparkSession, location: str) -> DataFrame:
    return _stored(spark, location, "stg_opportunities", "stg_opportunities", Models(spark, location).stg_opportunities)


def stg_expenses_advertising(spark: SparkSession, location: str) -> DataFrame:
    m = Models(spark, location)
    return _stored(spark, location, "stg_expenses_advertising", "stg_expenses_advertising", m.stg_expenses_advertising)


def stg_expenses_salary(spark: SparkSession, location: str) -> DataFrame:
    m = Models(spark, location)
    return _stored(spark, location, "stg_expenses_salary", "stg_expenses_salary_and_commissions", m.stg_expenses_salary)


def stg2_leads(spark: SparkSession, location: str) -> DataFrame:
    return _stored(spark, location, "stg2_leads", "stg2_leads", Models(spark, location).stg2_leads)


def stg2_opportunities(spark: SparkSession, location: str) -> DataFrame:
    return _stored(spark, location, "stg2_opportunities", "stg2_opportunities", Models(spark, location).stg2_opportunities)


def stg2_spend(spark: SparkSession, location: str) -> DataFrame:
    return _stored(spark, location, "stg2_spend", "stg2_spend", Models(spark, location).stg2_spend)


# Dimensions and facts.
def dim_channel(spark: SparkSession, location: str) -> DataFrame:
    return _stored(spark, location, "dim_channel", "dim_channel", Models(spark, location).dim_channel)


def dim_reason(spark: SparkSession, location: str) -> DataFrame:
    return _stored(spark, location, "dim_reason", "dim_reason", Models(spark, location).dim_reason)


def fact_lead(spark: SparkSession, location: str) -> DataFrame:
    return _stored(spark, location, "fact_lead", "fact_lead", Models(spark, location).fact_lead)


def fact_opportunity(spark: SparkSession, location: str) -> DataFrame:
    return _stored(spark, location, "fact_opportunity", "fact_opportunity", Models(spark, location).fact_opportunity)


def fact_gtm_spend(spark: SparkSession, location: str) -> DataFrame:
    return _stored(spark, location, "fact_gtm_spend", "fact_gtm_spend", Models(spark, location).fact_gtm_spend)


# Funnel.
def funnel_flags(spark: SparkSession, location: str) -> DataFrame:
    return Models(spark, location).funnel_flags


def funnel_daily(spark: SparkSession, location: str) -> DataFrame:
    stored = _stored(spark, location, "funnel_daily", "funnel_daily", Models(spark, location).funnel_daily)
    return stored.orderBy(F.asc_nulls_last("dt"), F.asc_nulls_last("channel_group"))


def funnel_monthly(spark: SparkSession, location: str) -> DataFrame:
    _publish(Models(spark, location), "funnel_monthly")
    return spark.table("funnel_monthly")


def funnel_period(spark: SparkSession, location: str) -> DataFrame:
    _publish(Models(spark, location), "funnel_period")
    return spark.table("funnel_period")


def wins_by_source(spark: SparkSession, location: str) -> DataFrame:
    _publish(Models(spark, location), "wins_by_source")
    return spark.table("wins_by_source")


def loss_reasons(spark: SparkSession, location: str) -> DataFrame:
    _publish(Models(spark, location), "loss_reasons")
    return spark.table("loss_reasons")


def loss_reasons_true_counts(spark: SparkSession, location: str) -> DataFrame:
    m = Models(spark, location)
    return revenue.loss_reasons(m.fact_opportunity, m.dim_reason, m.start, m.end, fan_out=False)


def spend_cac(spark: SparkSession, location: str) -> DataFrame:
    _publish(Models(spark, location), "spend_cac")
    return spark.table("spend_cac")


def period_views(spark: SparkSession, location: str) -> DataFrame:
    _publish(Models(spark, location), "funnel_period", "wins_by_source", "loss_reasons", "spend_cac")
    return period_readout(spark)


def funnel_monthly_rollup(spark: SparkSession, location: str) -> DataFrame:
    return funnel.funnel_monthly_rollup(Models(spark, location).funnel_monthly)


def funnel_monthly_pivot(spark: SparkSession, location: str) -> DataFrame:
    return funnel.funnel_monthly_pivot(Models(spark, location).funnel_monthly)


def funnel_rollup_check(spark: SparkSession, location: str) -> DataFrame:
    m = Models(spark, location)
    return funnel.funnel_rollup_check(m.funnel_daily, m.funnel_monthly)


# Unit economics.
def won_ltv(spark: SparkSession, location: str) -> DataFrame:
    return Models(spark, location).won_ltv


def _cac_ltv(m: Models, **kw) -> DataFrame:
    return revenue.cac_ltv(m.fact_opportunity, m.fact_lead, m.fact_gtm_spend, **kw)


def cac_ltv(spark: SparkSession, location: str) -> DataFrame:
    stored = _stored(spark, location, "cac_ltv", "cac_ltv", Models(spark, location).cac_ltv)
    return stored


def cac_ltv_distinct_wins(spark: SparkSession, location: str) -> DataFrame:
    return _cac_ltv(Models(spark, location), distinct_wins=True)


def cac_ltv_company_cac(spark: SparkSession, location: str) -> DataFrame:
    df = _cac_ltv(Models(spark, location), distinct_wins=True, cac_scope="company")
    return df


def ltv_cac_ratio(spark: SparkSession, location: str) -> DataFrame:
    df = revenue.ltv_cac_ratio(Models(spark, location).cac_ltv)
    return df


def payback_months(spark: SparkSession, location: str) -> DataFrame:
    return revenue.payback_months(Models(spark, location).cac_ltv)


def cumulative_wins(spark: SparkSession, location: str) -> DataFrame:
    return revenue.cumulative_wins(Models(spark, location).fact_opportunity)


def trailing_cac_3m(spark: SparkSession, location: str) -> DataFrame:
    m = Models(spark, location)
    return revenue.trailing_cac_3m(m.fact_opportunity, m.fact_gtm_spend)


def spend_mix_by_month(spark: SparkSession, location: str) -> DataFrame:
    return revenue.spend_mix_by_month(Models(spark, location).fact_gtm_spend)


def days_to_close_by_channel(spark: SparkSession, location: str) -> DataFrame:
    return revenue.days_to_close_by_channel(Models(spark, location).fact_opportunity)


def days_to_close_quantiles(spark: SparkSession, location: str) -> DataFrame:
    return revenue.days_to_close_quantiles(Models(spark, location).fact_opportunity)


def top_sources_by_wins(spark: SparkSession, location: str) -> DataFrame:
    return revenue.top_sources_by_wins(Models(spark, location).fact_opportunity)


def wins_reconciliation(spark: SparkSession, location: str) -> DataFrame:
    m = Models(spark, location)
    return quality.wins_reconciliation(m.wins_by_source, m.spend_cac)


# Data quality.
def qa_held_exceeds_set(spark: SparkSession, location: str) -> DataFrame:
    return quality.qa_held_exceeds_set(Models(spark, location).funnel_monthly)


def qa_held_exceeds_set_all_grains(spark: SparkSession, location: str) -> DataFrame:
    m = Models(spark, location)
    return quality.qa_held_exceeds_set_all_grains(m.funnel_daily, m.funnel_monthly, m.funnel_period, m.start)


def qa_no_show_with_time(spark: SparkSession, location: str) -> DataFrame:
    return quality.qa_no_show_with_time(Models(spark, location).stg2_opportunities)


def qa_start_before_created(spark: SparkSession, location: str) -> DataFrame:
    return quality.qa_start_before_created(Models(spark, location).fact_opportunity)


def dim_key_uniqueness(spark: SparkSession, location: str) -> DataFrame:
    m = Models(spark, location)
    return quality.dim_key_uniqueness(m.dim_channel, m.dim_reason)


def duplicate_id_report(spark: SparkSession, location: str) -> DataFrame:
    m = Models(spark, location)
    return quality.duplicate_id_report(m.stg_leads, m.stg_opportunities)


def orphan_lead_references(spark: SparkSession, location: str) -> DataFrame:
    m = Models(spark, location)
    return quality.orphan_lead_references(m.fact_lead, m.fact_opportunity)


def multi_lead_wins(spark: SparkSession, location: str) -> DataFrame:
    m = Models(spark, location)
    return quality.multi_lead_wins(m.fact_opportunity, m.fact_lead)


def wins_without_lead(spark: SparkSession, location: str) -> DataFrame:
    m = Models(spark, location)
    return quality.wins_without_lead(m.fact_opportunity, m.fact_lead)


def spend_month_reconciliation(spark: SparkSession, location: str) -> DataFrame:
    m = Models(spark, location)
    return quality.spend_month_reconciliation(m.stg_expenses_advertising, m.stg_expenses_salary)


def raw_schema_check(spark: SparkSession, location: str) -> DataFrame:
    tables = {name: read_source(spark, name, location, check=False) for name in RAW_COLUMNS}
    return _raw_schema_check(spark, tables)


def parse_failure_report(spark: SparkSession, location: str) -> DataFrame:
    m = Models(spark, location)
    return quality.parse_failure_report(m.leads, m.expenses_advertising, m.expenses_salary_and_commissions)


def date_quarantine(spark: SparkSession, location: str) -> DataFrame:
    """Quarantine unreadable date texts to their own table, then stage the readable rows."""
    m = Models(spark, location)
    store = ModelStore.for_input(spark, location, "date_quarantine")
    bad = quality.date_quarantine(m.leads, "leads").unionByName(quality.date_quarantine(m.opportunities, "opportunities"))
    store.write("date_quarantine", bad)
    store.write("stg_leads", staging.stg_leads(quality.readable_rows(m.leads, "leads")))
    store.write("stg_opportunities", staging.stg_opportunities(quality.readable_rows(m.opportunities, "opportunities")))
    return store.read("date_quarantine", verified=True)


def unmapped_sources(spark: SparkSession, location: str) -> DataFrame:
    return quality.unmapped_sources(Models(spark, location).fact_opportunity)


def unmapped_reasons(spark: SparkSession, location: str) -> DataFrame:
    return quality.unmapped_reasons(Models(spark, location).stg2_opportunities)


# Leads and accounts.
def account_opportunity_counts(spark: SparkSession, location: str) -> DataFrame:
    return accounts.account_opportunity_counts(Models(spark, location).fact_opportunity)


def marketplace_usage(spark: SparkSession, location: str) -> DataFrame:
    return accounts.marketplace_usage(Models(spark, location).leads)


def ltv_by_cuisine(spark: SparkSession, location: str) -> DataFrame:
    m = Models(spark, location)
    return accounts.ltv_by_cuisine(m.leads, m.won_ltv)


def lead_conversion_by_month(spark: SparkSession, location: str) -> DataFrame:
    m = Models(spark, location)
    return accounts.lead_conversion_by_month(m.fact_lead, m.fact_opportunity)


def approx_distinct_leads_by_month(spark: SparkSession, location: str) -> DataFrame:
    return accounts.approx_distinct_leads_by_month(Models(spark, location).leads)


def distinct_accounts_by_channel_month(spark: SparkSession, location: str) -> DataFrame:
    return accounts.distinct_accounts_by_channel_month(Models(spark, location).fact_opportunity)


def leads_monthly_partitions(spark: SparkSession, location: str) -> DataFrame:
    """Store the lead fact partitioned by submission month, overwriting only the months this
    run writes, and report rows per stored month."""
    m = Models(spark, location)
    store = ModelStore.for_input(spark, location, "leads_monthly_partitions")
    path = store.path("fact_lead_by_month")
    by_month = m.fact_lead.withColumn("month", F.trunc("form_submission_date", "month"))
    (
        by_month.sortWithinPartitions("month").write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic").partitionBy("month").parquet(path)
    )
    schema = by_month.schema
    stored = spark.read.schema(schema).parquet(path)
    return stored.groupBy("month").agg(F.count(F.lit(1)).alias("rows"))


# Change feed.
def _merged(m: Models) -> DataFrame:
    return changefeed.opportunity_upsert(m.opportunities, m.opportunity_updates)


def opportunity_upsert(spark: SparkSession, location: str) -> DataFrame:
    m = Models(spark, location)
    return _stored(spark, location, "opportunity_upsert", "opportunities_merged", _merged(m))


def _after_updates(m: Models) -> Models:
    overrides = {"opportunities": _merged(m).drop(changefeed.STAMP)}
    return Models(m.spark, m.location, m.start, m.end, m.strict, overrides)


def fact_opportunity_after_updates(spark: SparkSession, location: str) -> DataFrame:
    """The stored opportunity fact with the change feed applied, rewriting only the creation
    months the changed records touch."""
    from gtmflow.plans.incremental import apply_feed

    m = Models(spark, location)
    # A replaced snapshot starts a store of its own.
    version = input_version(read_source(spark, "opportunities", location, check=False))
    store = ModelStore.for_input(spark, location, f"fact_opportunity_after_updates/{version}")
    return apply_feed(spark, store, m.opportunities, m.opportunity_updates)


def funnel_monthly_after_updates(spark: SparkSession, location: str) -> DataFrame:
    return _after_updates(Models(spark, location)).funnel_monthly


def merge_audit(spark: SparkSession, location: str) -> DataFrame:
    m = Models(spark, location)
    return changefeed.merge_audit(m.opportunities, m.opportunity_updates)


def stage_history(spark: SparkSession, location: str) -> DataFrame:
    return changefeed.stage_history(Models(spark, location).opportunity_updates)


def opportunity_state_as_of(spark: SparkSession, location: str) -> DataFrame:
    return changefeed.opportunity_state_as_of(Models(spark, location).opportunity_updates)


def stage_transitions(spark: SparkSession, location: str) -> DataFrame:
    return changefeed.stage_transitions(Models(spark, location).opportunity_updates)


# Refresh.
def full_refresh(spark: SparkSession, location: str) -> DataFrame:
    store = ModelStore.for_input(spark, location, "full_refresh")
    return refresh(spark, location, store).report


def incremental_refresh(spark: SparkSession, location: str) -> DataFrame:
    """Store the models of the extracts, then apply the change feed to them."""
    from gtmflow.plans import nightly

    store = ModelStore.for_input(spark, location, "incremental_refresh")
    nightly.start(spark, location, store)
    return nightly.apply_updates(spark, store, Models(spark, location).opportunity_updates)


# Streams. Each runs over everything available, then returns its stored result; a second call
# resumes from the checkpoint and reads only files added since.
def _stream_paths(spark: SparkSession, location: str, query: str, *names: str):
    from functools import reduce

    from gtmflow.sources.raw import input_files
    from gtmflow.sources.store import input_folder
    from gtmflow.streaming.jobs import StreamPaths
    from gtmflow.streaming.sinks import stream_folder

    files = reduce(DataFrame.union, [input_files(spark, name, location) for name in names])
    return StreamPaths(stream_folder(spark, input_folder(spark, location, query), files))


def _stream(spark: SparkSession, name: str, location: str) -> DataFrame:
    from gtmflow.sources.raw import require_columns
    from gtmflow.streaming.sinks import read_stream

    schema = read_source(spark, name, location, check=False).schema
    return require_columns(read_stream(spark, name, location, schema), name)


def opportunity_state_stream(spark: SparkSession, location: str) -> DataFrame:
    from gtmflow.streaming import jobs

    paths = _stream_paths(spark, location, "opportunity_state_stream", "opportunity_updates")
    table = jobs.opportunity_state(spark, _stream(spark, "opportunity_updates", location), paths)
    return jobs.current_opportunities(table)


def stage_change_stream(spark: SparkSession, location: str) -> DataFrame:
    from gtmflow.streaming import jobs

    paths = _stream_paths(spark, location, "stage_change_stream", "opportunity_updates")
    events = jobs.stage_change_events(spark, _stream(spark, "opportunity_updates", location), paths)
    return jobs.latest_events(events)


def leads_daily_stream(spark: SparkSession, location: str) -> DataFrame:
    from gtmflow.streaming import jobs

    paths = _stream_paths(spark, location, "leads_daily_stream", "leads")
    return jobs.leads_per_day(spark, _stream(spark, "leads", location), paths)


def deletes_stream(spark: SparkSession, location: str) -> DataFrame:
    from gtmflow.streaming import jobs

    paths = _stream_paths(spark, location, "deletes_stream", "opportunity_updates")
    return jobs.deleted_records(spark, _stream(spark, "opportunity_updates", location), paths)


def funnel_daily_stream(spark: SparkSession, location: str) -> DataFrame:
    from gtmflow.streaming import jobs

    # A replaced snapshot starts its own stream tables, and the feed is replayed onto it.
    version = input_version(read_source(spark, "opportunities", location, check=False))
    paths = _stream_paths(spark, location, f"funnel_daily_stream/{version}", "opportunity_updates")
    snapshot = read_source(spark, "opportunities", location)
    return jobs.funnel_daily_live(spark, snapshot, _stream(spark, "opportunity_updates", location), paths)


def touch_sessions(spark: SparkSession, location: str) -> DataFrame:
    from gtmflow.streaming import jobs

    paths = _stream_paths(spark, location, "touch_sessions", "lead_touches")
    return jobs.current_sessions(jobs.touch_sessions(spark, _stream(spark, "lead_touches", location), paths))


def touch_to_stage_stream(spark: SparkSession, location: str) -> DataFrame:
    from gtmflow.streaming import jobs

    # Replaced leads may link other opportunities, so they start their own stream tables.
    version = input_version(read_source(spark, "leads", location, check=False))
    paths = _stream_paths(spark, location, f"touch_to_stage_stream/{version}", "lead_touches", "opportunity_updates")
    links = Models(spark, location).fact_lead.select("lead_id", F.col("converted_opportunity_id").alias("opportunity_id"))
    touches, updates = (_stream(spark, name, location) for name in ("lead_touches", "opportunity_updates"))
    return jobs.current_pairs(jobs.touches_before_changes(spark, touches, updates, links, paths))


# Graph, models and forecasts.
def linked_record_groups(spark: SparkSession, location: str) -> DataFrame:
    from gtmflow.operators.graph import linked_record_groups as groups

    m = Models(spark, location)
    return groups(m.leads, m.opportunities)


def lead_conversion_score(spark: SparkSession, location: str) -> DataFrame:
    from gtmflow.operators.scoring import lead_conversion_score as score

    return score(Models(spark, location).stg_leads)


def win_probability(spark: SparkSession, location: str) -> DataFrame:
    from gtmflow.operators.scoring import win_probability as score

    m = Models(spark, location)
    return score(m.fact_opportunity, m.stg_opportunities)


def spend_allocation(spark: SparkSession, location: str) -> DataFrame:
    m = Models(spark, location)
    return revenue.spend_allocation(m.fact_opportunity, m.fact_gtm_spend)


def deal_forecast(spark: SparkSession, location: str) -> DataFrame:
    from gtmflow.operators.forecast import deal_forecast as forecast

    merged = _after_updates(Models(spark, location)).stg_opportunities
    # Several models read the merged opportunities: they are staged once, without their long notes.
    staged = merged.drop("closed_lost_notes_c", "business_issue_c", "last_sales_call_date_time").checkpoint()
    m = Models(spark, location, overrides={"stg_opportunities": staged})
    return forecast(m.fact_opportunity, m.stg_opportunities, m.fact_lead)


def win_rate_by_channel(spark: SparkSession, location: str) -> DataFrame:
    return revenue.win_rate_by_channel(Models(spark, location).fact_opportunity)


def sales_velocity(spark: SparkSession, location: str) -> DataFrame:
    m = Models(spark, location)
    return revenue.sales_velocity(m.fact_opportunity, m.fact_lead)


def demo_show_rate(spark: SparkSession, location: str) -> DataFrame:
    return funnel.demo_show_rate(Models(spark, location).funnel_monthly)


def funnel_restatement(spark: SparkSession, location: str) -> DataFrame:
    m = Models(spark, location)
    return funnel.funnel_restatement(m.funnel_monthly, _after_updates(m).funnel_monthly)


def open_deals_by_month(spark: SparkSession, location: str) -> DataFrame:
    return funnel.open_deals_by_month(Models(spark, location).fact_opportunity)


def lead_response_time(spark: SparkSession, location: str) -> DataFrame:
    m = Models(spark, location)
    return accounts.lead_response_time(m.stg_leads, m.fact_opportunity)


def rep_productivity(spark: SparkSession, location: str) -> DataFrame:
    m = Models(spark, location)
    return reps.rep_productivity(m.opportunity_reps, m.fact_opportunity)


def rep_concurrent_load(spark: SparkSession, location: str) -> DataFrame:
    m = Models(spark, location)
    return reps.rep_concurrent_load(m.opportunity_reps, _after_updates(m).fact_opportunity)


def time_to_win_curve(spark: SparkSession, location: str) -> DataFrame:
    return survival.time_to_win_curve(Models(spark, location).fact_opportunity)


def orphan_id_repair(spark: SparkSession, location: str) -> DataFrame:
    """Store the lead fact with repaired references; report every reference that was broken."""
    m = Models(spark, location)
    store = ModelStore.for_input(spark, location, "orphan_id_repair")
    store.write("repairs", references.repaired_references(m.fact_lead, m.fact_opportunity))
    repairs = store.read("repairs", verified=True)
    store.write("fact_lead", references.with_repaired_references(m.fact_lead, repairs))
    return repairs


def deal_features_as_of(spark: SparkSession, location: str) -> DataFrame:
    m = Models(spark, location)
    return deal_features.deal_features_as_of(m.opportunity_updates, m.opportunity_reps, m.lead_touches, m.fact_lead)


def channel_attribution(spark: SparkSession, location: str) -> DataFrame:
    m = Models(spark, location)
    return attribution.channel_attribution(m.lead_touches, m.fact_lead, m.fact_opportunity)


def channel_removal_effect(spark: SparkSession, location: str) -> DataFrame:
    m = Models(spark, location)
    return attribution.channel_removal_effect(m.lead_touches, m.fact_lead, m.fact_opportunity)


def rolling_channel_reach(spark: SparkSession, location: str) -> DataFrame:
    """Store the daily summaries, then answer every window from them."""
    summaries = reach.daily_reach(Models(spark, location).lead_touches)
    return reach.rolling_reach(_stored(spark, location, "rolling_channel_reach", "daily_reach", summaries))


def funnel_change_points(spark: SparkSession, location: str) -> DataFrame:
    return shifts.funnel_change_points(Models(spark, location).funnel_monthly)


def stage_path_patterns(spark: SparkSession, location: str) -> DataFrame:
    return patterns.stage_path_patterns(Models(spark, location).opportunity_updates)


def marketplace_bundles(spark: SparkSession, location: str) -> DataFrame:
    return patterns.marketplace_bundles(Models(spark, location).leads)
