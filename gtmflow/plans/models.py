"""The model graph over one input location, built lazily.

``Models`` exposes every staging model, dimension, fact and mart as a lazy DataFrame derived
from the raw extracts at one location. Nothing runs until an action; each attribute is planned
once per instance, and Catalyst optimises whatever a query finally asks for.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from gtmflow.operators import conformed, funnel, revenue, staging
from gtmflow.operators.funnel import DEFAULT_END, DEFAULT_START
from gtmflow.sources.raw import read_source


class Models:
    """Lazy models over the raw extracts found at ``location``."""

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        start: dt.date = DEFAULT_START,
        end: dt.date = DEFAULT_END,
        strict: bool = True,
        overrides: dict[str, DataFrame] | None = None,
    ):
        """``overrides`` replaces named models with given frames (for example merged
        opportunities in place of the raw snapshot); everything downstream follows them."""
        self.spark = spark
        self.location = location
        self.start = start
        self.end = end
        self.strict = strict
        for name, frame in (overrides or {}).items():
            self.__dict__[name] = frame

    @classmethod
    def from_store(cls, spark: SparkSession, location: str, store, **kw) -> Models:
        """Models whose staging, dimensions and facts are the completely written models of
        ``store`` (as left by a refresh); marts then read Parquet instead of raw text."""
        stored_as = {"stg_expenses_salary": "stg_expenses_salary_and_commissions"}
        names = ["stg_leads", "stg_opportunities", "stg_expenses_advertising", "stg_expenses_salary",
                 "stg2_leads", "stg2_opportunities", "stg2_spend", "dim_channel", "dim_reason",
                 "fact_lead", "fact_opportunity", "fact_gtm_spend"]
        manifests = store.manifests()
        overrides = {
            n: store.read(stored_as.get(n, n), verified=True)
            for n in names
            if stored_as.get(n, n) in manifests and manifests[stored_as.get(n, n)].state == "done"
        }
        return cls(spark, location, overrides={**overrides, **kw.pop("overrides", {})}, **kw)

    # Raw extracts, with their required columns checked.
    @cached_property
    def leads(self) -> DataFrame:
        return read_source(self.spark, "leads", self.location)

    @cached_property
    def opportunities(self) -> DataFrame:
        return read_source(self.spark, "opportunities", self.location)

    @cached_property
    def opportunity_updates(self) -> DataFrame:
        return read_source(self.spark, "opportunity_updates", self.location)

    @cached_property
    def opportunity_reps(self) -> DataFrame:
        return read_source(self.spark, "opportunity_reps", self.location)

    @cached_property
    def lead_touches(self) -> DataFrame:
        return read_source(self.spark, "lead_touches", self.location)

    @cached_property
    def expenses_advertising(self) -> DataFrame:
        return read_source(self.spark, "expenses_advertising", self.location)

    @cached_property
    def expenses_salary_and_commissions(self) -> DataFrame:
        return read_source(self.spark, "expenses_salary_and_commissions", self.location)

    # First staging.
    @cached_property
    def stg_leads(self) -> DataFrame:
        return staging.stg_leads(self.leads, self.strict)

    @cached_property
    def stg_opportunities(self) -> DataFrame:
        return staging.stg_opportunities(self.opportunities, self.strict)

    @cached_property
    def stg_expenses_advertising(self) -> DataFrame:
        return staging.stg_expenses_advertising(self.expenses_advertising)

    @cached_property
    def stg_expenses_salary(self) -> DataFrame:
        return staging.stg_expenses_salary(self.expenses_salary_and_commissions)

    # Typed staging.
    @cached_property
    def stg2_leads(self) -> DataFrame:
        return staging.stg2_leads(self.stg_leads, self.strict)

    @cached_property
    def stg2_opportunities(self) -> DataFrame:
        return staging.stg2_opportunities(self.stg_opportunities, self.strict)

    @cached_property
    def stg2_spend(self) -> DataFrame:
        return staging.stg2_spend(self.stg_expenses_advertising, self.stg_expenses_salary)

    # Dimensions and facts.
    @cached_property
    def dim_channel(self) -> DataFrame:
        return conformed.dim_channel(self.stg2_opportunities)

    @cached_property
    def dim_reason(self) -> DataFrame:
        return conformed.dim_reason(self.stg2_opportunities)

    @cached_property
    def fact_lead(self) -> DataFrame:
        return conformed.fact_lead(self.stg2_leads)

    @cached_property
    def fact_opportunity(self) -> DataFrame:
        return conformed.fact_opportunity(self.stg2_opportunities)

    @cached_property
    def fact_gtm_spend(self) -> DataFrame:
        return conformed.fact_gtm_spend(self.stg2_spend)

    # Marts.
    @cached_property
    def funnel_flags(self) -> DataFrame:
        return funnel.funnel_flags(self.fact_opportunity)

    @cached_property
    def funnel_daily(self) -> DataFrame:
        return funnel.funnel_daily(self.fact_opportunity)

    @cached_property
    def funnel_monthly(self) -> DataFrame:
        return funnel.funnel_monthly(self.fact_opportunity)

    @cached_property
    def funnel_period(self) -> DataFrame:
        return funnel.funnel_period(self.fact_opportunity, self.stg2_leads, self.start, self.end)

    @cached_property
    def wins_by_source(self) -> DataFrame:
        return revenue.wins_by_source(self.fact_opportunity, None, self.start, self.end)

    @cached_property
    def loss_reasons(self) -> DataFrame:
        return revenue.loss_reasons(self.fact_opportunity, self.dim_reason, self.start, self.end)

    @cached_property
    def spend_cac(self) -> DataFrame:
        return revenue.spend_cac(self.fact_opportunity, self.fact_gtm_spend, self.start, self.end)

    @cached_property
    def won_ltv(self) -> DataFrame:
        return revenue.won_ltv(self.fact_opportunity, self.fact_lead)

    @cached_property
    def cac_ltv(self) -> DataFrame:
        return revenue.cac_ltv(self.fact_opportunity, self.fact_lead, self.fact_gtm_spend)
