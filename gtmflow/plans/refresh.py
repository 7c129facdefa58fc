"""Full and resumable refresh of the stored models.

The 14 stored models form a small dependency graph over the raw extracts. A refresh writes
them in dependency order, each replaced in full and read by its downstream models from storage
(so every model's plan starts at Parquet, not at the raw text). Each write records the tokens
of the inputs it was built from; a resumed refresh skips a model only when it is completely
written and built from the current versions of its inputs, so it rewrites every model that
was missing or half-written and everything downstream of those.
"""

from __future__ import annotations

import datetime as dt
import uuid
from concurrent.futures import ThreadPoolExecutor
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession

from gtmflow.operators import conformed, funnel, quality, revenue, staging
from gtmflow.operators.funnel import DEFAULT_END, DEFAULT_START
from gtmflow.plans.views import publish_views
from gtmflow.sources.raw import RAW_COLUMNS, assert_schema_ok, input_version, raw_schema_check, read_source
from gtmflow.sources.store import ModelStore

Builder = Callable[[dict[str, DataFrame]], DataFrame]

RAW = "raw:"

# (model, inputs, builder) in dependency order.
MODEL_GRAPH: list[tuple[str, list[str], Builder]] = [
    ("stg_leads", [RAW + "leads"], lambda i: staging.stg_leads(i[RAW + "leads"])),
    ("stg_opportunities", [RAW + "opportunities"], lambda i: staging.stg_opportunities(i[RAW + "opportunities"])),
    ("stg_expenses_advertising", [RAW + "expenses_advertising"],
     lambda i: staging.stg_expenses_advertising(i[RAW + "expenses_advertising"])),
    ("stg_expenses_salary_and_commissions", [RAW + "expenses_salary_and_commissions"],
     lambda i: staging.stg_expenses_salary(i[RAW + "expenses_salary_and_commissions"])),
    ("stg2_leads", ["stg_leads"], lambda i: staging.stg2_leads(i["stg_leads"])),
    ("stg2_opportunities", ["stg_opportunities"], lambda i: staging.stg2_opportunities(i["stg_opportunities"])),
    ("stg2_spend", ["stg_expenses_advertising", "stg_expenses_salary_and_commissions"],
     lambda i: staging.stg2_spend(i["stg_expenses_advertising"], i["stg_expenses_salary_and_commissions"])),
    ("dim_channel", ["stg2_opportunities"], lambda i: conformed.dim_channel(i["stg2_opportunities"])),
    ("dim_reason", ["stg2_opportunities"], lambda i: conformed.dim_reason(i["stg2_opportunities"])),
    ("fact_lead", ["stg2_leads"], lambda i: conformed.fact_lead(i["stg2_leads"])),
    # Groups come from the rules: a join on free text would meet the many rows without a reason.
    ("fact_opportunity", ["stg2_opportunities"], lambda i: conformed.fact_opportunity(i["stg2_opportunities"])),
    ("fact_gtm_spend", ["stg2_spend"], lambda i: conformed.fact_gtm_spend(i["stg2_spend"])),
    ("funnel_daily", ["fact_opportunity"], lambda i: funnel.funnel_daily(i["fact_opportunity"])),
    ("cac_ltv", ["fact_opportunity", "fact_lead", "fact_gtm_spend"],
     lambda i: revenue.cac_ltv(i["fact_opportunity"], i["fact_lead"], i["fact_gtm_spend"])),
]

MODEL_NAMES = [name for name, _, _ in MODEL_GRAPH]


@dataclass
class RefreshResult:
    """Rows stored per model, the models written by this run, and the check results."""

    report: DataFrame
    written: list[str]
    checks: dict[str, DataFrame] = field(default_factory=dict)


class StoredModels:
    """The stored models as attributes, read on first use."""

    def __init__(self, store: ModelStore):
        self._store = store

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return self._store.read(name, verified=True)


def dependency_levels() -> list[list[tuple[str, list[str], Builder]]]:
    """The model graph in levels: every model's inputs lie in earlier levels."""
    level: dict[str, int] = {}
    for name, inputs, _ in MODEL_GRAPH:
        level[name] = 1 + max((level.get(u, -1) for u in inputs), default=-1)
    out: list[list] = [[] for _ in range(max(level.values()) + 1)]
    for entry in MODEL_GRAPH:
        out[level[entry[0]]].append(entry)
    return out


def refresh(
    spark: SparkSession,
    location: str,
    store: ModelStore,
    resume: bool = False,
    models: list[str] | None = None,
    start: dt.date = DEFAULT_START,
    end: dt.date = DEFAULT_END,
    parallel: int = 4,
    partitions: dict[str, dict[str, Column]] | None = None,
) -> RefreshResult:
    """Rebuild the stored models from the raw extracts at ``location``.

    ``resume=False`` rewrites every model. ``resume=True`` keeps models that are completely
    written from the current versions of their inputs. ``models`` limits the run to those
    models (their inputs must already be stored). Models of one dependency level are
    independent, so up to ``parallel`` of them are submitted as concurrent Spark jobs.
    ``partitions`` names columns to add to a model and to store it by. After the models, the monthly funnel and the four window views are published and the three
    data-quality checks are returned.
    """
    raw = {name: read_source(spark, name, location, check=False) for name in RAW_COLUMNS}
    assert_schema_ok(raw_schema_check(spark, raw))
    tokens = {RAW + name: input_version(df) for name, df in raw.items()}
    raw = {name: read_source(spark, name, location) for name in RAW_COLUMNS}
    run_id = uuid.uuid4().hex
    rows: dict[str, int | None] = {}
    written: list[str] = []
    manifests = store.manifests()
    done: set[str] = set()

    def build_one(name: str, inputs: list[str], build: Builder, wanted: dict) -> int:
        frames = {u: raw[u[len(RAW):]] if u.startswith(RAW) else store.read(u, verified=u in done) for u in inputs}
        by = (partitions or {}).get(name, {})
        gathered = any(set(by) <= set(df.columns) for df in frames.values())  # an input is stored by the same columns
        return store.write(name, build(frames).withColumns(by), run_id, wanted, list(by), gather=not gathered)

    for level in dependency_levels():
        jobs = {}
        for name, inputs, build in level:
            manifest = manifests.get(name)
            wanted = {u: tokens.get(u) for u in inputs}
            complete = manifest is not None and manifest.state == "done"
            selected = models is None or name in models
            if complete and (not selected or (resume and manifest.upstream == wanted)):
                tokens[name] = manifest.run_id
                rows[name] = manifest.rows
                done.add(name)
            elif not selected:
                tokens[name] = None
                rows[name] = None
            else:
                jobs[name] = (inputs, build, wanted)
        with ThreadPoolExecutor(max_workers=max(1, min(parallel, len(jobs) or 1))) as pool:
            futures = {name: pool.submit(build_one, name, *job) for name, job in jobs.items()}
            for name in jobs:
                rows[name] = futures[name].result()
                tokens[name] = run_id
                written.append(name)
                done.add(name)
    report = spark.createDataFrame([(n, rows[n]) for n in MODEL_NAMES], "model string, rows bigint")
    checks: dict[str, DataFrame] = {}
    if done.issuperset(MODEL_NAMES):
        def stored(n: str) -> DataFrame:
            return store.read(n, verified=True)

        fact = stored("fact_opportunity")
        publish_views(spark, StoredModels(store), start, end, dim_channel=True)
        checks = {
            "qa_held_exceeds_set": quality.qa_held_exceeds_set(spark.table("funnel_monthly")),
            "qa_no_show_with_time": quality.qa_no_show_with_time(stored("stg2_opportunities")),
            "qa_start_before_created": quality.qa_start_before_created(fact),
        }
        for name, rows_found in checks.items():
            store.write(name, rows_found, run_id)
            checks[name] = stored(name)
    return RefreshResult(report, written, checks)
