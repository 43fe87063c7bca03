"""Professional-services reporting: staged timesheets, a star schema and project roll-ups.

Staging enriches each time entry with its work item, project, customer, people
and converted money, keeps one row per (entry, work item) and spreads five
project totals evenly over the project's rows.  It is written once to the
shared work folder; every dimension, fact and roll-up reads that table.

Plan shape at scale:

* work items and time entries are both large: the distinct (work item,
  project) id pairs of the entries are resolved first, and the ids of the
  entries alone tell which pair an entry keeps.  Whole entries are shuffled as
  they came, once: where they meet the attributes of their pair, copies are
  dropped too.  A pair with very many entries is dealt out to several tasks;
* the latest customer link is picked inside the project row (no shuffle);
* people and currency rates are lookups: the planner broadcasts them only
  while their size stays under the broadcast threshold, else sort-merge joins;
* copies are dropped by a ``max_by`` partial aggregate, and rows per project are
  counted with a partial aggregate joined to the pairs, so the internal overhead
  project (a large share of all entries) is split by AQE's skew-join handling
  rather than processed by one task.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyframe.functions.columns import (
    MISSING, clean_label, hash_key, month_start, safe_div, truthy, ts_lit)
from tallyframe.operators.allocation import allocate
from tallyframe.operators.graph import ancestor_chains
from tallyframe.operators.joins import collapse_min, latest_per_key
from tallyframe.operators.ranking import rank_desc
from tallyframe.operators.reshape import build_dimension
from tallyframe.session import COMPRESSION, stage_path, stored
from tallyframe.sources.files import version
from tallyframe.sources.tables import load, table_path

MONEY_RATE = "decimal(38,8)"
# People's regions have a missing label of their own.
NO_REGION = "z-No Data"

STAGE_COLUMNS = [
    "entry_id", "external_id", "work_item_id", "project_id", "customer_id", "project_name", "project_type",
    "project_size", "work_item_name", "implementation_type", "phase", "track_status", "billable",
    "utilization_category", "created_on", "duration_value", "regular_hours", "charged", "comment",
    "created_by_name", "approved_by_name", "reported_by_name", "project_manager_name", "user_region",
    "billing_currency", "billing_rate", "cost_value", "price_value", "work_item_actual_cost",
    "hourly_rate_currency", "services_net_currency", "project_remaining_hours_spread",
    "project_service_hours_spread", "project_revenue_spread", "project_hourly_rate_spread",
    "project_actual_cost_spread",
]

# Extra attributes kept in the written staging table for the dimensions.
STAGE_EXTRA_COLUMNS = [
    "customer_name", "customer_go_live_date", "customer_tier", "customer_region", "customer_status",
    "sysid", "project_state", "project_start_date", "project_due_date", "work_item_created_date",
]

REPORT_COLUMNS = [
    "entry_id", "work_item_id", "project_id", "customer_id", "project_name", "work_item_name",
    "implementation_type", "phase", "billable", "duration_value", "regular_hours", "charged",
    "created_by_name", "project_manager_name", "billing_rate", "cost_value", "price_value",
    "work_item_actual_cost",
]


def best_rates(fx_rates: DataFrame) -> DataFrame:
    """One rate per currency symbol (exact text): its greatest rate."""
    return fx_rates.groupBy("currency").agg(F.max("rate").alias("rate"))


def _lookup(df: DataFrame, key: str, prefix: str, cols: dict[str, str]) -> DataFrame:
    return df.select(F.col(key).alias(f"{prefix}_key"), *[F.col(c).alias(f"{prefix}_{a}") for a, c in cols.items()])


def resolve_items(pairs: DataFrame, work_items: DataFrame, staff: DataFrame, accounts: DataFrame,
                  fx_rates: DataFrame) -> DataFrame:
    """Attributes of every (work item, project) id pair: its work item, project, manager, customer and converted money.

    The pair as the entries have it is kept in ``_k_wi`` and ``_k_pj``.
    """
    wi = work_items.select(
        F.col("work_item_id").alias("wo_id"), F.col("project_id").alias("wo_project_id"),
        F.col("name").alias("wo_name"), F.col("manager_id").alias("wo_manager_id"),
        F.col("created_on").alias("wo_created_on"), F.col("billable").alias("wo_billable"),
        F.col("conversion_type_id").alias("wo_conversion"), F.col("phase_id").alias("wo_phase"),
        F.col("track_status_id").alias("wo_track"), F.col("utilization_category_id").alias("wo_util"),
        F.col("actual_cost").alias("wo_actual_cost"), F.col("actual_cost_currency").alias("wo_cost_currency"))
    link = F.array_max(F.transform("customer_links", lambda l: F.struct(l["link_id"], l["account_id"])))
    pr = work_items.select(
        F.col("work_item_id").alias("pr_id"), F.col("name").alias("pr_name"),
        F.col("project_type_id").alias("pr_type"), F.col("project_size_id").alias("pr_size"),
        F.col("state_id").alias("pr_state"), F.col("sysid").alias("pr_sysid"),
        F.col("start_date").alias("pr_start"), F.col("due_date").alias("pr_due"),
        F.col("conversion_type_id").alias("pr_conversion"),
        F.col("remaining_services_hours").alias("pr_remaining"), F.col("total_services_hours").alias("pr_hours"),
        F.col("total_services_net").alias("pr_net"), F.col("services_net_currency").alias("pr_net_currency"),
        F.col("hourly_rate").alias("pr_rate"), F.col("hourly_rate_currency").alias("pr_rate_currency"),
        F.col("actual_cost").alias("pr_actual_cost"),
        link["account_id"].alias("pr_customer_id"))
    cus = accounts.select(
        F.col("account_id").alias("cus_id"), F.col("account_name").alias("cus_name"),
        F.col("go_live_date").alias("cus_go_live"), F.col("tier_id").alias("cus_tier"),
        F.col("region_id").alias("cus_region"), F.col("status_id").alias("cus_status"))
    project_side = pr.join(cus, F.col("pr_customer_id") == F.col("cus_id"), "left")
    df = (pairs.join(wi, F.col("_k_wi") == F.col("wo_id"), "left")
          .join(project_side, F.coalesce(F.col("wo_project_id"), F.col("_k_pj")) == F.col("pr_id"), "left"))
    manager = _lookup(staff, "staff_id", "pm", {"name": "display_name"})
    df = df.join(manager, F.col("wo_manager_id") == F.col("pm_key"), "left")
    rates = best_rates(fx_rates)
    for tag, cur in [("cost", "wo_cost_currency"), ("net", "pr_net_currency"), ("hr", "pr_rate_currency")]:
        df = df.join(_lookup(rates, "currency", tag, {"rate": "rate"}), F.col(cur) == F.col(f"{tag}_key"), "left")
    return df.select(
        "_k_wi", "_k_pj", F.col("wo_id").alias("work_item_id"),
        F.col("pr_id").alias("project_id"), F.col("pr_customer_id").alias("customer_id"),
        F.coalesce("pr_name", F.lit(MISSING)).alias("project_name"),
        clean_label("pr_type").alias("project_type"), clean_label("pr_size").alias("project_size"),
        F.coalesce("wo_name", F.lit(MISSING)).alias("work_item_name"),
        F.coalesce(F.regexp_replace("wo_conversion", r"^/[^/]*/", ""),
                   F.regexp_replace("pr_conversion", r"^/[^/]*/", ""), F.lit(MISSING)).alias("implementation_type"),
        clean_label("wo_phase").alias("phase"), clean_label("wo_track").alias("track_status"),
        F.coalesce("wo_billable", F.lit(MISSING)).alias("billable"),
        clean_label("wo_util").alias("utilization_category"),
        F.coalesce("pm_name", F.lit(MISSING)).alias("project_manager_name"),
        _converted("wo_actual_cost", "cost").alias("work_item_actual_cost"),
        F.col("pr_rate_currency").alias("hourly_rate_currency"),
        F.col("pr_net_currency").alias("services_net_currency"),
        F.col("pr_remaining").alias("_p_remaining"), F.col("pr_hours").alias("_p_hours"),
        _converted("pr_net", "net").alias("_p_revenue"), _converted("pr_rate", "hr").alias("_p_rate"),
        _converted("pr_actual_cost", "net").alias("_p_cost"),
        F.coalesce("cus_name", F.lit(MISSING)).alias("customer_name"),
        F.col("cus_go_live").alias("customer_go_live_date"),
        clean_label("cus_tier").alias("customer_tier"), clean_label("cus_region").alias("customer_region"),
        clean_label("cus_status").alias("customer_status"),
        F.col("pr_sysid").alias("sysid"), clean_label("pr_state").alias("project_state"),
        F.to_date("pr_start").alias("project_start_date"), F.to_date("pr_due").alias("project_due_date"),
        F.to_date("wo_created_on").alias("work_item_created_date"))


def _converted(value: str, rate: str) -> Column:
    return (F.col(value) * F.col(f"{rate}_rate")).cast(MONEY_RATE)


def name_people(entries: DataFrame, staff: DataFrame, fx_rates: DataFrame) -> DataFrame:
    """Entries with the names of their people, the region of their creator and converted money."""
    # People and rates are lookups: the planner broadcasts them while their
    # estimated size stays under spark.sql.autoBroadcastJoinThreshold (AQE
    # re-checks with the real size) and falls back to a sort-merge join beyond.
    df = entries
    for role, key in [("cb", "created_by"), ("ab", "approved_by"), ("rb", "reported_by")]:
        p = _lookup(staff, "staff_id", role, {"name": "display_name", "region": "region_id"})
        df = df.join(p, F.col(key) == F.col(f"{role}_key"), "left")
    df = df.join(_lookup(best_rates(fx_rates), "currency", "bill", {"rate": "rate"}),
                 F.col("billing_currency") == F.col("bill_key"), "left")
    money = ["billing_rate", "cost_value", "price_value"]
    return df.select(
        *[c for c in entries.columns if c not in ["created_by", "approved_by", "reported_by", *money]],
        F.coalesce("cb_name", F.lit(MISSING)).alias("created_by_name"),
        F.coalesce("ab_name", F.lit(MISSING)).alias("approved_by_name"),
        F.coalesce("rb_name", F.lit(MISSING)).alias("reported_by_name"),
        clean_label("cb_region", NO_REGION).alias("user_region"), *[_converted(c, "bill").alias(c) for c in money])


ENTRY_COLUMNS = [
    "entry_id", "external_id", "created_by", "approved_by", "reported_by", "created_on", "duration_value", "regular_hours",
    "charged", "comment", "billing_currency", "billing_rate", "cost_value", "price_value",
]


# Entries of one (work item, project) pair that are kept together; more are dealt out to several tasks.
ENTRIES_TOGETHER = 100_000


def stage_timesheets(entries: DataFrame, work_items: DataFrame, staff: DataFrame, accounts: DataFrame,
                     fx_rates: DataFrame, together: int = ENTRIES_TOGETHER) -> DataFrame:
    """Staged timesheet rows: enriched, one per (entry, work item), with project totals spread.

    Duplicates resolve to the row whose customer has a go-live date, then the
    greatest project id; rows with no project row are dropped.

    An entry's work item, project and customer depend only on its (work item, project) id pair.  The distinct pairs,
    far fewer than the entries, are resolved on their own.  Which pair an entry keeps and how many rows a project has
    follow from ids, so whole entries are neither joined for that nor stored on the way.  They are shuffled once, by pair:
    copies of an entry meet there as well.  A pair of more than ``together`` entries is split by entry id.
    """
    pair = ["_k_wi", "_k_pj"]
    rows = entries.select(F.col("work_item_id").alias("_k_wi"), F.col("project_id").alias("_k_pj"), *ENTRY_COLUMNS)
    people = latest_per_key(staff, ["staff_id"], ["display_name", "region_id"], ["display_name", "region_id"])
    booked = rows.select("entry_id", *pair).repartition("entry_id").distinct()
    booked = stored(booked.withColumn("_pairs", F.count(F.lit(1)).over(Window.partitionBy("entry_id"))))
    best = [F.col("customer_go_live_date").isNotNull(), F.col("project_id")]
    items = resolve_items(booked.select(*pair).distinct(), work_items, people, accounts, fx_rates)
    items = stored(latest_per_key(items, pair, best))

    def matched(df: DataFrame, other: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
        other = other.withColumnsRenamed({key: f"_o{key}" for key in keys})
        same = reduce(Column.__and__, [F.col(key).eqNullSafe(F.col(f"_o{key}")) for key in keys])
        return df.join(other, same, how).drop(*[f"_o{key}" for key in keys])

    ids = items.select(*pair, "work_item_id", "project_id", best[0].alias("_live"))
    first = Window.partitionBy("entry_id", "work_item_id").orderBy(F.desc("_live"), F.desc("project_id"))
    several = matched(booked.where("_pairs > 1"), ids, pair).withColumn("_place", F.row_number().over(first))
    passed_over = stored(several.where("_place > 1").select("entry_id", *pair))

    def kept(df: DataFrame) -> DataFrame:
        return matched(df, passed_over, ["entry_id", *pair], "left_anti")

    found = items.where(F.col("project_id").isNotNull())
    totals = ["_p_remaining", "_p_hours", "_p_revenue", "_p_rate", "_p_cost"]
    spread = allocate(found, ["project_id"], totals, zero_as_null=False, lines=matched(kept(booked), ids, pair))
    crowded = booked.groupBy(*pair).agg(F.ceil(F.count(F.lit(1)) / together).cast("int").alias("_shares"))
    crowded = stored(crowded.where("_shares > 1"))
    shares = F.coalesce("_shares", F.lit(1))

    def dealt(df: DataFrame, share: Column) -> DataFrame:
        df = matched(df, crowded, pair, "left").withColumn("_share", share)
        return df.withColumn("_part", F.struct(*pair, "_share")).drop(*pair, "_shares", "_share")

    whole = dealt(kept(rows), F.pmod(F.xxhash64("entry_id"), shares).cast("int")).repartition("_part")
    one = latest_per_key(whole, ["_part", "entry_id"], ["created_on"])
    attributes = dealt(spread.drop(*totals, "_rows"), F.explode(F.sequence(F.lit(0), shares - 1)))
    out = name_people(one.join(attributes, "_part"), people, fx_rates)
    return out.withColumnsRenamed({
        "_p_remaining_spread": "project_remaining_hours_spread", "_p_hours_spread": "project_service_hours_spread",
        "_p_revenue_spread": "project_revenue_spread", "_p_rate_spread": "project_hourly_rate_spread",
        "_p_cost_spread": "project_actual_cost_spread"}).select(*STAGE_COLUMNS, *STAGE_EXTRA_COLUMNS)


def _digest(text: str) -> str:
    return hashlib.sha1(text.encode()).hexdigest()[:12]


_STAGED: dict[tuple[str, str, str], str] = {}
PROJECT_TABLES = ["time_entries", "work_items", "staff", "accounts", "fx_rates"]


def staged_table(spark: SparkSession, tables_dir: str, refresh: bool = False) -> DataFrame:
    """Build staging from the raw tables, write it to the shared work folder and read it back.

    Writing cuts the lineage of the ten-join staging plan, so each downstream
    job starts from a Parquet scan (with column pruning) instead of
    recomputing it, and a lost executor only costs re-reading files.  Within
    one application the written table is reused by every later job on the same
    input folder until a table in it changes, or with ``refresh=True``.  Every build
    has a folder of its own, so frames over an earlier one stay readable.
    """
    key = (spark.sparkContext.applicationId, tables_dir, version(spark, [table_path(tables_dir, t) for t in PROJECT_TABLES]))
    path = _STAGED.get(key)
    if path is None or refresh:
        path = stage_path(spark, "stage_timesheets", f"{_digest(tables_dir)}-{uuid.uuid4().hex}")
        stage_timesheets(*_project_inputs(spark, tables_dir)).write.parquet(path, compression=COMPRESSION)
        _STAGED[key] = path
    return spark.read.parquet(path)


def _project_inputs(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, ...]:
    return tuple(load(spark, tables_dir, t) for t in PROJECT_TABLES)


# --------------------------------------------------------------------------- dimensions and facts

def timesheet_report(stg: DataFrame) -> DataFrame:
    return stg.select(*REPORT_COLUMNS)


def dim_currency(stg: DataFrame) -> DataFrame:
    cur = stg.select(F.explode(F.array("billing_currency", "hourly_rate_currency")).alias("currency")).distinct()
    return cur.select(hash_key("currency").alias("currency_key"), "currency")


def dim_customer(stg: DataFrame) -> DataFrame:
    return build_dimension(stg, "customer_id", "customer_key", [
        "customer_id", "customer_name", F.col("customer_go_live_date").alias("go_live_date"),
        F.col("customer_tier").alias("tier"), F.col("customer_region").alias("region"),
        F.col("customer_status").alias("status")])


def dim_project(stg: DataFrame) -> DataFrame:
    return build_dimension(stg, "project_id", "project_key", [
        "project_id", "project_name", "project_type", "project_size", "sysid", F.col("project_state").alias("state"),
        F.col("project_start_date").alias("start_date"), F.col("project_due_date").alias("due_date"),
        "project_manager_name"])


# Role labels of the people dimension, paired with their staged name columns.
USER_ROLES = [("Created By", "created_by_name"), ("Approved By", "approved_by_name"),
              ("Reported By", "reported_by_name"), ("Project Manager", "project_manager_name")]


def dim_user(stg: DataFrame) -> DataFrame:
    roles = F.array(*[F.struct(F.lit(r).alias("role"), F.col(c).alias("user_name")) for r, c in USER_ROLES])
    people = stg.select("user_region", F.explode(roles).alias("u")).select(
        F.col("u.user_name").alias("user_name"), F.col("u.role").alias("role"),
        F.col("user_region").alias("region"))
    people = people.where(F.col("user_name").isNotNull() & (F.col("user_name") != MISSING)).distinct()
    return people.select(hash_key("user_name").alias("user_key"), "user_name", "role", "region")


def dim_work_item(stg: DataFrame) -> DataFrame:
    return build_dimension(stg, "work_item_id", "work_item_key", [
        "work_item_id", "work_item_name", "implementation_type", "phase", "track_status", "billable",
        "utilization_category"])


def fact_timesheet(stg: DataFrame) -> DataFrame:
    return stg.select(
        hash_key("entry_id").alias("entry_key"), hash_key("work_item_id").alias("work_item_key"),
        hash_key("project_id").alias("project_key"), hash_key("customer_id").alias("customer_key"),
        hash_key("created_by_name").alias("created_by_key"), hash_key("approved_by_name").alias("approved_by_key"),
        hash_key("reported_by_name").alias("reported_by_key"),
        hash_key(F.coalesce("hourly_rate_currency", "services_net_currency")).alias("currency_key"),
        "created_on", "duration_value", "billing_rate", "cost_value", "price_value")


def fact_work_item(stg: DataFrame) -> DataFrame:
    return stg.select(
        hash_key("work_item_id").alias("work_item_key"), hash_key("project_id").alias("project_key"),
        F.col("work_item_created_date").alias("created_date"),
        F.col("work_item_actual_cost").alias("actual_cost")).distinct()


def fact_project_totals(stg: DataFrame) -> DataFrame:
    return (stg.groupBy(hash_key("project_id").alias("project_key"))
            .agg(F.sum("project_remaining_hours_spread").alias("remaining_hours"),
                 F.sum("project_service_hours_spread").alias("service_hours"),
                 F.sum("project_revenue_spread").alias("revenue"),
                 F.sum("project_hourly_rate_spread").alias("hourly_rate"),
                 F.sum("project_actual_cost_spread").alias("actual_cost"),
                 F.max("hourly_rate_currency").alias("hourly_rate_currency"),
                 F.max("services_net_currency").alias("services_net_currency")))


def _dim_lookup(dim: DataFrame, key: str, cols: dict[str, str], as_key: str) -> DataFrame:
    collapsed = collapse_min(dim.select(key, *set(cols.values())), key)
    return collapsed.select(F.col(key).alias(as_key), *[F.col(c).alias(a) for a, c in cols.items()])


def timesheet_star(facts: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Each fact row with attributes of its dimensions, each collapsed to one row per key (least value per column).

    Facts repeat few combinations of project, work item, customer and currency.  Those are looked up first, so that the
    facts are joined once for all four, by one digest of the four keys.  Keys are hex text, so the facts carry them as
    bytes, in half the space.  People are stored before they are joined, as the planner broadcasts a small table only
    when it knows its size.
    """
    lookups = [
        ("project_key", _dim_lookup(dims["dim_project"], "project_key", {
            "project_name": "project_name", "project_type": "project_type",
            "project_manager_name": "project_manager_name"}, "_pk")),
        ("work_item_key", _dim_lookup(dims["dim_work_item"], "work_item_key", {
            "work_item_name": "work_item_name", "phase": "phase", "billable": "billable"}, "_wk")),
        ("customer_key", _dim_lookup(dims["dim_customer"], "customer_key", {
            "customer_name": "customer_name", "customer_tier": "tier"}, "_ck")),
        ("currency_key", _dim_lookup(dims["dim_currency"], "currency_key", {"currency": "currency"}, "_xk")),
    ]
    keys = [key for key, _ in lookups]
    items = facts.select(*keys).distinct()
    for key, lookup in lookups:
        lk = lookup.columns[0]
        items = items.join(lookup, items[key] == lookup[lk], "left").drop(lk)
    combination = F.unhex(F.md5(F.concat_ws(",", *[F.coalesce(key, F.lit("")) for key in keys])))
    items = stored(items.withColumn("_combination", combination).drop("project_key", "customer_key", "currency_key"))
    users = stored(collapse_min(dims["dim_user"].select("user_key", "user_name", "region"), "user_key"))
    star = facts.withColumns({"_combination": combination, "_entry": F.unhex("entry_key")}).drop("entry_key", *keys)
    for role in ["created_by", "approved_by", "reported_by"]:
        person = users.select(F.col("user_key").alias("_uk"), F.col("user_name").alias(f"{role}_name"), F.col("region").alias(f"{role}_region"))
        star = star.join(person, F.col(f"{role}_key") == F.col("_uk"), "left").drop("_uk", f"{role}_key")
    return star.join(items, "_combination").select(
        F.lower(F.hex("_entry")).alias("entry_key"), "work_item_key", "created_on", "duration_value", "billing_rate", "cost_value", "price_value",
        "project_name", "project_type", "project_manager_name", "work_item_name", "phase", "billable",
        "customer_name", "customer_tier", "currency", "created_by_name", "created_by_region",
        "approved_by_name", "reported_by_name")


def project_totals(facts: DataFrame, dims: dict[str, DataFrame], totals: DataFrame,
                   work_item_facts: DataFrame) -> DataFrame:
    """One row per project: spread totals summed back, attributes, one customer, work item cost and count."""
    proj = collapse_min(dims["dim_project"].select("project_key", "project_name", "project_type", "project_size"),
                        "project_key")
    per_fact = facts.groupBy("project_key").agg(F.min("customer_key").alias("customer_key"),
                                               F.sum("duration_value").alias("total_hours"))
    cust = collapse_min(dims["dim_customer"].select("customer_key", "customer_name"), "customer_key")
    items = work_item_facts.groupBy("project_key").agg(F.sum("actual_cost").alias("work_item_cost"),
                                                       F.count_distinct("work_item_key").alias("work_items"))
    out = (totals.join(proj, "project_key", "left").join(per_fact, "project_key", "left")
           .join(cust, "customer_key", "left").join(items, "project_key", "left"))
    return out.select("project_key", "project_name", "project_type", "project_size", "customer_key",
                      "customer_name", F.col("total_hours").cast("decimal(28,6)").alias("total_hours"),
                      "remaining_hours", "service_hours", "revenue", "hourly_rate", "actual_cost",
                      F.col("work_item_cost").cast(MONEY_RATE).alias("work_item_cost"), "work_items")


# --------------------------------------------------------------------------- roll-ups

def _sum_if(cond: Column, value: str) -> Column:
    """Sum of ``value`` over the rows where ``cond`` holds; 0 if it holds for none."""
    return F.sum(F.when(cond, F.col(value)).otherwise(0))


def project_risk(stg: DataFrame) -> DataFrame:
    """Risk inputs per project (no score): hours by kind, money, unbilled value and row counts."""
    admin = F.col("implementation_type").contains("Internal") | F.col("work_item_name").contains("Admin")
    rework = F.lower("phase").contains("rework")
    hours = "duration_value"

    agg = stg.groupBy("project_id").agg(
        F.min("project_name").alias("project_name"), F.min("customer_id").alias("customer_id"),
        F.sum(hours).alias("total_hours"),
        _sum_if(truthy("regular_hours"), hours).alias("regular_hours"),
        _sum_if(truthy("billable"), hours).alias("billable_hours"),
        _sum_if(F.coalesce(admin, F.lit(False)), hours).alias("admin_hours"),
        _sum_if(F.coalesce(rework, F.lit(False)), hours).alias("rework_hours"),
        F.sum("price_value").alias("price"), F.sum("cost_value").alias("cost"),
        F.sum("work_item_actual_cost").alias("work_item_cost"),
        _sum_if(~truthy("charged"), "price_value").alias("unbilled"),
        F.count_if(F.coalesce(F.trim("comment") != "", F.lit(False))).alias("comments"),
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("phase") == MISSING).alias("unknown_phase_rows"),
        F.sum("project_remaining_hours_spread").alias("remaining_hours"),
        F.sum("project_revenue_spread").alias("revenue"),
        F.sum("project_hourly_rate_spread").alias("hourly_rate"))
    hours_cols = ["total_hours", "regular_hours", "billable_hours", "admin_hours", "rework_hours"]
    money_cols = ["price", "cost", "work_item_cost", "unbilled"]
    return agg.select(
        "project_id", "project_name", "customer_id",
        *[F.col(c).cast("decimal(28,6)").alias(c) for c in hours_cols],
        *[F.col(c).cast(MONEY_RATE).alias(c) for c in money_cols],
        "comments", "rows", "unknown_phase_rows", "remaining_hours", "revenue", "hourly_rate")


def customer_risk(stg: DataFrame, accounts: DataFrame) -> DataFrame:
    """Risk inputs per customer, rolled up through its projects."""
    per_project = stg.groupBy("project_id", "customer_id").agg(
        F.sum("duration_value").alias("total_hours"),
        _sum_if(truthy("billable"), "duration_value").alias("billable_hours"),
        F.sum("price_value").alias("price"), F.sum("cost_value").alias("cost"),
        F.sum("project_revenue_spread").alias("revenue"),
        F.sum("project_remaining_hours_spread").alias("remaining_hours"),
        _sum_if(~truthy("charged"), "price_value").alias("unbilled"))
    per_customer = per_project.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("projects"), F.sum("revenue").alias("revenue"),
        F.sum("remaining_hours").alias("remaining_hours"), F.sum("price").alias("price"),
        F.sum("cost").alias("cost"), F.sum("total_hours").alias("total_hours"),
        F.sum("billable_hours").alias("billable_hours"), F.sum("unbilled").alias("unbilled"))
    names = accounts.select(F.col("account_id").alias("_aid"), F.col("account_name"))
    out = per_customer.join(names, F.col("customer_id") == F.col("_aid"), "left")
    return out.select(
        "customer_id", F.coalesce("account_name", F.lit(MISSING)).alias("customer_name"), "projects",
        "revenue", "remaining_hours", F.col("price").cast(MONEY_RATE).alias("price"),
        F.col("cost").cast(MONEY_RATE).alias("cost"),
        F.col("total_hours").cast("decimal(28,6)").alias("total_hours"),
        F.col("billable_hours").cast("decimal(28,6)").alias("billable_hours"),
        F.col("unbilled").cast(MONEY_RATE).alias("unbilled"))


def project_margin_by_month(stg: DataFrame) -> DataFrame:
    """Billed price less cost per project and month, with the margin on the project's spread revenue beside it.

    Missing money and hours count as 0; ``unpriced_rows`` says how many rows that concerns.
    """
    charged = truthy("charged")
    agg = stg.groupBy("project_id", month_start("created_on").alias("month")).agg(
        F.min("project_name").alias("project_name"), F.sum("duration_value").alias("hours"),
        _sum_if(charged, "price_value").alias("billed"), _sum_if(~charged, "price_value").alias("unbilled"),
        F.sum("cost_value").alias("cost"), F.sum("project_revenue_spread").alias("revenue"),
        F.count_if(F.col("price_value").isNull() | F.col("cost_value").isNull()).alias("unpriced_rows"))
    money = [F.coalesce(c, F.lit(0)).cast(MONEY_RATE).alias(c) for c in ["billed", "unbilled", "cost"]]
    agg = agg.select("project_id", "project_name", "month",
                     F.coalesce("hours", F.lit(0)).cast("decimal(28,6)").alias("hours"), *money, "revenue",
                     "unpriced_rows")
    margin = F.col("billed") - F.col("cost")
    return agg.select(
        "project_id", "project_name", "month", "hours", "billed", "unbilled", "cost",
        margin.cast(MONEY_RATE).alias("margin"), safe_div(margin, F.col("billed")).alias("margin_pct"), "revenue",
        (F.col("revenue") - F.col("cost").cast("double")).alias("revenue_margin"), "unpriced_rows")


RISK_RATIOS = [
    ("rework_share", "rework_hours", "total_hours"),
    ("admin_share", "admin_hours", "total_hours"),
    ("unbilled_share", "unbilled", "price"),
    ("unknown_phase_share", "unknown_phase_rows", "rows"),
]


def project_risk_scores(risk: DataFrame) -> DataFrame:
    """Composite score: mean of the available z-scores of four risk shares; rank 1 = most at risk.

    Means and population deviations come from one global aggregate - eight
    numbers, read once and applied as literals, so no join is needed - and
    the ranking is a distributed sort, not a single-partition window.
    """
    ratios = risk.select("project_id", *[safe_div(n, d).alias(name) for name, n, d in RISK_RATIOS])
    stats = ratios.agg(*[F.avg(name).alias(f"{name}_mean") for name, _, _ in RISK_RATIOS],
                       *[F.stddev_pop(name).alias(f"{name}_sd") for name, _, _ in RISK_RATIOS]).first()
    zs = []
    for name, _, _ in RISK_RATIOS:
        mean, sd = stats[f"{name}_mean"], stats[f"{name}_sd"]
        if mean is None or sd is None or sd == 0:
            z = F.lit(None).cast("double")
        else:
            z = (F.col(name) - F.lit(mean)) / F.lit(sd)
        zs.append(z.alias(f"{name}_z"))
    scored = ratios.select("project_id", *zs)
    z_cols = [F.col(f"{name}_z") for name, _, _ in RISK_RATIOS]
    present = sum(F.when(c.isNotNull(), 1).otherwise(0) for c in z_cols)
    total = sum(F.coalesce(c, F.lit(0.0)) for c in z_cols)
    scored = scored.withColumn("score", F.when(present > 0, total / present))
    return rank_desc(scored, "score", "rank").select(
        "project_id", *[f"{name}_z" for name, _, _ in RISK_RATIOS], "score", "rank")


# --------------------------------------------------------------------------- entry-level reports

def distinct_entries(entries: DataFrame) -> DataFrame:
    """Exact repeats collapse to one row (re-sent rows are identical copies)."""
    return entries.dropDuplicates()


def utilization_by_person_month(entries: DataFrame, work_items: DataFrame, staff: DataFrame) -> DataFrame:
    wi = work_items.select(F.col("work_item_id").alias("_wi"), F.col("billable").alias("_billable"),
                           F.col("project_id").alias("_wproj"))
    projects = work_items.select(F.col("work_item_id").alias("_pid"), F.col("name").alias("_pname"))
    e = distinct_entries(entries).join(wi, F.col("work_item_id") == F.col("_wi"), "left")
    e = e.join(projects, F.col("_wproj") == F.col("_pid"), "left")
    billable = truthy("_billable")
    internal = F.coalesce(F.col("_pname").startswith("Internal"), F.lit(False))
    agg = (e.groupBy(F.col("created_by").alias("staff_id"), month_start("created_on").alias("month"))
           .agg(F.sum("duration_value").alias("hours"),
                F.sum(F.when(billable, F.col("duration_value")).otherwise(F.lit(0))).alias("billable_hours"),
                F.sum(F.when(internal, F.col("duration_value")).otherwise(F.lit(0))).alias("internal_hours")))
    names = staff.select(F.col("staff_id").alias("_sid"), "display_name")
    out = agg.join(names, F.col("staff_id") == F.col("_sid"), "left")
    return out.select("staff_id", "display_name", "month",
                      F.col("hours").cast("decimal(28,6)").alias("hours"),
                      F.col("billable_hours").cast("decimal(28,6)").alias("billable_hours"),
                      F.col("internal_hours").cast("decimal(28,6)").alias("internal_hours"),
                      safe_div("billable_hours", "hours").alias("billable_share"))


DEFAULT_BURN_AS_OF = dt.datetime(2026, 7, 1)


def _entry_project(entries: DataFrame, work_items: DataFrame) -> DataFrame:
    wi = work_items.select(F.col("work_item_id").alias("_wi"), F.col("project_id").alias("_wproj"))
    e = entries.join(wi, F.col("work_item_id") == F.col("_wi"), "left")
    return e.withColumn("effective_project_id", F.coalesce(F.col("_wproj"), F.col("project_id"))).drop("_wi", "_wproj")


def project_burn(entries: DataFrame, work_items: DataFrame, as_of: dt.datetime = DEFAULT_BURN_AS_OF) -> DataFrame:
    """Hours booked before ``as_of`` against planned service hours, per project."""
    cutoff = ts_lit(as_of)
    booked = (_entry_project(distinct_entries(entries).where(F.col("created_on") < cutoff), work_items)
              .groupBy("effective_project_id").agg(F.sum("duration_value").alias("_booked")))
    projects = work_items.where(F.col("kind") == "Project")
    out = projects.join(booked, projects.work_item_id == booked.effective_project_id, "left")
    bk = F.coalesce(F.col("_booked"), F.lit(0)).cast("decimal(28,6)")
    planned = F.col("total_services_hours")
    return out.select(
        F.col("work_item_id").alias("project_id"), F.col("name").alias("project_name"),
        bk.alias("booked_hours"), planned.alias("planned_hours"),
        F.col("remaining_services_hours"), safe_div(bk, planned).alias("burn"),
        F.when(planned.isNotNull(), bk > planned).alias("over_plan"),
        F.datediff(F.to_date("due_date"), F.lit(as_of.date())).alias("days_to_due"))


def late_time_entries(entries: DataFrame, work_items: DataFrame) -> DataFrame:
    """Entries created after their project's due date."""
    e = _entry_project(distinct_entries(entries), work_items)
    projects = work_items.select(F.col("work_item_id").alias("_pid"), F.col("due_date"))
    out = e.join(projects, F.col("effective_project_id") == F.col("_pid"), "inner")
    out = out.where(F.col("due_date").isNotNull() & (F.col("created_on") > F.col("due_date")))
    return out.select("entry_id", F.col("effective_project_id").alias("project_id"), "created_on", "due_date",
                      F.datediff(F.to_date("created_on"), F.to_date("due_date")).alias("days_late"),
                      "duration_value")


def fx_rate_conflicts(fx_rates: DataFrame, entries: DataFrame) -> DataFrame:
    """Currency symbols with several or missing rates, and entry currencies without a rate."""
    rates = fx_rates.groupBy("currency").agg(
        F.count(F.lit(1)).alias("rates"), F.count("rate").alias("non_null_rates"),
        F.min("rate").alias("min_rate"), F.max("rate").alias("max_rate"))
    used = (entries.where(F.col("billing_currency").isNotNull())
            .groupBy(F.col("billing_currency").alias("currency")).agg(F.count(F.lit(1)).alias("entries")))
    out = rates.join(used, "currency", "full").where(F.col("currency").isNotNull())
    rates_n = F.coalesce("rates", F.lit(0)).cast("bigint")
    non_null = F.coalesce("non_null_rates", F.lit(0)).cast("bigint")
    issue = (F.when(non_null == 0, "missing").when(F.col("min_rate") != F.col("max_rate"), "conflict")
             .otherwise("ok"))
    return out.select("currency", rates_n.alias("rates"), non_null.alias("non_null_rates"), "min_rate", "max_rate",
                      F.coalesce("entries", F.lit(0)).cast("bigint").alias("entries"), issue.alias("issue"))


def approx_hours_quantiles(entries: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, p90 and p99 entry durations per project (rank error about 1/accuracy)."""
    e = distinct_entries(entries).where(F.col("duration_value").isNotNull())
    q = F.percentile_approx(F.col("duration_value").cast("double"), [0.5, 0.9, 0.99], accuracy)
    return (e.groupBy("project_id").agg(F.count(F.lit(1)).alias("entries"), q.alias("_q"))
            .select("project_id", "entries", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                    F.col("_q")[2].alias("p99")))


# --------------------------------------------------------------------------- table entry points

def run_stage_timesheets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return staged_table(spark, tables_dir, refresh=True).select(*STAGE_COLUMNS)


def _star_parts(spark: SparkSession, tables_dir: str):
    stg = staged_table(spark, tables_dir)
    dims = {"dim_project": dim_project(stg), "dim_work_item": dim_work_item(stg),
            "dim_customer": dim_customer(stg), "dim_currency": dim_currency(stg), "dim_user": dim_user(stg)}
    return stg, dims


def run_timesheet_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return timesheet_report(staged_table(spark, tables_dir))


def run_dim_currency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dim_currency(staged_table(spark, tables_dir))


def run_dim_customer(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dim_customer(staged_table(spark, tables_dir))


def run_dim_project(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dim_project(staged_table(spark, tables_dir))


def run_dim_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dim_user(staged_table(spark, tables_dir))


def run_dim_work_item(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dim_work_item(staged_table(spark, tables_dir))


def run_fact_timesheet(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fact_timesheet(staged_table(spark, tables_dir))


def run_fact_work_item(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fact_work_item(staged_table(spark, tables_dir))


def run_fact_project_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fact_project_totals(staged_table(spark, tables_dir))


def run_timesheet_star(spark: SparkSession, tables_dir: str) -> DataFrame:
    stg, dims = _star_parts(spark, tables_dir)
    return timesheet_star(fact_timesheet(stg), dims)


def run_project_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    stg, dims = _star_parts(spark, tables_dir)
    return project_totals(fact_timesheet(stg), dims, fact_project_totals(stg), fact_work_item(stg))


def run_project_risk(spark: SparkSession, tables_dir: str) -> DataFrame:
    return project_risk(staged_table(spark, tables_dir))


def run_customer_risk(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customer_risk(staged_table(spark, tables_dir), load(spark, tables_dir, "accounts"))


def run_project_margin_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return project_margin_by_month(staged_table(spark, tables_dir))


def run_project_risk_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return project_risk_scores(project_risk(staged_table(spark, tables_dir)))


def run_utilization_by_person_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return utilization_by_person_month(load(spark, tables_dir, "time_entries"), load(spark, tables_dir, "work_items"),
                                       load(spark, tables_dir, "staff"))


def run_project_burn(spark: SparkSession, tables_dir: str, as_of: dt.date = DEFAULT_BURN_AS_OF.date()) -> DataFrame:
    return project_burn(load(spark, tables_dir, "time_entries"), load(spark, tables_dir, "work_items"),
                        dt.datetime.combine(as_of, dt.time()))


def run_late_time_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return late_time_entries(load(spark, tables_dir, "time_entries"), load(spark, tables_dir, "work_items"))


def run_fx_rate_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fx_rate_conflicts(load(spark, tables_dir, "fx_rates"), load(spark, tables_dir, "time_entries"))


def run_approx_hours_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_hours_quantiles(load(spark, tables_dir, "time_entries"))


def work_item_hours_rollup(work_items: DataFrame, entries: DataFrame) -> DataFrame:
    """Own hours and subtree hours (own plus every descendant's, each once) of each work item, with root and depth."""
    own = (distinct_entries(entries).groupBy("work_item_id").agg(F.sum("duration_value").alias("own")))
    items = work_items.select(F.col("work_item_id").alias("id"), "parent_id")
    chains = ancestor_chains(items)
    tops = chains.groupBy("item").agg(F.max_by("ancestor", "depth").alias("root_id"),
                                      F.max("depth").cast("int").alias("depth"))
    with_hours = chains.join(own, chains.item == own.work_item_id, "inner")
    subtree = with_hours.groupBy("ancestor").agg(F.sum("own").alias("subtree"))
    out = (items.join(tops, items.id == tops.item, "left")
           .join(own, items.id == own.work_item_id, "left")
           .join(subtree, items.id == subtree.ancestor, "left"))
    return out.select(F.col("id").alias("work_item_id"), "root_id", "depth",
                      F.coalesce("own", F.lit(0)).cast("decimal(28,6)").alias("own_hours"),
                      F.coalesce("subtree", F.lit(0)).cast("decimal(28,6)").alias("subtree_hours"))


def run_work_item_hours_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return work_item_hours_rollup(load(spark, tables_dir, "work_items"), load(spark, tables_dir, "time_entries"))
