"""Customer reports that bring several areas together.

Account overview, services backlog, aged receivables, profitability of organisations and products to offer next.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyframe.functions.columns import date_lit, fiscal_year, month_end, truthy
from tallyframe.operators.joins import collapse_min
from tallyframe.operators.periods import closed_month_end, month_ends_between
from tallyframe.plans.ledger import DEFAULT_AS_OF, income_by_party
from tallyframe.plans.projects import customer_risk, staged_table
from tallyframe.plans.sales import account_name_clusters, latest_account_case, normalised_name
from tallyframe.session import checkpointed
from tallyframe.sources.tables import load

# Balances this near to 0 are settled: amounts are cents held as doubles.
SETTLED = 0.005


def customer_overview(accounts: DataFrame, deals: DataFrame, stg: DataFrame) -> DataFrame:
    """One row per real account: won and open deals, cancelled revenue and services work.

    Deals and staged timesheets are summed per account before they are joined,
    so an account with many deals costs one partial row per task.
    """
    won, lost = F.col("stage") == "Closed Won", F.col("stage") == "Closed Lost"
    still_open = ~F.coalesce(won | lost, F.lit(False))
    sales = deals.groupBy("account_id").agg(
        F.count_if(won).alias("won_deals"), F.sum(F.when(won, F.col("total_amount"))).alias("won_amount"),
        F.max(F.when(won, F.col("close_date"))).alias("last_won_on"), F.count_if(still_open).alias("open_deals"),
        F.sum(F.when(still_open, F.col("total_amount"))).alias("open_amount"))
    cancelled = latest_account_case(accounts).select("account_id", F.col("cancellation_arr").alias("cancelled_arr"))
    services = customer_risk(stg, accounts).select(
        F.col("customer_id").alias("account_id"), "projects", "total_hours", "price", "cost", "unbilled")
    real = accounts.where(F.col("is_test") == "false").select("account_id", "account_name", "total_arr")
    out = real.join(sales, "account_id", "left").join(cancelled, "account_id", "left").join(services, "account_id", "left")

    def filled(name: str, kind: str):
        return F.coalesce(name, F.lit(0)).cast(kind).alias(name)

    return out.select(
        "account_id", "account_name", "total_arr", filled("won_deals", "bigint"), filled("won_amount", "decimal(28,2)"),
        "last_won_on", filled("open_deals", "bigint"), filled("open_amount", "decimal(28,2)"), "cancelled_arr",
        filled("projects", "bigint"), "total_hours", "price", "cost", "unbilled")


def receivables_aging(invoices: DataFrame, receipts: DataFrame, customers: DataFrame, as_of: dt.date) -> DataFrame:
    """What each customer owes at ``as_of``, by how many days it is overdue.

    ``invoices`` hold invoice_id, customer_id, amount, invoiced_on and due_on; ``receipts`` invoice_id, amount and
    received_on; ``customers`` customer_id and customer_name.  Invoices and receipts that are undated or later than
    ``as_of`` are left out, missing amounts are 0, and customers whose invoices are all settled have no row.
    """
    paid = (receipts.where(F.col("received_on") <= date_lit(as_of)).groupBy("invoice_id")
            .agg(F.sum("amount").alias("_paid")))
    balance = F.coalesce("amount", F.lit(0.0)) - F.coalesce("_paid", F.lit(0.0))
    unsettled = (invoices.where(F.col("invoiced_on") <= date_lit(as_of)).join(paid, "invoice_id", "left")
                 .select("customer_id", balance.alias("balance"), F.datediff(date_lit(as_of), "due_on").alias("late"))
                 .where(F.abs("balance") > SETTLED))
    late, owed = F.col("late"), F.col("balance") > 0
    classes = {
        "not_due": owed & (late <= 0), "days_1_30": owed & late.between(1, 30), "days_31_60": owed & late.between(31, 60),
        "days_61_90": owed & late.between(61, 90), "days_over_90": owed & (late > 90), "credit": ~owed}
    aged = unsettled.groupBy("customer_id").agg(
        F.count_if(owed).alias("open_invoices"),
        *[F.sum(F.when(held, F.col("balance")).otherwise(0.0)).alias(name) for name, held in classes.items()])
    names = collapse_min(customers.select("customer_id", "customer_name"), "customer_id")
    return aged.join(names, "customer_id", "left").select(
        "customer_id", "customer_name", "open_invoices", *classes, sum(F.col(c) for c in classes).alias("total"))


def run_customer_overview(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customer_overview(load(spark, tables_dir, "accounts"), load(spark, tables_dir, "deals"),
                             staged_table(spark, tables_dir))


def services_backlog(deals: DataFrame, stg: DataFrame, accounts: DataFrame, as_of: dt.date) -> DataFrame:
    """Service hours sold but not yet delivered, per customer and month end, from its first month to the last closed one.

    Won deals and staged timesheet rows are summed per customer and month first; months without either come from
    a bounded sequence, and the running totals hold one row a month.
    """
    hours, closed = "decimal(28,6)", date_lit(as_of.replace(day=1))

    def monthly(df: DataFrame, customer: str, day: str, **sums: Column) -> DataFrame:
        rows = df.where(F.col(customer).isNotNull() & (F.col(day) < closed))
        return rows.select(F.col(customer).alias("customer_id"), month_end(day).alias("month"), *[F.coalesce(c, F.lit(0)).cast(hours).alias(n) for n, c in sums.items()])

    sold = monthly(deals.where(F.col("stage") == "Closed Won"), "account_id", "close_date", sold_hours=F.col("service_hours"), delivered_hours=F.lit(0))
    delivered = monthly(stg, "customer_id", "created_on", sold_hours=F.lit(0), delivered_hours=F.col("duration_value"))
    names = ["sold_hours", "delivered_hours"]
    sums = sold.unionByName(delivered).groupBy("customer_id", "month").agg(*[F.sum(n).cast(hours).alias(n) for n in names])
    per_customer = sums.groupBy("customer_id").agg(
        F.min("month").alias("_first"), F.map_from_entries(F.collect_list(F.struct("month", F.struct(*names)))).alias("_by"))
    months = per_customer.select("customer_id", "_by", F.explode(month_ends_between(F.col("_first"), F.lit(closed_month_end(as_of)))).alias("month"))
    zero, so_far = F.lit(0).cast(hours), Window.partitionBy("customer_id").orderBy("month")
    dense = months.select("customer_id", "month", *[F.coalesce(F.element_at("_by", F.col("month"))[n], zero).alias(n) for n in names])
    totals = dense.select("*", F.sum("sold_hours").over(so_far).cast(hours).alias("sold_to_date"), F.sum("delivered_hours").over(so_far).cast(hours).alias("delivered_to_date"))
    return totals.join(accounts.select(F.col("account_id").alias("customer_id"), "account_name"), "customer_id", "left").select(
        "customer_id", "account_name", "month", *names, "sold_to_date", "delivered_to_date",
        (F.col("sold_to_date") - F.col("delivered_to_date")).cast("decimal(29,6)").alias("backlog"))


def run_services_backlog(spark: SparkSession, tables_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    return services_backlog(load(spark, tables_dir, "deals"), staged_table(spark, tables_dir), load(spark, tables_dir, "accounts"), as_of)


def organisation_profitability(ledger: DataFrame, chart: DataFrame, accounts: DataFrame, deals: DataFrame, stg: DataFrame,
                               as_of: dt.date) -> DataFrame:
    """Ledger revenue, won deals and services cost per customer organisation and fiscal year.

    An organisation is a cluster of accounts that share a name or short name.  Ledger parties are found by account
    name first, then by short name; deals and staged timesheets by account.  What belongs to no account is kept
    under a NULL cluster.  Every source is summed to parties or accounts before it meets the clusters.
    """
    clusters = checkpointed(account_name_clusters(accounts).select("account_id", "cluster_id"))
    named = accounts.select("account_id", F.explode(F.array(
        F.struct(F.lit(0).alias("order"), normalised_name(F.col("account_name")).alias("name")),
        F.struct(F.lit(1).alias("order"), normalised_name(F.col("short_name")).alias("name")))).alias("n"))
    by_name = (named.where(F.col("n.name").isNotNull()).join(clusters, "account_id").groupBy(F.col("n.name").alias("name"))
               .agg(F.min_by("cluster_id", F.struct("n.order", "cluster_id")).alias("cluster_id")))
    measures = {"revenue": "decimal(28,2)", "won_amount": "decimal(28,2)", "hours": "decimal(28,6)", "services_cost": "decimal(38,8)"}

    def part(df: DataFrame, year: Column, **found: str) -> DataFrame:
        sums = [F.coalesce(F.col(found[n]) if n in found else F.lit(None), F.lit(0)).cast(kind).alias(n) for n, kind in measures.items()]
        return df.select("cluster_id", year.alias("fiscal_year"), *sums)

    def per_account(df: DataFrame, customer: str, day: str, **values: str) -> DataFrame:
        sums = (df.where(F.col(day) < date_lit(as_of.replace(day=1)))
                .groupBy(F.col(customer).alias("account_id"), fiscal_year(day).alias("year"))
                .agg(*[F.sum(v).alias(n) for n, v in values.items()]))
        return part(sums.join(clusters, "account_id", "left"), F.col("year"), **{n: n for n in values})

    parties = income_by_party(ledger, chart, as_of).where(F.col("account_group") == "Revenue").withColumn("name", normalised_name(F.col("party")))
    rows = (part(parties.join(by_name, "name", "left"), F.substr("fiscal_year", F.lit(3)).cast("int"), revenue="amount")
            .unionByName(per_account(deals.where(F.col("stage") == "Closed Won"), "account_id", "close_date", won_amount="total_amount"))
            .unionByName(per_account(stg, "customer_id", "created_on", hours="duration_value", services_cost="cost_value")))
    sums = rows.groupBy("cluster_id", "fiscal_year").agg(*[F.sum(n).cast(kind).alias(n) for n, kind in measures.items()])
    # Two digits fewer keep the difference at eight decimals.
    return sums.withColumn("margin", (F.col("revenue") - F.col("services_cost").cast("decimal(36,8)")).cast("decimal(38,8)"))


def run_organisation_profitability(spark: SparkSession, tables_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    ledger, chart, accounts, deals = (load(spark, tables_dir, t) for t in ["ledger_entries", "account_map", "accounts", "deals"])
    return organisation_profitability(ledger, chart, accounts, deals, staged_table(spark, tables_dir), as_of)


def cross_sell_candidates(accounts: DataFrame, deals: DataFrame, lines: DataFrame) -> DataFrame:
    """Products that a customer lacks but owners of its products have, ranked by the share of those owners.

    Customers with the same products get the same suggestions, so all work is done once per distinct set of products
    and weighted by its customers.  A set is bounded by the product catalogue, however many deals a customer has.
    """
    won = deals.where(F.col("stage") == "Closed Won").join(accounts.where(F.col("is_test") == "false"), "account_id", "left_semi")
    sold = lines.where(~truthy("deleted")).select("deal_id", "product_name").distinct()
    owned = checkpointed(won.select("account_id", "deal_id").join(sold, "deal_id").groupBy("account_id")
                         .agg(F.sort_array(F.collect_set("product_name")).alias("owned")))
    sets = owned.groupBy("owned").agg(F.count(F.lit(1)).alias("customers")).withColumn("because_of", F.explode("owned"))
    both = (sets.select("because_of", "customers", F.explode("owned").alias("product_name"))
            .groupBy("because_of", "product_name").agg(F.sum("customers").alias("customers")))
    owners = both.where(F.col("because_of") == F.col("product_name")).select("product_name", F.col("customers").alias("owners"))
    confidence = both.join(owners.withColumnRenamed("product_name", "because_of"), "because_of").select(
        "because_of", "product_name", (F.col("customers") / F.col("owners")).alias("score"))
    best = (sets.select("owned", "because_of").join(confidence, "because_of")
            .where(~F.array_contains("owned", F.col("product_name"))).groupBy("owned", "product_name")
            .agg(F.min(F.struct((-F.col("score")).alias("less"), "because_of")).alias("best")))
    rank = F.row_number().over(Window.partitionBy("owned").orderBy("best.less", "product_name"))
    ranked = best.join(owners, "product_name").select("owned", "product_name", (-F.col("best.less")).alias("score"), "best.because_of", "owners", rank.alias("rank"))
    return owned.join(ranked, "owned").drop("owned")


def run_cross_sell_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cross_sell_candidates(*(load(spark, tables_dir, t) for t in ["accounts", "deals", "deal_lines"]))
