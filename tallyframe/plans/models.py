"""Predictive and review jobs: deal win chances, bookings and revenue forecasts, account churn, chart mappings, timesheet anomalies.

Models are Spark ML pipelines (distributed fitting through aggregated
gradients), and the forecast and anomaly rules are plain grouped aggregates
joined back, so none of these jobs gathers data on the driver or in one task.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.functions.columns import NO_DEPARTMENT, account_number_of, month_index
from tallyframe.plans import ledger
from tallyframe.plans.projects import distinct_entries
from tallyframe.plans.sales import eligible_cases
from tallyframe.session import checkpointed, stage_path
from tallyframe.sources.tables import load


def _signed_log(c: Column) -> Column:
    """Sign-preserving log scale for money, NULL read as 0."""
    v = F.coalesce(c.cast("double"), F.lit(0.0))
    return F.signum(v) * F.log1p(F.abs(v))


def classifier(categorical: list[str], numeric: list[str], label: str = "label") -> Pipeline:
    """Logistic regression over one-hot categories and standardised numbers (unseen categories kept)."""
    indexers = [StringIndexer(inputCol=c, outputCol=f"{c}_ix", handleInvalid="keep") for c in categorical]
    encoder = OneHotEncoder(inputCols=[f"{c}_ix" for c in categorical],
                            outputCols=[f"{c}_oh" for c in categorical], handleInvalid="keep")
    numbers = VectorAssembler(inputCols=numeric, outputCol="_num", handleInvalid="keep")
    scaler = StandardScaler(inputCol="_num", outputCol="_num_std", withMean=True, withStd=True)
    features = VectorAssembler(inputCols=[f"{c}_oh" for c in categorical] + ["_num_std"], outputCol="features")
    model = LogisticRegression(featuresCol="features", labelCol=label, maxIter=50, regParam=0.01,
                               elasticNetParam=0.0)
    return Pipeline(stages=[*indexers, encoder, numbers, scaler, features, model])


def fitted(pipeline: Pipeline, rows: DataFrame) -> PipelineModel:
    """``pipeline``, whose last stage is a logistic regression, fitted on ``rows`` and ready to score in any session.

    A regression just fitted holds a summary of its training, and with it the session, which every scoring task would
    be sent.  That fails once any query of the session was observed.  The stored regression has no summary.
    """
    *before, regression = pipeline.fit(rows).stages
    path = stage_path(rows.sparkSession, "models", uuid.uuid4().hex)
    regression.save(path)
    return PipelineModel([*before, LogisticRegressionModel.load(path)])


def probability_of_one(scored: DataFrame, name: str) -> Column:
    return vector_to_array(F.col("probability"))[1].alias(name)


# --------------------------------------------------------------------------- deal win model

DEAL_CATEGORIES = ["order_type", "record_type", "currency", "region"]
DEAL_NUMBERS = ["term", "beds_n", "amount", "arr", "revenue", "software", "services", "ramp", "close_month",
                "days_open"]


def deal_features(deals: DataFrame, *also: Column) -> DataFrame:
    """Model inputs of a deal, beside the columns ``also``; stage and lost reason are never used."""
    return deals.select(
        "deal_id", "stage", *also,
        *[F.coalesce(F.col(c), F.lit("(none)")).alias(c) for c in DEAL_CATEGORIES],
        F.coalesce("subscription_term", F.lit(0)).cast("double").alias("term"),
        F.log1p(F.greatest(F.coalesce("beds", F.lit(0)), F.lit(0)).cast("double")).alias("beds_n"),
        _signed_log(F.col("total_amount")).alias("amount"), _signed_log(F.col("current_arr")).alias("arr"),
        _signed_log(F.col("total_revenue")).alias("revenue"), _signed_log(F.col("software_net")).alias("software"),
        _signed_log(F.col("services_net")).alias("services"), _signed_log(F.col("full_ramp_value")).alias("ramp"),
        F.coalesce(F.month("close_date"), F.lit(0)).cast("double").alias("close_month"),
        F.coalesce(F.datediff("close_date", F.to_date("created_at")), F.lit(0)).cast("double").alias("days_open"))


def labelled_deals(deals: DataFrame) -> DataFrame:
    feats = deal_features(deals)
    return (feats.where(F.col("stage").isin("Closed Won", "Closed Lost"))
            .withColumn("label", (F.col("stage") == "Closed Won").cast("double")))


def fit_deal_model(train: DataFrame):
    return fitted(classifier(DEAL_CATEGORIES, DEAL_NUMBERS), train)


def deal_win_model(deals: DataFrame) -> DataFrame:
    """Chance that each open deal is won, from a model trained on closed deals."""
    model = fit_deal_model(labelled_deals(deals))
    open_deals = deal_features(deals).where(~F.coalesce(F.col("stage").isin("Closed Won", "Closed Lost"),
                                                        F.lit(False)))
    scored = model.transform(open_deals)
    return scored.select("deal_id", probability_of_one(scored, "win_probability"))


def bookings_forecast(deals: DataFrame) -> DataFrame:
    """Won bookings and what open deals are likely to add, per close month and currency.

    Each open deal counts with its chance of being won, learned from the closed deals (an even chance while none is closed).
    """
    known = labelled_deals(deals)
    month, amount = F.trunc("close_date", "month").alias("month"), F.coalesce("total_amount", F.lit(0))
    rows = deal_features(deals.where(~F.coalesce(F.col("stage") == "Closed Lost", F.lit(False))), month,
                         F.col("currency").alias("in_currency"), amount.alias("value"))
    won = F.coalesce(F.col("stage") == "Closed Won", F.lit(False))
    if known.isEmpty():
        scored = rows.withColumn("chance", F.lit(0.5))
    else:
        scored = fit_deal_model(known).transform(rows)
        scored = scored.select("*", probability_of_one(scored, "chance"))

    def total(c: Column, kept: Column) -> Column:
        return F.sum(F.when(kept, c).otherwise(F.lit(0)))

    money, chance = "decimal(28,2)", F.col("chance")
    sums = scored.groupBy("month", F.col("in_currency").alias("currency")).agg(
        total(F.col("value"), won).cast(money).alias("won_amount"), F.count_if(~won).alias("open_deals"),
        total(F.col("value"), ~won).cast(money).alias("open_amount"), total(chance, ~won).alias("expected_deals"),
        total(chance * F.col("value").cast("double"), ~won).alias("expected_amount"))
    return sums.withColumn("forecast", F.col("won_amount").cast("double") + F.col("expected_amount"))


# --------------------------------------------------------------------------- chart mapping suggestions

CHART_KEY = ["number", "department", "type"]


def likely_value(keys: DataFrame, chart: DataFrame, column: str) -> DataFrame:
    """``keys`` with the likeliest value of a chart column and its probability, by naive Bayes.

    Some account numbers have one value everywhere, others follow the department, so the shares of each value among
    the chart rows of the number and among those of the department are multiplied.  Rows are gathered as counts by
    value, of which a chart has a few dozen.  Spellings that differ in case count as one value.  Keys that share
    neither number nor type with the chart get NULL and 0.
    """
    # Keys of a map can't be NULL, so a value is written behind a mark and a missing one as empty text.
    rows = chart.select(*CHART_KEY, F.coalesce(F.concat(F.lit("="), F.lower(column)), F.lit("")).alias("value"), column).distinct()
    found = keys
    for name, by in {"of_number": ["number"], "of_department": ["department", "type"], "of_type": ["type"]}.items():
        counts = rows.groupBy(*by, "value").agg(F.count(F.lit(1)).alias("n"))
        found = found.join(counts.groupBy(*by).agg(F.map_from_entries(F.collect_list(F.struct("value", "n"))).alias(name)), by, "left")

    def share(counts: str, value: Column, weight: float, expected: Column) -> Column:
        seen = F.coalesce(F.try_element_at(counts, value), F.lit(0))
        rows_seen = F.coalesce(F.aggregate(F.map_values(counts), F.lit(0).cast("long"), lambda a, b: a + b), F.lit(0))
        return (seen + weight * expected) / (rows_seen + weight)

    def score(value: Column) -> Column:
        usual = share("of_type", value, 0.1, 1 / F.size("values"))
        return share("of_number", value, 0.1, usual) * share("of_department", value, 0.5, usual) / usual

    none = F.array().cast("array<string>")
    values = F.array_union(F.coalesce(F.map_keys("of_number"), none), F.coalesce(F.map_keys("of_type"), none))
    scored = found.withColumn("values", values).withColumn("scores", F.transform("values", lambda v: F.struct(score(v).alias("score"), v.alias("value"))))
    best = scored.select(*CHART_KEY, F.array_max("scores").alias("best"), F.aggregate("scores", F.lit(0.0), lambda a, s: a + s["score"]).alias("sum"))
    spelt = rows.groupBy("value").agg(F.min(column).alias(column))
    return best.select("*", F.col("best.value").alias("value")).join(spelt, "value", "left").select(
        *CHART_KEY, column, F.coalesce(F.try_divide("best.score", "sum"), F.lit(0.0)).alias(f"{column}_chance"))


def chart_mapping_suggestions(entries: DataFrame, chart: DataFrame) -> DataFrame:
    """A functional line and rollup for every group of postings that the chart of accounts doesn't cover.

    Where only spaces around the account text or its case keep it from matching, the matching chart row is suggested with
    confidence 1; elsewhere the likeliest values are, with the probability of the line.
    """
    keyed = [F.lower(F.trim("account_number")).alias("number"), "department", F.col("acct_type").alias("type")]
    known = chart.select(*keyed, "functional_line", "account_rollup")
    groups = checkpointed(ledger.ledger_unmapped_postings(entries, chart).select(
        "account", F.col("department").alias("posted_department"), "account_type", "entries", "amount",
        F.coalesce(F.lower(account_number_of(F.trim("account"))), F.lit("")).alias("number"),
        F.coalesce("department", F.lit(NO_DEPARTMENT)).alias("department"), F.coalesce("account_type", F.lit("")).alias("type")))
    exact = known.groupBy(*CHART_KEY).agg(F.min(F.struct("functional_line", "account_rollup")).alias("row"))
    keys = groups.select(*CHART_KEY).distinct()
    found = groups.join(exact, CHART_KEY, "left")
    for column in ["functional_line", "account_rollup"]:
        found = found.join(likely_value(keys, known, column), CHART_KEY, "left")
    matches = F.col("row").isNotNull()
    return found.select(
        "account", F.col("posted_department").alias("department"), "account_type", "entries", "amount",
        *[F.when(matches, F.col(f"row.{c}")).otherwise(F.col(c)).alias(c) for c in ["functional_line", "account_rollup"]],
        F.when(matches, 1.0).otherwise(F.col("functional_line_chance")).alias("confidence"))


# --------------------------------------------------------------------------- account churn model

CHURN_CATEGORIES = ["tier_id", "region_id", "status_id"]
CHURN_NUMBERS = ["beds_n", "arr", "age_days", "deals", "won", "lost", "won_amount", "open_cases", "retained_cases",
                 "hours", "entries"]


def account_churn_features(accounts: DataFrame, deals: DataFrame, entries: DataFrame,
                           work_items: DataFrame, as_of: dt.date) -> DataFrame:
    """Per account: profile, deal history, support cases (other than cancellations) and services hours.

    The label is whether the account has a closed, cancelled case; cancelled
    cases themselves are left out of the features.
    """
    cases = accounts.select("account_id", F.explode("cases").alias("c")).select("account_id", "c.closed_type")
    case_feats = cases.groupBy("account_id").agg(
        F.count_if(F.col("closed_type").startswith("Open")).alias("open_cases"),
        F.count_if(F.col("closed_type") == "Closed - Retained").alias("retained_cases"))
    cancelled = (eligible_cases(accounts).where(F.col("closed_type") == "Closed - Cancelled")
                 .select("account_id").distinct().withColumn("label", F.lit(1.0)))
    won = F.col("stage") == "Closed Won"
    deal_feats = deals.groupBy("account_id").agg(
        F.count(F.lit(1)).alias("deals"), F.count_if(won).alias("won"),
        F.count_if(F.col("stage") == "Closed Lost").alias("lost"),
        F.sum(F.when(won, F.col("total_amount"))).alias("won_amount"))
    links = work_items.select(F.col("work_item_id").alias("project_id"), F.explode("customer_links").alias("l")) \
        .select("project_id", F.col("l.account_id").alias("account_id")).distinct()
    item_project = work_items.select(F.col("work_item_id").alias("_wi"), F.col("project_id").alias("_wp"))
    hours = (distinct_entries(entries).join(item_project, F.col("work_item_id") == F.col("_wi"), "left")
             .select(F.coalesce("_wp", "project_id").alias("project_id"), "duration_value")
             .join(links, "project_id")
             .groupBy("account_id").agg(F.sum("duration_value").alias("hours"), F.count(F.lit(1)).alias("entries")))
    base = accounts.select(
        "account_id", *[F.coalesce(F.col(c), F.lit("(none)")).alias(c) for c in CHURN_CATEGORIES],
        F.log1p(F.greatest(F.coalesce("beds", F.lit(0)), F.lit(0)).cast("double")).alias("beds_n"),
        _signed_log(F.col("total_arr")).alias("arr"),
        F.coalesce(F.datediff(F.lit(as_of), F.to_date("created_at")), F.lit(0)).cast("double").alias("age_days"))
    out = (base.join(case_feats, "account_id", "left").join(deal_feats, "account_id", "left")
           .join(hours, "account_id", "left").join(cancelled, "account_id", "left"))
    filled = {c: F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c)
              for c in ["open_cases", "retained_cases", "deals", "won", "lost", "hours", "entries"]}
    return out.select("account_id", *CHURN_CATEGORIES, "beds_n", "arr", "age_days", *filled.values(),
                      _signed_log(F.col("won_amount")).alias("won_amount"),
                      F.coalesce("label", F.lit(0.0)).alias("label"))


def account_churn_model(accounts: DataFrame, deals: DataFrame, entries: DataFrame, work_items: DataFrame,
                        as_of: dt.date = ledger.DEFAULT_AS_OF) -> DataFrame:
    """Churn probability of every account, with whether it has already cancelled."""
    feats = account_churn_features(accounts, deals, entries, work_items, as_of)
    model = fitted(classifier(CHURN_CATEGORIES, CHURN_NUMBERS), feats)
    scored = model.transform(feats)
    return scored.select("account_id", (F.col("label") == 1.0).alias("cancelled"),
                         probability_of_one(scored, "churn_probability"))


# --------------------------------------------------------------------------- revenue forecast

FORECAST_MONTHS = 12


def revenue_forecast(dense: DataFrame, horizon: int = FORECAST_MONTHS) -> DataFrame:
    """Next ``horizon`` months of signed amount per account group: linear trend plus month-of-year effect.

    Fitting is closed-form from grouped sums (covariance over variance of the
    month index), so it runs as two small aggregates over the monthly totals;
    the band is the trend +/- 1.96 residual standard deviations.
    """
    monthly = dense.groupBy("account_group", "month").agg(F.sum("amount").cast("double").alias("y"))
    monthly = monthly.withColumn("t", month_index("month").cast("double"))
    fit = monthly.groupBy("account_group").agg(
        F.covar_pop("t", "y").alias("cov"), F.var_pop("t").alias("var"), F.avg("t").alias("t0"),
        F.avg("y").alias("y0"), F.max("month").alias("last_month"))
    fit = fit.withColumn("slope", F.coalesce(F.try_divide("cov", F.nullif("var", F.lit(0.0))), F.lit(0.0)))
    fit = fit.withColumn("intercept", F.col("y0") - F.col("slope") * F.col("t0"))
    resid = (monthly.join(fit.select("account_group", "slope", "intercept"), "account_group")
             .withColumn("r", F.col("y") - (F.col("intercept") + F.col("slope") * F.col("t")))
             .withColumn("moy", F.month("month")))
    seasonal = resid.groupBy("account_group", "moy").agg(F.avg("r").alias("season"))
    spread = resid.groupBy("account_group").agg(F.stddev_pop("r").alias("sigma"))
    ahead = fit.select("account_group", "slope", "intercept", F.explode(F.sequence(
        F.lit(1), F.lit(horizon))).alias("step"), "last_month")
    ahead = ahead.withColumn("month", F.last_day(F.add_months("last_month", F.col("step"))))
    ahead = ahead.withColumn("t", month_index("month").cast("double")).withColumn("moy", F.month("month"))
    out = (ahead.join(seasonal, ["account_group", "moy"], "left").join(spread, "account_group", "left"))
    trend = F.col("intercept") + F.col("slope") * F.col("t")
    point = trend + F.coalesce("season", F.lit(0.0))
    band = F.lit(1.96) * F.coalesce("sigma", F.lit(0.0))
    return out.select("account_group", "month", F.col("step").cast("int").alias("months_ahead"),
                      point.alias("forecast_amount"), (point - band).alias("lower"), (point + band).alias("upper"))


# --------------------------------------------------------------------------- timesheet anomalies

Z_LIMIT = 3.0
MAX_HOURS_PER_DAY = 16.0


def time_entry_anomalies(entries: DataFrame, staff: DataFrame, z_limit: float = Z_LIMIT,
                         day_limit: float = MAX_HOURS_PER_DAY) -> DataFrame:
    """Distinct entries with at least one review reason.

    Reasons: negative or zero duration; a duration unusual for the person who
    booked it (|z| above ``z_limit`` against that person's own entries); a
    billing rate unusual for its currency; and days on which the person booked
    more than ``day_limit`` hours.  Per-person and per-currency statistics are
    partial aggregates joined back, so prolific bookers are not a hot task.
    """
    e = distinct_entries(entries).withColumn("_hours", F.col("duration_value").cast("double"))
    e = e.withColumn("_hours", F.when(F.lower("duration_unit") == "days", F.col("_hours") * 8).otherwise(
        F.col("_hours")))
    person = e.groupBy("created_by").agg(F.avg("_hours").alias("_p_mean"), F.stddev_pop("_hours").alias("_p_sd"))
    rate = e.groupBy("billing_currency").agg(F.avg(F.col("billing_rate").cast("double")).alias("_r_mean"),
                                             F.stddev_pop(F.col("billing_rate").cast("double")).alias("_r_sd"))
    day = e.groupBy("created_by", F.to_date("created_on").alias("_day")).agg(F.sum("_hours").alias("_day_hours"))
    j = (e.withColumn("_day", F.to_date("created_on"))
         .join(person, "created_by", "left").join(rate, "billing_currency", "left")
         .join(day, ["created_by", "_day"], "left"))
    dz = F.try_divide(F.col("_hours") - F.col("_p_mean"), F.nullif("_p_sd", F.lit(0.0)))
    rz = F.try_divide(F.col("billing_rate").cast("double") - F.col("_r_mean"), F.nullif("_r_sd", F.lit(0.0)))
    reasons = F.array_compact(F.array(
        F.when(F.col("_hours") <= 0, F.lit("non-positive duration")),
        F.when(F.abs(dz) > z_limit, F.lit("unusual duration for person")),
        F.when(F.abs(rz) > z_limit, F.lit("unusual billing rate for currency")),
        F.when(F.col("_day_hours") > day_limit, F.lit("too many hours in one day"))))
    flagged = j.select("entry_id", "created_by", "created_on", "duration_unit", "duration_value", "billing_rate",
                       "billing_currency", dz.alias("duration_z"), rz.alias("rate_z"),
                       F.col("_day_hours").alias("day_hours"), reasons.alias("reasons")) \
        .where(F.size("reasons") > 0)
    names = staff.select(F.col("staff_id").alias("created_by"), "display_name")
    return flagged.join(names, "created_by", "left").select(
        "entry_id", "created_by", "display_name", "created_on", "duration_unit", "duration_value", "billing_rate",
        "billing_currency", "duration_z", "rate_z", "day_hours", "reasons",
        F.size("reasons").alias("reason_count"))


# --------------------------------------------------------------------------- table entry points

def run_deal_win_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    return deal_win_model(load(spark, tables_dir, "deals"))


def run_bookings_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bookings_forecast(load(spark, tables_dir, "deals"))


def run_chart_mapping_suggestions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return chart_mapping_suggestions(load(spark, tables_dir, "ledger_entries"), load(spark, tables_dir, "account_map"))


def run_account_churn_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    return account_churn_model(load(spark, tables_dir, "accounts"), load(spark, tables_dir, "deals"),
                               load(spark, tables_dir, "time_entries"), load(spark, tables_dir, "work_items"))


def run_revenue_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    return revenue_forecast(ledger.run_dense_income_statement(spark, tables_dir))


def run_time_entry_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return time_entry_anomalies(load(spark, tables_dir, "time_entries"), load(spark, tables_dir, "staff"))
