"""Supplementary reports: records excluded from the panel, and cases by calendar day and by incidence."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from monthwise.functions.dates import month_start
from monthwise.operators.aggregates import keep_last, top_per_group
from monthwise.operators.columns import nullify_nans
from monthwise.operators.filters import keep_values, require_values
from monthwise.operators.joins import as_of_join, drop_matching, enrich_required
from monthwise.operators.windows import fill_calendar, with_lag
from monthwise.plans.epidemic.panel import (
    CASE_PSEUDO_STATES,
    REPORT_ORDER,
    RISK_COUNTRY,
    STATE_KEY,
    STATE_DAY_KEY,
    VACCINE_PSEUDO_STATES,
    filter_domestic_reports,
    load_epidemic_tables,
    get_state_populations,
    filter_state_cases,
    uppercase_state_names,
)
from monthwise.sources.tables import load_table


def find_case_corrections(cases: DataFrame) -> DataFrame:
    """Find reports whose cumulative total is below the state's previous total, with the decrease in ``fall``."""
    lag_columns = {"previous_line": "line_id", "previous_confirmed": "confirmed"}
    lagged = with_lag(
        filter_state_cases(cases).drop("deaths"), STATE_KEY, REPORT_ORDER, lag_columns
    )
    corrections = lagged.fillna({"previous_confirmed": 0}).filter(
        "confirmed < previous_confirmed"
    )
    return corrections.selectExpr(
        "line_id",
        *STATE_DAY_KEY,
        "confirmed",
        *lag_columns,
        "previous_confirmed - confirmed AS fall",
    )


def find_states_missing_population(
    cases: DataFrame, vaccines: DataFrame, risk: DataFrame
) -> DataFrame:
    """Find reported states with no population in the risk file, with their row counts per batch."""
    case_rows = filter_domestic_reports(cases, CASE_PSEUDO_STATES).selectExpr(
        *STATE_KEY, "true AS is_case"
    )
    vaccine_rows = filter_domestic_reports(vaccines, VACCINE_PSEUDO_STATES).selectExpr(
        *STATE_KEY, "false AS is_case"
    )
    report_counts = (
        uppercase_state_names(
            require_values(case_rows.unionByName(vaccine_rows), STATE_KEY)
        )
        .groupBy(*STATE_KEY)
        .agg(
            F.expr("count_if(is_case) AS case_rows"),
            F.expr("count_if(NOT is_case) AS vaccine_rows"),
        )
    )
    return drop_matching(report_counts, get_state_populations(risk), ["province_state"])


def join_risk_as_of(cases: DataFrame, risk: DataFrame) -> DataFrame:
    """As-of join each dated domestic case report to its state's latest risk metric, adding the metric's age.

    Matches any metric on or before the report date. Unlike the panel, this includes days without a report.
    """
    reports = uppercase_state_names(
        require_values(filter_domestic_reports(cases), STATE_DAY_KEY)
    ).select("line_id", *STATE_DAY_KEY)
    domestic_risk = nullify_nans(
        keep_values(risk, "country", [RISK_COUNTRY]), ["inverse_risk_metric"]
    )
    metrics = (
        require_values(
            domestic_risk, ["province_state", "risk_date", "inverse_risk_metric"]
        )
        .groupBy("province_state", "risk_date")
        .agg(F.expr("max_by(inverse_risk_metric, line_id) AS inverse_risk_metric"))
    )
    joined = as_of_join(
        reports, metrics, ["province_state"], "report_date", "risk_date"
    )
    return joined.withColumn("age_days", F.datediff("report_date", "risk_date"))


def resample_cases_daily(cases: DataFrame) -> DataFrame:
    """Resample each state's total to daily between its first and last reports, adding a seven-day mean of new cases."""
    valid_cases = require_values(filter_state_cases(cases), ["confirmed"])
    daily_totals = valid_cases.groupBy(*STATE_DAY_KEY).agg(
        F.expr("max_by(confirmed, line_id) AS total_cases")
    )
    previous_week_total = F.lag("total_cases", 7).over(
        Window.partitionBy(*STATE_KEY).orderBy("report_date")
    )
    return fill_calendar(daily_totals, STATE_KEY, "report_date", "day").select(
        *STATE_DAY_KEY,
        F.expr("NOT is_filled AS is_reported"),
        "total_cases",
        ((F.col("total_cases") - previous_week_total) / 7).alias("avg_new_cases_7d"),
    )


def rank_states_by_incidence(
    cases: DataFrame, risk: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the ``top_n`` states per batch and month by month-over-month case increase per 100,000 people."""
    reports = uppercase_state_names(
        require_values(filter_domestic_reports(cases), [*STATE_DAY_KEY, "confirmed"])
    )
    monthly = reports.select(
        *STATE_KEY,
        month_start("report_date").alias("month_start"),
        *REPORT_ORDER,
        "confirmed",
    )
    month_end_totals = keep_last(monthly, [*STATE_KEY, "month_start"], REPORT_ORDER)
    lag_columns = {"month_before": "month_start", "opening": "confirmed"}
    monthly_deltas = (
        with_lag(month_end_totals, STATE_KEY, ["month_start"], lag_columns, split=False)
        .filter("add_months(month_before, 1) = month_start")
        .withColumn("new_cases", F.expr("confirmed - opening"))
    )
    incidence = enrich_required(
        monthly_deltas,
        get_state_populations(risk).filter("population > 0"),
        ["province_state"],
    ).withColumn("per_100k", F.expr("100000D * new_cases / population"))
    return top_per_group(
        incidence,
        ["batch", "month_start"],
        [F.desc("per_100k"), "province_state"],
        top_n,
    ).select(
        "batch",
        "month_start",
        "rank_no",
        "province_state",
        "new_cases",
        "population",
        "per_100k",
    )


def case_corrections(spark: SparkSession, tables: str) -> DataFrame:
    """Return reports in which a state's cumulative case total decreased."""
    return find_case_corrections(load_table(spark, tables, "case_reports"))


def states_without_population(spark: SparkSession, tables: str) -> DataFrame:
    """Return reported states that are excluded from the panel because their population is missing."""
    return find_states_missing_population(*load_epidemic_tables(spark, tables))


def risk_as_of_report(spark: SparkSession, tables: str) -> DataFrame:
    """Return each case report with the latest risk metric on or before its date."""
    return join_risk_as_of(
        load_table(spark, tables, "case_reports"),
        load_table(spark, tables, "risk_metrics"),
    )


def case_calendar_days(spark: SparkSession, tables: str) -> DataFrame:
    """Return case totals with missing days filled, and new cases averaged over seven calendar days."""
    return resample_cases_daily(load_table(spark, tables, "case_reports"))


def top_incidence_states(spark: SparkSession, tables: str) -> DataFrame:
    """Return the ten states with the most new cases per 100,000 people in each month."""
    return rank_states_by_incidence(
        load_table(spark, tables, "case_reports"),
        load_table(spark, tables, "risk_metrics"),
    )
