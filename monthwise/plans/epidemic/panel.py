"""Clean the case, vaccination and risk feeds and join them into a state-day panel."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from monthwise.execution import materialize, run_concurrently
from monthwise.functions.dates import month_start
from monthwise.functions.numbers import nan_to_null, zero_filled_difference
from monthwise.functions.text import normalize_key
from monthwise.operators.aggregates import keep_first
from monthwise.operators.columns import union_feeds
from monthwise.operators.filters import exclude_values, keep_values, require_values
from monthwise.operators.joins import enrich, enrich_required, merge_panels
from monthwise.operators.skew import has_hot_key
from monthwise.operators.windows import (
    OrderedGroups,
    cumulative_to_delta,
    forward_fill,
    rolling_mean,
    suppress_corrections,
    zero_first_delta,
)
from monthwise.plans.incremental import list_batch_dates
from monthwise.sources.tables import load_table

# The report feeds and the risk file use different names for the same country.
REPORT_COUNTRY = "US"
RISK_COUNTRY = "UNITED STATES"

# Names that appear in each feed's state column but are not states.
VACCINE_PSEUDO_STATES = (
    "Department of Defense",
    "Federal Bureau of Prisons",
    "Indian Health Services",
    "Long Term Care (LTC) Program",
    "Veterans Health Administration",
)
CASE_PSEUDO_STATES = ("Recovered",)
RISK_PSEUDO_STATES = ("z_total",)

ROLLING_WINDOW_ROWS = 7

STATE_KEY = ("batch", "province_state")
STATE_DAY_KEY = (*STATE_KEY, "report_date")
REPORT_ORDER = ("report_date", "line_id")

# Tie-breakers for panel rows with the same state and day, sorted nulls last.
PANEL_LINE_ID_COLUMNS = ("vaccine_line", "case_line", "risk_line")

VACCINE_MEASURES = (
    "total_vaccinations",
    "people_fully_vaccinated",
    "people_partially_vaccinated",
)
CASE_MEASURES = ("total_cases", "total_deaths", "new_cases", "avg_new_cases_7")


def filter_domestic_reports(
    reports: DataFrame, pseudo_states: tuple[str, ...] = ()
) -> DataFrame:
    """Filter to domestic reports, excluding ``pseudo_states``. Rows with a null state are kept."""
    return exclude_values(
        keep_values(reports, "country_region", [REPORT_COUNTRY]),
        "province_state",
        pseudo_states,
    )


def uppercase_state_names(df: DataFrame) -> DataFrame:
    """Normalize state names to uppercase to match the risk file."""
    return df.withColumn("province_state", normalize_key("province_state"))


def filter_state_cases(cases: DataFrame) -> DataFrame:
    """Filter to domestic case reports, dropping pseudo-states and rows with a null batch, state or date."""
    return require_values(
        filter_domestic_reports(cases, CASE_PSEUDO_STATES), STATE_DAY_KEY
    ).drop("country_region")


def compute_daily_cases(cases: DataFrame, split: bool | None = None) -> DataFrame:
    """Compute ``new_cases`` and its seven-row rolling mean from each state's cumulative total.

    A report whose total decreases is a correction: it counts as 0 in the mean and is then
    dropped. A state's first day also counts as 0.
    """
    # The oldest of the seven deltas in the window depends on the preceding row's total.
    state_groups = OrderedGroups(
        filter_state_cases(cases), STATE_KEY, REPORT_ORDER, ROLLING_WINDOW_ROWS, split
    )
    deltas = (
        state_groups.rows.withColumn(
            "new_cases", cumulative_to_delta("confirmed", state_groups.window)
        )
        .transform(suppress_corrections, "new_cases")
        .transform(zero_first_delta, state_groups, "report_date", "new_cases")
        .withColumn(
            "avg_new_cases_7",
            rolling_mean("new_cases", state_groups.window, ROLLING_WINDOW_ROWS),
        )
    )
    valid_deltas = state_groups.finish(deltas).filter("NOT is_correction")
    return valid_deltas.withColumnsRenamed(
        {"confirmed": "total_cases", "deaths": "total_deaths"}
    ).select("line_id", *STATE_DAY_KEY, *CASE_MEASURES)


def compute_daily_vaccinations(vaccines: DataFrame) -> DataFrame:
    """Compute daily vaccination measures for domestic states. ``total_vaccinations`` counts people, not doses."""
    partially_vaccinated = zero_filled_difference(
        "people_at_least_one_dose", "people_fully_vaccinated"
    )
    return filter_domestic_reports(vaccines, VACCINE_PSEUDO_STATES).select(
        "line_id",
        *STATE_DAY_KEY,
        F.col("people_at_least_one_dose").alias("total_vaccinations"),
        "people_fully_vaccinated",
        partially_vaccinated.alias("people_partially_vaccinated"),
    )


def _filter_with_population(risk: DataFrame) -> DataFrame:
    states = exclude_values(
        keep_values(risk, "country", [RISK_COUNTRY]),
        "province_state",
        RISK_PSEUDO_STATES,
    )
    return require_values(states, ["province_state", "population"])


def get_state_populations(risk: DataFrame) -> DataFrame:
    """Return each state's first non-null population from the risk feed."""
    populations = _filter_with_population(risk).select(
        "province_state", "line_id", "population"
    )
    return keep_first(populations, ["province_state"], ["line_id"]).drop("line_id")


def _duplicate_day_count() -> Column:
    """Count a month's duplicates as rows minus distinct days, using a bitmask for the distinct count."""
    return F.expr(
        "double(count(report_date) - bit_count(bit_or(shiftleft(1L, day(report_date))))) AS repeats"
    )


def _compute_state_month_stats(cases: DataFrame, vaccinations: DataFrame) -> DataFrame:
    """Compute statistics for skew detection and batch selection per feed, state and month, in one pass."""
    # A state can only lose all its case rows as corrections if all its totals are negative.
    feeds = [
        filter_state_cases(cases).selectExpr(
            *STATE_DAY_KEY,
            "true AS is_case",
            "coalesce(confirmed >= 0, true) AS survives",
        ),
        vaccinations.selectExpr(*STATE_DAY_KEY, "false AS is_case", "true AS survives"),
    ]
    grouped = union_feeds(feeds).groupBy(
        "is_case", *STATE_KEY, month_start("report_date").alias("month")
    )
    return materialize(
        grouped.agg(_duplicate_day_count(), F.bool_or("survives").alias("survives"))
    )


def _has_skewed_state(month_stats: DataFrame, metrics: DataFrame) -> bool:
    """Return whether any state may have too many panel rows for one task.

    Duplicate dates cause join fan-out. The upper bound assumes all of a month's duplicates fall on one day.
    """
    duplicate_sums = [
        F.expr("sum(IF(is_case, repeats, 0)) AS cases"),
        F.expr("sum(IF(is_case, 0, repeats)) AS doses"),
    ]
    report_duplicates = (
        uppercase_state_names(month_stats)
        .groupBy(*STATE_KEY, "month")
        .agg(*duplicate_sums)
    )
    risk_duplicates = metrics.groupBy(
        "province_state", month_start("report_date").alias("month")
    ).agg(_duplicate_day_count())
    duplicate_counts = enrich(
        report_duplicates, risk_duplicates, ["province_state", "month"]
    ).fillna(0)
    return has_hot_key(
        duplicate_counts,
        STATE_KEY,
        weight="30 + (1 + cases) * (1 + doses) * (1 + repeats)",
    )


def _find_paired_batches(month_stats: DataFrame, cases: DataFrame) -> set:
    """Return the batches with rows in both feeds after cleaning, avoiding the window computation where possible."""
    batch_stats = (
        month_stats.groupBy("batch", "is_case")
        .agg(F.bool_or("survives").alias("survives"))
        .collect()
    )
    case_batches = {row.batch for row in batch_stats if row.is_case and row.survives}
    if batches_to_check := {row.batch for row in batch_stats if not row.survives}:
        case_batches.update(
            list_batch_dates(
                compute_daily_cases(keep_values(cases, "batch", batches_to_check))
            )
        )
    return case_batches & {row.batch for row in batch_stats if not row.is_case}


def build_state_day_panel(
    cases: DataFrame, vaccines: DataFrame, risk: DataFrame
) -> DataFrame:
    """Join vaccinations and cases by state and day, adding population and the last known risk metric.

    Only batches with rows in both feeds and states with a population are included. The feeds are
    joined on the raw state name, which is then uppercased to match the risk file. Risk metrics
    are joined on the exact date and forward-filled within each state.
    """
    vaccinations = compute_daily_vaccinations(vaccines).withColumnRenamed(
        "line_id", "vaccine_line"
    )
    valid_vaccinations = require_values(vaccinations, STATE_DAY_KEY)
    metrics = _filter_with_population(risk).select(
        "province_state",
        F.col("risk_date").alias("report_date"),
        F.col("line_id").alias("risk_line"),
        nan_to_null("inverse_risk_metric").alias("inverse_risk_metric"),
    )
    month_stats = _compute_state_month_stats(cases, vaccinations)
    is_skewed, batches = run_concurrently(
        cases.sparkSession,
        lambda: _has_skewed_state(month_stats, metrics),
        lambda: _find_paired_batches(month_stats, cases),
    )
    deltas = compute_daily_cases(
        keep_values(cases, "batch", batches), split=None if is_skewed else False
    )
    deltas = deltas.withColumnRenamed("line_id", "case_line")
    if is_skewed:
        # Materialize so that counting join keys for the skew check does not recompute the windows.
        deltas = materialize(deltas)

    joined = merge_panels(
        keep_values(valid_vaccinations, "batch", batches),
        deltas,
        STATE_DAY_KEY,
        check_skew=is_skewed,
    )
    with_population = enrich_required(
        uppercase_state_names(joined), get_state_populations(risk), ["province_state"]
    )
    panel = enrich(with_population, metrics, ["province_state", "report_date"])
    order_by = ["report_date", *map(F.asc_nulls_last, PANEL_LINE_ID_COLUMNS)]
    return forward_fill(
        panel, STATE_KEY, order_by, ["inverse_risk_metric"], split=is_skewed
    ).select(
        *STATE_DAY_KEY,
        *PANEL_LINE_ID_COLUMNS,
        *VACCINE_MEASURES,
        *CASE_MEASURES,
        "population",
        "inverse_risk_metric",
    )


def load_epidemic_tables(spark: SparkSession, tables: str) -> list[DataFrame]:
    """Load the case, vaccination and risk tables, in that order."""
    return [
        load_table(spark, tables, name)
        for name in ("case_reports", "vaccine_reports", "risk_metrics")
    ]


def case_daily_deltas(spark: SparkSession, tables: str) -> DataFrame:
    """Return daily new cases and their seven-row rolling mean, excluding downward corrections."""
    return compute_daily_cases(load_table(spark, tables, "case_reports"))


def vaccine_daily_cleaned(spark: SparkSession, tables: str) -> DataFrame:
    """Return vaccination reports for domestic states, with the partially vaccinated count."""
    return compute_daily_vaccinations(load_table(spark, tables, "vaccine_reports"))


def epidemic_state_daily(spark: SparkSession, tables: str) -> DataFrame:
    """Return the state-day panel of vaccinations, cases, population and risk."""
    return build_state_day_panel(*load_epidemic_tables(spark, tables))
