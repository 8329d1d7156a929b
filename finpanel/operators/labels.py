"""Binary labels for whether a share's past or future market-cap growth exceeds a threshold."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import expr, lead, lit

from finpanel.functions.sql import explode_structs
from finpanel.operators.ordered import with_bounded_window
from finpanel.operators.quantiles import exact_quantiles
from finpanel.scenarios import (
    HORIZONS,
    SCENARIO_COLUMNS,
    SCENARIOS,
    THRESHOLDS,
    Scenario,
)
from finpanel.schemas import PANEL_KEY, SHARE_KEY

MONTHS_AHEAD = (0, 12, 24, 36)


def future_growth(horizon: str) -> str:
    """Return the name of the :func:`with_outcomes` column holding growth over the next horizon."""
    return f"growth_in_{HORIZONS[horizon].quarters}"


def future_column_name(column: str, horizon: str) -> str:
    """Return the name of the :func:`with_outcomes` column holding ``quarter`` or ``small_cap`` one horizon ahead."""
    return f"{column}_in_{HORIZONS[horizon].quarters}"


def with_outcomes(
    panel: DataFrame, horizons: Iterable[str] = tuple(HORIZONS)
) -> DataFrame:
    """Add lead columns with each share's growth, size class and quarter at each horizon."""
    offsets = {horizon: HORIZONS[horizon].quarters for horizon in horizons}

    def build_lead_columns(window: WindowSpec) -> dict[str, Column]:
        columns = {}
        for horizon, offset in offsets.items():
            columns[future_growth(horizon)] = lead(
                HORIZONS[horizon].growth, offset
            ).over(window)
            for name in ("small_cap", "quarter"):
                columns[future_column_name(name, horizon)] = lead(name, offset).over(
                    window
                )
        return columns

    return with_bounded_window(
        panel, SHARE_KEY, "row_no", build_lead_columns, after=max(offsets.values())
    )


def _growth_label_sql(
    scenario: Scenario, growth_column: str, small_cap_column: str
) -> str:
    size_condition = f" AND {small_cap_column} = 1" if scenario.small_only else ""
    return (
        f"IF({growth_column} > {THRESHOLDS[scenario.threshold]}D{size_condition}, 1, 0)"
    )


def realized_label_sql(scenario: Scenario) -> str:
    """Return SQL that evaluates to 1 if the row's past growth meets the scenario's criteria, else 0."""
    return _growth_label_sql(scenario, HORIZONS[scenario.horizon].growth, "small_cap")


def forward_label(scenario: Scenario) -> str:
    """Return SQL for the label based on future growth and current size class; null if growth is unknown."""
    growth_column = future_growth(scenario.horizon)
    return f"IF({growth_column} IS NULL, NULL, {_growth_label_sql(scenario, growth_column, 'small_cap')})"


def outcome_label_sql(scenario: Scenario) -> str:
    """Return SQL for the realized label of the row one horizon ahead; null if there is no such row."""
    horizon = scenario.horizon
    label_sql = _growth_label_sql(
        scenario, future_growth(horizon), future_column_name("small_cap", horizon)
    )
    return f"IF({future_column_name('quarter', horizon)} IS NULL, NULL, {label_sql})"


def get_qualifying_rows(
    panel: DataFrame, scenarios: Sequence[Scenario] = SCENARIOS
) -> DataFrame:
    """Return one row per panel row and ``scenario`` whose criteria its past ``growth`` meets."""
    scenarios_sql = explode_structs(
        f"'{scenario.slug}' AS scenario, {scenario.literals}, "
        f"{HORIZONS[scenario.horizon].growth} AS growth, {realized_label_sql(scenario)} AS label"
        for scenario in scenarios
    )
    return (
        panel.selectExpr(*PANEL_KEY, "quarter", scenarios_sql)
        .filter("label = 1")
        .select("scenario", *SCENARIO_COLUMNS, *PANEL_KEY, "quarter", "growth")
    )


def build_labels_by_horizon(panel: DataFrame) -> DataFrame:
    """Return the four forward labels for each panel row and horizon with non-null future growth."""

    def horizon_fields_sql(horizon: str) -> str:
        label_exprs = [
            f"{forward_label(Scenario(horizon, threshold, small_only))} "
            f"AS label_{threshold.rstrip('%')}{'_small' if small_only else ''}"
            for small_only in (False, True)
            for threshold in THRESHOLDS
        ]
        growth_sql = f"{future_growth(horizon)} AS future_growth"
        return ", ".join(
            [f"'{horizon}' AS horizon", "quarter", growth_sql, *label_exprs]
        )

    return (
        with_outcomes(panel)
        .selectExpr(*PANEL_KEY, explode_structs(map(horizon_fields_sql, HORIZONS)))
        .filter("future_growth IS NOT NULL")
    )


def predict_momentum_baseline(panel: DataFrame) -> DataFrame:
    """Return each row's forward ``label`` per scenario, with its realized label as the baseline ``prediction``."""
    scenarios_sql = explode_structs(
        f"{scenario.literals}, {forward_label(scenario)} AS label, "
        f"{realized_label_sql(scenario)} AS prediction"
        for scenario in SCENARIOS
    )
    return with_outcomes(panel).selectExpr(scenarios_sql).filter("label IS NOT NULL")


def label_above_median(
    monthly_caps: DataFrame, months_ahead: Sequence[int] = MONTHS_AHEAD
) -> DataFrame:
    """Label ticker-months by whether the market cap ``months_ahead`` months later exceeds the training median.

    ``monthly_caps`` must contain ``side`` and ``avg_cap`` for every month of each ticker, without gaps.
    """
    train_df = monthly_caps.filter("side = 'train'")
    (median,) = exact_quantiles(train_df, ["avg_cap"], [0.5]).get("avg_cap", [None])
    window = Window.partitionBy("ticker").orderBy("month_end")
    lead_columns = {
        f"cap_in_{offset}": lead("avg_cap", offset).over(window)
        for offset in months_ahead
    }
    outcomes_sql = explode_structs(
        f"{offset} AS months_ahead, cap_in_{offset} AS cap" for offset in months_ahead
    )
    return (
        monthly_caps.withColumns(
            {**lead_columns, "median_cap": lit(median).cast("double")}
        )
        .selectExpr("ticker", "month_end", outcomes_sql, "side", "median_cap")
        .withColumn("label", expr("int(cap > median_cap)"))
        .filter("label IS NOT NULL")
        .drop("cap")
    )
