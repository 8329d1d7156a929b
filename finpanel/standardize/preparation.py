"""Prepare facts for standardization: deduplicate to one USD value per tag and normalize signs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, when

MAX_CASH_FLOW_QUARTERS = 4

# Cash flow tags with a known direction, regardless of the reported sign.
INFLOW_TAGS = (
    "AmortizationOfDeferredCharges",
    "AmortizationOfFinancingCosts",
    "AmortizationOfIntangibleAssets",
    "Depletion",
    "Depreciation",
    "DepreciationAndAmortization",
    "DepreciationDepletionAndAmortization",
    "ProceedsFromDivestitureOfBusinessesNetOfCashDivested",
    "ProceedsFromIssuanceOfCommonStock",
    "ProceedsFromIssuanceOfDebt",
    "ProceedsFromMaturitiesPrepaymentsAndCallsOfAvailableForSaleSecurities",
    "ProceedsFromSaleAndMaturityOfOtherInvestments",
    "ProceedsFromSaleOfAvailableForSaleSecurities",
    "ProceedsFromSaleOfHeldToMaturitySecurities",
    "ProceedsFromSaleOfIntangibleAssets",
    "ProceedsFromSaleOfPropertyPlantAndEquipment",
    "ProceedsFromStockOptionsExercised",
)
OUTFLOW_TAGS = (
    "PaymentsForRepurchaseOfCommonStock",
    "PaymentsOfDividends",
    "PaymentsOfDividendsCommonStock",
    "PaymentsOfDividendsMinorityInterest",
    "PaymentsOfDividendsPreferredStockAndPreferenceStock",
    "PaymentsToAcquireBusinessesNetOfCashAcquired",
    "PaymentsToAcquireIntangibleAssets",
    "PaymentsToAcquireInvestments",
    "PaymentsToAcquirePropertyPlantAndEquipment",
    "RepaymentsOfDebt",
)


def prepare_facts(joined_facts: DataFrame) -> DataFrame:
    """Keep the first USD value in presentation order for each tag and duration, and normalize its sign.

    ``joined_facts`` holds facts joined to statement lines. If it has a ``pairs`` column, that column
    weights each row in the ``duplicates`` count.
    """
    valid_facts = joined_facts.filter(
        f"uom = 'USD' AND value IS NOT NULL AND (stmt != 'CF' OR qtrs <= {MAX_CASH_FLOW_QUARTERS})"
    )
    row_count = F.sum("pairs") if "pairs" in joined_facts.columns else count("*")
    deduplicated = valid_facts.groupBy("adsh", "tag", "qtrs", "stmt").agg(
        expr("min(struct(report, line, value)).value AS filed"),
        (row_count - 1).alias("duplicates"),
    )
    stmt = col("stmt")
    tag = col("tag")
    reported_value = col("filed")
    normalized_value = (
        when((stmt == "IS") & tag.startswith("CostOf"), F.abs(reported_value))
        .when((stmt == "CF") & tag.isin(*INFLOW_TAGS), F.abs(reported_value))
        .when((stmt == "CF") & tag.isin(*OUTFLOW_TAGS), 0 - F.abs(reported_value))
        .otherwise(reported_value)
    )
    return deduplicated.withColumn("value", normalized_value).selectExpr(
        "stmt",
        "adsh",
        "qtrs",
        "tag",
        "value",
        "value != filed AS sign_changed",
        "duplicates",
    )
