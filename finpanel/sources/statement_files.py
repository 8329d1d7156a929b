"""Reader for prebuilt statement CSV files whose headers use this library's column names or the taxonomy's."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DoubleType, IntegerType, StructField, StructType

from finpanel.schemas import TABLE_SCHEMAS
from finpanel.sources.delimited import read_csv
from finpanel.sources.warehouse import conform_to_schema

# Headers used in statement exports, for measures whose header is not simply the column name in PascalCase.
TAXONOMY_HEADERS = {
    "operating_income": "OperatingIncomeLoss",
    "pretax_income": "IncomeLossFromContinuingOperationsBeforeIncomeTaxExpenseBenefit",
    "income_tax": "AllIncomeTaxExpenseBenefit",
    "continuing_income": "IncomeLossFromContinuingOperations",
    "discontinued_income": "IncomeLossFromDiscontinuedOperationsNetOfTax",
    "minority_income": "NetIncomeLossAttributableToNoncontrollingInterest",
    "net_income": "NetIncomeLoss",
    "operating_continuing": "NetCashProvidedByUsedInOperatingActivitiesContinuingOperations",
    "financing_continuing": "NetCashProvidedByUsedInFinancingActivitiesContinuingOperations",
    "investing_continuing": "NetCashProvidedByUsedInInvestingActivitiesContinuingOperations",
    "operating_total": "NetCashProvidedByUsedInOperatingActivities",
    "financing_total": "NetCashProvidedByUsedInFinancingActivities",
    "investing_total": "NetCashProvidedByUsedInInvestingActivities",
    "operating_discontinued": "CashProvidedByUsedInOperatingActivitiesDiscontinuedOperations",
    "investing_discontinued": "CashProvidedByUsedInInvestingActivitiesDiscontinuedOperations",
    "financing_discontinued": "CashProvidedByUsedInFinancingActivitiesDiscontinuedOperations",
    "exchange_effect": "EffectOfExchangeRateFinal",
    "cash_change": "CashPeriodIncreaseDecreaseIncludingExRateEffectFinal",
}


def read_statement_file(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read the CSV file or directory at ``path`` into the schema of the statement table ``table``.

    Integer columns may be formatted like ``2015.0``, as pandas does for columns with missing values.
    """
    target_schema = StructType.fromDDL(TABLE_SCHEMAS[table])
    read_schema = StructType(
        [
            (
                StructField(field.name, DoubleType())
                if field.dataType == IntegerType()
                else field
            )
            for field in target_schema
        ]
    )
    header_aliases = {
        name: TAXONOMY_HEADERS.get(name, name.title().replace("_", ""))
        for name in target_schema.names
    }
    df = read_csv(
        spark, path, read_schema, optional=["coreg", "report"], synonyms=header_aliases
    )
    return conform_to_schema(df, TABLE_SCHEMAS[table])
