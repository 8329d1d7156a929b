"""Round-trip tests for standardized statements exported to CSV by external tools."""

from __future__ import annotations

import pandas as pd
import pytest

from finpanel.schemas import MEASURES
from finpanel.sources.statement_files import TAXONOMY_HEADERS, read_statement_file
from finpanel.sources.tables import STATEMENT_TABLES, load
from tests.helpers import assert_rows_equal


@pytest.mark.parametrize("name", STATEMENT_TABLES.values())
def test_reads_taxonomy_headers_and_float_formatted_years(
    spark, tiny_dir, tmp_path, name
):
    header_mapping = {
        measure: measure.title().replace("_", "") for measure in MEASURES
    } | TAXONOMY_HEADERS
    statements_pdf = pd.read_parquet(f"{tiny_dir}/{name}.parquet").astype({"fy": float})
    statements_pdf.rename(columns=header_mapping).to_csv(tmp_path / "export.csv")
    actual_df = read_statement_file(spark, f"{tmp_path}/export.csv", name)
    expected_df = load(spark, tiny_dir, name)
    assert actual_df.dtypes == expected_df.dtypes
    assert_rows_equal(actual_df, expected_df.replace("", None))
