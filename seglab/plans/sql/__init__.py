"""DuckDB statements of what some jobs return, used to test them.

Each file is named for what it computes; ``oracle_statements`` maps job names to them.
The statements run over the input tables registered as views under their own names.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent

# Job name -> statement file.
STATEMENT_FILES = {
    "sales_in_year": "sales_dated_2017.sql",
    "latest_sale_per_error": "latest_date_per_parcel_error.sql",
    "parcel_quartiles": "outlier_column_quartiles.sql",
    "zip_outlier_rates": "zip_high_value_shares.sql",
    "zip_error_moments": "zip_error_moments.sql",
    "landuse_value_counts": "located_land_use_counts.sql",
    "shopper_outlier_scores": "shopper_signed_tukey_scores.sql",
    "shopper_bin_ranges": "shopper_score_ranges_by_band.sql",
}


def oracle_statements() -> dict[str, str]:
    return {name: (_HERE / f).read_text() for name, f in STATEMENT_FILES.items() if f}
