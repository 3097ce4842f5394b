"""Column expressions shared by the operators; all are built-in Spark SQL functions."""

from carestrata.functions.codes import code_family, code_prefix
from carestrata.functions.dates import in_window, parse_date_text
from carestrata.functions.demography import age_band, gender_label
from carestrata.functions.periods import period_months

__all__ = [
    "age_band", "code_family", "code_prefix", "gender_label", "in_window", "parse_date_text",
    "period_months",
]
