"""Profiling, linear models, table publishing and Unicode text jobs on PySpark.

Commonly used operators are re-exported here. Import the rest from their subpackages.
"""

from statframe.functions.numeric import finite, gcd
from statframe.functions.text import byte_length, char_index, char_length
from statframe.models.diagnostics import residual_summary
from statframe.models.evaluation import accuracy, holdout_r2
from statframe.models.factor import fit_factor_model
from statframe.models.grouped import fit_by_group, trend_band
from statframe.models.holdout import cross_validate, fit_with_holdout
from statframe.models.inference import coef_table, estimates_table, fit_stats
from statframe.models.linear import FitError, fit_ols, predict, residuals
from statframe.models.score_code import export_score, score_table
from statframe.models.selection import corr_matrix
from statframe.operators.charts import bubble_table, heatmap, histogram
from statframe.operators.factors import encode_factors
from statframe.operators.fractions import (
    fraction_label,
    nearest_fraction,
    read_fractions,
    reduced_fractions,
)
from statframe.operators.glyphs import transliterate
from statframe.operators.groups import apply_by_group, apply_in_pandas
from statframe.operators.joins import lookup_first
from statframe.operators.lines import (
    between_markers,
    extract_pairs,
    grep_lines,
    number_lines,
    split_fields,
    tag_sections,
)
from statframe.operators.ordered import concat_ordered
from statframe.operators.profile import contents, describe
from statframe.operators.relational import (
    complement,
    derive,
    expand_range,
    first_per_key,
    keep,
    row_count,
    where_equal,
)
from statframe.sources.catalog import (
    describe_table,
    list_tables,
    reset_namespace,
    save_external,
    save_managed,
    scan_table,
)
from statframe.sources.csv import read_csv, read_records, write_csv
from statframe.sources.jdbc import Database, read_jdbc, write_jdbc
from statframe.sources.local import from_local
from statframe.sources.text import read_lines
from statframe.sources.transfer import transfer_database
from statframe.sources.workspace import snapshot, tidied_up

__version__ = "0.1.0"

__all__ = [
    "Database",
    "FitError",
    "accuracy",
    "apply_by_group",
    "apply_in_pandas",
    "between_markers",
    "bubble_table",
    "byte_length",
    "char_index",
    "char_length",
    "coef_table",
    "complement",
    "concat_ordered",
    "contents",
    "corr_matrix",
    "cross_validate",
    "derive",
    "describe",
    "describe_table",
    "encode_factors",
    "estimates_table",
    "expand_range",
    "export_score",
    "extract_pairs",
    "finite",
    "first_per_key",
    "fit_by_group",
    "fit_factor_model",
    "fit_ols",
    "fit_stats",
    "fit_with_holdout",
    "fraction_label",
    "from_local",
    "gcd",
    "grep_lines",
    "heatmap",
    "histogram",
    "holdout_r2",
    "keep",
    "list_tables",
    "lookup_first",
    "nearest_fraction",
    "number_lines",
    "predict",
    "read_csv",
    "read_fractions",
    "read_jdbc",
    "read_lines",
    "read_records",
    "reduced_fractions",
    "reset_namespace",
    "residual_summary",
    "residuals",
    "row_count",
    "save_external",
    "save_managed",
    "scan_table",
    "score_table",
    "snapshot",
    "split_fields",
    "tag_sections",
    "tidied_up",
    "transfer_database",
    "transliterate",
    "trend_band",
    "where_equal",
    "write_csv",
    "write_jdbc",
]
