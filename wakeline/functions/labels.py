"""Navigational status codes and their dashboard labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Navigational status code -> display label, spelled exactly as the dashboard shows them.
# Any other code (9-13, 15, out of range) or NULL is labelled "Not defined".
STATUS_LABELS = {
    0: "Under way using engine",
    1: "At anchor",
    2: "Not under command",
    3: "Restricted manoeuverability",
    4: "Constrained by her draught",
    5: "Moored",
    6: "Aground",
    7: "Engaged in Fishing",
    8: "Under way sailing",
    14: "AIS-SART is active",
}
UNDEFINED_LABEL = "Not defined"


def status_label(code: Column | str) -> Column:
    """Label of a navigational status code as a JVM-side CASE expression."""
    c = F.col(code) if isinstance(code, str) else code
    expr = None
    for value, label in STATUS_LABELS.items():
        expr = (F.when(c == value, label) if expr is None else expr.when(c == value, label))
    return expr.otherwise(UNDEFINED_LABEL)


def status_label_sql(column: str) -> str:
    """The same mapping as SQL text, for SQL-based checks."""
    arms = " ".join(f"WHEN {column} = {k} THEN '{v}'" for k, v in STATUS_LABELS.items())
    return f"CASE {arms} ELSE '{UNDEFINED_LABEL}' END"
