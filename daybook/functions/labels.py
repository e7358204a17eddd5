"""Classifier columns: account type labels and the segment bands of the views.

Each classifier is a ``when`` chain: the first matching rule wins and a NULL
input falls through to the last label.  Thresholds are arguments whose
defaults are the warehouse's published bands.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Product code to display label; any other code, or NULL, is unclassified.
ACCOUNT_TYPE_LABELS = {
    "uk_retail_pot": "Savings AC",
    "uk_retail_joint": "Joint AC",
    "uk_retail": "Current AC",
}
UNCLASSIFIED_LABEL = "Unclassified AC"


def account_type_label(raw: Column, mapping: dict[str, str] | None = None,
                       default: str = UNCLASSIFIED_LABEL) -> Column:
    """Display label of a product code; exact match, so case and blanks matter."""
    mapping = ACCOUNT_TYPE_LABELS if mapping is None else mapping
    expr = None
    for code, label in mapping.items():
        expr = F.when(raw == code, label) if expr is None else expr.when(raw == code, label)
    return expr.otherwise(default) if expr is not None else F.lit(default)


def account_type_label_sql(column: str, mapping: dict[str, str] | None = None,
                           default: str = UNCLASSIFIED_LABEL) -> str:
    """SQL form of :func:`account_type_label` over the column named ``column``."""
    mapping = ACCOUNT_TYPE_LABELS if mapping is None else mapping

    def quoted(text: str) -> str:
        return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"

    if not mapping:
        return quoted(default)
    branches = " ".join(f"WHEN {quoted(code)} THEN {quoted(label)}"
                        for code, label in mapping.items())
    return f"CASE {column} {branches} ELSE {quoted(default)} END"


def _bands(value: Column, rules: list[tuple[str, object]], default: str) -> Column:
    """``when`` chain from ``(op, threshold, label)`` rules, first match wins."""
    expr = None
    for op, threshold, label in rules:
        cond = value >= threshold if op == ">=" else value <= threshold
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise(default)


def transaction_intensity_7d(n7: Column) -> Column:
    """HIGH (>= 10), MEDIUM (>= 5), LOW (>= 1), else NONE."""
    return _bands(n7, [(">=", 10, "HIGH"), (">=", 5, "MEDIUM"), (">=", 1, "LOW")], "NONE")


def transaction_velocity_7d(n7: Column) -> Column:
    """VERY_HIGH (>= 20), HIGH (>= 10), MEDIUM (>= 5), LOW (>= 1), else NONE."""
    return _bands(n7, [(">=", 20, "VERY_HIGH"), (">=", 10, "HIGH"), (">=", 5, "MEDIUM"),
                       (">=", 1, "LOW")], "NONE")


def account_maturity(age_days: Column) -> Column:
    """NEW (<= 30 days), GROWING (<= 90), ESTABLISHED (<= 365), else MATURE."""
    return _bands(age_days, [("<=", 30, "NEW"), ("<=", 90, "GROWING"),
                             ("<=", 365, "ESTABLISHED")], "MATURE")


def activity_segment(active_7d: Column, active_30d: Column) -> Column:
    """ACTIVE_7D, else ACTIVE_30D, else INACTIVE."""
    return (F.when(active_7d, "ACTIVE_7D").when(active_30d, "ACTIVE_30D")
            .otherwise("INACTIVE"))


def engagement_score(active_7d: Column, active_30d: Column, n7: Column) -> Column:
    """5/4/3 for 7-day active with sum >= 10 / >= 5 / less; 2 if 30-day active; else 1."""
    return (F.when(active_7d & (n7 >= 10), 5).when(active_7d & (n7 >= 5), 4)
            .when(active_7d, 3).when(active_30d, 2).otherwise(1).cast("long"))


def lifecycle_category(closures: Column, reopenings: Column, status: Column) -> Column:
    """NEVER_CLOSED, REOPENED, CLOSED or ACTIVE from lifecycle counts and status."""
    return (F.when(closures == 0, "NEVER_CLOSED").when(reopenings > 0, "REOPENED")
            .when(status == "CLOSED", "CLOSED").otherwise("ACTIVE"))


def has_been_reopened(closures: Column, reopenings: Column) -> Column:
    """Both lifecycle counts positive; never NULL."""
    return F.coalesce((closures > 0) & (reopenings > 0), F.lit(False))


def performance_category(rate: Column) -> Column:
    """EXCELLENT (>= 0.7), GOOD (>= 0.5), AVERAGE (>= 0.3), else NEEDS_ATTENTION."""
    return _bands(rate, [(">=", 0.7, "EXCELLENT"), (">=", 0.5, "GOOD"),
                         (">=", 0.3, "AVERAGE")], "NEEDS_ATTENTION")


def lifecycle_phase(is_first: Column, age_days: Column) -> Column:
    """ACTIVATION on a first transaction, else ONBOARDING (<= 30), GROWTH (<= 90), MATURE."""
    return (F.when(is_first, "ACTIVATION").when(age_days <= 30, "ONBOARDING")
            .when(age_days <= 90, "GROWTH").otherwise("MATURE"))


def recency_segment(days: Column) -> Column:
    """CURRENT (0), RECENT (<= 7), CASUAL (<= 30), else DORMANT."""
    return (F.when(days == 0, "CURRENT").when(days <= 7, "RECENT")
            .when(days <= 30, "CASUAL").otherwise("DORMANT"))


def churn_risk_level(idle_days: Column, critical: int = 50, high: int = 36,
                     medium: int = 30) -> Column:
    """CRITICAL, HIGH or MEDIUM by idle days; NULL below the medium band."""
    return (F.when(idle_days >= critical, "CRITICAL").when(idle_days >= high, "HIGH")
            .when(idle_days >= medium, "MEDIUM"))
