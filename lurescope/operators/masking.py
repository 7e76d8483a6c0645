"""Role-based masking of personal data: a final projection on any result."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ADMIN_ROLE = "admin"
# Columns that identify a person; only the admin role sees them.
PERSONAL_COLUMNS = ("employee_id", "alt_employee_id", "first_name", "last_name", "email", "employee_key")
HIDDEN_FLAG = "personal_information_hidden"


def is_admin(role: str | None) -> bool:
    return role == ADMIN_ROLE


def mask_by_role(df: DataFrame, role: str | None, keep: tuple[str, ...] = (), flag: bool = True) -> DataFrame:
    """Drop personal columns for non-admins (except those in ``keep``) and flag it."""
    admin = is_admin(role)
    out = df if admin else df.drop(*[c for c in PERSONAL_COLUMNS if c not in keep])
    return out.withColumn(HIDDEN_FLAG, F.lit(not admin)) if flag else out
