"""Schema of the application table and normalization rules for its two replicas."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from tallyline.operators import normalize as rules
from tallyline.operators.normalize import normalize
from tallyline.operators.reconcile import Reconciliation, SideLabels

JOIN_KEY = "id"
SIDES = SideLabels("GCP", "LCL")

# Column name -> (export data type, normalization rule for the local replica), in schema order.
_COLUMN_SPECS = {
    "id": ("bigint", rules.INTEGER),
    "code_gender": ("string", rules.INITIAL),
    "flag_own_car": ("string", rules.YES_NO),
    "flag_own_realty": ("string", rules.YES_NO),
    "cnt_children": ("bigint", rules.INTEGER),
    "amt_income_total": ("double", rules.AMOUNT),
    "name_income_type": ("string", rules.UNCHANGED),
    "name_education_type": ("string", rules.UNCHANGED),
    "name_family_status": ("string", rules.UNCHANGED),
    "name_housing_type": ("string", rules.UNCHANGED),
    "days_birth": ("bigint", rules.INTEGER),
    "days_employed": ("bigint", rules.INTEGER),
    "flag_mobil": ("bigint", rules.FLAG),
    "flag_work_phone": ("double", rules.FLAG_ELSE_FALSE),
    "flag_phone": ("bigint", rules.FLAG),
    "flag_email": ("bigint", rules.FLAG),
    "occupation_type": ("string", rules.UNCHANGED),
    "cnt_fam_members": ("double", rules.INTEGER),
}
ATTRIBUTES = tuple(name for name in _COLUMN_SPECS if name != JOIN_KEY)
TEXT_ATTRIBUTES = tuple(
    name for name, (dtype, _) in _COLUMN_SPECS.items() if dtype == "string"
)
NUMERIC_COLUMNS = (
    "cnt_children",
    "amt_income_total",
    "days_birth",
    "days_employed",
    "cnt_fam_members",
)
CONTINUOUS_COLUMNS = ("amt_income_total", "days_birth", "days_employed")
SEGMENT_COLUMNS = (
    "code_gender",
    "name_income_type",
    "name_education_type",
    "name_family_status",
    "name_housing_type",
)

EXPORT_SCHEMA = ", ".join(
    f"{name} {dtype}" for name, (dtype, _) in _COLUMN_SPECS.items()
)
EXPORT_SEPARATORS = {"gcp": ",", "lcl": ";"}

LOCAL_RULES = {name: rule for name, (_, rule) in _COLUMN_SPECS.items()}
# The cloud replica stores income in cents and age as positive days, and an unknown work-phone flag stays null.
GCP_RULES = LOCAL_RULES | {
    "amt_income_total": rules.AMOUNT_IN_CENTS,
    "days_birth": rules.NEGATED_INTEGER,
    "flag_work_phone": rules.FLAG,
}

# The cloud load has two known issues: it loses work-phone flags and replaces null occupations with a placeholder.
NO_OCCUPATION = "Without Occupation"
KNOWN_ISSUES = {
    "flag_work_phone": lambda gcp, local: gcp.isNull(),
    "occupation_type": lambda gcp, local: (gcp == NO_OCCUPATION) & local.isNull(),
}
RELIABLE_ATTRIBUTES = tuple(name for name in ATTRIBUTES if name not in KNOWN_ISSUES)


class ReplicaPair(NamedTuple):
    """The cloud and local replicas, in :data:`SIDES` order."""

    gcp: DataFrame
    local: DataFrame

    def normalized(self, strict: bool = False) -> ReplicaPair:
        """Normalize both replicas to a common encoding. With ``strict``, an invalid numeric cast raises an error."""
        return ReplicaPair(
            normalize(self.gcp, GCP_RULES, strict),
            normalize(self.local, LOCAL_RULES, strict),
        )

    def reconcile(
        self,
        columns: Sequence[str] = ATTRIBUTES,
        nulls_equal: bool = False,
        strict: bool = False,
    ) -> Reconciliation:
        """Normalize the replicas and reconcile them on ``columns``."""
        return Reconciliation(
            *self.normalized(strict), JOIN_KEY, columns, SIDES, nulls_equal
        )
