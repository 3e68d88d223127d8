"""Configurable business rules for filtering and matching rows."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from starload.functions.columns import ColumnOrName, all_of
from starload.functions.text import TextMode


@dataclass(frozen=True)
class Rules:
    """Settings shared by the loads and by every job that must be consistent with them.

    Attributes:
        excluded_distributors: ``LIKE`` patterns for the names of test and junk distributors.
        officer_role: the role id that identifies a sales officer.
        paid_status: the status of a payment that has been received.
        text_mode: how codes, names and statuses are compared.
        placeholder_national_ids: dummy values that staff enter when no identity card is available.
        credit_days: the number of days a shop has to pay an order in full.
    """

    excluded_distributors: tuple[str, ...] = (
        "%Tech%",
        "%zzjunk%",
        "%Test Distributor%",
    )
    officer_role: int = 4
    paid_status: str = "Paid"
    text_mode: TextMode = TextMode.RELAXED
    placeholder_national_ids: tuple[str, ...] = ("N000-000000-0",)
    credit_days: int = 14

    def key(self, text: ColumnOrName) -> Column:
        """Normalize ``text`` according to ``text_mode`` for use as a join or grouping key."""
        return self.text_mode.key(text)

    def is_paid(self, status: ColumnOrName = "order_status") -> Column:
        return self.text_mode.equals(status, self.paid_status)

    def is_real_distributor(self, name: ColumnOrName = "distributor_name") -> Column:
        """Return true if the name is not null and matches none of the exclusion patterns."""
        not_excluded = (
            ~self.text_mode.like(name, pattern)
            for pattern in self.excluded_distributors
        )
        return F.isnotnull(name) & all_of(not_excluded)

    def is_real_national_id(self, national_id: ColumnOrName = "national_id") -> Column:
        """Return true unless the id is blank or a placeholder. A null id returns null."""
        placeholders = [
            self.key(F.lit(value)) for value in ("", *self.placeholder_national_ids)
        ]
        return ~self.key(national_id).isin(placeholders)


DEFAULT_RULES = Rules()
