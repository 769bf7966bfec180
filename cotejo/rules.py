"""Eligibility rules and their thresholds."""

from dataclasses import dataclass

from pyspark.sql import Column

from cotejo.catalog import EMPLOYMENT_TABLE, PENSIONS_TABLE
from cotejo.functions.values import code_equals, exceeds

# In report order: too many properties, too many vehicles, domestic-service employment, a wage over
# the limit, a company affiliation, a pension over the limit, and a death record.
RULES = (
    "inmuebles",
    "muebles",
    "servicio_domestico",
    "dependiente",
    "juridicas",
    "jub_pen",
    "fallecido",
)

# Input tables for the rules.
SCREENED_TABLES = (
    "DATOS",
    "INMUEBLES",
    "PADRON_AUTOMOTORES",
    EMPLOYMENT_TABLE,
    "PERSONAS_JURIDICAS",
    PENSIONS_TABLE,
    "FALLECIDOS",
)


@dataclass(frozen=True)
class Limits:
    """A member's maximum per-record income and asset counts, plus the domestic-service code."""

    income: float = 70981
    vehicles: int = 2
    properties: int = 1
    domestic_service_base: int = 105

    def is_domestic_service(self) -> Column:
        """Return a predicate matching domestic-service employment records."""
        return code_equals("base", self.domestic_service_base)

    def is_over_income(self) -> Column:
        """Return a predicate matching employment or benefit records over the income limit."""
        return exceeds("monto", self.income)


CURRENT_LIMITS = Limits()
LEGACY_LIMITS = Limits(income=45000)
