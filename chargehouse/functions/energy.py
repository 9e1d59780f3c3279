"""Energy estimates for charging and power plant production."""

from pyspark.sql import Column

from chargehouse.codes import CAPACITY_FACTORS
from chargehouse.functions.lookups import recode

HOURS_PER_DAY = 24
DAYS_PER_MONTH = 30


def charging_kwh(minutes: Column, power_kw: Column) -> Column:
    """Return an upper bound on energy delivered, assuming rated power for the whole session."""
    return minutes / 60 * power_kw


def is_renewable(id_sub_category: Column) -> Column:
    return id_sub_category.isin(*CAPACITY_FACTORS)


def monthly_production_kwh(power_kw: Column, id_sub_category: Column) -> Column:
    """Estimate a renewable plant's mean monthly output. Return null for other plants."""
    return (
        power_kw
        * HOURS_PER_DAY
        * DAYS_PER_MONTH
        * recode(id_sub_category, CAPACITY_FACTORS)
    )
