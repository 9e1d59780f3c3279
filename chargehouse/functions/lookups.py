"""Reference data lookups implemented as map expressions to avoid joins."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import lit, map_from_arrays, try_element_at

from chargehouse.codes import CANTONS, SUB_CATEGORIES


def recode(value: Column, mapping: Mapping) -> Column:
    """Look up `value` in a small mapping, returning null if it is not found."""
    lookup_map = map_from_arrays(lit(list(mapping)), lit(list(mapping.values())))
    return try_element_at(lookup_map, value)


def region_of(canton_abbreviation: Column) -> Column:
    return recode(
        canton_abbreviation, {canton.abbreviation: canton.region for canton in CANTONS}
    )


def abbreviation_of(local_name: Column) -> Column:
    return recode(
        local_name, {canton.local_name: canton.abbreviation for canton in CANTONS}
    )


def sub_category_id(name: Column) -> Column:
    return recode(name, {sub.name: sub.id for sub in SUB_CATEGORIES})
