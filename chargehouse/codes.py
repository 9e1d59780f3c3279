"""Reference data: EVSE statuses, cantons and electricity production categories."""

from typing import NamedTuple

# Statuses reported by a charging point (EVSE). Matching is case- and whitespace-sensitive.
OCCUPIED = "Occupied"
AVAILABLE = "Available"
OUT_OF_SERVICE = "OutOfService"

# Country codes that appear in the postal directory's canton column.
FOREIGN_AREAS = ("FL", "DE", "IT")


class Canton(NamedTuple):
    abbreviation: str
    name: str
    local_name: str
    region: str


# The 26 cantons: warehouse name, name in the vehicle statistics, and region as dashboards spell it.
CANTONS = (
    Canton("AG", "Aargau", "Aargau", "Northwestern Switzerland"),
    Canton(
        "AI", "Appenzell Innerrhoden", "Appenzell-Innerrhoden", "Eastern Switzerland"
    ),
    Canton(
        "AR", "Appenzell Ausserrhoden", "Appenzell-Ausserrhoden", "Eastern Switzerland"
    ),
    Canton("BE", "Bern", "Bern", "Espace Mitteland"),
    Canton("BL", "Basel-Landschaft", "Basel-Landschaft", "Northwestern Switzerland"),
    Canton("BS", "Basel-Stadt", "Basel-Stadt", "Northwestern Switzerland"),
    Canton("FR", "Fribourg", "Fribourg", "Espace Mitteland"),
    Canton("GE", "Geneva", "Genève", "Lake Geneva region"),
    Canton("GL", "Glarus", "Glarus", "Eastern Switzerland"),
    Canton("GR", "Graubünden", "Graubünden", "Eastern Switzerland"),
    Canton("JU", "Jura", "Jura", "Espace Mitteland"),
    Canton("LU", "Lucerne", "Luzern", "Central Switzerland"),
    Canton("NE", "Neuchatel", "Neuchâtel", "Espace Mitteland"),
    Canton("NW", "Nidwalden", "Nidwalden", "Central Switzerland"),
    Canton("OW", "Obwalden", "Obwalden", "Central Switzerland"),
    Canton("SG", "St. Gallen", "Sankt Gallen", "Eastern Switzerland"),
    Canton("SH", "Schaffhausen", "Schaffhausen", "Eastern Switzerland"),
    Canton("SO", "Solothurn", "Solothurn", "Espace Mitteland"),
    Canton("SZ", "Schwyz", "Schwyz", "Central Switzerland"),
    Canton("TG", "Thurgau", "Thurgau", "Eastern Switzerland"),
    Canton("TI", "Ticino", "Ticino", "Ticino"),
    Canton("UR", "Uri", "Uri", "Central Switzerland"),
    Canton("VD", "Vaud", "Vaud", "Lake Geneva region"),
    Canton("VS", "Valais", "Valais", "Lake Geneva region"),
    Canton("ZG", "Zug", "Zug", "Central Switzerland"),
    Canton("ZH", "Zurich", "Zürich", "Zurich"),
)

# Warehouse IDs of the main electricity production categories.
MAIN_CATEGORIES = {
    1: "Fossil fuel",
    2: "Hydroelectric power",
    3: "Nuclear energy",
    4: "Other renewable energies",
}


class SubCategory(NamedTuple):
    id: int
    name: str
    main_id: int
    capacity_factor: float | None = None


# Warehouse sub-categories. Those that reports count as renewable have a capacity factor (mean
# output as a fraction of rated power). Waste is not counted as renewable.
SUB_CATEGORIES = (
    SubCategory(1, "Biomass", 4, 0.2692),
    SubCategory(2, "Crude oil", 1),
    SubCategory(3, "Hydroelectric power", 2, 0.2922),
    SubCategory(4, "Natural gas", 1),
    SubCategory(5, "Nuclear energy", 3),
    SubCategory(6, "Photovoltaic", 4, 0.1005),
    SubCategory(7, "Waste", 4),
    SubCategory(8, "Wind energy", 4, 0.1875),
)
CAPACITY_FACTORS = {
    sub.id: sub.capacity_factor for sub in SUB_CATEGORIES if sub.capacity_factor
}

# Category codes from the plant register. Their numbering differs from the warehouse IDs.
MAIN_CATEGORY_CODES = {
    "maincat_1": "Hydroelectric power",
    "maincat_2": "Other renewable energies",
    "maincat_3": "Nuclear energy",
    "maincat_4": "Fossil fuel",
}
SUB_CATEGORY_CODES = {
    "subcat_1": "Hydroelectric power",
    "subcat_2": "Photovoltaic",
    "subcat_3": "Wind energy",
    "subcat_4": "Biomass",
    "subcat_5": "Geothermal energy",
    "subcat_6": "Nuclear energy",
    "subcat_7": "Crude oil",
    "subcat_8": "Natural gas",
    "subcat_9": "Coal",
    "subcat_10": "Waste",
}
