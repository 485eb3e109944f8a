"""The monthly transit ridership layout: sheets, identifier columns, code mappings and domains.

Every operator takes these as arguments; this module is the one preset the jobs use by default.
"""

from __future__ import annotations

# Month sheets read from each release, in merge order (the first decides which rows exist).
SHEETS = ("UPT", "VRM", "VRH", "VOMS")

# Cleaned identifier columns of a month sheet, left to right; every other column is a month.
ID_COLUMNS = (
    "ntd_id",
    "legacy_ntd_id",
    "agency",
    "status",
    "reporter_type",
    "uace_cd",
    "uza_name",
    "mode",
    "3_mode",
    "tos",
)

# Keys of the long and merged tables: the identifiers plus the period.
KEY_COLUMNS = ID_COLUMNS + ("month", "year")

# Mode code -> label, as published with the monthly module (DR is listed twice there with one label).
MODE_LABELS = {
    "AB": "Articulated Buses",
    "AO": "Automobiles",
    "AR": "Alaska Railroad",
    "BR": "Over-the-Road Buses",
    "BU": "Buses",
    "CC": "Cable Car",
    "MB": "Bus",
    "RB": "Bus Rapid Transit",
    "TR": "Aerial Tramway",
    "CR": "Commuter Rail",
    "LR": "Light Rail",
    "HR": "Heavy Rail",
    "DR": "Demand Response",
    "FB": "Ferryboat",
    "VP": "Vanpool",
    "EB": "Trolleybus or Electric Bus",
    "MO": "Monorail",
    "PT": "Paratransit",
    "JT": "Jitney",
    "PB": "Publico",
    "SR": "Streetcar",
    "TB": "Trolleybus",
    "CB": "Commuter Bus",
    "DT": "Demand Response Taxi",
    "HM": "Hybrid Rail",
    "MG": "Monorail/Automated Guideway",
    "IP": "Inclined Plane",
    "IB": "Intercity Bus",
}

# Type-of-service code -> label.
TOS_LABELS = {
    "DO": "Direct Operations",
    "PT": "Purchased Transportation",
    "TX": "Taxi",
}

# Label given to a null or unmapped code.
UNKNOWN = "Unknown"

# Closed label domains of the star's enum columns; None stands for a missing label.
STATUS_DOMAIN = ("Active", "Inactive", None)
REPORTER_TYPE_DOMAIN = (
    "Full Reporter: Operating",
    "Small Systems Reporter",
    "Full Reporter: Operating/Building",
    "Reduced Asset Reporter",
    "Building Reporter",
    "Separate Service",
    None,
)
MODE_DOMAIN = tuple(dict.fromkeys(MODE_LABELS.values())) + (UNKNOWN,)
TOS_DOMAIN = tuple(TOS_LABELS.values()) + (UNKNOWN,)

MEASURES = ("UPT", "VRM", "VRH", "VOMS")
