"""Constants that define the standard reports.

Operators take every one of these as a parameter; the reports use these
defaults so that their results are comparable from run to run.
"""

from __future__ import annotations

import datetime as dt

# The date treated as "latest" by the snapshot reports.
AS_OF = dt.date(2021, 5, 2)

# Span of the monthly reports: the month ends of January 2020 .. April 2021.
FIRST_MONTH = dt.date(2020, 1, 1)
LAST_MONTH = dt.date(2021, 4, 1)

# Measures of the three world panels and the two US panels, named after
# the table that holds them.
WORLD_PANELS = {
    "confirmed": "confirmed_global",
    "deaths": "deaths_global",
    "recovered": "recovered_global",
}
US_PANELS = {
    "confirmed": "confirmed_us",
    "deaths": "deaths_us",
}


def month_ends(first: dt.date = FIRST_MONTH, last: dt.date = LAST_MONTH) -> list[dt.date]:
    """Last calendar day of every month from ``first``'s month to ``last``'s."""
    out = []
    y, m = first.year, first.month
    while (y, m) <= (last.year, last.month):
        ny, nm = (y + 1, 1) if m == 12 else (y, m + 1)
        out.append(dt.date(ny, nm, 1) - dt.timedelta(days=1))
        y, m = ny, nm
    return out


def month_label(d: dt.date) -> str:
    """``Jan20`` style label of a month."""
    return d.strftime("%b%y")


# Regions of the recovery report.  A country belongs to a region when its
# name equals one of the listed names exactly (case-sensitive, untrimmed);
# Middle East also takes every name that starts with "Emirates".
REGIONS: dict[str, list[str]] = {
    "Asia": [
        "China", "India", "Indonesia", "Japan", "Nepal", "Malaysia", "Russia",
        "Syria", "Singapore", "Thailand", "Taiwan", "Vietnam", "Uzbekistan",
    ],
    "Middle East": [
        "Afghanistan", "Armenia", "Iran", "Iraq", "Jordan", "Kazakhstan",
        "Lebanon", "Pakistan", "Saudi Arabia",
    ],
    "Europe": [
        "Albania", "Spain", "Austria", "Belgium", "Sweden", "Croatia", "Czechia",
        "Denmark", "Estonia", "Finland", "France", "Germany", "Greece", "Hungary",
        "Iceland", "Ireland", "Italy", "Lithuania", "Netherlands", "Romania",
        "Portugal", "Poland", "United Kingdom", "Ukraine",
    ],
    "Africa": [
        "Algeria", "Botswana", "Cameroon", "Cape Verde", "Chad", "Comoros", "Congo",
        "Djibouti", "Egypt", "Ethiopia", "Gambia", "Kenya", "Guinea", "Liberia",
        "Libya", "Lesotho", "Madagascar", "Malawi", "Mali", "Morocco", "Namibia",
        "Niger", "Nigeria", "Rwanda", "Senegal", "Somalia", "South Africa",
        "Tanzania", "Tunisia", "Uganda", "Zambia", "Zimbabwe",
    ],
    "North America": [
        "Canada", "America", "Mexico", "Belize", "Bahamas", "Barbados", "Bermuda",
        "Virgin", "Cayman", "Costa Rica", "Cuba", "Dominican Republic",
        "El Salvador", "Guadeloupe", "Guatemala", "Haiti", "Honduras", "Jamaica",
        "Nicaragua", "Panama", "Puerto", "Saint",
    ],
    "South America": [
        "Brazil", "Argentina", "Bolivia", "Chile", "Columbia", "Ecuador",
        "French Guiana", "Guyana", "Paraguay", "Peru", "Suriname", "Uruguay",
        "Venezuela",
    ],
}
# Name prefixes that also place a country in a region.
REGION_PREFIXES: dict[str, list[str]] = {"Middle East": ["Emirates"]}

# Territories and cruise ships left out of the state death-rate report.
EXCLUDED_STATES = [
    "American Samoa", "Diamond Princess", "Grand Princess", "Guam",
    "Virgin Islands", "Puerto Rico", "Northern Mariana Islands",
]

# Death-rate report: months shown (March 2020 .. April 2021) and the months
# whose ratios enter the mean (July 2020 is shown but not averaged).
RATE_SHOWN_MONTHS = month_ends(dt.date(2020, 3, 1), dt.date(2021, 4, 1))
RATE_MEAN_MONTHS = [d for d in RATE_SHOWN_MONTHS if d != dt.date(2020, 7, 31)]

# Shapes of the observation log's last_update text: month first without seconds, or ISO with them.
UPDATE_TIME_MONTH_FIRST = r"^([0-9]{2})/([0-9]{2})/([0-9]{4}) ([0-9]{2}:[0-9]{2})$"
UPDATE_TIME_ISO = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}$"
