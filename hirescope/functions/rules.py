"""Default rule tables: pay factors, degree patterns, pay bands and skill delimiters.

Each table is a plain value so callers can pass their own; the operators fold
them into a single Spark ``CASE`` expression.
"""

from __future__ import annotations

# Pay-frequency annualization: (substring of the lower-cased frequency, factor),
# tried in order; no match (NULL included) keeps the factor 1. "daily" is listed
# next to "day" because the former does not contain the latter.
PAY_FACTORS: list[tuple[tuple[str, ...], float]] = [
    (("hour",), 2080.0),
    (("day", "daily"), 260.0),
]

# Degree labels with their unanchored regular expressions, highest degree first.
# The first label with any matching pattern wins; no match gives DEGREE_DEFAULT.
DEGREE_RULES: list[tuple[str, tuple[str, ...]]] = [
    ("PhD", (r"ph\.?d", r"doctorate", r"doctoral")),
    ("Master", (r"master['\\]?s", r"m\.b\.a", r"m\.s\.", r"graduate degree")),
    ("Bachelor", (r"baccalaureate", r"bachelor", r"four.?year college", r"college degree")),
    ("Associate", (r"associate", r"60 semester credit")),
    ("High School", (r"high school", r"h\.?s\.", r"ged", r"equivalent")),
]
DEGREE_DEFAULT = "Unspecified"

# Natural order of the degree ladder, lowest first; Unspecified comes last.
DEGREE_LADDER: list[str] = ["High School", "Associate", "Bachelor", "Master", "PhD", "Unspecified"]

# Pay bands: (lower edge inclusive, label), ascending. Below the first edge is
# BAND_BELOW; a NULL midpoint is BAND_UNKNOWN.
SALARY_BANDS: list[tuple[float, str]] = [
    (40000.0, "Mid Level"),
    (70000.0, "Senior Level"),
    (100000.0, "Director Level"),
    (150000.0, "Executive Level"),
]
BAND_BELOW = "Entry Level"
BAND_UNKNOWN = "Unknown"

# Full/part-time indicator codes (compared upper-cased, untrimmed) and their flag.
EMPLOYMENT_CODES: dict[str, int] = {"F": 1, "P": 0}

# Characters that separate skills in the preferred-skills text: comma, semicolon,
# bullet U+2022, middle dot U+00B7, line feed and carriage return.
SKILL_DELIMITERS: str = ",;•·\n\r"
SKILL_MIN_LENGTH = 4
SKILL_MAX_LENGTH = 60

CATEGORY_DEFAULT = "Unspecified"

# Salary frequencies a valid posting may carry (compared trimmed and lower-cased).
VALID_FREQUENCIES: tuple[str, ...] = ("annual", "hourly", "daily")
