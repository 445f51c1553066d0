"""Business rules as column expressions: sites and title-to-role mapping."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ACADEMY = "Academy"
COLLEGE_PREP = "College Preparatory"
UNKNOWN_SITE = "Unknown"

# Grade codes served by each site (compared upper-cased, as text).
ACADEMY_GRADES = ("K", "1", "2", "3", "4", "5")
COLLEGE_PREP_GRADES = ("6", "7", "8", "9", "10", "11", "12")

# Role names the access sync assigns.
ROLE_CAFETERIA_MANAGER = "Cafeteria Manager"
ROLE_SUPPORT_MANAGER = "Support Cafeteria Manager"
ROLE_AGENT = "Agent"
ROLE_NO_ACCESS = "No Access"
MAPPED_ROLES = (ROLE_CAFETERIA_MANAGER, ROLE_SUPPORT_MANAGER, ROLE_AGENT, ROLE_NO_ACCESS)

# Title phrases and the role each gives; the first phrase found wins.
TITLE_RULES = (
    ("Cafeteria Manager", ROLE_CAFETERIA_MANAGER),
    ("Cafeteria Assistant Manager", ROLE_CAFETERIA_MANAGER),
    ("Regional Manager", ROLE_SUPPORT_MANAGER),
    ("Special Diet Manager", ROLE_AGENT),
)

# Title phrases the notice routing searches for (case-sensitive).
CAMPUS_MANAGER_TITLE = "Cafeteria Manager"
REGIONAL_MANAGER_TITLE = "Regional Manager"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def site_from_menu_item(description: Column | str) -> Column:
    """Item text starting with ``AC`` is Academy, ``CP`` College Preparatory, case ignored."""
    d = F.lower(_c(description))
    return (
        F.when(d.startswith("ac"), F.lit(ACADEMY))
        .when(d.startswith("cp"), F.lit(COLLEGE_PREP))
        .otherwise(F.lit(UNKNOWN_SITE))
    )


def site_from_grade(grade_code: Column | str) -> Column:
    """K-5 is Academy, 6-12 College Preparatory, anything else Unknown."""
    g = F.upper(_c(grade_code))
    return (
        F.when(g.isin(*ACADEMY_GRADES), F.lit(ACADEMY))
        .when(g.isin(*COLLEGE_PREP_GRADES), F.lit(COLLEGE_PREP))
        .otherwise(F.lit(UNKNOWN_SITE))
    )


def role_name_from_title(title: Column | str) -> Column:
    """Ordered, case-insensitive phrase search; no match (or null) is No Access."""
    t = F.lower(_c(title))
    expr = None
    for phrase, role in TITLE_RULES:
        cond = F.coalesce(t.contains(phrase.lower()), F.lit(False))
        expr = F.when(cond, F.lit(role)) if expr is None else expr.when(cond, F.lit(role))
    return expr.otherwise(F.lit(ROLE_NO_ACCESS))
