"""Find the right cafeteria manager: by a misspelt campus, and on the day a notice went out."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from traycount.operators.substring_match import match_fragments
from traycount.plans.audit import AUDIT_CTES
from traycount.plans.history import STAFF_HISTORY_SQL
from traycount.plans.notices import CAMPUS_MANAGER_TITLE, campus_matches

#: A school's name ends with its site, which a campus hasn't.
SITE_ENDING = r" (academy|college preparatory|middle school)\z"
#: One edit is allowed for each so many characters.
CHARACTERS_PER_EDIT = 8
#: Days of a bin in which staff and notices are brought together.
BIN_DAYS = 28


def _edits(length: Column) -> Column:
    """Most edits between a text of this length and one that is close to it, which may be longer."""
    # The longer text has at most length * 8 / 7 characters.
    return F.floor(length / (CHARACTERS_PER_EDIT - 1)).cast("int")


def _piece(length: Column, k: Column) -> tuple[Column, Column]:
    """Start and length of piece ``k`` of a text that is cut into one piece more than it may have edits."""
    pieces = _edits(length) + 1
    start = F.floor(k * length / pieces).cast("int")
    return start, F.floor((k + 1) * length / pieces).cast("int") - start


def close_texts(left: DataFrame, right: DataFrame) -> DataFrame:
    """All pairs of distinct texts (a of ``left``, b of ``right``) with at most one edit per eight characters.

    A text with fewer edits than pieces keeps a piece unchanged, moved by no more characters than there are
    edits. So pairs that share such a piece are compared, and no close pair is missed.
    """
    n = F.length("b")
    kept = F.transform(F.sequence(F.lit(0), _edits(n)), lambda k: F.struct(k.alias("k"), F.substring(F.col("b"), _piece(n, k)[0] + 1, _piece(n, k)[1]).alias("piece")))
    pieces = right.select("b", n.alias("length"), F.inline(kept))

    m = F.length("a")
    lengths = F.sequence(m - F.floor(m / CHARACTERS_PER_EDIT).cast("int"), m + _edits(m))
    places = left.select("a", F.explode(lengths).alias("length"))
    places = places.select("a", "length", F.explode(F.sequence(F.lit(0), _edits(F.col("length")))).alias("k"))
    start, size = _piece(F.col("length"), F.col("k"))
    edits = _edits(F.col("length"))
    starts = F.filter(F.sequence(start - edits, start + edits), lambda s: (s >= 0) & (s + size <= m))
    places = places.select("a", "length", "k", F.explode(F.array_distinct(F.transform(starts, lambda s: F.substring(F.col("a"), s + 1, size)))).alias("piece"))

    pairs = places.join(pieces, ["length", "k", "piece"]).select("a", "b").distinct()
    pairs = pairs.withColumn("edits", F.levenshtein("a", "b").cast("long"))
    return pairs.where(F.col("edits") * CHARACTERS_PER_EDIT <= F.greatest(F.length("a"), F.length("b")))


def misspelt_campus_contacts(attendance: DataFrame, roster: DataFrame) -> DataFrame:
    """For each school that no contact's campus occurs in, the contact whose campus is spelled most alike.

    Contacts are cafeteria managers with a campus. Case, spaces at the ends and the school's
    site are ignored. Of equally close contacts the one sent first is suggested; schools without a close one are left out.
    """
    schools = attendance.where("school_name is not null").select("school_name").distinct()
    unmatched = schools.join(campus_matches(schools, roster).select("school_name").distinct(), "school_name", "left_anti")
    named = unmatched.withColumn("a", F.regexp_replace(F.trim(F.lower("school_name")), SITE_ENDING, ""))
    contacts = (
        roster.where(F.col("job_title").contains(CAMPUS_MANAGER_TITLE) & F.col("campus").isNotNull())
        .groupBy(F.trim(F.lower("campus")).alias("b")).agg(F.min(F.struct("roster_seq", "campus")).alias("contact"))
    )
    close = close_texts(named.select("a").distinct(), contacts.select("b")).join(contacts, "b")
    best = close.groupBy("a").agg(F.min(F.struct("edits", "contact.roster_seq", "contact.campus")).alias("best"))
    return named.join(best, "a").select("school_name", "best.roster_seq", "best.campus", "best.edits")


def staff_at_notice(notices: DataFrame, history: DataFrame) -> DataFrame:
    """Who held the school's cafeteria manager job when each notice went out (``history``: dated versions of staff).

    A notice comes once for each holder, or once with nulls if there was none. Staff and notices meet
    by campus and in bins of ``BIN_DAYS`` days, so neither a campus with many changes nor a long time in
    post brings together more than a bin's rows.
    """
    sent = notices.where("school_name is not null and run_date is not null").select("notice_id", "school_name", "run_date", "recipient")
    bin_of = lambda day: F.floor(F.unix_date(day) / BIN_DAYS)
    utc_day = lambda time: F.date_from_unix_date(F.floor(F.unix_seconds(time) / 86_400).cast("int"))
    held = history.where(F.col("job_title").contains(CAMPUS_MANAGER_TITLE) & F.col("campus").isNotNull()).select(
        F.lower("campus").alias("campus_key"), "email_key", "version_no", "display_name", utc_day("valid_from").alias("begins"), utc_day("valid_to").alias("ends")
    )
    # A job held to this day lasts as long as there are notices.
    last = sent.agg(F.max("run_date")).first()[0]
    held = held.withColumn("until", F.least(F.coalesce(F.date_sub("ends", 1), F.lit(last)), F.lit(last))).where("begins <= until")
    binned = held.withColumn("bin", F.explode(F.sequence(bin_of("begins"), bin_of("until"))))
    campuses = match_fragments(sent.select("school_name"), "school_name", held.select("campus_key").distinct(), "campus_key")
    holders = (
        sent.join(campuses, "school_name").withColumn("bin", bin_of("run_date")).join(binned, ["campus_key", "bin"])
        .where(F.col("run_date").between(F.col("begins"), F.col("until")))
        .select("notice_id", "email_key", "version_no", "display_name")
    )
    recipient = F.lower("recipient") == F.col("email_key")
    return sent.join(holders, "notice_id", "left").select(
        "notice_id", "school_name", "run_date", "email_key", "version_no", "display_name", recipient.alias("was_recipient")
    )


# ------------------------------------------------------------------ plain SQL

MISSPELT_CAMPUS_CONTACTS_SQL = f"""
WITH {AUDIT_CTES},
contacts AS (SELECT roster_seq, campus FROM staff_roster WHERE contains(job_title, '{CAMPUS_MANAGER_TITLE}') AND campus IS NOT NULL),
schools AS (
  SELECT DISTINCT school_name FROM prepared s WHERE school_name IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM contacts WHERE contains(lower(s.school_name), lower(campus)))
), compared AS (
  SELECT school_name, roster_seq, campus, regexp_replace(trim(lower(school_name)), '{SITE_ENDING}', '') AS a, trim(lower(campus)) AS b FROM schools, contacts
)
SELECT school_name, roster_seq, campus, levenshtein(a, b) AS edits FROM compared
WHERE levenshtein(a, b) * {CHARACTERS_PER_EDIT} <= greatest(length(a), length(b))
QUALIFY row_number() OVER (PARTITION BY school_name ORDER BY edits, roster_seq) = 1"""

STAFF_AT_NOTICE_SQL = f"""
WITH history AS ({STAFF_HISTORY_SQL}),
held AS (SELECT * FROM history WHERE contains(job_title, '{CAMPUS_MANAGER_TITLE}') AND campus IS NOT NULL)
SELECT notice_id, school_name, run_date, email_key, version_no, h.display_name, lower(recipient) = email_key AS was_recipient
FROM notice_log n LEFT JOIN held h ON contains(lower(school_name), lower(campus))
  AND CAST(valid_from AS DATE) <= run_date AND (valid_to IS NULL OR CAST(valid_to AS DATE) > run_date)
WHERE school_name IS NOT NULL AND run_date IS NOT NULL"""
