"""Column-cleansing expressions.

Every function here takes and returns ``Column`` objects built only from
built-in Spark SQL functions, so the work stays inside whole-stage code
generation: no Python runs per row. Jobs in ``schemashift.operators``
apply them to a table and add a status column (kept, repaired, imputed,
invalid or missing).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType

# A valid email address: an ASCII local part of letters, digits and ._%+-,
# then @, then letters, digits, dots and hyphens ending in a dot and two or
# more letters.
EMAIL_PATTERN = r"^[a-zA-Z0-9._%+-]+@[a-zA-Z0-9.-]+\.[a-zA-Z]{2,}$"

# A valid phone number: an optional +, then 2 to 15 digits, the first not 0.
PHONE_PATTERN = r"^\+?[1-9][0-9]{1,14}$"

# Target class levels by id, in lookup order: a level name matches when it
# contains the text or the text contains it.
LEVEL_NAMES = [
    ("pre primary", 1),
    ("primary", 2),
    ("junior secondary", 3),
    ("senior secondary", 4),
    ("nursery", 5),
]
# Alternative spellings tried, in this order, as substrings of the text.
LEVEL_ALIASES = [
    ("pre-primary", 1),
    ("preprimary", 1),
    ("pp", 1),
    ("primary", 2),
    ("pri", 2),
    ("junior", 3),
    ("jss", 3),
    ("secondary", 4),
    ("high", 4),
]

# Allowed school types; anything else becomes the default.
SCHOOL_TYPES = ("PRIVATE", "PUBLIC", "INTERNATIONAL")
DEFAULT_SCHOOL_TYPE = "PRIVATE"

# Parent relationship classes by keyword, first match wins; no match is GUARDIAN.
RELATIONSHIP_RULES = [
    ("FATHER", ("father", "dad")),
    ("MOTHER", ("mother", "mom", "mum")),
]
DEFAULT_RELATIONSHIP = "GUARDIAN"

# First-name keywords that suggest a female student when the recorded
# gender is unusable; any other name suggests male.
FEMALE_NAME_KEYWORDS = ("mary", "jane", "grace", "faith", "mercy", "joy", "ann", "lucy")

_WS = r"(?U)\s"


def strip_ws(c: Column) -> Column:
    """Remove leading and trailing white space, Unicode white space included
    (``trim`` alone keeps tabs and other Unicode spaces)."""
    return F.regexp_replace(c, r"(?U)^\s+|\s+$", "")


def is_blank(c: Column) -> Column:
    """NULL, empty, or white space only."""
    return c.isNull() | (strip_ws(c) == "")


def is_missing(c: Column) -> Column:
    """NULL or the empty string; white space alone counts as present."""
    return c.isNull() | (c == "")


# ---------------------------------------------------------------- email


def email_is_valid(c: Column) -> Column:
    return c.rlike(EMAIL_PATTERN)


def _email_fixups(v: Column) -> Column:
    """The repair steps, applied in order to a trimmed, invalid address."""
    x = F.lower(v)
    x = F.regexp_replace(x, r"@([^.]+)$", "@$1.com")  # add a missing .com
    x = F.regexp_replace(x, r"@@+", "@")  # collapse doubled @
    x = F.regexp_replace(x, _WS + "+", "")  # drop white space
    x = F.regexp_replace(x, r"@gmail\.co$", "@gmail.com")
    x = F.regexp_replace(x, r"@yahoo\.co$", "@yahoo.com")
    return F.when(email_is_valid(x), x)


def email_clean(c: Column) -> Column:
    """A valid address (case kept), its repair, or NULL when missing or
    beyond repair."""
    v = strip_ws(c)
    return F.when(v.isNull() | (v == ""), F.lit(None).cast("string")).when(
        email_is_valid(v), v
    ).otherwise(_email_fixups(v))


def email_status(c: Column) -> Column:
    v = strip_ws(c)
    return (
        F.when(v.isNull() | (v == ""), "missing")
        .when(email_is_valid(v), "kept")
        .when(_email_fixups(v).isNotNull(), "repaired")
        .otherwise("invalid")
    )


# ---------------------------------------------------------------- phones


def phone_cleaned(c: Column) -> Column:
    """Keep only digits and +, after trimming."""
    return F.regexp_replace(strip_ws(c), r"[^0-9+]", "")


def phone_is_valid(c: Column) -> Column:
    return c.rlike(PHONE_PATTERN)


def phone_repair(c: Column, repair: str = "if_invalid", country_code: str = "254", national_digits: int = 9) -> Column:
    """Convert local numbers to international form.

    ``repair="if_invalid"`` keeps a cleaned value that is already valid;
    ``"always"`` runs every value through the conversion, so a valid
    ``254...`` number still gains its ``+``.
    """
    if repair not in ("if_invalid", "always"):
        raise ValueError(f"unknown repair mode {repair!r}")
    x = phone_cleaned(c)
    n = F.length(x)
    converted = (
        F.when((n == national_digits + 1) & x.startswith("0"), F.concat(F.lit("+" + country_code), F.substring(x, 2, national_digits)))
        .when((n == len(country_code) + national_digits) & x.startswith(country_code), F.concat(F.lit("+"), x))
        .when(((n == len(country_code) + national_digits + 1) & x.startswith("+" + country_code)) | phone_is_valid(x), x)
    )
    if repair == "always":
        return converted
    return F.when(phone_is_valid(x), x).otherwise(converted)


def phone_status(raw: Column, cleaned: Column) -> Column:
    return (
        F.when(is_blank(raw), "missing")
        .when(cleaned == raw, "kept")
        .when(cleaned.isNotNull(), "repaired")
        .otherwise("invalid")
    )


def phone_digits(c: Column) -> Column:
    """ASCII digits only, in order; NULL when there are none."""
    return F.nullif(F.regexp_replace(c, r"[^0-9]", ""), F.lit(""))


# ---------------------------------------------------------------- levels


def level_id(c: Column, exact_first: bool = True) -> Column:
    """Map free-text level to an id: exact name or alias (optional), then
    two-way containment with the level names, then aliases contained in the
    text. Blank text gives NULL."""
    v = F.lower(strip_ws(c))
    result = None

    def add(cond: Column, value: int) -> None:
        nonlocal result
        result = F.when(cond, F.lit(value)) if result is None else result.when(cond, F.lit(value))

    if exact_first:
        for name, lid in LEVEL_NAMES + LEVEL_ALIASES:
            add(v == name, lid)
    for name, lid in LEVEL_NAMES:
        add(F.lit(name).contains(v) | v.contains(name), lid)
    for alias, lid in LEVEL_ALIASES:
        add(v.contains(alias), lid)
    return F.when(v.isNull() | (v == ""), F.lit(None).cast("int")).otherwise(result.cast("int"))


def level_status(c: Column, mapped: Column) -> Column:
    v = strip_ws(c)
    return F.when(v.isNull() | (v == ""), "missing").when(mapped.isNotNull(), "mapped").otherwise("unmapped")


# ---------------------------------------------------------------- enums


def enum_clean(c: Column, allowed: Sequence[str] = SCHOOL_TYPES, default: str = DEFAULT_SCHOOL_TYPE) -> Column:
    t = F.upper(strip_ws(c))
    return F.when(t.isin(*allowed), t).otherwise(F.lit(default))


def enum_status(c: Column, allowed: Sequence[str] = SCHOOL_TYPES) -> Column:
    t = F.upper(strip_ws(c))
    return F.when(c.isNotNull() & c.isin(*allowed), "kept").when(t.isin(*allowed), "repaired").otherwise("imputed")


# ---------------------------------------------------------------- codes


def generated_code(name: Column, as_of: Column, words: int = 3, chars: int = 3) -> Column:
    """First ``chars`` characters of each of the first ``words`` words,
    upper-cased, followed by the run date as MMdd. Blank names give NULL."""
    trimmed = strip_ws(name)
    parts = F.slice(F.split(trimmed, _WS + "+"), 1, words)
    stem = F.array_join(F.transform(parts, lambda w: F.upper(F.substring(w, 1, chars))), "")
    return F.when(trimmed.isNull() | (trimmed == ""), F.lit(None).cast("string")).otherwise(
        F.concat(stem, F.date_format(as_of, "MMdd"))
    )


# ---------------------------------------------------------------- keyword classes


def keyword_class(c: Column, rules: Sequence[tuple[str, Sequence[str]]], default: str) -> Column:
    """Lower-case the text and return the label of the first rule with a
    keyword contained in it; NULL or no match gives ``default``."""
    v = F.lower(c)
    result = None
    for label, keywords in rules:
        cond = None
        for k in keywords:
            cond = v.contains(k) if cond is None else (cond | v.contains(k))
        result = F.when(cond, label) if result is None else result.when(cond, label)
    return F.coalesce(result, F.lit(default))


def relationship_type(c: Column) -> Column:
    return keyword_class(c, RELATIONSHIP_RULES, DEFAULT_RELATIONSHIP)


def gender_class(c: Column) -> Column:
    """FEMALE when the lower-cased, untrimmed text contains female or is f;
    anything else, NULL included, is MALE."""
    v = F.lower(c)
    return F.when(v.contains("female") | (v == "f"), "FEMALE").otherwise("MALE")


def gender_usable(c: Column) -> Column:
    """Trimmed and upper-cased, the text is MALE or FEMALE (NULL is not)."""
    return F.coalesce(F.upper(strip_ws(c)).isin("MALE", "FEMALE"), F.lit(False))


def gender_imputed(gender: Column, first_name: Column, keywords: Sequence[str] = FEMALE_NAME_KEYWORDS) -> Column:
    """Keep a usable gender (trimmed, upper-cased); otherwise guess from the
    first name."""
    guess = keyword_class(first_name, [("FEMALE", keywords)], "MALE")
    return F.when(gender_usable(gender), F.upper(strip_ws(gender))).otherwise(guess)


# ---------------------------------------------------------------- lists, tokens, dates


def flatten_list(c: Column, dtype: DataType, sep: str = ", ") -> Column:
    """Join a list with ``sep``; NULL or empty lists give NULL. Text passes
    through and other types are cast to text."""
    if isinstance(dtype, ArrayType):
        return F.when(F.size(c) > 0, F.array_join(c, sep))
    return c.cast("string")


def first_token(c: Column, default: str = "School") -> Column:
    """The first run of non-white-space characters, or ``default``."""
    return F.coalesce(F.nullif(F.regexp_extract(c, r"(?U)^\s*(\S+)", 1), F.lit("")), F.lit(default))


def start_of_year(as_of: Column, years_back: int = 0) -> Column:
    """Midnight of 1 January, ``years_back`` years before ``as_of``'s year."""
    return F.make_date(F.year(as_of) - years_back, F.lit(1), F.lit(1)).cast("timestamp_ntz")


def end_of_year(as_of: Column) -> Column:
    """Midnight of 31 December of ``as_of``'s year."""
    return F.make_date(F.year(as_of), F.lit(12), F.lit(31)).cast("timestamp_ntz")


def split_address(c: Column) -> tuple[Column, Column]:
    """Local part and ``@domain`` of an address, split at the last @.
    Text without @ is all local part, with an empty domain."""
    has_at = c.contains("@")
    local = F.when(has_at, F.regexp_extract(c, r"(?s)^(.*)@", 1)).otherwise(c)
    domain = F.when(has_at, F.regexp_extract(c, r"(?s)(@[^@]*)$", 1)).otherwise(F.lit(""))
    return local, domain


def tag_address(c: Column, tag: Column) -> Column:
    """Insert ``tag`` before the last @: local + tag + @domain."""
    local, domain = split_address(c)
    return F.concat(local, tag, domain)
