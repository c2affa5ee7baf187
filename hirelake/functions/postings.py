"""Parsing of the free-form columns of a posting: salary range, benefits and skills."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from hirelake import schemas
from hirelake.functions.values import bind_value

# Salary ranges are in thousands, like "$48K-$66K"; these characters are stripped before parsing.
SALARY_STRIP_CHARS = "$Kk "
SALARY_MULTIPLIER = 1000
# Benefits arrive as a stringified set, like "{'Rail Pass', 'Study Leave'}".
BENEFIT_STRIP_CHARS = "{}'"

_UNSIGNED_DECIMAL = r"(?:[0-9]+[.]?[0-9]*|[.][0-9]+)"
LOWER_BOUND_PATTERN = rf"\A([+]?{_UNSIGNED_DECIMAL})-"
UPPER_BOUND_PATTERN = rf"\A[^-]*-([+-]?{_UNSIGNED_DECIMAL})\z"


def _parse_salary_bound(salary_range: Column | str, pattern: str) -> Column:
    truncated = F.substring(
        salary_range, 1, schemas.MAX_POSTING_LENGTHS["salary_range"]
    )
    digits = F.regexp_extract(
        F.translate(truncated, SALARY_STRIP_CHARS, ""), pattern, 1
    )
    thousands = F.nullif(digits, F.lit("")).try_cast(schemas.MONEY)
    return (thousands * SALARY_MULTIPLIER).try_cast(schemas.MONEY)


def salary_min(salary_range: Column | str) -> Column:
    """Parse the amount before the first hyphen; null if it is not a plain decimal or overflows."""
    return _parse_salary_bound(salary_range, LOWER_BOUND_PATTERN)


def salary_max(salary_range: Column | str) -> Column:
    """Parse the amount after the first hyphen; null if it is not a plain decimal or overflows."""
    return _parse_salary_bound(salary_range, UPPER_BOUND_PATTERN)


def salary_midpoint() -> Column:
    """Return the midpoint of a job's salary range."""
    return ((F.col("salary_min") + F.col("salary_max")) / 2).cast("double")


def stated_pay() -> Column:
    """Return the salary midpoint if ``0 < salary_min <= salary_max``, otherwise null."""
    lower = F.col("salary_min")
    upper = F.col("salary_max")
    return F.when((lower > 0) & (lower <= upper), salary_midpoint())


def normalize_benefits(benefits: Column | str) -> Column:
    """Strip braces and apostrophes from benefits, leaving a comma-separated list."""
    return F.translate(benefits, BENEFIT_STRIP_CHARS, "")


def parse_skill_list(skills_string: Column | str) -> Column:
    """Split a comma-separated list into trimmed, non-empty skills, keeping duplicates.

    Null or blank input returns null, meaning "skills not specified", whereas a lone comma returns
    an empty array, meaning "no skills".
    """
    skills = F.transform(F.split(skills_string, ","), lambda skill: F.trim(skill))
    return F.when(F.trim(skills_string) != "", F.array_remove(skills, ""))


def has_oversized_skill(skills: Column | str) -> Column:
    """Check whether any skill in an array exceeds the maximum name length."""
    return F.exists(skills, lambda skill: F.length(skill) > schemas.MAX_NAME_LENGTH)


def parse_valid_skill_list(skills_string: Column | str) -> Column:
    """Like `parse_skill_list`, but return null if any skill exceeds the maximum name length."""
    return bind_value(
        parse_skill_list(skills_string),
        lambda skills: F.when(~has_oversized_skill(skills), skills),
    )
