"""Expressions that parse the string columns of an extract. Unparseable values become null, even in ANSI mode.

These functions take and return Spark SQL strings. They are applied to about thirty columns in nearly every job, and
``selectExpr`` sends them all to the JVM at once, whereas Column objects would need a Py4J call per operator.

Each parser references its intermediate value twice in one condition. Subexpression elimination then computes it once,
in its own small generated method, which the JVM compiles far better than a single method for the whole row.
"""

# Strings that spreadsheets and export tools use to represent a missing value.
NULL_MARKERS = (
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# The date range of a nanosecond timestamp. Sentinel dates such as 9999-12-31 are out of range.
FIRST_DAY, LAST_DAY = "1677-09-22", "2262-04-11"

_NULL_MARKERS_SQL = ", ".join(f"'{marker}'" for marker in ("", *NULL_MARKERS))
_PADDING_PATTERN = r"(?U)\A\s++|(?<!\s)\s++\z"
_NUMBER_PATTERN = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"
_DATE_PATTERN = r"[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}"


def trimmed(text: str) -> str:
    """Trim surrounding Unicode whitespace. Strings that start and end with visible ASCII skip the regex."""
    last_byte = f"substr(binary({text}), -1)"
    has_visible_ends = f"{text} >= '!' AND {text} < '~' AND {last_byte} >= X'21' AND {last_byte} < X'7E'"
    return f"if({has_visible_ends}, {text}, regexp_replace({text}, r'{_PADDING_PATTERN}', ''))"


def unless_missing(text: str) -> str:
    """Convert empty strings and exact null markers to null, leaving other values unchanged."""
    return f"if({text} IS NULL OR {text} IN ({_NULL_MARKERS_SQL}), NULL, {text})"


def as_text(text: str) -> str:
    """Trim the text, then convert missing values to null. Case and inner whitespace are preserved."""
    return unless_missing(trimmed(text))


def _extract_full_match(text: str, pattern: str) -> str:
    """Return the trimmed text if it fully matches the pattern, otherwise null."""
    trimmed_match = (
        rf"nullif(regexp_extract({text}, r'(?U)\A\s*+({pattern})\s*+\z'), '')"
    )
    return rf"if({text} RLIKE r'\A{pattern}\z', {text}, {trimmed_match})"


def as_number(text: str) -> str:
    """Parse a finite number in decimal or scientific notation. A plain cast would also accept ``5d`` and ``NaN``."""
    number = f"try_cast({_extract_full_match(text, _NUMBER_PATTERN)} AS double)"
    return f"if({number} > double('-Infinity') AND {number} < double('Infinity'), {number}, NULL)"


def as_date(text: str) -> str:
    """Parse a valid year-month-day date. A plain cast would also accept ``2023`` and ``2023-05-04 junk``."""
    date = f"try_cast({_extract_full_match(text, _DATE_PATTERN)} AS date)"
    return (
        f"if({date} >= DATE'{FIRST_DAY}' AND {date} <= DATE'{LAST_DAY}', {date}, NULL)"
    )


def as_identifier(text: str) -> str:
    """Parse a number as a bigint, truncating toward zero. Plain integers skip the cast to double, so they stay exact."""
    number = f"try_cast({_extract_full_match(text, _NUMBER_PATTERN)} AS double)"
    return (
        rf"CASE WHEN {text} RLIKE r'(?U)\A\s*+[+-]?[0-9]++\s*+\z' THEN try_cast({trimmed(text)} AS bigint) "
        f"WHEN {number} < power(2, 63) THEN try_cast({number} AS bigint) END"
    )
