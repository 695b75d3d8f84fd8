"""SQL expression builders for parsing seed codes, matchup IDs and CSV lines."""

# Matchup ID components, in order, mapped to their SQL types.
MATCHUP_ID_PARTS = {"season": "int", "t1": "bigint", "t2": "bigint"}
_MATCHUP_ID_PATTERN = r"\A *[0-9]+ *_ *[0-9]+ *_ *[0-9]+ *\z"

# Possessive quantifiers keep matching linear-time and avoid stack overflows on long lines.
_QUOTED_FIELD_PATTERN = '"(?:[^"]++|"")*+"'


def parse_seed_number(seed_code: str) -> str:
    """Parse all digits of a seed code as an integer, e.g. 16 for `Y16a`. Return null if there are no digits."""
    return f"try_cast(regexp_replace({seed_code}, '[^0-9]+', '') AS int)"


def format_matchup_id(season: str, team1: str, team2: str) -> str:
    """Build the matchup ID used in prediction requests, such as `2018_1115_1177`."""
    return f"concat_ws('_', {season}, {team1}, {team2})"


def parse_matchup_id(text: str) -> dict[str, str]:
    """Extract the season and both team IDs from a matchup ID. Only valid where `is_matchup_id` is true."""
    return {
        name: f"try_cast(substring_index(substring_index({text}, '_', {position}), '_', -1) AS {data_type})"
        for position, (name, data_type) in enumerate(MATCHUP_ID_PARTS.items(), start=1)
    }


def is_matchup_id(text: str) -> str:
    """Check for three underscore-separated digit groups, optionally space-padded, that cast without overflow."""
    all_parts_valid = " AND ".join(
        f"{part} IS NOT NULL" for part in parse_matchup_id(text).values()
    )
    return f"({text} RLIKE r'{_MATCHUP_ID_PATTERN}' AND {all_parts_valid})"


def strip_line(line: str) -> str:
    """Strip a leading byte-order mark and a trailing carriage return from a line."""
    return rf"regexp_replace({line}, r'\A\x{{FEFF}}|\r\z', '')"


def split_csv_line(line: str, bare_quotes: bool = False) -> str:
    """Split a CSV line into fields and unquote them. Return null if a quote is unclosed or misplaced.

    With `bare_quotes`, unquoted fields may contain literal quotes, as in `O"Brien`.
    """
    unquoted_pattern = '(?!")[^,]*+' if bare_quotes else '[^",]*+'
    field_pattern = f"(?:{_QUOTED_FIELD_PATTERN}|{unquoted_pattern})"
    raw_fields = f"regexp_extract_all(concat(',', {line}), r',({field_pattern})', 1)"
    unquote_expr = """if(startswith(raw, '"'), replace(substr(raw, 2, length(raw) - 2), '""', '"'), raw)"""
    return rf"""CASE
        WHEN NOT contains({line}, '"') THEN split({line}, ',')
        WHEN {line} RLIKE r'\A{field_pattern}(?:,{field_pattern})*+\z' THEN transform({raw_fields}, raw -> {unquote_expr})
    END"""


def clean_csv_field(field: str) -> str:
    """Trim a field and convert empty strings and 'NA' to null."""
    return f"nullif(nullif(trim({field}), ''), 'NA')"


def parse_integer(text: str, data_type: str) -> str:
    """Cast ASCII digits to the integer type `data_type`. Return null on non-digit characters or overflow."""
    return (
        f"if(btrim({text}, '0123456789') = '', try_cast({text} AS {data_type}), NULL)"
    )
