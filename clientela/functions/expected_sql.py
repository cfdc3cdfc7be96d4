"""DuckDB spellings of the value rules, from which the other ``expected_sql`` modules are built.

Each of those modules states, in plain SQL and with no regard for scale, what the queries beside it
return. The tests compare the two. No job depends on them.
"""

WHITESPACE_CHARS = r"\t\n\v\f\r\x85\p{Z}"


def key(code: str) -> str:
    text = f"CAST({code} AS VARCHAR)"
    digits = (
        rf"regexp_extract({text}, '^[ \t\n\v\f\r]*([+-]?[0-9]+)[ \t\n\v\f\r]*$', 1)"
    )
    return f"TRY_CAST({digits} AS INTEGER)"


def day(text: str) -> str:
    spelled = f"regexp_full_match({text}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND {text} >= '0001'"
    return f"CASE WHEN {spelled} THEN TRY_CAST({text} AS DATE) END"


def amount(text: str) -> str:
    spelled = (
        rf"regexp_full_match(trim({text}, ' '), '-?[0-9]{{1,12}}(\.[0-9]{{1,2}})?')"
    )
    return f"CASE WHEN {spelled} THEN TRY_CAST(trim({text}, ' ') AS DECIMAL(14, 2)) END"


def positive_amount(text: str) -> str:
    return f"CASE WHEN {amount(text)} > 0 THEN {amount(text)} END"


def lowered(text: str) -> str:
    return f"lower(trim({text}, ' '))"


def titled(text: str) -> str:
    words = f"string_split({lowered(text)}, ' ')"
    return (
        f"array_to_string(list_transform({words}, lambda w: upper(w[1]) || w[2:]), ' ')"
    )


def strip_chars(text: str, characters: str = WHITESPACE_CHARS) -> str:
    return f"regexp_replace({text}, '^[{characters}]+|[{characters}]+$', '', 'g')"
