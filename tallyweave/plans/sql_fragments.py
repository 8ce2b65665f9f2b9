"""DuckDB SQL fragments shared across report definitions."""

from tallyweave.sources.dataset import BASIC_PATTERNS


def words(text_expr: str) -> str:
    """Return a SQL expression that tokenizes `text_expr` into a list of words."""
    return rf"regexp_extract_all({text_expr}, '[^ \t\n\r\f]+')"


def strip_patterns(text_expr: str, rule_set: str = BASIC_PATTERNS) -> str:
    """Return a SQL expression that removes matches of the skip patterns in `rule_set` from `text_expr`."""
    return f"""list_reduce(
        (SELECT coalesce(list(regex_text ORDER BY first_line), [])
         FROM (SELECT regex_text, min(line_no) AS first_line FROM skip_patterns
               WHERE file_name = '{rule_set}' GROUP BY regex_text)),
        lambda rest, pattern: regexp_replace(rest, pattern, '', 'g'), {text_expr})"""


def word_counts(text_expr: str, by: str = "", table: str = "corpus_lines") -> str:
    """Return a query for the `frequency` of each `word` in `text_expr`, optionally grouped by column `by`."""
    key = f"{by}, " if by else ""
    return f"""SELECT {key}word, count(*) AS frequency
        FROM (SELECT {key}unnest({words(text_expr)}) AS word FROM {table}) GROUP BY ALL"""


def parse_bigint(text_expr: str) -> str:
    """Return a SQL expression that parses `text_expr` as a bigint using the table format's lenient rules."""
    return rf"try_cast(regexp_extract({text_expr}, '^([+-]?[0-9]+)(\.[0-9]*)?$', 1) AS BIGINT)"


CLEAN_LINE = strip_patterns("lower(line)")

CITATION_FIELDS = (
    "(SELECT *, string_split(rtrim(line, ','), ',') AS fields FROM citation_lines)"
)

STRICT_EDGES = f"""(SELECT file_name, line_no, fields[1] AS citing, fields[2] AS cited
    FROM {CITATION_FIELDS} WHERE len(fields) >= 2)"""

STRICT_COUNTS = """(SELECT * FROM (
    SELECT fields[1] AS cited, try_cast(regexp_extract(fields[2], '^[+-]?[0-9]+$') AS BIGINT) AS num_citations
    FROM (SELECT string_split(line, chr(9)) AS fields FROM count_lines)) WHERE num_citations IS NOT NULL)"""

CITATION_COUNTS = "(SELECT cited, count(*) AS num_citations FROM patent_citations WHERE cited IS NOT NULL GROUP BY 1)"

LINKS = """links AS (
    SELECT DISTINCT citing, cited FROM patent_citations WHERE citing <> '' AND cited <> '' AND citing <> cited)"""

DEGREES = """degrees AS (
    SELECT patent, sum(incoming)::BIGINT AS citers, sum(1 - incoming)::BIGINT AS refs
    FROM (SELECT cited AS patent, 1 AS incoming FROM links UNION ALL SELECT citing, 0 FROM links) GROUP BY 1)"""

PARSED_STARS = rf"""(SELECT * EXCLUDE (fields), nullif(fields[1], '\N') AS name, {parse_bigint("fields[2]")} AS distance
    FROM (SELECT *, string_split(line, chr(1)) AS fields FROM star_lines))"""
