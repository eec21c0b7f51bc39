"""Split CSV lines into cells.

Spark's CSV reader applies one column order to all files and silently repairs malformed quoting.
Exports need per-file headers, and records with malformed quoting must be quarantined.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    concat,
    expr,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    rtrim,
    split,
    transform,
    when,
)

from tillstar.functions import ColumnOrName, column

# A quoted or unquoted cell plus its trailing comma. Possessive quantifiers prevent backtracking.
_CELL_PATTERN = r'("(?:[^"]++|"")*+"|(?!")[^,]*+),'


def has_content(line: ColumnOrName) -> Column:
    """Return whether the line contains anything other than spaces and tabs."""
    line = column(line)
    # Fast path: skip the regex when the line starts with a visible character.
    return (line >= "!") | line.rlike(r"[^ \t]")


def has_cell(line: ColumnOrName, text: str) -> Column:
    """Return whether ``text``, quoted or not, appears delimited by commas or line boundaries."""
    line = column(line)
    # A cheap substring check rules out most lines before the regex runs.
    return line.contains(text) & line.rlike(
        rf'(?:\A\x{{FEFF}}?|,)"?\Q{text}\E"?(?:,|\z)'
    )


def split_cells(line: ColumnOrName) -> Column:
    """Split a line into cells, preserving quotes.

    Returns null if a quoted cell does not close at a comma or at the end of the line.
    """
    line = column(line)
    terminated = concat(line, lit(","))
    return when(~line.contains('"'), split(line, ",")).when(
        terminated.rlike(rf"\A(?:{_CELL_PATTERN})++\z"),
        regexp_extract_all(terminated, lit(_CELL_PATTERN), 1),
    )


def unquote(col_name: str) -> Column:
    """Strip the enclosing quotes from quoted cells in ``col_name`` and unescape doubled quotes."""
    cell = f"`{col_name}`"
    inner = f"substr({cell}, 2, length({cell}) - 2)"
    return expr(f"""if(startswith({cell}, '"'), replace({inner}, '""', '"'), {cell})""")


def parse_header(line: ColumnOrName) -> Column:
    """Return the column names without enclosing quotes or a BOM; null if quoting is malformed."""
    cells = split_cells(regexp_replace(line, r"\A\x{FEFF}", ""))
    return transform(cells, lambda cell: regexp_replace(cell, r'\A"(.*)"\z', "$1"))


def join_cells(cells: Column) -> Column:
    """Serialize cells as a CSV line for ``split_cells``, dropping trailing null or empty cells."""

    def quote_if_needed(cell: Column) -> Column:
        quoted = concat(lit('"'), replace(cell, lit('"'), lit('""')), lit('"'))
        return when(cell.rlike(r'[",\r\n]'), quoted).otherwise(cell)

    return rtrim(array_join(transform(cells, quote_if_needed), ",", ""), lit(","))
