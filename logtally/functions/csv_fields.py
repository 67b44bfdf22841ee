"""RFC 4180 field parsing for CSV lines.

Quotes inside a quoted field are escaped by doubling, backslashes are literal, and an unterminated
quote extends to the end of the line. Much of a log line is untrusted client input, and ``from_csv``
cannot parse it safely: it drops NUL, stops at U+FFFF and fails the job on too many commas.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    get,
    lit,
    octet_length,
    regexp_replace,
    replace,
    size,
    split,
    substr,
    when,
)

from logtally.functions.columns import column

# Matches a comma and the next field. Group 1 captures quoted content, group 2 an unquoted field.
_FIELD_PATTERN = r',(?:"([^"]*+(?:""[^"]*+)*+)(?:"(?=,|\z)|\z)|([^,]*+))'


def split_on_quotes(line: Column | str) -> Column:
    """Split the line on quotes into at most four parts, as input for ``parse_csv_fields``."""
    return split(line, '"', 4)


def parse_csv_fields(line: Column | str, parts: Column | str) -> Column:
    """Parse a line into an array of field values. ``parts`` is ``split_on_quotes(line)``.

    Nearly all log lines have at most one quoted field, the user agent. Splitting these on commas
    is several times faster than the regex fallback used for all other lines.
    """
    before, quoted, after = (get(parts, index) for index in range(3))
    has_one_quoted_field = (
        (size(parts) == 3) & before.endswith(",") & after.startswith(",")
    )
    # Slice as binary to avoid the cost of counting characters.
    leading = substr(before.cast("binary"), lit(1), octet_length(before) - 1).cast(
        "string"
    )
    trailing = substr(after, lit(2))
    fast_path_fields = concat(split(leading, ","), array(quoted), split(trailing, ","))
    return (
        when(size(parts) == 1, split(line, ","))
        .when(has_one_quoted_field, fast_path_fields)
        .otherwise(_parse_fields_general(column(line)))
    )


def _parse_fields_general(line: Column) -> Column:
    """Replace field delimiters with newlines and split on those, preserving quoted commas."""
    one_per_line = regexp_replace(concat(lit(","), line), _FIELD_PATTERN, "\n$1$2")
    return split(replace(substr(one_per_line, lit(2)), lit('""'), lit('"')), "\n")
