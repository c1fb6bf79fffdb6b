"""Column expressions: text parsing, key routing and zone paths.

Every function returns a built-in Spark ``Column`` so it stays inside
whole-stage code generation; none runs Python per row.
"""

from dockyard.functions.parsing import (
    parse_date,
    parse_double,
    parse_int,
    parse_timestamp,
    parse_typed,
    empty_to_null,
)
from dockyard.functions.keys import (
    basename,
    file_format,
    route_dataset,
    required_columns,
)
