"""Sources and sinks: declared schemas, readers, writers and input checks."""

from ledgerline.sources.tables import (
    INPUT_NAMES,
    MissingInputError,
    RetailInputs,
    check_inputs,
    input_presence,
    load_inputs,
    read_table,
    require_rows,
)

__all__ = [
    "INPUT_NAMES",
    "MissingInputError",
    "RetailInputs",
    "check_inputs",
    "input_presence",
    "load_inputs",
    "read_table",
    "require_rows",
]
