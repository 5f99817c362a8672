"""Individual pipeline stages, each exposed as a standalone query over the full input.

Use them to inspect intermediate results and trace a suspicious published value back to its source rows.
They do not read from or write to the warehouse.
"""
