"""Report definitions. Each report takes a `Mart` and its parameters and returns a DataFrame.

Timestamps are epoch milliseconds, and periods are half-open, `[start, end)`, unless the report says
otherwise. A referenced row "exists" if its locator resolves. Reports drop rows with unresolved required
foreign keys, and `audits.reference_audit` counts them.
"""
