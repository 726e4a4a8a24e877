"""Report plans: each function takes the source tables and returns a lazy
DataFrame whose columns, rounding and sort order define the report."""
