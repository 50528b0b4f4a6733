"""Models fitted to the full insurance portfolio.

Spark aggregates the portfolio into sufficient statistics whose size depends only on the number of
rating cells or calendar periods. Fitting therefore takes one or two scans, regardless of the number
of solver iterations.
"""
