"""fundlens: a Spark-native sources-and-uses-of-funds report for a bank.

From daily account snapshots of the deposit book (sources of funds) and the
loan book (uses of funds) it builds clean current snapshots, classifies every
account by tenor and customer segment, and produces the hierarchical daily
funding summary: balances, month-to-date average balances, account counts,
mean customer and transfer-pricing rates and margins.  On top of the summary
sit the printed report, treasury KPIs, data-quality checks, safe re-runs of
past days and run-log monitoring.  Everything is expressed as DataFrame
operations so Catalyst plans it and the work scales out with the data.
"""

__version__ = "0.1.0"
