"""Course sales metrics: the month-to-date mart and the reports built on daily sales."""
