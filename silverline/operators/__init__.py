"""DataFrame → DataFrame operators: typing, quality, gold, change data, audits."""
