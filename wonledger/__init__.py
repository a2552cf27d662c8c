"""wonledger: payment-capture and spending analytics as Spark DataFrame jobs.

Bank notification text captured on phones is deduplicated, parsed into
payments, categorised (learned merchant map, a judge, human corrections) and
reported per account. Every public function takes and returns DataFrames so
that Catalyst plans the whole job; nothing is collected to the Spark driver.
"""

__all__ = ["vocab"]
