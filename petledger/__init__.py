"""petledger: turn recurring animal-shelter inventory snapshots into a star schema on Spark.

Raw CSV snapshot lines are cleaned, split into pet type, breed and shelter
dimensions plus an animal fact, loaded once per file into a versioned
warehouse guarded by a load ledger, audited, and reported through views.
Every step is a DataFrame -> DataFrame function so Catalyst plans the work.
"""

__all__ = ["schema"]
