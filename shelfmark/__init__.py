"""shelfmark: scholarly-metadata harvesting, normalization and versioned storage on Spark.

Raw pages fetched from research repositories are split into records, gated by
each provider's rules, mapped to one nested record schema, cleaned, validated,
merged into a versioned document store and published to serving tables.  Every
job is a DataFrame transformation, so Catalyst plans it and Spark distributes it.
"""

__all__ = ["tables"]
